"""Texts are random syllables; a few made-up words mark the ones labelled toxic."""

import random

import numpy as np
import pytest

from sluice.llm.recurrent import STRIDE, WINDOW, Network, _sigmoid, hashed_words, train, windows_of
from sluice.llm.toxicity import BLOCK, fit_toxicity, score_toxicity

BAD = ["zorgle", "blixtup", "quivmok"]


def made_texts(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice("ta ne si ro lu ke".split()) for _ in range(draw.randint(1, 4))) for _ in range(draw.randint(5, 150))]
        if i % 3 == 0:
            for _ in range(draw.randint(1, 3)):
                words[draw.randrange(len(words))] = draw.choice(BAD) + draw.choice(["", "s", "ed"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    rows = made_texts(450, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (9000, 1), (5, None), (0, 0)], "doc_id long, toxic int")
    return fit_toxicity(docs, labels)


def test_held_out_accuracy(spark, fitted):
    rows = made_texts(300, 2)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r.doc.doc_id: r.predicted for r in score_toxicity(docs, fitted).collect()}
    assert sum(got[i] == label for i, _, label in rows) >= 0.95 * len(rows)


def test_every_part_of_a_long_text_is_read(spark, fitted):
    clean = "tane siro luke tata nesi " * (BLOCK // 12)
    texts = [clean, clean + " ".join(BAD), " ".join(BAD) + " " + clean, None, "", "  ", "x" * (2 * BLOCK)]
    docs = spark.createDataFrame(list(enumerate(texts)), "score long, text string")
    rows = sorted(score_toxicity(docs, fitted).collect(), key=lambda r: r.doc.score)
    assert [r.predicted for r in rows][:3] == [0, 1, 1]
    assert rows[3].score == rows[4].score == rows[5].score
    assert all(0 <= r.score <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), fitted).count() == 0


def test_windows_cover_all_words():
    count = np.array([0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
    at, first = windows_of(count)
    assert set(at[at >= 0].tolist()) == set(range(count.sum())) and (np.diff(np.append(first, len(at))) >= 1).all()
    assert np.diff(np.append(first, len(at)))[:5].tolist() == [1, 1, 1, 2, 2]


def test_one_class_of_labels_gives_one_score():
    net = train([b"a b", b"c"], np.array([0, 0]))
    assert len(set(net.text_scores([b"a", b"x y z", b""]))) == 1


def test_gradients_match_small_changes():
    net = Network.random(3)
    words = hashed_words([b"one two three four five six seven", b"two two one"])
    at, _ = windows_of(words.count)
    at, label, vectors = at.T, np.array([1.0, 0.0]), net.vectors(words).astype(np.float64)

    def loss():
        guess = _sigmoid(net.scores(vectors[at], at >= 0))
        return -np.log(np.where(label == 1, guess, 1 - guess)).sum()

    keep = {}
    error = _sigmoid(net.scores(vectors[at], at >= 0, keep)) - label
    slopes, _ = net.gradients(error, keep)
    for name in ("forward_state", "backward_in", "attention", "output"):
        weights = getattr(net, name)
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        old = weights[place]
        weights[place] = old + 1e-2
        high = loss()
        weights[place] = old - 1e-2
        low = loss()
        weights[place] = old
        assert abs((high - low) / 2e-2 - slopes[name][place]) < 0.02 * abs(slopes[name][place]) + 1e-3, name

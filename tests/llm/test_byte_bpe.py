import os
import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm.byte_bpe import cut_points, decoder, encode_texts, encoding, packed_ids, read_ranks

from .conftest import rows_of


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_the_whole_text(spark, made_up, ranks):
    draw = random.Random(4)
    bits = ["it's", " ", "  ", "\n\n ", "word", " 123", "!?", "é漢字", "'s's", "\t", "\U0001f600", "<|endoftext|>"]
    rows = rows_of(made_up) + [(9000 + i, "".join(draw.choice(bits) for _ in range(400))) for i in range(40)]
    rows += [(9100, " " * 700), (9101, "a" * 500 + " b" * 200), (9102, "'s" * 400)]
    plain = encoding(ranks.value)
    want = Counter((i, np.array(plain.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for chunk, overlap in ((1 << 16, 1 << 10), (100, 40), (100, 4)):  # the last overlap is often too short to stitch
        out = encode_texts(docs, ranks, chunk, overlap)
        assert Counter((r.doc.doc_id, bytes(r.ids)) for r in out.collect()) == want


def test_decoding_gives_the_text_back(made_up, ranks):
    out = encode_texts(made_up, ranks).select("doc.text", decoder(ranks)("ids").alias("back"))
    assert all(bytes(r.back) == (r.text or "").encode() for r in out.collect())


def test_texts_can_be_encoded_apart_at_cut_points(ranks):
    plain, text = encoding(ranks.value), "It's 12  o'clock,\n\n  isn't it?  Yes!\t 'tis"
    whole = plain.encode_ordinary(text)
    points = cut_points(text)
    assert len(points) > 8
    assert all(plain.encode_ordinary(text[:p]) + plain.encode_ordinary(text[p:]) == whole for p in points)


@pytest.mark.parametrize("tail", ["", "word", "!", "7", "\x1c"])
def test_long_white_space_is_encoded_as_in_the_whole_text(ranks, tail):
    plain = encoding(ranks.value)
    for space in (" ", "\n", "\t "):
        text = "word" + space * 1500 + tail + " end" * bool(tail)
        assert packed_ids(text, ranks.value) == np.array(plain.encode_ordinary(text), "<u4").tobytes()


def test_very_long_white_space(spark, ranks):
    rows = [(1, " " * 1_000_000 + "a"), (2, "a" + "\n" * 1_000_000), (3, " " * 60_000 + "a")]
    out = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), ranks)
    back = out.select("doc.text", decoder(ranks)("ids").alias("back")).collect()
    assert len(back) == 3 and all(bytes(r.back) == r.text.encode() for r in back)


def test_characters_that_only_one_library_knows_as_letters(spark, ranks):
    text = "a\u088f'st \u0558b'll " * 40
    out = encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks, 100, 40)
    assert bytes(out.first().ids) == np.array(encoding(ranks.value).encode_ordinary(text), "<u4").tobytes()


def test_empty_table(made_up, ranks):
    assert encode_texts(made_up.limit(0), ranks).count() == 0

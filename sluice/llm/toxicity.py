"""Toxic documents by a recurrent network that reads every part of every text.

The network (``sluice.llm.recurrent``) is fitted on the driver to a bounded sample of
labelled documents and sent to the executors, about 2 MB.  They score overlapping
windows over whole texts; a document is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sluice.llm.recurrent import Network, train

THRESHOLD = 0.7
#: Labelled documents to learn from, at most a third of them toxic, and the longest ones taken.
SAMPLE, SAMPLE_LENGTH = 3000, 20_000
#: Bytes that are scored at once.  Longer texts are scored in parts that overlap.
BLOCK, SHARED = 1 << 18, 1 << 9


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network fitted to ``labels (doc_id, toxic)`` and the texts of ``docs``.

    It learns from up to ``sample`` labelled documents of at most SAMPLE_LENGTH
    characters, chosen by a hash of their id.  Null labels and texts are passed over; of
    several labels for one document the highest counts.  With labels of one class only,
    or none, every text gets the same score.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    parts = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for label, n in ((1, sample // 3), (0, sample - sample // 3))
    ]
    short = docs.where(F.char_length("text") <= SAMPLE_LENGTH).select("doc_id", "text")
    rows = short.join(F.broadcast(parts[0].union(parts[1])), "doc_id").collect()  # bounded by the sample
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text.encode() for r in rows], np.array([r.label for r in rows]))


def parts_of(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of at most BLOCK bytes that share SHARED bytes, cut at spaces where there are any."""
    start = 0
    while len(text) - start > BLOCK:
        end = text.rfind(b" ", start + BLOCK // 2, start + BLOCK)
        end = end if end > 0 else start + BLOCK
        yield text[start:end]
        space = text.find(b" ", end - SHARED, end)
        start = space if space > 0 else end - SHARED
    yield text[start:]


def score_all(net: Network, texts: list[bytes]) -> np.ndarray:
    """The highest window score of each text, in blocks of bounded size."""
    scores = np.zeros(len(texts))
    block, owner, size = [], [], 0

    def flush() -> None:
        if block:
            np.maximum.at(scores, owner, net.text_scores(block))

    for i, text in enumerate(texts):
        for part in parts_of(text):
            if size + len(part) > BLOCK:
                flush()
                block, owner, size = [], [], 0
            block.append(part)
            owner.append(i)
            size += len(part)
    flush()
    return scores


def score_toxicity(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc, score, predicted)``: how likely each whole text is toxic, and 1 from ``threshold`` on.

    A null text is scored like an empty one.  Only the text decides, so copies score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_all(sent.value, [t or b"" for t in pc.cast(texts, pa.binary()).to_pylist()]), pa.float64())

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )

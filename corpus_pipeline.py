"""From raw documents to token ids: five stages, each written as Parquet before the next.

    quality rules -> line de-duplication -> near-duplicates -> decontamination -> tokens

Every stage takes ``(spark, docs, base_dir)``, where ``docs`` are the documents that the
stage before it kept and ``base_dir`` the folder with the other tables.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, line_dedup, quality, simhash
from sluice.llm.decontamination import contaminated_words
from sluice.llm.queries import is_contaminated
from sluice.llm.text import with_text
from sluice.session import scratch_path
from sluice.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.quality_ledger(docs).where(quality.passes(2)).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; those with no line left go."""
    out = line_dedup.dedup_lines(docs).where("n_dropped < n_lines")
    kept = out.select(with_text("doc", "text").alias("doc")).select("doc.*")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id, repeated rows of it included."""
    out = simhash.near_duplicates(docs)
    return out.where("doc.doc_id <=> component_id").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    out = contaminated_words(docs, read_table(spark, base_dir, "benchmark"))
    return out.where(~is_contaminated(F.size("hits"), F.col("n_words"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, intact)``: packed token ids, and whether they decode to the text."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = byte_bpe.decoder(ranks)("ids")
    return byte_bpe.encode_texts(docs, ranks).select(
        "doc.doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids",
        (back == F.coalesce("doc.text", F.lit("")).cast("binary")).alias("intact"),
    )


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; each result is a table in the shared folder."""
    docs, folder = read_table(spark, base_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

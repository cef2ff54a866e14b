"""Every text operator applied to its whole table in a folder, with production parameters.

Each function takes the session and the folder of Parquet tables.  Results carry the
``doc_id`` (or ``page_id``) and digests of texts, spans and token ids, which makes two
runs easy to compare.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, exact_dedup, line_dedup, pseudonyms, quality, secret_scan, sharding, simhash, toxicity, url_filter
from sluice.llm.conversation_trie import conversation_trie, turn_strings
from sluice.llm.decontamination import contaminated_words
from sluice.llm.source_divergence import source_divergence
from sluice.llm.url_filter import UrlRule
from sluice.sources.tables import read_table

#: Arrow batches hold so many rows at most, which bounds a Python worker's memory.
BATCH_ROWS = 500

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def read_texts(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """The ``doc_id`` and ``text`` of a table of documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return read_table(spark, base_dir, name).select("doc_id", "text")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    out = line_dedup.dedup_lines(read_texts(spark, base_dir))
    return out.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def decontaminated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in documents."""
    found = contaminated_words(read_texts(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def pseudonymised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data, under the key in SLUICE_PSEUDONYM_KEY.

    Without one a new key is drawn, so nobody can undo the result or link it to another run's.
    """
    key = os.environ.get("SLUICE_PSEUDONYM_KEY") or token_hex()
    return pseudonyms.pseudonymise(read_texts(spark, base_dir), key).select("doc.doc_id", "text", "n_replaced")


def sharded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes."""
    docs = sharding.measured(read_texts(spark, base_dir))
    slim = docs.select("doc_id", "size", "text_hash", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(slim).select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in documents, with the spans of the fixed patterns hashed apart."""
    found = secret_scan.scan_secrets(read_texts(spark, base_dir))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc.doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints."""
    found = simhash.near_duplicates(read_texts(spark, base_dir))
    return found.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores; a third of the documents, chosen by their id, is held out from training."""
    docs, labels = read_texts(spark, base_dir), read_table(spark, base_dir, "labels").select("doc_id", "toxic")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string")) % 3 == 1

    net = toxicity.fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return toxicity.score_toxicity(docs, net).select(
        "doc.doc_id", F.coalesce(held_out("doc.doc_id"), F.lit(False)).alias("held_out"), "score", "predicted"
    )


def tokenised(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token ids and back; the rank file is in ``tokenizer_dir`` or else TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_texts(read_texts(spark, base_dir), ranks).select(
        "doc.doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"),
    )


def quality_checked(spark: SparkSession, base_dir: str, policy: int = 2) -> DataFrame:
    """Quality measurements, failed rules and the verdict of a policy version."""
    ledger = quality.quality_ledger(read_texts(spark, base_dir))
    return ledger.select(
        "doc.doc_id", *quality.MEASURES, (~quality.passes(1)).alias("base_failed"), quality.passes(policy).alias("kept"), "failures"
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page urls against the allow and block rules."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("doc.page_id", "host", "path", "rule", "verdict")


def with_shared_openings(strings: DataFrame) -> DataFrame:
    """Conversations whose first turns, 5 at most, are those of the first of their hundred.

    How many turns are replaced follows from a checksum of the ``conv_id``.
    """
    first = F.col("conv_id") - F.col("conv_id") % 100
    replaced = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6).cast("int")
    openings = strings.where(F.col("conv_id") == first).select(F.col("conv_id").alias("first"), F.slice("turns", 1, 5).alias("opening"))
    turns = F.concat(F.slice(F.coalesce("opening", F.array()), F.lit(1), replaced), F.slice("turns", replaced + 1, F.size("turns")))
    return strings.withColumn("first", first).join(openings, "first", "left").select("conv_id", turns.alias("turns"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of conversations that share their openings, with the characters that sharing saves."""
    return conversation_trie(with_shared_openings(turn_strings(read_table(spark, base_dir, "conversations"))))


def diverging_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(read_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with identical texts; the newest of each group stays."""
    found = exact_dedup.exact_groups(read_texts(spark, base_dir))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

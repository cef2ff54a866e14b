"""Line de-duplication against levelled sorted runs of line hashes.

A corpus grows by batches.  ``LineRuns`` remembers which document owns each line seen
so far in sorted runs: a batch is merge-anti-joined with the runs, and the lines that
are new to all of them become a run of their own.  When a level holds ``fanout`` runs
they are compacted into one run of the next level, so a batch meets few runs and a
line is rewritten about log(batches) times.

Runs are bucketed and sorted by line hash.  A batch is shuffled and sorted once to meet all
runs, and the runs themselves, which grow with the corpus, are read as they lie.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text import WHITE_SPACE, identified, lower_ascii
from sluice.session import scratch_path

#: Two independent 64-bit hashes name a line.
HASH = ["h1", "h2"]
MIN_LENGTH = 10


class LineRuns:
    """The owners of all lines seen so far, as levels of runs ``(h1, h2, id)`` in ``folder``.

    The earliest batch that holds a line owns it and, within the batch, the smallest id.
    Compaction leaves the runs that it merged in place for jobs still reading them.  The
    folder also lists the runs of each level, so ``reopen`` goes on where a session stopped.
    Call ``close`` at the end: it removes the runs from the catalogue, not from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3, buckets: int | None = None):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.version, self.tables = 0, []
        # A bucket is one sorted file, but Spark relies on that only where it is told to.
        spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")

    @classmethod
    def reopen(cls, spark: SparkSession, folder: str) -> LineRuns:
        """The runs that an earlier session left in ``folder``."""
        saved = spark.read.parquet(f"{folder}/levels").orderBy(F.desc("version")).first()
        runs = cls(spark, folder, saved.fanout, saved.buckets)
        runs.levels, runs.version = [list(level) for level in saved.levels], saved.version
        for name in (name for level in runs.levels for name in level):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} (h1 BIGINT, h2 BIGINT, id BIGINT) USING parquet "
                f"CLUSTERED BY (h1, h2) SORTED BY (h1, h2) INTO {runs.buckets} BUCKETS LOCATION '{folder}/{name}'"
            )
            runs.tables.append(name)
        return runs

    def close(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _write(self, owners: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            owners.repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
            .option("path", f"{self.folder}/{name}").saveAsTable(name)
        )
        self.tables.append(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Record the owners of those ``lines`` ``(h1, h2, id)`` that no run holds yet."""
        owners = lines.groupBy(*HASH).agg(F.min("id").alias("id"))
        new = reduce(lambda rest, run: rest.join(run.hint("merge"), HASH, "left_anti"), self.runs(), owners)
        self._put(self._write(new), 0)
        self.version += 1
        self.spark.createDataFrame(
            [(self.version, self.fanout, self.buckets, self.levels)], "version int, fanout int, buckets int, levels array<array<string>>"
        ).coalesce(1).write.mode("append").parquet(f"{self.folder}/levels")

    def _put(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, map(self.spark.table, self.levels[level]))
            self.levels[level] = []
            self._put(self._write(merged), level + 1)

    def owners(self) -> DataFrame:
        """All runs as one table, which outlives ``close``."""
        paths = [f"{self.folder}/{name}" for level in self.levels for name in level]
        return self.spark.read.schema("h1 long, h2 long, id long").parquet(*paths)


def keyed_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(id, copy, pos, h1, h2)`` for each line of ``identified`` docs that is long enough to compare.

    Lines are compared without white space at their ends and without regard to A-Z case.
    """
    lines = docs.select("id", "copy", F.posexplode(F.split(lower_ascii(F.col("text")), "\n", -1)).alias("pos", "line"))
    key = F.btrim("line", F.lit(WHITE_SPACE))
    return lines.where(F.char_length(key) >= min_length).select(
        "id", "copy", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")
    )


def dedup_lines(docs: DataFrame, batches: int = 4, fanout: int = 3, min_length: int = MIN_LENGTH) -> DataFrame:
    """Drop every line that a document with a smaller ``doc_id`` has too.

    Returns ``(doc, text, n_lines, n_dropped)``: the remaining lines joined by line
    feeds, the number of lines before, and how many went.  All lines of the document
    that owns a line stay, repeats included.  Lines under ``min_length`` characters
    always stay.  A null or empty text is one empty line.  Rows without a ``doc_id``
    count as one document before all others; repeated rows are one document and get
    equal results.

    The table passes through the runs in ``batches`` ranges of ``doc_id``.
    """
    spark = docs.sparkSession
    known = identified(docs)
    shares = [i / batches for i in range(1, batches)]
    cuts = known.agg(F.percentile_approx("id", shares, 1000)).first()[0] if shares else None
    batch = reduce(lambda n, cut: n + (F.col("id") > cut).cast("int"), cuts or [], F.lit(0))
    folder = scratch_path(spark, "line-dedup")
    keyed_lines(known, min_length).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    schema = "id long, copy long, pos int, h1 long, h2 long, batch int"
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder, fanout)
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i))
    owners = runs.owners()
    runs.close()
    # The id is part of the join key, so a line that a third of all documents share is
    # spread over as many tasks as its documents.  For that the owners are shuffled, once.
    dropped = (
        lines.join(owners, [*HASH, "id"], "left_anti")
        .groupBy("id", "copy").agg(F.collect_set("pos").alias("dropped"))
    )
    split = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return (
        known.join(dropped, ["id", "copy"], "left")
        .select("doc", "text", "dropped", split.alias("lines"))
        .select(
            "doc",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
            ).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        )
    )

"""The as-of lookup as an equality join, for changelogs of any size.

A version is valid from its arrival until its key's next version arrives, so a fact matches
one version of its key at most.  Most keys have few versions and facts; these meet by key.
A key with more has its time cut into blocks, each a power of two microseconds long, and its
rows meet by key and block.  The version that is valid when a block begins is repeated in it,
which adds one row a block.  Facts are shuffled once, and no key fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir

#: Rows and versions of a key from which its time is cut.
BLOCK_ROWS, BLOCK_VERSIONS = 1_000_000, 64
#: Keys with cut time, which are sent to every task; with more of them, only those with the most versions are cut.
MAX_CUT_KEYS = 1_000_000

KEY, TIME, ORDER, UNTIL, BLOCK, WIDTH, LAST, FOUND = (
    f"__bl_{name}" for name in ("key", "time", "order", "until", "block", "width", "last", "found")
)
FIRST_ORDER = -(1 << 63)


def cut_keys(facts: DataFrame, versions: DataFrame, block_rows: int, block_versions: int) -> DataFrame:
    """``(key, width, last)`` of the keys with many rows: the length of their blocks and their latest time."""
    rows = facts.select(KEY, TIME, F.lit(0).alias("version")).union(versions.select(KEY, TIME, F.lit(1)))
    counted = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count("*").alias("rows"), F.sum("version").alias("versions"), F.min(TIME).alias("first"), F.max(TIME).alias(LAST)
    ).where((F.col("rows") > block_rows) | (F.col("versions") > block_versions)).checkpoint()
    while counted.where((F.col("rows") > block_rows) | (F.col("versions") > block_versions)).count() > MAX_CUT_KEYS:
        block_rows, block_versions = block_rows * 2, block_versions * 2
    blocks = F.greatest(F.ceil(F.col("rows") / block_rows), F.ceil(F.col("versions") / block_versions))
    exponent = F.floor(F.log2(F.greatest((F.col(LAST) - F.col("first")) / blocks, F.lit(1.0)))).cast("int")
    return counted.where(blocks > 1).select(KEY, F.call_function("shiftleft", F.lit(1).cast("long"), exponent).alias(WIDTH), LAST)


def in_blocks(rows: DataFrame, cut: DataFrame) -> DataFrame:
    """``rows`` with their block: 0 for keys whose time is whole.  Rows without a key are spread."""
    block = F.when(F.col(KEY).isNull(), F.col(TIME) % 1024).otherwise(F.coalesce(F.floor(F.col(TIME) / F.col(WIDTH)), F.lit(0)))
    return rows.join(F.broadcast(cut), KEY, "left").withColumn(BLOCK, block.cast("long"))


def with_carried(versions: DataFrame) -> DataFrame:
    """``versions`` in blocks, and at the start of each block of a cut key the version valid by then."""
    columns = [KEY, BLOCK, TIME, ORDER, FOUND]
    last = versions.where(F.col(WIDTH).isNotNull()).groupBy(KEY, BLOCK, WIDTH, LAST).agg(
        F.max_by(FOUND, F.struct(TIME, ORDER)).alias(FOUND)
    )
    following = F.lead(BLOCK).over(Window.partitionBy(KEY).orderBy(BLOCK))  # a row a block
    until = F.coalesce(following, F.floor(F.col(LAST) / F.col(WIDTH)))
    carried = last.withColumn(UNTIL, until).where(F.col(UNTIL) > F.col(BLOCK)).withColumn(
        BLOCK, F.explode(F.sequence(F.col(BLOCK) + 1, F.col(UNTIL)))
    ).withColumns({TIME: F.col(BLOCK) * F.col(WIDTH), ORDER: F.lit(FIRST_ORDER)})
    return versions.select(columns).union(carried.select(columns))


def block_lookup(
    facts: DataFrame, dims: DataFrame, *, fact_key: Column, dim_key: Column, fields: Sequence[Column], name: str,
    fact_time: Column, dim_time: Column, dim_tiebreak: Column, counted: DataFrame | None = None, block_rows: int = BLOCK_ROWS,
    block_versions: int = BLOCK_VERSIONS,
) -> DataFrame:
    """``facts`` plus ``name``: a struct of ``fields`` of the version of ``dims`` current at ``fact_time``, or NULL.

    The arguments mean what they mean for ``sluice.operators.lookup.asof_lookup``.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    probe = {KEY: fact_key, TIME: F.unix_micros(fact_time)}
    probes = facts.withColumns(probe)
    versions = dims.where(dim_key.isNotNull()).select(
        dim_key.alias(KEY), F.unix_micros(dim_time).alias(TIME), dim_tiebreak.cast("long").alias(ORDER), F.struct(*fields).alias(FOUND)
    )
    cut = cut_keys(probes if counted is None else counted.withColumns(probe), versions, block_rows, block_versions)
    valid = with_carried(in_blocks(versions, cut)).withColumn(
        UNTIL, F.lead(TIME).over(Window.partitionBy(KEY, BLOCK).orderBy(TIME, ORDER))
    )
    # Versions are shuffled however few they are: a broadcast passes them through the driver, at every step of a long replay.
    probes, valid = in_blocks(probes, cut).alias("fact"), valid.hint("merge").alias("dim")
    same = [F.col(f"fact.{c}") == F.col(f"dim.{c}") for c in (KEY, BLOCK)]
    at = F.col(f"fact.{TIME}")
    current = (F.col(f"dim.{TIME}") <= at) & (F.col(f"dim.{UNTIL}").isNull() | (F.col(f"dim.{UNTIL}") > at))
    return probes.join(valid, [*same, current], "left").select(
        *[F.col(f"fact.`{c}`") for c in facts.columns], F.col(f"dim.{FOUND}").alias(name)
    )

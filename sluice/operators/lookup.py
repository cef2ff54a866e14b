"""As-of lookups of facts against dimension changelogs.

A dimension changelog holds whole-record upserts by key.  A fact is enriched with
the version of its key's record that arrived last among those arriving no later
than the fact; a version arriving at the same instant as the fact counts as earlier,
and among versions of equal arrival time the greater tiebreak (message id) wins.
Later versions never revise an earlier fact, a NULL key finds nothing, and every fact
row is kept, copies included.

A plain equi-join is wrong here: it matches every version of the key, later ones
included.  The lookup joins each fact to the version whose validity holds its time: with
the versions broadcast if they are few, else by key and time block (see
``sluice.operators.blocks``), or scans facts and versions merged by arrival (see
``sluice.operators.scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.blocks import block_lookup
from sluice.operators.scan import (
    DEFAULT_BUCKET_SECONDS, MAX_BUCKET_ROWS, carry_last, split_hot_buckets, time_bucket,
)

_FACT = "__lk_fact"
_KEY = "__lk_key"
_ORDER = "__lk_order"
_BUCKET = "__lk_bucket"
_DIM = "__lk_dim"
_FOUND = "__lk_found"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Bounds under which a changelog is broadcast to the facts instead of shuffling the
# facts: its row count, the bytes of the broadcast fields, and the versions of its
# busiest key (each fact compares itself with every version of its key).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
BROADCAST_MAX_VERSIONS_PER_KEY = 64


def asof_lookup(
    facts: DataFrame,
    dims: DataFrame,
    *,
    fact_key: str | Column,
    dim_key: str | Column,
    fields: Sequence[str | Column],
    name: str,
    fact_time: str | Column = "publish_time",
    dim_time: str | Column = "publish_time",
    dim_tiebreak: str | Column = "msg_id",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    strategy: str = "auto",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return ``facts`` with one more column ``name``: a struct of ``fields`` of the
    dimension version current at ``fact_time``, or NULL when none had arrived.

    The version current at time t is the one with the greatest
    ``(dim_time, dim_tiebreak)`` among those with ``dim_key`` equal to the fact's key
    and ``dim_time <= t``.

    ``strategy`` is ``"blocks"`` (validity intervals joined by key, and by time block where
    a key has many rows; one shuffle of the facts, safe for any skew), ``"scan"`` (merge and
    scan per key and time bucket), ``"broadcast"`` (validity intervals of the versions
    broadcast to the facts; no fact shuffle) or ``"auto"``, which measures the
    changelog first and broadcasts only within ``BROADCAST_MAX_ROWS`` rows and
    ``BROADCAST_MAX_VERSIONS_PER_KEY`` versions per key; beyond that it joins in blocks.

    The join in blocks counts the facts of each key first.  Facts that are costly to compute
    can name a table with the same keys and times as ``counted``.
    """
    if strategy == "auto":
        strategy = "broadcast" if _broadcastable(dims, dim_key, fields) else "blocks"
    if strategy == "blocks":
        return block_lookup(
            facts, dims, fact_key=_as_col(fact_key), dim_key=_as_col(dim_key), fields=[_as_col(c) for c in fields],
            name=name, fact_time=_as_col(fact_time), dim_time=_as_col(dim_time), dim_tiebreak=_as_col(dim_tiebreak),
            counted=counted,
        )
    if strategy == "broadcast":
        return _broadcast_lookup(facts, dims, fact_key=fact_key, dim_key=dim_key,
                                 fields=fields, name=name, fact_time=fact_time,
                                 dim_time=dim_time, dim_tiebreak=dim_tiebreak)
    if strategy != "scan":
        raise ValueError(f"unknown strategy {strategy}")
    return _scan_lookup(facts, dims, fact_key=fact_key, dim_key=dim_key, fields=fields,
                        name=name, fact_time=fact_time, dim_time=dim_time,
                        dim_tiebreak=dim_tiebreak, bucket_seconds=bucket_seconds,
                        max_bucket_rows=max_bucket_rows)


def _payload_bytes(dims: DataFrame, fields: Sequence[str | Column]) -> Column:
    """Approximate bytes of one version as broadcast: text by its length, other
    values by their fixed size, plus key, times and row overhead."""
    sizes = [F.lit(48)]
    for c in fields:
        col = _as_col(c)
        dtype = dims.select(col.alias("x")).schema["x"].dataType
        if isinstance(dtype, T.StringType):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8))
        elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.FloatType,
                                T.BooleanType, T.DateType)):
            sizes.append(F.lit(4))
        elif isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType,
                                T.TimestampNTZType)):
            sizes.append(F.lit(8))
        else:
            sizes.append(F.lit(64))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def _broadcastable(dims: DataFrame, dim_key: str | Column,
                   fields: Sequence[str | Column] = ()) -> bool:
    """Whether the changelog is within the broadcast bounds (one small aggregate)."""
    per_key = dims.where(_as_col(dim_key).isNotNull()).groupBy(_as_col(dim_key).alias("k")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_payload_bytes(dims, fields)).alias("b"))
    row = per_key.agg(F.sum("n").alias("rows"), F.max("n").alias("widest"),
                      F.sum("b").alias("bytes")).first()
    rows, widest, size = row["rows"] or 0, row["widest"] or 0, row["bytes"] or 0
    return (rows <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES
            and widest <= BROADCAST_MAX_VERSIONS_PER_KEY)


def _broadcast_lookup(facts, dims, *, fact_key, dim_key, fields, name, fact_time,
                      dim_time, dim_tiebreak) -> DataFrame:
    """Each version is current from its arrival until the next version of its key
    arrives; a fact matches the version whose interval holds its time.  Versions of
    one key are few (checked by the caller), so a window per key is cheap here."""
    versions = dims.where(_as_col(dim_key).isNotNull()).select(
        _as_col(dim_key).alias("__bk_key"),
        _as_col(dim_time).alias("__bk_from"),
        _as_col(dim_tiebreak).cast("long").alias("__bk_tb"),
        F.struct(*[_as_col(c) for c in fields]).alias(name),
    ).dropDuplicates(["__bk_key", "__bk_from", "__bk_tb"])
    w = Window.partitionBy("__bk_key").orderBy("__bk_from", "__bk_tb")
    intervals = versions.withColumn("__bk_to", F.lead("__bk_from").over(w)).drop("__bk_tb")
    t = _as_col(fact_time)
    cond = (
        (_as_col(fact_key) == F.col("__bk_key"))
        & (F.col("__bk_from") <= t)
        & (F.col("__bk_to").isNull() | (F.col("__bk_to") > t))
    )
    joined = facts.join(F.broadcast(intervals), cond, "left")
    return joined.select(*[facts[c] for c in facts.columns], F.col(name))


def _scan_lookup(facts, dims, *, fact_key, dim_key, fields, name, fact_time, dim_time,
                 dim_tiebreak, bucket_seconds, max_bucket_rows) -> DataFrame:
    fact_cols = facts.columns
    f = facts.select(
        F.struct(*[F.col(c) for c in fact_cols]).alias(_FACT),
        _as_col(fact_key).alias(_KEY),
        F.struct(_as_col(fact_time).alias("t"), F.lit(1).alias("side"),
                 F.lit(None).cast("long").alias("tb")).alias(_ORDER),
        F.lit(None).alias(_DIM),
    )
    dim_struct = F.struct(*[_as_col(c) for c in fields])
    d = dims.where(_as_col(dim_key).isNotNull()).select(
        F.lit(None).alias(_FACT),
        _as_col(dim_key).alias(_KEY),
        F.struct(_as_col(dim_time).alias("t"), F.lit(0).alias("side"),
                 _as_col(dim_tiebreak).cast("long").alias("tb")).alias(_ORDER),
        dim_struct.alias(_DIM),
    )
    # Give each side the other's column types before the union.
    f = f.withColumn(_DIM, F.lit(None).cast(d.schema[_DIM].dataType))
    d = d.withColumn(_FACT, F.lit(None).cast(f.schema[_FACT].dataType))
    merged = f.unionByName(d).withColumn(_BUCKET, time_bucket(F.col(f"{_ORDER}.t"), bucket_seconds))
    merged = split_hot_buckets(merged, [_KEY], _BUCKET, F.unix_micros(f"{_ORDER}.t"), max_bucket_rows)
    scanned = carry_last(merged, [_KEY], _BUCKET, _ORDER, _DIM, _FOUND)
    return (
        scanned.where(F.col(f"{_ORDER}.side") == 1)
        .select(*[F.col(f"{_FACT}.{c}").alias(c) for c in fact_cols], F.col(_FOUND).alias(name))
    )


def latest_per_key(
    dims: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("publish_time", "msg_id"),
) -> DataFrame:
    """The last-arrived row of each key, all columns, by greatest ``order``.

    An aggregate rather than a window: ``max_by`` combines partially on the map side,
    so a key with many versions costs one row per map task in the shuffle.
    """
    cols = dims.columns
    latest = (
        dims.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__latest"))
    )
    return latest.select(*[F.col(f"__latest.{c}").alias(c) for c in cols])


def snapshot_lookup(
    facts: DataFrame,
    snapshot: DataFrame,
    *,
    fact_key: str,
    fields: Sequence[str],
    name: str,
    snapshot_key: str = "id",
) -> DataFrame:
    """Left-join ``facts`` to a snapshot with one row per key, nesting ``fields``.

    The planner picks the join: a broadcast when its statistics bound the snapshot's
    size under the broadcast threshold, otherwise a sort-merge join, with AQE
    splitting a hot fact key across tasks.
    """
    snap = snapshot.select(
        F.col(snapshot_key).alias("__snap_key"),
        F.struct(*[F.col(c) for c in fields]).alias(name),
    )
    return (
        facts.join(snap, facts[fact_key] == snap["__snap_key"], "left")
        .drop("__snap_key")
    )

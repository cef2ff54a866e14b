"""Ordered per-key scans that stay balanced when one key holds most of the rows.

A running "last value so far" per key is the core of an as-of lookup, of validity
intervals and of sessionisation.  Written as a window partitioned by key alone, it
would send every row of a hot key (a shared checkout account, a gift card) to one
task.  Here the window is partitioned by key *and* a time bucket, so a hot key is
spread over as many tasks as it has buckets.  What each bucket needs from earlier
buckets is the last value before it; that comes from a per-(key, bucket) summary,
which is pre-aggregated on the map side and has at most one row per bucket, and
enters each bucket's window as a leading seed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
# A bucket of one key with more rows than this is cut into sub-buckets of about this
# many rows, at time quantiles of the bucket.
MAX_BUCKET_ROWS = 2_000_000
# Resolution of those quantiles: a hot bucket is cut into at most this many parts.
_QUANTILES = 1024

_ROLE = "__scan_role"
_SEED = "__scan_seed"
_SUMMARY = "__scan_summary"
_SIDE = "__scan_side"


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long spans since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def split_hot_buckets(
    df: DataFrame, keys: Sequence[str], bucket: str, position: Column,
    max_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Replace ``bucket`` by a finer, still order-preserving bucket wherever one key's
    bucket holds more than ``max_rows`` rows.

    ``position`` is a number that grows with the scan order (the time in
    microseconds).  Hot buckets are found with a partial aggregate; their quantiles of
    ``position`` come from a mergeable sketch.  A bucket is cut at as many of them as it
    holds times ``max_rows``, so the broadcast table of split points has at most one
    number for every ``max_rows`` rows of the input.  Rows sharing one position stay
    together.

    Finding the hot buckets is one aggregate run up front; when there are none, ``df``
    is returned unchanged and its plan gains nothing.
    """
    part = [*keys, bucket]
    counted = df.groupBy(*part).agg(F.count(F.lit(1)).alias("__sb_rows"))
    hot = counted.where(F.col("__sb_rows") > max_rows)
    if hot.isEmpty():
        return df
    probs = [i / _QUANTILES for i in range(1, _QUANTILES)]
    hot_rows = _with_buckets(df.select(*part, position.alias("__sb_pos")), hot, part, "inner")
    parts = F.least(F.ceil(F.col("__sb_rows") / F.lit(max_rows)), F.lit(_QUANTILES)).cast("int")
    splits = hot_rows.groupBy(*part).agg(
        F.percentile_approx("__sb_pos", probs, 10 * _QUANTILES).alias("__sb_q"),
        F.first("__sb_rows").alias("__sb_rows"),
    ).select(*part, F.transform(
        F.sequence(F.lit(1), parts - 1),
        lambda i: F.get(F.col("__sb_q"), F.floor(i * _QUANTILES / parts).cast("int") - 1),
    ).alias("__sb_q"))
    tagged = _with_buckets(df.withColumn("__sb_pos", position), splits, part, "left")
    sub = F.size(F.filter(F.col("__sb_q"), lambda q: q <= F.col("__sb_pos")))
    refined = F.col(bucket) * F.lit(_QUANTILES + 1) + F.coalesce(sub, F.lit(0))
    return tagged.withColumn(bucket, refined.cast("long")).drop("__sb_pos", "__sb_q")


def _with_buckets(df: DataFrame, buckets: DataFrame, part: Sequence[str], how: str) -> DataFrame:
    """``df`` with the other columns of a small table of buckets; a NULL key equals NULL."""
    names = {c: f"__sb_k{i}" for i, c in enumerate(part)}
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()]
    return df.join(F.broadcast(buckets.withColumnsRenamed(names)), same, how).drop(*names.values())


def carry_last(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: str,
    value: str,
    out: str,
    *,
    inclusive: bool = True,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among rows of the same key up to this one.

    Rows are ordered by the column ``order`` (any orderable type, structs compare field
    by field).  ``bucket`` must grow with ``order`` (a time bucket of its leading
    field).  With ``inclusive=False`` the row itself is left out, which gives the
    previous value; with ``reverse=True`` the scan runs backwards and gives the next
    value instead.  Rows whose key is NULL only see rows of the same bucket.

    The carry-in of each bucket enters the window as a leading seed row, so the result
    is one window over the input plus seeds, with no join behind it: a projection of
    the input columns of the result reduces back to the input itself.
    """
    part = [*keys, bucket]
    vtype = df.schema[value].dataType
    ocol = F.col(order)

    # Last value of each (key, bucket): a partial aggregate, so hot keys shrink before
    # the shuffle.
    pick = F.min_by if reverse else F.max_by
    summary = (
        df.where(F.col(value).isNotNull())
        .groupBy(*part)
        .agg(pick(F.col(value), ocol).alias(_SUMMARY))
        .withColumn(_SIDE, F.lit(1))
    )
    present = (
        df.select(*part).distinct()
        .withColumn(_SUMMARY, F.lit(None).cast(vtype))
        .withColumn(_SIDE, F.lit(0))
    )
    # For each bucket present, the last summary of a strictly earlier bucket.  One row
    # per (key, bucket), so even the hottest key has only as many rows as buckets.
    bsort = F.col(bucket).desc_nulls_last() if reverse else F.col(bucket).asc_nulls_first()
    across = Window.partitionBy(*keys).orderBy(bsort, F.col(_SIDE)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    seeds = (
        present.unionByName(summary)
        .withColumn(_SEED, F.last(F.col(_SUMMARY), ignorenulls=True).over(across))
        .where((F.col(_SIDE) == 0) & F.col(_SEED).isNotNull())
        .select(*part, F.col(_SEED).alias(value), F.lit(0).alias(_ROLE))
    )
    rows = df.withColumn(_ROLE, F.lit(1)).unionByName(seeds, allowMissingColumns=True)
    sort = ocol.desc_nulls_last() if reverse else ocol.asc_nulls_first()
    end = Window.currentRow if inclusive else -1
    in_bucket = Window.partitionBy(*part).orderBy(F.col(_ROLE), sort).rowsBetween(
        Window.unboundedPreceding, end
    )
    return (
        rows.withColumn(out, F.last(F.col(value), ignorenulls=True).over(in_bucket))
        .where(F.col(_ROLE) == 1)
        .drop(_ROLE)
    )

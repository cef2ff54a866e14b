"""Time-bounded equi-joins: pair rows of equal keys whose times lie within a range.

Joining on the keys alone would compare every left row of a hot key with every right
row of it.  Both sides are also keyed by a time bucket as wide as the range, and each
left row is repeated into the (at most two) buckets its range touches, so candidate
pairs are limited to rows less than two range-widths apart.  The join stays an
equi-join that the planner can broadcast or sort-merge, and AQE can split hot buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET = "__iv_bucket"


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_seconds: int,
    upper_seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``keys`` (NULL never equal) and
    ``left_time + lower <= right_time <= left_time + upper`` (both ends included).

    Column names of the two sides must be distinct apart from ``keys``; the result has
    ``keys`` once.  ``how`` is ``inner`` or ``left``; a left row without a partner
    appears once with NULL right columns (possibly once per touched bucket; callers
    aggregate per left row).
    """
    width_us = max(upper_seconds - lower_seconds, 1) * 1_000_000
    lo = F.unix_micros(left_time) + lower_seconds * 1_000_000
    hi = F.unix_micros(left_time) + upper_seconds * 1_000_000
    l = left.withColumn(
        _BUCKET,
        F.explode(F.sequence(F.floor(lo / width_us), F.floor(hi / width_us))),
    )
    r = right.withColumn(_BUCKET, F.floor(F.unix_micros(right_time) / width_us))
    cond = [l[k] == r[k] for k in keys] + [l[_BUCKET] == r[_BUCKET]]
    rt = F.unix_micros(r[right_time])
    cond.append((rt >= lo) & (rt <= hi))
    joined = l.join(r, on=cond, how=how)
    out = [l[k].alias(k) for k in keys]
    out += [l[c] for c in left.columns if c not in keys]
    out += [r[c] for c in right.columns if c not in keys]
    return joined.select(*out)

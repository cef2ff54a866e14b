"""Gapless 1-based numbering of rows in a total order, without a single-task sort.

Rows are cut into ordered buckets by a coarse key that grows with the order (a file
and a block of its lines, a time bucket).  Bucket sizes are counted with a partial
aggregate, each bucket's offset is a running sum over the small table of buckets, and
rows are numbered inside their bucket by a window partitioned by bucket.  No task
sees more than one bucket's rows per window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(
    df: DataFrame, order: Sequence[Column], buckets: Sequence[Column], out: str = "seq"
) -> DataFrame:
    """Add ``out``: the row's position in ``order`` (from 1, no gaps).

    ``buckets`` must be non-decreasing along ``order``.  Rows equal in ``order`` take
    adjacent numbers in an unspecified order.
    """
    names = [f"__seq_b{i}" for i in range(len(buckets))]
    b = df.select("*", *[c.alias(n) for c, n in zip(buckets, names)])
    sizes = b.groupBy(*names).agg(F.count(F.lit(1)).alias("__seq_size"))
    # The table of buckets is small: one row per bucket.
    running = Window.orderBy(*[F.col(n) for n in names]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *names, F.coalesce(F.sum("__seq_size").over(running), F.lit(0)).alias("__seq_offset")
    )
    inside = Window.partitionBy(*names).orderBy(*order)
    numbered = b.withColumn("__seq_local", F.row_number().over(inside))
    return numbered.join(offsets, on=names, how="inner").withColumn(
        out, (F.col("__seq_offset") + F.col("__seq_local")).cast("long")
    ).drop(*names, "__seq_offset", "__seq_local")

from pyspark.sql import functions as F

from sluice.operators.scan import split_hot_buckets


def test_hot_buckets_are_cut_for_null_keys_too(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 3)  # a third of the rows has no key
    rows = spark.range(3000).select(key.alias("key"), F.lit(7).cast("long").alias("bucket"), F.col("id").alias("t"))
    cut = split_hot_buckets(rows, ["key"], "bucket", F.col("t"), max_rows=100)
    parts = cut.groupBy("key", "bucket").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).collect()
    assert sum(p.n for p in parts) == 3000 and max(p.n for p in parts) <= 150
    for own in (None, 1, 2):
        in_order = sorted((p for p in parts if p.key == own), key=lambda p: p.bucket)
        assert len(in_order) >= 9
        assert all(a.high < b.low for a, b in zip(in_order, in_order[1:]))

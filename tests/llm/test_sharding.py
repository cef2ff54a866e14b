from pyspark.sql import functions as F

from sluice.llm.sharding import assign_shards, measured, range_bounds, range_of, write_shards


def placed(docs, shards):
    return [(r.doc, r.shard, r.slot) for r in assign_shards(measured(docs), shards).collect()]


def check(rows, n, shards):
    """Every row has a place, slots are gapless, and sizes are near equal."""
    assert len(rows) == n
    slots, sizes = {}, {}
    for doc, shard, slot in rows:
        slots.setdefault(shard, []).append(slot)
        sizes[shard] = sizes.get(shard, 0) + doc["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) <= set(range(shards))
    largest = max(doc["size"] for doc, _, _ in rows)
    even = sum(sizes.values()) / shards
    assert all(abs(size - even) <= largest for size in sizes.values())


def test_a_third_of_the_rows_may_be_copies(spark):
    text = F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.expr("repeat('ab ', CAST(id % 97 AS INT))"))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    rows = placed(docs, 24)
    check(rows, 6000, 24)
    again = {(doc.doc_id, shard, slot) for doc, shard, slot in placed(docs.repartition(7), 24)}
    assert again == {(doc.doc_id, shard, slot) for doc, shard, slot in rows}


def test_overfull_ranges_are_subdivided(spark):
    records = spark.range(20_000).select(F.format_string("%08d", "id").alias("key"), F.lit(10).cast("long").alias("size"))
    bounds = range_bounds(records, 50, per_range=1)  # so small a sample leaves uneven ranges
    sizes = records.groupBy(range_of(F.col("key"), bounds)).count().collect()
    assert bounds == sorted(set(bounds))
    assert max(r["count"] for r in sizes) < 5 * 20_000 / 50


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, ""), (1, "ä"), (-5, "x" * 500), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(placed(docs, 3), 7, 3)
    assert placed(docs.limit(0), 3) == []


def test_shards_are_written(spark, made_up, scratch_dir):
    write_shards(made_up.drop("size"), f"{scratch_dir}/out", 4)
    back = spark.read.parquet(f"{scratch_dir}/out")
    assert back.count() == made_up.count()
    assert {"doc_id", "text", "id", "copy", "slot", "shard"} == set(back.columns)

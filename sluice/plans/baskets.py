"""Which items are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir
from sluice.sources import tables

#: Items of one invoice that one task pairs with all its items.
PART_ITEMS = 1_000


def item_pairs(lines: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """For each two items that share an invoice: how many invoices have both, and each, and the lift.

    An invoice with more than ``part_items`` items is paired in parts, so that a standing
    order with very many items is spread over tasks.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    contents = lines.where(F.col("item_id").isNotNull()).select("invoice_id", "item_id").distinct().checkpoint()
    parts = contents.groupBy("invoice_id").agg(F.ceil(F.count(F.lit(1)) / part_items).alias("parts"))
    sized = contents.join(parts, "invoice_id")
    first = sized.select("invoice_id", F.col("item_id").alias("item_a"), F.pmod(F.xxhash64("item_id"), "parts").alias("part"))
    second = sized.select("invoice_id", F.col("item_id").alias("item_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    both = first.join(second, ["invoice_id", "part"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices"))
    having = contents.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = float(parts.count())
    for side in ("a", "b"):
        both = both.join(having.select(F.col("item_id").alias(f"item_{side}"), F.col("n").alias(f"invoices_{side}")), f"item_{side}")
    lift = F.col("invoices") * F.lit(total) / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return both.select("item_a", "item_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items on one invoice, with how much more often than by chance they meet."""
    return item_pairs(tables.order_lines(spark, base_dir))


BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT invoice_id, item_id FROM order_lines WHERE item_id IS NOT NULL),
     h AS (SELECT item_id, count(*) AS n FROM c GROUP BY item_id),
     p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS invoices
           FROM c a JOIN c b ON a.invoice_id = b.invoice_id AND a.item_id < b.item_id GROUP BY 1, 2)
SELECT item_a, item_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
       invoices * (SELECT count(DISTINCT invoice_id) FROM c)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN h a ON a.item_id = item_a JOIN h b ON b.item_id = item_b"""

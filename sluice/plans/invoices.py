"""Whole invoices from separately enriched order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.routing import ENRICHED
from sluice.plans.dimensions import dedupe_order_lines
from sluice.plans.enrichment import cents, route
from sluice.sources import tables

LINE_FIELDS = ["line_item_id", "user_id", "item_id", "catalogue_name", "price", "status"]

#: What ``assemble_invoices`` returns, from its input tables (DuckDB dialect).
INVOICES_SQL = """
WITH lines AS (
  SELECT arg_min(o, (publish_time, msg_id)) AS o
  FROM (SELECT o, o.publish_time, o.msg_id, o.invoice_id, o.line_item_id, o.user_id, o.item_id, o.item_name,
               o.item_category, o.price, o.created_at, o.paid_at FROM order_lines o)
  GROUP BY invoice_id, line_item_id, user_id, item_id, item_name, item_category, price, created_at, paid_at),
found AS (
  SELECT o,
    EXISTS (FROM user_updates u WHERE u.id = o.user_id AND u.publish_time <= o.publish_time) AS has_user,
    (SELECT arg_max({'name': i.name}, (i.publish_time, i.msg_id)) FROM item_updates i
     WHERE i.id = o.item_id AND i.publish_time <= o.publish_time) AS item
  FROM lines),
routed AS (
  SELECT o, item, CASE WHEN NOT has_user THEN 'missing_user' WHEN item IS NULL THEN 'missing_item'
                       ELSE 'enriched' END AS status FROM found)
SELECT o.invoice_id AS invoice_id,
  list({'line_item_id': o.line_item_id, 'user_id': o.user_id, 'item_id': o.item_id,
        'catalogue_name': CASE WHEN status = 'enriched' THEN item.name END, 'price': o.price, 'status': status}
       ORDER BY o.line_item_id, o.msg_id) AS lines,
  count(*) FILTER (status <> 'enriched') AS missed,
  count(*) FILTER (o.paid_at IS NULL) AS unpaid,
  sum(CAST(o.price AS DECIMAL(18, 2))) AS amount,
  count(*) FILTER (status <> 'enriched') = 0 AS complete
FROM routed GROUP BY ALL"""


def assemble_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invoice with the list of its lines, what they cost and whether all of them
    could be enriched.  Redelivered and re-sent lines count once."""
    lines = dedupe_order_lines(spark, base_dir)
    routed = route(lines, tables.user_updates(spark, base_dir), tables.item_updates(spark, base_dir))
    missed = F.count(F.when(F.col("status") != ENRICHED, 1))
    named = routed.withColumn("catalogue_name", F.when(F.col("status") == ENRICHED, F.col("item.name")))
    entry = F.struct("line_item_id", "msg_id", F.struct(*LINE_FIELDS).alias("line"))
    return named.groupBy("invoice_id").agg(
        F.array_sort(F.collect_list(entry))["line"].alias("lines"),
        missed.alias("missed"),
        F.count(F.when(F.col("paid_at").isNull(), 1)).alias("unpaid"),
        F.sum(cents(F.col("price"))).cast("decimal(38,2)").alias("amount"),
        (missed == 0).alias("complete"),
    )

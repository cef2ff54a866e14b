"""CSV export jobs: typed ingest with a quarantine, publishing the valid records as
wire-form messages in file order, and a backfill straight from the files.

The exports arrive as one row per physical line (file_name, line_no, line); every job
reads all of them in parallel, so no single machine parses a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lookup import latest_per_key, snapshot_lookup
from sluice.operators.routing import ENRICHED, status
from sluice.operators.sequence import sequence_number
from sluice.sources import tables
from sluice.sources.csv_files import rejected_lines, valid_rows
from sluice.sources.topics import to_messages

# Lines per numbering block when counting publishing positions.
BLOCK_LINES = 1_000_000


def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order rows of the valid lines of the orders-*.csv exports."""
    return valid_rows(tables.file_lines(spark, base_dir), "orders")


def ingest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user rows of the valid lines of the users-*.csv exports."""
    return valid_rows(tables.file_lines(spark, base_dir), "users")


def ingest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed item rows of the valid lines of the items-*.csv exports."""
    return valid_rows(tables.file_lines(spark, base_dir), "items")


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid data line of the three exports, as stored, with a reason."""
    return rejected_lines(tables.file_lines(spark, base_dir))


def in_file_order(messages: DataFrame, ranked: bool = False) -> DataFrame:
    """Number messages in (file_name, line_no) order, after ``__rank`` if ``ranked``."""
    order = [F.col("file_name"), F.col("line_no")]
    buckets = [F.col("file_name"), F.floor(F.col("line_no") / BLOCK_LINES)]
    if ranked:
        order = [F.col("__rank")] + order
        buckets = [F.col("__rank")] + buckets
    return sequence_number(messages, order, buckets)


def load_lookup_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed wire-form messages of all valid users, then all valid items, numbered in
    publishing order: users before items, each in (file_name, line_no) order."""
    lines = tables.file_lines(spark, base_dir)
    users = to_messages(valid_rows(lines, "users"), "users", "users", "id").withColumn("__rank", F.lit(0))
    items = to_messages(valid_rows(lines, "items"), "items", "items", "id").withColumn("__rank", F.lit(1))
    cols = ["__rank", "file_name", "line_no", "topic", "msg_key", "payload"]
    both = users.select(*cols).unionByName(items.select(*cols))
    return in_file_order(both, ranked=True).select("seq", "topic", "msg_key", "payload")


def load_order_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unkeyed wire-form messages of the valid order lines, numbered in file order."""
    orders = to_messages(ingest_orders(spark, base_dir), "orders", "orders", None)
    return in_file_order(orders).select("seq", "msg_key", "payload")


def file_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages of all three exports, numbered per loader, ready to be written to topics."""
    orders = load_order_file(spark, base_dir).withColumn("topic", F.lit("orders"))
    return load_lookup_files(spark, base_dir).unionByName(orders)


def publish_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the file loaders publish per topic: the valid lines of each export."""
    lines = tables.file_lines(spark, base_dir)
    parts = [
        valid_rows(lines, kind).agg(F.count(F.lit(1)).alias("published"))
        .select(F.lit(kind).alias("topic"), "published")
        for kind in ("users", "items", "orders")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user and item changelog rows as keyed wire-form messages."""
    users = to_messages(tables.user_updates(spark, base_dir), "users", "users", "id")
    items = to_messages(tables.item_updates(spark, base_dir), "items", "items", "id")
    cols = ["topic", F.col("msg_id").alias("source_msg_id"), "msg_key", "payload"]
    return users.select(*cols).unionByName(items.select(*cols))


def publish_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order lines as unkeyed wire-form messages numbered in arrival order."""
    orders = to_messages(tables.order_lines(spark, base_dir), "orders", "orders", None)
    numbered = sequence_number(
        orders, [F.col("publish_time"), F.col("msg_id")],
        [F.date_trunc("minute", F.col("publish_time"))],
    )
    return numbered.select("seq", F.col("msg_id").alias("source_msg_id"), "msg_key", "payload")


def backfill_from_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines enriched straight from the three exports, as if users, items and then
    orders had been published in file order: each order gets the last valid users and
    items line of its ids."""
    lines = tables.file_lines(spark, base_dir)
    users = latest_per_key(valid_rows(lines, "users"), "id", ("file_name", "line_no"))
    items = latest_per_key(valid_rows(lines, "items"), "id", ("file_name", "line_no"))
    orders = valid_rows(lines, "orders")
    looked = snapshot_lookup(
        snapshot_lookup(orders, users, fact_key="user_id", fields=["email_address"], name="user"),
        items, fact_key="item_id", fields=["price"], name="item",
    )
    st = status(F.col("user"), F.col("item"))
    return looked.select(
        "file_name", "line_no", "invoice_id", "line_item_id", "user_id", "item_id",
        st.alias("status"),
        F.col("user.email_address").alias("email_address"),
        F.when(st == ENRICHED, F.col("item.price")).alias("item_price"),
    )


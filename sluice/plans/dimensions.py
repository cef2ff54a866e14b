"""Dimension changelog jobs: current tables, validity history, field-level audit,
copy removal, and the user graph (merge chains and identity clusters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.dedupe import drop_redeliveries, drop_redeliveries_once, first_per_content
from sluice.operators.graph import connected_components, resolve_chains
from sluice.operators.lookup import latest_per_key
from sluice.operators.scan import carry_last, split_hot_buckets, time_bucket
from sluice.sources import tables

USER_COLUMNS = ["msg_id", "publish_time", *schemas.USER_FIELDS]
ITEM_COLUMNS = ["msg_id", "publish_time", *schemas.ITEM_FIELDS]


def latest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-arrived record of each user id: the state the user lookup holds."""
    return latest_per_key(tables.user_updates(spark, base_dir)).select(*USER_COLUMNS)


def latest_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last-arrived record of each item id: the current catalogue."""
    return latest_per_key(tables.item_updates(spark, base_dir)).select(*ITEM_COLUMNS)


def _arrival_scan(records: DataFrame, value: str, out: str, *, reverse: bool) -> DataFrame:
    """Per id, the ``value`` of the neighbouring record in arrival order (previous, or
    next with ``reverse``)."""
    r = records.withColumn("__order", F.struct("publish_time", "msg_id")) \
        .withColumn("__bucket", time_bucket(F.col("publish_time")))
    r = split_hot_buckets(r, ["id"], "__bucket", F.unix_micros("publish_time"))
    return carry_last(r, ["id"], "__bucket", "__order", value, out,
                      inclusive=False, reverse=reverse).drop("__order", "__bucket")


def history(records: DataFrame, fields: list[str]) -> DataFrame:
    """Validity intervals: each distinct record from its arrival to the next record of
    its id (NULL for the current one)."""
    distinct = drop_redeliveries_once(records).withColumn("__arrival", F.col("publish_time"))
    nxt = _arrival_scan(distinct, "__arrival", "valid_to", reverse=True)
    return nxt.select(
        "msg_id",
        F.col("publish_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *fields,
    )


def user_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every user record."""
    return history(tables.user_updates(spark, base_dir), schemas.USER_FIELDS)


def item_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every item record, for price and catalogue audits."""
    return history(tables.item_updates(spark, base_dir), schemas.ITEM_FIELDS)


AUDITED_USER_FIELDS = [
    "first_name", "last_name", "email_address", "created_at", "deleted_at", "merged_at",
    "parent_user_id",
]
AUDITED_ITEM_FIELDS = ["created_at", "adjective", "category", "modifier", "name", "price"]


def field_changes(records: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field whose value differs from the previous distinct record of the
    same id in arrival order (NULL equals NULL, text compared exactly), with the old
    and new values as text."""
    distinct = drop_redeliveries_once(records)
    distinct = distinct.withColumn("__rec", F.struct(*[F.col(c) for c in fields]))
    paired = _arrival_scan(distinct, "__rec", "__prev", reverse=False).where(F.col("__prev").isNotNull())
    changes = F.array(*[
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"__prev.{c}").cast("string").alias("old_value"),
            F.col(f"__rec.{c}").cast("string").alias("new_value"),
            (~F.col(f"__prev.{c}").eqNullSafe(F.col(f"__rec.{c}"))).alias("changed"),
        )
        for c in fields
    ])
    return (
        paired.select("id", "msg_id", "publish_time", F.explode(changes).alias("c"))
        .where("c.changed")
        .select("id", "msg_id", "publish_time", "c.field", "c.old_value", "c.new_value")
    )


def user_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field that changed between consecutive records of a user."""
    return field_changes(tables.user_updates(spark, base_dir), AUDITED_USER_FIELDS)


def item_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per field that changed between consecutive records of an item: price
    changes, renames and recategorisations."""
    return field_changes(tables.item_updates(spark, base_dir), AUDITED_ITEM_FIELDS)


def dedupe_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with redelivered copies (same msg_id) removed."""
    return drop_redeliveries(tables.order_lines(spark, base_dir))


def dedupe_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with identical content collapsed to the first arrival."""
    orders = tables.order_lines(spark, base_dir)
    return first_per_content(orders, schemas.ORDER_FIELDS)


def merge_chain_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user resolved through chains of merges to the account it ends up in."""
    latest = latest_per_key(tables.user_updates(spark, base_dir))
    links = latest.select("id", F.col("parent_user_id").alias("parent"))
    return resolve_chains(links, node="id", parent="parent")


def _normalised_email(c):
    """An address without surrounding white space (Unicode included), lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def user_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of user ids linked by shared e-mail addresses (case and surrounding
    white space ignored) or by merges, each named by its smallest id."""
    users = tables.user_updates(spark, base_dir)
    ids = users.select(F.col("id").alias("uid")).unionByName(
        users.where(F.col("parent_user_id").isNotNull()).select(F.col("parent_user_id").alias("uid"))
    ).distinct()
    nodes = ids.select(F.concat(F.lit("u:"), F.col("uid").cast("string")).alias("node"),
                       F.col("uid").alias("label"))
    email = _normalised_email(F.col("email_address"))
    mail_edges = users.where(email.isNotNull() & (email != "")).select(
        F.concat(F.lit("u:"), F.col("id").cast("string")).alias("src"),
        F.concat(F.lit("e:"), email).alias("dst"),
    ).distinct()
    mail_nodes = mail_edges.select(F.col("dst").alias("node")).distinct() \
        .withColumn("label", F.lit(None).cast("long"))
    parent_edges = users.where(F.col("parent_user_id").isNotNull()).select(
        F.concat(F.lit("u:"), F.col("id").cast("string")).alias("src"),
        F.concat(F.lit("u:"), F.col("parent_user_id").cast("string")).alias("dst"),
    ).distinct()
    labels = connected_components(mail_edges.unionByName(parent_edges), nodes.unionByName(mail_nodes))
    members = labels.where(F.col("node").startswith("u:")).select(
        F.substring("node", 3, 40).cast("long").alias("id"), F.col("label").alias("cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")

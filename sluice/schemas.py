"""Table and wire schemas of the shop's three topics.

The *table form* is what operators see: snake_case columns, timestamps, NULL for an
absent value.  The *wire form* is the JSON carried by topic messages: camelCase
fields, epoch milliseconds, and -1 for an absent optional long.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER_FIELDS = [
    "id", "first_name", "last_name", "email_address",
    "created_at", "deleted_at", "merged_at", "parent_user_id",
]
ITEM_FIELDS = ["id", "created_at", "adjective", "category", "modifier", "name", "price"]
ORDER_FIELDS = [
    "invoice_id", "line_item_id", "user_id", "item_id", "item_name",
    "item_category", "price", "created_at", "paid_at",
]

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("deleted_at", T.LongType()),
    T.StructField("merged_at", T.LongType()),
    T.StructField("parent_user_id", T.LongType()),
])

ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("adjective", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("modifier", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

ORDER = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("line_item_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("paid_at", T.TimestampType()),
])

# Decoded topic tables: message metadata in front of the record fields.
ORDER_LINES = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
    + ORDER.fields
)
USER_UPDATES = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
    + USER.fields
)
ITEM_UPDATES = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
    + ITEM.fields
)

SHOP_EVENTS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
])

FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Wire field names of each record, in table order: (table column, JSON field, kind).
# kind is "long", "text", "double" or "time" (epoch milliseconds); optional longs
# are written as -1 when absent.
USER_WIRE = [
    ("id", "id", "long"),
    ("first_name", "firstName", "text"),
    ("last_name", "lastName", "text"),
    ("email_address", "emailAddress", "text"),
    ("created_at", "createdAt", "long"),
    ("deleted_at", "deletedAt", "long"),
    ("merged_at", "mergedAt", "long"),
    ("parent_user_id", "parentUserId", "long"),
]
ITEM_WIRE = [
    ("id", "id", "long"),
    ("created_at", "createdAt", "long"),
    ("adjective", "adjective", "text"),
    ("category", "category", "text"),
    ("modifier", "modifier", "text"),
    ("name", "name", "text"),
    ("price", "price", "double"),
]
ORDER_WIRE = [
    ("invoice_id", "invoiceId", "long"),
    ("line_item_id", "lineItemId", "long"),
    ("user_id", "userId", "long"),
    ("item_id", "itemId", "long"),
    ("item_name", "itemName", "text"),
    ("item_category", "itemCategory", "text"),
    ("price", "price", "double"),
    ("created_at", "createdAt", "time"),
    ("paid_at", "paidAt", "time"),
]
# Wire fields in which -1 stands for an absent value.
MINUS_ONE_IS_NULL = {"deletedAt", "mergedAt", "parentUserId", "userId", "itemId", "paidAt"}

WIRE = {"orders": ORDER_WIRE, "users": USER_WIRE, "items": ITEM_WIRE}

"""Hit/miss routing of enriched facts: a status per fact and the key that missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENRICHED = "enriched"
MISSING_USER = "missing_user"
MISSING_ITEM = "missing_item"
STATUSES = (ENRICHED, MISSING_USER, MISSING_ITEM)


def status(user: Column, item: Column) -> Column:
    """'missing_user' when no user was found, else 'missing_item', else 'enriched'.

    An order lacking both records is a user miss only: the item lookup only matters
    for orders whose user was found.
    """
    return (
        F.when(user.isNull(), F.lit(MISSING_USER))
        .when(item.isNull(), F.lit(MISSING_ITEM))
        .otherwise(F.lit(ENRICHED))
    )


def missing_key(status_col: Column, user_key: Column, item_key: Column) -> Column:
    """The key that missed: the user id for a user miss, the item id for an item miss."""
    return (
        F.when(status_col == MISSING_USER, user_key)
        .when(status_col == MISSING_ITEM, item_key)
        .otherwise(F.lit(None).cast("long"))
    )


def with_status(
    df: DataFrame,
    user: str = "user",
    item: str = "item",
    user_key: str = "user_id",
    item_key: str = "item_id",
) -> DataFrame:
    """Add ``status`` and ``missing_key`` columns to looked-up facts."""
    s = status(F.col(user), F.col(item))
    return df.withColumn("status", s).withColumn(
        "missing_key", missing_key(F.col("status"), F.col(user_key), F.col(item_key))
    )

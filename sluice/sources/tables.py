"""Read the decoded topic tables and event tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_lines")


def user_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_updates")


def item_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_updates")


def shop_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_events")


def topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "file_lines")

"""Load the shop's CSV exports as they land in a folder, each file once.

The files are a stream: its checkpoint remembers which ones were loaded.  Each run
publishes the valid records of the new files as messages, users first, then items, then
orders in file order, and keeps the invalid lines with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.ingest import in_file_order
from sluice.session import ensure_checkpoint_dir
from sluice.sources.csv_files import LAYOUTS, data_lines, numbered_lines, rejected_lines, valid_rows, with_file
from sluice.sources.topics import to_messages
from sluice.streaming.versions import read_batches, write_version

#: Topics in the order in which a run publishes to them, and the column that keys their messages.
TOPICS = {"users": "id", "items": "id", "orders": None}


def start_loading(
    spark: SparkSession, folder: str, out: str, checkpoint: str, layouts: dict[str, list] = LAYOUTS, available_now: bool = True,
) -> StreamingQuery:
    """Publish the ``*.csv`` files of ``folder`` that this ``checkpoint`` has not seen.

    Writes under ``out``: the messages of each topic, ``rejected`` lines and ``files``.
    """
    ensure_checkpoint_dir(spark)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch).checkpoint()
        for topic, key in TOPICS.items():
            messages = in_file_order(to_messages(valid_rows(lines, topic, layouts), topic, topic, key))
            stamped = messages.select("seq", "topic", "msg_key", "payload", "file_name", "line_no", F.current_timestamp().alias("publish_time"))
            write_version(stamped, f"{out}/{topic}", batch_id)
        write_version(rejected_lines(lines, layouts), f"{out}/rejected", batch_id)
        names = lines.select("file_name").distinct()
        for topic in TOPICS:
            records = data_lines(lines, topic).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
            files = names.where(F.col("file_name").like(f"{topic}-%.csv")).join(records, "file_name", "left")
            write_version(
                files.select("file_name", F.lit(topic).alias("topic"), F.coalesce("records", F.lit(0)).alias("records")),
                f"{out}/files/{topic}", batch_id,
            )

    # Files may carry old dates when they land, so none is passed over for its age.
    text = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d").text(f"{folder.rstrip('/')}/*.csv")
    writer = with_file(text).writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def file_report(spark: SparkSession, out: str) -> DataFrame:
    """``(file_name, topic, records, published, rejected)`` of every file loaded so far: its
    records, and how many of them the topic and the quarantine hold."""
    def per_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))

    files, held = (
        [read_batches(spark, f"{out}/{prefix}{topic}") for topic in TOPICS] for prefix in ("files/", "")
    )
    published = per_file(held[0].unionByName(held[1]).unionByName(held[2]), "published")
    rejected = per_file(read_batches(spark, f"{out}/rejected"), "rejected")
    return (
        files[0].unionByName(files[1]).unionByName(files[2])
        .join(published, "file_name", "left").join(rejected, "file_name", "left").na.fill(0, ["published", "rejected"])
        .select("file_name", "topic", "records", "published", "rejected")
    )

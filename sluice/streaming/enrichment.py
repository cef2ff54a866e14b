"""Streaming order enrichment: the orders stream looked up against the users and
items changelog streams, routed by status to durable destinations.

All three streams are one query with one checkpoint, which also holds the current record of
each user and item, once for all destinations.  A micro-batch is a step (see
``sluice.streaming.stepwise``): its orders meet the stored records and those that
arrived with them.  Its output appears at once and complete, so that it is there exactly once
across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.operators.routing import ENRICHED, with_status
from sluice.sources.topics import as_messages
from sluice.streaming.batch_counts import report_counts, with_counts
from sluice.streaming.current_table import add_changes
from sluice.streaming.jobs import decoded_stream, rejected_stream, start_file_sink
from sluice.streaming.lookup import HotKeys, remembered, stream_lookup
from sluice.streaming.snapshots import ITEM_STATE, USER_STATE, Snapshot, has_committed, state_path
from sluice.streaming.stepwise import at_once, known_by, start_steps
from sluice.streaming.versions import write_once

WATERMARK_DELAY = "5 seconds"


def with_event_time(orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Orders with ``created_at`` as event time and a watermark ``delay`` behind it.
    Nothing in the enrichment reads the watermark, so no order is dropped as late."""
    return orders.withWatermark("created_at", delay)


# Order columns the routed and enriched sinks need.
SINK_COLUMNS = [
    "msg_id", "publish_time", "invoice_id", "line_item_id", "user_id", "item_id",
    "created_at", "paid_at",
]


@dataclass(frozen=True)
class RoutedStream:
    """Three streams for ``start_routed`` to enrich, and what it knows of users and items before it reads them."""

    orders: DataFrame
    users: DataFrame
    items: DataFrame
    known: Snapshot | None = None


def look_up(orders: DataFrame, users: DataFrame, items: DataFrame, hot: HotKeys) -> DataFrame:
    """Every order with ``user``, ``item``, the ``msg_id`` of both, ``status`` and ``missing_key``."""
    with_user = stream_lookup(orders, users, fact_key="user_id", fields=schemas.USER_FIELDS, name="user", hot_keys=hot.users, salts=hot.salts)
    return with_status(stream_lookup(
        with_user, items, fact_key="item_id", fields=schemas.ITEM_FIELDS, name="item", hot_keys=hot.items, salts=hot.salts,
    ))


def routed_stream(
    orders: DataFrame, users: DataFrame, items: DataFrame, hot: HotKeys = HotKeys(),
    keep: list[str] | None = None, known: Snapshot | None = None,
) -> RoutedStream | DataFrame:
    """The enrichment of three streams, for ``start_routed``; of three tables, the routed orders themselves.

    ``known`` has the users and items that a new query knows before it reads anything.

    ``hot`` names the keys to spread over several tasks; start the query with the same.

    ``keep`` names the order columns to carry through the lookups (all by default).
    """
    if keep is not None:
        orders = orders.select(*keep)
    if orders.isStreaming:
        return RoutedStream(orders, users, items, known)
    if known is not None:
        users, items = with_known(users, known.users), with_known(items, known.items)
    return look_up(orders, users, items, hot)


def with_known(changes: DataFrame, known: DataFrame) -> DataFrame:
    return known.select(*changes.columns).unionByName(changes)


def start_routed(
    routed: RoutedStream, path: str, checkpoint: str, *, available_now: bool = True,
    query_name: str | None = None, trigger_seconds: int = 5, hot: HotKeys = HotKeys(),
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write routed orders to ``path``, in a folder for each micro-batch with one destination
    folder per status (``status=enriched``, ``status=missing_user``, ``status=missing_item``).

    ``hot`` is what ``routed_stream`` was given; a restart with another value is refused.
    ``shape`` may change the columns before they are written."""
    spark = routed.orders.sparkSession
    hot.keep_with(spark, checkpoint)

    def enrich(orders: DataFrame, users: DataFrame, items: DataFrame, _: str, batch: int) -> None:
        if batch == 0 and routed.known is not None:
            users, items = with_known(users, routed.known.users), with_known(items, routed.known.items)
        changes = {USER_STATE: users.where("id IS NOT NULL"), ITEM_STATE: items.where("id IS NOT NULL")}
        tables = {name: state_path(checkpoint, name) for name in changes}
        looked = look_up(orders, *(known_by(rows, tables[name], batch) for name, rows in changes.items()), hot)
        counts = Observation()
        counted = with_counts(looked if shape is None else shape(looked), counts)
        written, *_ = at_once(
            partial(write_once, counted, path, batch, ["status"]),
            *(partial(add_changes, rows, tables[name], batch) for name, rows in changes.items()),
        )
        if written:
            report_counts(spark, batch, counts.get)

    return start_steps(
        routed.orders, routed.users, routed.items, path, checkpoint, available_now=available_now, work=enrich,
        query_name=query_name, trigger_seconds=trigger_seconds,
    )


def published_after(rows: DataFrame, position: str) -> DataFrame:
    """The ``rows`` published later than ``position``, a UTC timestamp."""
    return rows.where(F.col("publish_time") > F.lit(position).cast("timestamp"))


def from_start(spark: SparkSession, orders: DataFrame, checkpoint: str, start: str | None) -> DataFrame:
    """``orders`` published later than ``start`` (a UTC timestamp, None for all).

    The position is kept beside the checkpoint: a restarted query goes on from where it
    stopped with its first position, so that no order falls between the two.
    """
    start = remembered(spark, f"{checkpoint.rstrip('/')}.orders-from", start or "all")
    return orders if start == "all" else published_after(orders, start)


def start_enrichment(
    spark: SparkSession, source: str, path: str, checkpoint: str, *, orders_from: str | None = None,
    snapshot: str | None = None, available_now: bool = False, hot: HotKeys = HotKeys(), fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Enrich the orders that arrive in the folders of ``source`` for as long as the query runs.

    ``order_lines``, ``user_updates`` and ``item_updates`` are folders of files that grow, in
    the format ``fmt`` with the source's ``options`` (``maxFilesPerTrigger`` bounds a batch).
    Orders published up to ``orders_from`` (a UTC timestamp) are passed over; users and items
    are read from their start, as each order needs their current records.

    A query that starts from a stored ``snapshot`` knows its users and items at once, and
    reads only what was published after it.  Once it has a checkpoint the query goes on from
    there, and the snapshot may be gone.
    """
    topics = (
        spark.readStream.format(fmt).schema(schema).options(**options or {}).load(f"{source.rstrip('/')}/{name}")
        for name, schema in (
            ("order_lines", schemas.ORDER_LINES), ("user_updates", schemas.USER_UPDATES), ("item_updates", schemas.ITEM_UPDATES),
        )
    )
    known = None
    if snapshot:
        known = None if has_committed(spark, checkpoint) else Snapshot.load(spark, snapshot)
        until = remembered(spark, f"{checkpoint.rstrip('/')}.snapshot-until", known.until if known else "")
        topics = (published_after(rows, until) for rows in topics)
    orders, users, items = topics
    routed = routed_stream(from_start(spark, orders, checkpoint, orders_from), users, items, hot, SINK_COLUMNS, known)
    return start_routed(routed, path, checkpoint, available_now=available_now, hot=hot)


def start_topic_enrichment(
    spark: SparkSession, source: str | None, path: str, checkpoint: str, *, orders_from: str | None = None,
    available_now: bool = False, hot: HotKeys = HotKeys(), fmt: str = "parquet", options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Enrich orders straight from the raw messages of all three topics.

    They arrive in ``source``, a growing folder of Parquet files, or from a message broker:
    then ``fmt`` and ``options`` are those of its connector and there is no folder.

    ``path/orders`` gets every decoded order but those published up to ``orders_from``, in a
    folder for each status; misses have neither record.  ``path/quarantine`` gets the messages that do
    not decode.
    """
    stream = spark.readStream.format(fmt).options(**options or {})
    messages = as_messages((stream.schema(schemas.TOPIC_MESSAGES) if source else stream).load(source))
    orders, users, items = (decoded_stream(messages, topic) for topic in ("orders", "users", "items"))
    routed = routed_stream(from_start(spark, orders, checkpoint, orders_from), users, items, hot, SINK_COLUMNS)
    hit = F.col("status") == ENRICHED

    def without_partial(orders: DataFrame) -> DataFrame:
        return orders.withColumns({name: F.when(hit, F.col(name)) for name in ("user", "item", "user_msg_id", "item_msg_id")})

    return [
        start_routed(routed, f"{path}/orders", checkpoint, available_now=available_now, hot=hot, shape=without_partial),
        start_file_sink(rejected_stream(messages), f"{path}/quarantine", f"{checkpoint}-quarantine", available_now=available_now),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all ``queries`` have ended; if one fails, stop the others and raise its error."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

"""Run one job and write its result.

    spark-submit -m sluice route_orders --input /data/shop --output /out/routed
    spark-submit -m sluice stream --input /in --output /out/routed --checkpoint /ckpt/routed
    spark-submit -m sluice stream-topics --input /in/messages --output /out/routed --checkpoint /ckpt/topics
    spark-submit -m sluice snapshot --input /data/shop --until "2024-05-15 00:00:00" --output /snapshots/may
    spark-submit -m sluice load-csv --input /exports --output /out/topics --checkpoint /ckpt/csv
    spark-submit -m sluice conversion --input /in --output /out/conversion --checkpoint /ckpt/conversion
    spark-submit -m sluice publish --input /data/shop --output /out/topics
    spark-submit -m sluice recommend --input /data/shop --output /out/recommendations

Batch jobs write Parquet; those whose rows carry a routing status write one destination
folder per status, and those that make messages write one folder per topic and print how
many each topic got.  ``publish_enriched_orders`` adds only the messages that its output
lacks.  ``enrich_orders`` writes the orders it can't enrich beside the others
in the same run.  Jobs that parse exports or
compact topics write what they reject to ``OUTPUT-quarantine``.

``stream`` keeps enriching the orders that arrive until it is stopped; ``stream-topics`` does
so from raw messages.  ``snapshot`` stores the users and items known at one moment, from
their tables or, given ``--checkpoint``, from what a stopped ``stream`` knew; a new ``stream``
can start from it.  ``load-csv`` publishes the CSV files that are new in a folder and prints
what each file gave.  ``publish`` turns a table of their lines into topic messages.
``recommend`` writes product lists and the fitted model, and prints how well such lists
foretell purchases; ``demand_forecast`` does the same for the units of the coming week.
``conversion`` keeps hourly counts of the folders views, carts and purchases.
"""

from __future__ import annotations

import argparse
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.jobs import BATCH_JOBS
from sluice.plans import enriched_topic, forecast, recommendations
from sluice.plans.compaction import compaction_rejects
from sluice.plans.enrichment import enriched_and_missed
from sluice.plans.events import distinct_events
from sluice.plans.ingest import file_messages, ingest_rejects
from sluice.session import configure
from sluice.sources import tables
from sluice.sources.csv_files import LAYOUTS, layouts_with_names_at
from sluice.sources.sinks import write_by_status, write_messages
from sluice.streaming.batch_counts import counting_batches
from sluice.streaming.conversion import start_conversion
from sluice.streaming.csv_folder import file_report, start_loading
from sluice.streaming.enrichment import await_all, start_enrichment, start_topic_enrichment
from sluice.streaming.lookup import HotKeys
from sluice.streaming.snapshots import snapshot_at, snapshot_of_state


def source_options(args: argparse.Namespace) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.source_option)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    common = {
        "orders_from": args.orders_from, "available_now": args.available_now, "fmt": args.source_format,
        "options": source_options(args),
        "hot": HotKeys(tuple(args.hot_users), tuple(args.hot_items)),
    }
    with counting_batches(spark, args.batch_counts) if args.batch_counts else nullcontext():
        if args.job == "stream":
            await_all([start_enrichment(spark, args.input, args.output, args.checkpoint, snapshot=args.snapshot, **common)])
        else:
            await_all(start_topic_enrichment(spark, args.input, args.output, args.checkpoint, **common))


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.checkpoint:
        known = snapshot_of_state(spark, args.checkpoint, args.input)
    else:
        known = snapshot_at(tables.user_updates(spark, args.input), tables.item_updates(spark, args.input), args.until)
    known.store(args.output)
    print(f"users and items known at {known.until}")


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    layouts = layouts_with_names_at(*args.name_columns) if args.name_columns else LAYOUTS
    start_loading(spark, args.input, args.output, args.checkpoint, layouts).awaitTermination()
    file_report(spark, args.output).orderBy("file_name").show(1000, truncate=False)


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    events = distinct_events(spark, args.input)
    model = recommendations.fit(events)
    model.save(f"{args.output}/model")
    recommendations.recommend(model).write.parquet(f"{args.output}/lists")
    recommendations.hit_rates(events).show()


def plan_stock(spark: SparkSession, args: argparse.Namespace) -> None:
    daily = forecast.order_history(spark, args.input)
    model = forecast.fit(daily)
    if model is None:
        raise SystemExit("there are no orders to learn from")
    model.save(spark, f"{args.output}/model")
    forecast.forecast(model, daily).write.parquet(f"{args.output}/forecast")
    forecast.held_out_errors(daily).show()


def publish_enriched(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"{enriched_topic.publish_to(spark, args.input, args.output)} new messages")


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    source = spark.readStream.format(args.source_format).schema(schemas.SHOP_EVENTS).options(**source_options(args))
    streams = (source.load(f"{args.input.rstrip('/')}/{name}") for name in ("views", "carts", "purchases"))
    await_all([start_conversion(*streams, args.output, args.checkpoint, available_now=args.available_now)])


def publish(messages: DataFrame, args: argparse.Namespace) -> None:
    for topic, n in write_messages(messages, args.output, args.format, args.mode).items():
        print(f"{topic}: {n} messages")


COMMANDS = {
    "stream": stream, "stream-topics": stream, "conversion": convert, "snapshot": snapshot, "load-csv": load_csv,
    "recommend": recommend, "demand_forecast": plan_stock, "publish_enriched_orders": publish_enriched,
}
#: Batch jobs whose rows are messages, with the topic of those that don't name it.
MESSAGES = {"publish": None, "publish_keyed": None, "compact_topics": None, "load_lookup_files": None, "sync_lookup_exports": None,
            "publish_orders": "orders", "load_order_file": "orders"}
#: Jobs that pass over invalid input, with what gives it: lines of the exports, or messages.
REJECTED = dict.fromkeys(
    ("publish", "sync_lookup_exports", "backfill_from_files", "load_lookup_files", "load_order_file"), ingest_rejects
) | {"compact_topics": compaction_rejects}


def run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs = BATCH_JOBS | {"publish": file_messages, "enrich_orders": enriched_and_missed}
    result = jobs[args.job](spark, args.input)
    if args.job in MESSAGES:
        if MESSAGES[args.job]:
            result = result.withColumn("topic", F.lit(MESSAGES[args.job]))
        if "msg_key" not in result.columns:
            result = result.withColumn("msg_key", F.col("id").cast("string"))
        publish(result, args)
    elif {"status", "status_now"} & set(result.columns):
        write_by_status(result.withColumnRenamed("status_now", "status"), args.output, args.format, args.mode)
    else:
        result.write.format(args.format).mode(args.mode).save(args.output)
    if args.job in REJECTED:
        REJECTED[args.job](spark, args.input).write.format(args.format).mode(args.mode).save(f"{args.output.rstrip('/')}-quarantine")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({*BATCH_JOBS, "publish", *COMMANDS}))
    parser.add_argument("--input", help="folder holding the shop tables, or what the job reads; not needed with a broker")
    parser.add_argument("--output", required=True, help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--checkpoint", help="streams and load-csv: where the query keeps its state; snapshot: the state to read, with the stream's output as input")
    parser.add_argument("--orders-from", help="streams: pass over orders published up to this UTC time")
    parser.add_argument("--batch-counts", help="stream, stream-topics: table to which each batch adds its counts")
    parser.add_argument("--snapshot", help="stream: stored users and items to start from")
    parser.add_argument("--until", help="snapshot: the UTC time whose users and items to store")
    parser.add_argument("--hot-users", type=int, nargs="*", default=[], help="streams: users with a large share of the orders")
    parser.add_argument("--hot-items", type=int, nargs="*", default=[], help="streams: items with a large share of the orders")
    parser.add_argument("--source-format", default="parquet", help="streams: format of the files, or of a broker's connector")
    parser.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE", help="streams: option of that format, such as maxFilesPerTrigger=100")
    parser.add_argument("--name-columns", type=int, nargs=3, metavar=("FIRST", "LAST", "EMAIL"),
                        help="load-csv: positions, from 0, of users' names and e-mail address")
    parser.add_argument("--available-now", action="store_true", help="streams: stop when all present input is read")
    args = parser.parse_args(argv)
    if args.job in ("stream", "stream-topics", "conversion", "load-csv") and not args.checkpoint:
        parser.error(f"{args.job} needs --checkpoint")
    if args.job == "snapshot" and not (args.checkpoint or args.until):
        parser.error("snapshot needs --until or --checkpoint")
    if args.job != "stream-topics" and not args.input:
        parser.error(f"{args.job} needs --input")
    spark = configure(SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate())
    COMMANDS.get(args.job, run_batch)(spark, args)


if __name__ == "__main__":
    main()

import os

from sluice.__main__ import main
from sluice.sources.sinks import write_messages
from sluice.plans import ingest


def test_cli_writes_one_destination_per_status(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "routed")
    main(["route_orders", "--input", sf_small, "--output", out])
    folders = sorted(d for d in os.listdir(out) if d.startswith("status="))
    assert folders == ["status=enriched", "status=missing_item", "status=missing_user"]
    total = spark.read.parquet(out).count()
    assert total == spark.read.parquet(f"{sf_small}/order_lines.parquet").count()


def test_cli_writes_enriched_orders_and_dead_letters_in_one_run(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "enriched")
    main(["enrich_orders", "--input", sf_small, "--output", out])
    back = spark.read.parquet(out)
    assert back.count() == spark.read.parquet(f"{sf_small}/order_lines.parquet").count()
    assert back.where("(status = 'enriched') != (user IS NOT NULL AND item IS NOT NULL)").count() == 0


def test_cli_publishes_the_exports(spark, sf_small, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "topics")
    main(["publish", "--input", sf_small, "--output", out])
    written = {r["topic"]: r["count"] for r in spark.read.parquet(out).groupBy("topic").count().collect()}
    assert written == {r["topic"]: r["published"] for r in ingest.publish_counts(spark, sf_small).collect()}
    assert sorted(capsys.readouterr().out.split("\n")[:-1]) == [f"{t}: {n} messages" for t, n in sorted(written.items())]


def test_cli_publishes_orders_and_quarantines_lines(spark, sf_small, scratch_dir):
    orders, sync = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "sync")
    main(["publish_orders", "--input", sf_small, "--output", orders])
    written = spark.read.parquet(orders)
    assert {r.topic for r in written.select("topic").distinct().collect()} == {"orders"}
    assert {"msg_key", "payload", "publish_time"} <= set(written.columns)
    main(["sync_lookup_exports", "--input", sf_small, "--output", sync])
    assert spark.read.parquet(f"{sync}-quarantine").count() == ingest.ingest_rejects(spark, sf_small).count()


def test_message_writer_reports_published_counts(spark, sf_small, scratch_dir):
    msgs = ingest.publish_keyed(spark, sf_small)
    counts = write_messages(msgs, os.path.join(scratch_dir, "topics"))
    assert counts == {r["topic"]: r["count"] for r in msgs.groupBy("topic").count().collect()}


def test_checkpoint_root_comes_from_the_session(spark):
    from sluice.session import checkpoint_root

    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")

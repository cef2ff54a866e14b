"""Properties of the ordered scans on random inputs, checked against plain Python:
the as-of lookup against a dictionary replay, sessions against a sequential pass.
Time buckets are made tiny so that carry-ins between buckets are exercised."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import blocks
from sluice.operators.blocks import block_lookup
from sluice.operators.lookup import asof_lookup
from sluice.operators import sessions as session_windows

T0 = dt.datetime(2024, 5, 1)
FACTS = "fid long, k long, t timestamp"
DIMS = "k long, t timestamp, msg long, v string"

keys = st.one_of(st.none(), st.integers(0, 3))
seconds = st.integers(0, 40)
facts_st = st.lists(st.tuples(keys, seconds), max_size=25)
dims_st = st.lists(st.tuples(st.integers(0, 3), seconds, st.integers(0, 5)), max_size=15)


def replay(facts, dims):
    """Process records in arrival order; a version at the same time as a fact first."""
    events = [(t, 0, msg, ("dim", k, f"v{k}-{t}-{msg}")) for k, t, msg in dims]
    events += [(t, 1, 0, ("fact", k, fid)) for fid, (k, t) in enumerate(facts)]
    current, out = {}, {}
    for _, _, _, (kind, k, payload) in sorted(events, key=lambda e: e[:3]):
        if kind == "dim":
            current[k] = payload
        else:
            out[payload] = current.get(k) if k is not None else None
    return out


settings.register_profile("spark", max_examples=12, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(settings.get_profile("spark"))
@given(facts=facts_st, dims=dims_st)
def test_lookup_agrees_with_a_dictionary_replay(spark, facts, dims):
    f = spark.createDataFrame(
        [(i, k, T0 + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(facts)], FACTS)
    # Copies of a version (same msg) are exact duplicates, as in a redelivery.
    rows = [(k, T0 + dt.timedelta(seconds=t), msg, f"v{k}-{t}-{msg}") for k, t, msg in dims]
    d = spark.createDataFrame(rows + rows[:2], DIMS)
    want = replay(facts, dims)
    for strategy in ("scan", "broadcast"):
        got = asof_lookup(f, d, fact_key="k", dim_key="k", fields=["v"], name="found",
                          fact_time="t", dim_time="t", dim_tiebreak="msg",
                          bucket_seconds=3, strategy=strategy, max_bucket_rows=2)
        result = {r["fid"]: (r["found"]["v"] if r["found"] else None) for r in got.collect()}
        assert result == want, strategy
    got = block_lookup(f, d, fact_key=F.col("k"), dim_key=F.col("k"), fields=[F.col("v")], name="found", fact_time=F.col("t"),
                       dim_time=F.col("t"), dim_tiebreak=F.col("msg"), block_rows=2, block_versions=1)
    assert {r["fid"]: (r["found"]["v"] if r["found"] else None) for r in got.collect()} == want


def test_hot_buckets_are_cut_in_time_order(spark):
    from sluice.operators.scan import split_hot_buckets

    rows = [(1, 0, i) for i in range(1000)] + [(2, 0, i) for i in range(10)]
    df = spark.createDataFrame(rows, "k long, b long, pos long")
    out = split_hot_buckets(df, ["k"], "b", F.col("pos"), max_rows=100).collect()
    hot = sorted((r["pos"], r["b"]) for r in out if r["k"] == 1)
    parts = [b for _, b in hot]
    assert parts == sorted(parts)
    sizes = {}
    for b in parts:
        sizes[b] = sizes.get(b, 0) + 1
    assert len(sizes) >= 9 and max(sizes.values()) <= 150
    assert {r["b"] for r in out if r["k"] == 2} == {0}


def sessions(events, gap):
    out = {}
    by_user = {}
    for eid, (u, t) in enumerate(events):
        by_user.setdefault(u, []).append((t, eid))
    for u, evs in by_user.items():
        start, prev = None, None
        for t, eid in sorted(evs):
            if prev is None or t - prev > gap:
                start = t
            out[eid] = start
            prev = t
    return out


@settings(settings.get_profile("spark"))
@given(events=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60)), max_size=30),
       gap=st.integers(1, 8))
def test_sessions_agree_with_a_sequential_pass(spark, events, gap):
    df = spark.createDataFrame(
        [(i, u, T0 + dt.timedelta(seconds=t)) for i, (u, t) in enumerate(events)],
        "eid long, u long, t timestamp")
    got = session_windows.sessions(df, "u", "t", gap, {"n": F.lit(True), "even": F.col("eid") % 2 == 0})
    want = {}
    for eid, start in sessions(events, gap).items():
        user, time = events[eid]
        last, n, even = want.get((user, start), (0, 0, 0))
        want[user, start] = max(last, time), n + 1, even + (eid % 2 == 0)
    seconds = lambda t: int((t - T0).total_seconds())
    result = {(r.u, seconds(r.session_start)): (seconds(r.last_event), r.n, r.even) for r in got.collect()}
    assert result == want


def test_rows_of_a_hot_key_meet_in_many_blocks(spark, monkeypatch):
    facts = spark.range(4000).selectExpr("id", "if(id % 4 = 0, id, 7) AS k", "timestamp_seconds(id) AS t")
    dims = spark.range(500).selectExpr("7 AS k", "timestamp_seconds(id * 8) AS t", "id AS msg", "id AS v")
    sizes = []
    monkeypatch.setattr(blocks, "with_carried", lambda found, carry=blocks.with_carried: sizes.append(carry(found)) or sizes[0])
    got = block_lookup(facts, dims, fact_key=F.col("k"), dim_key=F.col("k"), fields=[F.col("v")], name="found", fact_time=F.col("t"),
                       dim_time=F.col("t"), dim_tiebreak=F.col("msg"), block_rows=500, block_versions=64)
    assert got.where("k = 7 AND found.v != id DIV 8").count() == 0
    assert got.where("k = 7 AND found IS NULL OR k != 7 AND found IS NOT NULL").count() == 0
    largest, in_all = sizes[0].groupBy(blocks.BLOCK).count().agg(F.max("count"), F.sum("count")).first()
    assert largest <= 65 and in_all <= 520


def test_enrichment_plan_stays_in_the_jvm(spark, sf_small):
    from sluice.plans import enrichment as E
    from sluice.sources import tables

    routed = E.route(tables.order_lines(spark, sf_small), tables.user_updates(spark, sf_small),
                     tables.item_updates(spark, sf_small), strategy="scan")
    plan = routed._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    scan = plan.split("FileScan")[1:]
    assert scan and all("ReadSchema" in s for s in scan)

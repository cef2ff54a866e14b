from collections import Counter

from pyspark.sql import functions as F

from sluice.llm.line_dedup import LineRuns, dedup_lines

from .conftest import rows_of

WHITE = " \t\n\x0b\x0c\r"


def expected(rows):
    """Keep a long line only in the document with the smallest id; no id comes first."""
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    owner = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), 1 << 60), rank(doc_id))
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or owner[key(line)] == rank(doc_id)]
        out[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_matches_brute_force(made_up):
    want = expected(rows_of(made_up))
    for batches, fanout in ((1, 3), (5, 2)):
        out = dedup_lines(made_up, batches, fanout)
        assert Counter((r.doc.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == want


def test_empty_table(made_up):
    assert dedup_lines(made_up.limit(0)).count() == 0


def test_runs_are_compacted_and_keep_first_owners(spark, scratch_dir):
    runs = LineRuns(spark, scratch_dir, fanout=2, buckets=4)
    for batch in ([(1, 1, 5), (2, 2, 5)], [(2, 2, 1), (3, 3, 9), (3, 3, 7)], [(4, 4, 1)]):
        runs.add(spark.createDataFrame(batch, "h1 long, h2 long, id long"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert sorted(map(tuple, runs.owners().collect())) == [(1, 1, 5), (2, 2, 5), (3, 3, 7), (4, 4, 1)]


def test_runs_are_read_as_they_lie_when_a_batch_meets_them(spark, scratch_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = LineRuns(spark, scratch_dir)
        for start in (0, 100):
            runs.add(spark.range(start, start + 100).selectExpr("id AS h1", "id AS h2", "id"))
        batch = spark.range(50, 250).selectExpr("id AS h1", "id AS h2", "id").groupBy("h1", "h2").agg(F.min("id").alias("id"))
        for run in runs.runs():
            batch = batch.join(run.hint("merge"), ["h1", "h2"], "left_anti")
        plan = batch._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Bucketed: true") == 2 and plan.count("SortMergeJoin") == 2
        assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1  # those of the batch
        assert batch.count() == 50
        runs.close()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_later_session_goes_on_with_the_runs(spark, scratch_dir):
    first = LineRuns(spark, scratch_dir, fanout=3, buckets=4)
    first.add(spark.createDataFrame([(1, 1, 5), (2, 2, 5)], "h1 long, h2 long, id long"))
    first.add(spark.createDataFrame([(3, 3, 6)], "h1 long, h2 long, id long"))
    first.close()
    assert not [t.name for t in spark.catalog.listTables() if t.name in sum(first.levels, [])]
    later = LineRuns.reopen(spark, scratch_dir)
    later.add(spark.createDataFrame([(2, 2, 1), (4, 4, 7)], "h1 long, h2 long, id long"))
    assert [len(level) for level in later.levels] == [0, 1]
    assert sorted(map(tuple, later.owners().collect())) == [(1, 1, 5), (2, 2, 5), (3, 3, 6), (4, 4, 7)]
    later.close()


def test_very_long_text(spark):
    line = "a line that comes again and again"
    docs = spark.createDataFrame([(1, f"{line}\n" * 200_000), (2, f"{line}\nsomething else here")], "doc_id long, text string")
    got = {r.doc.doc_id: (len(r.text), r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got == {1: (200_000 * (len(line) + 1), 200_001, 0), 2: (len("something else here"), 2, 1)}

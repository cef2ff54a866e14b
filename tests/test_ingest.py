"""The CSV ingest jobs against an independent line-by-line parser written with the
standard library."""

import csv
import datetime as dt
import json
import re
from collections import Counter

import pytest

from sluice.plans import ingest as I
from tests.helpers import duck, norm

ID = re.compile(r"^\s*([+-]?\d+)(?:\.0+)?\s*$")
PLAIN = re.compile(r"^-?\d+$")
DEC = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)$")
TIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$")


class Bad(Exception):
    pass


def p_id(s):
    m = ID.match(s)
    if not m:
        raise Bad
    v = int(m.group(1))
    if not -(2**63) <= v < 2**63:
        raise Bad
    return v


def p_plain(s):
    if not PLAIN.match(s):
        raise Bad
    v = int(s)
    if not -(2**63) <= v < 2**63:
        raise Bad
    return v


def p_dec(s):
    if not DEC.match(s):
        raise Bad
    return float(s)


def p_time(s):
    m = TIME.match(s)
    if not m:
        raise Bad
    y, mo, d, h, mi, se, frac = m.groups()
    ms = int((frac or "").ljust(3, "0")[:3])
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se), ms * 1000,
                           tzinfo=dt.timezone.utc)
    except ValueError:
        raise Bad


def p_text(s):
    return s


def opt(parser, blank=False):
    def f(s):
        if s == "" or (blank and s.strip() == ""):
            return None
        return parser(s)
    return f


LAYOUT = {
    "orders": [p_id, p_id, p_id, p_id, p_text, p_text, p_dec, p_time, p_time],
    "users": [p_id, p_text, p_text, p_text, p_plain, opt(p_plain), opt(p_plain, True), opt(p_id)],
    "items": [p_id, None, p_plain, p_text, p_text, p_text, p_text, p_dec],
}
FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')
LINE = re.compile(rf'^(?:{FIELD.pattern})(?:,(?:{FIELD.pattern}))*$')


def parse(kind, line):
    text = line[:-1] if line.endswith("\r") else line
    if not LINE.match(text):
        raise Bad
    fields = next(csv.reader([text]))
    if text.endswith(","):
        pass
    layout = LAYOUT[kind]
    if len(fields) != len(layout):
        raise Bad
    return [p(f) for p, f in zip(layout, fields) if p is not None]


def brute(base):
    con = duck(base)
    valid = {k: Counter() for k in LAYOUT}
    rejected = Counter()
    for file_name, line_no, line in con.execute("SELECT * FROM file_lines").fetchall():
        kind = file_name.split("-")[0]
        if kind not in LAYOUT or not file_name.endswith(".csv") or line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        try:
            valid[kind][norm((file_name, line_no, *parse(kind, line)))] += 1
        except Bad:
            rejected[(file_name, line_no, line)] += 1
    return valid, rejected


@pytest.fixture(scope="module")
def expected(sf_mid):
    return brute(sf_mid)


@pytest.mark.parametrize("kind", ["orders", "users", "items"])
def test_valid_rows_match_line_parser(spark, sf_mid, expected, kind):
    job = {"orders": I.ingest_orders, "users": I.ingest_users, "items": I.ingest_items}[kind]
    got = Counter(norm(tuple(r)) for r in job(spark, sf_mid).collect())
    assert got == expected[0][kind]


def test_rejects_cover_the_rest(spark, sf_mid, expected):
    rows = I.ingest_rejects(spark, sf_mid).collect()
    assert all(r["reason"] for r in rows)
    assert Counter((r["file_name"], r["line_no"], r["line"]) for r in rows) == expected[1]


def test_publish_counts(spark, sf_mid, expected):
    got = {r["topic"]: r["published"] for r in I.publish_counts(spark, sf_mid).collect()}
    assert got == {k: sum(v.values()) for k, v in expected[0].items()}


def test_lookup_messages_in_publishing_order(spark, sf_mid):
    rows = sorted(I.load_lookup_files(spark, sf_mid).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    topics = [r["topic"] for r in rows]
    assert topics == sorted(topics, key=lambda t: t != "users")
    users = I.ingest_users(spark, sf_mid).orderBy("file_name", "line_no").collect()
    for msg, u in zip(rows, users):
        body = json.loads(msg["payload"])
        assert msg["msg_key"] == str(u["id"])
        assert body == {
            "id": u["id"], "firstName": u["first_name"], "lastName": u["last_name"],
            "emailAddress": u["email_address"], "createdAt": u["created_at"],
            "deletedAt": -1 if u["deleted_at"] is None else u["deleted_at"],
            "mergedAt": -1 if u["merged_at"] is None else u["merged_at"],
            "parentUserId": -1 if u["parent_user_id"] is None else u["parent_user_id"],
        }


def test_order_messages_in_file_order(spark, sf_mid):
    rows = sorted(I.load_order_file(spark, sf_mid).collect(), key=lambda r: r["seq"])
    orders = I.ingest_orders(spark, sf_mid).orderBy("file_name", "line_no").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(orders) + 1))
    for msg, o in zip(rows, orders):
        body = json.loads(msg["payload"])
        assert msg["msg_key"] is None
        assert body["lineItemId"] == o["line_item_id"]
        assert body["createdAt"] == int(o["created_at"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_csv_files_give_the_same_lines_as_the_table(spark, sf_small, scratch_dir):
    from sluice.sources.csv_files import read_lines

    want = sorted(map(tuple, spark.read.parquet(f"{sf_small}/file_lines.parquet").collect()))
    files = {}
    for file_name, _, line in want:
        files.setdefault(file_name, []).append(line + "\n")
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.writelines(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")  # many blocks in a file
    try:
        assert sorted(map(tuple, read_lines(spark, scratch_dir).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_any_length_are_parsed(spark):
    """Long names, many commas, a leap second and two carriage returns, all made up."""
    name, stamp = "x" * 200_000, "2024-05-01 10:00:%s"
    order = '1,2,3,4,"%s",c,4.5,%s,%s'
    lines = [
        order % (name, stamp % "59", stamp % "00"),
        "," * 100_000,
        order % ("n", stamp % "60", stamp % "00"),
        order % ("n", stamp % "01", stamp % "00") + "\r",
        order % ("n", stamp % "01", stamp % "00") + "\r\r",
        order % ('""' * 50_000, stamp % "01", stamp % "00"),
        '"' + name,
    ]
    table = spark.createDataFrame(
        [("orders-001.csv", i, line) for i, line in enumerate(lines, 2)], "file_name string, line_no long, line string"
    )
    from sluice.sources.csv_files import rejected_lines, valid_rows

    valid = {r["line_no"]: r for r in valid_rows(table, "orders").collect()}
    assert sorted(valid) == [2, 5, 7]
    assert valid[2]["item_name"] == name and valid[2]["created_at"] == dt.datetime(2024, 5, 1, 10, 0, 59)
    assert valid[7]["item_name"] == '"' * 50_000
    reasons = {r["line_no"]: r["reason"] for r in rejected_lines(table).collect()}
    assert reasons == {
        3: "expected 9 fields, found 100001", 4: "bad time in created_at", 6: "bad time in paid_at", 8: "malformed quoting",
    }


def test_split_fields_edge_cases(spark):
    from pyspark.sql import functions as F

    from sluice.functions.parsing import raw_fields, unquote

    lines = [',a', 'a,,b', 'a,', '"x, y",z', '"say ""hi""",2', 'a"b,c']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "l string")
           .select(F.transform(raw_fields(F.col("l")), unquote)).collect()]
    assert got == [["", "a"], ["a", "", "b"], ["a", ""], ["x, y", "z"], ['say "hi"', "2"], None]

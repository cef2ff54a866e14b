"""Edge cases of parsing and decoding on small rows built here; every line and payload
is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.sources.csv_files import parse_export
from sluice.sources.topics import decode_rejects, read_topic

UTC = dt.timezone.utc


def lines(spark, file_name, texts):
    rows = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def parsed(spark, file_name, texts, kind):
    return {r["line_no"]: r for r in parse_export(lines(spark, file_name, texts), kind).collect()}


def test_order_lines(spark):
    got = parsed(spark, "orders-001.csv", [
        "invoice,line,user,item,name,cat,price,created,paid",
        "100.0,1.0,1.0,10.0,red widget,widget,4.5,2018-01-02 03:04:05,2018-01-03 00:00:00",
        "100,2,1,11,blue bolt,tool,2,2018-1-2 03:04:05.123456789,2018-01-03 00:00:00",
        "101,3,2,10,red widget,widget,4.5,2018-01-02 03:04:05,",
        "102,4,10.05,10,red widget,widget,4.5,2018-01-02 03:04:05,2018-01-03 00:00:00",
        '103,5,1,10,"widget, red",widget,4.5,2018-01-02 03:04:05,2018-01-03 00:00:00',
        "104,6,42.00,9007199254740993,red widget,widget,4.5,2018-01-02 03:04:05,2018-01-03 00:00:00\r",
        "",
        "105,7, 42 ,10,x,y,free,2018-01-02 03:04:05,2018-01-03 00:00:00",
        "106,8,1,10,x,y,1.5,2018-02-30 03:04:05,2018-01-03 00:00:00",
        "107,9,1,10,x,y,1.5,2018-01-02 03:04:05,2018-01-03 00:00:00,extra",
    ], "orders")
    assert 1 not in got and 8 not in got
    assert got[2]["reason"] is None and (got[2]["invoice_id"], got[2]["user_id"]) == (100, 1)
    assert got[2]["created_at"].replace(tzinfo=UTC) == dt.datetime(2018, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert got[3]["created_at"].microsecond == 123000
    assert got[4]["reason"] and got[5]["reason"]
    assert got[6]["reason"] is None and got[6]["item_name"] == "widget, red"
    assert got[7]["reason"] is None and (got[7]["user_id"], got[7]["item_id"]) == (42, 9007199254740993)
    assert got[9]["reason"] and "price" in got[9]["reason"]
    assert got[10]["reason"] and "created_at" in got[10]["reason"]
    assert got[11]["reason"] and "fields" in got[11]["reason"]


def test_user_lines(spark):
    got = parsed(spark, "users-001.csv", [
        "id,first,last,email,created,deleted,merged,parent",
        "1.0,Ari,Vale,ari@a.example,1500000000000,,,",
        "2,Bo,Reed,bo@a.example,1500000000000,1510000000000,1510000000000,1.0",
        "3,Cy,Moss,cy@a.example,1500000000000,, ,",
        "4,Di,Moss,di@a.example,1500000000000, ,,",
        "5, Ed ,,ed@a.example,1500000000000,,,",
        "6,Fi,Moss,fi@a.example, 1500000000000,,,",
    ], "users")
    assert got[2]["reason"] is None and got[2]["first_name"] == "Ari"
    assert (got[2]["deleted_at"], got[2]["merged_at"], got[2]["parent_user_id"]) == (None, None, None)
    assert got[3]["parent_user_id"] == 1 and got[3]["merged_at"] == 1510000000000
    assert got[4]["reason"] is None and got[4]["merged_at"] is None
    assert got[5]["reason"] and "deleted_at" in got[5]["reason"]
    assert got[6]["reason"] is None and got[6]["first_name"] == " Ed " and got[6]["last_name"] == ""
    assert got[7]["reason"] and "created_at" in got[7]["reason"]


def test_item_lines(spark):
    got = parsed(spark, "items-001.csv", [
        "id,unused,created,adj,cat,mod,name,price",
        "10,x,1400000000000,red,widget,,red widget,5.0",
        "11,x,1400000000000,blue,tool,mini,blue bolt,2.25",
        "12,x,1400000000000,green,tool,,green nut,free",
        "13,x,1400000000000,green,tool,,green nut,",
    ], "items")
    assert got[2]["reason"] is None and got[2]["modifier"] == "" and got[2]["price"] == 5.0
    assert got[3]["reason"] is None
    assert got[4]["reason"] and got[5]["reason"]


def test_payload_decoding(spark):
    good = ('{"id": 7, "createdAt": 1, "adjective": "a", "category": "c", "modifier": "", '
            '"name": "n", "price": 2.5}')
    payloads = [
        good,
        good.replace('"id": 7', '"id": "7"'),
        good.replace('"id": 7', '"id": 7.0'),
        good.replace('"name": "n", ', ""),
        good.replace('"name"', '"Name"'),
        good.replace('"price": 2.5}', '"price": 2.5, "extra": [1, 2]}'),
        good.replace(", ", ",\n  "),
        good.replace('"n"', '"\\u00e9t\\u00e9"'),
        good.replace('"a"', "null"),
        good.replace('"a"', "5"),
        "[1, 2]",
        "",
        good[:30],
    ]
    rows = [("items", i, str(i), p, dt.datetime(2024, 5, 1)) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "topic string, msg_id long, msg_key string, payload string, publish_time timestamp")
    ok = {r["msg_id"]: r for r in read_topic(msgs, "items", with_key=True).collect()}
    bad = {r["msg_id"]: r["reason"] for r in decode_rejects(msgs).collect()}
    assert set(ok) == {0, 5, 6, 7, 8}
    assert set(bad) == {1, 2, 3, 4, 9, 10, 11, 12}
    assert all(bad.values())
    assert ok[7]["name"] == "été" and ok[8]["adjective"] is None and ok[0]["modifier"] == ""


def test_orders_minus_one_reads_as_null(spark):
    payload = ('{"invoiceId": 1, "lineItemId": 2, "userId": -1, "itemId": 3, "itemName": "x", '
               '"itemCategory": "y", "price": 1, "createdAt": 1714521600000, "paidAt": -1}')
    msgs = spark.createDataFrame([("orders", 1, None, payload, dt.datetime(2024, 5, 1))],
                                 "topic string, msg_id long, msg_key string, payload string, publish_time timestamp")
    r = read_topic(msgs, "orders").first()
    assert r["user_id"] is None and r["paid_at"] is None and r["price"] == 1.0
    assert r["created_at"].replace(tzinfo=UTC) == dt.datetime(2024, 5, 1, tzinfo=UTC)


def test_routing_does_not_depend_on_partition_count(spark, sf_small):
    from sluice.plans import enrichment as E
    from sluice.sources import tables

    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            routed = E.route(tables.order_lines(spark, sf_small), tables.user_updates(spark, sf_small),
                             tables.item_updates(spark, sf_small), strategy="scan")
            results.append(sorted(tuple(r) for r in routed.select(
                "msg_id", "status", F.col("user.email_address"), F.col("item.price")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]

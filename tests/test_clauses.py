"""Rules for odd input. The bodies, prices and log lines here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pricebook.functions.jsontext import is_json_object
from pricebook.operators import recovery as rc
from pricebook.operators.flatten import price_attempts
from pricebook.schemas import LANDED
from pricebook.sources.run_log import parse_run_log
from pricebook.sources.tables import read_landed


def price_body(price):
    results = [{"pharmacy": {"id": 1, "name": "P"}, "prices": [{"type": "CASH", "price": price}]}]
    return json.dumps({"data": {"apiV4Prices": {"results": results}}})


def test_text_prices_are_dead_letters(spark):
    rows = [
        (i, 1, i, 1, 5, "d", 30, dt.datetime(2026, 3, 2), 200, price_body(p), None)
        for i, p in enumerate([2.5, "NaN", "Infinity", "-Infinity", "free"])
    ]
    got = price_attempts(spark.createDataFrame(rows, LANDED["price_responses"])).orderBy("response_id").collect()
    assert [r.dead_reason is None for r in got] == [True, False, False, False, False]


def test_prices_beyond_the_column_are_dead_letters(spark):
    rows = [
        (i, 1, i, 1, 5, "d", 30, dt.datetime(2026, 3, 2), 200, price_body(p), None)
        for i, p in enumerate([9999999999.99, 1e10, -1e12, 0])
    ]
    got = price_attempts(spark.createDataFrame(rows, LANDED["price_responses"])).orderBy("response_id").collect()
    assert [r.dead_reason is None for r in got] == [True, False, False, True]
    assert [r.rows[0].price is None for r in got if r.rows] == [False, False]


def test_only_null_or_empty_results_make_a_placeholder(spark):
    found = ["null", "[]", '"none"', "{}", "5", "[{}]"]
    bodies = ['{"data":{"apiV4Prices":{"results":%s}}}' % r for r in found] + ['{"data":{"apiV4Prices":{}}}']
    rows = [(i, 1, i, 1, 5, "d", 30, dt.datetime(2026, 3, 2), 200, b, None) for i, b in enumerate(bodies)]
    got = price_attempts(spark.createDataFrame(rows, LANDED["price_responses"])).orderBy("response_id").collect()
    assert [len(r.rows) if r.rows is not None else None for r in got] == [1, 1, None, None, None, 0, 1]


def test_only_whole_json_objects_are_answers(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1}xyz', '{"a":1},{"b":2}', '{"a":1} {"b":2}', '{"a":1}]xyz', '{"a":1}],[1', '{"a":1},', "[1]", '{"a":', "", None]
    frame = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    got = [r.ok for r in frame.orderBy("i").select(F.coalesce(is_json_object(F.col("body")), F.lit(False)).alias("ok")).collect()]
    assert got == [True, True] + [False] * 10


def test_log_messages_stay_unchanged(spark):
    messages = ["plain", "ends with return\r", "a b", "two\nlines", ""]
    rows = [(1, "info", i, f"2026-03-02 01:02:03,004 - INFO - {m}") for i, m in enumerate(messages)]
    got = parse_run_log(spark.createDataFrame(rows, LANDED["run_log"])).orderBy("line_no").collect()
    assert [r.message for r in got] == messages and {r.level for r in got} == {"INFO"}


def test_landed_times_are_utc_in_any_session(spark, sf0001):
    times = lambda: read_landed(spark, sf0001, "price_responses").agg(F.sum(F.unix_micros("fetched_at"))).first()[0]
    expected = times()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert times() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_planning_a_restart_runs_no_job(spark):
    work = spark.range(1000).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("k"))
    cursors = spark.createDataFrame([(1, True, "5"), (2, False, None)], "run_id bigint, has_cursor boolean, k string")
    spark.sparkContext.setJobGroup("planning", "planning")
    rows = rc.rows_after_cursor(work, cursors, ["k"])
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("other", "other")
    assert "NestedLoop" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {r.run_id: r["count"] for r in rows.groupBy("run_id").count().collect()} == {1: 994, 2: 999}


def test_routing_code_failures_name_their_anchor(spark):
    answer = json.dumps({"data": {"coupon": {"adjudication_info": {"group_id": "G", "bin": "1", "pcn": "P"}}}})
    rows = [
        (i, run, seq, 1, 5, "d", 30, 1, "COUPON", dt.datetime(2026, 3, 2), 200, body, None if body else "ReadTimeout")
        for i, (run, seq, body) in enumerate([(1, 1, None), (1, 2, answer), (1, 3, None), (1, 9000, None), (2, 4, None)])
    ]
    adj = spark.createDataFrame(rows, LANDED["adj_responses"])
    got = rc.anchor_seqs(adj, "adj", adj.where("body is null").select("run_id", "seq"))
    assert {(r.run_id, r.seq): r.anchor_seq for r in got.collect()} == {(1, 1): None, (1, 3): 2, (1, 9000): 2, (2, 4): None}

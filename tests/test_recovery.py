"""Failures, anchors, the deferred retry round and resumes on a made-up crawl."""

from pyspark.sql import functions as F

from helpers import collect
from landed import price_row, prices_body, result, table
from pricebook.operators import recovery as rc
from pricebook.operators.ordering import batch_of, number_rows, seq_bucket

EXC = dict(body=None, error="ReadTimeout", status=None)
HTML = dict(body="<html>502</html>", status=502)


def crawl(spark):
    """Run 1 and run 2 of the price phase; seq i asks for drug i."""
    rows = []
    rid = iter(range(1, 1000))

    def add(run, seq, attempt, body=None, **kw):
        rows.append(price_row(next(rid), body, run=run, seq=seq, attempt=attempt, drug_id=seq, **kw))

    add(1, 1, 1, prices_body([result(5, [("COUPON", 1.0)]), result(6, [("COUPON", 2.0)])]))
    add(1, 2, 1, **EXC)
    add(1, 2, 2, **HTML)
    add(1, 3, 1, **EXC)
    add(1, 3, 2, **EXC)
    add(1, 4, 1, prices_body([]))
    add(1, 5, 1, **EXC)
    add(1, 5, 2, **EXC)
    add(1, 6, 1, **EXC)
    add(1, 6, 2, prices_body([result(8, [("CASH", 4.0)])]))
    add(1, 7, 1, **EXC)
    add(1, 7, 2, **EXC)
    add(1, 2, 3, prices_body([result(7, [("COUPON", 3.0)])]))
    add(1, 5, 3, {"data": {"apiV4Prices": None}})
    add(1, 7, 3, prices_body([result(9, [("GOLD", 5.0)])]))
    add(2, 1, 1, **EXC)
    add(2, 1, 2, **EXC)
    add(2, 2, 1, prices_body([result(11, [("COUPON", 7.0)])]))
    add(2, 1, 3, prices_body([result(10, [("COUPON", 6.0)])]))
    return table(spark, "price_responses", rows + rows[:3])  # a few rows land twice


def test_failure_records(spark):
    got = sorted(collect(rc.failure_records(crawl(spark), "prices").select("run_id", "seq", "error")))
    assert got == [(1, 2, None), (1, 3, "ReadTimeout"), (1, 5, "ReadTimeout"),
                   (1, 7, "ReadTimeout"), (2, 1, "ReadTimeout")]


def test_carry_last_success(spark):
    got = sorted(collect(rc.carry_last_success(crawl(spark)).select(
        "run_id", "seq", "anchor_seq", "anchor_result_pos", "anchor_offer_pos",
        "anchor_pharmacy_id", "anchor_type", "anchor_price")), key=repr)
    assert got == sorted([
        (1, 2, 1, 1, 0, 6, "COUPON", 2.0),
        (1, 3, 1, 1, 0, 6, "COUPON", 2.0),
        (1, 5, 4, None, None, None, "COUPON", None),
        (1, 7, 4, None, None, None, "COUPON", None),
        (2, 1, None, None, None, None, None, None),
    ], key=repr)


def test_group_and_locate(spark):
    responses = crawl(spark)
    anchored = rc.carry_last_success(responses)
    groups = sorted(collect(rc.group_failures(anchored).select("run_id", "group_no", "member_no", "seq")))
    assert groups == [(1, 1, 1, 2), (1, 1, 2, 3), (1, 2, 1, 5), (1, 2, 2, 7), (2, 1, 1, 1)]
    located = sorted(collect(rc.locate_anchors(anchored, rc.run_output(responses))), key=repr)
    assert located == sorted([(1, 1, 1, 0, 1, "unique"), (1, 4, None, None, 0, "missing")], key=repr)


def test_merge_retry_round(spark):
    got = sorted(collect(rc.merge_retry_round(crawl(spark), "prices").select(
        "run_id", "seq", "outcome", "recovered_rows")))
    assert got == [(1, 2, "recovered", 1), (1, 3, "failed", 0), (1, 5, "dead_letter", 0),
                   (1, 7, "recovered", 1), (2, 1, "recovered", 1)]


def test_splice_recovered(spark):
    got = collect(rc.splice_recovered(crawl(spark)).orderBy("run_id", "row_no").select(
        "run_id", "row_no", "seq", "attempt", "result_pos", "offer_pos", "is_recovered", "anchor_status"))
    assert got == [
        (1, 1, 1, 1, 0, 0, False, None),
        (1, 2, 1, 1, 1, 0, False, None),
        (1, 3, 2, 3, 0, 0, True, "unique"),
        (1, 4, 4, 1, None, None, False, None),
        (1, 5, 6, 2, 0, 0, False, None),
        (1, 6, 7, 3, 0, 0, True, "missing"),
        (2, 1, 1, 3, 0, 0, True, "none"),
        (2, 2, 2, 1, 0, 0, False, None),
    ]


def test_drop_replayed_rows(spark):
    rows = [
        price_row(1, prices_body([result(5, [("COUPON", 1.0)]), result(6, [("COUPON", 2.0)])]),
                  run=1, seq=1),
        price_row(2, prices_body([result(6, [("COUPON", 2.0)])]), run=2, seq=1),
        price_row(3, prices_body([result(5, [("COUPON", 1.0)])]), run=2, seq=2, drug_id=2),
    ]
    got = sorted(collect(rc.drop_replayed_rows(table(spark, "price_responses", rows)).select(
        "run_id", "response_id", "pharmacy_id")))
    assert got == [(1, 1, 5), (2, 2, 6), (2, 3, 5)]


def test_rows_after_cursor_first_and_last(spark):
    work = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "seq bigint, k string")
    cursors = spark.createDataFrame(
        [(10, True, "a"), (11, False, None), (12, True, "c"), (13, True, "zz")],
        "run_id bigint, has_cursor boolean, k string")
    first = sorted(collect(rc.rows_after_cursor(work, cursors, ["k"], "first").select("run_id", "k")))
    assert [k for r, k in first if r == 10] == ["a", "b", "c"]
    last = collect(rc.rows_after_cursor(work, cursors, ["k"], "last").where("run_id = 10").select("k"))
    assert last == [("c",)]
    assert [k for r, k in first if r == 11] == ["a", "a", "b", "c"]
    assert [k for r, k in first if r == 12] == []
    assert sorted(k for r, k in first if r == 13) == ["a", "a", "b", "c"]


def test_number_rows_across_buckets_and_batches(spark):
    df = spark.range(1, 251).select((F.col("id") * 7 % 251).alias("seq"), F.lit(1).alias("p"))
    numbered = number_rows(df, ["p"], [F.col("seq")], seq_bucket("seq", 16))
    got = collect(numbered.orderBy("seq").select("seq", "row_no"))
    assert [r for _, r in got] == list(range(1, 251))
    batches = numbered.groupBy(batch_of(F.col("row_no")).alias("b")).count().orderBy("b")
    assert collect(batches) == [(0, 100), (1, 100), (2, 50)]


def test_number_rows_two_level_offsets(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 13 % 1000).alias("b"), F.lit(1).alias("p"))
    numbered = number_rows(df, [], [F.col("a"), F.col("b")], F.struct("a", F.floor(F.col("b") / 100)),
                           coarse=lambda s: F.floor(s.getField("a") / 4))
    got = collect(numbered.orderBy("a", "b").select("row_no"))
    assert [r[0] for r in got] == list(range(1, 1001))

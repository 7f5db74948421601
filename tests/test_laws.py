"""Laws the tables obey on real landed data."""

import pytest
from pyspark.sql import functions as F

from pricebook.operators import prices as pr
from pricebook.plans import catalog, monitoring, price_book, recovery
from pricebook.sources.tables import Landing


@pytest.fixture(params=["sf0.01", "odd"])
def sf(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_listed_names_are_the_requested_names(spark, sf):
    listed = catalog.listed_names(spark, sf).where("drug_name IS NOT NULL").select("drug_name")
    asked = Landing(spark, sf).info_responses.select("drug_name")
    assert listed.distinct().exceptAll(asked.distinct()).count() == 0
    assert asked.distinct().exceptAll(listed.distinct()).count() == 0


def test_pending_and_answered_partition_the_work(spark, sf):
    book = price_book.price_book(spark, sf)
    work = pr.coupon_rows(book).where("pharmacy_id IS NOT NULL").select(*pr.ADJ_KEY).distinct()
    pending = recovery.pending_work(spark, sf)
    answered = work.join(pending, pr.ADJ_KEY, "left_anti")
    assert pending.join(work, pr.ADJ_KEY, "left_anti").count() == 0
    assert pending.count() + answered.count() == work.count()


def test_one_adj_row_per_answered_or_pharmacyless_coupon_row(spark, sf):
    book = price_book.price_book(spark, sf)
    adj = price_book.adjudication(spark, sf)
    pending = recovery.pending_work(spark, sf)
    coupons = pr.coupon_rows(book)
    answered = coupons.join(pending, pr.ADJ_KEY, "left_anti")
    assert adj.count() <= coupons.count()
    assert adj.select("drug_id", "drug_name", "qty", "result_pos", "offer_pos").exceptAll(
        answered.select("drug_id", "drug_name", "qty", "result_pos", "offer_pos")).count() == 0


def test_splice_loses_no_row(spark, sf):
    spliced = recovery.splice_recovered(spark, sf)
    per_run = {r.run_id: (r.n, r.rec, r.top) for r in spliced.groupBy("run_id").agg(
        F.count("*").alias("n"), F.count_if("is_recovered").alias("rec"),
        F.max("row_no").alias("top")).collect()}
    outcome = recovery.merge_retry_round(spark, sf).where("phase = 'prices'")
    recovered = {r.run_id: r.n for r in outcome.groupBy("run_id").agg(
        F.sum("recovered_rows").alias("n")).collect()}
    from pricebook.operators.recovery import run_output

    original = {r.run_id: r.n for r in run_output(Landing(spark, sf).price_responses)
                .groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    for run, (n, rec, top) in per_run.items():
        assert n == top
        assert rec == recovered.get(run, 0)
        assert n - rec == original.get(run, 0)


def test_completeness_counts_add_up(spark, sf):
    for r in monitoring.stage_completeness(spark, sf).collect():
        assert r.done + r.failed + r.pending == r.expected
        assert r.complete == (r.failed + r.pending == 0)


def test_upsert_law(spark, sf):
    merged = price_book.upsert_price_book(spark, sf)
    whole = price_book.price_book(spark, sf)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_one_log_line_per_failure_record(spark, sf):
    lines = recovery.failure_log_rows(spark, sf)
    records = recovery.failure_records(spark, sf)
    assert lines.count() == records.count()
    assert lines.where("message NOT LIKE 'Request failed at row %'").count() == 0
    assert lines.select("phase", "run_id", "seq").exceptAll(
        records.select("phase", "run_id", "seq")).count() == 0

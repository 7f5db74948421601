"""Streaming loaders: restart-safe, once per landed row, equal to the batch answer."""

import os

import pyarrow.parquet as pq

from landed import at, price_row, prices_body, result, table
from helpers import assert_same_rows
from pricebook.operators import prices as pr
from pricebook.operators.runlog import run_progress
from pricebook.plans import streams
from pricebook.sources.tables import Landing


def split_landing(src_dir: str, dst_dir: str, name: str, parts: int = 2) -> list[str]:
    """Copy one landed table into ``parts`` files; return the part paths (not yet placed)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i}-{name}.parquet.stage")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def place(stage_path: str, dst_dir: str, name: str, i: int) -> None:
    os.rename(stage_path, os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet"))


def run_twice(spark, sf0001, scratch_dir, name, job):
    landing = os.path.join(scratch_dir, "landing")
    parts = split_landing(sf0001, landing, name)
    state = os.path.join(scratch_dir, "state")
    place(parts[0], landing, name, 0)
    first = job(spark, landing, state).count()
    place(parts[1], landing, name, 1)
    return first, job(spark, landing, state)


def test_price_answers_restart(spark, sf0001, scratch_dir):
    first, out = run_twice(spark, sf0001, scratch_dir, "price_responses", streams.stream_price_answers)
    want = pr.answer_price_rows(Landing(spark, sf0001).price_responses)
    assert 0 < first < out.count()
    assert_same_rows(out.toPandas(), want.toPandas())


def test_price_book_upsert_restart(spark, sf0001, scratch_dir):
    _, out = run_twice(spark, sf0001, scratch_dir, "price_responses", streams.stream_price_book_upsert)
    want = pr.price_book(Landing(spark, sf0001).price_responses)
    assert_same_rows(out.toPandas(), want.toPandas())


def test_run_progress_restart(spark, sf0001, scratch_dir):
    _, out = run_twice(spark, sf0001, scratch_dir, "run_log", streams.stream_run_progress)
    want = run_progress(Landing(spark, sf0001).run_log)
    assert_same_rows(out.toPandas(), want.toPandas())


def test_adj_and_info_streams_once_per_answer(spark, sf0001, scratch_dir):
    adj = streams.stream_adj_answers(spark, sf0001, os.path.join(scratch_dir, "adj"))
    assert adj.count() == adj.select("response_id").distinct().count()
    info = streams.stream_info_answers(spark, sf0001, os.path.join(scratch_dir, "info"))
    assert info.count() == info.select("response_id").distinct().count()


def test_adj_and_info_streams_restart(spark, sf0001, scratch_dir):
    for table, job in [("adj_responses", streams.stream_adj_answers), ("info_responses", streams.stream_info_answers)]:
        _, out = run_twice(spark, sf0001, os.path.join(scratch_dir, table), table, job)
        whole = job(spark, sf0001, os.path.join(scratch_dir, f"{table}-whole"))
        assert_same_rows(out.toPandas(), whole.toPandas())


def test_price_book_keeps_the_newest_answer(spark, scratch_dir):
    """A late row loses, a newer dead letter removes rows, and a row that lands again changes nothing."""
    body = lambda price: prices_body([result(5, [("CASH", price)])])
    batches = [
        [price_row(1, body(1.0), t=at(9)), price_row(2, body(2.0), drug_id=2), price_row(3, body(3.0), drug_id=3)],
        [price_row(4, body(9.0), t=at(5)), price_row(5, {"data": {}}, drug_id=2), price_row(6, body(4.0), drug_id=3)],
        [price_row(1, body(1.0), t=at(9)), price_row(3, body(3.0), drug_id=3)],
    ]
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    for rows in batches:
        table(spark, "price_responses", rows).write.mode("append").parquet(f"{landing}/price_responses.parquet")
        book = streams.stream_price_book_upsert(spark, landing, state)
    assert {r.drug_id: float(r.price) for r in book.collect()} == {1: 1.0, 3: 4.0}


def test_coupons_wait_for_their_codes(spark, sf0001, scratch_dir):
    """Codes and prices land in turns; in the end the book holds every coupon that has codes."""
    landing, state = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    codes, prices = (split_landing(sf0001, landing, n) for n in ("adj_responses", "price_responses"))
    counts = []
    for i in (0, 1):
        place(codes[1 - i], landing, "adj_responses", i)
        counts.append(streams.stream_coupon_book(spark, landing, state).count())
        place(prices[i], landing, "price_responses", i)
        out = streams.stream_coupon_book(spark, landing, state)
        counts.append(out.count())
    assert counts[0] == 0 < counts[1] <= counts[3]
    whole = Landing(spark, sf0001)
    book = pr.price_book(whole.price_responses)
    key = ["drug_id", "drug_name", "qty", "result_pos", "offer_pos"]
    want = pr.adjudicate(book, whole.adj_responses).where("pharmacy_id is not null").drop("type")
    want = want.join(book.select(*key, "pharmacy_name", "price"), key).select(*out.columns)
    assert_same_rows(out.toPandas(), want.toPandas())

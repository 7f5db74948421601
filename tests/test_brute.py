"""Spark's answers equal a row-by-row Python statement of the rules (tests/brute.py)."""

import pytest

import brute
from helpers import assert_same_rows
from pricebook.plans import catalog, price_book, recovery

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def sf(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_load_prices(spark, sf):
    assert_same_rows(price_book.price_book(spark, sf).toPandas(), brute.load_prices(sf))


def test_flatten_combos(spark, sf):
    assert_same_rows(catalog.flatten_combos(spark, sf).toPandas(), brute.flatten_combos(sf))


def test_lookup_ignore_case(spark, sf):
    assert_same_rows(catalog.lookup_ignore_case(spark, sf).toPandas(), brute.lookup_ignore_case(sf))


def test_split_outcomes(spark, sf):
    assert_same_rows(recovery.split_outcomes(spark, sf).toPandas(), brute.split_outcomes(sf))


def test_dead_letter_report(spark, sf):
    got = recovery.dead_letter_report(spark, sf).drop("reason").toPandas()
    assert_same_rows(got, brute.dead_letters(sf))


def test_carry_last_success(spark, sf):
    assert_same_rows(recovery.carry_last_success(spark, sf).toPandas(), brute.carry_last_success(sf))


def test_merge_retry_round(spark, sf):
    assert_same_rows(recovery.merge_retry_round(spark, sf).toPandas(), brute.merge_retry_round(sf))


def test_drop_replayed_rows(spark, sf):
    assert_same_rows(recovery.drop_replayed_rows(spark, sf).toPandas(), brute.drop_replayed_rows(sf))


def test_resume_after(spark, sf):
    assert_same_rows(recovery.resume_after(spark, sf).toPandas(), brute.resume_after(sf))


def test_restart_adj_phase(spark, sf):
    assert_same_rows(recovery.restart_adj_phase(spark, sf).toPandas(), brute.restart_adj_phase(sf))


def test_request_log_rows(spark, sf):
    assert_same_rows(price_book.request_log_rows(spark, sf).toPandas(), brute.request_log_rows(sf))


def test_stream_and_append_equal_every_answer(spark, sf):
    want = price_book.append_stage(spark, sf).toPandas()
    rows = brute.answer_rows(sf)
    cols = list(want.columns)
    import pandas as pd

    assert_same_rows(want, pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols))


def test_upsert_equals_load_prices(spark, sf):
    assert_same_rows(price_book.upsert_price_book(spark, sf).toPandas(), brute.load_prices(sf))


def test_splice_recovered(spark, sf):
    assert_same_rows(recovery.splice_recovered(spark, sf).toPandas(), brute.splice_recovered(sf))


def test_last_written_row(spark, sf):
    assert_same_rows(recovery.last_written_row(spark, sf).toPandas(), brute.last_written_row(sf))


def test_export_in_source_order(spark, sf):
    assert_same_rows(catalog.export_in_source_order(spark, sf).toPandas(),
                     brute.export_in_source_order(sf))


def test_restart_price_phase(spark, sf):
    assert_same_rows(recovery.restart_price_phase(spark, sf).toPandas(), brute.restart_price_phase(sf))


def test_stage_completeness(spark, sf):
    from pricebook.sources.listing import listing_span_names

    pages = brute.records(brute.load(sf, "listing_pages"))
    listed = [n for p in pages if p["status"] == 200 for n in listing_span_names(p["html"])]
    from pricebook.plans import monitoring

    assert_same_rows(monitoring.stage_completeness(spark, sf).toPandas(),
                     brute.stage_completeness(sf, listed))


def test_stage_row_counts(spark, sf):
    from pricebook.plans import monitoring

    assert_same_rows(monitoring.stage_row_counts(spark, sf).toPandas(), brute.stage_row_counts(sf))


def test_check_cursor(spark, sf):
    assert_same_rows(recovery.check_cursor(spark, sf).toPandas(), brute.check_cursor(sf))


def test_build_price_book(spark, sf):
    got = price_book.build_price_book(spark, sf).toPandas()
    assert_same_rows(got, brute.build_price_book_adj(sf))


def test_retry_effectiveness(spark, sf):
    import pandas as pd

    m = brute.merge_retry_round(sf)
    want = m.groupby(["phase", "run_id"]).apply(lambda g: pd.Series({
        "failures": len(g), "recovered": int((g.outcome == "recovered").sum()),
        "dead_letter": int((g.outcome == "dead_letter").sum()),
        "failed": int((g.outcome == "failed").sum()), "recovered_rows": int(g.recovered_rows.sum()),
    }), include_groups=False).reset_index()
    assert_same_rows(recovery.retry_effectiveness(spark, sf).toPandas(), want)


def test_explode_quantities(spark, sf):
    import pandas as pd

    rows = [t[1:] for t in brute.combos_exploded_in_order(sf)]
    want = pd.DataFrame(rows, columns=["concept_id", "drug_id", "drug_name", "generic_status", "form",
                                       "dosage", "qty", "form_pos", "dosage_pos", "qty_pos"])
    assert_same_rows(catalog.explode_quantities(spark, sf).toPandas(), want)
    assert_same_rows(catalog.load_combos(spark, sf).toPandas(), want)


def test_price_requests(spark, sf):
    import pandas as pd

    rows = [t[1:] for t in brute.combos_exploded_in_order(sf) if t[7] is not None]
    want = pd.DataFrame([(c, fp, dp, qp, d, n, q, float(q), True, "{}", "POPULARITY", "DESKTOP")
                         for c, d, n, _g, _f, _do, q, fp, dp, qp in rows],
                        columns=["concept_id", "form_pos", "dosage_pos", "qty_pos", "drug_id", "drug",
                                 "quantity", "quantity_float", "include_drug_notices",
                                 "attribution_params", "sort_type", "platform"])
    assert_same_rows(price_book.price_requests(spark, sf).toPandas(), want)


def test_build_catalog(spark, sf):
    import pandas as pd
    from pricebook.sources.listing import listing_span_names

    pages = brute.records(brute.load(sf, "listing_pages"))
    listed = {n for p in pages if p["status"] == 200 for n in listing_span_names(p["html"])}
    members = {(i, n) for n, i, _ in brute.info_rows(sf) if n in listed and i is not None}
    rows = [t[1:] for t in brute.combos_exploded_in_order(sf) if (t[1], t[3]) in members]
    want = pd.DataFrame(rows, columns=["concept_id", "drug_id", "drug_name", "generic_status", "form",
                                       "dosage", "qty", "form_pos", "dosage_pos", "qty_pos"])
    assert_same_rows(catalog.build_catalog(spark, sf).toPandas(), want)


def test_info_requests(spark, sf):
    import pandas as pd
    from pricebook.sources.listing import listing_span_names
    from test_functions import python_slug

    pages = brute.records(brute.load(sf, "listing_pages"))
    listed = sorted({n for p in pages if p["status"] == 200 for n in listing_span_names(p["html"])
                     if n is not None})
    want = pd.DataFrame([(n, python_slug(n), None, None) for n in listed],
                        columns=["drug_name", "drug", "form", "dosage"])
    assert_same_rows(catalog.info_requests(spark, sf).toPandas(), want)


def test_coupon_requests(spark, sf):
    import pandas as pd

    combos = [("combos", n, i, 30, 3, "DESKTOP", None, None) for n, i, _ in brute.info_rows(sf)]
    book = brute.records(brute.load_prices(sf))
    adj = [("adj", r["drug_name"], r["drug_id"], r["qty"], r["pharmacy_id"], "DESKTOP", r["result_pos"],
            r["offer_pos"]) for r in book if r["type"] == "COUPON" and r["pharmacy_id"] is not None]
    want = pd.DataFrame(combos + adj, columns=["phase", "drug_name", "drug_id", "quantity", "pharmacy_id",
                                               "platform", "result_pos", "offer_pos"])
    assert_same_rows(price_book.coupon_requests(spark, sf).toPandas(), want)


def test_rewrite_stage_equals_cleaned_info(spark, sf):
    from helpers import duckdb_frame
    from pricebook.plans.oracles import LOAD_DRUG_INFO

    assert_same_rows(catalog.rewrite_stage(spark, sf).toPandas(), duckdb_frame(sf, LOAD_DRUG_INFO))


def test_parse_run_log(spark, sf):
    from pricebook.plans import monitoring

    assert_same_rows(monitoring.parse_run_log(spark, sf).toPandas(), brute.parse_run_log(sf))


def test_stream_adj_answers(spark, sf, scratch_dir):
    from pricebook.plans import streams

    got = streams.stream_adj_answers(spark, sf, scratch_dir).toPandas()
    assert_same_rows(got, brute.adj_answers(sf))


def test_stream_info_answers(spark, sf, scratch_dir):
    from pricebook.plans import streams

    got = streams.stream_info_answers(spark, sf, scratch_dir).toPandas()
    assert_same_rows(got, brute.info_answers(sf))

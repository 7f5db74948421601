"""Listing pages, crawler logs and stage files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import collect
from pricebook.operators.runlog import last_request_params, run_completed
from pricebook.schemas import ADJ_ROW_DDL, INFO_DDL
from pricebook.sources.listing import extract_listing_names, listing_span_names
from pricebook.sources.run_log import parse_run_log
from pricebook.sources.stage_files import (
    read_current,
    read_stage_csv,
    union_csv_directory,
    write_new_version,
    write_stage_csv,
)

# Made-up listing markup with the quirks of real pages.
PAGE = (
    '<html><body><div class="hdr"><span>Menu</span></div>'
    '<div class="col allDrugs-list"><div id="desktop-all-drugs-container"><ul>'
    "<li><a><span>Alpha</span></a>"
    "<li><a><span>B &amp; C<sup>®</sup></span></a>"
    "<li><a><span><b>Bold</b></span></a>"
    "<li><div><span> Spaced  </span></div>"
    "<li><a><span>Alpha</span></a></ul></div>"
    '<div id="mobile-all-drugs-container"><span>Alpha</span></div></div>'
    '<div id="desktop-all-drugs-container"><span>Outside</span></div>'
    "</body></html>"
)


def test_listing_span_names():
    assert listing_span_names(PAGE) == ["Alpha", "B & C", None, " Spaced  ", "Alpha"]
    assert listing_span_names(None) == []


def test_extract_listing_names_skips_non_200(spark):
    pages = spark.createDataFrame(
        [(1, PAGE, 200), (2, "<html>Access denied</html>", 503), (3, PAGE, 200)],
        "page_id bigint, html string, status int",
    )
    got = collect(extract_listing_names(pages).orderBy("page_id", "pos"))
    assert [r[:2] for r in got] == [(1, i) for i in range(5)] + [(3, i) for i in range(5)]


LOG = [
    (1, "prices", 1, "2024-01-01 00:00:07,179 - INFO - Starting prices run"),
    (1, "prices", 2, '2024-01-01 00:00:08,000 - INFO - Request parameters: {"drug_id": 7, '
                     '"drug_name": "A - B", "qty": 30}'),
    (1, "prices", 3, "2024-01-01 00:00:09,000 - ERROR - Request failed at row 1. Error: x"),
    (1, "prices", 4, "Traceback (most recent call last):"),
    (2, "prices", 1, '2024-01-02 00:00:00,000 - INFO - Request parameters: {"drug_id": 8, '
                     '"drug_name": "C", "qty": null}'),
    (2, "prices", 2, "2024-01-02 00:00:01,000 - INFO - Scraping process completed."),
    (3, "adj", 1, "2024-01-03 00:00:00,000 - INFO - Scraping process completed."),
    (3, "adj", 2, '2024-01-03 00:00:01,000 - INFO - Request parameters: {"drug_id": 9, '
                  '"drug_name": "D", "qty": 1, "pharmacy_id": 4, "type": "COUPON"}'),
]


def log_df(spark):
    return spark.createDataFrame(LOG, "run_id bigint, phase string, line_no bigint, line string")


def test_parse_run_log(spark):
    rows = {(r.run_id, r.line_no): r for r in parse_run_log(log_df(spark)).collect()}
    first = rows[(1, 2)]
    assert first.ts == dt.datetime(2024, 1, 1, 0, 0, 8)
    assert (first.level, first.is_request, first.drug_id, first.drug_name, first.qty) == (
        "INFO", True, 7, "A - B", 30)
    trace = rows[(1, 4)]
    assert (trace.ts, trace.level, trace.message, trace.is_request) == (
        None, None, "Traceback (most recent call last):", False)


def test_run_completed_and_cursor(spark):
    done = {r.run_id: (r.n_lines, r.completed) for r in run_completed(log_df(spark)).collect()}
    assert done == {1: (4, False), 2: (2, True), 3: (2, False)}
    cursors = {r.run_id: r for r in last_request_params(log_df(spark)).collect()}
    assert cursors[1].has_cursor and cursors[1].drug_id == 7
    assert not cursors[2].has_cursor and cursors[2].drug_id is None
    assert cursors[3].has_cursor and (cursors[3].pharmacy_id, cursors[3].type) == (4, "COUPON")


def test_stage_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up rows with awkward text.
    rows = [
        ('Name, "quoted"\nline', 1, 30, 5, "G1", "009031", "NA", "COUPON", 0, 1),
        ("Née", 2, None, None, None, None, "None", "COUPON", None, None),
        ("  Outer spaces\u00a0 ", 3, 1, 2, " G ", "0", "", "COUPON", 1, 0),
    ]
    df = spark.createDataFrame(rows, ADJ_ROW_DDL)
    path = os.path.join(scratch_dir, "adj.csv")
    write_stage_csv(df, path)
    back = read_stage_csv(spark, path, ADJ_ROW_DDL)
    # An empty field reads back as null, also for empty text.
    want = [tuple(None if v == "" else v for v in r) for r in collect(df)]
    assert sorted(collect(back), key=repr) == sorted(want, key=repr)
    with pytest.raises(FileNotFoundError):
        read_stage_csv(spark, os.path.join(scratch_dir, "missing.csv"), ADJ_ROW_DDL)


def test_union_csv_directory_aligns_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(os.path.join(folder, "nested"))
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("drug_name,drug_id,drug_class,sub_name,schedule,description,image_url\n"
                'A,1,C,s,2,"two\nlines",u\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("image_url,description,schedule,sub_name,drug_class,drug_id,drug_name\nv,d,,t,K,2,B\n"
                "v,d,,t,K,2,B\n")
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("drug_name,drug_id,drug_class,sub_name,schedule,description\nC,3,X,,1,e\n")
    with open(os.path.join(folder, "nested", "d.csv"), "w") as f:
        f.write("drug_name\nIgnored\n")
    got = sorted(collect(union_csv_directory(spark, folder, INFO_DDL)), key=repr)
    assert got == sorted([
        ("A", 1, "C", "s", 2, "two\nlines", "u"),
        ("B", 2, "K", "t", None, "d", "v"),
        ("B", 2, "K", "t", None, "d", "v"),
        ("C", 3, "X", None, 1, "e", None),
    ], key=repr)


def test_versions_switch_in_one_step(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    old = write_new_version(spark.range(3), table)
    assert read_current(spark, table).count() == 3
    write_new_version(spark.range(5).where(F.col("id") > 0), table)
    assert read_current(spark, table).count() == 4
    assert spark.read.parquet(old).count() == 3


def test_listing_requests(spark):
    from pricebook.operators.worklists import listing_requests

    prefixes = spark.createDataFrame([(c,) for c in "abc"], "prefix string")
    got = sorted(collect(listing_requests(prefixes, "https://example.test/drugs/")))
    assert got == [("a", "https://example.test/drugs/a"), ("b", "https://example.test/drugs/b"),
                   ("c", "https://example.test/drugs/c")]

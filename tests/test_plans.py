"""Plan checks: Python runs only where needed, scans read only what is used."""

import pytest

from pricebook.plans import catalog, price_book


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_where_needed(spark, sf0001):
    assert "ArrowEvalPython" in plan_text(catalog.listed_names(spark, sf0001))


def test_price_scan_reads_only_used_columns(spark, sf0001):
    df = price_book.coupon_price_lookup(spark, sf0001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan parquet" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema:"):]
        assert "status" not in schema
        assert "PushedFilters: [IsNotNull(body), IsNull(error)]" in line

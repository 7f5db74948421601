from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricebook.functions import (
    coerce_numeric,
    is_json_object,
    json_string_literal,
    keep_non_numeric,
    normalize_id,
    request_params_json,
    round_price,
    slugify,
    strip_html_tags,
)


def one_col(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


SLUG_CASES = [
    ("Zelto / Citric Acid / Sodium Mix", "Zelto-Citric-Acid-Sodium-Mix"),
    ("Aurovela 24 FE", "Aurovela-24-FE"),
    ("Varnol (Quix)", "Varnol-Quix"),
    ("Tremo FE 1.5 / 30", "Tremo-FE-1.5-30"),
    ("B & O Drops", "B-&-O-Drops"),
    ("/Alpha ( ) /", "-Alpha"),
    ("  Név Kft. ", "Név Kft."),
    ("a--b---", "a-b"),
]


def test_slugify_cases(spark):
    got = one_col(spark, [c for c, _ in SLUG_CASES], "string", slugify)
    assert got == [e for _, e in SLUG_CASES]


def python_slug(name: str) -> str:
    """The slug rule stated plainly, for comparison."""
    s = name.strip()
    s = s.replace(" ", "-").replace("/", "-").replace("(", "").replace(")", "")
    while "--" in s:
        s = s.replace("--", "-")
    return s[:-1] if s.endswith("-") else s


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" /()-ab.&  \tÉ\x1c", max_size=12), min_size=1, max_size=20))
def test_slugify_matches_rule(spark, names):
    got = one_col(spark, names, "string", slugify)
    assert got == [python_slug(n) for n in names]
    for slug in got:
        assert not any(c in slug for c in " /()")


def test_strip_html_tags(spark):
    values = ["<p>A &amp; B</p><br>C", "1 < 2 and 3 > 2", "<>", None, "a<b\nc>d", "no tags"]
    got = one_col(spark, values, "string", strip_html_tags)
    assert got == ["A &amp; BC", "1  2", "<>", None, "ad", "no tags"]


def test_round_price_half_even_on_binary_value(spark):
    values = [2.675, 2.665, 0.125, 0.375, 1.005, None, 3.0]
    got = one_col(spark, values, "double", round_price)
    want = [Decimal("2.67"), Decimal("2.67"), Decimal("0.12"), Decimal("0.38"), Decimal("1.00"), None,
            Decimal("3.00")]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_price_matches_python_round(spark, values):
    got = one_col(spark, values, "double", round_price)
    assert got == [Decimal(f"{round(v, 2):.2f}") for v in values]


def test_coerce_numeric(spark):
    values = ["9.21", "No Price Found", " 9.21", "1e2", "", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(coerce_numeric(F.col("t")), keep_non_numeric(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("9.21"), None), (None, "No Price Found"), (None, " 9.21"),
        (Decimal("100.00"), None), (None, ""), (None, None)]


def test_normalize_id(spark):
    values = ["3.0", "3", "015", "", "abc", "3.5", None]
    got = one_col(spark, values, "string", normalize_id)
    assert got == [3, 3, 15, None, None, None, None]


def test_is_json_object(spark):
    values = ['{"a":1}', '{"a":1', "[1]", "<html></html>", "", None, "null", ' {"b": {}} ']
    got = one_col(spark, values, "string", is_json_object)
    assert got == [True, False, False, False, False, False, False, True]


def test_request_params_json(spark):
    # Made-up requests, for the log format only.
    rows = [(7, "A - B", 30), (8, "Née 😀", None), (None, 'Q"x\\', 1)]
    df = spark.createDataFrame(rows, "drug_id bigint, drug_name string, qty bigint")
    params = request_params_json([
        ("drug_id", F.col("drug_id"), "number"),
        ("drug_name", F.col("drug_name"), "string"),
        ("qty", F.col("qty"), "number"),
    ])
    got = [r[0] for r in df.select(params).collect()]
    import json

    want = [json.dumps({"drug_id": a, "drug_name": b, "qty": c}) for a, b, c in rows]
    assert got == want


def test_json_string_literal_null(spark):
    assert one_col(spark, [None, "é"], "string", json_string_literal) == ["null", '"\\u00e9"']


@pytest.mark.parametrize("keys,name,want", [
    (["Abc", "ABC"], "abc", "ABC"), (["x"], "y", None), (["b", "B", "b"], "B", "b")])
def test_last_key_ignore_case(spark, keys, name, want):
    from pricebook.functions.text import last_key_ignore_case

    entries = ", ".join(f'"{k}": {i}' for i, k in enumerate(keys))
    df = spark.createDataFrame([("{" + entries + "}", name)], "j string, n string")
    df = df.select(F.from_json("j", "map<string,int>").alias("m"), "n")
    assert df.select(last_key_ignore_case("m", "n")).first()[0] == want

"""Calling a fetch function per work row with retries."""

from pricebook.operators.enrich import enrich_rows


def test_enrich_rows_retries_and_captures_exceptions(spark):
    calls = {}

    def fetch(row):
        # Made-up fetch behaviour: 'a' answers, 'b' fails once, 'c' always fails.
        n = calls.get(row["k"], 0)
        calls[row["k"]] = n + 1
        if row["k"] == "a":
            return 200, '{"ok": true}'
        if row["k"] == "b" and n == 0:
            raise TimeoutError("read timed out")
        if row["k"] == "b":
            return 200, "{}"
        raise ConnectionError("reset by peer")

    work = spark.createDataFrame([("a",), ("b",), ("c",)], "k string").coalesce(1)
    out = enrich_rows(work, "k", fetch, retries=2, delay=0.0)
    got = sorted((r.request_key, r.attempt, r.status, r.error) for r in out.collect())
    assert got == [
        ("a", 1, 200, None),
        ("b", 1, None, "TimeoutError: read timed out"),
        ("b", 2, 200, None),
        ("c", 1, None, "ConnectionError: reset by peer"),
        ("c", 2, None, "ConnectionError: reset by peer"),
        ("c", 3, None, "ConnectionError: reset by peer"),
    ]

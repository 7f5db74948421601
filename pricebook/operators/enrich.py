"""Calling a fetch function per work row, with retries, as landed attempt rows.

``enrich_rows`` runs a caller-supplied function inside ``mapInPandas``: each
Spark task takes a slice of the work list, calls the function once per row,
retries failures with growing delays, and emits one row per attempt with the
answer or the exception text. Spark may run a task twice, so the function must
be idempotent; the attempt rows should be written before anything uses them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

ATTEMPT_SCHEMA = (
    "request_key string, attempt int, status int, body string, error string"
)

# The fetch function gets one work row as a dict and returns (status, body).
FetchFn = Callable[[dict], tuple[int | None, str | None]]


def enrich_rows(
    work: DataFrame,
    key_col: str,
    fetch: FetchFn,
    retries: int = 1,
    delay: float = 0.0,
    backoff: float = 2.0,
) -> DataFrame:
    """One row per attempt of each work row: up to ``retries + 1`` calls.

    A call that raises is recorded with its exception text and retried after
    ``delay`` seconds, the wait growing by ``backoff`` each time; a call that
    returns ends the row. Work is spread over the work DataFrame's partitions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                wait = delay
                for attempt in range(1, retries + 2):
                    try:
                        status, body = fetch(row)
                        out.append((str(row[key_col]), attempt, status, body, None))
                        break
                    except Exception as exc:  # the failure is data, kept as an attempt row
                        out.append((str(row[key_col]), attempt, None, None, f"{type(exc).__name__}: {exc}"))
                        if attempt <= retries and wait > 0:
                            time.sleep(wait)
                            wait *= backoff
            yield pd.DataFrame(out, columns=["request_key", "attempt", "status", "body", "error"])

    return work.mapInPandas(run, ATTEMPT_SCHEMA)

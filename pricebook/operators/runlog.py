"""Run-level facts from crawler logs: completion and the resume cursor.

All of these are ordinary aggregates per run (count, max, max_by), so a run that
holds a third of the log is combined map-side before the shuffle, and request
JSON is decoded once per run, after the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.schemas import COMPLETION_MARKER, REQUEST_PREFIX
from pricebook.sources.run_log import PARAM_FIELDS, PARAMS_SCHEMA


def params_after_prefix(line: Column) -> Column:
    """Text after the first 'Request parameters: ' of a line; null without it."""
    at = F.instr(line, REQUEST_PREFIX)
    return F.when(at > 0, F.expr(f"substr(line, instr(line, '{REQUEST_PREFIX}') + {len(REQUEST_PREFIX)})"))


def _run_facts(run_log: DataFrame) -> DataFrame:
    has = F.col("line").contains(REQUEST_PREFIX)
    return run_log.groupBy("run_id", "phase").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("last_line_no"),
        F.coalesce(
            F.max_by(F.col("line").contains(COMPLETION_MARKER), F.col("line_no")), F.lit(False)
        ).alias("completed"),
        F.max_by(params_after_prefix(F.col("line")), F.when(has, F.col("line_no"))).alias(
            "last_params"
        ),
    )


def run_completed(run_log: DataFrame) -> DataFrame:
    """Per run: n_lines and whether the line with the greatest line_no has the marker."""
    return _run_facts(run_log).select("run_id", "phase", "n_lines", "completed")


def run_progress(run_log: DataFrame) -> DataFrame:
    """Per run: line count, last line number, completion and the last request text."""
    return _run_facts(run_log).select(
        "run_id", "phase", "n_lines", "last_line_no", "completed", "last_params"
    )


def last_request_params(run_log: DataFrame) -> DataFrame:
    """Per run: completion, and the last logged request as the next run's cursor.

    The cursor is decoded from the request line with the greatest line_no; it is
    absent (has_cursor false, fields null) when the run completed or logged none.
    Fields the phase does not log are null.
    """
    facts = _run_facts(run_log)
    has = (~F.col("completed")) & F.col("last_params").isNotNull()
    cursor = F.from_json(F.col("last_params"), PARAMS_SCHEMA)
    return facts.select(
        "run_id",
        "phase",
        "completed",
        has.alias("has_cursor"),
        *[F.when(has, cursor.getField(f)).alias(f) for f in PARAM_FIELDS],
    )

"""Outcome of every landed attempt, and the dead-letter report of latest answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.catalog import latest_combo_answers, latest_info_answers
from pricebook.operators.flatten import (
    adj_attempts,
    adj_outcome,
    combo_attempts,
    combo_outcome,
    info_attempts,
    info_outcome,
    price_attempts,
    price_outcome,
)
from pricebook.operators.prices import latest_adj_answers, latest_price_answers
from pricebook.sources.tables import Landing

OUTCOME_COLUMNS = ["phase", "response_id", "run_id", "seq", "attempt", "outcome"]


def _outcomes(parsed: DataFrame, phase: str, outcome) -> DataFrame:
    return parsed.select(
        F.lit(phase).alias("phase"), "response_id", "run_id", "seq", "attempt",
        outcome.alias("outcome"),
    ).dropDuplicates(["response_id"])


def split_outcomes(landing: Landing) -> DataFrame:
    """One row per (phase, response_id): exception, error_answer, malformed, empty, success.

    Each attempt is judged alone. Copies of a landed row are removed on the
    narrow outcome rows, not on raw bodies.
    """
    return (
        _outcomes(info_attempts(landing.info_responses), "info", info_outcome())
        .unionByName(_outcomes(combo_attempts(landing.combo_responses), "combos", combo_outcome()))
        .unionByName(_outcomes(price_attempts(landing.price_responses), "prices", price_outcome()))
        .unionByName(_outcomes(adj_attempts(landing.adj_responses), "adj", adj_outcome()))
    )


def _dead(latest: DataFrame, phase: str, extra_filter=None) -> DataFrame:
    cond = F.col("dead_reason").isNotNull()
    if extra_filter is not None:
        cond = cond & extra_filter
    cols = {
        "drug_name": F.col("drug_name"),
        "drug_id": F.col("drug_id") if "drug_id" in latest.columns else F.lit(None).cast("bigint"),
        "qty": F.col("qty") if "qty" in latest.columns else F.lit(None).cast("bigint"),
        "pharmacy_id": (
            F.col("pharmacy_id") if "pharmacy_id" in latest.columns else F.lit(None).cast("bigint")
        ),
    }
    return latest.where(cond).select(
        F.lit(phase).alias("phase"),
        "response_id",
        *[c.alias(n) for n, c in cols.items()],
        F.col("dead_reason").alias("reason"),
    )


def dead_letter_report(landing: Landing) -> DataFrame:
    """Requests of every phase whose latest answer is a dead letter, with the reason.

    Info answers carrying errors are not dead letters (they go to info_errors).
    """
    reason = ["response_id", "dead_reason"]
    info = latest_info_answers(landing.info_responses, [*reason, "has_errors"])
    combos = latest_combo_answers(landing.combo_responses, [*reason, "qty", "pharmacy_id"])
    return (
        _dead(info, "info", ~F.col("has_errors"))
        .unionByName(_dead(combos, "combos"))
        .unionByName(_dead(latest_price_answers(landing.price_responses, reason), "prices"))
        .unionByName(_dead(latest_adj_answers(landing.adj_responses, reason), "adj"))
    )

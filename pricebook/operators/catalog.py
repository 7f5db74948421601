"""Catalogue tables from landed info and combo answers (latest answer per request)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.answers import latest_per_key
from pricebook.operators.flatten import (
    LANDING_COLS,
    clean_description,
    combo_attempts,
    info_attempts,
)
from pricebook.schemas import COMBO_COLUMNS, COMBO_EXPLODED_COLUMNS, INFO_COLUMNS

_INFO_FIELDS = ["drug_id", "drug_class", "sub_name", "schedule", "description", "image_url"]


def latest_info_answers(info_responses: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The latest answer of each info request (key drug_name), parsed.

    ``payload`` names the columns to carry, all of them by default; fewer make a smaller
    shuffle.
    """
    attempts = info_attempts(info_responses).where("is_answer")
    payload = payload or LANDING_COLS + ["has_errors", "err_msg", "dead_reason"] + _INFO_FIELDS
    return latest_per_key(attempts, ["drug_name"], payload)


def flatten_info(info_responses: DataFrame) -> DataFrame:
    """One info row per name whose latest answer has no errors and is not a dead letter.

    Descriptions are as given (uncleaned).
    """
    latest = latest_info_answers(info_responses)
    return latest.where(~F.col("has_errors") & F.col("dead_reason").isNull()).select(
        *INFO_COLUMNS
    )


def clean_info(info: DataFrame) -> DataFrame:
    """The info table with tag-like markup removed from descriptions."""
    return info.withColumn("description", clean_description(F.col("description"))).select(
        *INFO_COLUMNS
    )


def drug_info(info_responses: DataFrame) -> DataFrame:
    """The cleaned info table (flatten_info with stripped descriptions)."""
    return clean_info(flatten_info(info_responses))


def response_errors(info_responses: DataFrame) -> DataFrame:
    """Names whose latest info answer carries a non-empty errors array (info_errors)."""
    latest = latest_info_answers(info_responses)
    return latest.where("has_errors").select(
        "drug_name", F.lit(True).alias("error"), "err_msg"
    )


def info_dead_letters(info_responses: DataFrame) -> DataFrame:
    """Names whose latest info answer cannot be flattened, with the reason."""
    latest = latest_info_answers(info_responses)
    return latest.where(~F.col("has_errors") & F.col("dead_reason").isNotNull()).select(
        "drug_name", "response_id", F.col("dead_reason").alias("reason")
    )


def latest_combo_answers(combo_responses: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The latest answer of each combo request (key drug_id, drug_name), parsed."""
    attempts = combo_attempts(combo_responses).where("is_answer")
    payload = payload or LANDING_COLS + [
        "qty", "pharmacy_id", "has_errors", "has_coupon", "matched_key", "matched_by", "equivalents_ok",
        "dead_reason", "rows",
    ]
    return latest_per_key(attempts, ["drug_id", "drug_name"], payload)


def combos_from_answers(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Form/dosage rows of parsed combo answers that are not dead letters."""
    keep = keep or []
    good = answers.where(F.col("dead_reason").isNull() & F.col("has_coupon"))
    rows = good.select(
        *keep,
        F.col("drug_id").alias("concept_id"),
        "drug_name",
        F.explode_outer("rows").alias("_r"),
    ).where(F.col("_r").isNotNull())
    return rows.select(
        *keep,
        "concept_id",
        F.col("_r.drug_id").alias("drug_id"),
        "drug_name",
        F.col("_r.generic_status").alias("generic_status"),
        F.col("_r.form").alias("form"),
        F.col("_r.dosage").alias("dosage"),
        F.col("_r.qtys").alias("qtys"),
        F.col("_r.form_pos").alias("form_pos"),
        F.col("_r.dosage_pos").alias("dosage_pos"),
    )


def flatten_combos(combo_responses: DataFrame) -> DataFrame:
    """The combos table: one row per form and dosage of each latest combo answer."""
    return combos_from_answers(latest_combo_answers(combo_responses)).select(*COMBO_COLUMNS)


def explode_quantities(combos: DataFrame) -> DataFrame:
    """One row per quantity of each combo; an empty or null list keeps one null row."""
    other = [c for c in combos.columns if c not in ("qtys",)]
    out = combos.select(*other, F.posexplode_outer("qtys").alias("qty_pos", "qty"))
    cols = [c for c in COMBO_EXPLODED_COLUMNS if c in out.columns]
    extra = [c for c in out.columns if c not in cols]
    return out.select(*extra, *cols)


def combos_exploded(combo_responses: DataFrame) -> DataFrame:
    """combos_exploded: the combos table with its quantity lists exploded."""
    return explode_quantities(flatten_combos(combo_responses)).select(*COMBO_EXPLODED_COLUMNS)


def combo_dead_letters(combo_responses: DataFrame) -> DataFrame:
    latest = latest_combo_answers(combo_responses)
    return latest.where(F.col("dead_reason").isNotNull()).select(
        "drug_id", "drug_name", "response_id", F.col("dead_reason").alias("reason")
    )

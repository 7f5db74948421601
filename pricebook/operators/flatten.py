"""Flattening of answer bodies, one attempt at a time.

Each ``*_attempts`` function maps the landed attempts of one phase to one row per
attempt with: the request and landing columns, ``is_answer``, ``has_errors`` /
``err_msg`` (top-level GraphQL errors), ``dead_reason`` (why a valid answer cannot
be flattened; null when it can) and the flattened output as an array column
(``rows``) or as plain columns (info, adj). All of it is narrow: one JSON parse
per attempt with a pruned schema, no shuffle. Choosing the latest answer per
request and exploding the rows happen later, on these compact columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.jsontext import is_answer, is_json_object
from pricebook.functions.numbers import round_price
from pricebook.functions.text import strip_html_tags
from pricebook.schemas import (
    NUMBERS_ONLY,
    COUPON_BODY,
    EQUIVALENTS,
    INFO_BODY,
    KEPT_OFFER_TYPES,
    NO_PRICE_FOUND,
    PRICE_BODY,
)

LANDING_COLS = ["response_id", "run_id", "seq", "attempt", "fetched_at", "status", "error"]
# What a chosen answer carries forward (status and error are fixed for answers).
ANSWER_COLS = ["response_id", "run_id", "seq", "attempt", "fetched_at"]


def _errors(parsed: str) -> tuple[Column, Column]:
    has = F.coalesce(F.size(F.col(f"{parsed}.errors")), F.lit(0)) > 0
    msg = F.get(F.col(f"{parsed}.errors"), 0).getField("message")
    return has, msg


def _base(attempts: DataFrame, request_cols: list[str], schema: str) -> DataFrame:
    return attempts.select(
        *LANDING_COLS,
        *request_cols,
        "body",
        is_answer(F.col("error"), F.col("body")).alias("is_answer"),
        F.from_json("body", schema, NUMBERS_ONLY).alias("_p"),
    )


# --------------------------------------------------------------------------- info

def info_attempts(attempts: DataFrame) -> DataFrame:
    """Info answers: the selected choice's fields, or why there are none.

    Output columns: landing columns, drug_name, is_answer, has_errors, err_msg,
    dead_reason and the info fields drug_id, drug_class, sub_name, schedule,
    description (uncleaned) and image_url.
    """
    df = _base(attempts, ["drug_name"], INFO_BODY)
    has_err, err_msg = _errors("_p")
    dc = F.col("_p.data.drugConcept")
    idx = dc.getField("selected_index")
    choices = dc.getField("choices")
    choice = F.get(choices, idx)
    dead = (
        F.when(dc.isNull(), F.lit("drugConcept missing"))
        .when(idx.isNull(), F.lit("selected_index is null"))
        .when(
            choices.isNull() | (idx < 0) | (idx >= F.size(choices)),
            F.lit("selected_index outside choices"),
        )
    )
    return df.select(
        *LANDING_COLS,
        "drug_name",
        "is_answer",
        has_err.alias("has_errors"),
        err_msg.alias("err_msg"),
        dead.alias("dead_reason"),
        choice.getField("id").alias("drug_id"),
        dc.getField("drug_class").getField("name").alias("drug_class"),
        F.get(dc.getField("subtitles").getField("words"), 0).getField("label").alias("sub_name"),
        choice.getField("schedule").alias("schedule"),
        dc.getField("description").alias("description"),
        F.when(
            choice.getField("display_info").getField("has_images"),
            choice.getField("image_transparent").getField("src"),
        ).alias("image_url"),
    )


def info_outcome() -> Column:
    return (
        F.when(~F.col("is_answer"), F.lit("exception"))
        .when(F.col("has_errors"), F.lit("error_answer"))
        .when(F.col("dead_reason").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("success"))
    )


def clean_description(col: Column) -> Column:
    return strip_html_tags(col)


# ------------------------------------------------------------------------- combos

_ENTRY_BY = (
    "try_element_at(filter(map_entries(_eq), e -> lower(e.key) = lower({other})), -1)"
)

_COMBO_ROWS = """
flatten(transform(coalesce(_entry.value.form_sort, array()), (f, i) ->
  transform(coalesce(map_entries(try_element_at(_entry.value.forms, f).dosages), array()),
    (d, j) -> named_struct(
      'drug_id', d.value.drug_id,
      'generic_status', _entry.value.generic,
      'form', f,
      'dosage', d.key,
      'qtys', d.value.quantities,
      'form_pos', i,
      'dosage_pos', j))))
"""

_MISSING_FORM = (
    "exists(_entry.value.form_sort, "
    "f -> f IS NULL OR NOT coalesce(map_contains_key(_entry.value.forms, f), false))"
)


def combo_attempts(attempts: DataFrame) -> DataFrame:
    """Combo answers: the equivalents entry of the request and its form/dosage rows.

    Output columns: landing columns, drug_id, drug_name, is_answer, has_errors,
    err_msg, has_coupon, matched_key, matched_by, equivalents_ok, equivalent_names (all
    keys of the equivalents), dead_reason and ``rows``
    (array of drug_id, generic_status, form, dosage, qtys, form_pos, dosage_pos).
    A null coupon is a valid answer with no rows.
    """
    df = _base(attempts, ["drug_id", "drug_name", "qty", "pharmacy_id"], COUPON_BODY)
    has_err, err_msg = _errors("_p")
    coupon = F.col("_p.data.coupon")
    detail = coupon.getField("_analytics").getField("drug_detail")
    eq_text = detail.getField("drug_equivalents")
    df = df.select(
        *LANDING_COLS,
        "drug_id",
        "drug_name",
        "qty",
        "pharmacy_id",
        "is_answer",
        has_err.alias("has_errors"),
        err_msg.alias("err_msg"),
        coupon.isNotNull().alias("has_coupon"),
        detail.getField("display").alias("_display"),
        F.coalesce(is_json_object(eq_text), F.lit(False)).alias("_eq_ok"),
        F.from_json(eq_text, EQUIVALENTS).alias("_eq"),
        F.json_object_keys(eq_text).alias("equivalent_names"),
    )
    by_name = F.expr(_ENTRY_BY.format(other="drug_name"))
    by_display = F.expr(_ENTRY_BY.format(other="_display"))
    df = df.withColumn("_by_name", by_name).withColumn(
        "_entry", F.coalesce(F.col("_by_name"), by_display)
    )
    dead = (
        F.when(~F.col("has_coupon"), F.lit(None).cast("string"))
        .when(~F.col("_eq_ok"), F.lit("drug_equivalents is not a JSON object"))
        .when(F.col("_entry").isNull(), F.lit("no entry for the name or display name"))
        .when(F.expr(_MISSING_FORM), F.lit("a form_sort element is missing from forms"))
    )
    return df.select(
        *LANDING_COLS,
        "drug_id",
        "drug_name",
        "qty",
        "pharmacy_id",
        "is_answer",
        "has_errors",
        "err_msg",
        "has_coupon",
        F.col("_entry.key").alias("matched_key"),
        F.when(F.col("_by_name").isNotNull(), F.lit("name"))
        .when(F.col("_entry").isNotNull(), F.lit("display"))
        .alias("matched_by"),
        F.col("_eq_ok").alias("equivalents_ok"),
        "equivalent_names",
        dead.alias("dead_reason"),
        F.when(F.col("has_coupon"), F.expr(_COMBO_ROWS)).alias("rows"),
    )


def combo_outcome() -> Column:
    return (
        F.when(~F.col("is_answer"), F.lit("exception"))
        .when(F.col("has_errors"), F.lit("error_answer"))
        .when(F.col("dead_reason").isNotNull(), F.lit("malformed"))
        .when(F.coalesce(F.size("rows"), F.lit(0)) <= 0, F.lit("empty"))
        .otherwise(F.lit("success"))
    )


# ------------------------------------------------------------------------- prices

_KEPT = ", ".join(f"'{t}'" for t in KEPT_OFFER_TYPES)

_PRICE_OFFERS = f"""
flatten(transform(_results, (r, i) ->
  CASE WHEN r.pharmacy IS NULL THEN array() ELSE
    filter(
      transform(coalesce(r.prices, array()), (o, j) -> named_struct(
        'pharmacy_id', r.pharmacy.id,
        'pharmacy_name', r.pharmacy.name,
        'type', o.type,
        'raw_price', o.price,
        'result_pos', i,
        'offer_pos', j)),
      x -> x.type IN ({_KEPT}))
  END))
"""

_PRICES_NOT_ARRAY = "exists(_results, r -> r.pharmacy IS NOT NULL AND r.prices IS NULL)"
_KEPT_WITHOUT_PRICE = (
    "exists(_results, r -> r.pharmacy IS NOT NULL AND "
    f"exists(r.prices, o -> o.type IN ({_KEPT}) AND o.price IS NULL))"
)
# The price column holds ten digits before the point.
_KEPT_TOO_LARGE = (
    "exists(_results, r -> r.pharmacy IS NOT NULL AND "
    f"exists(r.prices, o -> o.type IN ({_KEPT}) AND abs(o.price) >= 9999999999.995D))"
)

PRICE_ROW_FIELDS = [
    "pharmacy_id", "pharmacy_name", "type", "price", "price_status", "result_pos", "offer_pos",
]


def price_attempts(attempts: DataFrame) -> DataFrame:
    """Price answers: kept offers, or the 'No Price Found' placeholder, per attempt.

    Output columns: landing columns, drug_id, drug_name, qty, is_answer,
    has_errors, err_msg, is_placeholder, dead_reason and ``rows`` (array of
    pharmacy_id, pharmacy_name, type, price, price_status, result_pos, offer_pos).
    ``rows`` is null on attempts that are not answers or are dead letters. Only null and
    empty results make a placeholder; results of another type, a kept offer without a
    numeric price and one that does not fit the price column are dead letters.
    """
    df = _base(attempts, ["drug_id", "drug_name", "qty"], PRICE_BODY)
    has_err, err_msg = _errors("_p")
    api = F.col("_p.data.apiV4Prices")
    df = df.select(
        *LANDING_COLS,
        "drug_id",
        "drug_name",
        "qty",
        "is_answer",
        has_err.alias("has_errors"),
        err_msg.alias("err_msg"),
        api.isNotNull().alias("_api_ok"),
        api.getField("results").alias("_results"),
        # The typed parse gives null for any other type, so only then is the text looked at.
        F.when(
            api.getField("results").isNull(), F.get_json_object("body", "$.data.apiV4Prices.results")
        ).alias("_other"),
    )
    dead = (
        F.when(~F.col("_api_ok"), F.lit("apiV4Prices is not an object"))
        .when(F.col("_other").isNotNull(), F.lit("results is not an array"))
        .when(F.expr(_PRICES_NOT_ARRAY), F.lit("prices of a result with a pharmacy is not an array"))
        .when(F.expr(_KEPT_WITHOUT_PRICE), F.lit("kept offer without a numeric price"))
        .when(F.expr(_KEPT_TOO_LARGE), F.lit("price of a kept offer is too large"))
    )
    placeholder = F.col("_api_ok") & (
        F.col("_results").isNull() | (F.size("_results") == 0)
    )
    offers = F.transform(
        F.expr(_PRICE_OFFERS),
        lambda o: F.struct(
            o["pharmacy_id"].alias("pharmacy_id"),
            o["pharmacy_name"].alias("pharmacy_name"),
            o["type"].alias("type"),
            round_price(o["raw_price"]).alias("price"),
            F.lit(None).cast("string").alias("price_status"),
            o["result_pos"].alias("result_pos"),
            o["offer_pos"].alias("offer_pos"),
        ),
    )
    placeholder_row = F.array(
        F.struct(
            F.lit(None).cast("bigint").alias("pharmacy_id"),
            F.lit(None).cast("string").alias("pharmacy_name"),
            F.lit("COUPON").alias("type"),
            F.lit(None).cast("decimal(12,2)").alias("price"),
            F.lit(NO_PRICE_FOUND).alias("price_status"),
            F.lit(None).cast("int").alias("result_pos"),
            F.lit(None).cast("int").alias("offer_pos"),
        )
    )
    df = df.withColumn("dead_reason", dead).withColumn("is_placeholder", placeholder)
    rows = (
        F.when(~F.col("is_answer") | F.col("dead_reason").isNotNull(), F.lit(None))
        .when(F.col("is_placeholder"), placeholder_row)
        .otherwise(offers)
    )
    return df.select(
        *LANDING_COLS,
        "drug_id",
        "drug_name",
        "qty",
        "is_answer",
        "has_errors",
        "err_msg",
        "is_placeholder",
        "dead_reason",
        rows.alias("rows"),
    )


def price_outcome() -> Column:
    return (
        F.when(~F.col("is_answer"), F.lit("exception"))
        .when(F.col("has_errors"), F.lit("error_answer"))
        .when(F.col("dead_reason").isNotNull(), F.lit("malformed"))
        .when(F.coalesce(F.size("rows"), F.lit(0)) <= 0, F.lit("empty"))
        .otherwise(F.lit("success"))
    )


def explode_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``rows``, with ``keep`` columns in front.

    ``explode_outer`` plus a null filter on its output, rather than ``explode``:
    for an inner explode the optimizer infers a ``size(rows) > 0`` filter and
    pushes it (with the whole JSON parse behind ``rows``) below the projection,
    so every body would be parsed twice. A filter on the generator's output
    cannot be pushed below it.
    """
    return (
        df.select(*keep, F.explode_outer("rows").alias("_r"))
        .where(F.col("_r").isNotNull())
        .select(*keep, "_r.*")
    )


# ---------------------------------------------------------------------------- adj

def adj_attempts(attempts: DataFrame) -> DataFrame:
    """Routing-code answers: group_id, bin and pcn as text, or why there are none.

    Output columns: landing columns, the five request columns, is_answer,
    has_errors, err_msg, dead_reason, group_id, bin, pcn. Codes keep leading
    zeros; empty text becomes null; a null coupon or block gives null codes.
    """
    request = ["drug_id", "drug_name", "qty", "pharmacy_id", "type"]
    df = _base(attempts, request, COUPON_BODY)
    has_err, err_msg = _errors("_p")
    info = F.col("_p.data.coupon.adjudication_info")
    return df.select(
        *LANDING_COLS,
        *request,
        "is_answer",
        has_err.alias("has_errors"),
        err_msg.alias("err_msg"),
        F.when(F.col("_p.data").isNull(), F.lit("data is not an object")).alias("dead_reason"),
        F.nullif(info.getField("group_id"), F.lit("")).alias("group_id"),
        F.nullif(info.getField("bin"), F.lit("")).alias("bin"),
        F.nullif(info.getField("pcn"), F.lit("")).alias("pcn"),
    )


def adj_outcome() -> Column:
    return (
        F.when(~F.col("is_answer"), F.lit("exception"))
        .when(F.col("has_errors"), F.lit("error_answer"))
        .when(F.col("dead_reason").isNotNull(), F.lit("malformed"))
        .otherwise(F.lit("success"))
    )

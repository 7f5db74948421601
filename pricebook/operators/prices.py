"""Price book and coupon routing codes from landed price and adj answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.numbers import coerce_numeric, fill_id, keep_non_numeric, normalize_id
from pricebook.operators.answers import latest_per_key
from pricebook.operators.flatten import (
    ANSWER_COLS,
    adj_attempts,
    explode_rows,
    price_attempts,
)
from pricebook.schemas import ADJ_COLUMNS, ADJ_ROW_COLUMNS, PHASE_KEYS, PRICE_COLUMNS

PRICE_KEY = PHASE_KEYS["prices"]
ADJ_KEY = PHASE_KEYS["adj"]


def latest_price_answers(price_responses: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The latest answer of each price request (drug_id, drug_name, qty), parsed."""
    attempts = price_attempts(price_responses).where("is_answer")
    payload = payload or ANSWER_COLS + ["has_errors", "is_placeholder", "dead_reason", "rows"]
    return latest_per_key(attempts, PRICE_KEY, payload)


def price_rows(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Explode parsed price answers into price-book rows (dead letters give none)."""
    keep = keep or []
    return explode_rows(answers, keep + PRICE_KEY).select(*keep, *PRICE_COLUMNS)


def price_book(price_responses: DataFrame) -> DataFrame:
    """load_prices: per request, the offer rows or the placeholder of its latest answer."""
    return price_rows(latest_price_answers(price_responses))


def flatten_prices(price_responses: DataFrame) -> DataFrame:
    """Offer rows of the latest answers (placeholders excluded)."""
    latest = latest_price_answers(price_responses).where(~F.col("is_placeholder"))
    return price_rows(latest)


def price_placeholders(price_responses: DataFrame) -> DataFrame:
    """One 'No Price Found' COUPON row per request whose latest answer lists no results."""
    latest = latest_price_answers(price_responses).where(
        F.col("is_placeholder") & F.col("dead_reason").isNull()
    )
    return price_rows(latest)


def answer_price_rows(price_responses: DataFrame) -> DataFrame:
    """Rows of every answer, not only the latest, with its landing columns.

    Copies of a landed row produce identical rows and are removed after the
    flattening, where rows are narrow, instead of de-duplicating raw bodies.
    """
    attempts = price_attempts(price_responses).where("is_answer")
    keep = ["response_id", "run_id", "seq", "attempt"]
    return explode_rows(attempts, keep + PRICE_KEY).select(*keep, *PRICE_COLUMNS).distinct()


def price_dead_letters(price_responses: DataFrame) -> DataFrame:
    latest = latest_price_answers(price_responses)
    return latest.where(F.col("dead_reason").isNotNull()).select(
        *PRICE_KEY, "response_id", F.col("dead_reason").alias("reason")
    )


def coupon_rows(book: DataFrame) -> DataFrame:
    """COUPON rows of a price book, placeholders included."""
    return book.where(F.col("type") == "COUPON")


def latest_adj_answers(adj_responses: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The latest answer of each routing-code request, parsed."""
    attempts = adj_attempts(adj_responses).where("is_answer")
    payload = payload or ANSWER_COLS + ["has_errors", "dead_reason", "group_id", "bin", "pcn"]
    return latest_per_key(attempts, ADJ_KEY, payload)


def flatten_adjudication(adj_responses: DataFrame) -> DataFrame:
    """One code row per routing-code request whose latest answer is not a dead letter."""
    latest = latest_adj_answers(adj_responses)
    return latest.where(F.col("dead_reason").isNull()).select(*ADJ_COLUMNS)


def missing_pharmacy_codes(book: DataFrame) -> DataFrame:
    """Blank code rows for COUPON rows without a pharmacy (they make no request)."""
    return coupon_rows(book).where(F.col("pharmacy_id").isNull()).select(
        "drug_name",
        "drug_id",
        "qty",
        "pharmacy_id",
        F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("string").alias("bin"),
        F.lit(None).cast("string").alias("pcn"),
        "type",
        "result_pos",
        "offer_pos",
    )


def adjudicate(book: DataFrame, adj_responses: DataFrame) -> DataFrame:
    """load_adjudication: one code row per COUPON row of ``book``.

    Rows without a pharmacy get blank codes; the others take the codes of their
    request's latest answer. Dead letters and unanswered requests give no row.
    """
    coupons = coupon_rows(book).where(F.col("pharmacy_id").isNotNull())
    codes = latest_adj_answers(adj_responses).where(F.col("dead_reason").isNull())
    answered = coupons.join(codes.select(*ADJ_KEY, "group_id", "bin", "pcn"), ADJ_KEY, "inner")
    return missing_pharmacy_codes(book).unionByName(answered.select(*ADJ_ROW_COLUMNS))


def coerce_price_text(df: DataFrame, text_col: str = "price_text") -> DataFrame:
    """Add price_num (the text as a decimal number) and price_kept (text that is not one).

    Exactly one of the two is null on every row.
    """
    text = F.col(text_col)
    return df.withColumn("price_num", coerce_numeric(text)).withColumn(
        "price_kept", keep_non_numeric(text)
    )


def normalize_id_text(df: DataFrame, text_col: str = "id_text") -> DataFrame:
    """Add id (integer from float-like text, else null) and id_filled (null as 0)."""
    return df.withColumn("id", normalize_id(F.col(text_col))).withColumn(
        "id_filled", fill_id(F.col("id"))
    )

"""Work lists of each crawl phase and the request variables they send.

A request table holds one row per request with its variables as typed columns;
the caller owns any query text. All of these are projections and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.jsontext import request_params_json
from pricebook.functions.text import slugify

# Constants the crawler sends with every price request.
PRICE_SORT = "POPULARITY"
PLATFORM = "DESKTOP"
ATTRIBUTION_PARAMS = "{}"
# The combos phase asks the coupon endpoint for this quantity and pharmacy.
COMBO_QUANTITY = 30
COMBO_PHARMACY = 3


def listing_requests(prefixes: DataFrame, base_url: str) -> DataFrame:
    """One catalogue listing request per prefix (the letters a to z in a full crawl).

    ``prefixes`` has a ``prefix`` column; the request key is the prefix and the
    URL is ``base_url`` followed by it.
    """
    return prefixes.select(
        F.col("prefix").alias("request_key"), F.concat(F.lit(base_url), F.col("prefix")).alias("url")
    )


def combo_work_list(info: DataFrame) -> DataFrame:
    """drug_name and concept id of each info row, duplicates and null ids kept."""
    return info.select("drug_name", "drug_id")


def price_work_list(combos_exploded: DataFrame) -> DataFrame:
    """One request per exploded combo quantity, with the columns identifying the row."""
    return combos_exploded.select(
        "concept_id", "form_pos", "dosage_pos", "qty_pos", "drug_id", "drug_name", "qty"
    )


def coupon_work_list(book: DataFrame) -> DataFrame:
    """COUPON rows of the price book (placeholders included), duplicates kept."""
    return book.where(F.col("type") == "COUPON").select(
        "drug_id", "drug_name", "qty", "pharmacy_id", "type", "result_pos", "offer_pos"
    )


def info_requests(names: DataFrame) -> DataFrame:
    """Info request variables: the slug of each distinct listed name; form, dosage null."""
    distinct = names.where(F.col("drug_name").isNotNull()).select("drug_name").distinct()
    return distinct.select(
        "drug_name",
        slugify(F.col("drug_name")).alias("drug"),
        F.lit(None).cast("string").alias("form"),
        F.lit(None).cast("string").alias("dosage"),
    )


def info_request_json(requests: DataFrame) -> DataFrame:
    """The info variables as JSON text, nulls written out."""
    return requests.withColumn(
        "variables",
        F.to_json(F.struct("drug", "form", "dosage"), {"ignoreNullFields": "false"}),
    )


def coupon_requests(combo_work: DataFrame, coupon_work: DataFrame) -> DataFrame:
    """Coupon endpoint variables for the combos phase and for COUPON rows with a pharmacy."""
    combos = combo_work.select(
        F.lit("combos").alias("phase"),
        "drug_name",
        "drug_id",
        F.lit(COMBO_QUANTITY).cast("bigint").alias("quantity"),
        F.lit(COMBO_PHARMACY).cast("bigint").alias("pharmacy_id"),
        F.lit(PLATFORM).alias("platform"),
        F.lit(None).cast("int").alias("result_pos"),
        F.lit(None).cast("int").alias("offer_pos"),
    )
    adj = coupon_work.where(F.col("pharmacy_id").isNotNull()).select(
        F.lit("adj").alias("phase"),
        "drug_name",
        "drug_id",
        F.col("qty").alias("quantity"),
        "pharmacy_id",
        F.lit(PLATFORM).alias("platform"),
        "result_pos",
        "offer_pos",
    )
    return combos.unionByName(adj)


def price_requests(price_work: DataFrame) -> DataFrame:
    """Price request variables for each work row with a quantity (null qty sends nothing)."""
    return price_work.where(F.col("qty").isNotNull()).select(
        "concept_id",
        "form_pos",
        "dosage_pos",
        "qty_pos",
        "drug_id",
        F.col("drug_name").alias("drug"),
        F.col("qty").alias("quantity"),
        F.col("qty").cast("double").alias("quantity_float"),
        F.lit(True).alias("include_drug_notices"),
        F.lit(ATTRIBUTION_PARAMS).alias("attribution_params"),
        F.lit(PRICE_SORT).alias("sort_type"),
        F.lit(PLATFORM).alias("platform"),
    )


def request_log_params(requests: DataFrame) -> DataFrame:
    """The JSON text the crawler logs before sending each price request."""
    return requests.withColumn(
        "params",
        request_params_json(
            [
                ("drug_id", F.col("drug_id"), "number"),
                ("drug_name", F.col("drug_name"), "string"),
                ("qty", F.col("qty"), "number"),
            ]
        ),
    )

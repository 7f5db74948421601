"""Result rows of crawls that wrote CSV files, turned into typed table rows.

Every function takes the columns as such a file holds them: lists, ids and prices as
text, and error rows among the drug infos. Text that is not what its column should hold
stops the job instead of becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.numbers import coerce_numeric, keep_non_numeric, normalize_id
from pricebook.schemas import ADJ_COLUMNS, COMBO_COLUMNS, INFO_DDL, PRICE_COLUMNS


def _refused(what: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"not {what}: "), F.coalesce(value, F.lit("null"))))


def _id(name: str) -> Column:
    """An id written as '3.0' or '3'; null stays null."""
    text, number = F.col(name), normalize_id(F.col(name))
    return F.when(text.isNotNull() & number.isNull(), _refused("an id", text)).otherwise(number).alias(name)


def info_rows(rows: DataFrame) -> DataFrame:
    """Tell drug infos and error rows apart: drug_name, error, err_msg and the info columns.

    An error row has three fields: the name, the word True and the message. They lie
    where an info row has its name, id and class. Other rows must be whole.
    """
    error = F.coalesce(F.col("drug_id") == "True", F.lit(False))
    broken = F.col("odd_row").isNotNull() & ~F.col("error")
    fields = [field.strip().split(" ") for field in INFO_DDL.split(",")][1:]
    typed = [F.when(~F.col("error"), F.col(name)).cast(kind).alias(name) for name, kind in fields]
    return rows.withColumn("error", error).select(
        F.when(broken, _refused("a row of drug infos", F.col("odd_row")))
        .otherwise(F.coalesce("drug_name", F.lit("")))
        .alias("drug_name"),
        "error",
        F.when(F.col("error"), F.col("drug_class")).alias("err_msg"),
        *typed,
    )


def combo_rows(rows: DataFrame) -> DataFrame:
    """The combos table; quantities such as '[30, 90]' become an array, None a null in it."""
    inner = F.regexp_extract("qtys", r"^\[(.*)\]$", 1)
    items = F.transform(F.split(inner, ", *"), lambda q: F.when(q != "None", q).cast("bigint"))
    qtys = (
        F.when(~F.col("qtys").rlike(r"^\[.*\]$"), _refused("a list of quantities", F.col("qtys")))
        .when(F.col("qtys") == "[]", F.array().cast("array<bigint>"))
        .otherwise(items)
    )
    return rows.withColumn("qtys", qtys).withColumn("drug_name", F.coalesce("drug_name", F.lit(""))).select(*COMBO_COLUMNS)


def price_rows(rows: DataFrame) -> DataFrame:
    """The price book; a text in place of a price, such as 'No Price Found', is its status."""
    price = F.col("price")
    return rows.select(
        *[c for c in rows.columns if c not in ("drug_name", "pharmacy_id", "price")],
        F.coalesce("drug_name", F.lit("")).alias("drug_name"),
        _id("pharmacy_id"),
        coerce_numeric(price).alias("price"),
        keep_non_numeric(price).alias("price_status"),
    ).select(*PRICE_COLUMNS)


def adjudication_rows(rows: DataFrame) -> DataFrame:
    """Coupon routing codes; the codes stay text, so leading zeros survive."""
    return rows.withColumn("pharmacy_id", _id("pharmacy_id")).withColumn(
        "drug_name", F.coalesce("drug_name", F.lit(""))
    ).select(*ADJ_COLUMNS)

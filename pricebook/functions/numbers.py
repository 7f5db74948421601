"""Numeric rules: price rounding, text-to-number coercion, id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"

# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent; no outer spaces.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def round_price(col: Column) -> Column:
    """Round a double to cents, half to even on its exact binary value.

    ``format_number`` formats through ``java.text.DecimalFormat``, which rounds the
    exact binary value of the double half-to-even: 2.675 -> 2.67, 2.665 -> 2.67,
    0.125 -> 0.12, 0.375 -> 0.38, 1.005 -> 1.00. ``round``/``bround`` would first
    turn the double into its shortest decimal text and round that instead.
    """
    text = F.call_function("format_number", col, F.lit("0.00"))
    return text.try_cast(PRICE_TYPE)


def price_text(price: Column, status: Column) -> Column:
    """The price as a stage CSV stores it: two decimals, or the status text."""
    return F.coalesce(price.cast("string"), status)


def coerce_numeric(text: Column, dtype: str = PRICE_TYPE) -> Column:
    """The number ``text`` spells, or null when it is not a plain number."""
    return F.when(text.rlike(_NUMBER), text.try_cast(dtype))


def keep_non_numeric(text: Column, dtype: str = PRICE_TYPE) -> Column:
    """``text`` itself when it does not parse as a number, else null."""
    return F.when(coerce_numeric(text, dtype).isNull(), text)


def normalize_id(text: Column) -> Column:
    """Integer id from float-like text: '3.0' and '3' give 3, '015' gives 15.

    Empty text, non-numeric text and fractional values give null.
    """
    num = coerce_numeric(text, "decimal(38,6)")
    return F.when(num == F.floor(num), num.try_cast("bigint"))


def fill_id(col: Column, fill: int = 0) -> Column:
    """Nullable id with null replaced by ``fill``."""
    return F.coalesce(col, F.lit(fill).cast("bigint"))


def float_like_id_text(col: Column) -> Column:
    """Id as a float-typed CSV column holds it: '3' as '3.0', null as ''."""
    return F.when(col.isNull(), F.lit("")).otherwise(F.concat(col.cast("string"), F.lit(".0")))

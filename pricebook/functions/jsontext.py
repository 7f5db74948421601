"""JSON text helpers: answer validity and the crawler's request-log format."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as a JSON object.

    ``json_object_keys`` parses the whole text and is null for invalid JSON and
    for any JSON value that is not an object, so truncated answers and HTML error
    pages are rejected. ``from_json`` cannot be used for this: it is lenient and
    returns partial results for broken text. Both functions stop at the end of the
    first value, so the body is also read as the only member of an array and as the first
    of two: if anything follows the object, one of them has another length or none. Like
    Spark's other JSON functions this accepts text in single quotes.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone & first, F.lit(False))


def is_answer(error: Column, body: Column) -> Column:
    """An attempt is an answer when it has no transport error and a JSON-object body."""
    return error.isNull() & F.coalesce(is_json_object(body), F.lit(False))


@pandas_udf(StringType())
def _json_string_literal(values: pd.Series) -> pd.Series:
    # Python's JSON encoder with ASCII escapes: lower-case \uXXXX, surrogate
    # pairs beyond U+FFFF. Spark's to_json keeps non-ASCII characters as they are.
    return values.map(lambda v: None if v is None else json.dumps(v), na_action="ignore")


def json_string_literal(col: Column) -> Column:
    """A string as a JSON literal with every non-ASCII character escaped; null as 'null'."""
    return F.coalesce(_json_string_literal(col), F.lit("null"))


def json_number_literal(col: Column) -> Column:
    """An integer as a JSON literal; null as 'null'."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def request_params_json(fields: list[tuple[str, Column, str]]) -> Column:
    """JSON object text in the crawler's log format.

    ``fields`` lists (name, column, kind) with kind 'string' or 'number'. Members are
    separated by ', ' and keys followed by ': ', as Python's json.dumps writes them.
    """
    parts: list[Column] = []
    for i, (name, col, kind) in enumerate(fields):
        lit = json_string_literal(col) if kind == "string" else json_number_literal(col)
        parts.append(F.lit(("" if i == 0 else ", ") + json.dumps(name) + ": "))
        parts.append(lit)
    return F.concat(F.lit("{"), *parts, F.lit("}"))

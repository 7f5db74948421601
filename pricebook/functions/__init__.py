"""Column-level functions: cleaning, rounding, URL and JSON-text rules."""

from pricebook.functions.jsontext import (
    is_answer,
    is_json_object,
    json_string_literal,
    request_params_json,
)
from pricebook.functions.numbers import (
    coerce_numeric,
    fill_id,
    float_like_id_text,
    keep_non_numeric,
    normalize_id,
    price_text,
    round_price,
)
from pricebook.functions.text import last_key_ignore_case, slugify, strip_html_tags

__all__ = [
    "coerce_numeric",
    "fill_id",
    "float_like_id_text",
    "is_answer",
    "is_json_object",
    "json_string_literal",
    "keep_non_numeric",
    "last_key_ignore_case",
    "normalize_id",
    "price_text",
    "request_params_json",
    "round_price",
    "slugify",
    "strip_html_tags",
]

"""Schemas of landed tables, answer bodies and output tables, and per-phase keys.

Answer-body schemas are pruned to the fields the flattening reads, so the JSON
parser materialises nothing else (nested-field pruning by construction).
"""

from __future__ import annotations

# Landed tables, as the crawler writes them.
LANDED = {
    "listing_pages": "page_id bigint, run_id bigint, url string, status int, "
    "fetched_at timestamp, html string",
    "info_responses": "response_id bigint, run_id bigint, seq bigint, attempt int, "
    "drug_name string, fetched_at timestamp, status int, body string, error string",
    "combo_responses": "response_id bigint, run_id bigint, seq bigint, attempt int, "
    "drug_id bigint, drug_name string, qty bigint, pharmacy_id bigint, "
    "fetched_at timestamp, status int, body string, error string",
    "price_responses": "response_id bigint, run_id bigint, seq bigint, attempt int, "
    "drug_id bigint, drug_name string, qty bigint, fetched_at timestamp, status int, "
    "body string, error string",
    "adj_responses": "response_id bigint, run_id bigint, seq bigint, attempt int, "
    "drug_id bigint, drug_name string, qty bigint, pharmacy_id bigint, type string, "
    "fetched_at timestamp, status int, body string, error string",
    "run_log": "run_id bigint, phase string, line_no bigint, line string",
    "image_blobs": "blob_id bigint, url string, attempt int, status int, "
    "fetched_at timestamp, content binary",
}

# Phase name -> landed answer table.
PHASE_TABLE = {
    "info": "info_responses",
    "combos": "combo_responses",
    "prices": "price_responses",
    "adj": "adj_responses",
}

# Request key of each phase: the columns that identify one request.
PHASE_KEYS = {
    "info": ["drug_name"],
    "combos": ["drug_id", "drug_name"],
    "prices": ["drug_id", "drug_name", "qty"],
    "adj": ["drug_id", "drug_name", "qty", "pharmacy_id", "type"],
}

ERRORS_FIELD = "errors array<struct<message: string>>"

INFO_BODY = (
    f"{ERRORS_FIELD}, data struct<drugConcept: struct<"
    "selected_index: int, description: string, drug_class: struct<name: string>, "
    "subtitles: struct<words: array<struct<label: string>>>, "
    "choices: array<struct<id: bigint, schedule: int, "
    "display_info: struct<has_images: boolean>, image_transparent: struct<src: string>>>>>"
)

COUPON_BODY = (
    f"{ERRORS_FIELD}, data struct<coupon: struct<"
    "adjudication_info: struct<group_id: string, bin: string, pcn: string>, "
    "_analytics: struct<drug_detail: struct<display: string, drug_equivalents: string>>>>"
)

# The JSON document carried as text inside the combo answer.
EQUIVALENTS = (
    "map<string, struct<generic: string, form_sort: array<string>, "
    "forms: map<string, struct<dosages: map<string, "
    "struct<drug_id: bigint, quantities: array<bigint>>>>>>>"
)

# Parser option: "NaN" and "Infinity" are text, not prices.
NUMBERS_ONLY = {"allowNonNumericNumbers": "false"}

PRICE_BODY = (
    f"{ERRORS_FIELD}, data struct<apiV4Prices: struct<results: array<struct<"
    "pharmacy: struct<id: bigint, name: string>, "
    "prices: array<struct<type: string, price: double>>>>>>"
)

# Output column orders.
INFO_COLUMNS = [
    "drug_name", "drug_id", "drug_class", "sub_name", "schedule", "description", "image_url",
]
INFO_ERROR_COLUMNS = ["drug_name", "error", "err_msg"]
COMBO_COLUMNS = [
    "concept_id", "drug_id", "drug_name", "generic_status", "form", "dosage", "qtys",
    "form_pos", "dosage_pos",
]
COMBO_EXPLODED_COLUMNS = [
    "concept_id", "drug_id", "drug_name", "generic_status", "form", "dosage", "qty",
    "form_pos", "dosage_pos", "qty_pos",
]
PRICE_COLUMNS = [
    "drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "type", "price",
    "price_status", "result_pos", "offer_pos",
]
ADJ_COLUMNS = [
    "drug_name", "drug_id", "qty", "pharmacy_id", "group_id", "bin", "pcn", "type",
]
ADJ_ROW_COLUMNS = ADJ_COLUMNS + ["result_pos", "offer_pos"]
ADJ_ROW_DDL = (
    "drug_name string, drug_id bigint, qty bigint, pharmacy_id bigint, group_id string, "
    "bin string, pcn string, type string, result_pos int, offer_pos int"
)
INFO_DDL = (
    "drug_name string, drug_id bigint, drug_class string, sub_name string, schedule int, "
    "description string, image_url string"
)

# Result files of crawls that wrote CSV, where their columns differ from the tables.
COMBO_CSV = (
    "concept_id bigint, drug_id bigint, drug_name string, generic_status string, form string, "
    "dosage string, qtys string, form_pos int, dosage_pos int"
)
PRICE_CSV = (
    "drug_id bigint, drug_name string, qty bigint, pharmacy_id string, pharmacy_name string, "
    "type string, price string, result_pos int, offer_pos int"
)
ADJ_CSV = (
    "drug_name string, drug_id bigint, qty bigint, pharmacy_id string, group_id string, "
    "bin string, pcn string, type string"
)

# Offer types the price book keeps (case-sensitive).
KEPT_OFFER_TYPES = ["COUPON", "CASH", "GOLD"]
NO_PRICE_FOUND = "No Price Found"
COMPLETION_MARKER = "Scraping process completed."
REQUEST_PREFIX = "Request parameters: "

"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes a query's answer straight from the landed tables
(registered as views under their names) with DuckDB's JSON functions, sharing
no code with the Spark implementation; tests compare the two. Prices are
rounded with ``printf('%.2f', x)``, which rounds the exact binary value of the
double half to even, the rule the price book uses.
"""

from __future__ import annotations

# A valid answer: no transport error and a body that is a JSON object.
_ANSWER = (
    "coalesce(error IS NULL AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' "
    "ELSE false END, false)"
)


def _latest(table: str, keys: str, cols: str) -> str:
    return f"""
    SELECT {cols} FROM (SELECT DISTINCT * FROM {table} WHERE {_ANSWER})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, response_id DESC) = 1
    """


# ----------------------------------------------------------------- price book

_PRICE_CTES = f"""
WITH latest AS ({_latest('price_responses', 'drug_id, drug_name, qty',
                         'response_id, drug_id, drug_name, qty, body')}),
api AS (
  SELECT response_id, drug_id, drug_name, qty, json_extract(body, '$.data.apiV4Prices') AS api
  FROM latest
),
results AS (
  SELECT response_id, drug_id, drug_name, qty,
         unnest(rs) AS result, generate_subscripts(rs, 1) - 1 AS result_pos
  FROM (SELECT *, json_extract(api, '$.results[*]') AS rs FROM api
        WHERE json_type(api) = 'OBJECT' AND json_type(api, '$.results') = 'ARRAY')
),
offers AS (
  SELECT response_id, drug_id, drug_name, qty, result_pos,
         json_extract(result, '$.pharmacy') AS pharmacy,
         unnest(os) AS offer, generate_subscripts(os, 1) - 1 AS offer_pos
  FROM (SELECT *, json_extract(result, '$.prices[*]') AS os FROM results
        WHERE json_type(result, '$.pharmacy') = 'OBJECT'
          AND json_type(result, '$.prices') = 'ARRAY')
),
kept AS (
  SELECT * FROM offers
  WHERE json_extract_string(offer, '$.type') IN ('COUPON', 'CASH', 'GOLD')
),
dead AS (
  SELECT response_id FROM api WHERE api IS NULL OR json_type(api) <> 'OBJECT'
  UNION
  SELECT response_id FROM results
  WHERE json_type(result, '$.pharmacy') = 'OBJECT'
    AND coalesce(json_type(result, '$.prices'), 'NULL') <> 'ARRAY'
  UNION
  SELECT response_id FROM kept
  WHERE coalesce(json_type(offer, '$.price'), 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
offer_rows AS (
  SELECT drug_id, drug_name, qty,
         CASE WHEN json_type(pharmacy, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(pharmacy, '$.id')::BIGINT END AS pharmacy_id,
         json_extract_string(pharmacy, '$.name') AS pharmacy_name,
         json_extract_string(offer, '$.type') AS type,
         printf('%.2f', json_extract(offer, '$.price')::DOUBLE)::DECIMAL(12,2) AS price,
         NULL::VARCHAR AS price_status,
         result_pos::INTEGER AS result_pos, offer_pos::INTEGER AS offer_pos
  FROM kept WHERE response_id NOT IN (SELECT response_id FROM dead)
),
placeholder_rows AS (
  SELECT drug_id, drug_name, qty, NULL::BIGINT AS pharmacy_id, NULL::VARCHAR AS pharmacy_name,
         'COUPON' AS type, NULL::DECIMAL(12,2) AS price, 'No Price Found' AS price_status,
         NULL::INTEGER AS result_pos, NULL::INTEGER AS offer_pos
  FROM api
  WHERE json_type(api) = 'OBJECT'
    AND (coalesce(json_type(api, '$.results'), 'NULL') = 'NULL'
         OR (json_type(api, '$.results') = 'ARRAY' AND json_array_length(api, '$.results') = 0))
),
book AS (SELECT * FROM offer_rows UNION ALL SELECT * FROM placeholder_rows)
"""

LOAD_PRICES = _PRICE_CTES + "SELECT * FROM book"
FLATTEN_PRICES = _PRICE_CTES + "SELECT * FROM offer_rows"
PRICE_PLACEHOLDERS = _PRICE_CTES + "SELECT * FROM placeholder_rows"
COUPON_PRICE_LOOKUP = _PRICE_CTES + """
SELECT drug_id, drug_name, qty, pharmacy_id, pharmacy_name, price, result_pos, offer_pos
FROM book WHERE type = 'COUPON' AND pharmacy_id IS NOT NULL
"""
COUPON_WORK_LIST = _PRICE_CTES + """
SELECT drug_id, drug_name, qty, pharmacy_id, type, result_pos, offer_pos
FROM book WHERE type = 'COUPON'
"""

# ------------------------------------------------------------------ adj codes

_ADJ_CTES = f"""
adj_latest AS ({_latest('adj_responses', 'drug_id, drug_name, qty, pharmacy_id, type',
                        'drug_id, drug_name, qty, pharmacy_id, type, body')}),
adj_codes AS (
  SELECT drug_id, drug_name, qty, pharmacy_id, type,
         nullif(json_extract_string(body, '$.data.coupon.adjudication_info.group_id'), '') AS group_id,
         nullif(json_extract_string(body, '$.data.coupon.adjudication_info.bin'), '') AS bin,
         nullif(json_extract_string(body, '$.data.coupon.adjudication_info.pcn'), '') AS pcn
  FROM adj_latest WHERE json_type(body, '$.data') = 'OBJECT'
)
"""

FLATTEN_ADJUDICATION = "WITH " + _ADJ_CTES + """
SELECT drug_name, drug_id, qty, pharmacy_id, group_id, bin, pcn, type FROM adj_codes
"""

LOAD_ADJUDICATION = _PRICE_CTES + "," + _ADJ_CTES + """
SELECT drug_name, drug_id, qty, pharmacy_id, NULL::VARCHAR AS group_id, NULL::VARCHAR AS bin,
       NULL::VARCHAR AS pcn, type, result_pos, offer_pos
FROM book WHERE type = 'COUPON' AND pharmacy_id IS NULL
UNION ALL
SELECT b.drug_name, b.drug_id, b.qty, b.pharmacy_id, c.group_id, c.bin, c.pcn, b.type,
       b.result_pos, b.offer_pos
FROM book b JOIN adj_codes c
  ON b.drug_id = c.drug_id AND b.drug_name = c.drug_name AND b.qty = c.qty
 AND b.pharmacy_id = c.pharmacy_id AND b.type = c.type
WHERE b.type = 'COUPON'
"""

ADJUDICATE_MISSING_PHARMACY = _PRICE_CTES + """
SELECT drug_name, drug_id, qty, pharmacy_id, NULL::VARCHAR AS group_id, NULL::VARCHAR AS bin,
       NULL::VARCHAR AS pcn, type
FROM book WHERE type = 'COUPON' AND pharmacy_id IS NULL
"""

PENDING_WORK = _PRICE_CTES + f"""
SELECT DISTINCT drug_id, drug_name, qty, pharmacy_id, type FROM book w
WHERE type = 'COUPON' AND pharmacy_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM (SELECT * FROM adj_responses WHERE {_ANSWER}) a
    WHERE a.drug_id IS NOT DISTINCT FROM w.drug_id AND a.drug_name IS NOT DISTINCT FROM w.drug_name
      AND a.qty IS NOT DISTINCT FROM w.qty AND a.pharmacy_id IS NOT DISTINCT FROM w.pharmacy_id
      AND a.type IS NOT DISTINCT FROM w.type)
"""

# ----------------------------------------------------------------------- info

_INFO_CTES = f"""
WITH latest AS ({_latest('info_responses', 'drug_name', 'response_id, drug_name, body')}),
parsed AS (
  SELECT drug_name, body,
         coalesce(json_array_length(body, '$.errors'), 0) > 0 AS has_errors,
         json_extract(body, '$.data.drugConcept') AS dc,
         TRY_CAST(json_extract(body, '$.data.drugConcept.selected_index') AS INTEGER) AS idx
  FROM latest
),
good AS (
  SELECT drug_name, dc, json_extract(dc, '$.choices[' || idx || ']') AS choice FROM parsed
  WHERE NOT has_errors AND json_type(dc) = 'OBJECT' AND idx IS NOT NULL AND idx >= 0
    AND json_type(dc, '$.choices') = 'ARRAY' AND idx < json_array_length(dc, '$.choices')
),
info AS (
  SELECT drug_name,
         json_extract(choice, '$.id')::BIGINT AS drug_id,
         json_extract_string(dc, '$.drug_class.name') AS drug_class,
         json_extract_string(dc, '$.subtitles.words[0].label') AS sub_name,
         TRY_CAST(json_extract(choice, '$.schedule') AS INTEGER) AS schedule,
         json_extract_string(dc, '$.description') AS description,
         CASE WHEN json_extract(choice, '$.display_info.has_images')::BOOLEAN
              THEN json_extract_string(choice, '$.image_transparent.src') END AS image_url
  FROM good
)
"""

FLATTEN_INFO = _INFO_CTES + "SELECT * FROM info"
LOAD_DRUG_INFO = _INFO_CTES + """
SELECT drug_name, drug_id, drug_class, sub_name, schedule,
       regexp_replace(description, '<[^>]+>', '', 'g') AS description, image_url
FROM info
"""
RESPONSE_ERRORS = _INFO_CTES + """
SELECT drug_name, true AS error, json_extract_string(body, '$.errors[0].message') AS err_msg
FROM parsed WHERE has_errors
"""
STRIP_HTML_TAGS = _INFO_CTES + """
SELECT DISTINCT description, regexp_replace(description, '<[^>]+>', '', 'g') AS stripped
FROM info WHERE description IS NOT NULL
"""
COMBO_WORK_LIST = _INFO_CTES + "SELECT drug_name, drug_id FROM info"

# ---------------------------------------------------------------- text rules

# Unicode white space as str.strip() sees it.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SLUGIFY_NAMES = f"""
SELECT drug_name,
  regexp_replace(
    regexp_replace(
      replace(replace(replace(replace(
        regexp_replace(drug_name, '^{_WS}+|{_WS}+$', '', 'g'),
        ' ', '-'), '/', '-'), '(', ''), ')', ''),
      '-+', '-', 'g'),
    '-$', '') AS slug
FROM (SELECT DISTINCT drug_name FROM info_responses)
"""

ASSET_FILE_NAME = """
SELECT url, regexp_extract(url, '([^/]*)$', 1) AS file_name
FROM (SELECT DISTINCT url FROM image_blobs)
"""

LOCAL_IMAGE_PATH = r"""
SELECT url,
  CASE WHEN url IS NOT NULL THEN '/images/' || split_part(regexp_extract(
    regexp_replace(regexp_replace(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*', ''), '[?#].*$', ''),
    '([^/]*)$', 1), ';', 1) END AS local_path
FROM (SELECT DISTINCT url FROM image_blobs)
"""

# ------------------------------------------------------------------ run log

_LOG_FACTS = """
WITH facts AS (
  SELECT run_id, phase, count(*) AS n_lines, max(line_no) AS last_line_no,
         arg_max(contains(line, 'Scraping process completed.'), line_no) AS completed,
         arg_max(substr(line, strpos(line, 'Request parameters: ') + 20), line_no)
           FILTER (WHERE contains(line, 'Request parameters: ')) AS last_params
  FROM run_log GROUP BY run_id, phase
)
"""

RUN_COMPLETED = _LOG_FACTS + "SELECT run_id, phase, n_lines, completed FROM facts"

LAST_REQUEST_PARAMS = _LOG_FACTS + """
SELECT run_id, phase, completed, has_cursor,
       CASE WHEN has_cursor THEN json_extract_string(last_params, '$.drug_name') END AS drug_name,
       CASE WHEN has_cursor THEN TRY_CAST(json_extract(last_params, '$.drug_id') AS BIGINT) END AS drug_id,
       CASE WHEN has_cursor THEN TRY_CAST(json_extract(last_params, '$.qty') AS BIGINT) END AS qty,
       CASE WHEN has_cursor THEN TRY_CAST(json_extract(last_params, '$.pharmacy_id') AS BIGINT) END AS pharmacy_id,
       CASE WHEN has_cursor THEN json_extract_string(last_params, '$.type') END AS type
FROM (SELECT *, (NOT completed AND last_params IS NOT NULL) AS has_cursor FROM facts)
"""

# ------------------------------------------------------------------ failures

def _failures(table: str, phase: str, keys: str, extra: str) -> str:
    return f"""
    SELECT '{phase}' AS phase, run_id, seq, drug_name, drug_id, qty, {extra},
           arg_max(error, response_id) FILTER (WHERE attempt = 2) AS error
    FROM (SELECT DISTINCT * FROM {table})
    WHERE attempt IN (1, 2) AND NOT {_ANSWER}
    GROUP BY run_id, seq, {keys}
    HAVING bool_or(attempt = 1) AND bool_or(attempt = 2)
    """


FAILURE_RECORDS = (
    _failures("price_responses", "prices", "drug_name, drug_id, qty",
              "NULL::BIGINT AS pharmacy_id, NULL::VARCHAR AS type")
    + " UNION ALL "
    + _failures("adj_responses", "adj", "drug_name, drug_id, qty, pharmacy_id, type",
                "pharmacy_id, type")
)

ROUND_PRICE = f"""
WITH a AS (SELECT DISTINCT response_id, body FROM price_responses WHERE {_ANSWER}),
r AS (
  SELECT response_id, unnest(rs) AS result, generate_subscripts(rs, 1) - 1 AS result_pos
  FROM (SELECT *, json_extract(body, '$.data.apiV4Prices.results[*]') AS rs FROM a
        WHERE json_type(body, '$.data.apiV4Prices.results') = 'ARRAY')
),
o AS (
  SELECT response_id, result_pos, unnest(os) AS offer, generate_subscripts(os, 1) - 1 AS offer_pos
  FROM (SELECT *, json_extract(result, '$.prices[*]') AS os FROM r
        WHERE json_type(result, '$.prices') = 'ARRAY')
)
SELECT response_id, result_pos::INTEGER AS result_pos, offer_pos::INTEGER AS offer_pos,
       CASE WHEN json_type(offer, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN json_extract(offer, '$.price')::DOUBLE END AS raw,
       CASE WHEN json_type(offer, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN printf('%.2f', json_extract(offer, '$.price')::DOUBLE)::DECIMAL(12,2) END AS rounded
FROM o
"""

AMBIGUOUS_KEYS = """
SELECT drug_name, count(DISTINCT drug_id) AS n_ids FROM combo_responses
GROUP BY drug_name HAVING count(DISTINCT drug_id) >= 2
"""

ATTACH_RESPONSES = f"""
WITH req AS (
  SELECT drug_id, drug_name, qty, count(DISTINCT response_id) AS n_attempts
  FROM price_responses GROUP BY ALL
),
l AS ({_latest('price_responses', 'drug_id, drug_name, qty',
               'drug_id, drug_name, qty, response_id, run_id, attempt, fetched_at, status')})
SELECT r.drug_id, r.drug_name, r.qty, r.n_attempts, l.response_id, l.run_id, l.attempt,
       l.fetched_at, l.status
FROM req r LEFT JOIN l
  ON r.drug_id IS NOT DISTINCT FROM l.drug_id AND r.drug_name IS NOT DISTINCT FROM l.drug_name
 AND r.qty IS NOT DISTINCT FROM l.qty
"""

COUPON_SAVINGS = _PRICE_CTES + """
SELECT drug_id, drug_name, qty,
       min(price) FILTER (WHERE type = 'COUPON') AS best_coupon,
       min(price) FILTER (WHERE type = 'CASH') AS best_cash,
       (min(price) FILTER (WHERE type = 'CASH') - min(price) FILTER (WHERE type = 'COUPON'))::DECIMAL(13,2) AS saving,
       count(DISTINCT pharmacy_id) FILTER (WHERE type = 'COUPON') AS coupon_pharmacies
FROM book WHERE pharmacy_id IS NOT NULL
GROUP BY drug_id, drug_name, qty
"""

PHARMACY_COVERAGE = _PRICE_CTES + """
SELECT pharmacy_id, max(pharmacy_name) AS pharmacy_name, type, count(*) AS n_offers,
       count(DISTINCT (drug_id, drug_name, qty)) AS n_requests,
       min(price) AS min_price, max(price) AS max_price
FROM book WHERE pharmacy_id IS NOT NULL
GROUP BY pharmacy_id, type
"""

PRICE_CHANGES = f"""
WITH a AS (SELECT DISTINCT * FROM price_responses WHERE {_ANSWER}),
api AS (
  SELECT response_id, run_id, drug_id, drug_name, qty, json_extract(body, '$.data.apiV4Prices') AS api
  FROM a
),
results AS (
  SELECT response_id, run_id, drug_id, drug_name, qty, unnest(rs) AS result
  FROM (SELECT *, json_extract(api, '$.results[*]') AS rs FROM api
        WHERE json_type(api) = 'OBJECT' AND json_type(api, '$.results') = 'ARRAY')
),
offers AS (
  SELECT response_id, run_id, drug_id, drug_name, qty, result, unnest(os) AS offer
  FROM (SELECT *, json_extract(result, '$.prices[*]') AS os FROM results
        WHERE json_type(result, '$.pharmacy') = 'OBJECT' AND json_type(result, '$.prices') = 'ARRAY')
),
dead AS (
  SELECT response_id FROM api WHERE api IS NULL OR json_type(api) <> 'OBJECT'
  UNION
  SELECT response_id FROM results
  WHERE json_type(result, '$.pharmacy') = 'OBJECT'
    AND coalesce(json_type(result, '$.prices'), 'NULL') <> 'ARRAY'
  UNION
  SELECT response_id FROM offers
  WHERE json_extract_string(offer, '$.type') IN ('COUPON', 'CASH', 'GOLD')
    AND coalesce(json_type(offer, '$.price'), 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
per_run AS (
  SELECT drug_id, drug_name, qty, run_id,
         min(printf('%.2f', json_extract(offer, '$.price')::DOUBLE)::DECIMAL(12,2)) AS best_coupon
  FROM offers
  WHERE json_extract_string(offer, '$.type') = 'COUPON'
    AND response_id NOT IN (SELECT response_id FROM dead)
  GROUP BY drug_id, drug_name, qty, run_id
)
SELECT drug_id, drug_name, qty, run_id, best_coupon,
       lag(best_coupon) OVER w AS previous_coupon,
       (best_coupon - lag(best_coupon) OVER w)::DECIMAL(13,2) AS change
FROM per_run
WINDOW w AS (PARTITION BY drug_id, drug_name, qty ORDER BY run_id)
"""

ASSET_MANIFEST = _INFO_CTES + """
SELECT url, file_name, count(*) OVER (PARTITION BY file_name) AS n_same_name
FROM (SELECT DISTINCT image_url AS url, regexp_extract(image_url, '([^/]*)$', 1) AS file_name
      FROM info WHERE image_url IS NOT NULL)
"""

IMAGE_NAME_MISMATCH = _INFO_CTES + r"""
SELECT url, file_name, local_path FROM (
  SELECT url, regexp_extract(url, '([^/]*)$', 1) AS file_name,
         '/images/' || split_part(regexp_extract(
           regexp_replace(regexp_replace(url, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*', ''),
                          '[?#].*$', ''), '([^/]*)$', 1), ';', 1) AS local_path
  FROM (SELECT DISTINCT image_url AS url FROM info WHERE image_url IS NOT NULL))
WHERE file_name <> substr(local_path, 9)
"""

PARSE_RUN_LOG = r"""
WITH m AS (
  SELECT run_id, phase, line_no, line,
         regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - [A-Z]+ - ') AS ok
  FROM run_log
),
p AS (
  SELECT run_id, phase, line_no,
         CASE WHEN ok THEN strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS ts,
         CASE WHEN ok THEN regexp_extract(line, '^[^ ]+ [^ ]+ - ([A-Z]+) - ', 1) END AS level,
         CASE WHEN ok THEN substr(line, strpos(line, ' - ' || regexp_extract(line, '^[^ ]+ [^ ]+ - ([A-Z]+) - ', 1) || ' - ')
                                   + length(regexp_extract(line, '^[^ ]+ [^ ]+ - ([A-Z]+) - ', 1)) + 6)
              ELSE line END AS message
  FROM m
)
SELECT run_id, phase, line_no, ts, level, message,
       starts_with(message, 'Request parameters: ') AS is_request,
       CASE WHEN starts_with(message, 'Request parameters: ')
            THEN json_extract_string(substr(message, 21), '$.drug_name') END AS drug_name,
       CASE WHEN starts_with(message, 'Request parameters: ')
            THEN TRY_CAST(json_extract(substr(message, 21), '$.drug_id') AS BIGINT) END AS drug_id,
       CASE WHEN starts_with(message, 'Request parameters: ')
            THEN TRY_CAST(json_extract(substr(message, 21), '$.qty') AS BIGINT) END AS qty,
       CASE WHEN starts_with(message, 'Request parameters: ')
            THEN TRY_CAST(json_extract(substr(message, 21), '$.pharmacy_id') AS BIGINT) END AS pharmacy_id,
       CASE WHEN starts_with(message, 'Request parameters: ')
            THEN json_extract_string(substr(message, 21), '$.type') END AS type
FROM p
"""

RESUME_AFTER = _LOG_FACTS + """
, stopped AS (
  SELECT run_id,
         CASE WHEN last_params IS NOT NULL THEN json_extract_string(last_params, '$.drug_name') END AS cursor
  FROM facts WHERE phase = 'info' AND NOT completed
),
work AS (SELECT DISTINCT seq, drug_name FROM info_responses),
cut AS (
  SELECT s.run_id, coalesce(min(w.seq), 0) AS cut
  FROM stopped s LEFT JOIN work w ON w.drug_name = s.cursor
  GROUP BY s.run_id
)
SELECT c.run_id, w.seq, w.drug_name FROM cut c JOIN work w ON w.seq > c.cut
"""

ASSIGN_BATCHES = f"""
WITH pending AS ({PENDING_WORK})
SELECT drug_id, drug_name, qty, pharmacy_id, type, rank, (rank - 1) // 100 AS batch_no
FROM (SELECT *, row_number() OVER (ORDER BY drug_id, qty, pharmacy_id, drug_name, type) AS rank
      FROM pending)
"""

_ALL_ANSWER_OFFERS = f"""
a AS (SELECT DISTINCT * FROM price_responses WHERE {_ANSWER}),
api AS (
  SELECT response_id, drug_id, drug_name, qty, json_extract(body, '$.data.apiV4Prices') AS api FROM a
),
results AS (
  SELECT response_id, drug_id, drug_name, qty,
         unnest(rs) AS result, generate_subscripts(rs, 1) - 1 AS result_pos
  FROM (SELECT *, json_extract(api, '$.results[*]') AS rs FROM api
        WHERE json_type(api) = 'OBJECT' AND json_type(api, '$.results') = 'ARRAY')
),
offers AS (
  SELECT response_id, drug_id, drug_name, qty, result_pos,
         json_extract(result, '$.pharmacy') AS pharmacy,
         unnest(os) AS offer, generate_subscripts(os, 1) - 1 AS offer_pos
  FROM (SELECT *, json_extract(result, '$.prices[*]') AS os FROM results
        WHERE json_type(result, '$.pharmacy') = 'OBJECT' AND json_type(result, '$.prices') = 'ARRAY')
),
dead AS (
  SELECT response_id FROM api WHERE api IS NULL OR json_type(api) <> 'OBJECT'
  UNION
  SELECT response_id FROM results
  WHERE json_type(result, '$.pharmacy') = 'OBJECT'
    AND coalesce(json_type(result, '$.prices'), 'NULL') <> 'ARRAY'
  UNION
  SELECT response_id FROM offers
  WHERE json_extract_string(offer, '$.type') IN ('COUPON', 'CASH', 'GOLD')
    AND coalesce(json_type(offer, '$.price'), 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
"""

RESTART_ADJ_PHASE = "WITH " + _ALL_ANSWER_OFFERS + """,
work AS (
  SELECT row_number() OVER (ORDER BY response_id, result_pos, offer_pos) AS seq,
         drug_id, drug_name, qty, json_extract(pharmacy, '$.id')::BIGINT AS pharmacy_id,
         'COUPON' AS type
  FROM offers
  WHERE json_extract_string(offer, '$.type') = 'COUPON'
    AND json_type(pharmacy, '$.id') IN ('BIGINT', 'UBIGINT')
    AND response_id NOT IN (SELECT response_id FROM dead)
),
lines AS (SELECT * FROM run_log WHERE phase = 'adj'),
last_run AS (SELECT max(run_id) AS run_id FROM lines),
stopped AS (
  SELECT l.run_id FROM lines l JOIN last_run r USING (run_id)
  GROUP BY l.run_id
  HAVING NOT arg_max(contains(line, 'Scraping process completed.'), line_no)
),
cursor AS (
  SELECT s.run_id,
         arg_max(substr(line, strpos(line, 'Request parameters: ') + 20), line_no) AS params
  FROM stopped s JOIN lines l USING (run_id)
  WHERE contains(line, 'Request parameters: ')
  GROUP BY s.run_id
),
cut AS (
  SELECT s.run_id, coalesce(max(w.seq), 0) AS cut
  FROM stopped s LEFT JOIN cursor c USING (run_id)
  LEFT JOIN work w
    ON w.drug_id = TRY_CAST(json_extract(c.params, '$.drug_id') AS BIGINT)
   AND w.drug_name = json_extract_string(c.params, '$.drug_name')
   AND w.qty = TRY_CAST(json_extract(c.params, '$.qty') AS BIGINT)
   AND w.pharmacy_id = TRY_CAST(json_extract(c.params, '$.pharmacy_id') AS BIGINT)
   AND w.type = json_extract_string(c.params, '$.type')
  GROUP BY s.run_id
)
SELECT w.seq, w.drug_id, w.drug_name, w.qty, w.pharmacy_id, w.type, (w.seq - c.cut - 1) // 100 AS batch_no
FROM work w JOIN cut c ON w.seq > c.cut
"""

ORACLES: dict[str, str] = {
    "parse_run_log": PARSE_RUN_LOG,
    "resume_after": RESUME_AFTER,
    "assign_batches": ASSIGN_BATCHES,
    "restart_adj_phase": RESTART_ADJ_PHASE,
    "price_changes": PRICE_CHANGES,
    "coupon_savings": COUPON_SAVINGS,
    "pharmacy_coverage": PHARMACY_COVERAGE,
    "load_prices": LOAD_PRICES,
    "flatten_prices": FLATTEN_PRICES,
    "price_placeholders": PRICE_PLACEHOLDERS,
    "coupon_price_lookup": COUPON_PRICE_LOOKUP,
    "coupon_work_list": COUPON_WORK_LIST,
    "flatten_adjudication": FLATTEN_ADJUDICATION,
    "load_adjudication": LOAD_ADJUDICATION,
    "adjudicate_missing_pharmacy": ADJUDICATE_MISSING_PHARMACY,
    "pending_work": PENDING_WORK,
    "flatten_info": FLATTEN_INFO,
    "load_drug_info": LOAD_DRUG_INFO,
    "response_errors": RESPONSE_ERRORS,
    "strip_html_tags": STRIP_HTML_TAGS,
    "combo_work_list": COMBO_WORK_LIST,
    "slugify_names": SLUGIFY_NAMES,
    "run_completed": RUN_COMPLETED,
    "last_request_params": LAST_REQUEST_PARAMS,
    "failure_records": FAILURE_RECORDS,
    "round_price": ROUND_PRICE,
    "ambiguous_keys": AMBIGUOUS_KEYS,
    "attach_responses": ATTACH_RESPONSES,
}

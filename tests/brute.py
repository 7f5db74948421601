"""Plain-Python statements of the loading rules, row by row, for comparison with Spark.

Nothing here is shared with the library: bodies are read with the json module,
and every rule is written the obvious way over pandas frames. Slow, but small
scale folders are small.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd

KEPT = ("COUPON", "CASH", "GOLD")
MARKER = "Scraping process completed."
PREFIX = "Request parameters: "


def load(sf: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{sf}/{name}.parquet")
    return df.astype(object).where(pd.notna(df), None)


def records(df: pd.DataFrame) -> list[dict]:
    return df.astype(object).where(pd.notna(df), None).to_dict("records")


def parse_object(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_answer(row) -> bool:
    return row["error"] is None and parse_object(row["body"]) is not None


def once(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def latest(rows: list[dict], keys: list[str]) -> dict:
    best: dict = {}
    for r in rows:
        if not is_answer(r):
            continue
        k = tuple(r[c] for c in keys)
        if k not in best or (r["fetched_at"], r["response_id"]) > (
            best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def cents(v: float) -> Decimal:
    return Decimal(f"{round(v, 2):.2f}")


def obj(v):
    return v if isinstance(v, dict) else None


# ------------------------------------------------------------------- prices

def price_answer(body: dict):
    """(status, rows): status 'dead', 'placeholder' or 'offers'."""
    api = obj(obj(body.get("data")) and body["data"].get("apiV4Prices"))
    if api is None:
        return "dead", []
    results = api.get("results")
    if results is not None and not isinstance(results, list):
        return "dead", []
    if not results:
        return "placeholder", [(None, None, "COUPON", None, "No Price Found", None, None)]
    rows = []
    for i, r in enumerate(results):
        r = obj(r) or {}
        ph = obj(r.get("pharmacy"))
        if ph is None:
            continue
        prices = r.get("prices")
        if not isinstance(prices, list):
            return "dead", []
        for j, o in enumerate(prices):
            o = obj(o) or {}
            if o.get("type") in KEPT:
                if not is_num(o.get("price")) or abs(cents(o["price"])) >= 10**10:
                    return "dead", []
                pid = ph.get("id") if is_int(ph.get("id")) else None
                name = ph.get("name")
                rows.append((pid, name, o["type"], cents(o["price"]), None, i, j))
    return "offers", rows


def price_rows_of(r: dict) -> list[tuple]:
    status, rows = price_answer(parse_object(r["body"]))
    return [] if status == "dead" else rows


def load_prices(sf: str) -> pd.DataFrame:
    out = []
    for k, r in latest(records(load(sf, "price_responses")), ["drug_id", "drug_name", "qty"]).items():
        for row in price_rows_of(r):
            out.append(k + row)
    return pd.DataFrame(out, columns=["drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name",
                                      "type", "price", "price_status", "result_pos", "offer_pos"])


def answer_rows(sf: str, attempts=(1, 2, 3)) -> list[dict]:
    out = []
    for r in once(records(load(sf, "price_responses"))):
        if r["attempt"] in attempts and is_answer(r):
            for row in price_rows_of(r):
                out.append(dict(r, pharmacy_id=row[0], pharmacy_name=row[1], type=row[2], price=row[3],
                                price_status=row[4], result_pos=row[5], offer_pos=row[6]))
    return out


# ------------------------------------------------------------------- combos

def pairs(text):
    try:
        value = json.loads(text, object_pairs_hook=lambda p: ("__pairs__", p))
    except (ValueError, TypeError):
        return None
    return value[1] if isinstance(value, tuple) else None


def as_dict(v):
    """Struct view of a pairs object: the last value of a repeated field wins."""
    return dict(v[1]) if isinstance(v, tuple) else None


def combo_answer(r: dict):
    """(status, matched_key, matched_by, rows); status 'dead', 'empty' or 'ok'."""
    body = parse_object(r["body"])
    coupon = obj(obj(body.get("data")) and body["data"].get("coupon"))
    if coupon is None:
        return "empty", None, None, []
    detail = obj(obj(coupon.get("_analytics")) and coupon["_analytics"].get("drug_detail")) or {}
    text = detail.get("drug_equivalents")
    entries = pairs(text) if isinstance(text, str) else None
    if entries is None:
        return "dead", None, None, []
    display = detail.get("display")
    chosen, by = None, None
    for other, how in ((r["drug_name"], "name"), (display, "display")):
        if other is None:
            continue
        hits = [(k, v) for k, v in entries if k.lower() == other.lower()]
        if hits:
            chosen, by = hits[-1], how
            break
    if chosen is None:
        return "dead", None, None, []
    key, value = chosen
    entry = as_dict(value) or {}
    form_sort = entry.get("form_sort") if isinstance(entry.get("form_sort"), list) else []
    forms = entry.get("forms")
    form_pairs = forms[1] if isinstance(forms, tuple) else None
    names = [k for k, _ in form_pairs] if form_pairs is not None else []
    if any(f is None or f not in names for f in form_sort):
        return "dead", key, by, []
    rows = []
    for i, f in enumerate(form_sort):
        form = as_dict(next(v for k, v in form_pairs if k == f)) or {}
        dosages = form.get("dosages")
        for j, (d, dv) in enumerate(dosages[1] if isinstance(dosages, tuple) else []):
            dv = as_dict(dv) or {}
            qs = dv.get("quantities")
            rows.append((r["drug_id"], dv.get("drug_id") if is_int(dv.get("drug_id")) else None,
                         r["drug_name"], entry.get("generic"), f, d,
                         tuple(qs) if isinstance(qs, list) else None, i, j))
    return "ok", key, by, rows


def flatten_combos(sf: str) -> pd.DataFrame:
    out = []
    for r in latest(records(load(sf, "combo_responses")), ["drug_id", "drug_name"]).values():
        status, _, _, rows = combo_answer(r)
        if status == "ok":
            out.extend(rows)
    return pd.DataFrame(out, columns=["concept_id", "drug_id", "drug_name", "generic_status", "form",
                                      "dosage", "qtys", "form_pos", "dosage_pos"])


def lookup_ignore_case(sf: str) -> pd.DataFrame:
    out = []
    for r in latest(records(load(sf, "combo_responses")), ["drug_id", "drug_name"]).values():
        body = parse_object(r["body"])
        coupon = obj(obj(body.get("data")) and body["data"].get("coupon"))
        if coupon is None:
            continue
        detail = obj(obj(coupon.get("_analytics")) and coupon["_analytics"].get("drug_detail")) or {}
        text = detail.get("drug_equivalents")
        if not isinstance(text, str) or pairs(text) is None:
            continue
        _, key, by, _ = combo_answer(r)
        out.append((r["drug_id"], r["drug_name"], key, by))
    return pd.DataFrame(out, columns=["drug_id", "drug_name", "matched_key", "matched_by"])


# --------------------------------------------------------------------- info

def info_dead(body: dict) -> bool:
    dc = obj(obj(body.get("data")) and body["data"].get("drugConcept"))
    if dc is None:
        return True
    idx, choices = dc.get("selected_index"), dc.get("choices")
    return not is_int(idx) or not isinstance(choices, list) or not 0 <= idx < len(choices)


def has_errors(body: dict) -> bool:
    return isinstance(body.get("errors"), list) and len(body["errors"]) > 0


def adj_dead(body: dict) -> bool:
    return obj(body.get("data")) is None


# ----------------------------------------------------------------- outcomes

def outcome(phase: str, r: dict) -> str:
    if not is_answer(r):
        return "exception"
    body = parse_object(r["body"])
    if has_errors(body):
        return "error_answer"
    if phase == "info":
        return "malformed" if info_dead(body) else "success"
    if phase == "adj":
        return "malformed" if adj_dead(body) else "success"
    if phase == "combos":
        status, _, _, rows = combo_answer(r)
        return {"dead": "malformed", "empty": "empty"}.get(status, "success" if rows else "empty")
    status, rows = price_answer(body)
    if status == "dead":
        return "malformed"
    return "success" if rows else "empty"


TABLES = {"info": "info_responses", "combos": "combo_responses", "prices": "price_responses",
          "adj": "adj_responses"}
KEYS = {"info": ["drug_name"], "combos": ["drug_id", "drug_name"],
        "prices": ["drug_id", "drug_name", "qty"],
        "adj": ["drug_id", "drug_name", "qty", "pharmacy_id", "type"]}


def split_outcomes(sf: str) -> pd.DataFrame:
    out = []
    for phase, table in TABLES.items():
        for r in once(records(load(sf, table))):
            out.append((phase, r["response_id"], r["run_id"], r["seq"], r["attempt"], outcome(phase, r)))
    return pd.DataFrame(out, columns=["phase", "response_id", "run_id", "seq", "attempt", "outcome"])


def dead_letters(sf: str) -> pd.DataFrame:
    out = []
    for phase, table in TABLES.items():
        for r in latest(records(load(sf, table)), KEYS[phase]).values():
            o = outcome(phase, r)
            if o == "malformed":
                out.append((phase, r["response_id"], r["drug_name"],
                            r.get("drug_id") if phase != "info" else None,
                            r.get("qty"), r.get("pharmacy_id")))
    return pd.DataFrame(out, columns=["phase", "response_id", "drug_name", "drug_id", "qty",
                                      "pharmacy_id"])


# ----------------------------------------------------------------- failures

def failures(sf: str, phase: str = "prices") -> dict:
    rows = once(records(load(sf, TABLES[phase])))
    by = {}
    for r in rows:
        if r["attempt"] in (1, 2) and not is_answer(r):
            by.setdefault((r["run_id"], r["seq"]), {}).setdefault(r["attempt"], []).append(r)
    return {k: v for k, v in by.items() if 1 in v and 2 in v}


def carry_last_success(sf: str) -> pd.DataFrame:
    rows = once(records(load(sf, "price_responses")))
    anchors = {}
    for r in rows:
        if r["attempt"] == 1 and is_answer(r):
            got = price_rows_of(r)
            if got:
                anchors[(r["run_id"], r["seq"])] = (r, got[-1])
    out = []
    for (run, seq), attempts in failures(sf).items():
        req = attempts[1][0]
        cands = [s for (rr, s) in anchors if rr == run and s < seq]
        if cands:
            s = max(cands)
            a, row = anchors[(run, s)]
            out.append((run, seq, req["drug_id"], req["drug_name"], req["qty"], s, row[5], row[6],
                        row[0], row[2], row[3]))
        else:
            out.append((run, seq, req["drug_id"], req["drug_name"], req["qty"]) + (None,) * 6)
    return pd.DataFrame(out, columns=[
        "run_id", "seq", "drug_id", "drug_name", "qty", "anchor_seq", "anchor_result_pos",
        "anchor_offer_pos", "anchor_pharmacy_id", "anchor_type", "anchor_price"])


def merge_retry_round(sf: str) -> pd.DataFrame:
    out = []
    for phase in ("prices", "adj"):
        rows = once(records(load(sf, TABLES[phase])))
        third = {}
        for r in rows:
            if r["attempt"] == 3:
                k = (r["run_id"], r["seq"])
                if k not in third or (r["fetched_at"], r["response_id"]) > (
                        third[k]["fetched_at"], third[k]["response_id"]):
                    third[k] = r
        for k, attempts in failures(sf, phase).items():
            req = attempts[1][0]
            t = third.get(k)
            result, n = "failed", 0
            if t is not None and is_answer(t):
                if phase == "prices":
                    status, got = price_answer(parse_object(t["body"]))
                    dead = status == "dead"
                else:
                    dead, got = adj_dead(parse_object(t["body"])), [1]
                result, n = ("dead_letter", 0) if dead else ("recovered", len(got))
            out.append((phase, k[0], k[1], req["drug_id"], req["drug_name"], req["qty"],
                        req.get("pharmacy_id"), result, n))
    return pd.DataFrame(out, columns=["phase", "run_id", "seq", "drug_id", "drug_name", "qty",
                                      "pharmacy_id", "outcome", "recovered_rows"])


def drop_replayed_rows(sf: str) -> pd.DataFrame:
    rows = answer_rows(sf)
    runs = sorted({r["run_id"] for r in records(load(sf, "price_responses"))})
    nxt = dict(zip(runs, runs[1:]))
    answered = {(r["run_id"], r["seq"], r["drug_id"], r["drug_name"], r["qty"])
                for r in once(records(load(sf, "price_responses"))) if is_answer(r)}
    cols = ["drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "type", "price"]
    replay = set()
    for r in rows:
        prev = [p for p, n in nxt.items() if n == r["run_id"]]
        if prev and (prev[0], r["seq"], r["drug_id"], r["drug_name"], r["qty"]) in answered:
            replay.add((prev[0],) + tuple(r[c] for c in cols))
    out = [(r["run_id"], r["response_id"], r["result_pos"], r["offer_pos"]) + tuple(r[c] for c in cols)
           for r in rows if (r["run_id"],) + tuple(r[c] for c in cols) not in replay]
    return pd.DataFrame(out, columns=["run_id", "response_id", "result_pos", "offer_pos"] + cols)


# ------------------------------------------------------------------ run log

def last_request(sf: str) -> dict:
    """run_id -> (phase, completed, params dict or None)."""
    runs: dict = {}
    for r in records(load(sf, "run_log")):
        runs.setdefault(r["run_id"], []).append(r)
    out = {}
    for run, lines in runs.items():
        lines.sort(key=lambda r: r["line_no"])
        completed = MARKER in lines[-1]["line"]
        reqs = [r for r in lines if PREFIX in r["line"]]
        params = None
        if reqs and not completed:
            text = reqs[-1]["line"].split(PREFIX, 1)[1]
            params = json.loads(text)
        out[run] = (lines[0]["phase"], completed, params)
    return out


def resume_after(sf: str) -> pd.DataFrame:
    work = sorted({(r["seq"], r["drug_name"]) for r in records(load(sf, "info_responses"))})
    out = []
    for run, (phase, completed, params) in last_request(sf).items():
        if phase != "info" or completed:
            continue
        cut = 0
        if params is not None:
            hits = [s for s, n in work if n == params.get("drug_name")]
            cut = min(hits) if hits else 0
        out.extend((run, s, n) for s, n in work if s > cut)
    return pd.DataFrame(out, columns=["run_id", "seq", "drug_name"])


def restart_adj_phase(sf: str) -> pd.DataFrame:
    work = []
    for r in sorted(once(records(load(sf, "price_responses"))), key=lambda r: r["response_id"]):
        if is_answer(r):
            for row in price_rows_of(r):
                if row[2] == "COUPON" and row[0] is not None:
                    work.append((r["drug_id"], r["drug_name"], r["qty"], row[0], "COUPON"))
    info = last_request(sf)
    adj_runs = [run for run, (phase, _, _) in info.items() if phase == "adj"]
    if not adj_runs:
        return pd.DataFrame([], columns=["seq", "drug_id", "drug_name", "qty", "pharmacy_id", "type",
                                         "batch_no"])
    _, completed, params = info[max(adj_runs)]
    out = []
    if not completed:
        cut = 0
        if params is not None:
            key = tuple(params.get(k) for k in ["drug_id", "drug_name", "qty", "pharmacy_id", "type"])
            hits = [i + 1 for i, w in enumerate(work) if w == key and None not in key]
            cut = max(hits) if hits else 0
        for i, w in enumerate(work):
            seq = i + 1
            if seq > cut:
                out.append((seq,) + w + ((seq - cut - 1) // 100,))
    return pd.DataFrame(out, columns=["seq", "drug_id", "drug_name", "qty", "pharmacy_id", "type",
                                      "batch_no"])


# ------------------------------------------------------------------- assets

def image_name_mismatch(info_urls: list[str]) -> pd.DataFrame:
    out = []
    for url in sorted(set(u for u in info_urls if u is not None)):
        name = url.rsplit("/", 1)[-1]
        path = re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*", "", url)
        path = re.split(r"[?#]", path, maxsplit=1)[0]
        served = path.rsplit("/", 1)[-1].split(";", 1)[0]
        if name != served:
            out.append((url, name, "/images/" + served))
    return pd.DataFrame(out, columns=["url", "file_name", "local_path"])


def request_log_rows(sf: str) -> pd.DataFrame:
    keys = sorted({(r["drug_id"], r["drug_name"], r["qty"]) for r in records(load(sf, "price_responses"))},
                  key=repr)
    return pd.DataFrame(
        [k + (json.dumps({"drug_id": k[0], "drug_name": k[1], "qty": k[2]}),) for k in keys],
        columns=["drug_id", "drug_name", "qty", "params"])


# ------------------------------------------------------------ repair round

def _key(v):
    """Sort key with nulls first."""
    return (v is not None, v if v is not None else 0)


def run_output(sf: str) -> dict:
    """run_id -> rows of attempt-1/2 answers, as dicts."""
    out: dict = {}
    for r in answer_rows(sf, attempts=(1, 2)):
        out.setdefault(r["run_id"], []).append(r)
    return out


def splice_recovered(sf: str) -> pd.DataFrame:
    cols = ["drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "type", "price"]
    carry = records(carry_last_success(sf))
    outputs = run_output(sf)
    rows = once(records(load(sf, "price_responses")))
    third = {}
    for r in rows:
        if r["attempt"] == 3:
            k = (r["run_id"], r["seq"])
            if k not in third or (r["fetched_at"], r["response_id"]) > (
                    third[k]["fetched_at"], third[k]["response_id"]):
                third[k] = r
    by_seq = {(r["run_id"], r["seq"], r["attempt"]): r for r in rows}
    out = []
    for run in sorted({r["run_id"] for r in rows}):
        orig = sorted(outputs.get(run, []), key=lambda r: (_key(r["seq"]), _key(r["result_pos"]),
                                                           _key(r["offer_pos"]), r["response_id"]))
        fails = sorted([c for c in carry if c["run_id"] == run], key=lambda c: c["seq"])
        groups: dict = {}
        for c in fails:
            a = (c["anchor_seq"], c["anchor_result_pos"], c["anchor_offer_pos"])
            groups.setdefault(a, []).append(c)
        order = sorted(groups, key=lambda a: min(c["seq"] for c in groups[a]))
        placed = {"none": [], "end": [], "after": {}}
        for a in order:
            members = groups[a]
            if a[0] is None:
                status = "none"
            else:
                anchor_req = by_seq[(run, a[0], 1)]
                arow = [r for r in orig if r["seq"] == a[0] and r["attempt"] == 1][-1]
                key = tuple(arow[c] for c in cols)
                n = sum(1 for r in orig if None not in key and key[3] != 0
                        and tuple(r[c] for c in cols) == key)
                status = "missing" if n == 0 else "unique" if n == 1 else "ambiguous"
                del anchor_req
            rec = []
            for c in members:
                t = third.get((run, c["seq"]))
                if t is not None and is_answer(t):
                    got = price_rows_of(t)
                    rec += [(c["seq"], row[5], row[6], status) for row in sorted(
                        got, key=lambda g: (_key(g[5]), _key(g[6])))]
            if status == "none":
                placed["none"] += rec
            elif status == "unique":
                placed["after"].setdefault(a, []).extend(rec)
            else:
                placed["end"] += rec
        seq_out = [(s, 3, rp, op, True, st) for s, rp, op, st in placed["none"]]
        for r in orig:
            seq_out.append((r["seq"], r["attempt"], r["result_pos"], r["offer_pos"], False, None))
            a = (r["seq"], r["result_pos"], r["offer_pos"])
            if r["attempt"] == 1 and a in placed["after"]:
                seq_out += [(s, 3, rp, op, True, st) for s, rp, op, st in placed["after"].pop(a)]
        seq_out += [(s, 3, rp, op, True, st) for s, rp, op, st in placed["end"]]
        out += [(run, i + 1) + row for i, row in enumerate(seq_out)]
    return pd.DataFrame(out, columns=["run_id", "row_no", "seq", "attempt", "result_pos", "offer_pos",
                                      "is_recovered", "anchor_status"])


def last_written_row(sf: str) -> pd.DataFrame:
    out = []
    for run, rows in run_output(sf).items():
        r = max(rows, key=lambda r: (_key(r["seq"]), _key(r["result_pos"]), _key(r["offer_pos"])))
        out.append((run, r["seq"], r["drug_id"], r["drug_name"], r["qty"], r["pharmacy_id"],
                    r["pharmacy_name"], r["type"], r["price"]))
    return pd.DataFrame(out, columns=["run_id", "seq", "drug_id", "drug_name", "qty", "pharmacy_id",
                                      "pharmacy_name", "type", "price"])


def combos_exploded_in_order(sf: str) -> list[tuple]:
    rows = []
    for r in latest(records(load(sf, "combo_responses")), ["drug_id", "drug_name"]).values():
        status, _, _, got = combo_answer(r)
        if status != "ok":
            continue
        for c in got:
            qs = c[6] if c[6] else [None]
            for q_pos, q in enumerate(qs):
                rows.append((r["seq"],) + c[:6] + (q,) + c[7:] + ((q_pos if c[6] else None),))
    rows.sort(key=lambda t: tuple(_key(v) for v in (t[0], t[1], t[3], t[8], t[9], t[10])))
    return rows


def export_in_source_order(sf: str) -> pd.DataFrame:
    rows = combos_exploded_in_order(sf)
    return pd.DataFrame([(i + 1,) + t[1:] for i, t in enumerate(rows)], columns=[
        "row_no", "concept_id", "drug_id", "drug_name", "generic_status", "form", "dosage", "qty",
        "form_pos", "dosage_pos", "qty_pos"])


def restart_price_phase(sf: str) -> pd.DataFrame:
    work = [(t[2], t[3], t[7]) for t in combos_exploded_in_order(sf) if t[7] is not None]
    info = last_request(sf)
    stopped = [run for run, (phase, completed, _) in info.items() if phase == "prices" and not completed]
    cols = ["seq", "drug_id", "drug_name", "qty", "batch_no"]
    if not stopped:
        return pd.DataFrame([], columns=cols)
    run = max(stopped)
    params = info[run][2]
    if params is not None:
        cursor = (params.get("drug_id"), params.get("drug_name"), params.get("qty"))
    else:
        lw = records(last_written_row(sf))
        lw = [r for r in lw if r["run_id"] == run]
        cursor = (lw[0]["drug_id"], lw[0]["drug_name"], lw[0]["qty"]) if lw else None
    cut = 0
    if cursor is not None and None not in cursor:
        hits = [i + 1 for i, w in enumerate(work) if w == cursor]
        cut = max(hits) if hits else 0
    return pd.DataFrame([(i + 1,) + w + ((i - cut) // 100,) for i, w in enumerate(work) if i + 1 > cut],
                        columns=cols)


# ------------------------------------------------------------ completeness

def info_rows(sf: str) -> list[tuple]:
    """(drug_name, drug_id, image_url) of load_drug_info rows."""
    out = []
    for name, r in latest(records(load(sf, "info_responses")), ["drug_name"]).items():
        body = parse_object(r["body"])
        if has_errors(body) or info_dead(body):
            continue
        dc = body["data"]["drugConcept"]
        choice = obj(dc["choices"][dc["selected_index"]]) or {}
        show = (obj(choice.get("display_info")) or {}).get("has_images") is True
        src = (obj(choice.get("image_transparent")) or {}).get("src") if show else None
        out.append((name[0], choice.get("id") if is_int(choice.get("id")) else None, src))
    return out


def stage_completeness(sf: str, listed: list[str]) -> pd.DataFrame:
    work = {
        "info": {(n,) for n in listed if n is not None},
        "combos": {(i, n) for n, i, _ in info_rows(sf)},
        "prices": {(t[2], t[3], t[7]) for t in combos_exploded_in_order(sf) if t[7] is not None},
        "adj": {tuple(r[c] for c in KEYS["adj"]) for r in records(load_prices(sf))
                if r["type"] == "COUPON" and r["pharmacy_id"] is not None},
    }
    out = []
    for phase, table in TABLES.items():
        tried, ok = set(), set()
        for r in records(load(sf, table)):
            k = tuple(r[c] for c in KEYS[phase])
            tried.add(k)
            if is_answer(r):
                ok.add(k)
        w = work[phase]
        done = len(w & ok)
        failed = len((w & tried) - ok)
        pending = len(w - tried)
        out.append((phase, len(w), done, failed, pending, len(tried - w), failed + pending == 0))
    return pd.DataFrame(out, columns=["phase", "expected", "done", "failed", "pending", "extra",
                                      "complete"])


def stage_row_counts(sf: str) -> pd.DataFrame:
    book = records(load_prices(sf))
    coupons = [r for r in book if r["type"] == "COUPON"]
    codes = {}
    for k, r in latest(records(load(sf, "adj_responses")), KEYS["adj"]).items():
        if not adj_dead(parse_object(r["body"])):
            codes[k] = True
    adj = sum(1 for r in coupons if r["pharmacy_id"] is None or tuple(r[c] for c in KEYS["adj"]) in codes)
    errors = sum(1 for r in latest(records(load(sf, "info_responses")), ["drug_name"]).values()
                 if has_errors(parse_object(r["body"])))
    combos = flatten_combos(sf)
    return pd.DataFrame([
        ("info", len(info_rows(sf))), ("info_errors", errors), ("combos", len(combos)),
        ("combos_exploded", len(combos_exploded_in_order(sf))), ("prices", len(book)), ("adj", adj),
    ], columns=["table_name", "row_count"])


def check_cursor(sf: str) -> pd.DataFrame:
    work = {(t[2], t[3], t[7]) for t in combos_exploded_in_order(sf)}
    out = []
    for run, (phase, completed, params) in last_request(sf).items():
        if phase == "prices" and params is not None:
            key = (params.get("drug_id"), params.get("drug_name"), params.get("qty"))
            out.append((run,) + key + (None not in key and key in work,))
    return pd.DataFrame(out, columns=["run_id", "drug_id", "drug_name", "qty", "valid"])


def asset_manifest(sf: str) -> pd.DataFrame:
    urls = sorted({u for _, _, u in info_rows(sf) if u is not None})
    names = {u: u.rsplit("/", 1)[-1] for u in urls}
    counts: dict = {}
    for n in names.values():
        counts[n] = counts.get(n, 0) + 1
    return pd.DataFrame([(u, names[u], counts[names[u]]) for u in urls],
                        columns=["url", "file_name", "n_same_name"])


def download_images(sf: str) -> pd.DataFrame:
    blobs = records(load(sf, "image_blobs"))
    out = []
    for m in records(asset_manifest(sf)):
        u, name = m["url"], m["file_name"]
        ok = [b for b in blobs if b["url"] == u and b["status"] == 200]
        best = max(ok, key=lambda b: (b["fetched_at"], b["blob_id"])) if ok else None
        content = bytes(best["content"]) if best else None
        out.append((u, name, best is not None, content, len(content) if content is not None else None))
    return pd.DataFrame(out, columns=["url", "file_name", "stored", "content", "n_bytes"])


def build_price_book_adj(sf: str) -> pd.DataFrame:
    work = {(t[2], t[3], t[7]) for t in combos_exploded_in_order(sf) if t[7] is not None}
    book = [r for r in records(load_prices(sf)) if (r["drug_id"], r["drug_name"], r["qty"]) in work]
    codes = {}
    for k, r in latest(records(load(sf, "adj_responses")), KEYS["adj"]).items():
        body = parse_object(r["body"])
        if not adj_dead(body):
            info = obj((obj(body["data"].get("coupon")) or {}).get("adjudication_info")) or {}
            codes[k] = tuple(info.get(c) or None for c in ("group_id", "bin", "pcn"))
    out = []
    for r in book:
        if r["type"] != "COUPON":
            continue
        k = tuple(r[c] for c in KEYS["adj"])
        if r["pharmacy_id"] is None:
            c = (None, None, None)
        elif k in codes:
            c = codes[k]
        else:
            continue
        out.append((r["drug_name"], r["drug_id"], r["qty"], r["pharmacy_id"]) + c +
                   (r["type"], r["result_pos"], r["offer_pos"]))
    return pd.DataFrame(out, columns=["drug_name", "drug_id", "qty", "pharmacy_id", "group_id", "bin",
                                      "pcn", "type", "result_pos", "offer_pos"])


LINE = re.compile(r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - (.*)$")


def parse_run_log(sf: str) -> pd.DataFrame:
    import datetime as dt

    out = []
    for r in records(load(sf, "run_log")):
        m = LINE.match(r["line"])
        ts = level = None
        message = r["line"]
        if m:
            ts = dt.datetime.strptime(f"{m[1]} {m[2]}.{m[3]}000", "%Y-%m-%d %H:%M:%S.%f")
            level, message = m[4], m[5]
        is_req = message.startswith(PREFIX)
        fields = [None] * 5
        if is_req:
            try:
                params = json.loads(message[len(PREFIX):])
            except ValueError:
                params = None
            if isinstance(params, dict):
                fields = [params.get("drug_name"), params.get("drug_id"), params.get("qty"),
                          params.get("pharmacy_id"), params.get("type")]
        out.append((r["run_id"], r["phase"], r["line_no"], ts, level, message, is_req, *fields))
    return pd.DataFrame(out, columns=["run_id", "phase", "line_no", "ts", "level", "message",
                                      "is_request", "drug_name", "drug_id", "qty", "pharmacy_id", "type"])


def adj_answers(sf: str) -> pd.DataFrame:
    out = []
    for r in once(records(load(sf, "adj_responses"))):
        if not is_answer(r):
            continue
        body = parse_object(r["body"])
        if adj_dead(body):
            continue
        info = obj((obj(body["data"].get("coupon")) or {}).get("adjudication_info")) or {}
        out.append((r["response_id"], r["run_id"], r["seq"], r["attempt"], r["drug_id"], r["drug_name"],
                    r["qty"], r["pharmacy_id"], r["type"]) +
                   tuple(info.get(c) or None for c in ("group_id", "bin", "pcn")))
    return pd.DataFrame(out, columns=["response_id", "run_id", "seq", "attempt", "drug_id", "drug_name",
                                      "qty", "pharmacy_id", "type", "group_id", "bin", "pcn"])


def info_answers(sf: str) -> pd.DataFrame:
    out = []
    for r in once(records(load(sf, "info_responses"))):
        if not is_answer(r):
            continue
        body = parse_object(r["body"])
        head = (r["response_id"], r["run_id"], r["seq"], r["attempt"], r["drug_name"])
        if has_errors(body):
            first = obj(body["errors"][0]) or {}
            out.append(head + (True, first.get("message")) + (None,) * 6)
            continue
        if info_dead(body):
            continue
        dc = body["data"]["drugConcept"]
        choice = obj(dc["choices"][dc["selected_index"]]) or {}
        show = (obj(choice.get("display_info")) or {}).get("has_images") is True
        words = (obj(dc.get("subtitles")) or {}).get("words")
        sub = (obj(words[0]) or {}).get("label") if isinstance(words, list) and words else None
        sched = choice.get("schedule")
        out.append(head + (False, None, choice.get("id") if is_int(choice.get("id")) else None,
                           (obj(dc.get("drug_class")) or {}).get("name"), sub,
                           sched if is_int(sched) else None, dc.get("description"),
                           (obj(choice.get("image_transparent")) or {}).get("src") if show else None))
    return pd.DataFrame(out, columns=["response_id", "run_id", "seq", "attempt", "drug_name", "is_error",
                                      "err_msg", "drug_id", "drug_class", "sub_name", "schedule",
                                      "description", "image_url"])

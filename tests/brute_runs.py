"""Plain-Python statements of how runs are repaired, restarted and audited, row by row."""

from __future__ import annotations

import json
from urllib.parse import parse_qs, urlsplit

import pandas as pd

import brute
from brute import KEYS, PREFIX, TABLES, load, once, records


def attempt_rows(sf: str, phase: str) -> dict[int, list[dict]]:
    """response_id -> the flattened rows of that answer alone."""
    out: dict[int, list[dict]] = {}
    if phase in ("info", "adj"):
        answers = brute.info_answers(sf) if phase == "info" else brute.adj_answers(sf)
        for r in records(answers):
            if not r.get("is_error"):
                out[r["response_id"]] = [r]
        return out
    names = ["concept_id", "drug_id", "drug_name", "generic_status", "form", "dosage", "qtys", "form_pos", "dosage_pos"]
    for r in once(records(load(sf, TABLES[phase]))):
        if brute.is_answer(r):
            status, _, _, rows = brute.combo_answer(r)
            if status == "ok" and rows:
                out[r["response_id"]] = [dict(zip(names, row)) for row in rows]
    return out


def retries(sf: str, phase: str) -> list[dict]:
    """Failure records with the outcome of their last deferred retry."""
    third: dict = {}
    for r in once(records(load(sf, TABLES[phase]))):
        if r["attempt"] == 3:
            third.setdefault((r["run_id"], r["seq"]), []).append(r)
    rows, out = attempt_rows(sf, phase), []
    for key, tried in brute.failures(sf, phase).items():
        last = max(third.get(key, []), key=lambda r: (r["fetched_at"], r["response_id"]), default=None)
        outcome = "failed"
        if last and brute.is_answer(last):
            errors = phase == "info" and brute.has_errors(brute.parse_object(last["body"]))
            dead = {"info": lambda: brute.info_dead(brute.parse_object(last["body"])),
                    "combos": lambda: brute.combo_answer(last)[0] == "dead",
                    "adj": lambda: brute.adj_dead(brute.parse_object(last["body"]))}[phase]()
            outcome = "dead_letter" if dead and not errors else "recovered"
        found = rows.get(last["response_id"], []) if outcome == "recovered" else []
        out.append(dict(tried[2][0], outcome=outcome, rows=found, retry=last))
    return out


def retry_catalog_failures(sf: str) -> pd.DataFrame:
    out = [
        (phase, r["run_id"], r["seq"], r["drug_name"], r.get("drug_id"), r["error"], r["outcome"], len(r["rows"]))
        for phase in ("info", "combos") for r in retries(sf, phase)
    ]
    return pd.DataFrame(out, columns=["phase", "run_id", "seq", "drug_name", "drug_id", "error", "outcome", "recovered_rows"])


MATCH = {
    "info": ["drug_name", "drug_id", "drug_class", "sub_name", "schedule", "description", "image_url"],
    "combos": ["drug_id", "drug_name", "generic_status", "form", "dosage", "qtys"],
    "adj": ["drug_id", "drug_name", "qty", "pharmacy_id", "group_id", "bin", "pcn"],
}


def repaired(sf: str, phase: str) -> list[dict]:
    """Every run's rows with recovered ones put after their anchors, numbered."""
    rows, runs = attempt_rows(sf, phase), {}
    for r in once(records(load(sf, TABLES[phase]))):
        runs.setdefault(r["run_id"], []).append(r)
    failed, out = retries(sf, phase), []
    for run, tried in runs.items():
        tried.sort(key=lambda r: (r["seq"], r["attempt"], r["response_id"]))
        original = [
            dict(row, run_id=run, seq=r["seq"], attempt=r["attempt"], response_id=r["response_id"],
                 is_recovered=False, anchor_status=None)
            for r in tried if r["attempt"] in (1, 2) for row in rows.get(r["response_id"], [])
        ]
        first, last, after = [], [], {}
        for f in sorted((f for f in failed if f["run_id"] == run), key=lambda f: f["seq"]):
            before = [i for i, r in enumerate(original) if r["attempt"] == 1 and r["seq"] < f["seq"]]
            if not before:
                status, place = "none", first
            else:
                key = [original[before[-1]][c] for c in MATCH[phase]]
                same = [i for i, r in enumerate(original) if [r[c] for c in MATCH[phase]] == key]
                if None in key or phase == "adj" and original[before[-1]]["pharmacy_id"] == 0:
                    same = []
                status = {0: "missing", 1: "unique"}.get(len(same), "ambiguous")
                place = after.setdefault(same[0], []) if status == "unique" else last
            for row in f["rows"]:
                place.append(dict(row, run_id=run, seq=f["seq"], attempt=3, response_id=f["retry"]["response_id"],
                                  is_recovered=True, anchor_status=status))
        placed = first + [r for i, o in enumerate(original) for r in [o, *after.get(i, [])]] + last
        out += [dict(r, phase=phase, row_no=i + 1) for i, r in enumerate(placed)]
    return out


def frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame([[r.get(c) for c in columns] for r in rows], columns=columns)


def restart_combos_phase(sf: str) -> pd.DataFrame:
    work = sorted({(r["seq"], r["drug_id"], r["drug_name"]) for r in records(load(sf, "combo_responses"))})
    stopped = {run: params for run, (phase, completed, params) in brute.last_request(sf).items()
               if phase == "combos" and not completed}
    rest = []
    if stopped:
        run = max(stopped)
        name = (stopped[run] or {}).get("drug_name")
        if name is None:
            rows = attempt_rows(sf, "combos")
            written = [r for r in records(load(sf, "combo_responses")) if r["run_id"] == run and r["response_id"] in rows]
            name = max(written, key=lambda r: r["seq"])["drug_name"] if written else None
        same = [w for w in work if w[2] == name]
        if name is None:
            rest = work
        elif len({w[1] for w in same}) == 1:
            rest = [w for w in work if w[0] > max(s[0] for s in same)]
    return pd.DataFrame([(*w, i // 100) for i, w in enumerate(rest)], columns=["seq", "drug_id", "drug_name", "batch_no"])


def check_adj_cursor(sf: str) -> pd.DataFrame:
    keys = ["drug_id", "drug_name", "qty", "pharmacy_id"]
    work = {tuple(r[c] for c in keys) for r in brute.answer_rows(sf) if r["type"] == "COUPON"}
    out = []
    for run, (phase, _, params) in brute.last_request(sf).items():
        if phase == "adj" and params is not None:
            key = tuple(params.get(c) for c in keys)
            out.append((run, *key, None not in key and key in work))
    return pd.DataFrame(out, columns=["run_id", *keys, "valid"])


def audit_run_logs(sf: str) -> pd.DataFrame:
    logged, landed = {}, {}
    for r in records(load(sf, "run_log")):
        if r["phase"] in TABLES:
            keys = logged.setdefault((r["phase"], r["run_id"]), set())
            message = r["line"].split(" - ", 2)[-1]
            if message.startswith(PREFIX):
                try:
                    params = json.loads(message[len(PREFIX):])
                except ValueError:
                    continue
                keys.add(tuple(params.get(c) for c in KEYS[r["phase"]]))
    for phase, table in TABLES.items():
        for r in records(load(sf, table)):
            landed.setdefault((phase, r["run_id"]), set()).add(tuple(r[c] for c in KEYS[phase]))
    out = []
    for run in {*logged, *landed}:
        a, b = logged.get(run, set()), landed.get(run, set())
        out.append((*run, len(a), len(b), len(a - b), len(b - a)))
    return pd.DataFrame(out, columns=["phase", "run_id", "logged", "landed", "lost", "unlogged"])


def listing_coverage(sf: str) -> pd.DataFrame:
    asked, good, runs = {}, {}, set()
    for r in records(load(sf, "listing_pages")):
        runs.add(r["run_id"])
        url = urlsplit(r["url"])
        page = parse_qs(url.query, keep_blank_values=True).get("page", ["1"])[0]
        if page.isdecimal() and int(page) > 0:
            key = (r["run_id"], url.path.split("/")[-1])
            asked[key] = max(asked.get(key, 0), int(page))
            if r["status"] == 200:
                good.setdefault(key, set()).add(int(page))
    out = []
    for run in runs:
        for letter in "abcdefghijklmnopqrstuvwxyz":
            pages = asked.get((run, letter), 0)
            missing = pages - len(good.get((run, letter), ()))
            out.append((run, letter, pages, missing, pages > 0 and missing == 0))
    return pd.DataFrame(out, columns=["run_id", "letter", "pages", "missing", "complete"])


def failure_rates(sf: str) -> pd.DataFrame:
    counts: dict = {}
    for phase, table in TABLES.items():
        for r in once(records(load(sf, table))):
            n = counts.setdefault((phase, pd.Timestamp(r["fetched_at"]).floor("10min")), [0, 0, 0])
            n[0] += 1
            n[1] += not brute.is_answer(r)
            n[2] += r["status"] == 429
    return pd.DataFrame([(*k, *n) for k, n in counts.items()],
                        columns=["phase", "window_start", "attempts", "exceptions", "throttled"])


def price_history(sf: str) -> pd.DataFrame:
    keys, by = ["drug_id", "drug_name", "qty"], {}
    for r in once(records(load(sf, "price_responses"))):
        if brute.is_answer(r):
            by.setdefault(tuple(r[c] for c in keys), []).append(r)
    out = []
    for key, answers in by.items():
        answers.sort(key=lambda r: (r["fetched_at"], r["response_id"]))
        open_: dict = {}
        for r in answers:
            status, rows = brute.price_answer(brute.parse_object(r["body"]))
            stated: dict = {}
            for row in rows if status == "offers" else []:
                stated[row[0], row[2]] = min(row[3], stated.get((row[0], row[2]), row[3]))
            for offer in [o for o, p in open_.items() if stated.get(o) != p[0]]:
                price, start, n = open_.pop(offer)
                out.append((*key, *offer, price, start["response_id"], start["fetched_at"], r["fetched_at"], n))
            for offer, price in stated.items():
                _, start, n = open_.get(offer, (price, r, 0))
                open_[offer] = (price, start, n + 1)
        for offer, (price, start, n) in open_.items():
            out.append((*key, *offer, price, start["response_id"], start["fetched_at"], None, n))
    return pd.DataFrame(out, columns=[*keys, "pharmacy_id", "type", "price", "response_id", "valid_from", "valid_to", "n_answers"])


def coupon_cards(sf: str) -> pd.DataFrame:
    codes = {}
    for k, r in brute.latest(records(load(sf, "adj_responses")), KEYS["adj"]).items():
        body = brute.parse_object(r["body"])
        if not brute.adj_dead(body):
            info = ((body["data"].get("coupon") or {}).get("adjudication_info")) or {}
            codes[k] = tuple(info.get(c) or None for c in ("group_id", "bin", "pcn"))
    newest = {r["response_id"] for r in brute.latest(records(load(sf, "info_responses")), ["drug_name"]).values()}
    info = {(r["drug_name"], r["drug_id"]): r for r in records(brute.info_answers(sf))
            if r["response_id"] in newest and not r["is_error"]}
    listed: dict = {}
    for c in records(brute.flatten_combos(sf)):
        for qty in set(c["qtys"] or ()):
            listed.setdefault((c["drug_id"], c["drug_name"], qty), []).append(c)
    out = []
    for r in records(brute.load_prices(sf)):
        key = tuple(r[c] for c in KEYS["adj"])
        if r["type"] != "COUPON" or r["pharmacy_id"] is None or key not in codes:
            continue
        for c in listed.get(key[:3], []):
            i = info.get((c["drug_name"], c["concept_id"]), {})
            url = i.get("image_url")
            image = url and "/images/" + urlsplit(url).path.split("/")[-1].split(";")[0]
            out.append((c["concept_id"], c["drug_name"], i.get("drug_class"), i.get("sub_name"), i.get("schedule"),
                        image, c["generic_status"], c["form"], c["dosage"], c["form_pos"], c["dosage_pos"],
                        *(r[k] for k in ("drug_id", "qty", "pharmacy_id", "pharmacy_name", "price")), *codes[key],
                        r["result_pos"], r["offer_pos"]))
    return pd.DataFrame(out, columns=[
        "concept_id", "drug_name", "drug_class", "sub_name", "schedule", "image_path", "generic_status", "form",
        "dosage", "form_pos", "dosage_pos", "drug_id", "qty", "pharmacy_id", "pharmacy_name", "price", "group_id",
        "bin", "pcn", "result_pos", "offer_pos"])

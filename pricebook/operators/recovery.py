"""Reconciling long-running loads: failures, anchors, repairs, replays and resumes.

Within a crawler run, a request that failed its first try and its inline retry
becomes a failure record. The deferred retry round at the end of the run
(attempt 3) may recover it; recovered rows are spliced into the run's output
right after the *anchor*: the last output row of the nearest earlier first-try
success. Everything here is expressed with joins, aggregates and bucketed
windows, never with a window over a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.answers import latest_per_key, materialize, with_answer_flag
from pricebook.operators.flatten import (
    adj_attempts,
    combo_attempts,
    explode_rows,
    info_attempts,
    price_attempts,
)
from pricebook.operators.ordering import SEQ_BUCKET, number_rows, seq_bucket
from pricebook.schemas import INFO_COLUMNS, PHASE_KEYS, PRICE_COLUMNS

ANCHOR_POS = ["anchor_seq", "anchor_result_pos", "anchor_offer_pos"]


def parsed_prices(attempts: DataFrame) -> DataFrame:
    """Price attempts parsed once (``price_attempts``); parsed input passes through.

    Every operator below accepts either landed price attempts or their parsed
    form, so a job can parse once, checkpoint the compact parsed table (no
    bodies) and derive all its steps from it.
    """
    return attempts if "rows" in attempts.columns else price_attempts(attempts)


def _answer_flagged(attempts: DataFrame) -> DataFrame:
    return attempts if "is_answer" in attempts.columns else with_answer_flag(attempts)


MATCH_COLUMNS = ["drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "type", "price"]

REQUEST_COLUMNS = {
    "drug_name": "string", "drug_id": "bigint", "qty": "bigint", "pharmacy_id": "bigint",
    "type": "string",
}
# Columns on which an anchor is looked up among the rows of its run.
PHASE_MATCH = {
    "info": INFO_COLUMNS,
    "combos": ["drug_id", "drug_name", "generic_status", "form", "dosage", "qtys"],
    "prices": MATCH_COLUMNS,
    "adj": ["drug_id", "drug_name", "qty", "pharmacy_id", "group_id", "bin", "pcn"],
}
# Order of a run's output rows.
PHASE_ORDER = {
    "info": ["seq", "attempt", "response_id"],
    "combos": ["seq", "attempt", "response_id", "form_pos", "dosage_pos"],
    "prices": ["seq", "result_pos", "offer_pos", "response_id"],
    "adj": ["seq", "attempt", "response_id"],
}


def phase_attempts(attempts: DataFrame, phase: str) -> DataFrame:
    """Each landed attempt of a phase once, parsed, with the rows its answer gives alone.

    ``rows`` is null where the attempt gives none: no answer, a dead letter or, for
    info, an answer with errors (which is no dead letter either). Parsed input passes
    through.
    """
    if "rows" in attempts.columns:
        return attempts
    if phase == "prices":
        parsed = price_attempts(attempts)
    elif phase == "combos":
        good = F.col("is_answer") & F.col("dead_reason").isNull()
        parsed = combo_attempts(attempts).withColumn("rows", F.when(good, F.col("rows")))
    elif phase == "info":
        parsed = info_attempts(attempts).withColumn(
            "dead_reason", F.when(~F.col("has_errors"), F.col("dead_reason"))
        )
        good = F.col("is_answer") & ~F.col("has_errors") & F.col("dead_reason").isNull()
        fields = INFO_COLUMNS[1:]
        parsed = parsed.withColumn("rows", F.when(good, F.array(F.struct(*fields)))).drop(*fields)
    else:
        fields = ["group_id", "bin", "pcn"]
        good = F.col("is_answer") & F.col("dead_reason").isNull()
        parsed = adj_attempts(attempts)
        parsed = parsed.withColumn("rows", F.when(good, F.array(F.struct(*fields)))).drop(*fields)
    return parsed.dropDuplicates(["response_id"])


def phase_rows(parsed: DataFrame, phase: str) -> DataFrame:
    """One row per flattened row of each parsed attempt, with its landing columns."""
    fields = parsed.schema["rows"].dataType.elementType.names
    request = [k for k in PHASE_KEYS[phase] if k not in fields]
    return explode_rows(parsed, ["run_id", "seq", "attempt", "response_id", *request])


# -------------------------------------------------------------------- failures

def failure_records(responses: DataFrame, phase: str) -> DataFrame:
    """Requests of a run whose first try and inline retry were both exceptions.

    One row per (run_id, seq): phase, the request columns (null where the phase has
    none) and the inline retry's error text. Only exception rows of
    attempts 1 and 2 are aggregated, so the shuffle carries a few narrow rows.
    """
    keys = PHASE_KEYS[phase]
    exc = _answer_flagged(responses).where(
        F.col("attempt").isin(1, 2) & ~F.col("is_answer")
    ).select("run_id", "seq", "attempt", "response_id", "error", *keys)
    grouped = exc.groupBy("run_id", "seq", *keys).agg(
        F.max((F.col("attempt") == 1).cast("int")).alias("_a1"),
        F.max((F.col("attempt") == 2).cast("int")).alias("_a2"),
        F.max_by(
            F.when(F.col("attempt") == 2, F.col("error")),
            F.when(F.col("attempt") == 2, F.col("response_id")),
        ).alias("error"),
    )
    both = grouped.where((F.col("_a1") == 1) & (F.col("_a2") == 1))
    return both.select(
        F.lit(phase).alias("phase"),
        "run_id",
        "seq",
        *[
            (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c)
            for c, kind in REQUEST_COLUMNS.items()
        ],
        "error",
    )


# --------------------------------------------------------------- run outputs

def run_output(price_responses: DataFrame, attempts: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Price rows of each run's answers of the given attempts, copies removed.

    Columns: run_id, seq, attempt, response_id and the price-book columns.
    """
    parsed = parsed_prices(price_responses).where(F.col("attempt").isin(*attempts))
    good = parsed.where("is_answer")
    keep = ["run_id", "seq", "attempt", "response_id", "drug_id", "drug_name", "qty"]
    return explode_rows(good, keep).select(
        "run_id", "seq", "attempt", "response_id", *PRICE_COLUMNS
    ).distinct()


def _first_try_successes(price_responses: DataFrame) -> DataFrame:
    """Per (run_id, seq): the last row of its first-try answer that yields rows."""
    parsed = parsed_prices(price_responses).where(F.col("attempt") == 1)
    ok = parsed.where(
        F.col("is_answer") & F.col("dead_reason").isNull() & (F.size("rows") > 0)
    )
    last = F.struct(
        F.element_at("rows", -1).alias("row"),
        "drug_id",
        "drug_name",
        "qty",
    )
    return ok.groupBy("run_id", "seq").agg(F.max_by(last, F.col("response_id")).alias("_last"))


def _as_of_previous(events: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """For each probe row, the greatest success seq strictly below it in its run.

    ``events`` has run_id, seq and is_probe. Rows are windowed inside seq range
    buckets (bounded tasks); a small table of per-bucket maxima carries the last
    success of earlier buckets forward.
    """
    ev = events.withColumn("_b", seq_bucket("seq", width))
    within = Window.partitionBy("run_id", "_b").orderBy(
        "seq", F.col("is_probe").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_in", F.max(F.when(~F.col("is_probe"), F.col("seq"))).over(within))
    per_bucket = ev.groupBy("run_id", "_b").agg(
        F.max(F.when(~F.col("is_probe"), F.col("seq"))).alias("_bmax")
    )
    earlier = Window.partitionBy("run_id").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_bucket.select("run_id", "_b", F.max("_bmax").over(earlier).alias("_prev"))
    probes = ev.where("is_probe").join(carried, ["run_id", "_b"], "left")
    return probes.select(
        "run_id", "seq", F.coalesce("_in", "_prev").alias("anchor_seq")
    )


def anchor_seqs(attempts: DataFrame, phase: str, failures: DataFrame) -> DataFrame:
    """Each failure's nearest smaller seq of its run whose first try gave rows.

    Columns: run_id, seq and anchor_seq (null where the run had no success before).
    """
    tried = phase_attempts(attempts, phase).where("attempt = 1")
    success = tried.where(F.size("rows") > 0).select("run_id", "seq").distinct()
    events = failures.select("run_id", "seq", F.lit(True).alias("is_probe")).unionByName(
        success.withColumn("is_probe", F.lit(False))
    )
    return _as_of_previous(events)


def carry_last_success(price_responses: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Each price failure record with the last output row of the nearest earlier
    first-try success of the same run (inline and deferred retries never anchor).

    Columns: run_id, seq, drug_id, drug_name, qty, anchor_seq, anchor_result_pos,
    anchor_offer_pos, anchor_pharmacy_id, anchor_type, anchor_price and, for
    matching, anchor_drug_id, anchor_drug_name, anchor_qty, anchor_pharmacy_name.
    """
    price_responses = parsed_prices(price_responses)
    if failures is None:
        failures = failure_records(price_responses, "prices")
    fails = failures.select("run_id", "seq", "drug_id", "drug_name", "qty")
    succ = _first_try_successes(price_responses)
    events = fails.select("run_id", "seq", F.lit(True).alias("is_probe")).unionByName(
        succ.select("run_id", "seq", F.lit(False).alias("is_probe"))
    )
    anchors = _as_of_previous(events)
    rows = succ.select(
        "run_id",
        F.col("seq").alias("anchor_seq"),
        F.col("_last.row.result_pos").alias("anchor_result_pos"),
        F.col("_last.row.offer_pos").alias("anchor_offer_pos"),
        F.col("_last.row.pharmacy_id").alias("anchor_pharmacy_id"),
        F.col("_last.row.type").alias("anchor_type"),
        F.col("_last.row.price").alias("anchor_price"),
        F.col("_last.drug_id").alias("anchor_drug_id"),
        F.col("_last.drug_name").alias("anchor_drug_name"),
        F.col("_last.qty").alias("anchor_qty"),
        F.col("_last.row.pharmacy_name").alias("anchor_pharmacy_name"),
    )
    tagged = fails.join(anchors, ["run_id", "seq"], "left")
    # Only anchor rows are needed from the (large) table of first-try successes:
    # a semi join with the few anchor keys on the build side, which adaptive
    # execution broadcasts once their measured size is small, selects them.
    wanted = tagged.select("run_id", "anchor_seq").distinct()
    rows = rows.join(wanted, ["run_id", "anchor_seq"], "left_semi")
    return tagged.join(rows, ["run_id", "anchor_seq"], "left").select(
        "run_id", "seq", "drug_id", "drug_name", "qty", "anchor_seq", "anchor_result_pos",
        "anchor_offer_pos", "anchor_pharmacy_id", "anchor_type", "anchor_price",
        "anchor_drug_id", "anchor_drug_name", "anchor_qty", "anchor_pharmacy_name",
    )


def group_failures(anchored: DataFrame) -> DataFrame:
    """Number anchor groups per run by their smallest seq, and members by seq.

    Records with equal anchors (null-safe) form a group; records without an
    anchor form one group together.
    """
    groups = anchored.groupBy("run_id", *ANCHOR_POS).agg(F.min("seq").alias("_first"))
    groups = number_rows(
        groups, ["run_id"], [F.col("_first")], seq_bucket("_first"), name="_group_no"
    )
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in ["run_id", *ANCHOR_POS, "_group_no"]])
    members = anchored.join(g, _eq_null_safe(anchored, ["run_id", *ANCHOR_POS], "_g_"))
    # A long outage after one success puts every failure in one group, so members
    # are numbered in seq buckets rather than with a window over the group.
    members = members.withColumnRenamed("_g__group_no", "_group_no")
    numbered = number_rows(members, ["run_id", "_group_no"], [F.col("seq")], seq_bucket("seq"),
                           name="_member_no")
    return numbered.select(
        *anchored.columns,
        F.col("_group_no").cast("int").alias("group_no"),
        F.col("_member_no").cast("int").alias("member_no"),
    )


def _eq_null_safe(df: DataFrame, cols: list[str], prefix: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def locate_anchors(anchored: DataFrame, output: DataFrame) -> DataFrame:
    """Count run-output rows equal to each distinct non-null anchor (plain equality).

    A null never matches and pharmacy id 0 never matches. status is 'missing'
    (0), 'unique' (1) or 'ambiguous' (2 or more).
    """
    anchors = anchored.where(F.col("anchor_seq").isNotNull()).select(
        "run_id", *ANCHOR_POS,
        F.col("anchor_drug_id").alias("drug_id"),
        F.col("anchor_drug_name").alias("drug_name"),
        F.col("anchor_qty").alias("qty"),
        F.col("anchor_pharmacy_id").alias("pharmacy_id"),
        F.col("anchor_pharmacy_name").alias("pharmacy_name"),
        F.col("anchor_type").alias("type"),
        F.col("anchor_price").alias("price"),
    ).distinct()
    candidates = output.where(F.col("pharmacy_id") != 0).select("run_id", *MATCH_COLUMNS)
    # Anchors are few and sit on the build side of an inner join, which adaptive
    # execution broadcasts by their measured size, so the run output is scanned
    # rather than shuffled; counts are then attached back to the anchors.
    hits = candidates.join(anchors, ["run_id", *MATCH_COLUMNS], "inner")
    per_anchor = hits.groupBy("run_id", *ANCHOR_POS).agg(F.count(F.lit(1)).alias("_n"))
    a = anchors.select("run_id", *ANCHOR_POS).distinct()
    counted = a.join(
        per_anchor.select(*[F.col(c).alias(f"_h_{c}") for c in ["run_id", *ANCHOR_POS]], "_n"),
        _eq_null_safe(a, ["run_id", *ANCHOR_POS], "_h_"),
        "left",
    ).select("run_id", *ANCHOR_POS, F.coalesce("_n", F.lit(0)).cast("bigint").alias("match_count"))
    status = (
        F.when(F.col("match_count") == 0, "missing")
        .when(F.col("match_count") == 1, "unique")
        .otherwise("ambiguous")
    )
    return counted.select("run_id", *ANCHOR_POS, "match_count", status.alias("status"))


# ------------------------------------------------------------------ retry round

def merge_retry_round(responses: DataFrame, phase: str) -> DataFrame:
    """Outcome of the deferred retry of each failure record of a phase.

    The latest attempt-3 row of the same run and seq decides: 'recovered' when it is an
    answer that is not a dead letter (with the number of rows it yields), 'dead_letter'
    when it is one, else 'failed'. ``retry_response_id`` names that row.
    """
    parsed = phase_attempts(responses, phase)
    fails = failure_records(parsed, phase)
    third = parsed.where("attempt = 3").withColumn("n_rows", F.coalesce(F.size("rows"), F.lit(0)))
    third = latest_per_key(third.withColumn("_answer", F.col("is_answer")), ["run_id", "seq"],
                           ["response_id", "_answer", "dead_reason", "n_rows"])
    answer = F.coalesce(F.col("_answer"), F.lit(False))
    outcome = (
        F.when(answer & F.col("dead_reason").isNull(), "recovered")
        .when(answer, "dead_letter")
        .otherwise("failed")
    )
    return fails.join(third, ["run_id", "seq"], "left").select(
        "phase", "run_id", "seq", *REQUEST_COLUMNS,
        outcome.alias("outcome"),
        F.when(outcome == "recovered", F.col("n_rows")).otherwise(0).cast("int").alias("recovered_rows"),
        F.col("response_id").alias("retry_response_id"),
        "error",
    )


def retried_failures(responses: DataFrame, phase: str) -> DataFrame:
    """``merge_retry_round`` with each failure's ``anchor_seq``, written once.

    Failures are few next to attempts, and repairs need them in several places.
    """
    parsed = phase_attempts(responses, phase)
    outcomes = merge_retry_round(parsed, phase)
    anchors = anchor_seqs(parsed, phase, failure_records(parsed, phase))
    return materialize(outcomes.join(anchors, ["run_id", "seq"], "left"), f"retried-{phase}")


def recovered_rows(responses: DataFrame, phase: str, retried: DataFrame) -> DataFrame:
    """The flattened rows of the answers that recovered a failure, with its anchor columns."""
    found = retried.where("outcome = 'recovered'").select(
        F.col("retry_response_id").alias("response_id"),
        *[c for c in retried.columns if c.startswith("anchor_")],
    )
    return phase_rows(phase_attempts(responses, phase).where("attempt = 3"), phase).join(found, "response_id")


def located_failures(rows: DataFrame, phase: str, retried: DataFrame) -> DataFrame:
    """Add ``anchor_status`` and ``anchor_at``, the anchor's place in its run's order.

    The anchor is the last row of the first try at ``anchor_seq``. It is 'unique' when
    one row of the run equals it on the phase's match columns, 'missing' without one
    (nulls and pharmacy 0 never match) and 'ambiguous' with more; 'none' means that
    there is no anchor.
    """
    match, place = PHASE_MATCH[phase], F.struct(*PHASE_ORDER[phase])
    wanted = retried.select("run_id", F.col("anchor_seq").alias("seq")).distinct()
    anchors = (
        rows.where("attempt = 1")
        .join(wanted, ["run_id", "seq"])
        .groupBy("run_id", F.col("seq").alias("anchor_seq"))
        .agg(F.max(place).alias("anchor_at"), F.max_by(F.struct(*match), place).alias("_row"))
    )
    keys = anchors.select("run_id", "anchor_seq", "_row.*")
    candidates = rows.where("pharmacy_id != 0") if "pharmacy_id" in match else rows
    matches = candidates.join(keys, ["run_id", *match]).groupBy("run_id", "anchor_seq").count()
    status = F.when(F.col("count").isNull(), "missing").when(F.col("count") == 1, "unique")
    located = anchors.join(matches, ["run_id", "anchor_seq"], "left").select(
        "run_id", "anchor_seq", "anchor_at", status.otherwise("ambiguous").alias("anchor_status")
    )
    return retried.join(located, ["run_id", "anchor_seq"], "left").fillna("none", "anchor_status")


def splice_recovered(
    responses: DataFrame, phase: str = "prices", retried: DataFrame | None = None
) -> DataFrame:
    """Each run's output with the rows of recovered failures placed after their anchors.

    Original rows are those of first tries and inline retries. Recovered rows without
    an anchor go before them, those with a unique anchor right after it, and the others
    to the end. Anchors never go back as seq grows, so recovered rows at one place are
    in their own order. Rows are then numbered per run (``row_no``). ``retried`` is the
    result of ``retried_failures``, if there is one already.
    """
    parsed = phase_attempts(responses, phase)
    retried = retried_failures(parsed, phase) if retried is None else retried
    original = phase_rows(parsed.where("attempt in (1, 2)"), phase)
    located = materialize(located_failures(original, phase, retried), f"located-{phase}")
    recovered = recovered_rows(parsed, phase, located)
    status = F.col("anchor_status")
    recovered = recovered.drop("anchor_seq").withColumns({
        "is_recovered": F.lit(True),
        "_place": F.when(status == "none", 0).when(status == "unique", 1).otherwise(2),
        "anchor_at": F.when(status == "unique", F.col("anchor_at")),
    })
    original = original.withColumns({
        "anchor_status": F.lit(None).cast("string"),
        "is_recovered": F.lit(False),
        "_place": F.lit(1),
        "anchor_at": F.struct(*PHASE_ORDER[phase]),
    })
    rows = original.unionByName(recovered)
    order = [F.col(c).asc_nulls_first() for c in ["_place", "anchor_at", "is_recovered", *PHASE_ORDER[phase]]]
    seq = F.coalesce(F.col("anchor_at.seq"), F.col("seq"))
    bucket = F.col("_place").cast("bigint") * F.lit(1 << 40) + seq_bucket(seq)
    return number_rows(rows, ["run_id"], order, bucket).drop("_place", "anchor_at")


# ------------------------------------------------------------------ replays

def drop_replayed_rows(price_responses: DataFrame) -> DataFrame:
    """Each run's answer rows minus every row the next run produces again.

    The next run R' of R is the smallest greater price run. Replay rows are R'
    rows of requests (seq, drug_id, drug_name, qty) that R also answered; a row
    of R is dropped, with all its copies, when a replay row equals it on the
    seven price columns (null-safe).
    """
    parsed = parsed_prices(price_responses).where("is_answer")
    keep = ["run_id", "seq", "attempt", "response_id", "drug_id", "drug_name", "qty"]
    rows = explode_rows(parsed, keep).select(
        "run_id", "seq", "response_id", *PRICE_COLUMNS
    ).distinct()
    runs = price_responses.select("run_id").distinct()
    nxt = runs.select(
        "run_id", F.lead("run_id").over(Window.orderBy("run_id")).alias("next_run")
    ).where(F.col("next_run").isNotNull())
    req = ["seq", "drug_id", "drug_name", "qty"]
    answered = parsed.select(F.col("run_id").alias("prev_run"), *req).distinct()
    next_of = nxt.select(F.col("run_id").alias("prev_run"), F.col("next_run").alias("run_id"))
    replay = (
        rows.join(next_of, "run_id")
        .join(answered, ["prev_run", *req], "left_semi")
        .select(F.col("prev_run").alias("run_id"), *MATCH_COLUMNS)
        .distinct()
    )
    r = replay.select(*[F.col(c).alias(f"_r_{c}") for c in ["run_id", *MATCH_COLUMNS]])
    cond = F.lit(True)
    for c in ["run_id", *MATCH_COLUMNS]:
        cond = cond & rows[c].eqNullSafe(r[f"_r_{c}"])
    kept = rows.join(r, cond, "left_anti")
    return kept.select("run_id", "response_id", "result_pos", "offer_pos", *MATCH_COLUMNS)


# ------------------------------------------------------------------ resumes

def rows_after_cursor(
    work: DataFrame,
    cursors: DataFrame,
    keys: list[str],
    occurrence: str = "last",
) -> DataFrame:
    """Work rows after each cursor: seq greater than the first or last matching seq.

    ``work`` has seq and ``keys``; ``cursors`` has run_id, has_cursor and ``keys``,
    one row per stopped run. Keys match with plain equality (a null never
    matches). A cursor without a match, or no cursor, keeps every row. The output
    carries ``cursor_seq`` (0 when every row is kept), so the rank of a remaining
    row is ``seq - cursor_seq``.
    """
    pick = F.min if occurrence == "first" else F.max
    c = cursors.where("has_cursor").select(
        "run_id", *[F.col(k).alias(f"_c_{k}") for k in keys]
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & (work[k] == F.col(f"_c_{k}"))
    # The cursor table (one row per stopped run) is the build side of an inner
    # join; adaptive execution broadcasts it by its measured size.
    hits = work.join(c, cond, "inner").groupBy("run_id").agg(
        pick(work["seq"]).alias("_cut")
    )
    cut = cursors.select("run_id").distinct().join(hits, "run_id", "left").select(
        "run_id", F.coalesce("_cut", F.lit(0)).cast("bigint").alias("cursor_seq")
    )
    # All cursors as one value: every work row is compared in place, without a join.
    cuts = cut.agg(F.collect_list(F.struct("run_id", "cursor_seq"))).scalar()
    met = work.withColumn("_cuts", cuts).withColumn("_cut", F.explode("_cuts"))
    return met.where(F.col("seq") > F.col("_cut.cursor_seq")).select("_cut.*", *work.columns)

"""Reconciliation jobs: outcomes, dead letters, failures, repairs, replays and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators import catalog as cat
from pricebook.operators import prices as pr
from pricebook.operators import recovery as rc
from pricebook.operators.answers import is_exception, materialize
from pricebook.operators.flatten import combo_attempts
from pricebook.operators.ordering import batch_of, number_rows, seq_bucket
from pricebook.operators.outcomes import dead_letter_report as dead_letters_of
from pricebook.operators.outcomes import split_outcomes as outcomes_of
from pricebook.operators.runlog import last_request_params
from pricebook.schemas import PHASE_KEYS, PHASE_TABLE
from pricebook.session import new_run_dir
from pricebook.sources.stage_files import read_current, save_table, write_new_version
from pricebook.sources.tables import Landing

ANCHOR_OUT = [
    "run_id", "seq", "drug_id", "drug_name", "qty", "anchor_seq", "anchor_result_pos",
    "anchor_offer_pos", "anchor_pharmacy_id", "anchor_type", "anchor_price",
]


def split_outcomes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return outcomes_of(Landing(spark, landing_dir))


def dead_letter_report(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests whose latest answer is a dead letter; written as the dead-letter table."""
    out = out_dir or new_run_dir(spark, "dead_letter_report")
    dead_letters_of(Landing(spark, landing_dir)).write.parquet(f"{out}/dead_letters")
    return spark.read.parquet(f"{out}/dead_letters")


# ------------------------------------------------------------------- failures

def _require_columns(df: DataFrame, phase: str) -> None:
    missing = [c for c in ["run_id", "seq", "attempt", "error", "body", *PHASE_KEYS[phase]]
               if c not in df.columns]
    if missing:
        raise ValueError(f"{phase} attempts lack required columns: {missing}")


def failure_records(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price and adj requests that failed first try and inline retry within a run."""
    out = out_dir or new_run_dir(spark, "failure_records")
    landing = Landing(spark, landing_dir)
    parts = []
    for phase, df in (("prices", landing.price_responses), ("adj", landing.adj_responses)):
        _require_columns(df, phase)
        parts.append(rc.failure_records(df, phase))
    parts[0].unionByName(parts[1]).write.partitionBy("phase").parquet(f"{out}/failures")
    return spark.read.parquet(f"{out}/failures").select(
        "phase", "run_id", "seq", "drug_name", "drug_id", "qty", "pharmacy_id", "type", "error"
    )


def parsed_attempts(spark: SparkSession, landing_dir: str, phase: str) -> DataFrame:
    """Attempts of a phase parsed once and written, for jobs with many branches."""
    responses = Landing(spark, landing_dir).table(PHASE_TABLE[phase])
    return materialize(rc.phase_attempts(responses, phase), f"parsed-{phase}")


def parsed_price_attempts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return parsed_attempts(spark, landing_dir, "prices")


def carry_last_success(spark: SparkSession, landing_dir: str) -> DataFrame:
    parsed = parsed_price_attempts(spark, landing_dir)
    return rc.carry_last_success(parsed).select(*ANCHOR_OUT)


def group_failures(spark: SparkSession, landing_dir: str) -> DataFrame:
    anchored = rc.carry_last_success(parsed_price_attempts(spark, landing_dir))
    return rc.group_failures(anchored).select(
        "run_id", "group_no", "member_no", "seq", "drug_id", "drug_name", "qty", *rc.ANCHOR_POS
    )


def locate_anchors(spark: SparkSession, landing_dir: str) -> DataFrame:
    responses = parsed_price_attempts(spark, landing_dir)
    return rc.locate_anchors(rc.carry_last_success(responses), rc.run_output(responses))


REPAIRED_PRICE_COLUMNS = [
    "run_id", "row_no", "seq", "attempt", "result_pos", "offer_pos", "is_recovered", "anchor_status",
]
REPAIRED_ADJ_COLUMNS = [
    "run_id", "row_no", "response_id", "seq", "attempt", "drug_name", "drug_id", "qty", "pharmacy_id",
    "group_id", "bin", "pcn", "type", "is_recovered", "anchor_status",
]


def splice_recovered(spark: SparkSession, landing_dir: str) -> DataFrame:
    spliced = rc.splice_recovered(parsed_price_attempts(spark, landing_dir))
    return spliced.select(*REPAIRED_PRICE_COLUMNS)


def _retry_phases(spark: SparkSession, landing_dir: str, phases: list[str], out: str) -> DataFrame:
    """Settle the deferred retries of some phases.

    Writes each phase's recovered rows, which name the anchor they belong after, and one
    table of the failures that stay dead letters. Returns all outcomes.
    """
    outcomes = None
    for phase in phases:
        attempts = parsed_attempts(spark, landing_dir, phase)
        retried = rc.retried_failures(attempts, phase)
        save_table(rc.recovered_rows(attempts, phase, retried), f"{out}/recovered_{phase}")
        outcomes = retried if outcomes is None else outcomes.unionByName(retried)
    save_table(outcomes.where("outcome != 'recovered'"), f"{out}/dead_letters")
    return outcomes


def merge_retry_round(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deferred retry outcome of every price and adj failure record."""
    out = out_dir or new_run_dir(spark, "merge_retry_round")
    return _retry_phases(spark, landing_dir, ["prices", "adj"], out).select(
        "phase", "run_id", "seq", "drug_id", "drug_name", "qty", "pharmacy_id", "outcome",
        "recovered_rows",
    )


def retry_catalog_failures(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deferred retry outcome of every info and combos failure record.

    An info answer with errors counts as recovered, without rows: its name is known to
    be rejected.
    """
    out = out_dir or new_run_dir(spark, "retry_catalog_failures")
    return _retry_phases(spark, landing_dir, ["info", "combos"], out).select(
        "phase", "run_id", "seq", "drug_name", "drug_id", "error", "outcome", "recovered_rows"
    )


def _failure_messages(failures: DataFrame, phase: str) -> DataFrame:
    """One ERROR log message per failure, naming its anchor row, keys and error."""
    keys = {"drug_name": "Drug: %s", "drug_id": "drug_id %s", "qty": "qty %s",
            "pharmacy_id": "pharmacy %s", "type": "type %s"}
    name, *others = [c for c in keys if c in PHASE_KEYS[phase]]
    details = f" ({', '.join(keys[c] for c in others)})" if others else ""
    text = F.format_string(
        f"Request failed at row %s for {keys[name]}{details}. Error: %s",
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ["anchor_seq", name, *others]],
        F.coalesce("error", F.lit("unknown")),
    )
    return failures.select("phase", "run_id", "seq", text.alias("message"), F.lit("ERROR").alias("level"))


def failure_log_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One ERROR log message per failed price or adj request, naming anchor, keys and error."""
    parts = []
    for phase in ("prices", "adj"):
        attempts = parsed_attempts(spark, landing_dir, phase)
        failures = rc.failure_records(attempts, phase)
        anchors = rc.anchor_seqs(attempts, phase, failures)
        parts.append(_failure_messages(failures.join(anchors, ["run_id", "seq"], "left"), phase))
    return parts[0].unionByName(parts[1])


def _repair_phase(spark: SparkSession, landing_dir: str, phase: str, out: str) -> DataFrame:
    """Splice a phase's recovered rows into its runs and write the result as a new version.

    Requests that still fail are written as dead letters, with one ERROR log line each.
    """
    attempts = parsed_attempts(spark, landing_dir, phase)
    retried = rc.retried_failures(attempts, phase)
    write_new_version(rc.splice_recovered(attempts, phase, retried), f"{out}/{phase}_repaired")
    still = save_table(retried.where("outcome != 'recovered'"), f"{out}/{phase}_dead_letters")
    save_table(_failure_messages(still, phase), f"{out}/{phase}_error_log")
    return read_current(spark, f"{out}/{phase}_repaired")


def repair_price_failures(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price rows of every run, with recovered ones after their anchors."""
    out = out_dir or new_run_dir(spark, "repair_price_failures")
    return _repair_phase(spark, landing_dir, "prices", out).select(*REPAIRED_PRICE_COLUMNS)


def repair_adj_failures(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routing codes of every run, with recovered ones after their anchors."""
    out = out_dir or new_run_dir(spark, "repair_adj_failures")
    return _repair_phase(spark, landing_dir, "adj", out).select(*REPAIRED_ADJ_COLUMNS)


def repair_catalog_failures(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Info and combos rows of every run, with recovered ones after their anchors."""
    out = out_dir or new_run_dir(spark, "repair_catalog_failures")
    info = _repair_phase(spark, landing_dir, "info", out).withColumns(
        {"form_pos": F.lit(None).cast("int"), "dosage_pos": F.lit(None).cast("int")}
    )
    parts = {"info": info, "combos": _repair_phase(spark, landing_dir, "combos", out)}
    info, combos = [
        df.select(
            F.lit(phase).alias("phase"), "run_id", "row_no", "response_id", "seq", "attempt", "drug_name",
            "drug_id", "form_pos", "dosage_pos", "is_recovered", "anchor_status",
        )
        for phase, df in parts.items()
    ]
    return info.unionByName(combos)


def drop_replayed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rc.drop_replayed_rows(parsed_price_attempts(spark, landing_dir))


# ------------------------------------------------------------------ pending work

def _adj_work_keys(price_responses: DataFrame) -> DataFrame:
    book = pr.price_book(price_responses)
    return pr.coupon_rows(book).where(F.col("pharmacy_id").isNotNull()).select(
        *pr.ADJ_KEY
    ).distinct()


def pending_work(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Routing-code work keys without any answer in any run or attempt (null-safe)."""
    landing = Landing(spark, landing_dir)
    work = _adj_work_keys(landing.price_responses)
    adj = landing.adj_responses
    answered = adj.where(~is_exception(F.col("error"), F.col("body"))).select(
        *[F.col(k).alias(f"_a_{k}") for k in pr.ADJ_KEY]
    ).distinct()
    cond = F.lit(True)
    for k in pr.ADJ_KEY:
        cond = cond & work[k].eqNullSafe(answered[f"_a_{k}"])
    return work.join(answered, cond, "left_anti")


def assign_batches(spark: SparkSession, landing_dir: str, size: int = 100) -> DataFrame:
    """Pending routing-code work in key order, ranked and cut into batches of ``size``."""
    pending = pending_work(spark, landing_dir)
    order = [F.col(c).asc_nulls_first() for c in ["drug_id", "qty", "pharmacy_id", "drug_name", "type"]]
    # One bucket per (drug_id, qty): a hot drug spreads over its quantities. Bucket
    # offsets are summed per drug-id range first, so no task holds every bucket.
    bucket = F.struct("drug_id", "qty")
    ranked = number_rows(pending, [], order, bucket, name="rank",
                         coarse=lambda b: F.floor(b.getField("drug_id") / F.lit(1024)))
    return ranked.select(*pr.ADJ_KEY, "rank", batch_of(F.col("rank"), size).alias("batch_no"))


# ------------------------------------------------------------------ restarts

def resume_after(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Info work rows after the first occurrence of each stopped run's cursor name."""
    landing = Landing(spark, landing_dir)
    work = landing.info_responses.select("seq", "drug_name").distinct()
    stopped = last_request_params(landing.run_log).where(
        (F.col("phase") == "info") & ~F.col("completed")
    ).select("run_id", "has_cursor", "drug_name")
    rows = rc.rows_after_cursor(work, stopped, ["drug_name"], occurrence="first")
    return rows.select("run_id", "seq", "drug_name")


def last_written_row(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per price run, its output row greatest by (seq, result_pos, offer_pos)."""
    output = rc.run_output(Landing(spark, landing_dir).price_responses)
    return _last_rows(output)


def _last_rows(output: DataFrame) -> DataFrame:
    cols = ["seq", "drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "type", "price"]
    best = F.max_by(F.struct(*cols), F.struct("seq", "result_pos", "offer_pos", "response_id"))
    return output.groupBy("run_id").agg(best.alias("_l")).select("run_id", "_l.*")


def _price_work(combo_responses: DataFrame) -> DataFrame:
    """Price work list in export order, numbered 1..n as seq."""
    latest = cat.latest_combo_answers(combo_responses)
    rows = cat.explode_quantities(cat.combos_from_answers(latest, keep=["seq"])).where(
        F.col("qty").isNotNull()
    ).withColumnRenamed("seq", "request_seq")
    order = [F.col(c).asc_nulls_first() for c in
             ["request_seq", "concept_id", "drug_name", "form_pos", "dosage_pos", "qty_pos"]]
    numbered = number_rows(rows, [], order, seq_bucket("request_seq"), name="seq",
                           coarse=lambda b: F.floor(b / F.lit(4096)))
    return numbered.select("seq", "drug_id", "drug_name", "qty")


def restart_price_phase(spark: SparkSession, landing_dir: str, run_id: int | None = None) -> DataFrame:
    """Remaining price work after a stopped run's cursor, cut into batches of 100.

    The stopped run defaults to the greatest incomplete 'prices' run of the log.
    Its logged cursor wins; without one, its last written row is the cursor.
    """
    landing = Landing(spark, landing_dir)
    work = _price_work(landing.combo_responses)
    facts = last_request_params(landing.run_log).where(
        (F.col("phase") == "prices") & ~F.col("completed")
    )
    if run_id is not None:
        facts = facts.where(F.col("run_id") == run_id)
    stopped = facts.orderBy(F.col("run_id").desc()).limit(1)
    written = _last_rows(rc.run_output(landing.price_responses)).select(
        "run_id", *[F.col(c).alias(f"_w_{c}") for c in ["drug_id", "drug_name", "qty"]]
    )
    cur = stopped.join(written, "run_id", "left")
    use_log = F.col("has_cursor")
    cursor = cur.select(
        "run_id",
        (use_log | F.col("_w_drug_name").isNotNull()).alias("has_cursor"),
        *[F.when(use_log, F.col(c)).otherwise(F.col(f"_w_{c}")).alias(c)
          for c in ["drug_id", "drug_name", "qty"]],
    )
    rows = rc.rows_after_cursor(work, cursor, ["drug_id", "drug_name", "qty"], "last")
    return rows.select(
        "seq", "drug_id", "drug_name", "qty",
        batch_of(F.col("seq") - F.col("cursor_seq")).alias("batch_no"),
    )


def _adj_work(price_responses: DataFrame) -> DataFrame:
    """COUPON offers with a pharmacy of every price answer, numbered as seq."""
    rows = pr.answer_price_rows(price_responses).where(
        (F.col("type") == "COUPON") & F.col("pharmacy_id").isNotNull()
    )
    order = [F.col(c) for c in ["response_id", "result_pos", "offer_pos"]]
    numbered = number_rows(rows, [], order, seq_bucket("response_id"), name="seq",
                           coarse=lambda b: F.floor(b / F.lit(4096)))
    return numbered.select("seq", *pr.ADJ_KEY)


def restart_adj_phase(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Remaining routing-code work after the last adj run stopped, in batches of 100.

    Nothing remains when the last adj run completed.
    """
    landing = Landing(spark, landing_dir)
    facts = last_request_params(landing.run_log).where(F.col("phase") == "adj")
    last = facts.orderBy(F.col("run_id").desc()).limit(1).where(~F.col("completed"))
    work = _adj_work(landing.price_responses)
    rows = rc.rows_after_cursor(work, last.select("run_id", "has_cursor", *pr.ADJ_KEY),
                                pr.ADJ_KEY, "last")
    return rows.select(
        "seq", *pr.ADJ_KEY, batch_of(F.col("seq") - F.col("cursor_seq")).alias("batch_no")
    )


def restart_combos_phase(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remaining combos work after the last stopped run, in batches of 100.

    The run's logged drug name is the cursor, else the name of its last written row. A
    name that several drugs carry, or that the work list lacks, is refused: no work is
    returned, and the ``cursor`` table says why.
    """
    out = out_dir or new_run_dir(spark, "restart_combos_phase")
    landing = Landing(spark, landing_dir)
    work = landing.combo_responses.select("seq", "drug_id", "drug_name").distinct()
    facts = last_request_params(landing.run_log).where("phase = 'combos' and not completed")
    stopped = facts.orderBy(F.col("run_id").desc()).limit(1).select("run_id", F.col("drug_name").alias("logged"))
    tried = combo_attempts(landing.combo_responses).where("is_answer and has_coupon and dead_reason is null")
    written = tried.where(F.size("rows") > 0).groupBy("run_id").agg(F.max_by("drug_name", "seq").alias("written"))
    cursor = stopped.join(written, "run_id", "left").select("run_id", F.coalesce("logged", "written").alias("name"))
    found = work.join(cursor, work["drug_name"] == cursor["name"]).groupBy("run_id").agg(
        F.max("seq").alias("cursor_seq"), F.count_distinct("drug_id").alias("drugs")
    )
    refused = F.when(F.col("name").isNotNull() & F.col("drugs").isNull(), "the work list lacks this name")
    refused = refused.when(F.col("drugs") > 1, "several drugs carry this name")
    cursor = save_table(
        cursor.join(found, "run_id", "left").select(
            "run_id", F.col("name").alias("drug_name"), "cursor_seq", refused.alias("refused")
        ),
        f"{out}/cursor",
    )
    after = cursor.where("refused is null").agg(F.max(F.coalesce("cursor_seq", F.lit(0)))).scalar()
    rest = work.where(F.col("seq") > after)
    ranked = number_rows(rest, [], [F.col(c) for c in work.columns], seq_bucket("seq"), name="rank",
                         coarse=lambda b: F.floor(b / F.lit(4096)))
    return ranked.select(*work.columns, batch_of(F.col("rank")).alias("batch_no"))


def _cursor_validity(work: DataFrame, run_log: DataFrame, phase: str, keys: list[str]) -> DataFrame:
    """Whether each stopped run's logged cursor is among the work rows (a null never is)."""
    cursors = last_request_params(run_log).where((F.col("phase") == phase) & F.col("has_cursor"))
    cursors = cursors.select("run_id", *keys)
    # Cursors (one per stopped run) are the build side; adaptive execution
    # broadcasts them by measured size, so the work list is scanned once.
    hit = work.select(*keys).join(cursors, keys).select("run_id", F.lit(True).alias("valid")).distinct()
    return cursors.join(hit, "run_id", "left").select(
        "run_id", *keys, F.coalesce("valid", F.lit(False)).alias("valid")
    )


def check_cursor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each stopped price run's logged cursor is a key of the price work list."""
    landing = Landing(spark, landing_dir)
    work = cat.combos_exploded(landing.combo_responses)
    return _cursor_validity(work, landing.run_log, "prices", ["drug_id", "drug_name", "qty"])


def check_adj_cursor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Whether each stopped routing-code run's logged cursor is among the offered coupons."""
    landing = Landing(spark, landing_dir)
    offers = pr.answer_price_rows(landing.price_responses).where("type = 'COUPON'")
    return _cursor_validity(offers, landing.run_log, "adj", ["drug_id", "drug_name", "qty", "pharmacy_id"])


def ambiguous_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Names carried by two or more distinct concept ids among combo requests."""
    combos = Landing(spark, landing_dir).combo_responses
    per_name = combos.select("drug_name", "drug_id").distinct().groupBy("drug_name").agg(
        F.count("drug_id").alias("n_ids")
    )
    return per_name.where(F.col("n_ids") >= 2)


def retry_effectiveness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per phase and run: failure records and what the deferred retry made of them."""
    outcomes = merge_retry_round(spark, landing_dir)
    return outcomes.groupBy("phase", "run_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("outcome") == "recovered").alias("recovered"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letter"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.sum("recovered_rows").cast("bigint").alias("recovered_rows"),
    )

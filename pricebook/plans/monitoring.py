"""Monitoring jobs: crawler log facts, phase completeness and table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.jsontext import is_answer, is_json_object
from pricebook.functions.urls import url_path
from pricebook.operators import catalog as cat
from pricebook.operators import prices as pr
from pricebook.operators import runlog as rl
from pricebook.operators.answers import latest_per_key, materialize
from pricebook.operators.flatten import combo_attempts, info_attempts, price_attempts
from pricebook.schemas import PHASE_KEYS, PHASE_TABLE
from pricebook.sources import run_log as logs
from pricebook.session import new_run_dir
from pricebook.sources.listing import extract_listing_names
from pricebook.sources.stage_files import save_table
from pricebook.sources.tables import Landing


def parse_run_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    return logs.parse_run_log(Landing(spark, landing_dir).run_log)


def run_completed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rl.run_completed(Landing(spark, landing_dir).run_log)


def last_request_params(spark: SparkSession, landing_dir: str) -> DataFrame:
    return rl.last_request_params(Landing(spark, landing_dir).run_log)


def parsed_attempts(landing: Landing) -> dict[str, DataFrame]:
    """What the monitoring jobs need of each phase's attempts; every landed table is parsed once."""
    order = ["is_answer", "fetched_at", "response_id"]
    columns = {
        "info": (info_attempts, ["has_errors", "dead_reason", "drug_id"]),
        "combos": (combo_attempts, ["has_coupon", "dead_reason", "rows"]),
        "prices": (price_attempts, ["rows"]),
    }
    parsed = {
        phase: materialize(attempts(landing.table(PHASE_TABLE[phase])).select(*PHASE_KEYS[phase], *order, *more), f"parsed-{phase}")
        for phase, (attempts, more) in columns.items()
    }
    answered = is_answer(F.col("error"), F.col("body")).alias("is_answer")
    return parsed | {"adj": landing.table(PHASE_TABLE["adj"]).select(*PHASE_KEYS["adj"], answered)}


def work_keys(landing: Landing, parsed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct work keys of each phase, derived from the upstream stage."""
    latest = {
        phase: latest_per_key(df.where("is_answer"), PHASE_KEYS[phase], [c for c in df.columns if c not in (*PHASE_KEYS[phase], "is_answer")])
        for phase, df in parsed.items()
        if phase != "adj"
    }
    # An info row carries the drug's id; the request key of its phase is the name alone.
    info = latest["info"].where("not has_errors and dead_reason is null")
    exploded = cat.explode_quantities(cat.combos_from_answers(latest["combos"]))
    return {
        "info": extract_listing_names(landing.listing_pages)
        .where(F.col("drug_name").isNotNull())
        .select("drug_name"),
        "combos": info.select("drug_id", "drug_name"),
        "prices": exploded.where(F.col("qty").isNotNull()).select("drug_id", "drug_name", "qty"),
        "adj": pr.coupon_rows(pr.price_rows(latest["prices"]))
        .where(F.col("pharmacy_id").isNotNull())
        .select(*PHASE_KEYS["adj"]),
    }


def _phase_counts(phase: str, work: DataFrame, attempts: DataFrame) -> DataFrame:
    keys = PHASE_KEYS[phase]
    expected = work.select(*keys).distinct().withColumn("_w", F.lit(True))
    tried = attempts.groupBy(*keys).agg(
        F.max(F.col("is_answer").cast("int")).alias("_ok")
    ).withColumn("_t", F.lit(True))
    e = expected.select(*[F.col(k).alias(f"_e_{k}") for k in keys], "_w")
    cond = F.lit(True)
    for k in keys:
        cond = cond & e[f"_e_{k}"].eqNullSafe(tried[k])
    both = e.join(tried, cond, "full_outer")
    w = F.coalesce(F.col("_w"), F.lit(False))
    t = F.coalesce(F.col("_t"), F.lit(False))
    ok = F.coalesce(F.col("_ok"), F.lit(0)) == 1
    return both.agg(
        F.count_if(w).alias("expected"),
        F.count_if(w & ok).alias("done"),
        F.count_if(w & t & ~ok).alias("failed"),
        F.count_if(w & ~t).alias("pending"),
        F.count_if(t & ~w).alias("extra"),
    ).select(
        F.lit(phase).alias("phase"), "expected", "done", "failed", "pending", "extra",
        ((F.col("failed") + F.col("pending")) == 0).alias("complete"),
    )


def stage_completeness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per phase: expected, done, failed, pending and extra work keys, and completeness."""
    landing = Landing(spark, landing_dir)
    parsed = parsed_attempts(landing)
    counts = [_phase_counts(phase, work, parsed[phase]) for phase, work in work_keys(landing, parsed).items()]
    return reduce(DataFrame.unionByName, counts)


def stage_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row count of each output table of the crawl (six rows, zero for empty tables).

    Rows are counted by the sizes of parsed arrays, without building the tables.
    """
    landing = Landing(spark, landing_dir)
    info = cat.latest_info_answers(landing.info_responses, ["has_errors", "dead_reason"]).agg(
        F.count_if(F.expr("not has_errors and dead_reason is null")).alias("info"), F.count_if("has_errors").alias("info_errors")
    )
    combos = combo_attempts(landing.combo_responses).where("is_answer").select(
        *PHASE_KEYS["combos"], "fetched_at", "response_id",
        F.expr("if(dead_reason is null and has_coupon, transform(rows, r -> greatest(size(r.qtys), 1)), array())").alias("sizes"),
    )
    combos = latest_per_key(combos, PHASE_KEYS["combos"], ["sizes"]).agg(
        F.sum(F.greatest(F.size("sizes"), F.lit(0))).alias("combos"),
        F.sum(F.expr("aggregate(sizes, 0L, (n, s) -> n + s)")).alias("combos_exploded"),
    )
    keys = PHASE_KEYS["adj"]
    offers = pr.price_book(landing.price_responses).groupBy(*keys).agg(F.count("*").alias("n"))
    codes = pr.latest_adj_answers(landing.adj_responses, ["dead_reason"]).where("dead_reason is null")
    coded = offers.join(codes.select(*keys, F.lit(True).alias("coded")), keys, "left")
    owed = F.expr("type = 'COUPON' and (pharmacy_id is null or coded)")
    prices = coded.agg(F.sum("n").alias("prices"), F.sum(F.when(owed, F.col("n"))).alias("adj"))
    counts = []
    for df in (info, combos, prices):
        named = [F.struct(F.lit(c).alias("table_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("row_count")) for c in df.columns]
        counts.append(df.select(F.inline(F.array(*named))))
    return reduce(DataFrame.unionByName, counts)


def audit_run_logs(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run, how many of its logged requests landed and how many landed without a log line.

    A crash between logging and writing loses a request; the ``lost_requests`` table
    lists those, so that they can be sent again.
    """
    out = out_dir or new_run_dir(spark, "audit_run_logs")
    landing = Landing(spark, landing_dir)
    fields = {f: t for f, t in (part.split() for part in logs.PARAMS_SCHEMA.split(", "))}
    lines = logs.parse_run_log(landing.run_log).where(F.col("phase").isin(*PHASE_TABLE))
    sent = F.coalesce(is_json_object(logs.request_params_text(F.col("message"))), F.lit(False))
    keyed = {c: [p for p, keys in PHASE_KEYS.items() if c in keys] for c in fields}
    seen = lines.select(
        "phase", "run_id", *[F.when(sent & F.col("phase").isin(*keyed[c]), F.col(c)).alias(c) for c in fields],
        sent.alias("logged"), F.lit(False).alias("landed"),
    )
    for phase, name in PHASE_TABLE.items():
        keys = PHASE_KEYS[phase]
        seen = seen.unionByName(
            landing.table(name).select(
                F.lit(phase).alias("phase"), "run_id",
                *[(F.col(c) if c in keys else F.lit(None).cast(t)).alias(c) for c, t in fields.items()],
                F.lit(False).alias("logged"), F.lit(True).alias("landed"),
            )
        )
    requests = seen.groupBy("phase", "run_id", *fields).agg(
        F.bool_or("logged").alias("logged"), F.bool_or("landed").alias("landed")
    )
    requests = save_table(requests, f"{out}/requests")
    save_table(requests.where("logged and not landed").drop("logged", "landed"), f"{out}/lost_requests")
    return requests.groupBy("phase", "run_id").agg(
        F.count_if("logged").alias("logged"),
        F.count_if("landed").alias("landed"),
        F.count_if(F.expr("logged and not landed")).alias("lost"),
        F.count_if(F.expr("landed and not logged")).alias("unlogged"),
    )


def asked_pages(pages: DataFrame) -> DataFrame:
    """page_id, run_id, status, letter and page number of listing pages; others are left out.

    Pages without a number are page 1.
    """
    query = F.concat(F.lit("&"), F.regexp_extract("url", r"(?s)^[^?#]*\?([^#]*)", 1))
    number = F.when(query.contains("&page="), F.regexp_extract(query, r"&page=([^&]*)", 1)).otherwise("1")
    letter = F.substring_index(url_path(F.col("url")), "/", -1)
    return pages.select(
        "page_id", "run_id", "status", letter.alias("letter"),
        F.when(number.rlike(r"^[0-9]+\z"), number.try_cast("bigint")).alias("page"),
    ).where("page > 0 and letter rlike '^[a-z]$' and length(letter) = 1")


def listing_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per crawl and letter: pages of the listing, how many are missing, and whether it is complete.

    The greatest page number asked for, whatever came back, tells how many pages a
    letter has.
    """
    pages = Landing(spark, landing_dir).listing_pages
    counted = asked_pages(pages).groupBy("run_id", "letter").agg(
        F.max("page").alias("pages"), F.count_distinct(F.when(F.col("status") == 200, F.col("page"))).alias("got")
    )
    letters = F.explode(F.array(*[F.lit(chr(c)) for c in range(ord("a"), ord("z") + 1)]))
    owed = pages.select("run_id").distinct().select("run_id", letters.alias("letter"))
    found = F.coalesce("pages", F.lit(0))
    missing = found - F.coalesce("got", F.lit(0))
    return owed.join(counted, ["run_id", "letter"], "left").select(
        "run_id", "letter", found.cast("bigint").alias("pages"), missing.cast("bigint").alias("missing"),
        ((found > 0) & (missing == 0)).alias("complete"),
    )


def compare_listings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Names that a crawl's listing has and the crawl before it has not, and the other way round.

    ``complete`` tells whether the crawl that lacks the name fetched the whole letter, so
    that a page that was never fetched isn't taken for a dropped drug.
    """
    pages = Landing(spark, landing_dir).listing_pages
    runs = pages.select("run_id").distinct()
    order = runs.withColumn("next_run", F.lead("run_id").over(Window.orderBy("run_id")))  # one row per crawl
    names = extract_listing_names(pages).where("drug_name is not null").join(asked_pages(pages).select("page_id", "run_id", "letter"), "page_id")
    names = names.select("run_id", "letter", "drug_name").distinct().join(order, "run_id")
    seen = F.inline(F.array(
        F.struct(F.col("run_id").alias("run"), F.lit(True).alias("now"), F.col("run_id").alias("of")),
        F.struct(F.col("next_run").alias("run"), F.lit(False).alias("now"), F.col("run_id").alias("of")),
    ))
    seen = names.select("letter", "drug_name", seen).groupBy("run", "letter", "drug_name").agg(F.count("*").alias("lists"), F.bool_or("now").alias("added"))
    before = order.select(F.col("next_run").alias("run"), F.col("run_id").alias("earlier")).where("run is not null")
    changed = seen.where("lists = 1").join(before, "run").withColumn("lacking", F.when(F.col("added"), F.col("earlier")).otherwise(F.col("run")))
    covered = listing_coverage(spark, landing_dir).select(F.col("run_id").alias("lacking"), "letter", "complete")
    return changed.join(covered, ["lacking", "letter"]).select(
        F.col("run").alias("run_id"), "letter", "drug_name", F.when(F.col("added"), "added").otherwise("dropped").alias("change"), "complete"
    )


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries, each with its traceback, from a folder ``phase=<phase>/run_id=<id>/<file>``."""
    return logs.log_entries(logs.read_log_files(spark, folder))

"""Price-book jobs: prices, coupon routing codes, work lists, requests and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions.numbers import round_price as round_to_cents
from pricebook.functions.jsontext import is_answer
from pricebook.functions.urls import local_image_path
from pricebook.operators import catalog as cat
from pricebook.operators import prices as pr
from pricebook.operators import worklists as wl
from pricebook.operators.answers import LATEST_ORDER, latest_per_key, materialize
from pricebook.operators.flatten import adj_attempts, price_attempts
from pricebook.operators.ordering import number_rows, seq_bucket
from pricebook.operators.recovery import phase_attempts
from pricebook.operators.refills import refills
from pricebook.schemas import ADJ_ROW_COLUMNS, NUMBERS_ONLY, PRICE_BODY, PRICE_COLUMNS
from pricebook.session import new_run_dir
from pricebook.sources.stage_files import (
    append_parquet,
    read_current,
    save_table,
    write_new_version,
)
from pricebook.sources.tables import Landing

PRICE_KEY = pr.PRICE_KEY


# ------------------------------------------------------------------------ prices

def flatten_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pr.flatten_prices(Landing(spark, landing_dir).price_responses)


def price_placeholders(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pr.price_placeholders(Landing(spark, landing_dir).price_responses)


def price_book(spark: SparkSession, landing_dir: str) -> DataFrame:
    """load_prices without writing (lazy)."""
    return pr.price_book(Landing(spark, landing_dir).price_responses)


def load_prices(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price book (offer rows or placeholder per request) and its dead letters."""
    out = out_dir or new_run_dir(spark, "load_prices")
    responses = Landing(spark, landing_dir).price_responses
    latest = save_table(pr.latest_price_answers(responses), f"{out}/_latest_price_answers")
    save_table(
        latest.where(F.col("dead_reason").isNotNull()).select(
            F.lit("prices").alias("phase"), "response_id", *PRICE_KEY,
            F.col("dead_reason").alias("reason"),
        ),
        f"{out}/dead_letters",
    )
    return save_table(pr.price_rows(latest), f"{out}/prices")


def coupon_price_lookup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Coupon prices offered for each drug, quantity and pharmacy."""
    book = price_book(spark, landing_dir)
    return book.where((F.col("type") == "COUPON") & F.col("pharmacy_id").isNotNull()).select(
        "drug_id", "drug_name", "qty", "pharmacy_id", "pharmacy_name", "price",
        "result_pos", "offer_pos",
    )


def round_price(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every offer of every answer with a results array: raw price and cents."""
    responses = Landing(spark, landing_dir).price_responses
    answers = responses.where(is_answer(F.col("error"), F.col("body"))).select(
        "response_id", F.from_json("body", PRICE_BODY, NUMBERS_ONLY).alias("_p")
    )
    # Outer generators plus filters on their output: an inner posexplode would
    # make the optimizer push a size() filter, and the JSON parse with it, below
    # the projection.
    results = answers.select(
        "response_id", F.posexplode_outer("_p.data.apiV4Prices.results").alias("result_pos", "_r")
    ).where(F.col("result_pos").isNotNull())
    offers = results.select(
        "response_id", "result_pos", F.posexplode_outer("_r.prices").alias("offer_pos", "_o")
    ).where(F.col("offer_pos").isNotNull())
    return offers.select(
        "response_id",
        F.col("result_pos").cast("int").alias("result_pos"),
        F.col("offer_pos").cast("int").alias("offer_pos"),
        F.col("_o.price").alias("raw"),
        round_to_cents(F.col("_o.price")).alias("rounded"),
    ).distinct()


# ------------------------------------------------------------------------ adj

def flatten_adjudication(spark: SparkSession, landing_dir: str) -> DataFrame:
    return pr.flatten_adjudication(Landing(spark, landing_dir).adj_responses)


def adjudicate_missing_pharmacy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Blank routing codes for COUPON placeholders without a pharmacy."""
    return pr.missing_pharmacy_codes(price_book(spark, landing_dir)).select(
        "drug_name", "drug_id", "qty", "pharmacy_id", "group_id", "bin", "pcn", "type"
    )


def adjudication(spark: SparkSession, landing_dir: str) -> DataFrame:
    """load_adjudication without writing (lazy)."""
    landing = Landing(spark, landing_dir)
    return pr.adjudicate(pr.price_book(landing.price_responses), landing.adj_responses)


def load_adjudication(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """adj: routing codes of each COUPON row; also pending rows and dead letters."""
    out = out_dir or new_run_dir(spark, "load_adjudication")
    landing = Landing(spark, landing_dir)
    book = load_prices(spark, landing_dir, f"{out}/price_stage")
    return _adjudicate_and_write(book, landing.adj_responses, out)


def matched_coupons(book: DataFrame, adj_responses: DataFrame) -> DataFrame:
    """COUPON rows with a pharmacy (``in_book``) next to the latest answer of their request, if any.

    Dead letters of requests that the book lacks have a row too. The latest answers leave
    their aggregation partitioned by request, so the join shuffles only the coupons.
    """
    coupons = pr.coupon_rows(book).where(F.col("pharmacy_id").isNotNull()).withColumn("in_book", F.lit(True))
    latest = pr.latest_adj_answers(adj_responses, ["response_id", "dead_reason", "group_id", "bin", "pcn"])
    return coupons.join(latest, pr.ADJ_KEY, "full_outer").where("in_book or dead_reason is not null")


def _adjudicate_and_write(book: DataFrame, adj_responses: DataFrame, out: str) -> DataFrame:
    matched = save_table(matched_coupons(book, adj_responses), f"{out}/_matched_coupons")
    dead = matched.where("dead_reason is not null").select(
        F.lit("adj").alias("phase"), "response_id", *pr.ADJ_KEY, F.col("dead_reason").alias("reason")
    )
    save_table(dead.distinct(), f"{out}/dead_letters")
    offer = [c for c in book.columns if c not in pr.ADJ_KEY]
    save_table(matched.where("response_id is null").select(*pr.ADJ_KEY, *offer), f"{out}/pending")
    answered = matched.where("in_book and response_id is not null and dead_reason is null").select(*ADJ_ROW_COLUMNS)
    return save_table(pr.missing_pharmacy_codes(book).unionByName(answered), f"{out}/adj")


def build_price_book(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combo quantities, price and routing-code answers to prices and adj.

    Only price requests of the combos work list (keys of combos_exploded rows
    with a quantity) enter the book; the others are written to a report.
    Writes prices, adj, pending COUPON rows and dead letters.
    """
    out = out_dir or new_run_dir(spark, "build_price_book")
    landing = Landing(spark, landing_dir)
    work = cat.combos_exploded(landing.combo_responses).where(F.col("qty").isNotNull()).select(
        "drug_id", "drug_name", "qty"
    ).distinct()
    work = save_table(work, f"{out}/price_work_keys")
    responses = landing.price_responses
    outside = responses.select(*PRICE_KEY).distinct().join(work, PRICE_KEY, "left_anti")
    save_table(outside, f"{out}/price_requests_outside_work_list")
    latest = pr.latest_price_answers(responses).join(work, PRICE_KEY, "left_semi")
    latest = save_table(latest, f"{out}/_latest_price_answers")
    save_table(
        latest.where(F.col("dead_reason").isNotNull()).select(
            F.lit("prices").alias("phase"), "response_id", *PRICE_KEY,
            F.col("dead_reason").alias("reason"),
        ),
        f"{out}/price_dead_letters",
    )
    book = save_table(pr.price_rows(latest), f"{out}/prices")
    return _adjudicate_and_write(book, landing.adj_responses, f"{out}/adj_stage")


# ------------------------------------------------------------- work and requests

def coupon_work_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wl.coupon_work_list(price_book(spark, landing_dir))


def coupon_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    landing = Landing(spark, landing_dir)
    combo_work = wl.combo_work_list(cat.drug_info(landing.info_responses))
    coupon_work = wl.coupon_work_list(pr.price_book(landing.price_responses))
    return wl.coupon_requests(combo_work, coupon_work)


def price_work_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wl.price_work_list(cat.combos_exploded(Landing(spark, landing_dir).combo_responses))


def price_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return wl.price_requests(price_work_list(spark, landing_dir))


def request_log_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each distinct price request as the JSON text the crawler logs for it."""
    keys = Landing(spark, landing_dir).price_responses.select(*PRICE_KEY).distinct()
    return wl.request_log_params(keys).select(*PRICE_KEY, "params")


def attach_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each price request with its attempt count and its latest answer, if any.

    One aggregation: max_by ignores non-answers (null ordering), so requests
    never answered keep null answer columns without a second join.
    """
    responses = Landing(spark, landing_dir).price_responses
    ok = is_answer(F.col("error"), F.col("body"))
    latest = F.max_by(
        F.struct("response_id", "run_id", "attempt", "fetched_at", "status"),
        F.when(ok, F.struct("fetched_at", "response_id")),
    )
    return responses.groupBy(*PRICE_KEY).agg(
        F.count_distinct("response_id").alias("n_attempts"), latest.alias("_l")
    ).select(*PRICE_KEY, "n_attempts", "_l.*")


# -------------------------------------------------------------- incremental loads

def append_stage(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each price run's answer rows to the stage table, run after run.

    Answers are flattened once into a scratch table partitioned by run; each run
    is then one append read from its own partition, so a run's append reads only
    that run's rows. Earlier files are never rewritten, and the schema is the one
    of the first write. Only the run ids (a handful per crawl) reach the driver.
    """
    out = out_dir or new_run_dir(spark, "append_stage")
    table = f"{out}/prices_by_answer"
    staged_path = f"{out}/_flattened_by_run"
    rows = pr.answer_price_rows(Landing(spark, landing_dir).price_responses)
    rows.write.partitionBy("run_id").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    runs = [r.run_id for r in staged.select("run_id").distinct().orderBy("run_id").collect()]
    columns = ["response_id", "run_id", "seq", "attempt", *PRICE_COLUMNS]
    for run_id in runs:
        append_parquet(staged.where(F.col("run_id") == run_id).select(*columns), table)
    if not runs:
        rows.select(*columns).limit(0).write.parquet(table)
    return spark.read.parquet(table).select(*columns)


UPSERT_CUTOFF = dt.datetime(2026, 3, 20, 0, 0, 0)


def merge_price_book(base_book: DataFrame, update_latest: DataFrame) -> DataFrame:
    """Merge a book with newer latest answers: every key answered in the update
    loses all its base rows and takes the update's rows (none for a dead letter)."""
    kept = base_book.join(update_latest.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    return kept.select(*PRICE_COLUMNS).unionByName(pr.price_rows(update_latest))


def upsert_price_book(
    spark: SparkSession,
    landing_dir: str,
    cutoff: dt.datetime = UPSERT_CUTOFF,
    table_dir: str | None = None,
) -> DataFrame:
    """Merge the answers landed at or after ``cutoff`` into the book built before it.

    The base book and the merged book are two versions of one table; the merged
    one becomes current in one step once written, and the base stays readable
    until then (and after). ``cutoff`` is a UTC wall-clock time.
    """
    table = table_dir or f"{new_run_dir(spark, 'upsert_price_book')}/prices"
    responses = Landing(spark, landing_dir).price_responses
    # Landed times are UTC wall-clock values; the cutoff goes through the same
    # conversion as the column, so the comparison holds in any session time zone.
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").cast("timestamp")
    base = pr.price_book(responses.where(F.col("fetched_at") < cut))
    write_new_version(base, table)
    update_latest = pr.latest_price_answers(responses.where(F.col("fetched_at") >= cut))
    write_new_version(merge_price_book(read_current(spark, table), update_latest), table)
    return read_current(spark, table)


# ------------------------------------------------------------------ analysis

def coupon_savings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per drug and quantity: the cheapest coupon and cash prices and the saving.

    saving is best_cash - best_coupon when both exist. Aggregates are combined
    map-side, so a drug priced many times stays cheap to summarise.
    """
    book = price_book(spark, landing_dir).where(F.col("pharmacy_id").isNotNull())
    coupon = F.col("type") == "COUPON"
    out = book.groupBy(*PRICE_KEY).agg(
        F.min(F.when(coupon, F.col("price"))).alias("best_coupon"),
        F.min(F.when(F.col("type") == "CASH", F.col("price"))).alias("best_cash"),
        F.count_distinct(F.when(coupon, F.col("pharmacy_id"))).alias("coupon_pharmacies"),
    )
    return out.select(
        *PRICE_KEY, "best_coupon", "best_cash",
        (F.col("best_cash") - F.col("best_coupon")).cast("decimal(13,2)").alias("saving"),
        "coupon_pharmacies",
    )


def pharmacy_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per pharmacy and offer type: offers, distinct drugs and quantities, price range."""
    book = price_book(spark, landing_dir).where(F.col("pharmacy_id").isNotNull())
    return book.groupBy("pharmacy_id", "type").agg(
        F.max("pharmacy_name").alias("pharmacy_name"),
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("drug_id", "drug_name", "qty").alias("n_requests"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select("pharmacy_id", "pharmacy_name", "type", "n_offers", "n_requests", "min_price",
             "max_price")


def price_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per request and crawler run: the cheapest coupon price of that run's answers,
    the previous run's price for the same request and the change between them.

    Every answer counts, not only the latest, so re-priced requests show their
    history. The window runs per request key over its runs only (a handful of
    rows), never over a whole run.
    """
    rows = pr.answer_price_rows(Landing(spark, landing_dir).price_responses)
    coupons = rows.where((F.col("type") == "COUPON") & F.col("price").isNotNull())
    per_run = coupons.groupBy(*PRICE_KEY, "run_id").agg(F.min("price").alias("best_coupon"))
    history = Window.partitionBy(*PRICE_KEY).orderBy("run_id")
    prev = F.lag("best_coupon").over(history)
    return per_run.select(
        *PRICE_KEY, "run_id", "best_coupon",
        prev.alias("previous_coupon"),
        (F.col("best_coupon") - prev).cast("decimal(13,2)").alias("change"),
    )


def publish_coupon_cards(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """The finished coupon table: each coupon's drug, form, dosage, pharmacy, price and codes.

    A coupon appears once per form and dosage that lists its drug id and quantity.
    Coupons without codes yet, or outside the catalogue's forms, are left out; names
    without an info row keep their coupons with null info columns.
    """
    out = out_dir or new_run_dir(spark, "publish_coupon_cards")
    landing = Landing(spark, landing_dir)
    offers = pr.coupon_rows(pr.price_book(landing.price_responses)).where("pharmacy_id is not null")
    codes = pr.flatten_adjudication(landing.adj_responses)
    listed = cat.combos_exploded(landing.combo_responses).drop("qty_pos").distinct()
    info = cat.flatten_info(landing.info_responses).select(
        F.col("drug_id").alias("concept_id"), "drug_name", "drug_class", "sub_name", "schedule",
        local_image_path(F.col("image_url")).alias("image_path"),
    )
    cards = offers.join(codes, pr.ADJ_KEY).join(listed, PRICE_KEY).join(info, ["concept_id", "drug_name"], "left")
    return save_table(
        cards.select(
            "concept_id", "drug_name", "drug_class", "sub_name", "schedule", "image_path", "generic_status",
            "form", "dosage", "form_pos", "dosage_pos", "drug_id", "qty", "pharmacy_id", "pharmacy_name",
            "price", "group_id", "bin", "pcn", "result_pos", "offer_pos",
        ),
        f"{out}/coupon_cards",
    )


#: Answers of one request whose prices are compared in one group.
ANSWERS_AT_ONCE = 1 << 12


def lowest_offers(rows: Column) -> Column:
    """The lowest price of each pharmacy and offer type within one answer's rows."""
    offer = ("pharmacy_id", "type")
    offers = F.sort_array(F.transform(F.filter(rows, lambda o: o["price"].isNotNull()), lambda o: F.struct(*[o[c].alias(c) for c in (*offer, "price")])))
    # The offers are in an array of their own, so that they are sorted once and not for each of them.
    return F.flatten(F.transform(F.array(offers), lambda some: F.filter(
        some, lambda o, i: (i == 0) | ~F.struct(*[o[c] for c in offer]).eqNullSafe(F.struct(*[F.get(some, i - 1)[c] for c in offer]))
    )))


def track_price_history(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """From when to when each pharmacy offered each drug and quantity at which price.

    Each answer of a request states one price per pharmacy and offer type, its lowest.
    A period is a series of consecutive answers that state the same one; it ends with
    the request's next answer, also if that one states none, and is open without one.
    Answers are numbered per request in day buckets, and periods are found among
    ``ANSWERS_AT_ONCE`` of them at a time, so a request priced very often doesn't meet in
    one task. Periods that reach the edge of such a group are then put together.
    """
    out = out_dir or new_run_dir(spark, "track_price_history")
    attempts = phase_attempts(Landing(spark, landing_dir).price_responses, "prices").where("is_answer")
    offers = F.when(~F.col("is_placeholder"), lowest_offers(F.col("rows"))).alias("offers")
    answers = materialize(attempts.select("response_id", "fetched_at", *PRICE_KEY, offers), "priced")
    day = F.floor(F.unix_seconds("fetched_at") / 86400)
    numbered = number_rows(answers.select("response_id", "fetched_at", *PRICE_KEY), PRICE_KEY,
                           [F.col("fetched_at"), F.col("response_id")], day, name="answer_no")
    numbered = materialize(numbered, "numbered-answers")
    following = numbered.select(*PRICE_KEY, (F.col("answer_no") - 1).alias("answer_no"), F.col("fetched_at").alias("next_at"))
    numbered = numbered.join(following, [*PRICE_KEY, "answer_no"], "left").select("response_id", "answer_no", "next_at")
    # Offers are still one array for each answer here, so few bytes move.
    stated = answers.where("size(offers) > 0").join(numbered, "response_id")
    stated = stated.select("response_id", "fetched_at", "next_at", "answer_no", *PRICE_KEY, F.explode_outer("offers").alias("offer"))
    stated = stated.select("*", "offer.*", seq_bucket("answer_no", ANSWERS_AT_ONCE).alias("group")).drop("offer")
    price = [*PRICE_KEY, "pharmacy_id", "type", "price"]
    same_no = F.row_number().over(Window.partitionBy(*price, "group").orderBy("answer_no"))
    periods = stated.withColumn("series", F.col("answer_no") - same_no).groupBy(*price, "group", "series").agg(
        F.min_by("response_id", "answer_no").alias("response_id"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", "answer_no").alias("valid_to"),
        F.count("*").alias("n_answers"),
        F.min("answer_no").alias("answer_no"),
    )
    at_edge = (F.col("answer_no") % ANSWERS_AT_ONCE == 0) | ((F.col("answer_no") + F.col("n_answers")) % ANSWERS_AT_ONCE == 0)
    periods = periods.withColumn("alone", F.when(~at_edge, F.col("answer_no")))
    counted = F.sum("n_answers").over(Window.partitionBy(*price, "alone").orderBy("answer_no"))
    # Along periods without a gap, the first answer's number grows by the answers counted before it.
    periods = periods.withColumn("series", F.col("answer_no") + F.col("n_answers") - counted).groupBy(*price, "alone", "series").agg(
        F.min_by("response_id", "answer_no").alias("response_id"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "answer_no").alias("valid_to"),
        F.sum("n_answers").alias("n_answers"),
    )
    return save_table(periods.select(*price, "response_id", "valid_from", "valid_to", "n_answers"), f"{out}/price_history")


def cheapest_refills(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per drug and quantity, whether several smaller coupon fills cost less than one."""
    book = pr.price_book(Landing(spark, landing_dir).price_responses)
    coupons = book.where("type = 'COUPON' and price is not null and qty > 0")
    return refills(coupons.groupBy(*PRICE_KEY).agg(F.min("price").alias("price")))


COUPON_KEY = [*PRICE_KEY, "pharmacy_id"]


def coupon_list(prices: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per coupon with codes, at its lowest price, from parsed price and routing-code attempts."""
    latest = latest_per_key(prices.where("is_answer"), PRICE_KEY, ["rows", *LATEST_ORDER])
    coupons = pr.coupon_rows(pr.price_rows(latest)).where("pharmacy_id is not null")
    coupons = coupons.groupBy(*COUPON_KEY).agg(F.min("price").alias("price"))
    codes = codes.where("is_answer and type = 'COUPON'")
    codes = latest_per_key(codes, COUPON_KEY, ["dead_reason", "group_id", "bin", "pcn", *LATEST_ORDER]).where("dead_reason is null")
    return coupons.join(codes.select(*COUPON_KEY, "group_id", "bin", "pcn"), COUPON_KEY)


def export_coupon_changes(
    spark: SparkSession, landing_dir: str, new_runs: tuple[int, int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Coupons that the newest price run and the newest routing-code run added, changed or removed.

    ``new_runs`` names the two runs; by default they are the greatest run ids. The change
    set is written for the site: applied to the list without these runs it gives the list
    with them. Each landed table is parsed once.
    """
    landing = Landing(spark, landing_dir)
    prices = price_attempts(landing.price_responses).select("run_id", *PRICE_KEY, "is_answer", *LATEST_ORDER, "rows")
    codes = adj_attempts(landing.adj_responses).select(
        "run_id", *pr.ADJ_KEY, "is_answer", *LATEST_ORDER, "dead_reason", "group_id", "bin", "pcn"
    )
    prices, codes = materialize(prices, "parsed-prices"), materialize(codes, "parsed-codes")
    price_run, code_run = new_runs or (prices.agg(F.max("run_id")).first()[0], codes.agg(F.max("run_id")).first()[0])
    new = coupon_list(prices, codes)
    old = coupon_list(prices.where(F.col("run_id") != F.lit(price_run)), codes.where(F.col("run_id") != F.lit(code_run)))
    value = F.struct("price", "group_id", "bin", "pcn")
    both = new.select(*COUPON_KEY, value.alias("new")).join(old.select(*COUPON_KEY, value.alias("old")), COUPON_KEY, "full_outer")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    changes = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *COUPON_KEY, change.alias("change"), "new.*", F.col("old.price").alias("old_price")
    )
    return save_table(changes, f"{out_dir or new_run_dir(spark, 'export_coupon_changes')}/changes")

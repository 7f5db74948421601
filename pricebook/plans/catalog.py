"""Catalogue jobs: listing names, drug info, combos and the combined catalogue.

Each job takes the Spark session and a landing folder. Jobs that produce stage
tables write them as Parquet under a fresh run folder (``new_run_dir``) and
return what they wrote, read back, so later steps start from committed files
rather than from a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.text import slugify, strip_html_tags
from pricebook.operators import catalog as cat
from pricebook.operators.equivalents import equivalent_names, group_equivalents
from pricebook.operators.ordering import number_rows, seq_bucket
from pricebook.operators.worklists import combo_work_list as combo_work
from pricebook.operators.worklists import info_requests as info_request_vars
from pricebook.schemas import COMBO_COLUMNS, COMBO_EXPLODED_COLUMNS, INFO_COLUMNS
from pricebook.session import new_run_dir
from pricebook.sources.listing import extract_listing_names, skipped_pages
from pricebook.sources.stage_files import read_current, save_table, write_new_version
from pricebook.sources.tables import Landing


# ------------------------------------------------------------------ listing names

def scrape_listing_names(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names table from status-200 listing pages: page_id, pos, drug_name.

    Writes ``names`` and a count of skipped (non-200) pages per status.
    """
    out = out_dir or new_run_dir(spark, "scrape_listing_names")
    pages = Landing(spark, landing_dir).listing_pages
    save_table(skipped_pages(pages), f"{out}/skipped_pages")
    return save_table(extract_listing_names(pages), f"{out}/names")


def listed_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Listing names without writing anything (lazy)."""
    return extract_listing_names(Landing(spark, landing_dir).listing_pages)


# ------------------------------------------------------------------------- info

def flatten_info(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.flatten_info(Landing(spark, landing_dir).info_responses)


def response_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.response_errors(Landing(spark, landing_dir).info_responses)


def load_drug_info(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """info (descriptions stripped of tags), info_errors and the info dead letters."""
    out = out_dir or new_run_dir(spark, "load_drug_info")
    responses = Landing(spark, landing_dir).info_responses
    latest = save_table(cat.latest_info_answers(responses), f"{out}/_latest_info_answers")
    good = latest.where(~F.col("has_errors") & F.col("dead_reason").isNull())
    save_table(
        latest.where("has_errors").select("drug_name", F.lit(True).alias("error"), "err_msg"),
        f"{out}/info_errors",
    )
    save_table(
        latest.where(~F.col("has_errors") & F.col("dead_reason").isNotNull()).select(
            F.lit("info").alias("phase"), "response_id", "drug_name",
            F.col("dead_reason").alias("reason"),
        ),
        f"{out}/dead_letters",
    )
    return save_table(cat.clean_info(good.select(*INFO_COLUMNS)), f"{out}/info")


def strip_html_tags_of_descriptions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct non-null descriptions of flatten_info rows and their stripped text."""
    info = cat.flatten_info(Landing(spark, landing_dir).info_responses)
    return info.where(F.col("description").isNotNull()).select("description").distinct().select(
        "description", strip_html_tags(F.col("description")).alias("stripped")
    )


def slugify_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The URL slug of every distinct requested drug name."""
    names = Landing(spark, landing_dir).info_responses.select("drug_name").distinct()
    return names.select("drug_name", slugify(F.col("drug_name")).alias("slug"))


def info_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Info request variables for each distinct listed name."""
    return info_request_vars(listed_names(spark, landing_dir))


def combo_work_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    return combo_work(cat.drug_info(Landing(spark, landing_dir).info_responses))


def rewrite_stage(spark: SparkSession, landing_dir: str, table_dir: str | None = None) -> DataFrame:
    """Replace the info table by its cleaned version as a new version.

    The uncleaned version is written first (as a crawl would have left it); the
    cleaned rows are written to a new version folder and readers are switched to
    it with one pointer file. The old version stays readable and unchanged.
    """
    table = table_dir or f"{new_run_dir(spark, 'rewrite_stage')}/info"
    responses = Landing(spark, landing_dir).info_responses
    write_new_version(cat.flatten_info(responses), table)
    old = read_current(spark, table)
    write_new_version(cat.clean_info(old), table)
    return read_current(spark, table)


# ------------------------------------------------------------------------ combos

def flatten_combos(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.flatten_combos(Landing(spark, landing_dir).combo_responses)


def explode_quantities(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cat.combos_exploded(Landing(spark, landing_dir).combo_responses)


def lookup_ignore_case(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per combo request: which equivalents key is its entry, and how it matched."""
    latest = cat.latest_combo_answers(Landing(spark, landing_dir).combo_responses)
    return latest.where(F.col("has_coupon") & F.col("equivalents_ok")).select(
        "drug_id", "drug_name", "matched_key", "matched_by"
    )


def group_equivalent_drugs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of equivalent drug names, such as a brand and its generics, one page each."""
    return group_equivalents(equivalent_names(Landing(spark, landing_dir).combo_responses))


def load_combos(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """combos (qtys as an array), combos_exploded and the combo dead letters."""
    out = out_dir or new_run_dir(spark, "load_combos")
    responses = Landing(spark, landing_dir).combo_responses
    latest = save_table(cat.latest_combo_answers(responses), f"{out}/_latest_combo_answers")
    save_table(
        latest.where(F.col("dead_reason").isNotNull()).select(
            F.lit("combos").alias("phase"), "response_id", "drug_id", "drug_name",
            F.col("dead_reason").alias("reason"),
        ),
        f"{out}/dead_letters",
    )
    combos = save_table(cat.combos_from_answers(latest).select(*COMBO_COLUMNS), f"{out}/combos")
    return save_table(
        cat.explode_quantities(combos).select(*COMBO_EXPLODED_COLUMNS), f"{out}/combos_exploded"
    )


def export_in_source_order(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """combos_exploded numbered in work-list order (request seq), then answer order.

    Writes the export sorted by row_no.
    """
    out = out_dir or new_run_dir(spark, "export_in_source_order")
    latest = cat.latest_combo_answers(Landing(spark, landing_dir).combo_responses)
    rows = cat.explode_quantities(cat.combos_from_answers(latest, keep=["seq"]))
    order = [F.col(c).asc_nulls_first() for c in
             ["seq", "concept_id", "drug_name", "form_pos", "dosage_pos", "qty_pos"]]
    numbered = number_rows(rows, [], order, seq_bucket("seq"),
                           coarse=lambda b: F.floor(b / F.lit(4096)))
    export = numbered.select("row_no", *COMBO_EXPLODED_COLUMNS)
    export.repartitionByRange("row_no").sortWithinPartitions("row_no").write.parquet(
        f"{out}/combos_exploded_export"
    )
    return spark.read.parquet(f"{out}/combos_exploded_export")


# --------------------------------------------------------------------- catalogue

def build_catalog(spark: SparkSession, landing_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listing pages, info and combo answers to the cleaned catalogue.

    Writes names, info and info_errors (listed names only), combos,
    combos_exploded, dead letters of both phases and the orphan combo requests
    (requests without an info row of a listed name). Returns combos_exploded of
    the combo requests that belong to the catalogue.
    """
    out = out_dir or new_run_dir(spark, "build_catalog")
    landing = Landing(spark, landing_dir)
    names = scrape_listing_names(spark, landing_dir, f"{out}/listing")
    listed = names.where(F.col("drug_name").isNotNull()).select("drug_name").distinct()
    info_all = load_drug_info(spark, landing_dir, f"{out}/info_stage")
    info = save_table(info_all.join(listed, "drug_name", "left_semi"), f"{out}/info")
    errors = spark.read.parquet(f"{out}/info_stage/info_errors")
    save_table(errors.join(listed, "drug_name", "left_semi"), f"{out}/info_errors")
    exploded = load_combos(spark, landing_dir, f"{out}/combo_stage")
    combos = spark.read.parquet(f"{out}/combo_stage/combos")
    members = info.where(F.col("drug_id").isNotNull()).select(
        F.col("drug_id").alias("concept_id"), "drug_name"
    ).distinct()
    save_table(combos.join(members, ["concept_id", "drug_name"], "left_semi"), f"{out}/combos")
    requests = landing.combo_responses.select(
        F.col("drug_id").alias("concept_id"), "drug_name"
    ).distinct()
    save_table(requests.join(members, ["concept_id", "drug_name"], "left_anti"), f"{out}/orphan_combo_requests")
    return save_table(
        exploded.join(members, ["concept_id", "drug_name"], "left_semi").select(
            *COMBO_EXPLODED_COLUMNS
        ),
        f"{out}/combos_exploded",
    )

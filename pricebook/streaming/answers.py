"""Incremental loaders on Structured Streaming.

Landed tables grow by appended Parquet files. Each loader reads its table as a
file stream, flattens new answers with the same operators as the batch jobs,
and writes through ``foreachBatch`` into ``<out>/<table>/batch_id=<n>`` folders.
Writing a batch overwrites only its own folder, so a batch replayed after a
failure replaces its earlier partial output: together with the checkpoint this
gives each landed row exactly one effect, across restarts. Copies of a landed
row are removed with streaming ``dropDuplicates`` on response_id (state kept in
the checkpoint). Late rows need no watermark: counts and windows stay in the state
store, and the price-book upsert orders answers by their own fetched_at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.answers import latest_per_key
from pricebook.operators.flatten import (
    adj_attempts,
    explode_rows,
    info_attempts,
    price_attempts,
)
from pricebook.functions.jsontext import is_answer
from pricebook.operators.runlog import run_progress
from pricebook.schemas import INFO_COLUMNS, PHASE_KEYS, PHASE_TABLE, PRICE_COLUMNS
from pricebook.sources.stage_files import path_exists
from pricebook.sources.tables import landed_schema

PRICE_KEY = PHASE_KEYS["prices"]
ADJ_KEY = PHASE_KEYS["adj"]


def landed_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    ``<landing_dir>/<name>.parquet`` may be a folder that grows by part files, or
    a single file (then the landing folder is watched for that file name).
    """
    base = landing_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(landed_schema(name))
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(jvm_path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _batch_writer(out_dir: str, split: Callable[[DataFrame], dict[str, DataFrame]]):
    def write(batch: DataFrame, batch_id: int) -> None:
        tables = split(batch)
        if len(tables) > 1:
            batch.persist()
        for table, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{table}/batch_id={batch_id}")
        batch.unpersist()

    return write


def run_until_caught_up(
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    split: Callable[[DataFrame], dict[str, DataFrame]],
    output_mode: str = "append",
) -> None:
    """Write everything landed so far to the tables that ``split`` names, then stop."""
    catch_up(stream, _batch_writer(out_dir, split), checkpoint_dir, output_mode)


def catch_up(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, output_mode: str = "append"
) -> None:
    """Hand everything landed so far to ``write``, then stop (``availableNow``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_output(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All committed batches of one output table (empty with ``schema`` if none yet)."""
    path = f"{out_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# ------------------------------------------------------------------ price answers

PRICE_ANSWER_COLUMNS = ["response_id", "run_id", "seq", "attempt", *PRICE_COLUMNS]
PRICE_ANSWER_DDL = (
    "response_id bigint, run_id bigint, seq bigint, attempt int, drug_id bigint, "
    "drug_name string, qty bigint, pharmacy_id bigint, pharmacy_name string, type string, "
    "price decimal(12,2), price_status string, result_pos int, offer_pos int"
)


def _price_split(batch: DataFrame) -> dict[str, DataFrame]:
    keep = ["response_id", "run_id", "seq", "attempt", *PRICE_KEY]
    rows = explode_rows(batch.where(F.col("rows").isNotNull()), keep)
    dead = batch.where(F.col("dead_reason").isNotNull()).select(
        "response_id", "run_id", "seq", "attempt", *PRICE_KEY, F.col("dead_reason").alias("reason")
    )
    return {"prices": rows.select(*PRICE_ANSWER_COLUMNS), "dead_letters": dead}


def stream_price_answers(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Flatten every new price answer into offer rows (or its placeholder) and append.

    Dead-letter answers go to ``dead_letters``. Returns the rows written so far.
    """
    attempts = landed_stream(spark, landing_dir, "price_responses")
    answers = price_attempts(attempts).where("is_answer").dropDuplicates(["response_id"])
    run_until_caught_up(answers, out_dir, checkpoint_dir, _price_split)
    return read_output(spark, out_dir, "prices", PRICE_ANSWER_DDL)


# -------------------------------------------------------------------- adj answers

ADJ_ANSWER_COLUMNS = [
    "response_id", "run_id", "seq", "attempt", *ADJ_KEY, "group_id", "bin", "pcn",
]
ADJ_ANSWER_DDL = (
    "response_id bigint, run_id bigint, seq bigint, attempt int, drug_id bigint, "
    "drug_name string, qty bigint, pharmacy_id bigint, type string, group_id string, "
    "bin string, pcn string"
)


def _adj_split(batch: DataFrame) -> dict[str, DataFrame]:
    good = batch.where(F.col("dead_reason").isNull()).select(*ADJ_ANSWER_COLUMNS)
    dead = batch.where(F.col("dead_reason").isNotNull()).select(
        "response_id", "run_id", "seq", "attempt", *ADJ_KEY, F.col("dead_reason").alias("reason")
    )
    return {"adj": good, "dead_letters": dead}


def stream_adj_answers(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append one code row per new routing-code answer that is not a dead letter."""
    attempts = landed_stream(spark, landing_dir, "adj_responses")
    answers = adj_attempts(attempts).where("is_answer").dropDuplicates(["response_id"])
    run_until_caught_up(answers, out_dir, checkpoint_dir, _adj_split)
    return read_output(spark, out_dir, "adj", ADJ_ANSWER_DDL)


# ------------------------------------------------------------------- info answers

INFO_ANSWER_COLUMNS = [
    "response_id", "run_id", "seq", "attempt", "drug_name", "is_error", "err_msg",
    *INFO_COLUMNS[1:],
]
INFO_ANSWER_DDL = (
    "response_id bigint, run_id bigint, seq bigint, attempt int, drug_name string, "
    "is_error boolean, err_msg string, drug_id bigint, drug_class string, sub_name string, "
    "schedule int, description string, image_url string"
)


def _info_split(batch: DataFrame) -> dict[str, DataFrame]:
    errors = batch.where("has_errors").select(
        "response_id", "run_id", "seq", "attempt", "drug_name",
        F.lit(True).alias("is_error"), "err_msg",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("drug_id", "bigint"), ("drug_class", "string"), ("sub_name", "string"),
           ("schedule", "int"), ("description", "string"), ("image_url", "string")]],
    )
    info = batch.where(~F.col("has_errors") & F.col("dead_reason").isNull()).select(
        "response_id", "run_id", "seq", "attempt", "drug_name",
        F.lit(False).alias("is_error"), F.lit(None).cast("string").alias("err_msg"),
        *INFO_COLUMNS[1:],
    )
    dead = batch.where(~F.col("has_errors") & F.col("dead_reason").isNotNull()).select(
        "response_id", "run_id", "seq", "attempt", "drug_name", F.col("dead_reason").alias("reason")
    )
    return {"info": info, "info_errors": errors, "dead_letters": dead}


def stream_info_answers(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append info rows and error rows of new info answers to separate tables."""
    attempts = landed_stream(spark, landing_dir, "info_responses")
    answers = info_attempts(attempts).where("is_answer").dropDuplicates(["response_id"])
    run_until_caught_up(answers, out_dir, checkpoint_dir, _info_split)
    info = read_output(spark, out_dir, "info", INFO_ANSWER_DDL)
    errors = read_output(spark, out_dir, "info_errors", INFO_ANSWER_DDL)
    return info.unionByName(errors).select(*INFO_ANSWER_COLUMNS)


# ----------------------------------------------------------- price book upsert

BOOK_PAYLOAD = ["response_id", "fetched_at", "dead_reason", "rows"]
BOOK_DDL = (
    "drug_id bigint, drug_name string, qty bigint, response_id bigint, "
    "fetched_at timestamp, dead_reason string, rows array<struct<pharmacy_id: bigint, "
    "pharmacy_name: string, type: string, price: decimal(12,2), price_status: string, "
    "result_pos: int, offer_pos: int>>"
)
CODE_PAYLOAD = ["response_id", "fetched_at", "dead_reason", "group_id", "bin", "pcn"]
CODE_DDL = (
    "drug_id bigint, drug_name string, qty bigint, pharmacy_id bigint, type string, response_id bigint, "
    "fetched_at timestamp, dead_reason string, group_id string, bin string, pcn string"
)


def _latest_prices(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """The latest answer of each price request so far; each batch appends its own latest ones."""
    answers = price_attempts(landed_stream(spark, landing_dir, "price_responses")).where("is_answer").select(*PRICE_KEY, *BOOK_PAYLOAD)
    run_until_caught_up(answers, out_dir, checkpoint_dir, lambda b: {"price_answers": latest_per_key(b, PRICE_KEY, BOOK_PAYLOAD)})
    return latest_per_key(read_output(spark, out_dir, "price_answers", BOOK_DDL), PRICE_KEY, BOOK_PAYLOAD)


def stream_price_book_upsert(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Keep the current price book from the stream of price answers.

    Each batch appends its answers to a Parquet table. Of a request's answers the one with
    the greatest (fetched_at, response_id) counts on reading, so a late row never replaces
    a newer one, a newer dead letter removes its request's rows, and copies change nothing.
    """
    return explode_rows(_latest_prices(spark, landing_dir, out_dir, checkpoint_dir), PRICE_KEY).select(*PRICE_COLUMNS)


def stream_coupon_book(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Keep the coupons that have codes, from the streams of price answers and of routing codes.

    The streams advance on their own, each with its own checkpoint, and append to one table
    each. Codes that come early and coupons that still wait for theirs stay in these tables
    until the other side has landed, however long that takes.
    """
    latest = _latest_prices(spark, landing_dir, out_dir, f"{checkpoint_dir}/prices")
    codes = adj_attempts(landed_stream(spark, landing_dir, "adj_responses")).where("is_answer").select(*ADJ_KEY, *CODE_PAYLOAD)
    run_until_caught_up(codes, out_dir, f"{checkpoint_dir}/codes", lambda b: {"code_answers": latest_per_key(b, ADJ_KEY, CODE_PAYLOAD)})
    codes = latest_per_key(read_output(spark, out_dir, "code_answers", CODE_DDL), ADJ_KEY, CODE_PAYLOAD).where("dead_reason is null")
    coupons = explode_rows(latest, PRICE_KEY).where("type = 'COUPON' and pharmacy_id is not null")
    return coupons.join(codes.select(*ADJ_KEY, "group_id", "bin", "pcn"), ADJ_KEY).select(
        *PRICE_KEY, "pharmacy_id", "pharmacy_name", "price", "group_id", "bin", "pcn", "result_pos", "offer_pos"
    )


# ------------------------------------------------------------------ run progress

PROGRESS_DDL = (
    "run_id bigint, phase string, n_lines bigint, last_line_no bigint, completed boolean, "
    "last_params string"
)


def stream_run_progress(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Per-run line count, last line, completion and last request, kept across batches.

    The aggregates (count, max, max_by over line_no) do not depend on arrival
    order. Each batch writes the full per-run table (one row per run); the
    newest batch is the current state.
    """
    lines = landed_stream(spark, landing_dir, "run_log")
    progress = run_progress(lines)
    run_until_caught_up(
        progress, out_dir, checkpoint_dir, lambda b: {"progress": b}, output_mode="complete"
    )
    return last_snapshot(spark, f"{out_dir}/progress", PROGRESS_DDL)


def last_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that the newest batch wrote whole (empty with ``schema`` if none yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == last).drop("batch_id")


# ----------------------------------------------------------------- failure rates

RATES_DDL = "phase string, window_start timestamp, attempts bigint, exceptions bigint, throttled bigint"


def stream_failure_rates(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Attempts, exceptions and throttled attempts per phase and ten minutes.

    All four response tables feed one query. Counts stay in the state store, so an
    attempt that lands late still counts in the window of its own time, and copies are
    dropped by response id. The result is small: one row per phase and window.
    """
    attempts = None
    for phase, table in PHASE_TABLE.items():
        part = landed_stream(spark, landing_dir, table).select(
            F.lit(phase).alias("phase"), "response_id", "fetched_at",
            is_answer(F.col("error"), F.col("body")).alias("answered"), (F.col("status") == 429).alias("throttled"),
        )
        attempts = part if attempts is None else attempts.unionByName(part)
    window = F.window("fetched_at", "10 minutes").getField("start").alias("window_start")
    rates = attempts.dropDuplicates(["phase", "response_id"]).groupBy("phase", window).agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("answered")).alias("exceptions"),
        F.count_if("throttled").alias("throttled"),
    )
    run_until_caught_up(rates, out_dir, checkpoint_dir, lambda b: {"rates": b}, output_mode="complete")
    return last_snapshot(spark, f"{out_dir}/rates", RATES_DDL)

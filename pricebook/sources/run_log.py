"""Crawler log lines: split into time, level and message, decode request parameters.

Lines read ``yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message``; traceback lines that
follow an error have no prefix. Request lines carry the request as JSON after
``Request parameters: ``. Everything here is a per-row Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.operators.answers import materialize
from pricebook.schemas import REQUEST_PREFIX

#: Lines of a log that are put in order by one task at once.
STRETCH = 4096

LINE_PATTERN = r"(?s)^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}),(\d{3}) - ([A-Z]+) - (.*)\z"
PARAMS_SCHEMA = (
    "drug_name string, drug_id bigint, qty bigint, pharmacy_id bigint, type string"
)
PARAM_FIELDS = ["drug_name", "drug_id", "qty", "pharmacy_id", "type"]


def line_timestamp(line: Column) -> Column:
    """The prefix time read as UTC, whatever the session time zone is."""
    date = F.regexp_extract(line, LINE_PATTERN, 1)
    time = F.regexp_extract(line, LINE_PATTERN, 2)
    millis = F.regexp_extract(line, LINE_PATTERN, 3)
    text = F.concat(date, F.lit("T"), time, F.lit("."), millis, F.lit("Z"))
    return F.when(line.rlike(LINE_PATTERN), text.try_cast("timestamp"))


def line_level(line: Column) -> Column:
    """The level of a line of the log's form, else null."""
    return F.when(line.rlike(LINE_PATTERN), F.regexp_extract(line, LINE_PATTERN, 4))


def line_message(line: Column) -> Column:
    """The text after time and level; any other line is a message as a whole."""
    return F.when(line.rlike(LINE_PATTERN), F.regexp_extract(line, LINE_PATTERN, 5)).otherwise(line)


def request_params_text(message: Column) -> Column:
    """The JSON text after 'Request parameters: ' on request lines, else null."""
    return F.when(
        message.startswith(REQUEST_PREFIX), F.substring(message, len(REQUEST_PREFIX) + 1, 1 << 30)
    )


def parse_run_log(run_log: DataFrame) -> DataFrame:
    """One row per log line: ts, level, message, is_request and the request fields."""
    parsed = run_log.select(
        "run_id",
        "phase",
        "line_no",
        line_timestamp(F.col("line")).alias("ts"),
        line_level(F.col("line")).alias("level"),
        line_message(F.col("line")).alias("message"),
    )
    params = F.from_json(request_params_text(F.col("message")), PARAMS_SCHEMA)
    return parsed.select(
        "run_id",
        "phase",
        "line_no",
        "ts",
        "level",
        "message",
        F.coalesce(F.col("message").startswith(REQUEST_PREFIX), F.lit(False)).alias("is_request"),
        *[params.getField(f).alias(f) for f in PARAM_FIELDS],
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log files as (phase, run_id, line_no, line), from ``phase=<phase>/run_id=<id>/<file>``.

    A line ends at a line feed, a carriage return or both. Large files are read in blocks
    by many tasks. The lines of a block are numbered as they come, and the blocks of a file
    are then put behind each other by their number of lines, a table of one row per block.
    """
    block = ["phase", "run_id", "start"]
    lines = spark.read.text(folder).select(
        F.col("phase").cast("string"), F.col("run_id").cast("bigint"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    lines = materialize(lines, "log-lines")
    blocks = lines.groupBy(*block).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("phase", "run_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(offsets, block).select("phase", "run_id", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def log_entries(lines: DataFrame) -> DataFrame:
    """One row per log entry: a line of the log's form with the lines up to the next such line.

    Returns phase, run_id, line_no (of its first line), ts, level, message, details (the
    further lines, or null) and n_lines. Lines before the first such line are an entry too.
    Each line looks for its entry among ``STRETCH`` lines and in a table with one row for
    every stretch before, so one long log is spread over many tasks.
    """
    run = ["phase", "run_id"]
    opens = F.when(F.col("line").rlike(LINE_PATTERN), F.col("line_no"))
    lines = lines.withColumn("opens", opens).withColumn("stretch", F.floor(F.col("line_no") / STRETCH))
    ends = lines.groupBy(*run, "stretch").agg(F.max("opens").alias("last"))
    before = Window.partitionBy(*run).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*run, "stretch", F.coalesce(F.max("last").over(before), F.lit(1)).alias("carried"))
    own = F.max("opens").over(Window.partitionBy(*run, "stretch").orderBy("line_no"))
    lines = lines.withColumn("own", own).join(ends, [*run, "stretch"]).withColumn("entry", F.coalesce("own", "carried"))
    further = F.when(F.col("line_no") > F.col("entry"), F.struct("line_no", "line"))
    entries = lines.groupBy(*run, "entry").agg(
        F.max(F.when(F.col("line_no") == F.col("entry"), F.col("line"))).alias("line"),
        F.sort_array(F.collect_list(further)).alias("further"), F.count("*").alias("n_lines"),
    )
    details = F.when(F.size("further") > 0, F.array_join(F.col("further.line"), "\n"))
    entries = entries.select(*run, F.col("entry").alias("line_no"), "line", details.alias("details"), "n_lines")
    return entries.select(
        *run, "line_no", line_timestamp(F.col("line")).alias("ts"), line_level(F.col("line")).alias("level"),
        line_message(F.col("line")).alias("message"), "details", "n_lines",
    )

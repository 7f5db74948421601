"""Attempts and answers: validity, de-duplication and the latest answer per request.

Every landed row is one attempt. An *answer* is an attempt without a transport
error whose body parses as a JSON object (any HTTP status). A request's *latest*
answer has the greatest ``fetched_at``, then the greatest ``response_id``; rows
that landed twice are copies and count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.jsontext import is_answer
from pricebook.session import new_run_dir

LATEST_ORDER = ("fetched_at", "response_id")


def with_answer_flag(attempts: DataFrame) -> DataFrame:
    """Add ``is_answer`` (no error, JSON-object body)."""
    return attempts.withColumn("is_answer", is_answer(F.col("error"), F.col("body")))


def is_exception(error: Column, body: Column) -> Column:
    """The complement of an answer: error text, no body, or a body that is not an object."""
    return ~is_answer(error, body)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """One row per key with the payload of its row greatest by ``order``.

    ``max_by`` is an ordinary aggregate, so Spark combines it map-side before the
    shuffle: a request attempted thousands of times (a hot key) reaches the reduce
    side as one row per map task, never as one huge group. Null keys group
    together, which is the null-safe comparison the request keys need.
    """
    best = F.max_by(F.struct(*payload), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    Used where one parsed table feeds many branches of a job: the branches read
    the written table instead of parsing answer bodies again, and the lineage is
    cut there, so a lost executor costs a re-read, not a re-parse.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like ``materialize`` whose tables last as long as the ``with`` block.

    For tables that nothing reads once the later tables of a job are written. They lie in
    a new folder made here, which is removed at the end, also after a failure.
    """
    folder = new_run_dir(spark, job)

    def write(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield write
    finally:
        made_here = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made_here.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made_here, True)

"""Streaming jobs over a landing folder: each run catches up with what has landed.

A job keeps its output and checkpoint under one folder; calling it again with
the same folder resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.session import new_run_dir
from pricebook.streaming import answers as st


def _dirs(spark: SparkSession, job: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or new_run_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def stream_price_answers(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_price_answers", state_dir)
    return st.stream_price_answers(spark, landing_dir, out, ckpt)


def stream_adj_answers(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_adj_answers", state_dir)
    return st.stream_adj_answers(spark, landing_dir, out, ckpt)


def stream_info_answers(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_info_answers", state_dir)
    return st.stream_info_answers(spark, landing_dir, out, ckpt)


def stream_price_book_upsert(
    spark: SparkSession, landing_dir: str, state_dir: str | None = None
) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_price_book_upsert", state_dir)
    return st.stream_price_book_upsert(spark, landing_dir, out, ckpt)


def stream_run_progress(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_run_progress", state_dir)
    return st.stream_run_progress(spark, landing_dir, out, ckpt)


def stream_failure_rates(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_failure_rates", state_dir)
    return st.stream_failure_rates(spark, landing_dir, out, ckpt)


def stream_coupon_book(spark: SparkSession, landing_dir: str, state_dir: str | None = None) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_coupon_book", state_dir)
    return st.stream_coupon_book(spark, landing_dir, out, ckpt)

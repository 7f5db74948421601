"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.operators.answers import materialize

#: Labelled documents that a model is fitted on at most, half of them for each label.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is kept from training, to measure on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def label_counts(docs: DataFrame, labels: DataFrame, label: str) -> dict[int, int]:
    """Number of all labelled documents with label 0 and with label 1, counted as ``labelled_sample`` labels them."""
    labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max(label).alias(label))
    known = labels.join(docs.select("doc_id"), F.col("id") == F.col("doc_id"), "left_semi")
    found = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    return {k: found.get(k, 0) for k in (0, 1)}


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, ``label``) of up to ``rows`` labelled documents, half with label 0 and half with 1.

    They are drawn by a hash of doc_id. A document with several labels has the largest.
    """
    labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(F.max(label).alias(label))
    drawn = [labels.where(F.col(label) == k).orderBy(F.xxhash64("id"), "id").limit(rows // 2) for k in (0, 1)]
    # The drawn ids are at most ``rows``, so their table is small at any size of the corpus.
    drawn = F.broadcast(drawn[0].union(drawn[1]))
    joined = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id"))
    return materialize(joined.select("text", label).repartition(8), "labelled-sample")

"""Token counts of documents, with a shortcut for words that are tokens themselves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import VISIBLE, parts
from pricebook.llm.word_tokens import WordTokens, read_vocabulary, whole_tokens


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row.

    ``vocabulary`` is the text of a tokenizers file. It is first worked out which of its
    strings are one token when they stand alone. Words that match one count directly,
    and only other words go through the library's merges, once for each distinct word
    of a task. Texts are counted whole; null counts as empty. Only doc_id and text are
    read, so other columns may have any name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(*shared.value)
        earlier = 0
        # Words are encoded one by one, so the parts of a long text add up.
        for batch, ends in parts(batches, VISIBLE):
            counts = tokens.counts([t or "" for t in batch.column("text").to_pylist()])
            counts[0] += earlier
            earlier = 0 if ends else counts[0]
            if not ends:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = docs.select(F.col("doc_id").cast("bigint"), "text", size).mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Token counts of all ``documents`` under the lower-case word vocabulary."""
    return token_counts(spark.read.parquet(f"{landing_dir}/documents.parquet"), read_vocabulary())

"""Prepare a text corpus for language-model training, from raw documents to packed sequences.

Each stage is a function of (spark, docs, landing_dir) that returns a DataFrame. It is
written as Parquet and read again as the next stage's documents, so a lost executor
costs work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.benchmark_decontamination import without_benchmark
from pricebook.llm.sequence_packing import pack
from pricebook.llm.simhash_dedup import simhash_near_duplicates
from pricebook.llm.substring_dedup import without_repeats
from pricebook.llm.toxicity import score_toxicity
from pricebook.llm.word_tokens import read_vocabulary
from pricebook.operators.answers import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below one half."""
    scored = score_toxicity(docs, spark.read.parquet(f"{landing_dir}/labels.parquet"))
    return scored.where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows without an id, or that share one, cannot be told apart and stay.
    """
    found = simhash_near_duplicates(docs).where("component_id < doc_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(found, docs["doc_id"] == found["copy_id"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{landing_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, landing_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{landing_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, landing_dir), f"corpus/{name.replace(' ', '-')}")
    return docs

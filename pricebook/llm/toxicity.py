"""Toxicity of documents: a linear classifier of character n-grams scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.labelled import held_out, label_counts, labelled_sample
from pricebook.llm.textarrays import LOWER, mixed, parts, text_bytes

BUCKET_BITS = 20
GRAMS = (3, 4, 5)
#: Standard errors by which a feature's share of toxic and of clean documents must differ.
SEPARATION = 3.0
#: Log-count ratio that a feature has at least; weaker ones are in most texts and tell little.
LEAST_RATIO = 1.0
#: Signs and white space count as one kind of gap between words.
CHARACTERS = LOWER.copy()
CHARACTERS[:48] = CHARACTERS[58:65] = CHARACTERS[91:97] = CHARACTERS[123:128] = 32


def gram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of the n-gram at each place, and each text's first place.

    N-grams run over the UTF-8 bytes of lower-cased text, with a gap before and after
    each text.
    """
    data, offsets = text_bytes(column)
    offsets = offsets + 2 * np.arange(len(offsets))
    padded = np.full(offsets[-1] + max(GRAMS), 32, np.uint8)
    gaps = np.zeros(len(padded), bool)
    gaps[offsets[:-1]] = gaps[offsets[1:] - 1] = True
    gaps[offsets[-1] :] = True
    padded[~gaps] = CHARACTERS[data]
    values = padded.astype(np.uint32)
    h = np.zeros(offsets[-1], np.uint64)
    for n in range(max(GRAMS)):
        h = h * np.uint64(0x100000001B3) + values[n : n + len(h)] + np.uint64(1)
        if n + 1 in GRAMS:
            yield (mixed(h) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), offsets


def present(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, and (row, bucket) for each wanted bucket that occurs in their texts, each pair once."""
    pairs, begins = np.zeros(0, np.int64), True
    # Parts of a long text share some words, so every n-gram is whole in one of them.
    for batch, ends in parts(batches, overlap=max(GRAMS)):
        for n, (buckets, offsets) in zip(GRAMS, gram_buckets(batch.column("text"))):
            at = np.flatnonzero(wanted[buckets])
            row = np.searchsorted(offsets, at, side="right") - 1
            # No n-gram reaches into the next text, and the gaps at a cut are not in the text.
            own = (at + n <= offsets[row + 1] - (not ends)) & (at >= (not begins))
            pairs = np.concatenate([pairs, (row[own] << BUCKET_BITS) + buckets[at[own]]])
            pairs.sort()
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        begins = ends
        if ends:
            yield batch, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)
            pairs = np.zeros(0, np.int64)


def spread(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A value for every bucket, zero for those not named."""
    full = np.zeros(1 << BUCKET_BITS, values.dtype)
    full[buckets] = values
    return full


@dataclass
class ToxicityModel:
    """Weights for the presence of some buckets, and the score's constant."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Probability of being toxic for each text of each batch."""
        weights = spread(self.buckets, self.weights)
        for batch, row, bucket in present(batches, weights != 0):
            total = np.bincount(row, weights[bucket], minlength=batch.num_rows) + self.bias
            yield 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def telling_buckets(training: DataFrame, clean: int, toxic: int) -> pa.Table:
    """Buckets whose share of toxic texts stands apart from that of clean ones: bucket, clean, toxic."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch, row, bucket in present(batches, np.ones(1 << BUCKET_BITS, bool)):
            label = batch.column("toxic").to_numpy()[row]
            for k in (0, 1):
                counts[k] += np.bincount(bucket[label == k], minlength=1 << BUCKET_BITS).astype(np.int32)
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "clean", "toxic"]
        )

    counts = training.mapInArrow(run, "bucket int, clean int, toxic int").groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    error = F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic))
    return counts.where(F.abs(F.col("toxic") / toxic - F.col("clean") / clean) > SEPARATION * error).toArrow()


def fit(training: DataFrame, labelled: dict[int, int], penalty: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Fit a logistic regression on the presence of n-grams, each scaled by its log-count ratio.

    ``labelled`` has the number of all clean (0) and toxic (1) documents that the training
    rows were drawn from.
    """
    sizes = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((labelled[1] + 0.5) / (labelled[0] + 0.5))))
    telling = telling_buckets(training, clean, toxic).sort_by("bucket")
    used, with_clean, with_toxic = (telling.column(c).to_numpy() for c in ("bucket", "clean", "toxic"))
    ratio = np.log((with_toxic + 1) / (toxic + 2)) - np.log((with_clean + 1) / (clean + 2))
    used, ratio = used[np.abs(ratio) >= LEAST_RATIO], ratio[np.abs(ratio) >= LEAST_RATIO]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = spread(used, np.ones(len(used), bool))
        for batch, row, bucket in present(batches, wanted):
            at = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(at), pa.array(bucket.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([found, batch.column("toxic")], ["buckets", "toxic"])

    rows = training.mapInArrow(run, "buckets array<int>, toxic int").toArrow().combine_chunks()
    buckets = rows.column("buckets").combine_chunks()
    row = pa.compute.list_parent_indices(buckets).to_numpy()
    column = buckets.flatten().to_numpy()
    label = rows.column("toxic").to_numpy().astype(float)
    place = np.searchsorted(used, column)
    scale = ratio[place]
    importance = np.where(label == 1, 0.5 / toxic, 0.5 / clean)
    weights, bias = np.zeros(len(used)), 0.0
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        total = np.bincount(row, weights[place] * scale, minlength=len(label)) + bias
        gap = (1 / (1 + np.exp(-np.clip(total, -500, 500))) - label) * importance
        slope = np.append(np.bincount(place, gap[row] * scale, minlength=len(used)) + penalty * weights, gap.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        # Slopes below a millionth are rounding, which depends on the order of the rows.
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    # The labels weigh the same while fitting. Half of their real odds goes into the constant,
    # between treating both errors alike and expecting toxic texts as rarely as they are.
    return ToxicityModel(used, weights * ratio, float(bias) + np.log(labelled[1] / labelled[0]) / 2)


def toxicity_score(model: ToxicityModel, spark: SparkSession):
    """A column function: the toxicity of a text column, from 0 to 1; null and empty texts have one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = list(shared.value.scores([pa.record_batch([column], ["text"])]))
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents, learned from the labels that are not held out.

    Other columns stay, whatever their names; an older ``toxicity`` column is replaced.
    Labels that are null or without a document teach nothing. With only one label in
    the training rows every text scores that label's share.
    """
    labels = labels.where(~held_out(F.col("doc_id")))
    model = fit(labelled_sample(docs, labels, "toxic"), label_counts(docs, labels, "toxic"))
    return docs.withColumn("toxicity", toxicity_score(model, docs.sparkSession)(F.col("text")))


def document_toxicity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` is 1 from a score of one half."""
    docs = spark.read.parquet(f"{landing_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{landing_dir}/labels.parquet"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

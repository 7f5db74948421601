"""Choose training documents that look like a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.labelled import labelled_sample
from pricebook.llm.textarrays import mixed, rows_of, run_hashes, slices, span_hashes, text_bytes
from pricebook.operators.answers import materialize

BUCKET_BITS = 16
#: The likelihood ratio of a text is that of so many n-grams with its average ratio.
TYPICAL_GRAMS = 100
#: Rows near the cut that are put in order at once.
SORTED_ROWS = 50_000
#: Characters by kind: white space, lower case, upper case, digits and signs.
KINDS = np.full(256, 4, np.uint8)
KINDS[[9, 10, 11, 12, 13, 32]] = 0
KINDS[97:123] = KINDS[128:] = 1
KINDS[65:91] = 2
KINDS[48:58] = 3


def gram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every unigram and bigram.

    A token is a run of letters, digits or signs; capitals stand apart from small
    letters unless they begin a word. A token that repeats the one before it counts as
    a repetition, whatever it says.
    """
    data, offsets = text_bytes(column)
    kinds = KINDS[data]
    after = np.append(kinds[1:], 0)
    kinds[(kinds == 2) & (after == 1)] = 1
    change = np.ones(len(kinds), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[offsets[:-1][np.diff(offsets) > 0]] = True
    edges = np.flatnonzero(change)
    ends = np.append(edges[1:], len(kinds))[: len(edges)]
    filled = kinds[edges] > 0
    starts, ends = edges[filled], ends[filled]
    first = np.searchsorted(starts, offsets)
    row, tokens = rows_of(first), span_hashes(data, starts, ends)
    same = np.flatnonzero((tokens[1:] == tokens[:-1]) & (row[1:] == row[:-1])) + 1
    tokens[same] = 1
    pairs = np.flatnonzero(row[1:] == row[:-1])
    grams = np.concatenate([mixed(tokens, 1), run_hashes(tokens, 2)[pairs]])
    return np.concatenate([row, row[pairs]]), (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; each task adds up its own before the exchange."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in slices(batches):
            counts += np.bincount(gram_buckets(batch.column("text"))[1], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << BUCKET_BITS)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Return doc_id and log_weight: how much likelier a text is under the target's model.

    Both models are distributions over hashed unigrams and bigrams, one counted on the
    target texts, one on all of ``docs``. The average log ratio of a text's n-grams is
    scaled to ``TYPICAL_GRAMS``, so that long texts are not chosen or dropped for their
    length. A text without n-grams has weight 0.
    """
    wanted, raw = gram_counts(target) + 1, gram_counts(docs) + 1
    ratio = docs.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket = gram_buckets(batch.column("text"))
            total = np.bincount(row, ratio.value[bucket], minlength=batch.num_rows)
            mean = total / np.maximum(1, np.bincount(row, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(TYPICAL_GRAMS * mean)], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, log_weight double")


def highest(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``key``, which is never null.

    The range of keys that holds the cut is narrowed by counting, so only a few rows
    near the cut are ever put in order, and no task or driver holds the ``k`` rows.
    """
    if k <= 0:
        return rows.limit(0)
    low, high, n = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if k >= n:
        return rows
    above, inside = 0, n
    value, top = F.col(key), F.lit(False)
    while inside > SORTED_ROWS and high > low:
        width = (high - low) / 1024
        step = F.least(F.floor((value - low) / width), F.lit(1023))
        counts = {r.step: r["count"] for r in rows.where(~top & (value >= low)).groupBy(step.alias("step")).count().collect()}
        for cut in sorted(counts, reverse=True):
            if above + counts[cut] >= k:
                break
            above += counts[cut]
        top = top | ((value >= low) & (step > cut))
        if counts[cut] == inside:
            break
        inside, low, high = counts[cut], low + cut * width, low + (cut + 1) * width
    near = rows.where(~top & (value >= low - abs(low) * 1e-12)).orderBy(F.desc(key), "doc_id").limit(k - above)
    return rows.where(top).union(near)


def resample(docs: DataFrame, target: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """Draw ``k`` documents without replacement in proportion to their importance weights.

    Returns doc_id, log_weight and key for the chosen ones. A Gumbel number that follows
    from doc_id and ``seed`` is added to each log weight, and the highest sums win. All
    documents are chosen if there are no more than ``k``. Only doc_id and text are read.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = log_weights(docs, target).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    return highest(materialize(keyed, "importance"), "key", k)


def resampled_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A sample of ``documents`` that resembles those labelled as good.

    Its size is the share of good ones among the labelled rows, applied to all documents.
    """
    docs = spark.read.parquet(f"{landing_dir}/documents.parquet")
    labels = spark.read.parquet(f"{landing_dir}/labels.parquet")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    target = labelled_sample(docs, labels.where("quality = 1"), "quality")
    return resample(docs, target, round(share * docs.count()))

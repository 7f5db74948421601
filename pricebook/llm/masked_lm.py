"""Score documents by masked pseudo-likelihood under a small bidirectional network."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import Words, parts, slices
from pricebook.operators.answers import materialize

#: The network predicts one of BASE * BASE entries, as two digits of this base.
BASE = 32
#: Entries: no word, then classes of rarer words, then one for each of the most frequent words.
OUTSIDE, CLASSES = 0, 256
FIRST_WORD = 1 + CLASSES
#: Bits of the table of word counts: at least four places for each word until the table has its full size.
LEAST_BITS, MOST_BITS = 10, 22
#: Words to the left and to the right of the masked one, width of a word's vector and of the hidden layer.
SIDE, WIDTH, HIDDEN = 2, 8, 16
BATCH = 1024
ROUNDS = 2
RATE = 1e-2


@dataclass
class Vocabulary:
    """All words of a corpus: the most frequent ones by their hashes, and every other one's share of its class.

    ``shares`` holds logarithms by the first ``bits`` bits of a word's hash. Its size follows
    the number of different words up to 2 ** ``MOST_BITS`` places.
    """

    frequent: np.ndarray
    shares: np.ndarray
    bits: int

    def entries(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's entry for each word, and the logarithm of the word's share of that entry."""
        place = (words >> np.uint64(64 - self.bits)).astype(np.int64)
        ids, shares = 1 + place % CLASSES, self.shares[place]
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            known = self.frequent[at] == words
            ids, shares = np.where(known, at + FIRST_WORD, ids), np.where(known, np.float32(0), shares)
        return ids, shares


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Count every word of all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, counts = np.unique(Words(batch.column("text")).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word-counts")
    bits = min(MOST_BITS, max(LEAST_BITS, counted.count().bit_length() + 2))
    top = counted.orderBy(F.desc("n"), "word").limit(BASE * BASE - FIRST_WORD).toArrow()
    place = F.shiftrightunsigned("word", 64 - bits).alias("place")
    # One row for each place of a table that never has more than 2 ** MOST_BITS.
    summed = counted.groupBy(place).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits)
    counts[summed.column("place").to_numpy()] = summed.column("n").to_numpy()
    frequent = top.column("word").to_numpy().astype(np.int64).view(np.uint64)
    np.subtract.at(counts, (frequent >> np.uint64(64 - bits)).astype(np.int64), top.column("n").to_numpy())
    # A word that was never seen counts as half a word.
    counts = np.maximum(counts, 0.5)
    total = counts.reshape(-1, CLASSES).sum(axis=0)
    return Vocabulary(np.sort(frequent), (np.log(counts) - np.log(np.tile(total, len(counts) // CLASSES))).astype(np.float32), bits)


class WindowNetwork:
    """Predicts a word from the words on both sides of it: first digit, then second digit given the first."""

    SHAPES = {
        "vectors": (BASE * BASE, WIDTH),
        "hidden": (2 * SIDE * WIDTH, HIDDEN),
        "shift": (1, HIDDEN),
        "high": (HIDDEN, BASE),
        "low": (HIDDEN, BASE),
        "given": (BASE, BASE),
        "odds": (1, BASE),
    }

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [a * b for a, b in self.SHAPES.values()]
        if flat is None:
            rng = np.random.default_rng(1)
            flat = rng.normal(0, 0.1, sum(sizes))
        self.flat = flat.astype(np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.weights = {k: p.reshape(s) for (k, s), p in zip(self.SHAPES.items(), parts)}

    def _forward(self, around: np.ndarray, word: np.ndarray):
        w, n = self.weights, np.arange(len(word))
        x = w["vectors"][around].reshape(len(word), -1)
        h = np.tanh(x @ w["hidden"] + w["shift"])
        high, low = word // BASE, word % BASE
        logs = []
        chances = []
        for scores, digit in ((h @ w["high"] + w["odds"], high), (h @ w["low"] + w["given"][high], low)):
            scores -= scores.max(axis=1, keepdims=True)
            chance = np.exp(scores)
            total = chance.sum(axis=1, keepdims=True)
            logs.append(scores[n, digit] - np.log(total[:, 0]))
            chances.append(chance / total)
        return x, h, high, low, chances, logs[0] + logs[1]

    def log_chance(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-probability of each word given the words around it."""
        return self._forward(around, word)[-1]

    def slope(self, around: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Gradient of the mean negative log-probability."""
        w, n = self.weights, np.arange(len(word))
        x, h, high, low, (a, b), _ = self._forward(around, word)
        a[n, high] -= 1
        b[n, low] -= 1
        a /= len(word)
        b /= len(word)
        back = (a @ w["high"].T + b @ w["low"].T) * (1 - h * h)
        inner = back @ w["hidden"].T
        at = (around[:, :, None] * WIDTH + np.arange(WIDTH)).ravel()
        given = np.zeros((BASE, BASE), np.float32)
        np.add.at(given, high, b)
        parts = [
            np.bincount(at, inner.ravel(), minlength=BASE * BASE * WIDTH),
            x.T @ back, back.sum(axis=0), h.T @ a, h.T @ b, given, a.sum(axis=0),
        ]
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)


def masked_words(batches: Iterable[pa.RecordBatch], known: Vocabulary) -> Iterator[tuple]:
    """For every word: the entries around it, its own entry and share, and its text.

    Yields them slice by slice after the rows and a flag that tells whether the texts end
    there. Parts of a long text share some words, so each word is masked once, between all
    its neighbours.
    """
    begins = True
    for batch, ends in parts(batches, overlap=2 * SIDE):
        words = Words(batch.column("text"))
        ids, shares = known.entries(words.hashes)
        row = words.rows
        around = np.full((len(ids), 2 * SIDE), OUTSIDE)
        for k in range(1, SIDE + 1):
            near = row[k:] == row[:-k]
            around[k:, SIDE - k] = np.where(near, ids[:-k], OUTSIDE)
            around[:-k or None, SIDE + k - 1][: len(near)] = np.where(near, ids[k:], OUTSIDE)
        own = slice(0 if begins else SIDE, None if ends else len(ids) - SIDE)
        yield batch, ends, around[own], ids[own], shares[own], row[own]
        begins = ends


def train(docs: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> WindowNetwork:
    """Train one network on the words of all documents.

    Each round takes its share of the documents, chosen by a hash of the text, and masks
    each of their words once. Every task starts from the shared weights and trains on its
    own documents; the results are averaged, weighted by their words, inside Spark. The
    driver holds one set of weights.
    """
    context = docs.sparkSession.sparkContext
    network = WindowNetwork()
    for k in range(rounds):
        shared = context.broadcast((network.flat, known))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flat, known = shared.value
            local, seen, step = WindowNetwork(flat.copy()), 0, 0
            first, second = np.zeros_like(flat), np.zeros_like(flat)
            for _, _, around, word, _, _ in masked_words(batches, known):
                order = np.random.default_rng(len(word)).permutation(len(word))
                for some in np.split(order, range(BATCH, len(order), BATCH)):
                    if not len(some):
                        continue
                    slope, step = local.slope(around[some], word[some]), step + 1
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    local.flat -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                seen += len(word)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(local.flat.astype(float) * seen), pa.array(np.full(len(flat), float(seen)))],
                    ["at", "value", "words"],
                )

        part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)
        summed = part.mapInArrow(run, "at int, value double, words double").groupBy("at").agg((F.sum("value") / F.sum("words")).alias("value"))
        found = summed.toArrow()
        if found.num_rows:
            flat = network.flat.copy()
            flat[found.column("at").to_numpy()] = found.column("value").to_numpy()
            network = WindowNetwork(flat)
    return network


def pseudo_likelihood(docs: DataFrame, network: WindowNetwork, known: Vocabulary) -> DataFrame:
    """Return doc_id, n_words, log_likelihood (summed over all words) and per_word for every row."""
    shared = docs.sparkSession.sparkContext.broadcast((network.flat, known))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, known = shared.value
        network = WindowNetwork(flat)
        earlier = np.zeros(2)
        for batch, ends, around, word, share, row in masked_words(batches, known):
            logs = [network.log_chance(around[k : k + BATCH], word[k : k + BATCH]) for k in range(0, len(word), BATCH)]
            count = np.bincount(row, minlength=batch.num_rows)
            total = np.bincount(row, np.concatenate(logs or [np.zeros(0)]) + share, minlength=batch.num_rows).astype(float)
            count[0], total[0] = earlier + (count[0], total[0])
            earlier = np.zeros(2) if ends else np.array([count[0], total[0]])
            if not ends:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), pa.array(total), pa.array(total / np.maximum(count, 1), mask=count == 0)],
                ["doc_id", "n_words", "log_likelihood", "per_word"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, log_likelihood double, per_word double"
    )


def score_likelihood(docs: DataFrame) -> DataFrame:
    """Train on all of ``docs`` and score each of them by masked pseudo-likelihood.

    Every word is predicted from the two words on either side; a document's score is the
    sum of the log-probabilities. The network names the most frequent words one by one and
    the others by one of ``CLASSES`` classes; each of these has its own share of its class,
    by how often the whole corpus has it. A null or empty text scores 0 with no average. Only doc_id
    and text are read.
    """
    known = vocabulary(docs)
    return pseudo_likelihood(docs, train(docs, known), known)


def document_likelihood(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of all ``documents``."""
    return score_likelihood(spark.read.parquet(f"{landing_dir}/documents.parquet"))

"""Rank all documents for each search item by the words that they share.

Documents are reduced to the words that some item asks for. Documents that look the same
then (equal counts and an equal length factor) form a class. A class is scored once, and
only the classes that win are expanded to their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.textarrays import Words, parts
from pricebook.operators.answers import materialize

TOP = 20
#: Text of items that is searched at once; more items take several passes over the documents.
BLOCK_BYTES = 8 << 20
#: Scores and weights that a task holds at once.
CELLS = 1 << 21
#: Candidates that a task gathers before it keeps the best of them.
PENDING = 1 << 17
#: A known word and how often it occurs.
ENTRY = np.dtype([("term", "<u4"), ("n", "<u4")])


class Items:
    """Search items as word numbers: item k asks for ``terms[first[k]:first[k + 1]]``, ``times`` each."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words = Words(pa.array(texts, pa.string()))
        self.vocabulary, number = np.unique(words.hashes, return_inverse=True)
        pairs, self.times = np.unique(np.stack([words.rows, number]), axis=1, return_counts=True)
        asked, self.first = np.unique(pairs[0], return_index=True)
        self.terms, self.first = pairs[1], np.append(self.first, len(self.times))
        self.ids = [ids[k] for k in asked]


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """Items in blocks of about ``BLOCK_BYTES``; the driver holds one block at a time."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    for k in range(blocks := -(-size // BLOCK_BYTES)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        rows = rows.select(F.col("item_id").cast("bigint"), "text").toArrow()
        yield Items(rows.column(0).to_pylist(), rows.column(1).to_pylist())


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return doc_id, n (all words) and bag (known words with their counts, as ``ENTRY``) of each document with words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        size, earlier = 0, np.zeros((2, 0), np.int64)
        for batch, ends in parts(batches):
            words = Words(batch.column("text"))
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            hit = known[at] == words.hashes
            cells, n = np.unique(words.rows[hit] * len(known) + at[hit], return_counts=True)
            counts, cells = np.diff(words.first), np.stack([cells, n])
            counts[0] += size
            if earlier.shape[1]:
                both = np.concatenate([earlier, cells], axis=1)
                found, where = np.unique(both[0], return_inverse=True)
                cells = np.stack([found, np.bincount(where, both[1]).astype(np.int64)])
            size, earlier = (0, earlier[:, :0]) if ends else (int(counts[0]), cells)
            if not ends:
                continue
            bag = np.zeros(cells.shape[1], ENTRY)
            bag["term"], bag["n"] = cells[0] % len(known), cells[1]
            edges = np.searchsorted(cells[0], np.arange(len(counts) + 1) * len(known)).astype(np.int32) * ENTRY.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(edges), pa.py_buffer(bag)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), packed], ["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n bigint, bag binary").where("n > 0")


def entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all bags, and the bag that each stands in."""
    sizes = pa.compute.binary_length(column).to_numpy() // ENTRY.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), ENTRY), np.repeat(np.arange(len(sizes)), sizes)


def word_weights(found: DataFrame, size: int, documents: int) -> np.ndarray:
    """The weight of each known word: the rarer among documents, the heavier."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(size, np.int64)
        for batch in batches:
            holding += np.bincount(entries(batch.column("bag"))[0]["term"], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(holding)), pa.array(holding[holding > 0])], ["term", "n"])

    counted = found.select("bag").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    holding = {r.term: r.n for r in counted.collect()}
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(size)], np.int64)


class Best:
    """The ``top`` classes of each item so far, by score and then by their smallest doc_id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.rows, self.waiting, self.count = np.zeros((4, 0), np.int64), [], 0

    def add(self, item: int, scores: np.ndarray, first: np.ndarray, key: np.ndarray) -> None:
        """Offer classes to the items from number ``item`` on; ``scores`` has a row for each item."""
        row, column = np.nonzero(scores >= self.least[item : item + len(scores), None])
        self.waiting.append(np.stack([row + item, -scores[row, column], first[column], key[column]]))
        self.count += len(row)
        if self.count > PENDING:
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.waiting], axis=1)
        rows = rows[:, np.lexsort(rows[2::-1])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.waiting, self.count = rows[:, rank < self.top], [], 0
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = -last[1]
        return self.rows


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray, top: int) -> DataFrame:
    """Return item (its number), class, first and score of each item's best classes in each task."""
    shared = classes.sparkSession.sparkContext.broadcast((items.terms, items.times, items.first, weights))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, times, starts, weights = shared.value
        best = Best(len(starts) - 1, top)
        width = max(1, min(1024, CELLS // len(weights)))
        reach = max(1, CELLS // width)
        groups = np.unique(np.searchsorted(starts, np.arange(0, len(terms), reach), side="right") - 1)
        for batch in batches:
            for at in range(0, batch.num_rows, width):
                some = batch.slice(at, width)
                entry, row = entries(some.column("bag"))
                n, m = entry["n"].astype(np.int64), some.column("m").to_numpy()[row]
                worth = np.zeros((len(weights), some.num_rows), np.int64)
                worth[entry["term"], row] = weights[entry["term"]] * (1_000_000_000 * n // (1000 * n + 12 * m))
                first, key = some.column("first").to_numpy(), some.column("class").to_numpy()
                for a, b in zip(groups, np.append(groups[1:], len(starts) - 1)):
                    span = slice(starts[a], starts[b])
                    scores = np.add.reduceat(worth[terms[span]] * times[span, None], starts[a:b] - starts[a], axis=0)
                    best.add(int(a), scores, first, key)
        item, score, first, key = best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(key), pa.array(first), pa.array(-score)], ["item", "class", "first", "score"])

    return classes.select("class", "m", "bag", "first").mapInArrow(run, "item bigint, class bigint, first bigint, score bigint")


def search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    found = materialize(bags(docs, items.vocabulary), "search-bags")
    documents, words = found.agg(F.count("*"), F.sum("n")).first()
    weights = word_weights(found, len(items.vocabulary), documents)
    length = F.expr(f"100 - 25 + (25 * n * {documents}L) div {words or 1}L")
    found = found.where("doc_id is not null").withColumn("m", length).withColumn("class", F.xxhash64("m", "bag"))
    # Grouping compares the counts themselves, so equal hashes of unlike documents stay apart.
    classes = found.groupBy("class", "m", "bag").agg(F.min("doc_id").alias("first"))
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "first", "class")
    winners = best_classes(classes, items, weights, top).withColumn("place", F.row_number().over(by_item)).where(F.col("place") <= top)
    winners = materialize(winners.drop("place"), "search-classes")
    won = classes.join(winners.select("class", "first").distinct(), ["class", "first"])
    won = materialize(won.select("class", "m", "bag", "first"), "search-winners")
    # Of one class, the ``top`` smallest ids are all that can be among an item's best documents.
    by_class = Window.partitionBy("class", "first").orderBy("doc_id")
    members = found.join(won, ["class", "m", "bag"]).withColumn("member", F.row_number().over(by_class)).where(F.col("member") <= top)
    ranked = winners.join(members.select("class", "first", "doc_id"), ["class", "first"])
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item bigint, item_id bigint")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank (from 1), doc_id, score (above 0).

    Words are runs of ASCII letters and digits and of all non-ASCII characters, A to Z
    lower-cased. A word counts the more, the rarer it is among documents, the more often
    the document has it and the shorter the document is; a word that an item repeats
    counts each time. All sums are whole numbers, so results do not depend on how the
    documents are spread. Equal scores go by ascending doc_id.

    Null and empty texts have no words and are in no result. Rows that repeat a doc_id are
    documents of their own, and items that repeat an item_id are ranked each on its own.
    Documents without a doc_id count in the statistics but are not ranked. Only doc_id and
    text, item_id and text are read.
    """
    found = [search_block(docs, block, top) for block in item_blocks(items) if len(block.ids)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The documents closest to each ``benchmark`` item by shared words."""
    return ranked_search(spark.read.parquet(f"{landing_dir}/documents.parquet"), spark.read.parquet(f"{landing_dir}/benchmark.parquet"))

"""Find benchmark passages in training documents with suffix arrays, and remove those documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import Words, rows_of, slices

WINDOW = 10
#: Benchmark text that the driver holds at once.
BLOCK_BYTES = 8 << 20
#: Words of one suffix array, and suffixes that are searched or compared at once.
ARRAY_WORDS = 1 << 18
MATCHES = "matches array<struct<item_id:bigint,item_start:int,start:int,length:int>>"


def suffix_keys(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int, after: int = 0) -> np.ndarray:
    """Up to ``depth`` words from each start as one sortable string; beyond its stop stands ``after``."""
    at = starts[:, None] + np.arange(depth)
    words = np.where(at < stops[:, None], codes[np.minimum(at, len(codes) - 1)], np.uint32(after)).astype(">u4")
    return np.ascontiguousarray(words).view(f"S{4 * depth}").ravel()


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """Four bytes for each word, never zero; equal words have equal codes."""
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class Benchmark:
    """Words of benchmark items. An item of fewer than ``window`` words is one window as a whole."""

    def __init__(self, ids: list[int | None], texts: list[str], window: int):
        words = Words(pa.array(texts, pa.string()))
        self.ids, self.words, self.first, self.window = ids, words.hashes, words.first, window

    def suffixes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, start and length of the window at the head of every suffix that has one."""
        item = rows_of(self.first)
        start = np.arange(len(item))
        length = np.minimum(np.diff(self.first), self.window)[item]
        whole = start + length <= self.first[item + 1]
        for some in np.split(np.flatnonzero(whole), range(ARRAY_WORDS, int(whole.sum()), ARRAY_WORDS)):
            yield item[some], start[some], length[some]


class SuffixArray:
    """The word suffixes of a shard of documents in order, told apart by their first ``depth`` words."""

    def __init__(self, words: np.ndarray, stops: np.ndarray, starts: np.ndarray, depth: int):
        self.codes, self.depth = word_codes(words), depth
        keys = suffix_keys(self.codes, starts, stops, depth)
        order = np.argsort(keys, kind="stable")
        self.starts, self.keys = starts[order], keys[order]

    def search(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each searched run of words."""
        stops = starts + lengths
        low = np.searchsorted(self.keys, suffix_keys(codes, starts, stops, self.depth), side="left")
        high = np.searchsorted(self.keys, suffix_keys(codes, starts, stops, self.depth, 0xFFFFFFFF), side="right")
        return low, high


def find_matches(docs: Words, blocks: list[Benchmark]) -> Iterator[np.ndarray]:
    """For each block, its longest verbatim matches: document word, benchmark word, number of words.

    Every suffix of the benchmark is searched in a suffix array of each shard of the
    documents' words. A match that cannot be extended on its left begins a passage, one
    that cannot be extended on its right ends it.
    """
    if not blocks:
        return
    ends = docs.first[1:][docs.rows]
    edges: list[list[list[np.ndarray]]] = [[[np.zeros((3, 0), np.int64)], [np.zeros((3, 0), np.int64)]] for _ in blocks]
    for shard in range(0, len(docs.hashes), ARRAY_WORDS):
        places = np.arange(shard, min(shard + ARRAY_WORDS, len(docs.hashes)))
        array = SuffixArray(docs.hashes, ends[places], places, blocks[0].window)
        for tests, (begun, ended) in zip(blocks, edges):
            codes = word_codes(tests.words)
            for item, start, length in tests.suffixes():
                low, high = array.search(codes, start, length)
                hit = np.flatnonzero(high > low)
                for a, b in _runs(np.cumsum((high - low)[hit]), ARRAY_WORDS):
                    some = hit[a:b]
                    count = (high - low)[some]
                    t, n, owner = (np.repeat(x[some], count) for x in (start, length, item))
                    p = array.starts[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low[some], count)]
                    for k in range(0, len(p), ARRAY_WORDS):
                        _edges(docs, ends, tests, p[k : k + ARRAY_WORDS], t[k : k + ARRAY_WORDS], n[k : k + ARRAY_WORDS], owner[k : k + ARRAY_WORDS], begun, ended)
    for begun, ended in edges:
        begun, ended = (np.concatenate(e, axis=1) for e in (begun, ended))
        # On a diagonal (places that lie equally far apart) beginnings and ends take turns.
        begun, ended = (e[:, np.lexsort((e[0], e[1] - e[0]))] for e in (begun, ended))
        yield np.stack([begun[0], begun[1], ended[0] + ended[2] - begun[0]])


def _edges(docs: Words, ends: np.ndarray, tests: Benchmark, p: np.ndarray, t: np.ndarray, n: np.ndarray, item: np.ndarray, begun: list, ended: list) -> None:
    """Compare windows word by word and keep those that begin or end a passage."""
    same = np.ones(len(p), bool)
    for k in range(tests.window):
        inside = k < n
        same &= ~inside | (docs.hashes[np.where(inside, p + k, p)] == tests.words[np.where(inside, t + k, t)])
    p, t, n, item = p[same], t[same], n[same], item[same]
    before = (p > docs.first[docs.rows[p]]) & (t > tests.first[item])
    before &= docs.hashes[p - 1] == tests.words[t - 1]
    after = (p + n < ends[p]) & (t + n < tests.first[item + 1])
    after &= docs.hashes[np.where(after, p + n, p)] == tests.words[np.where(after, t + n, t)]
    begun.append(np.stack([p, t, n])[:, ~before])
    ended.append(np.stack([p, t, n])[:, ~after])


def _runs(total: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut positions into runs whose sizes (given as running totals) add up to about ``most``."""
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
        yield start, stop
        start = stop


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Benchmark]:
    """Benchmark items in blocks of about ``BLOCK_BYTES``; the driver holds one block at a time."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k
        rows = benchmark.where(part).select(F.col("item_id").cast("bigint"), "text").toArrow()
        yield Benchmark(rows.column(0).to_pylist(), rows.column(1).to_pylist(), window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return doc_id, n_words, n_hit and matches for every document.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters,
    A to Z lower-cased. ``matches`` has the longest verbatim matches of at least
    ``window`` words (or of a whole shorter item) with their places in item and
    document; ``n_hit`` counts the document's words inside any of them. Null or empty
    texts have no words. An item without item_id marks words under a null id.
    Documents are read once and never shuffled; a worker keeps the benchmark at about
    1.5 bytes for each of its own. Only doc_id and text, item_id and text are read.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(b) for b in benchmark_blocks(benchmark, window)]
    kind = pa.struct([("item_id", pa.int64()), ("item_start", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [b.value for b in shared]
        for batch in slices(batches):
            words = Words(batch.column("text"))
            rows, edge = words.rows, np.zeros(len(words.hashes) + 1, np.int64)
            found, row = [pa.array([], kind)], [np.zeros(0, np.int64)]
            for tests, (place, test, length) in zip(blocks, find_matches(words, blocks)):
                item = np.searchsorted(tests.first, test, side="right") - 1
                np.add.at(edge, place, 1)
                np.add.at(edge, place + length, -1)
                row.append(rows[place])
                columns = [test - tests.first[item], place - words.first[rows[place]], length]
                ids = pa.array(tests.ids, pa.int64()).take(pa.array(item))
                found.append(pa.StructArray.from_arrays([ids, *(pa.array(c.astype(np.int32)) for c in columns)], fields=list(kind)))
            row, found = np.concatenate(row), pa.concat_arrays(found)
            order = np.lexsort((found.field("start").to_numpy(), row))
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
            offsets = np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            matches = pa.ListArray.from_arrays(pa.array(offsets), found.take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(hit[words.first])), matches],
                ["doc_id", "n_words", "n_hit", "matches"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, f"doc_id bigint, n_words bigint, n_hit bigint, {MATCHES}")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Documents without doc_id cannot be told apart and stay.
    """
    hit = benchmark_matches(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")


def document_contamination(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How much of each document stands in ``benchmark``, and a digest of the items found in it."""
    found = benchmark_matches(
        spark.read.parquet(f"{landing_dir}/documents.parquet"), spark.read.parquet(f"{landing_dir}/benchmark.parquet")
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"].cast("string")), lambda i: i.isNotNull())))
    return found.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

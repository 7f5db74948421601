"""Join documents whose sets of word n-grams are alike, and group what the links connect.

Two sets that differ in few shingles must agree on most parts of any common partition. All
shingles are hashed to the segments of a partition, more segments for larger sets. A set is
indexed under what it holds of each segment and searches under the rarest of these subsets,
just enough of them that no link can be missed. Small sets have fewer, larger segments, and
also meet where one of them has a single shingle more in a segment. Documents that meet are
compared by a sketch first and by all their shingles in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import VISIBLE, Words, mixed, parts, run_hashes
from pricebook.operators.answers import materialize
from pricebook.operators.components import components

SHINGLE = 4
PERCENT = 85
#: Sizes of the sets that share a partition grow by this factor.
GROWTH = 1.5
#: Up to this size, sets also meet with one shingle left out of a segment.
NEIGHBOURHOOD = 48
#: Share of a document table that one group of equal sets may have before only one of them is indexed.
HEAVY = 1000
INDEXED, SEARCHING = 1, 2
#: Marks a set that has met another one.
MET = 4
#: Bits of a sketch.
SKETCH = 1024
#: Sets of one meeting place that a task compares at once; larger places are split.
SLICE_ROWS = 4096
#: Pairs that a task compares at once.
PAIRS = 1 << 17


def shingle_sets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For each slice of rows: the rows, all their distinct shingles sorted by row, and each row's first one."""
    earlier, words_before = [], 0
    for batch, ends in parts(batches, VISIBLE, length - 1):
        words = Words(batch.column("text"), VISIBLE)
        rows, left = words.rows, words.first[1:][words.rows] - np.arange(len(words.hashes))
        size = np.diff(words.first)
        size[0] += words_before
        hashes, row = [], []
        for n in range(1, length + 1):
            runs = run_hashes(words.hashes, n)
            at = np.flatnonzero((left[: len(runs)] >= n) & ((size[rows[: len(runs)]] == n) if n < length else True))
            if n < length:
                at = at[at == words.first[rows[at]]]
            hashes.append(runs[at])
            row.append(rows[at])
        hashes, row = np.concatenate(hashes), np.concatenate(row)
        if not ends:
            earlier.append(np.unique(hashes))
            words_before = length
            continue
        if earlier:
            hashes, row = np.concatenate([*earlier, hashes]), np.zeros(sum(map(len, earlier)) + len(row), np.int64)
            earlier, words_before = [], 0
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield batch, hashes[new], np.searchsorted(row[new], np.arange(batch.num_rows + 1))


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])[first])


def sets_of(docs: DataFrame, length: int) -> DataFrame:
    """Return doc_id, kind (a hash of the whole set), size and sketch of every row.

    Each bit of a sketch is the parity of the shingles hashed to it, so two sketches never
    differ in more bits than their sets do in shingles.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, first in shingle_sets(batches, length):
            size = np.diff(first)
            bit = np.repeat(np.arange(len(size)), size) * SKETCH + (shingles >> np.uint64(54)).astype(np.int64)
            odd = np.packbits((np.bincount(bit, minlength=len(size) * SKETCH) & 1).astype(np.uint8).reshape(-1, SKETCH), axis=1)
            kind = mixed(summed(mixed(shingles, 7), first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kind.view(np.int64)), pa.array(size), pa.array(list(map(bytes, odd)), pa.binary())],
                ["doc_id", "kind", "size", "sketch"],
            )

    return docs.mapInArrow(run, "doc_id bigint, kind bigint, size bigint, sketch binary")


def most_apart(a, b, percent: int):
    """Shingles that two linked sets of these sizes have not in common, at most."""
    return (a + b) * (100 - percent) // (100 + percent)


class Partition:
    """Segments for sets of ``low`` to ``high`` shingles and for the larger ones they can be linked with."""

    def __init__(self, low: int, high: int, percent: int):
        self.low, self.high, self.largest = low, high, high * 100 // percent
        self.apart = most_apart(high, self.largest, percent)
        self.near = high <= NEIGHBOURHOOD
        # A few segments more than needed, so that a set can leave out those it shares with many.
        needed = self.apart + 1 + (self.apart + 1) // 16
        self.segments = max(1, -(-needed // 2)) if self.near else needed


def partitions(largest: int, percent: int) -> list[Partition]:
    """Partitions for all sizes at which two different sets can be linked."""
    low, found = 1, []
    while low <= largest:
        high = max(low, int(low * GROWTH))
        part = Partition(low, high, percent)
        if part.apart:
            found.append(part)
        low = high + 1
    return found


def subset_keys(shingles: np.ndarray, first: np.ndarray, part: Partition, percent: int) -> tuple[np.ndarray, ...]:
    """Row, key and role of the meeting places of some sets in a partition.

    Sets of the partition's own sizes are indexed in every segment. Every set searches for
    those that are no larger, in as many segments as can be needed for its size. It takes
    those that hold the most shingles, since small subsets are the ones that many sets
    share. A segment searched with one shingle left out counts twice.
    """
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    spread = mixed(shingles, part.high)
    cell = row * part.segments + (spread % np.uint64(part.segments)).astype(np.int64)
    cells = len(size) * part.segments
    held = np.bincount(cell, minlength=cells)
    order = np.argsort(cell, kind="stable")
    edges = np.concatenate([[0], np.cumsum(held)])
    values = mixed(spread, 1)
    total = summed(values[order], edges)
    home = np.repeat(np.arange(len(size)), part.segments)
    place = np.tile(np.arange(part.segments, dtype=np.uint64), len(size)) + np.uint64(part.high << 32)
    needed = most_apart(size, np.minimum(size, part.high), percent) + 1
    rank = np.empty(cells, np.int64)
    rank[np.lexsort((-held, home))] = np.tile(np.arange(part.segments), len(size))
    units = -(-needed // 2) if part.near else needed
    role = np.where(size[home] <= part.high, INDEXED, 0) + np.where(rank < units[home], SEARCHING, 0)
    keys = [mixed(total + mixed(place, 2))]
    rows, roles = [home], [role]
    if part.near:
        keys.append(mixed(total[cell] - values + mixed(place[cell], 2)))
        rows.append(row)
        roles.append(role[cell])
    rows, keys, roles = map(np.concatenate, (rows, keys, roles))
    return rows[roles > 0], keys[roles > 0], roles[roles > 0]


def meeting_places(docs: DataFrame, heavy: DataFrame, length: int, percent: int) -> DataFrame:
    """Return key, kind and role of every set; of many equal sets in ``heavy`` only the first document's."""
    # One group in HEAVY rows or more, so there are at most HEAVY of them.
    chosen = {r.kind: r.first for r in heavy.collect()}
    shared = docs.sparkSession.sparkContext.broadcast(chosen)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = shared.value
        for batch, shingles, first in shingle_sets(batches, length):
            kind = mixed(summed(mixed(shingles, 7), first)).view(np.int64)
            size = np.diff(first)
            ids = batch.column("doc_id").to_pylist()
            needless = np.array([k in chosen and chosen[k] != d for k, d in zip(kind.tolist(), ids)], bool)
            found = []
            for part in partitions(int(size.max(initial=0)), percent):
                some = np.flatnonzero((size >= part.low) & (size <= part.largest) & ~needless)
                if not len(some):
                    continue
                edges = np.concatenate([[0], np.cumsum(size[some])])
                at = np.arange(edges[-1]) + np.repeat(first[some] - edges[:-1], size[some])
                row, key, role = subset_keys(shingles[at], edges, part, percent)
                found.append((key.view(np.int64), kind[some][row], role.astype(np.int8)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "kind", "role"])

    return docs.mapInArrow(run, "key bigint, kind bigint, role byte")


def meetings(places: DataFrame) -> DataFrame:
    """Places where different sets meet, each set once with all its roles there."""

    def given(key: np.ndarray, kind: np.ndarray, role: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(kind), pa.array((role & ~MET).astype(np.int8))], ["key", "kind", "role"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)  # held back, since the next batch may go on with its place
        for batch in batches:
            rows = np.concatenate([last, np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)])], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            key, kind, role = rows[0, starts], rows[1, starts], np.bitwise_or.reduceat(rows[2], starts)
            alike = np.append(False, key[1:] == key[:-1])
            role = np.where(alike | np.append(alike[1:], False), role | MET, role)
            last = np.stack([key[-1:], kind[-1:], role[-1:]])
            met = np.flatnonzero(role[:-1] & MET)
            yield given(key[met], kind[met], role[met])
        if last.shape[1] and last[2, 0] & MET:
            yield given(*last)

    return places.repartition("key").sortWithinPartitions("key", "kind").mapInArrow(run, "key bigint, kind bigint, role byte")


def spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Positions of links that connect all that the links (a, b) connect, without a circle."""
    labels, chosen = np.arange(size), []
    while True:
        x, y = labels[a], labels[b]
        across = np.flatnonzero(x != y)
        if not len(across):
            return np.concatenate(chosen) if chosen else across
        high, at = np.unique(np.maximum(x, y)[across], return_index=True)
        chosen.append(across[at])
        labels[high] = np.minimum(x, y)[across[at]]
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def likely_links(met: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of sets that meet, have different roots and are alike by size and sketch.

    Unless ``every`` pair is asked for, a place gives just enough pairs to connect its sets.
    A place of more than ``SLICE_ROWS`` sets is split into parts, and each pair of parts is
    compared in a task of its own.
    """
    large = met.groupBy("key").count().where(F.col("count") > SLICE_ROWS)
    large = large.select("key", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("parts"))
    dealt = (
        met.join(large, "key", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("kind"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "kind", "root", "role", "size", "sketch")
        .repartition("key", "p", "q")
        .sortWithinPartitions("key", "p", "q", "kind")
    )

    def compare(places: pa.Table, place: np.ndarray) -> pa.RecordBatch:
        kind, root, role, size = (places.column(c).to_numpy() for c in ("kind", "root", "role", "size"))
        sketch = np.frombuffer(b"".join(places.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH // 64)
        searching, indexed = np.flatnonzero(role & SEARCHING), np.flatnonzero(role & INDEXED)
        low, high = (np.searchsorted(place[indexed], place[searching], side=s) for s in ("left", "right"))
        total = np.cumsum(high - low)
        found = [np.zeros((2, 0), np.int64)]
        for some in np.split(np.arange(len(searching)), np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))):
            count = (high - low)[some]
            x = np.repeat(searching[some], count)
            y = indexed[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low[some], count)]
            near = (root[x] != root[y]) & (100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y]))
            x, y = x[near], y[near]
            near = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64) <= most_apart(size[x], size[y], percent)
            found.append(np.stack([x[near], y[near]]))
        x, y = np.concatenate(found, axis=1)
        if not every:
            chosen = spanning(x, y, len(kind))
            x, y = x[chosen], y[chosen]
        pairs = np.unique(np.stack([np.minimum(kind[x], kind[y]), np.maximum(kind[x], kind[y])]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the place that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*held, batch])
            where = np.stack([table.column(c).to_numpy() for c in ("key", "p", "q")])
            place = np.append(0, np.cumsum((where[:, 1:] != where[:, :-1]).any(axis=0)))
            whole = int(np.searchsorted(place, place[-1]))
            yield compare(table.slice(0, whole), place[:whole])
            held = table.slice(whole).to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield compare(table, np.zeros(table.num_rows, np.int64))

    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def verified(pairs: DataFrame, kinds: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are linked, compared by all their shingles."""
    pairs = materialize(pairs, "jaccard-pairs")
    asked = pairs.select(F.col("a").alias("kind")).union(pairs.select("b")).distinct()
    # Written first, so that its size is known: a small table is sent to the documents, a large one is joined by shuffle.
    asked = materialize(kinds.join(asked, "kind").select("kind", F.col("first").alias("id")), "jaccard-asked")
    texts = docs.join(asked, docs["doc_id"] == asked["id"]).select("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, first in shingle_sets(batches, length):
            kind = mixed(summed(mixed(shingles, 7), first))
            edges = (first * 8).astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(edges), pa.py_buffer(shingles)])
            yield pa.RecordBatch.from_arrays([pa.array(kind.view(np.int64)), packed.cast(pa.binary())], ["kind", "shingles"])

    sets = materialize(texts.mapInArrow(run, "kind bigint, shingles binary").dropDuplicates(["kind"]), "jaccard-sets")
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")

    @F.arrow_udf("boolean")
    def linked(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(one, other):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    return both.where(linked("one", "other")).select("a", "b")


def jaccard_groups(docs: DataFrame, length: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest doc_id that links can reach) for every row.

    Words are separated by ASCII white space, A to Z lower-cased. A document's set has each
    run of ``length`` words once; a shorter text is one run as a whole. Two documents are
    linked if the intersection of their sets has at least ``percent`` percent of the union.

    Equal sets are one node, so copies cost only their own rows. First the sets that meet
    are connected by as few links as possible. Then all pairs that the links found so far
    do not connect are compared, so no link between different groups is missed.

    Null and empty texts have an empty set and are linked with nothing: their component is
    their own id. Rows without doc_id take part only if no other row has their set, and
    then have a null component. Rows that repeat a doc_id are each judged by their own text.
    Only doc_id and text are read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sets = materialize(sets_of(docs, length), "jaccard-rows")
    kinds = sets.where("size > 0").groupBy("kind", "size", "sketch").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    kinds = materialize(kinds, "jaccard-kinds").where("first is not null")
    rows = sets.count()
    heavy = kinds.where((F.col("copies") > 1) & (F.col("copies") * HEAVY > rows))
    met = materialize(meetings(meeting_places(docs, heavy, length, percent)), "jaccard-meetings")
    met = materialize(met.join(kinds, "kind").select("key", "kind", "role", "size", "sketch"), "jaccard-met")
    links = verified(likely_links(met.withColumn("root", F.col("kind")), percent, every=False), kinds, docs, length, percent)
    links = materialize(links, "jaccard-links")
    roots = components(links).toDF("kind", "root")
    apart = met.join(roots, "kind", "left").withColumn("root", F.coalesce("root", "kind"))
    more = verified(likely_links(apart, percent, every=True), kinds, docs, length, percent)
    roots = components(links.union(more)).toDF("kind", "root")
    grouped = kinds.join(roots, "kind", "left").select("kind", "first", F.coalesce("root", "kind").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select(F.col("kind").alias("named"), "component_id")
    found = sets.join(named, (sets["kind"] == named["named"]) & (sets["size"] > 0), "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_jaccard_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of ``documents`` that share most of their word runs."""
    return jaccard_groups(spark.read.parquet(f"{landing_dir}/documents.parquet"))

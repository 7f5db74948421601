"""Near-duplicate documents by SimHash: a self-join of binary tries of fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import VISIBLE, parts
from pricebook.operators.answers import materialize
from pricebook.operators.components import components

SEED = 42
#: Fingerprints of one bucket that a task compares at once; larger buckets are split.
SLICE_ROWS = 20_000
#: Pairs of trie nodes that go down a level at once.
FRONTIER = 1 << 16


def bit_counts(text: bytes, shingle: int) -> np.ndarray:
    """In how many shingle hashes each of 64 bits is set, and the number of shingles."""
    words = text.lower().split()
    if not words:
        return np.zeros(65, np.int64)
    line = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    ends = starts[shingle:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return np.append(counts, len(hashes))


def fingerprint(counts: np.ndarray) -> int:
    """The 64-bit fingerprint: each bit is set if it is set in over half the shingle hashes."""
    return int(np.packbits(counts[:64] * 2 > counts[64], bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint as a signed long) for every row; null text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = 0
        for batch, ends in parts(batches, VISIBLE, shingle - 1):
            counts = [bit_counts(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column("text")]
            counts[0] += earlier
            earlier = 0 if ends else counts[0]
            if not ends:
                continue
            prints = list(map(fingerprint, counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def close_pairs(
    prints: np.ndarray, groups: np.ndarray, sides: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within a group whose fingerprints differ in at most ``distance`` bits.

    ``prints`` is sorted by group, then side, then value. A group with one side is
    joined with itself, one with two sides is joined side by side. The sorted values
    of a side are a binary trie: a node is a range of them that shares its first bits.
    Pairs of nodes go down together and are dropped once their paths differ in more
    than ``distance`` bits.
    """
    cut = np.flatnonzero((np.diff(groups) != 0) | (np.diff(sides) != 0)) + 1
    lo = np.concatenate([[0], cut])
    hi = np.concatenate([cut, [len(prints)]])
    twin = np.flatnonzero(groups[lo[1:]] == groups[lo[:-1]])
    alone = np.setdiff1d(np.arange(len(lo)), np.concatenate([twin, twin + 1]))
    a, b = np.concatenate([alone, twin]), np.concatenate([alone, twin + 1])
    ones = [None] * 64
    stack = [(63, np.stack([lo[a], hi[a], lo[b], hi[b], np.zeros_like(a)]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a0, a2, b0, b2, spent = nodes
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        x, y = a0[single], b0[single]
        near = (x != y) & (np.bitwise_count(prints[x] ^ prints[y]) <= distance)
        if near.any():
            yield x[near], y[near]
        a0, a2, b0, b2, spent = nodes[:, ~single]
        if not len(a0) or bit < 0:
            continue
        if ones[bit] is None:
            ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a1 = a2 - (ones[bit][a2] - ones[bit][a0])
        b1 = b2 - (ones[bit][b2] - ones[bit][b0])
        apart = ~((a0 == b0) & (a2 == b2))  # a node paired with itself has each mixed pair once
        below = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, spent]),
                np.stack([a1, a2, b1, b2, spent]),
                np.stack([a0, a1, b1, b2, spent + 1]),
                np.stack([a1, a2, b0, b1, spent + 1])[:, apart],
            ],
            axis=1,
        )
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= distance)
        stack.append((bit - 1, below[:, keep]))


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; a label is the smallest position of its set."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return labels
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def bucket_links(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that span the components of each bucket; a bucket's rows are all in ``batches``.

    Tries are joined for about ``SLICE_ROWS`` rows of whole buckets at a time, so the memory
    they take does not grow with the number of buckets.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = {name: table.column(name).to_numpy() for name in table.column_names}
    value = column["fingerprint"].view(np.uint64)
    order = np.lexsort((value, column["side"], column["q"], column["p"], column["value"], column["block"]))
    value, side, first = value[order], column["side"][order], column["first"][order]
    begins = np.ones(len(order), bool)
    begins[1:] = np.any([np.diff(column[k][order]) != 0 for k in ("block", "value", "p", "q")], axis=0)
    groups, begins = np.cumsum(begins), np.flatnonzero(begins)
    cuts = begins[np.diff(begins // SLICE_ROWS, prepend=-1) > 0]
    for lo, hi in zip(cuts, np.append(cuts[1:], len(order))):
        labels = np.arange(hi - lo)
        for a, b in close_pairs(value[lo:hi], groups[lo:hi], side[lo:hi], distance):
            labels = joined(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(hi - lo))
        yield pa.RecordBatch.from_arrays([pa.array(first[lo + linked]), pa.array(first[lo + labels[linked]])], ["a", "b"])


def near_duplicates(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint): the smallest doc_id that links can reach.

    Documents are linked if their fingerprints differ in at most ``distance`` bits.
    Equal fingerprints are one node, so copies cost nothing beyond their own rows. Two
    fingerprints that differ in few bits agree on at least one of ``distance + 1``
    blocks of bits, so nodes are dealt out by each block, and the tries of a bucket are
    joined in one task. A bucket over ``SLICE_ROWS`` nodes is split into parts, and
    each pair of parts is joined in a task of its own. A task returns links that span
    its components, at most one for each of its nodes. A null doc_id takes part only if
    no other row has its fingerprint, and then has a null component.
    """
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    blocks = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1).alias("value"))
        for k, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = nodes.where("first is not null").select("*", F.explode(F.array(*blocks)).alias("at")).select("fingerprint", "first", "at.*")
    large = dealt.groupBy("block", "value").count().where(F.col("count") > SLICE_ROWS)
    large = large.select("block", "value", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        dealt.join(large, ["block", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", other)
        .select("fingerprint", "first", "block", "value", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), (F.col("part") > F.col("other")).cast("int").alias("side"))
        .repartition("block", "value", "p", "q")
    )

    roots = components(dealt.mapInArrow(lambda batches: bucket_links(batches, distance), "a bigint, b bigint"))
    nodes = nodes.join(roots, nodes["first"] == roots["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("root", "first").alias("component_id")
    )
    return prints.join(nodes, prints["fingerprint"] == nodes["print"]).select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id (see ``near_duplicates``).

    Only A to Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words than a shingle is one shingle; an empty or null text has fingerprint
    zero and is linked like any other. Only doc_id and text are read.
    """
    return near_duplicates(materialize(fingerprints(docs, shingle), "simhash"), distance)


def document_near_duplicates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``; the fingerprint is given in hexadecimal."""
    found = simhash_near_duplicates(spark.read.parquet(f"{landing_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

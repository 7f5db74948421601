"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.textarrays import VISIBLE, parts
from pricebook.llm.word_tokens import WordTokens, read_vocabulary, whole_tokens

SEQUENCE = 4096
END_OF_DOCUMENT = 2
#: Bytes of text, and so tokens at most, that one packing group has on average.
GROUP_BYTES = 8 << 20
#: Sequences with more free places than this are cut anew.
SLACK = 32
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint"


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise each text, append ``end``, and cut it every ``length`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(*shared.value)
        earlier: list[np.ndarray] = []
        for batch, ends in parts(batches, VISIBLE):
            ids, offsets = tokens.ids([t or "" for t in batch.column("text").to_pylist()])
            if earlier or not ends:
                earlier.append(ids)
                if not ends:
                    continue
                ids, earlier = np.concatenate(earlier), []
                offsets = np.array([0, len(ids)])
            ids = np.insert(ids, offsets[1:], end).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            cuts = np.append(offsets[row] + start, offsets[-1]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), data, pa.array(sizes[row])],
                ["doc_id", "start", "ids", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the first bin with room for it.

    The bins are leaves of a tournament tree whose inner nodes know the most room below
    them, so the first bin that fits is found by one walk from the root.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Sequences for ``total`` ids without padding: full ones, then the powers of two of the rest."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def layout(sizes: np.ndarray, capacity: int, slack: int = SLACK) -> list[tuple[int, int, int, int, int]]:
    """(item, start in the item, length, sequence, offset) for every piece of every item."""
    bins = first_fit_decreasing(sizes, capacity)
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    even = (fill & (fill - 1)) == 0
    loose = (capacity - fill > slack) & ~even
    placed, offset = [], [0] * len(fill)
    for item in np.flatnonzero(~loose[bins]).tolist():
        b, size = int(bins[item]), int(sizes[item])
        placed.append((item, 0, size, b, offset[b]))
        offset[b] += size
    rest = np.flatnonzero(loose[bins]).tolist()
    lengths = iter(cut_lengths(int(sizes[rest].sum()), capacity))
    sequence, at, room = len(fill) - 1, 0, 0
    for item in rest:
        start, size = 0, int(sizes[item])
        while start < size:
            if not room:
                sequence, at, room = sequence + 1, 0, next(lengths)
            take = min(room, size - start)
            placed.append((item, start, take, sequence, at))
            start, at, room = start + take, at + take, room - take
    return placed


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids with little padding.

    Returns one row per piece: doc_id, start (ids of its document before it), length,
    ids, doc_tokens, sequence_id and offset in the sequence. Documents are cut every
    ``length`` ids, and pieces go into random groups of about ``GROUP_BYTES`` of text,
    so no group grows with the input or with one document. Each group is packed by
    first-fit decreasing. Its few loosely filled sequences are then cut anew into full
    ones and, at the end, ones whose length is a power of two. A null or empty text is
    its end mark alone; repeated rows are packed as often as they occur. Only doc_id and
    text are read.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    groups = -(-size // GROUP_BYTES)

    def run(pieces: pa.Table) -> pa.Table:
        data = pieces.column("ids").to_pylist()
        placed = layout(np.array([len(x) // 4 for x in data]), length)
        item, start, size, sequence, offset = map(np.array, zip(*placed))
        ids = [data[i][4 * s : 4 * (s + n)] for i, s, n, _, _ in placed]
        taken = pieces.take(pa.array(item))
        group = taken.column("part").to_numpy()
        return pa.table(
            {
                "doc_id": taken.column("doc_id"),
                "start": taken.column("start").to_numpy() + start,
                "length": size,
                "ids": pa.array(ids, pa.binary()),
                "doc_tokens": taken.column("doc_tokens"),
                "sequence_id": (group << 32) + sequence,
                "offset": offset,
            }
        )

    pieces = token_pieces(docs, vocabulary, length, end)
    return (
        pieces.withColumn("part", F.floor(F.rand(7) * groups).cast("bigint"))
        .groupBy("part")
        .applyInArrow(run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    )


def packed_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Training sequences of all ``documents``; a checksum stands for the ids of each piece."""
    packed = pack(spark.read.parquet(f"{landing_dir}/documents.parquet"), read_vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

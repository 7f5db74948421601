"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A slice of texts is one byte array plus the offset at which each text starts. Words
are spans of bytes, and a word is known by a 64-bit hash of its bytes, so counting,
matching and sorting words needs no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = (1 << 20) - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of letters and digits in lower-cased text; every byte of a non-ASCII character counts.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True
#: All bytes but ASCII white space.
VISIBLE = np.ones(256, dtype=bool)
VISIBLE[32] = VISIBLE[9:14] = False


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text).cast(pa.large_binary()))
        total = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        del batch
    # A worker waits for its next task; what this one took goes back to the system.
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def parts(
    batches: Iterable[pa.RecordBatch], inside: np.ndarray = ALNUM, overlap: int = 0, text: str = "text"
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Like ``slices``, but a text much longer than ``SLICE_BYTES`` comes in several parts.

    Each part is a batch of one row. The flag tells whether the texts of a batch end with
    it; only the parts of one text follow each other without. Parts begin and end between
    words (runs of ``inside`` bytes) and begin with the last ``overlap`` words of the part
    before, so each run of ``overlap + 1`` words lies whole in exactly one part.
    """
    for batch in slices(batches, text):
        data, start = text_bytes(batch.column(text))[0] if batch.num_rows == 1 else (), 0
        if len(data) <= 2 * SLICE_BYTES:
            yield batch, True
            continue
        at, size = batch.schema.get_field_index(text), SLICE_BYTES
        while start + size < len(data):
            words = word_spans(inside[LOWER[data[start : start + size]]], np.array([0, size]))[0]
            if len(words) < overlap + 2 or words[-1 - overlap] == 0:
                size *= 2
                continue
            yield _with_text(batch, at, data[start : start + words[-1]]), False
            start, size = start + int(words[-1 - overlap]), SLICE_BYTES
        yield _with_text(batch, at, data[start:]), True


def _with_text(batch: pa.RecordBatch, at: int, data: np.ndarray) -> pa.RecordBatch:
    return batch.set_column(at, batch.schema.names[at], pa.array([data.tobytes()], pa.binary()).cast(batch.schema.field(at).type))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offsets of each; null is empty."""
    column = pa.concat_arrays([column.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, and each text's first word.

    The last array has one entry more than there are texts: text i has the words
    ``first[i]`` to ``first[i + 1]``. No word crosses from one text into the next.
    """
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    full = np.flatnonzero(np.diff(offsets))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[offsets[full]] = inside[offsets[full]]
    closes[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives a 64-bit hash of ``values[start:end]`` for each span.

    The hash depends on the content alone.
    """
    up, down = _powers(max(20, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; it depends on the content alone."""
    return span_hasher(values)(starts, ends)


def mixed(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits; another seed gives another hash."""
    h = hashes ^ np.uint64((seed * 0x94D049BB133111EB) & (2**64 - 1))
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each word, for starts that have so many after them."""
    n = max(0, len(words) - length + 1)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = h * _STEP + words[k : k + n]
    return mixed(h)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _gap(data: np.ndarray, at: int, inside: np.ndarray) -> int:
    """The first place from ``at`` on that is not inside a word."""
    while at < len(data):
        gaps = np.flatnonzero(~inside[LOWER[data[at : at + 4096]]])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


class Words:
    """Lower-cased words of a column of texts: runs of letters and digits, or of other ``inside`` bytes.

    ``hashes`` has a 64-bit hash for each word, ``first`` the first word of each text
    (and the number of words at the end), ``rows`` the text of each word. A very long
    text is worked through in stretches, so it costs about four bytes for each of its own.
    """

    def __init__(self, column: pa.Array, inside: np.ndarray = ALNUM):
        data, offsets = text_bytes(column)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        start = 0
        while start < len(data):
            stop = _gap(data, start + SLICE_BYTES, inside)
            some = LOWER[data[start:stop]]
            starts, ends, _ = word_spans(inside[some], np.clip(offsets, start, stop) - start)
            found.append((starts + start, ends + start, span_hashes(some, starts, ends)))
            start = stop
        self.starts, self.ends, self.hashes = found[-1] if len(found) == 2 else map(np.concatenate, zip(*found))
        self.first = np.searchsorted(self.starts, offsets)
        self.offsets = offsets

    @property
    def rows(self) -> np.ndarray:
        return rows_of(self.first)

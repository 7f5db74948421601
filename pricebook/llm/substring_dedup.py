"""Near-duplicate passages across documents, by compact windows of min-hashed word shingles.

All passages of a text whose smallest shingle hash stands at the same place form one
compact window: a node of the Cartesian tree over the text's shingle hashes. Passages
that repeat elsewhere share that smallest shingle, so windows are joined on it and the
words around it, and compared word by word with the first document that has these words.
Passages that this one lacks are joined on all their words, and on all but an edited one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.llm.textarrays import Words, mixed, run_hashes, slices, span_hasher
from pricebook.operators.answers import materialize, scratch_tables

SHINGLE = 5
PASSAGE = 50
SIMILARITY = 0.8
HASHES = 2
#: Shingles of the shortest passage.
SPAN = PASSAGE - SHINGLE + 1
#: Words before a smallest shingle that a passage containing it can reach, and all words in reach.
REACH = PASSAGE - SHINGLE
AROUND = 2 * REACH + SHINGLE
#: Length of the exact runs on which windows are joined.
JOINED_RUN = 14
#: Where the edit of a passage can be, as ranges of words from wide to narrow. At an end up to
#: ``SHINGLE`` words may differ, since that costs no more shingles than one word inside.
HALVES = [(0, PASSAGE // 2), (PASSAGE // 2, PASSAGE)]
ENDS = [(0, SHINGLE), (PASSAGE - SHINGLE, PASSAGE)]
PARTS = [(5, 15), (15, 25), (25, 35), (35, 45)]
SINGLE_WORDS = [(k, k + 1) for k in range(SHINGLE, PASSAGE - SHINGLE)]


def sliding(values: np.ndarray, length: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``length`` values, by doubling."""
    size = 1
    while 2 * size <= length:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (length - size)], values[length - size :]) if size < length else values


def compact_windows(shingles: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Places whose hash is the smallest of some passage of ``SPAN`` shingles.

    These are the Cartesian tree's nodes that span a passage. Where text repeats itself,
    equal hashes follow each other. As long as the words in reach are the same too, the
    first and the last in every passage length are enough then.
    """
    if len(shingles) < SPAN:
        return np.zeros(0, np.int64)
    values = np.where(valid, shingles | np.uint64(1), np.uint64(0))
    least = sliding(values, SPAN, np.minimum)
    edge = np.zeros(SPAN - 1, np.uint64)
    at = np.flatnonzero((sliding(np.concatenate([edge, least, edge]), SPAN, np.maximum) == values) & valid)
    again = np.zeros(len(at), bool)
    again[1:] = (values[at[1:]] == values[at[:-1]]) & (np.diff(at) < SPAN)
    tied = np.flatnonzero(again)
    tied_at, before = at[tied], at[tied - 1]
    alike = (before >= REACH) & (tied_at + REACH < len(values))
    for k in range(-REACH, REACH + 1):
        alike &= values[np.clip(tied_at + k, 0, len(values) - 1)] == values[np.clip(before + k, 0, len(values) - 1)]
    again[tied] = alike
    begun = np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))
    lap = (at - at[begun]) // SPAN
    again[1:] &= lap[1:] == lap[:-1]
    return at[~(again & np.append(again[1:], False))]


def run_offsets(length: int) -> list[int]:
    """Starts, relative to a shingle, of runs of ``length`` words that hold it.

    Any ``PASSAGE`` words around the shingle contain at least one of these runs whole.
    """
    return sorted({min(0, start) for start in range(SHINGLE - length, PASSAGE - length + 1, PASSAGE - length + 1)} | {0})


def window_keys(docs: DataFrame) -> DataFrame:
    """Return (key, doc_id, place) for the runs of words around each compact window's smallest shingle."""
    length = JOINED_RUN

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            rows, shingles = words.rows, run_hashes(words.hashes, SHINGLE)
            valid = words.first[1:][rows[: len(shingles)]] - np.arange(len(shingles)) >= SHINGLE
            found = [compact_windows(mixed(shingles, k + 1), valid) for k in range(HASHES)]
            at, runs = np.unique(np.concatenate(found)), run_hashes(words.hashes, length)
            keys, places = [], []
            for k, offset in enumerate(run_offsets(length)):
                start = at + offset
                inside = (start >= words.first[rows[at]]) & (start + length <= words.first[1:][rows[at]])
                keys.append(mixed(runs[start[inside]], k + 1))
                places.append(at[inside])
            place = np.concatenate(places)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(keys).view(np.int64)),
                    batch.column("doc_id").take(pa.array(rows[place])),
                    pa.array((place - words.first[rows[place]]).astype(np.int32)),
                ],
                ["key", "doc_id", "place"],
            )

    return docs.mapInArrow(run, "key bigint, doc_id bigint, place int")


def linked_to_first(keys: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``source_id``, the smallest doc_id with the same key, to keys that several documents share.

    ``others`` tells whether the key has more rows than one of the source and one to compare with it.
    """
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), (F.count("*") > 2).alias("others"))
    # Written first: the join then needs no task to see all rows of a frequent key, and Spark can split them.
    return keys.join(write(shared.where("source_id < last").drop("last"), "repeat-keys"), "key")


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Fetch the words within reach of each place as codes of two bytes; zero lies outside the text."""
    asked = places.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("place", "source_id", "others")).alias("asked"))
    joined = docs.join(asked, docs["doc_id"] == asked["id"]).select("doc_id", "text", "asked")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            codes = (mixed(words.hashes, 9) >> np.uint64(48)).astype("<u2") | 1
            asked = batch.column("asked")
            row = pa.compute.list_parent_indices(asked).to_numpy()
            asked = asked.flatten()
            place = asked.field("place").to_numpy()
            at = words.first[row] + place
            signature = run_hashes(words.hashes, SHINGLE)[at].view(np.int64)
            for k in range(0, len(at), 1 << 16):
                some = slice(k, k + (1 << 16))
                near = at[some, None] + np.arange(-REACH, REACH + SHINGLE)
                inside = (near >= words.first[row[some], None]) & (near < words.first[row[some] + 1, None])
                around = np.where(inside, codes[np.clip(near, 0, len(codes) - 1)], 0).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [
                        asked.field("source_id")[some],
                        pa.array(signature[some]),
                        batch.column("doc_id").take(pa.array(row[some])),
                        pa.array(place[some]),
                        pa.array(list(map(bytes, around)), pa.binary()),
                        asked.field("others")[some],
                    ],
                    ["source_id", "key", "doc_id", "place", "around", "others"],
                )

    return joined.mapInArrow(run, "source_id bigint, key bigint, doc_id bigint, place int, around binary, others boolean")


def as_words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, AROUND)


def extent(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far ``mask`` holds without a gap, to the left of the shared shingle and from its start to the right."""
    edge = np.zeros(len(mask), bool)
    return np.argmin(np.c_[mask[:, :REACH][:, ::-1], edge], axis=1), np.argmin(np.c_[mask[:, REACH:], edge], axis=1)


def common_passage(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, within the reach, of the passage around the shared shingle; both 0 if there is none.

    First comes an exact run of ``PASSAGE`` words. Otherwise every passage of that length
    that holds the shingle is tried: its shingles must have a Jaccard similarity of
    ``SIMILARITY`` with a passage of the same length in the other text.
    """
    left, right = extent((own == other) & (own > 0))
    exact = (left + right >= PASSAGE) & (right >= SHINGLE)
    start, end = np.where(exact, REACH - left, 0), np.where(exact, REACH + right, 0)
    rest = np.flatnonzero(~exact & (right >= SHINGLE))
    needed = int(np.ceil(2 * SPAN * SIMILARITY / (1 + SIMILARITY)))
    for some in np.split(rest, range(2048, len(rest), 2048)):
        a, b = shingle_codes(own[some]), shingle_codes(other[some])
        met = ((a[:, :, None] == b[:, None, :]) & (a > 0)[:, :, None]).any(axis=2)
        sums = np.c_[np.zeros(len(some), np.int64), np.cumsum(met, axis=1)]
        good = sums[:, SPAN:] - sums[:, :-SPAN] >= needed
        any_ = good.any(axis=1)
        start[some] = np.where(any_, good.argmax(axis=1), 0)
        end[some] = np.where(any_, good.shape[1] - 1 - good[:, ::-1].argmax(axis=1) + PASSAGE, 0)
    return start, end


def shingle_codes(words: np.ndarray) -> np.ndarray:
    """A hash of each shingle; 0 where it leaves the text."""
    count = words.shape[1] - SHINGLE + 1
    codes, inside = np.zeros((len(words), count), np.uint64), np.ones((len(words), count), bool)
    for k in range(SHINGLE):
        part = words[:, k : k + count]
        codes, inside = codes * np.uint64(0x9E3779B97F4A7C15) + part, inside & (part > 0)
    return np.where(inside, mixed(codes) | np.uint64(1), np.uint64(0)).astype(np.uint32)


def compared(windows: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Compare each window with its source's first window of the same key.

    Returns the passage found, if any, and ``open``: a bit for each of the passages around
    the shingle, the leftmost first, that is set if the source's window does not hold it
    word by word. No bit is set if there is no other window to find them in. The source's
    further windows take part, since they can hold such passages first.
    """
    source = windows.where("doc_id = source_id").groupBy("source_id", "key").agg(F.min(F.struct("place", "around")).alias("source"))
    source = write(source, "sources")  # so that Spark can split the windows of a frequent key
    pairs = windows.join(source, ["source_id", "key"]).where("doc_id != source_id or place != source.place")
    pairs = pairs.select("doc_id", "place", "around", "others", "source_id", F.col("source.around").alias("source_around"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, other = as_words(batch.column("around")), as_words(batch.column("source_around"))
            place = batch.column("place").to_numpy()
            start, end = np.zeros((2, len(words)), np.int64)
            later = np.flatnonzero(batch.column("doc_id").to_numpy() != batch.column("source_id").to_numpy())
            start[later], end[later] = common_passage(words[later], other[later])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("place"),
                    pa.array(np.where(end > 0, place + start - REACH, 0).astype(np.int32)),
                    pa.array(np.where(end > 0, place + end - REACH, 0).astype(np.int32)),
                    batch.column("source_id"),
                    pa.array(np.where(batch.column("others").to_numpy(zero_copy_only=False), open_passages(words, other), 0)),
                ],
                ["doc_id", "place", "start", "end", "source_id", "open"],
            )

    return pairs.mapInArrow(run, "doc_id bigint, place int, start int, end int, source_id bigint, open bigint")


def open_passages(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Bits of the passages around the shingle that the other window does not hold word by word."""
    passage = np.arange(-REACH, 1)
    inside, shared = (
        (passage >= -left[:, None]) & (passage + PASSAGE <= right[:, None]) for left, right in (extent(own > 0), extent((own == other) & (own > 0)))
    )
    return (inside & ~shared) @ (np.int64(1) << np.arange(REACH + 1))


def open_stretches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Cut the stretches out of texts that consist of open passages.

    ``first`` is the place of a stretch in its text, ``words`` has a code of two bytes for
    each word and ``open`` a byte that tells whether an open passage starts there.
    """
    asked = windows.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("place", "open")).alias("asked"))
    joined = docs.join(asked, docs["doc_id"] == asked["id"]).select("doc_id", "text", "asked")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, asked = Words(batch.column("text")), batch.column("asked")
            codes = (mixed(words.hashes, 9) >> np.uint64(48)).astype("<u2") | 1
            row = pa.compute.list_parent_indices(asked).to_numpy()
            place, bits = (asked.flatten().field(name).to_numpy() for name in ("place", "open"))
            starts = np.zeros(len(codes), bool)
            for k in range(REACH + 1):
                some = np.flatnonzero(bits >> k & 1)
                at = words.first[row[some]] + place[some] - REACH + k
                # Rows that share a doc_id can be of different lengths.
                starts[at[at + PASSAGE <= words.first[row[some] + 1]]] = True
            at = np.flatnonzero(starts)
            apart = np.ones(len(at) + 1, bool)
            apart[1:-1] = (np.diff(at) > PASSAGE) | (np.diff(words.rows[at]) > 0)
            begin, end = at[apart[:-1]], at[apart[1:]] + PASSAGE
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(words.rows[begin])),
                    pa.array((begin - words.first[words.rows[begin]]).astype(np.int32)),
                    pa.array([codes[i:j].tobytes() for i, j in zip(begin, end)], pa.binary()),
                    pa.array([starts[i:j].tobytes() for i, j in zip(begin, end)], pa.binary()),
                ],
                ["doc_id", "first", "words", "open"],
            )

    return joined.mapInArrow(run, "doc_id bigint, first int, words binary, open binary")


def stretch_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word codes of all stretches, one after the other, and where each stretch begins."""
    words = batch.column("words").to_pylist()
    return np.frombuffer(b"".join(words), "<u2"), np.cumsum([0, *(len(w) // 2 for w in words)])


def passage_halves(stretches: DataFrame) -> DataFrame:
    """Return a row for each open passage, with a hash of its first and of its last words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            words, begin = stretch_words(batch)
            at = np.flatnonzero(np.frombuffer(b"".join(batch.column("open").to_pylist()), bool))
            row = np.searchsorted(begin, at, side="right") - 1
            middle, hashes = at + PASSAGE // 2, span_hasher(words)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes(at, middle).view(np.int64)),
                    pa.array(hashes(middle, at + PASSAGE).view(np.int64)),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("first").take(pa.array(row)),
                    pa.array((at - begin[row]).astype(np.int32)),
                ],
                ["head", "tail", "doc_id", "first", "at"],
            )

    return stretches.mapInArrow(run, "head bigint, tail bigint, doc_id bigint, first int, at int")


def edited_keys(stretches: DataFrame, passages: DataFrame, known: list[tuple[int, int]], ranges: list[tuple[int, int]]) -> DataFrame:
    """Return keys of passages that leave out the words where an edit can be.

    The edit of a passage is in the range of ``known`` that begins at ``low``; there is a key
    for each of ``ranges`` within it. Two passages that differ by a word changed, added or
    left out have a key in common for the range around it. To allow for the word that
    only one of them has, a key covers one word less than a passage: with the edit
    (``extra`` = 1) it spans the whole passage, without it all but the word at the far end.
    """
    asked = passages.groupBy(F.col("doc_id").alias("id"), F.col("first").alias("id_first"))
    asked = asked.agg(F.collect_set(F.struct("at", "low")).alias("asked"))
    joined = stretches.join(asked, (F.col("doc_id") == F.col("id")) & (F.col("first") == F.col("id_first")))
    parts = [(start, low, high) for start, end in known for low, high in ranges if start <= low and high <= end]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            words, begin = stretch_words(batch)
            asked = batch.column("asked")
            row = pa.compute.list_parent_indices(asked).to_numpy()
            at, within = (asked.flatten().field(name).to_numpy() for name in ("at", "low"))
            # Rows that share a doc_id can have stretches of different lengths.
            fits = begin[row] + at + PASSAGE <= begin[row + 1]
            row, at, within = row[fits], at[fits], within[fits]
            hashes = span_hasher(words)
            for part_of, low, high in parts:
                some = np.flatnonzero(within == part_of)
                for extra in (0, 1) if low > 0 and high < PASSAGE else (1,):
                    # The longer unchanged half lies at the same end in both passages.
                    start = begin[row[some]] + at[some] + (1 - extra if low < PASSAGE // 2 else 0)
                    end = start + PASSAGE - 1 + extra
                    left = hashes(start, start + low)
                    right = hashes(end - (PASSAGE - high), end)
                    place = batch.column("first").to_numpy()[row[some]] - begin[row[some]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(mixed(left * np.uint64(0x9E3779B97F4A7C15) + right, low * PASSAGE + high).view(np.int64)),
                            batch.column("doc_id").take(pa.array(row[some])),
                            batch.column("first").take(pa.array(row[some])),
                            pa.array(at[some]),
                            pa.array(np.full(len(some), low, np.int32)),
                            pa.array((place + (start if low else end - PASSAGE + high)).astype(np.int32)),
                            pa.array((place + (end if high < PASSAGE else start + low)).astype(np.int32)),
                        ],
                        ["key", "doc_id", "first", "at", "low", "start", "end"],
                    )

    return joined.mapInArrow(run, "key bigint, doc_id bigint, first int, at int, low int, start int, end int")


def joined_passages(stretches: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Find open passages that an earlier document has too, as they are or with one edit.

    Passages are joined on all their words, each with the first document that has them.
    Of equal passages only the first goes on. It is joined on all words but those in the
    half with the edit, then a tenth or fifth, then the edited word, so that few passages
    need a key for each word. Each document with the last key has the passage but for the
    edit, so the first of them will do, however many there are.
    """
    passages = passage_halves(stretches)
    firsts = passages.groupBy("head", "tail").agg(F.min(F.struct("doc_id", "first", "at")).alias("held"), F.max("doc_id").alias("last"))
    firsts = write(firsts, "first-passages")
    repeated = firsts.where("held.doc_id < last").select("head", "tail", F.col("held.doc_id").alias("source_id"))
    start = F.col("first") + F.col("at")
    exact = passages.join(repeated, ["head", "tail"]).select("doc_id", start.alias("start"), (start + PASSAGE).alias("end"), "source_id")
    halves = F.array(*(F.struct(F.col(name).alias("key"), F.lit(low).alias("low")) for name, (low, _) in zip(("tail", "head"), HALVES)))
    near = linked_to_first(firsts.select("held.*", F.inline(halves)), write)
    near = write(linked_to_first(edited_keys(stretches, near, HALVES, ENDS + PARTS), write), "edited-parts")
    ends = F.col("low").isin([low for low, _ in ENDS])
    edited = linked_to_first(edited_keys(stretches, near.where(~ends), PARTS, SINGLE_WORDS), write)
    found = exact.union(near.where(ends).select(exact.columns)).union(edited.select(exact.columns))
    return found.where("doc_id != source_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``PASSAGE`` words that an earlier document has too.

    Returns doc_id, start and end (word positions, end excluded) and source_id, a
    document with a smaller id that holds the passage or one with a similarity of
    ``SIMILARITY`` or more on shingles of ``SHINGLE`` words. Overlapping finds are one
    row. The first document with a passage has no row for it, only mentions.

    Windows with a key in common are each compared with one window of the first document,
    never with each other, so a passage in a third of all documents costs one comparison
    per document. Passages that this one window lacks are joined on all their words, then
    on all but one, each with the first document that holds them. So an exact repeat is
    always found, also where it includes a line that many documents have. An edited repeat
    is found if one of its smallest shingles has unchanged words around it, whatever other
    documents have these words too. Words are lower-cased alphanumeric runs. Null ids and
    texts take no part, and rows that repeat a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null and text is not null")
    with scratch_tables(docs.sparkSession, "repeat-windows") as write:
        with scratch_tables(docs.sparkSession, "repeat-windows") as write_first:
            windows = write_first(surroundings(docs, linked_to_first(window_keys(docs), write_first)), "windows")
            result = write(compared(windows, write_first), "compared")
        stretches = write(open_stretches(docs, result.where("open != 0")), "stretches")
        found = result.where("end > 0").select("doc_id", "start", "end", "source_id")
        found = materialize(found.union(joined_passages(stretches, write)).distinct(), "repeat-passages")
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(order)
    merged = found.withColumn("reached", reached).withColumn("island", island).groupBy("doc_id", "island")
    return merged.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("source_id").alias("source_id")).drop("island")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of documents; the first document with a passage keeps it.

    All columns stay as they are but for ``text`` and, if there is one, ``n_chars``. A
    document that has no words left after a cut goes.
    """
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start", "end")).alias("cut_spans"))

    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t and remove_words(t, s) for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.join(spans, docs["doc_id"] == spans["cut_id"], "left")
    whole = joined.where("cut_id is null").select(*[docs[c] for c in docs.columns])
    text = cut(docs["text"], F.col("cut_spans")).alias("text")
    less = joined.where("cut_id is not null").select(*[text if c == "text" else docs[c] for c in docs.columns])
    less = less.where("text != ''")
    if "n_chars" in docs.columns:
        less = less.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.union(less)


def remove_words(text: str, spans: list[dict[str, int]]) -> str:
    """The text without the words of the given spans; empty if no word is left."""
    raw = text.encode()
    words = Words(pa.array([text]))
    kept, at, left = [], 0, len(words.starts)
    for span in sorted(spans, key=lambda s: s["start"]):
        end = min(span["end"], len(words.starts))
        kept.append(raw[at : words.starts[span["start"]]])
        at, left = int(words.ends[end - 1]), left - (end - span["start"])
    return (b"".join(kept) + raw[at:]).decode() if left > 0 else ""


def document_repeats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Passages of ``documents`` that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{landing_dir}/documents.parquet"))

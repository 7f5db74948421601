"""Find licence texts in documents: winnowed fingerprints pick candidates, an alignment measures them."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.license_texts import TEMPLATES
from pricebook.llm.textarrays import Words, run_hashes, slices

#: Words of a fingerprint, and fingerprints of which the smallest is kept.
GRAM, WINDOW = 3, 4
COVERAGE = 0.8
MATCHES = "doc_id bigint, license string, coverage double, start int, end int, start_byte bigint, end_byte bigint"


class TemplateIndex:
    """An inverted index from winnowed fingerprints to the templates that hold them."""

    def __init__(self, templates: dict[str, str]):
        self.names = list(templates)
        words = Words(pa.array(list(templates.values()), pa.string()))
        self.words = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        found = []
        for k, text in enumerate(self.words):
            grams = run_hashes(text, GRAM)
            if len(text) < GRAM:
                continue
            chosen = {i + int(np.argmin(grams[i : i + WINDOW])) for i in range(max(1, len(grams) - WINDOW + 1))}
            found += [(grams[i], k, i) for i in sorted(chosen)]
        self.prints = np.array([f for f, _, _ in found], np.uint64)
        order = np.argsort(self.prints, kind="stable")
        self.prints = self.prints[order]
        self.template = np.array([k for _, k, _ in found], np.int64)[order]
        self.place = np.array([i for _, _, i in found], np.int64)[order]

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct rows (text, template, start, last start).

        A common fingerprint says where a template would begin. Where words were added or
        left out in the middle, the fingerprints behind them say another place, so starts
        that lie within a template's length of each other are chained.
        """
        grams = run_hashes(words.hashes, GRAM)
        rows = words.rows
        at = np.flatnonzero(np.isin(grams, self.prints))
        at = at[at + GRAM <= words.first[1:][rows[at]]]
        low, high = (np.searchsorted(self.prints, grams[at], side=s) for s in ("left", "right"))
        count = high - low
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        at = np.repeat(at, count)
        row, template, start = np.unique(np.stack([rows[at], self.template[entry], at - self.place[entry]]), axis=1)
        group = row * len(self.names) + template
        # Ordered by group and start, a chain ends before the first start that is too far away.
        spread = int(start.max(initial=0) - start.min(initial=0)) + 2 * max(map(len, self.words), default=0) + 2
        order = group * spread + start - start.min(initial=0)
        sizes = np.array([len(w) for w in self.words], np.int64)
        last = np.searchsorted(order, order + sizes[template], side="right") - 1
        return np.stack([row, template, start, start[last]], axis=1)


def band_width(length: int, coverage: float) -> int:
    """Words that may be missing or added between a template's start and any of its words.

    As many as ``coverage`` lets go missing, and a quarter of the template at least.
    """
    return max(length // 4, int((1 - coverage) * length + 1e-9))


def find(template: np.ndarray, text: np.ndarray, start: int, last: int, coverage: float) -> tuple[int, int, int]:
    """Align a template that begins at ``start``; if it is not there whole, follow its chain up to ``last``."""
    band = band_width(len(template), coverage)
    found = align(template, text, start, band)
    if found[0] >= coverage * len(template) or last - start <= band:
        return found
    return align(template, text, (start + last) // 2, band + (last - start + 1) // 2)


def align(template: np.ndarray, text: np.ndarray, start: int, band: int) -> tuple[int, int, int]:
    """Matched words, and start and end of the matched part, of the best banded alignment.

    Word i of the template may meet the words of ``text`` from start + i - band to
    start + i + band; words may be skipped on either side, and matched ones keep their order.
    """
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    at = start - band + np.arange(width)
    for i, word in enumerate(template):
        inside = (at + i >= 0) & (at + i < len(text))
        match = inside & (text[np.clip(at + i, 0, len(text) - 1)] == word)
        best[i + 1, :width] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :width] + match))
        best[i + 1, width] = best[i + 1, width - 1]
    i, b = len(template), width - 1
    first = last = None
    while i > 0 and best[i, b] > 0:
        if b > 0 and best[i, b - 1] == best[i, b]:
            b -= 1
        elif b + 1 < width and best[i - 1, b + 1] == best[i, b]:
            i, b = i - 1, b + 1
        else:
            first = start - band + b + i - 1
            last = first if last is None else last
            i -= 1
    return int(best[-1, width - 1]), first or 0, (last or 0) + 1


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Return one row for each place where a document holds a template.

    Columns: doc_id, license, coverage (share of the template's words that match, at
    least ``coverage``), start and end in words, start_byte and end_byte in the UTF-8
    text. Where finds overlap, the one stands that has the most matched words, less those
    that are missing or added, so a variant of a licence is not taken for its sibling.
    As many words as the template has may be added in one place.
    Templates need ``GRAM`` words at least; shorter ones are not found. Null and empty
    texts give no rows, and repeated rows give their rows again. Documents are scanned
    whole, in place, without a shuffle. Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches):
            words = Words(batch.column("text"))
            found = []
            for row, k, start, far in index.candidates(words).tolist():
                a, b = int(words.first[row]), int(words.first[row + 1])
                matched, first, last = find(index.words[k], words.hashes[a:b], start - a, far - a, coverage)
                if matched >= coverage * len(index.words[k]):
                    missed, added = len(index.words[k]) - matched, last - first - matched
                    found.append((row, first, last, matched - missed - added, k, missed))
            if not found:
                continue
            row, first, last, _, k, missed = np.array(best_apart(found)).T
            origin = words.offsets[row]
            sizes = np.array([len(w) for w in index.words])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(index.names).take(pa.array(k)),
                    pa.array(1 - missed / sizes[k]),
                    pa.array(first.astype(np.int32)),
                    pa.array(last.astype(np.int32)),
                    pa.array(words.starts[words.first[row] + first] - origin),
                    pa.array(words.ends[words.first[row] + last - 1] - origin),
                ],
                ["doc_id", "license", "coverage", "start", "end", "start_byte", "end_byte"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, MATCHES)


def best_apart(found: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Finds that do not overlap: the highest score first, of equal ones the first in the text.

    A find begins with text, start, end and score. It only gives way to one that stands.
    """
    kept: list[tuple[int, ...]] = []
    for find in sorted(set(found), key=lambda f: (-f[3], f)):
        at = bisect(kept, find[:2])
        before, after = kept[at - 1 : at] if at else [], kept[at : at + 1]
        if all(f[0] != find[0] or f[2] <= find[1] or find[2] <= f[1] for f in before + after):
            kept.insert(at, find)
    return kept


def document_licenses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Licence statements and texts in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{landing_dir}/documents.parquet"))

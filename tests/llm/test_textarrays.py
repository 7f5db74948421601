"""Long texts in stretches and parts give what whole texts give."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pricebook.llm import textarrays, toxicity
from pricebook.llm.textarrays import ALNUM, VISIBLE, Words, parts, run_hashes

SMALL = 60


def texts():
    rng = random.Random(2)
    words = ["a", "Bc", "é", "Straße-12", "x" * 90, "...", "\n\n", "it's"]
    return [" ".join(rng.choices(words, k=k)) for k in (0, 1, 30, 3, 200, 2)] + [None, "y" * 500, " "]


@pytest.mark.parametrize("inside", [ALNUM, VISIBLE])
def test_words_in_stretches(monkeypatch, inside):
    whole = Words(pa.array(texts()), inside)
    monkeypatch.setattr(textarrays, "SLICE_BYTES", SMALL)
    cut = Words(pa.array(texts()), inside)
    for name in ("hashes", "starts", "ends", "first", "rows"):
        assert np.array_equal(getattr(whole, name), getattr(cut, name)), name


@pytest.mark.parametrize("overlap", [0, 1, 3])
def test_each_run_of_words_is_in_one_part(monkeypatch, overlap):
    column = pa.array(texts())
    whole = Words(column, VISIBLE)
    expected = [
        run_hashes(whole.hashes[a:b], overlap + 1).tolist() if b - a > overlap else [] for a, b in zip(whole.first, whole.first[1:])
    ]
    monkeypatch.setattr(textarrays, "SLICE_BYTES", SMALL)
    found, open_ = [], []
    for batch, ends in parts([pa.record_batch([column], ["text"])], VISIBLE, overlap):
        words = Words(batch.column("text"), VISIBLE)
        assert ends or batch.num_rows == 1
        for a, b in zip(words.first, words.first[1:]):
            open_ += run_hashes(words.hashes[a:b], overlap + 1).tolist() if b - a > overlap else []
            if ends:
                found.append(open_)
                open_ = []
    assert found == expected


def test_character_grams_in_parts(monkeypatch):
    batches, wanted = [pa.record_batch([pa.array(texts())], ["text"])], np.ones(1 << toxicity.BUCKET_BITS, bool)

    def pairs():
        base, found = 0, set()
        for batch, row, bucket in toxicity.present(batches, wanted):
            found |= set(zip((row + base).tolist(), bucket.tolist()))
            base += batch.num_rows
        return base, found

    whole = pairs()
    monkeypatch.setattr(textarrays, "SLICE_BYTES", SMALL)
    assert pairs() == whole

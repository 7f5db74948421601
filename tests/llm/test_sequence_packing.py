"""Packed sequences give back every document's token ids, as the tokenizers library has them."""

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricebook.llm import sequence_packing, textarrays
from pricebook.llm.sequence_packing import first_fit_decreasing, layout, pack, token_pieces
from pricebook.llm.token_counts import token_counts
from pricebook.llm.word_tokens import WordTokens, read_vocabulary, whole_tokens

SCHEMA = "doc_id bigint, text string, part string, ids int"
VOCABULARY = read_vocabulary()
LIBRARY = Tokenizer.from_str(VOCABULARY)
ENCODER = WordTokens(VOCABULARY, whole_tokens(VOCABULARY))
ODD = [
    None, "", " ", "it's WE'LL 'tis ''s 's's 'x o'clock", "12a3 ½² x_y", "ΣΑΣ Σ", "a<|endoftext|>b <|startoftext|>", "é x​z\x85q",
    "İstanbul Ǆ", "日本 한국어", "“quoted” … €5 — naïve", "\x1c\x1d a\x00b", "é ŉ ß", "🙂 ok", "a" * 5000, "!" * 300 + "'s",
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aZ's 'lverd09.-\n\té"), st.characters(codec="utf-8")), max_size=40), min_size=1, max_size=5))
def test_ids_match_library(texts):
    ids, offsets = ENCODER.ids(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library_ids(t) for t in texts]
    assert ENCODER.counts(texts).tolist() == [len(library_ids(t)) for t in texts]


def test_counts(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD)] + [(None, "one", "", 0)]
    got = {r.doc_id: r for r in token_counts(spark.createDataFrame(rows, SCHEMA), VOCABULARY, 100).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        n = len(library_ids(text))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)


def test_long_texts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(textarrays, "SLICE_BYTES", 40)
    texts = [" ".join(ODD[4:]), "it's WE'LL 12a3 " * 300, "z" * 900 + " end"]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.n_tokens for r in token_counts(frame, VOCABULARY).collect()} == {i: len(library_ids(t)) for i, t in enumerate(texts)}
    pieces = defaultdict(list)
    for r in token_pieces(frame, VOCABULARY, length=100).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert {i: [n for _, ids in sorted(p) for n in ids] for i, p in pieces.items()} == {i: [*library_ids(t), 2] for i, t in enumerate(texts)}


def test_first_fit():
    rng = random.Random(1)
    sizes = np.array([rng.randint(1, 100) for _ in range(300)])
    room, expected = [], {}
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        k = next((k for k, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [100] * (k == len(room))
        room[k] -= sizes[i]
        expected[i] = k
    assert first_fit_decreasing(sizes, 100).tolist() == [expected[i] for i in range(300)]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_BYTES", 40_000)
    rng = random.Random(2)
    texts = [*ODD, *(" ".join(f"word{rng.randrange(99)}" for _ in range(rng.choice([3, 50, 900, 4000]))) for _ in range(80))]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack(frame, VOCABULARY, 512).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        parts = sorted(documents[i])
        whole = [x for _, ids, _ in parts for x in ids]
        assert whole == library_ids(text) + [2] and {n for *_, n in parts} == {len(whole)}
        assert [s for s, *_ in parts] == np.cumsum([0] + [len(ids) for _, ids, _ in parts])[:-1].tolist()
    fill = []
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        fill.append(at)
    assert max(fill) <= 512
    assert sum(512 - n for n in fill if n & (n - 1)) < 0.03 * sum(fill)


def test_layout_of_few_items():
    assert layout(np.array([5]), 4096) == [(0, 0, 4, 1, 0), (0, 4, 1, 2, 0)]
    assert layout(np.array([4096, 1]), 4096) == [(0, 0, 4096, 0, 0), (1, 0, 1, 1, 0)]


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0

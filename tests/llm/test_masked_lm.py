"""The masked network tells word order of made-up grammar from shuffled words."""

import random

from collections import Counter

import numpy as np

from pricebook.llm import masked_lm, textarrays
from pricebook.llm.masked_lm import BASE, CLASSES, FIRST_WORD, OUTSIDE, SIDE, WindowNetwork, pseudo_likelihood, score_likelihood, train, vocabulary

SCHEMA = "doc_id bigint, text string, n_words string, known int"


def sentence(rng):
    a, b = rng.randrange(20), rng.randrange(20)
    return f"the a{a} b{a} sees some c{b} d{b} now"


def test_gradient():
    rng = np.random.default_rng(0)
    network = WindowNetwork()
    around, word = rng.integers(0, 50, (64, 4)), rng.integers(0, BASE * BASE, 64)
    slope, loss = network.slope(around, word), lambda f: -WindowNetwork(f).log_chance(around, word).mean(dtype=float)
    for at in np.argsort(-np.abs(slope))[:200:20]:
        step = np.zeros(len(slope))
        step[at] = 1e-2
        assert abs((loss(network.flat + step) - loss(network.flat - step)) / 2e-2 - slope[at]) < 2e-3


def test_held_out_order(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "BATCH", 128)
    rng = random.Random(6)
    docs = [(i, " ".join(sentence(rng) for _ in range(120)), "x", 1) for i in range(240)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(2)
    known = vocabulary(frame)
    assert len(known.frequent) == 84
    network = train(frame, known)
    new = [" ".join(sentence(rng) for _ in range(10)) for _ in range(60)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in new]
    rows = [(i, t, "", 0) for i, t in enumerate(new)] + [(100 + i, t, "", 0) for i, t in enumerate(mixed)]
    got = {r.doc_id: r.per_word for r in pseudo_likelihood(spark.createDataFrame(rows, SCHEMA), network, known).collect()}
    assert sum(got[i] > got[100 + i] + 0.5 for i in range(60)) >= 58


def test_every_word_is_learned(spark):
    """A word's vector moves only where a neighbour is learned, so one learned word would leave its own as it was."""
    docs = spark.createDataFrame([(1, "one two three four", "", 0)], SCHEMA)
    network = train(docs, vocabulary(docs), rounds=1)
    moved = (network.weights["vectors"] != WindowNetwork().weights["vectors"]).any(axis=1)
    assert moved[masked_lm.FIRST_WORD :][:4].all()


def word_hash(word):
    return textarrays.Words(masked_lm.pa.array([word])).hashes[0]


def test_scores_match_a_plain_calculation(spark, monkeypatch):
    """Every word has its own chance: its class given its neighbours, times its share of the class."""
    rng = random.Random(9)
    docs = [(i, " ".join(f"w{min(int(rng.expovariate(0.002)), 4000)}" for _ in range(200)), "", 0) for i in range(60)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(2)
    known = vocabulary(frame)
    network = train(frame, known)
    counts = Counter(w for _, t, *_ in docs for w in t.split())
    top = {h: k for k, h in enumerate(known.frequent.tolist())}
    hashes = {w: int(word_hash(w)) for w in counts}
    places = {w: h >> (64 - known.bits) for w, h in hashes.items()}
    rare = Counter()
    for w, n in counts.items():
        if hashes[w] not in top:
            rare[places[w]] += n
    assert len(top) == BASE * BASE - FIRST_WORD < len(counts) and len(rare) > 0.8 * (len(counts) - len(top))
    totals = Counter()
    for place in range(1 << known.bits):
        totals[place % CLASSES] += max(rare[place], 0.5)

    def entry(word):
        return FIRST_WORD + top[hashes[word]] if hashes[word] in top else 1 + places[word] % CLASSES

    def plain(text):
        words, total = text.split(), 0.0
        for i, word in enumerate(words):
            near = [words[j] if 0 <= j < len(words) else None for j in range(i - SIDE, i + SIDE + 1) if j != i]
            around = np.array([[OUTSIDE if w is None else entry(w) for w in near]])
            total += float(network.log_chance(around, np.array([entry(word)]))[0])
            if hashes[word] not in top:
                total += np.log(rare[places[word]] / totals[places[word] % CLASSES])
        return total

    for size in (textarrays.SLICE_BYTES, 100):
        monkeypatch.setattr(textarrays, "SLICE_BYTES", size)
        got = {r.doc_id: r for r in pseudo_likelihood(frame, network, known).collect()}
        for i, text, *_ in docs[:8]:
            assert got[i].n_words == 200 and abs(got[i].log_likelihood - plain(text)) < 0.05


def test_held_out_score_beats_word_frequency(spark):
    rng = random.Random(12)
    docs = [(i, " ".join(sentence(rng) for _ in range(120)), "x", 1) for i in range(240)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(2)
    known = vocabulary(frame)
    counts = Counter(w for _, t, *_ in docs for w in t.split())
    new = [" ".join(sentence(rng) for _ in range(10)) for _ in range(20)]
    alone = np.mean([np.log(counts[w] / counts.total()) for t in new for w in t.split()])
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(new)], SCHEMA)
    got = pseudo_likelihood(rows, train(frame, known), known).collect()
    assert sum(r.log_likelihood for r in got) / sum(r.n_words for r in got) > alone + 0.5


def test_odd_rows(spark):
    rows = [(1, None, "", 0), (2, "", "", 0), (None, "one", "", 0), (4, "one two one", "", 0), (4, "one two one", "", 0)]
    got = score_likelihood(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_words, r.per_word is None) for r in got) == [(0, True), (0, True), (1, False), (3, False), (3, False)]
    assert score_likelihood(spark.createDataFrame([], SCHEMA)).count() == 0

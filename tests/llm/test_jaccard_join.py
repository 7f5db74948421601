"""Groups of alike word sets against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from pricebook.llm import jaccard_join, textarrays
from pricebook.llm.jaccard_join import jaccard_groups, partitions, subset_keys

SCHEMA = "doc_id bigint, text string, kind string, component_id int"


def plain_set(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(rows, percent=85):
    """(doc_id, set size, smallest linked doc_id) of rows whose ids are all different."""
    sets = {d: plain_set(t) for d, t, *_ in rows}
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return sorted((d, len(s), top(d)) for d, s in sets.items())


def edited(rng, text, edits, words):
    tokens = text.split()
    for _ in range(edits):
        at = rng.randrange(len(tokens) + 1)
        tokens[at : at + rng.choice([0, 1])] = rng.choices(words, k=rng.choice([0, 1]))
    return " ".join(tokens)


def made_up(rng):
    """Texts of many lengths with copies, edited copies of copies and a line that most of them share."""
    words = [f"w{i}" for i in range(400)] + ["É", "Ä"]
    line = " ".join(rng.choices(words, k=15))
    texts = [" ".join(rng.choices(words, k=k)) for k in (1, 2, 3, 4, 7, 9, 10, 12, 16, 20, 30, 45, 60, 80, 150, 400)]
    for _ in range(260):
        base = rng.choice(texts)
        texts.append(edited(rng, base, rng.choice([0, 1, 1, 2, 4]), words))
        if rng.random() < 0.2:
            texts[-1] = line + " " + texts[-1]
    texts += [None, "", " \t\n", "A b\x0bC", "a  B c ", "x y " * 300]
    rows = [(5 * i + 2, t, "clash", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    rows = made_up(random.Random(seed))
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain_groups(rows)


def test_groups_do_not_depend_on_sizes_of_work(spark, monkeypatch):
    """Long texts in parts, split meeting places and few pairs at a time give the same groups."""
    monkeypatch.setattr(textarrays, "SLICE_BYTES", 100)
    monkeypatch.setattr(jaccard_join, "SLICE_ROWS", 5)
    monkeypatch.setattr(jaccard_join, "PAIRS", 7)
    monkeypatch.setattr(jaccard_join, "HEAVY", 50)
    rows = made_up(random.Random(3))
    assert sorted(map(tuple, jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_groups(rows)


def test_linked_sets_always_meet():
    """Sets at the very limit share a key of one that searches and one that is indexed."""
    rng = np.random.default_rng(8)
    for size in [*range(6, 80), 150, 333, 1000]:
        for _ in range(20):
            common = int(np.ceil(size * 85 / 100)) + int(rng.integers(0, 1 + size * 15 // 100))
            extra = (100 * common // 85) - size  # as many more shingles as the link allows
            values = rng.integers(0, 2**63, size + max(0, extra)).astype(np.uint64)
            one, other = values[:size], np.concatenate([values[:common], values[size:]])
            if 100 * common < 85 * (len(one) + len(other) - common):
                continue
            one, other = sorted((one, other), key=len)
            part = next((p for p in partitions(size * 2, 85) if p.low <= len(one) <= p.high), None)
            if part is None:
                assert len(one) == len(other) == common
                continue
            keys = [subset_keys(v, np.array([0, len(v)]), part, 85) for v in (one, other)]
            indexed = {k for k, r in zip(keys[0][1].tolist(), keys[0][2]) if r & jaccard_join.INDEXED}
            assert indexed & {k for k, r in zip(keys[1][1].tolist(), keys[1][2]) if r & jaccard_join.SEARCHING}


def test_repeated_and_missing_ids(spark):
    rows = [(4, "a b c d e", "", 1), (4, "q r s t u", "", 1), (4, "a b c d e", "", 1), (None, "q r s t u", "", 1), (None, "alone", "", 1), (9, None, "", 1), (2, "a B c d e", "", 1)]
    got = sorted(map(tuple, jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(4, 2, 2), (4, 2, 4), (4, 2, 2), (None, 2, 4), (None, 1, None), (9, 0, 9), (2, 2, 2)], key=str)


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0

"""Repeated passages against passages planted in random text."""

import random

from pricebook.llm.substring_dedup import PASSAGE, repeated_passages, run_offsets, without_repeats

SCHEMA = "doc_id bigint, text string, start string, n_chars int"


def make(rng, n):
    return [f"w{i}" for i in rng.choices(range(5000), k=n)]


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "clash", len(t or "")) for i, t in docs], SCHEMA)


def test_runs_cover_every_passage():
    for length in (14, 27, PASSAGE):
        for first in range(5 - PASSAGE, 1):
            assert any(first <= s and s + length <= first + PASSAGE for s in run_offsets(length))


def test_planted_passages(spark):
    rng = random.Random(8)
    line = make(rng, 30)  # a common line, too short for a passage
    passages = [make(rng, n) for n in (50, 51, 60, 75, 120, 400)] + [line + make(rng, 25)]
    docs, expected = [], {}
    for i in range(140):
        words = make(rng, rng.randint(0, 80)) + line + make(rng, rng.randint(3, 90))
        if i % 2:
            p = passages[(i // 2) % len(passages)]
            before = make(rng, rng.randint(0, 70))
            words = before + p + make(rng, 1 + rng.randint(0, 70))
            if i // 2 >= len(passages):
                expected[i] = (len(before), len(before) + len(p))
        docs.append((i, " ".join(words)))
    docs += [(500, None), (None, docs[1][1]), (501, ""), (502, "a " * 700), (503, "A, " * 700)]
    got = repeated_passages(frame(spark, docs)).collect()
    spans = {(r.doc_id, r.start, r.end) for r in got if r.doc_id < 500}
    assert spans == {(i, *span) for i, span in expected.items()}
    assert all(r.source_id < r.doc_id for r in got)
    assert {r.doc_id for r in got if r.doc_id >= 500} == {503}


def test_passages_around_a_common_line(spark):
    """The first document with the line lacks the rest of the passage, or has it at its second place only."""
    rng = random.Random(11)
    docs, expected = [], {}
    for i in range(0, 1200, 4):
        line, left, right = make(rng, 40), make(rng, 20), make(rng, 20)
        second = line + make(rng, 20)
        docs += [(i, line + make(rng, 60) + second), (i + 1, make(rng, 9) + second + make(rng, 9))]
        expected[i + 1] = (9, 69)
        line = make(rng, 40)
        docs += [(2000 + i, left + line), (2001 + i, left + line + right), (2002 + i, line + right)]
        expected |= {2001 + i: (0, 60), 2002 + i: (0, 60)}
    got = repeated_passages(frame(spark, [(i, " ".join(words)) for i, words in docs])).collect()
    assert {r.doc_id: (r.start, r.end) for r in got} == expected and len(got) == len(expected)


def test_passages_in_text_that_repeats_itself(spark):
    """The first document has the passage's phrases in another order just before it."""
    rng = random.Random(12)
    docs, expected = [], {}
    for i in range(0, 800, 2):
        phrases = [make(rng, 5) for _ in range(10)]
        passage = sum(phrases, [])
        docs += [(i, sum(rng.sample(phrases, 10), []) + passage), (i + 1, make(rng, 70) + passage + make(rng, 3))]
        expected[i + 1] = (70, 120)
    got = repeated_passages(frame(spark, [(i, " ".join(words)) for i, words in docs])).collect()
    assert {r.doc_id for r in got} == expected.keys()
    assert all(r.start <= expected[r.doc_id][0] and r.end >= expected[r.doc_id][1] for r in got)


def test_edited_passages(spark):
    rng = random.Random(9)
    docs = []
    for i in range(0, 200, 2):
        p = make(rng, 100)
        q = list(p)
        q[rng.randrange(20, 80)] = "edited"
        docs += [(i, " ".join(make(rng, 20) + p)), (i + 1, " ".join(q + make(rng, 20)))]
    got = {(r.source_id, r.doc_id) for r in repeated_passages(frame(spark, docs)).collect()}
    assert got <= {(i, i + 1) for i in range(0, 200, 2)} and len(got) >= 95


def test_edited_passages_of_known_lines(spark):
    """Still earlier documents hold the lines before and after the edit, but not the passage."""
    rng = random.Random(13)
    docs, expected = [], set()
    for i in range(0, 1200, 4):
        p, at = make(rng, 50), rng.randrange(50)
        edited = p[:at] + [["edited"], [], ["edited", p[at]]][i // 4 % 3] + p[at + 1 :]
        docs += [(i, make(rng, 9) + p[:at] + make(rng, 60) + p[at + 1 :] + make(rng, 9))]
        docs += [(i + 1, make(rng, 60) + p + make(rng, 60)), (i + 2, make(rng, 60) + edited + make(rng, 60))]
        expected.add(i + 2)
    got = {r.doc_id for r in repeated_passages(frame(spark, [(i, " ".join(words)) for i, words in docs])).collect()}
    assert len(got & expected) >= 290


def test_cut(spark):
    rng = random.Random(10)
    p, a, b = (" ".join(make(rng, n)) for n in (60, 20, 20))
    docs = frame(spark, [(1, f"{a} {p}"), (2, f"{a}. {p}! {b}."), (3, p), (4, b), (5, None), (None, p)])
    left = without_repeats(docs)
    assert left.columns == docs.columns
    rows = {r.doc_id: r for r in left.collect()}
    assert set(rows) == {1, 2, 4, 5, None}
    assert rows[1].text == f"{a} {p}" and p not in rows[2].text and rows[2].text.endswith(f"! {b}.")
    assert rows[2].n_chars == len(rows[2].text)


def test_empty_table(spark):
    assert without_repeats(frame(spark, [(1, "a")]).limit(0)).count() == 0

"""Licence texts planted in made-up documents, whole and edited."""

import random

from pricebook.llm.license_scan import best_apart, scan_licenses
from pricebook.llm.license_texts import TEMPLATES

SCHEMA = "doc_id bigint, text string, license string, start int"


def test_planted_templates(spark):
    rng = random.Random(7)
    filler = lambda: " ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(40)))
    rows, expected = [], {}
    for i, (name, text) in enumerate(TEMPLATES.items()):
        for copy in range(3):
            words = text.upper().split() if copy == 1 else text.split()
            if copy == 2 and len(words) > 30:  # an edited copy: one word replaced, one lost, two added
                words[7:8], words[20:21], words[25:25] = ["changed"], [], ["newly", "added"]
            before = filler()
            doc = f"{before} {' '.join(words)} {filler()}"
            rows.append((10 * i + copy, doc, "x", 1))
            expected[10 * i + copy, name] = len(before.split()), len(words)
    rows += [(900, None, "", 0), (901, "", "", 0), (902, "all rights are not reserved", "", 0), (None, "All rights\nreserved", "", 0)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {i: t for i, t, *_ in rows}
    found = {(r.doc_id, r.license): r for r in got}
    assert expected.keys() <= found.keys() and (None, "all-rights-reserved") in found
    assert not {r.doc_id for r in got} & {900, 901, 902}
    for key, (start, length) in expected.items():
        row = found[key]
        part = texts[key[0]].encode()[row.start_byte : row.end_byte].decode()
        assert row.start == start and row.coverage > 0.9
        assert length - 2 <= len(part.split()) <= length
    assert found.keys() - {(None, "all-rights-reserved")} == expected.keys()  # no sibling licences


def test_long_edits_in_one_place(spark):
    words = TEMPLATES["mit"].replace("/", " ").split()
    for count, added in ((9, 25), (15, 40), (15, 80)):
        less, more = words[:40] + words[40 + count :], words[:40] + ["new"] * added + words[40:]
        docs = spark.createDataFrame([(1, " ".join(less), "", 0), (2, " ".join(more), "", 0)], SCHEMA)
        got = {r.doc_id: r for r in scan_licenses(docs).collect()}
        assert {i: (r.license, r.start, r.end) for i, r in got.items()} == {1: ("mit", 0, len(less)), 2: ("mit", 0, len(more))}
        assert got[1].coverage >= 1 - count / len(words) - 0.01 and got[2].coverage == 1


def test_finds_give_way_only_to_finds_that_stand():
    """The last one overlaps the middle one, which loses to the first."""
    first, middle, last, elsewhere = (0, 0, 50, 40), (0, 45, 70, 20), (0, 65, 75, 10), (1, 45, 70, 5)
    assert best_apart([middle, elsewhere, last, first]) == [first, last, elsewhere]


def longest_common(template, text):
    """Most words that both have in the same order."""
    best = [0] * (len(text) + 1)
    for word in template:
        before = best[:]
        for j, other in enumerate(text):
            best[j + 1] = before[j] + 1 if word == other else max(before[j + 1], best[j])
    return best[-1]


def test_coverage_matches_a_full_alignment(spark):
    rng = random.Random(11)
    templates = {"made-up": " ".join(f"t{i}" for i in range(60))}
    rows = []
    for i in range(60):
        words = templates["made-up"].split()
        for _ in range(rng.randrange(8)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(4)] = [f"n{rng.randrange(99)}"] * rng.randrange(4)
        rows.append((i, " ".join(["before"] * 9 + words + ["after"] * 9), "", 0))
    got = {r.doc_id: r.coverage for r in scan_licenses(spark.createDataFrame(rows, SCHEMA), templates).collect()}
    want = {i: longest_common(templates["made-up"].split(), t.split()) / 60 for i, t, *_ in rows}
    assert {i: round(c, 6) for i, c in got.items()} == {i: round(c, 6) for i, c in want.items() if c >= 0.8}
    assert 10 < len(got) < 60


def test_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "All rights reserved. " * 50, "", 0)] * 2, SCHEMA)
    assert scan_licenses(docs).count() == 100
    assert scan_licenses(docs.limit(0)).count() == 0

"""SimHash groups against a brute-force version over all pairs."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash

from pricebook.llm import simhash_dedup, textarrays
from pricebook.llm.simhash_dedup import bit_counts, fingerprint, near_duplicates, simhash_near_duplicates

SCHEMA = "doc_id bigint, text string, fingerprint string, block int"


def plain_fingerprint(text, n=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_matches_definition():
    for text in ("", " \t", "One", "One two THREE four", "É a\x1cb c d  e\x0bf g h", "x y " * 200):
        assert fingerprint(bit_counts(text.encode(), 4)) % 2**64 == plain_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 60, 200]))) for _ in range(40)]
    texts += [t.replace("w1", "w2", 1) for t in texts] + texts[:10] + [None, "", " ", "A b", "a  B"]
    rows = [(i * 3 + 1, t, "clash", 1) for i, t in enumerate(texts)]
    got = simhash_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {d: plain_fingerprint(t) for d, t, *_ in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints)
    assert len(got) == len(rows)


def test_dense_fingerprints_in_split_buckets(spark, monkeypatch):
    """Chains of close fingerprints stay whole when a bucket is cut into parts."""
    monkeypatch.setattr(simhash_dedup, "SLICE_ROWS", 7)
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 12)
    prints = {}
    for i in range(150):
        value = int(seeds[i % 12])
        for bit in rng.integers(0, 64, rng.integers(0, 5)):
            value ^= 1 << int(bit)
        prints[i] = value
    frame = spark.createDataFrame([(d, p - 2**64 if p >= 2**63 else p) for d, p in prints.items()], "doc_id bigint, fingerprint bigint")
    got = {r.doc_id: r.component_id for r in near_duplicates(frame).collect()}
    assert got == plain_components(prints)


def test_long_text_in_parts(spark, monkeypatch):
    monkeypatch.setattr(textarrays, "SLICE_BYTES", 50)
    text = " ".join(f"W{i % 37} é{i}" for i in range(400))
    (found,) = simhash_near_duplicates(spark.createDataFrame([(1, text, "", 1)], SCHEMA)).collect()
    assert found.fingerprint % 2**64 == plain_fingerprint(text)


def test_empty_table(spark):
    assert simhash_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_memory_of_joined_tries():
    """Many buckets in one task take little more memory than their rows."""
    rng = np.random.default_rng(6)
    n = 300_000
    prints = rng.integers(0, 2**63, n)
    columns = {"fingerprint": prints, "first": np.arange(n), "block": np.zeros(n, np.int32), "value": prints >> 55}
    columns |= {k: np.zeros(n, np.int32) for k in ("p", "q", "side")}
    tracemalloc.start()
    links = sum(b.num_rows for b in simhash_dedup.bucket_links(pa.table(columns).to_batches(), 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links < n and peak < 100e6

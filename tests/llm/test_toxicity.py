"""Held-out accuracy of the toxicity classifier on made-up texts."""

import random
import zlib
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from pricebook.llm import toxicity
from pricebook.llm.toxicity import score_toxicity

DOCS = "doc_id bigint, text string, toxicity string, toxic int"


def made_up(n=600):
    """Texts of invented words; toxic ones hold some words with an invented stem."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices(["ka", "lo", "mi", "ru", "té"], k=3)) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(60)] = "Grumf" + rng.choice(["a", "elo", "imi"])
        rows.append((i, " ".join(words), "clash", 7))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = made_up()
    docs = spark.createDataFrame(rows + [(9001, None, None, None), (9002, "", "", 0), (None, "x " * 9000, "", 0)], DOCS)
    known = spark.createDataFrame([*labels, (9001, None), (None, 1), (12345678, 1)], "doc_id bigint, toxic int")
    found = score_toxicity(docs, known)
    assert found.columns == docs.columns
    scores = {r.doc_id: r.toxicity for r in found.collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    tested = {r.doc_id for r in known.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).collect()}
    right = [(scores[i] >= 0.5) == bool(y) for i, y in labels if i in tested]
    assert len(right) > 80 and sum(right) >= 0.97 * len(right)


def test_odds_of_all_labels(spark, monkeypatch):
    """Training rows are the same, but toxic labels are rarer in the second corpus."""
    monkeypatch.setattr(toxicity, "labelled_sample", partial(toxicity.labelled_sample, rows=100))
    ids = [i for i in range(1000) if zlib.crc32(str(i).encode()) % 5][:600]
    logits = []
    for toxic in (300, 60):
        rows = [(i, "grumf elo" if k < toxic else "kalo miru", "", 0) for k, i in enumerate(ids)]
        labels = spark.createDataFrame([(i, int(k < toxic)) for k, i in enumerate(ids)], "doc_id bigint, toxic int")
        docs = spark.createDataFrame([*rows, (5000, "", "", 0)], DOCS)
        score = score_toxicity(docs, labels).where("doc_id = 5000").first().toxicity
        logits.append(np.log(score / (1 - score)))
    assert abs(logits[1] - logits[0] - np.log(60 / 540) / 2) < 1e-6


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", "", 0)], DOCS)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.toxicity for r in score_toxicity(docs, none).collect()] == [0.5]
    assert score_toxicity(docs.limit(0), none).count() == 0

"""Groups of equivalent drug names."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
from helpers import collect
from landed import combo_row, table
from pricebook.operators.components import components
from pricebook.operators.equivalents import equivalent_names, group_equivalents
from pricebook.plans import catalog


def plain_groups(links):
    """(name, first name of its group) by repeated relabelling."""
    first = {name: name for link in links for name in link}
    while True:
        before = dict(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return first


def answer(equivalents, coupon=True):
    detail = {"display": "x", "drug_equivalents": equivalents if isinstance(equivalents, str) else json.dumps(dict.fromkeys(equivalents, {}))}
    return {"data": {"coupon": {"_analytics": {"drug_detail": detail}} if coupon else None}}


def test_names_are_linked_over_several_answers(spark):
    # Made-up answers: a chain, a newer answer that replaces an older one, and answers that name nobody.
    rows = [
        combo_row(1, answer(["ALPHA", "beta"]), name="Alpha"), combo_row(2, answer(["Gamma", "BETA"]), name="Gamma", drug_id=2),
        combo_row(3, answer(["Delta", "Alpha"]), name="Delta", drug_id=3), combo_row(4, answer(["Delta", "Éta"]), name="Delta", drug_id=3),
        combo_row(5, answer([]), name="Lone "), combo_row(6, answer(["Nobody"], coupon=False), name="None"),
        combo_row(7, answer("{broken"), name="Broken"), combo_row(8, answer(["éTA", "lone"]), name="Zeta"), combo_row(8, answer(["éTA", "lone"]), name="Zeta"),
    ]
    got = group_equivalents(equivalent_names(table(spark, "combo_responses", rows)))
    assert sorted(collect(got)) == [
        ("alpha", "alpha", 3, True), ("beta", "alpha", 3, False), ("delta", "delta", 4, True), ("gamma", "alpha", 3, True),
        ("lone", "delta", 4, False), ("lone ", "lone ", 1, True), ("zeta", "delta", 4, True), ("éta", "delta", 4, False),
    ]
    assert collect(group_equivalents(equivalent_names(table(spark, "combo_responses", [])))) == []


def test_components_of_chains_hubs_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(200)]
    rng.shuffle(chain)
    links = chain + [(1000, i) for i in range(1001, 1400)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    got = dict(collect(components(spark.createDataFrame(links, "a bigint, b bigint"))))
    assert got == {node: root for node, root in plain_groups(links).items() if node != root}


def test_landed_answers(spark, sf001):
    latest = {}
    for r in pq.read_table(os.path.join(sf001, "combo_responses.parquet")).to_pylist():
        try:
            body = json.loads(r["body"]) if r["error"] is None and r["body"] else None
        except ValueError:
            continue
        if isinstance(body, dict):
            key, order = (r["drug_id"], r["drug_name"]), (r["fetched_at"], r["response_id"])
            latest[key] = max(latest.get(key, (order, body)), (order, body), key=lambda x: x[0])
    links = []
    for (_, name), (_, body) in latest.items():
        coupon = (body.get("data") or {}).get("coupon")
        if coupon:
            keys = json.loads(coupon["_analytics"]["drug_detail"]["drug_equivalents"])
            links += [(name.lower(), other.lower()) for other in [name, *keys]]
    first, asked = plain_groups(links), {a for a, _ in links}
    sizes = Counter(first.values())
    want = sorted((name, root, sizes[root], name in asked) for name, root in first.items())
    assert sorted(collect(catalog.group_equivalent_drugs(spark, sf001))) == want
    assert max(sizes.values()) > 1

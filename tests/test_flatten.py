"""Flattening rules of each phase on small made-up answers."""

import json
from decimal import Decimal

from helpers import collect
from landed import (
    adj_row,
    at,
    combo_row,
    info_row,
    price_row,
    prices_body,
    result,
    table,
)
from pricebook.operators import catalog, prices


def test_prices_keep_three_types_and_skip_pharmacyless_results(spark):
    body = prices_body([
        result(7, [("COUPON", 2.675), ("CASH", 1.0), ("GOLD", 0.125), ("OTHER", 3.0), ("coupon", 4.0)]),
        result(None, [("COUPON", 9.0)]),
        result(8, [("COUPON", 1.005)]),
    ])
    df = table(spark, "price_responses", [price_row(1, body)])
    got = collect(prices.price_book(df).orderBy("result_pos", "offer_pos"))
    assert got == [
        (1, "A", 30, 7, "P", "COUPON", 2.67, None, 0, 0),
        (1, "A", 30, 7, "P", "CASH", 1.0, None, 0, 1),
        (1, "A", 30, 7, "P", "GOLD", 0.12, None, 0, 2),
        (1, "A", 30, 8, "P", "COUPON", 1.0, None, 2, 0),
    ]


def test_placeholder_only_for_null_or_empty_results(spark):
    rows = [
        price_row(1, prices_body(None), drug_id=1),
        price_row(2, prices_body([]), drug_id=2),
        price_row(3, prices_body([result(None, [("COUPON", 1.0)])]), drug_id=3),
        price_row(4, prices_body([result(5, [("OTHER", 1.0)])]), drug_id=4),
        price_row(5, {"data": {"apiV4Prices": None}}, drug_id=5),
        # A deliberately truncated body, made up for the test.
        price_row(6, '{"data": {"apiV4Prices": {"results": [', drug_id=6),
    ]
    df = table(spark, "price_responses", rows)
    got = sorted(collect(prices.price_book(df)))
    assert got == [
        (1, "A", 30, None, None, "COUPON", None, "No Price Found", None, None),
        (2, "A", 30, None, None, "COUPON", None, "No Price Found", None, None),
    ]
    dead = sorted(r[0] for r in prices.price_dead_letters(df).collect())
    assert dead == [5]


def test_dead_letters_for_prices_not_array_and_missing_price(spark):
    rows = [
        price_row(1, {"data": {"apiV4Prices": {"results": [{"pharmacy": {"id": 1, "name": "x"},
                                                             "prices": None}]}}}, drug_id=1),
        price_row(2, prices_body([result(1, [("COUPON", None)])]), drug_id=2),
        price_row(3, prices_body([result(1, [("OTHER", None), ("CASH", 2.5)])]), drug_id=3),
    ]
    df = table(spark, "price_responses", rows)
    assert sorted(r[0] for r in prices.price_dead_letters(df).collect()) == [1, 2]
    assert collect(prices.price_book(df).select("drug_id", "price")) == [(3, 2.5)]


def test_latest_answer_wins_even_when_it_is_a_dead_letter(spark):
    good = prices_body([result(1, [("COUPON", 5.0)])])
    rows = [
        price_row(1, good, t=at(10)),
        price_row(2, {"data": {"apiV4Prices": None}}, t=at(20)),
        price_row(3, None, t=at(30), error="ReadTimeout", status=None),
        price_row(4, "<html>429</html>", t=at(40), status=429),
    ]
    df = table(spark, "price_responses", rows)
    assert prices.price_book(df).count() == 0
    # A late landing with an older fetched_at never replaces a newer answer.
    rows2 = [price_row(9, good, t=at(50)), price_row(1, prices_body([]), t=at(5))]
    df2 = table(spark, "price_responses", rows2 + rows2)
    assert collect(prices.price_book(df2).select("price")) == [(5.0,)]


def test_adjudication_codes_are_text(spark):
    code = {"data": {"coupon": {"adjudication_info": {"group_id": "G", "bin": "009031", "pcn": "",
                                                       "member_id": "M1"}}}}
    rows = [
        adj_row(1, code, pharmacy=5),
        adj_row(2, {"data": {"coupon": None}}, pharmacy=6),
        adj_row(3, {"data": None}, pharmacy=7),
        adj_row(4, {"data": {"coupon": {"adjudication_info": None}}}, pharmacy=8),
    ]
    df = table(spark, "adj_responses", rows)
    got = sorted(collect(prices.flatten_adjudication(df).select("pharmacy_id", "group_id", "bin", "pcn")))
    assert got == [(5, "G", "009031", None), (6, None, None, None), (8, None, None, None)]


def test_adj_one_row_per_coupon_row(spark):
    book_rows = [
        price_row(1, prices_body([result(5, [("COUPON", 1.0), ("CASH", 2.0)]),
                                  result(6, [("COUPON", 3.0)])]), drug_id=1),
        price_row(2, prices_body(None), drug_id=2),
    ]
    book = prices.price_book(table(spark, "price_responses", book_rows))
    code = {"data": {"coupon": {"adjudication_info": {"group_id": "G", "bin": "1", "pcn": "P"}}}}
    adj = table(spark, "adj_responses", [adj_row(10, code, drug_id=1, pharmacy=5)])
    got = sorted(collect(prices.adjudicate(book, adj).select("drug_id", "pharmacy_id", "group_id")),
                 key=repr)
    # pharmacy 6 is pending (no answer); the placeholder gets blank codes
    assert got == sorted([(1, 5, "G"), (2, None, None)], key=repr)


def info_body(**over):
    concept = {
        "selected_index": 1,
        "description": "<p>x</p>",
        "drug_class": {"name": "C"},
        "subtitles": {"words": [{"label": "(s)"}, {"label": "t"}]},
        "choices": [
            {"id": 10, "schedule": 1, "display_info": {"has_images": True},
             "image_transparent": {"src": "u0"}},
            {"id": 11, "schedule": 2, "display_info": {"has_images": True},
             "image_transparent": {"src": "u1"}},
        ],
    }
    concept.update(over)
    return {"data": {"drugConcept": concept}}


def test_info_selected_choice_and_nulls(spark):
    no_img = info_body()
    no_img["data"]["drugConcept"]["choices"][1]["display_info"]["has_images"] = False
    rows = [
        info_row(1, info_body(), name="A"),
        info_row(2, no_img, name="B"),
        info_row(3, info_body(drug_class=None, subtitles={"words": []}), name="C"),
        info_row(4, info_body(selected_index=5), name="D"),
        info_row(5, {"errors": [{"message": "first"}, {"message": "second"}],
                     "data": info_body()["data"]}, name="E"),
        info_row(6, {"data": {"drugConcept": None}}, name="F"),
    ]
    df = table(spark, "info_responses", rows)
    got = sorted(collect(catalog.drug_info(df)))
    assert got == [
        ("A", 11, "C", "(s)", 2, "x", "u1"),
        ("B", 11, "C", "(s)", 2, "x", None),
        ("C", 11, None, None, 2, "x", "u1"),
    ]
    assert collect(catalog.response_errors(df)) == [("E", True, "first")]
    assert sorted(r[0] for r in catalog.info_dead_letters(df).collect()) == ["D", "F"]


def combo_body(equivalents, display="Name", coupon=True):
    if not coupon:
        return {"data": {"coupon": None}}
    text = equivalents if isinstance(equivalents, str) else json.dumps(equivalents)
    return {"data": {"coupon": {"adjudication_info": None, "_analytics": {"drug_detail": {
        "display": display, "drug_equivalents": text}}}}}


def entry(forms, form_sort, generic="generic"):
    return {"generic": generic, "form_sort": form_sort, "forms": {
        f: {"dosage_sort": [], "dosages": {d: {"drug_id": i, "quantities": q}
                                           for d, (i, q) in dosages.items()}}
        for f, dosages in forms.items()}}


def test_combos_entry_lookup_and_rows(spark):
    e1 = entry({"tab": {"5mg": (100, [30, 30, 90]), "1mg": (101, [])}, "gel": {"2%": (102, [1])}},
               ["tab", "gel"])
    # Keys equal but for case: the last one wins; the request name matches ignoring case.
    doc_case = '{"abc": ' + json.dumps(entry({"x": {"d": (1, [1])}}, ["x"])) + ', "ABC": ' + \
        json.dumps(entry({"y": {"d": (2, [2])}}, ["y"])) + "}"
    rows = [
        combo_row(1, combo_body({"Name": e1, "Other": entry({}, [])}), drug_id=1, name="Name"),
        combo_row(2, combo_body(doc_case), drug_id=2, name="Abc"),
        combo_row(3, combo_body({"Shown": e1}, display="shown"), drug_id=3, name="Missing"),
        combo_row(4, combo_body({}, coupon=False), drug_id=4, name="N"),
        combo_row(5, combo_body({"N": entry({"tab": {"d": (1, [1])}}, ["tab", "gone"])}), drug_id=5,
                  name="N"),
        # Deliberately broken equivalents text, made up for the test.
        combo_row(6, combo_body("{not json"), drug_id=6, name="N"),
        combo_row(7, combo_body({"zzz": e1}, display=None), drug_id=7, name="N"),
        combo_row(8, combo_body({"N": entry({"tab": {"d": (9, [1])}, "extra": {"e": (8, [2])}},
                                           ["tab"])}), drug_id=8, name="N"),
    ]
    df = table(spark, "combo_responses", rows)
    got = sorted(collect(catalog.flatten_combos(df)), key=repr)
    want = [
        (1, 100, "Name", "generic", "tab", "5mg", (30, 30, 90), 0, 0),
        (1, 101, "Name", "generic", "tab", "1mg", (), 0, 1),
        (1, 102, "Name", "generic", "gel", "2%", (1,), 1, 0),
        (2, 2, "Abc", "generic", "y", "d", (2,), 0, 0),
        (3, 100, "Missing", "generic", "tab", "5mg", (30, 30, 90), 0, 0),
        (3, 101, "Missing", "generic", "tab", "1mg", (), 0, 1),
        (3, 102, "Missing", "generic", "gel", "2%", (1,), 1, 0),
        (8, 9, "N", "generic", "tab", "d", (1,), 0, 0),
    ]
    assert got == sorted(want, key=repr)
    dead = sorted(r[0] for r in catalog.combo_dead_letters(df).collect())
    assert dead == [5, 6, 7]
    exploded = catalog.combos_exploded(df).where("concept_id = 1")
    got_q = sorted(collect(exploded.select("dosage", "qty", "qty_pos")), key=repr)
    assert got_q == sorted([("5mg", 30, 0), ("5mg", 30, 1), ("5mg", 90, 2), ("1mg", None, None),
                            ("2%", 1, 0)], key=repr)

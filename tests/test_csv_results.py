"""Importing the CSV result files of a crawl. All rows are made up for the tests."""

import os

import pytest
from helpers import collect
from pricebook.plans.stage_io import import_csv_results

INFOS = (
    "drug_name,drug_id,drug_class,sub_name,schedule,description,image_url\n"
    'Abel,1,"Class, one",,2,"two\nlines, a ""quote""\r\nand more ",https://s.test/a.png\n'
    'Gone,True,"not found,\ntry later"\n'
    " Spaced ,,,,,  ,\n"
    ",True,\n"
    "Abel,1,True,,,,\n"
)
FILES = {
    "infos": INFOS,
    "combos": "concept_id,drug_id,drug_name,generic_status,form,dosage,qtys,form_pos,dosage_pos\n"
    '1,10,Abel,,Tablet,"1,5 mg","[30, None, 90]",0,0\n1,11,Abel,GENERIC,Tablet,2 mg,[],0,1\n1,12,Abel,,Gel,,,1,0\n',
    "prices": "drug_id,drug_name,qty,pharmacy_id,pharmacy_name,type,price,result_pos,offer_pos\n"
    "10,Abel,30,3.0,Shop,CASH,9.20,0,1\n10,Abel,90,,,COUPON,No Price Found,,\n",
    "adj": "drug_name,drug_id,qty,pharmacy_id,group_id,bin,pcn,type\nAbel,10,30,3.0,G1,009031,,COUPON\n",
}


def write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_files_become_typed_tables(spark, scratch_dir):
    write(scratch_dir, FILES)
    got = import_csv_results(spark, scratch_dir, f"{scratch_dir}/tables")
    whole = ("Abel", False, None, 1, "Class, one", None, 2, 'two\nlines, a "quote"\r\nand more ', "https://s.test/a.png")
    empty = (None,) * 5
    assert sorted(collect(got), key=repr) == sorted(
        [
            whole,
            ("Gone", True, "not found,\ntry later", None, *empty),
            (" Spaced ", False, None, None, None, None, None, "  ", None),
            ("", True, None, None, *empty),
            ("Abel", False, None, 1, "True", *empty[1:]),
        ],
        key=repr,
    )
    table = {name: collect(spark.read.parquet(f"{scratch_dir}/tables/{name}")) for name in ["info", "info_errors", "combos", "prices", "adj"]}
    assert len(table["info"]) == 3 and sorted(table["info_errors"], key=repr) == [("", True, None), ("Gone", True, "not found,\ntry later")]
    assert table["combos"] == [
        (1, 10, "Abel", None, "Tablet", "1,5 mg", (30, None, 90), 0, 0),
        (1, 11, "Abel", "GENERIC", "Tablet", "2 mg", (), 0, 1),
        (1, 12, "Abel", None, "Gel", None, None, 1, 0),
    ]
    assert table["prices"] == [
        (10, "Abel", 30, 3, "Shop", "CASH", 9.2, None, 0, 1),
        (10, "Abel", 90, None, None, "COUPON", None, "No Price Found", None, None),
    ]
    assert table["adj"] == [("Abel", 10, 30, 3, "G1", "009031", None, "COUPON")]


@pytest.mark.parametrize(
    "name, row",
    [("infos", "Abel,1,too few\n"), ("infos", "Abel,x,,,,,\n"), ("combos", "1,1,Abel,,,,30,0,0\n"), ("prices", "1,Abel,30,three,,CASH,1,0,0\n")],
)
def test_unreadable_rows_stop_the_import(spark, scratch_dir, name, row):
    write(scratch_dir, FILES | {name: FILES[name] + row})
    with pytest.raises(Exception, match="not a|CAST_INVALID_INPUT"):
        import_csv_results(spark, scratch_dir, f"{scratch_dir}/tables")


def test_missing_file_is_an_error(spark, scratch_dir):
    write(scratch_dir, {k: v for k, v in FILES.items() if k != "adj"})
    with pytest.raises(FileNotFoundError):
        import_csv_results(spark, scratch_dir, f"{scratch_dir}/tables")

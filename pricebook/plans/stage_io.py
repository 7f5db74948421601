"""Jobs on CSV files: unite a folder of exports, import the result files of earlier crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.operators import csv_results
from pricebook.schemas import ADJ_CSV, COMBO_CSV, INFO_COLUMNS, INFO_ERROR_COLUMNS, PRICE_CSV
from pricebook.session import new_run_dir
from pricebook.sources.stage_files import read_mixed_csv, read_stage_csv, save_table, union_csv_directory


def unite_csv_folder(
    spark: SparkSession, folder: str, schema: str | StructType, out_path: str
) -> DataFrame:
    """Read every CSV file directly in ``folder`` (columns aligned by header name,
    duplicates kept) and write the united table to ``out_path``."""
    return save_table(union_csv_directory(spark, folder, schema), out_path)


def import_csv_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Move the result files of a crawl that wrote CSV into typed tables.

    ``folder`` holds infos.csv, combos.csv, prices.csv and adj.csv, each a file or a folder
    of part files. Writes the tables info, info_errors, combos, prices and adj. Returns one
    row per row of the infos file, error rows marked. Empty text becomes null, but for
    drug names; other text is kept as it is.
    """
    out = out_dir or new_run_dir(spark, "import_csv_results")
    for name, schema, typed in [
        ("combos", COMBO_CSV, csv_results.combo_rows),
        ("prices", PRICE_CSV, csv_results.price_rows),
        ("adj", ADJ_CSV, csv_results.adjudication_rows),
    ]:
        save_table(typed(read_stage_csv(spark, f"{folder}/{name}.csv", schema)), f"{out}/{name}")
    mixed = read_mixed_csv(spark, f"{folder}/infos.csv", INFO_COLUMNS)
    infos = save_table(csv_results.info_rows(mixed), f"{out}/infos_file")
    save_table(infos.where("not error").select(*INFO_COLUMNS), f"{out}/info")
    save_table(infos.where("error").select(*INFO_ERROR_COLUMNS), f"{out}/info_errors")
    return infos

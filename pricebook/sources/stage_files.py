"""Stage tables as files: fixed-type CSV reads, CSV folder unions, appends, versions.

Stage tables are exchanged as header CSV at the edges (as spreadsheets and the
crawler expect) and kept as Parquet inside. Types are always declared, never
inferred, so code-like text such as a BIN '009031' stays text.
"""

from __future__ import annotations

import csv
import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',  # quotes inside quoted fields are doubled
    "multiLine": "true",  # names and descriptions may span lines
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",  # names keep their outer spaces
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Files directly in ``folder`` (not recursive) whose name ends with ``suffix``."""
    fs, hpath = _jvm_path(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        if status.isFile() and status.getPath().getName().endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def write_stage_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a stage table as header CSV; null as an empty field, quotes doubled."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_stage_csv(
    spark: SparkSession, path: str, schema: str | StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a header CSV stage table with fixed types; a missing path is an error.

    A file must hold the columns in the order of ``schema``; ``union_csv_directory``
    reads files that order them differently. Fields may span lines, so Spark reads each
    file in one task: keep large tables in many files.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stage table not found: {path}")
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
    df = reader.schema(struct).csv(path)
    return df.select(*(columns or struct.fieldNames()))


def read_mixed_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a header CSV whose rows may have fewer fields than its header, all as text.

    Missing and empty fields are null. ``odd_row`` holds the text of a row whose number of
    fields differs from the header's, and is null on whole rows.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"stage table not found: {path}")
    schema = ", ".join(f"`{c}` string" for c in [*columns, "odd_row"])
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "odd_row"}
    return spark.read.options(**options).schema(schema).csv(path).select(*columns, "odd_row")


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first line of a CSV file, read on the driver without a job."""
    fs, hpath = _jvm_path(spark, path)
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        first = reader.readLine()
    finally:
        reader.close()
    if first is None:
        return []
    return next(csv.reader([first.lstrip("\ufeff")]))


def union_csv_directory(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """All ``*.csv`` files directly in ``folder``, aligned by column name.

    Files are grouped by header; each group is one scan, and the groups are
    united by name with missing columns as null. Duplicates are kept and
    subfolders are ignored. Only the first line of each file is read on the driver.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {f.name: f.dataType for f in struct.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in list_files(spark, folder, ".csv"):
        groups.setdefault(tuple(_header(spark, path)), []).append(path)
    parts = []
    for header, paths in groups.items():
        file_schema = StructType.fromDDL(
            ", ".join(f"`{c}` {types[c].simpleString() if c in types else 'string'}" for c in header)
        )
        df = spark.read.options(**CSV_OPTIONS).schema(file_schema).csv(paths)
        parts.append(df.select([F.col(f"`{c}`") for c in header if c in types]))
    if not parts:
        return spark.createDataFrame([], struct)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    for name in struct.fieldNames():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(types[name]))
    return out.select([F.col(n).cast(types[n]) for n in struct.fieldNames()])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    Later steps then start from committed files instead of the lineage that
    produced them. An existing path is an error, never overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet stage table without touching earlier files."""
    df.write.mode("append").parquet(path)


# ---------------------------------------------------------------- versioned tables

def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` atomically: write a temporary sibling, then rename it."""
    fs, hpath = _jvm_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    stream = fs.open(hpath)
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the version readers should use: the newest pointer file's target."""
    pointers_dir = f"{table_dir}/_pointers"
    if not path_exists(spark, pointers_dir):
        return None
    pointers = list_files(spark, pointers_dir, ".json")
    if not pointers:
        return None
    return json.loads(read_text(spark, pointers[-1]))["path"]


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of a table and switch readers to it in one step.

    The data goes to a fresh folder first; only after that write committed does a
    new pointer file appear (an atomic rename). Pointer names sort by time, and
    readers follow the newest. Earlier versions are never overwritten, so readers
    of the previous version are not disturbed.
    """
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    version = f"{table_dir}/v-{stamp}"
    df.write.mode("errorifexists").parquet(version)
    write_new_file(spark, f"{table_dir}/_pointers/{stamp}.json", json.dumps({"path": version}))
    return version


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no version of {table_dir} has been written")
    return spark.read.parquet(path)

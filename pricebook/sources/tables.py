"""Reading landed tables.

A landing folder holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of part files). Reads select the declared columns with their
declared types, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricebook.schemas import LANDED


def landed_schema(name: str) -> StructType:
    return StructType.fromDDL(LANDED[name])


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landed table with its declared columns and types.

    The declared schema is given to the reader, so landed times are read as UTC in any
    session time zone. Scan partitions follow the files. Where a landing folder holds
    one large file per table, set ``spark.pricebook.landingPartitions`` to spread its
    rows over so many tasks before bodies are parsed; it is off by default.
    """
    df = spark.read.schema(landed_schema(name)).parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df


PARTITIONS_CONF = "spark.pricebook.landingPartitions"


@dataclass(frozen=True)
class Landing:
    """Handle on a landing folder; each property is a lazy DataFrame."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.path, name)

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def info_responses(self) -> DataFrame:
        return self.table("info_responses")

    @property
    def combo_responses(self) -> DataFrame:
        return self.table("combo_responses")

    @property
    def price_responses(self) -> DataFrame:
        return self.table("price_responses")

    @property
    def adj_responses(self) -> DataFrame:
        return self.table("adj_responses")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @property
    def image_blobs(self) -> DataFrame:
        return self.table("image_blobs")

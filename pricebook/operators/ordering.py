"""Order as data: gap-free row numbers without one-task windows.

A window over a whole crawler run puts the run into one task, and one run can hold
a third of all rows. ``number_rows`` instead numbers rows inside range buckets of
the ordering (many tasks) and adds each bucket's offset, computed from a small
table of per-bucket counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a seq range bucket when numbering rows by seq.
SEQ_BUCKET = 1 << 12


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    name: str = "row_no",
    coarse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``name``: 1-based, gap-free position of each row within ``partition_by``.

    ``bucket`` must not decrease along ``order_by`` (for instance ``seq div 4096``
    when the order starts with seq). Rows are numbered within (partition, bucket)
    groups, then shifted by the number of rows in earlier buckets of the
    partition. Only the small table of per-bucket counts is windowed.

    When buckets are many (one per request key, say), pass ``coarse``: a
    function of the bucket column that does not decrease along it. Offsets are
    then computed in two levels, coarse groups over one small window and buckets
    within each coarse group in parallel, so no task holds all bucket counts.
    """
    part = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    if coarse is None:
        before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = counts.select(
            *part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
        )
    else:
        counts = counts.withColumn("_coarse", coarse(F.col("_bucket")))
        totals = counts.groupBy(*part, "_coarse").agg(F.sum("_n").alias("_cn"))
        before_coarse = Window.partitionBy(*part).orderBy("_coarse").rowsBetween(
            Window.unboundedPreceding, -1
        )
        coarse_off = totals.select(
            *part, "_coarse", F.coalesce(F.sum("_cn").over(before_coarse), F.lit(0)).alias("_co")
        )
        within = Window.partitionBy(*part, "_coarse").orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1
        )
        fine = counts.select(
            *part, "_coarse", "_bucket",
            F.coalesce(F.sum("_n").over(within), F.lit(0)).alias("_fo"),
        )
        offsets = fine.join(coarse_off, _null_safe(fine, coarse_off, [*part, "_coarse"])).select(
            *[fine[c] for c in part], fine["_bucket"], (F.col("_co") + F.col("_fo")).alias("_offset")
        )
    local = Window.partitionBy(*part, "_bucket").orderBy(*order_by)
    numbered = b.withColumn("_local", F.row_number().over(local))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in part + ["_bucket", "_offset"]])
    cond = F.lit(True)
    for c in part + ["_bucket"]:
        cond = cond & numbered[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = numbered.join(offsets, cond, "inner")
    out = joined.withColumn(name, (F.col("_local") + F.col("_o__offset")).cast("bigint"))
    return out.drop("_bucket", "_local", *[f"_o_{c}" for c in part + ["_bucket", "_offset"]])


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def seq_bucket(col: str | Column, width: int = SEQ_BUCKET) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("bigint")


def batch_of(rank: Column, size: int = 100) -> Column:
    """0-based batch number of a 1-based rank: every batch holds ``size`` rows."""
    return F.floor((rank - F.lit(1)) / F.lit(size)).cast("bigint")

"""The cheapest way to buy a quantity as one fill or several smaller ones."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from math import gcd

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAYS = "drug_id bigint, drug_name string, qty bigint, price bigint, best_total bigint, fills array<bigint>"


def cheapest_ways(fills: dict[int, int]) -> dict[int, tuple[int, list[int]]]:
    """For each quantity with a price: the least total of fills that add up to it, and these fills.

    Of equal totals the one with the fewest fills wins. Quantities are gone through in
    steps of their greatest common divisor, each built on the smaller ones.
    """
    step = gcd(*fills)
    best: dict[int, tuple[int, int, int]] = {0: (0, 0, 0)}
    for total in range(step, max(fills) + 1, step):
        ways = [(best[total - q][0] + price, best[total - q][1] + 1, q) for q, price in fills.items() if total - q in best]
        if ways:
            best[total] = min(ways)
    found = {}
    for qty in fills:
        left, used = qty, []
        while left:
            used.append(best[left][2])
            left -= used[-1]
        found[qty] = best[qty][0], used
    return found


def refills(prices: DataFrame) -> DataFrame:
    """Best way to buy each (drug_id, drug_name, qty) with a ``price``; one row per fill price.

    A drug has few quantities, so its fill prices are one short list.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for drug in batch.to_pylist():
                fills = {f["qty"]: f["price"] for f in drug["fills"]}
                for qty, (total, used) in cheapest_ways(fills).items():
                    rows.append((drug["drug_id"], drug["drug_name"], qty, fills[qty], total, used))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["drug_id", "drug_name", "qty", "price", "best_total", "fills"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    cents = (F.col("price") * 100).cast("bigint").alias("price")
    drugs = prices.groupBy("drug_id", "drug_name").agg(F.sort_array(F.collect_list(F.struct("qty", cents))).alias("fills"))
    money = lambda c: (c / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")
    return drugs.mapInArrow(run, WAYS).select(
        "drug_id", "drug_name", "qty",
        money(F.col("price")).alias("price"), money(F.col("best_total")).alias("best_total"),
        F.size("fills").cast("bigint").alias("n_fills"), "fills", money(F.col("price") - F.col("best_total")).alias("saving"),
    )

"""Exact nearest vectors by inner product, pruned with statistics of vector segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Vectors of one block; queries and candidates meet block by block.
BLOCK = 2048
#: Segments per vector, coarse to fine.
LEVELS = (1, 4, 16)
EXACT_FLOAT = 2.0**52


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, scaled by the root of a segment's length.

    The inner product of two such rows is at least that of the vectors: within a
    segment, the means account for their part exactly and the deviations bound the
    rest. With the lengths of both vectors it is a lower bound of their distance.
    """
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * r for p, r in zip(parts, root)]
    return np.stack(means + [p.std(axis=1) * r for p, r in zip(parts, root)], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of ``a`` with all rows of ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < EXACT_FLOAT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query, candidate, score) with each query's ``k`` best candidates of a block, ties to the smaller id.

    Both sides are integer vectors; ``ids`` is sorted. Exact scores of a first few
    candidates give each query a bound to beat. Statistics of ever finer segments then
    drop the candidates that cannot reach it for any query still in question.
    """
    seeds = np.linspace(0, len(ids) - 1, min(len(ids), 4 * k), dtype=np.int64)
    seeds = np.unique(seeds)
    scores = products(queries, vectors[seeds])
    scores = np.where(query_ids[:, None] == ids[seeds], np.iinfo(np.int64).min, scores)
    bound = np.full(len(queries), -np.inf)
    if len(seeds) > k:
        bound = np.partition(scores, len(seeds) - k, axis=1)[:, len(seeds) - k].astype(float)
    alive = np.ones((len(queries), len(ids)), bool)
    for segments in LEVELS:
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        limit = segment_statistics(queries[rows], segments) @ segment_statistics(vectors[columns], segments).T
        slack = 1e-9 * np.abs(limit) + 1e-6
        alive[np.ix_(rows, columns)] &= limit + slack >= bound[rows, None]
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    scores = products(queries[rows], vectors[columns])
    alive = alive[np.ix_(rows, columns)] & (query_ids[rows, None] != ids[columns])
    for i, row in enumerate(rows):
        left = np.flatnonzero(alive[i])
        top = left[np.argsort(-scores[i, left], kind="stable")[:k]]
        yield np.full(len(top), query_ids[row]), ids[columns[top]], scores[i, top]


def in_blocks(vectors: DataFrame, name: str) -> DataFrame:
    """Gather vectors of equal length into rows of about ``BLOCK`` each: dim, block, ids, values."""
    sizes = vectors.groupBy("dim").count().select("dim", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    dealt = vectors.join(sizes, "dim").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    rows = dealt.groupBy("dim", "block", "blocks").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("rows"))
    return rows.select("dim", F.col("block").alias(f"{name}_block"), F.col("blocks").alias(f"{name}_blocks"), F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_values"))


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, among all other rows.

    ``vectors`` has id and vector (an array of longs); ``is_query`` tells the queries.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller id. Vectors
    of different lengths are not compared, rows without id or vector are left out, and
    fewer than ``k`` other vectors give fewer rows. Repeated ids count as one vector
    each; a query never finds its own id. Queries and vectors are gathered into blocks
    of bounded size, and each task compares one block of queries with one of vectors.
    """
    usable = vectors.where("id is not null and vector is not null").withColumn("dim", F.size("vector"))
    blocks = in_blocks(usable, "vector")
    queries = in_blocks(usable.where(is_query), "query")
    asked = queries.select("dim", F.col("query_blocks").alias("n")).distinct()
    met = blocks.join(asked, "dim").withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = {n: batch.column(n)[i].values.to_numpy() for n in ("query_ids", "query_values", "vector_ids", "vector_values")}
                dim = batch.column("dim")[i].as_py()
                if not dim:
                    part["query_values"] = np.zeros(len(part["query_ids"]), np.int64)
                    part["vector_values"] = np.zeros(len(part["vector_ids"]), np.int64)
                found = best_of_block(
                    part["query_values"].reshape(-1, max(1, dim)), part["query_ids"],
                    part["vector_values"].reshape(-1, max(1, dim)), part["vector_ids"], k,
                )
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    pairs = met.join(queries.drop("query_blocks"), ["dim", "query_block"]).repartition("dim", "query_block", "vector_block")
    best = pairs.select("dim", "query_ids", "query_values", "vector_ids", "vector_values").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column) -> Column:
    """Each component x as floor(256 x), for vectors whose components are all finite; else null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def embedding_neighbours(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    table = spark.read.parquet(f"{landing_dir}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").cast("bigint").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return exact_neighbours(vectors, F.col("id") % 50 == 0)

"""Exact search for the vectors with the highest inner products.

Vectors are summarised at several resolutions by the means and deviations of their segments,
which give a lower bound of the distance between two vectors and so an upper bound of their inner
product. For each query, candidates are sifted from the coarsest bounds to the finest, and only
those that may still be among the best are multiplied in full. Queries and candidates are packed
into blocks of bounded size; every block of queries meets every block of candidates once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.session import table_path

SEGMENTS = (4, 16)


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of about ``rows`` vectors: (block, ids, width, data)."""
    blocks = max(1, -(-vectors.count() // rows))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, frame["vector"]))
        table = np.zeros((len(frame), width))
        for row, vector in zip(table, frame["vector"], strict=True):
            row[:len(vector)] = vector
        return pd.DataFrame({"block": [frame["block"].iloc[0]], "ids": [frame["vec_id"].to_numpy()],
                             "width": [width], "data": [table.tobytes()]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .groupBy("block").applyInPandas(join, "block long, ids array<long>, width int, data binary"))


def segment_statistics(table: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the product of two rows is
    never below the product of the vectors."""
    parts = np.pad(table, ((0, 0), (0, -table.shape[1] % segments))).reshape(len(table), segments, -1)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * np.sqrt(parts.shape[2])


def best_products(queries: np.ndarray, query_ids: np.ndarray, table: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, products) of each query's k best rows, ties to smaller ids; its own is left out."""
    levels = [(segment_statistics(queries, s), segment_statistics(table, s)) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1).max() * np.linalg.norm(table, axis=1).max())
    coarse = levels[0][0] @ levels[0][1].T + slack
    for i, own in enumerate(query_ids):
        bounds = np.where(ids == own, -np.inf, coarse[i])
        first = np.argpartition(-bounds, min(k, len(ids) - 1))[:k]
        first = first[bounds[first] > -np.inf]
        least = np.sort(table[first] @ queries[i])[0] if len(first) == k else -np.inf
        left = np.flatnonzero((bounds >= least) & (ids != own))
        for query_level, table_level in levels[1:]:
            left = left[table_level[left] @ query_level[i] + slack >= least]
        products = table[left] @ queries[i]
        order = np.lexsort((ids[left], -products))[:k]
        yield own, ids[left][order], products[order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192,
                 query_rows: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` its k highest inner products.

    Both tables hold vec_id and ``vector``, an array of whole numbers; shorter vectors are
    filled up with 0. Products are exact up to 2**53. Rows are compared by vec_id, of which
    each should occur once; a query's own id is never its result.
    """
    packed = pack(queries, query_rows).select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
        F.col("width").alias("query_width"), F.col("data").alias("query_data"))
    blocks = max(1, -(-queries.count() // query_rows))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    met = pack(vectors, block_rows).withColumn("query_block", every).join(packed, "query_block")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                width = min(row.width, row.query_width)  # what is beyond meets zeros
                table = np.frombuffer(row.data).reshape(-1, row.width)[:, :width]
                asked = np.frombuffer(row.query_data).reshape(-1, row.query_width)[:, :width]
                for query, ids, products in best_products(asked, row.query_ids, table, row.ids, k):
                    yield pd.DataFrame({"query_id": query, "vec_id": ids, "score": products.astype(np.int64)})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with whole components floor(scale * x), one row for each id.

    Rows with a null id or vector, an empty one, or a component that is null or not finite are
    left out. Of rows that repeat an id, the smallest vector counts.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every id divisible by 50."""
    vectors = scaled_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)

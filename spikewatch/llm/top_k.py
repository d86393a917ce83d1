"""Exact nearest vectors by inner product, from sorted lists with score bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_AT_ONCE = 2048
QUERIES_AT_ONCE = 16384
LEAST_BLOCKS = 16
FIRST_PART = 8


class SortedLists:
    """One list for each dimension of a block of vectors: its rows by ascending component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rising = np.argsort(vectors, axis=0, kind="stable").T
        self.rows = np.stack([rising, rising[:, ::-1]])  # from the low end, from the high end
        self.values = np.take_along_axis(vectors.T[None], self.rows, axis=2).astype(float)
        self.depth = max(1, len(vectors) // FIRST_PART)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that include the ``k`` highest inner products with ``query``, and their exact scores.

        Every list is read from the end where it adds most to the score. What a
        list adds to rows that it has not shown yet is at most its last value
        read, which bounds every row's score from above. The rows with the
        highest bounds are scored in full, which bounds the k-th best score from
        below. Reading stops when few rows can still reach that; these are scored in full.
        The next query starts with the depth that was enough for this one.
        """
        n = len(self.vectors)
        if n <= 4 * k:
            return np.arange(n), self.vectors @ query
        ends, lists = (query > 0).astype(int), np.arange(len(query))
        depth = self.depth
        weight = query.astype(float)[:, None]
        while True:
            seen = self.rows[ends, lists, :depth]
            added = self.values[ends, lists, :depth] * weight
            last = added[:, -1]
            above = last.sum() + np.bincount(seen.ravel(), (added - last[:, None]).ravel(), minlength=n)
            leaders = np.argpartition(above, n - k)[n - k:]
            enough = (self.vectors[leaders] @ query).min()
            left = np.flatnonzero(above >= enough)
            if len(left) <= n // 4 or depth == n:
                self.depth = depth
                return left, self.vectors[left] @ query
            depth = min(n, 2 * depth)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
            scale: int = 256) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` vectors with the highest inner product for each query.

    Components x count as floor(``scale`` * x), so scores are whole numbers
    and exact. Ties go to the smaller key. A query's own key is no result; with
    fewer other vectors than ``k``, all are returned.

    Blocks of queries meet blocks of vectors, and the best of each block are
    ranked at the end. Vectors that are null, empty or hold null or non-finite components take no
    part; shorter ones end in zeros. Repeated rows are ranked one by one. Empty
    tables give no rows. Other columns are not used.
    """
    def whole(df: DataFrame) -> DataFrame:
        good = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return (df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & (F.size("v") > 0) & good)
                .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v")))

    held, asked = whole(vectors), whole(queries)
    blocks = max(LEAST_BLOCKS, math.ceil(held.count() / CANDIDATES_AT_ONCE))
    query_blocks = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
        lists = column.combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        out = np.zeros((len(lengths), width), dtype=np.int64)
        out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
        return out

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if block.num_rows and asking.num_rows:
            width = max(max(t.column("v").combine_chunks().value_lengths().to_numpy()) for t in (block, asking))
            ids = block.column("id").to_numpy()
            lists = SortedLists(matrix(block.column("v"), width))
            for query_id, query in zip(asking.column("id").to_numpy(), matrix(asking.column("v"), width)):
                own = int((ids == query_id).sum())
                rows, scores = lists.best(query, min(k + own, len(ids)))
                others = ids[rows] != query_id
                rows, scores = rows[others], scores[others]
                top = np.lexsort([ids[rows], -scores])[:k]
                for part, values in zip(found, (np.full(len(top), query_id), ids[rows[top]], scores[top])):
                    part.append(values)
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *part])) for part in found],
                        names=["query_id", "id", "score"])

    met = (dealt(held, "block", blocks, "asking", query_blocks).groupBy("block", "asking")
           .cogroup(dealt(asked, "asking", query_blocks, "block", blocks).groupBy("block", "asking"))
           .applyInArrow(search, "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))

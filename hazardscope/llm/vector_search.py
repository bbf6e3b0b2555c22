"""Exact search for the largest inner products, by bounds from segment statistics.

A vector cut into segments keeps of each its mean and deviation.  By the
Cauchy-Schwarz inequality the inner product of two segments of length L is at
most L * (mean * mean + deviation * deviation), which also bounds their distance
from below.  Few long segments give a cheap bound, more and shorter ones a
closer one.  Each query drops every vector whose bound is under the k-th best
product found so far, level by level, and the rest are computed exactly.  Where
the first bounds leave much of a block, one matrix product gives what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (4, 16)
BLOCK_ROWS, QUERY_ROWS, CHUNK_QUERIES = 4096, 1024, 64
ROWS_PER_SLOT = 65_536
#: From this share of remaining pairs on, a matrix product of all is faster than closer bounds and single products.
DENSE = 0.1

BLOCK = "ids binary, vectors binary, width int"


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (id, vector) in blocks of up to ``rows`` vectors of one width; unusable vectors are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list] = {}
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i is not None and v.is_valid and not (values := v.values).null_count:
                    x = values.to_numpy(zero_copy_only=False)
                    if np.isfinite(x).all():
                        groups.setdefault(len(x), []).append((i, x))
            out = [(np.array([i for i, _ in part], np.int64).tobytes(), np.stack([x for _, x in part]).tobytes(), width)
                   for width, found in groups.items() for k in range(0, len(found), rows) if (part := found[k:k + rows])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.binary()),
                 pa.array([r[2] for r in out], pa.int32())], names=["ids", "vectors", "width"])

    return vectors.mapInArrow(pack, BLOCK)


def statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that a plain product of two gives the bound."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    length = np.diff(edges)
    mean = np.add.reduceat(x, edges[:-1], axis=1) / length
    square = np.add.reduceat(x * x, edges[:-1], axis=1) / length
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.hstack([mean, spread]) * np.sqrt(np.tile(length, 2))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, row of the vector, product) of each query's ``k`` best in a block, ties to smaller ids."""
    levels = [(statistics(queries, s), statistics(vectors, s)) for s in LEVELS]
    found = []
    for start in range(0, len(queries), CHUNK_QUERIES):
        q = slice(start, start + CHUNK_QUERIES)
        bound = levels[0][0][q] @ levels[0][1].T
        slack = 1e-6 * (1 + np.abs(bound).max(axis=1))
        own = query_ids[q, None] == ids[None, :]
        bound[own] = -np.inf
        seeds = np.argpartition(-bound, min(k, len(ids)) - 1, axis=1)[:, :k]
        exact = np.einsum("qd,qsd->qs", queries[q], vectors[seeds])
        exact[np.take_along_axis(own, seeds, 1)] = -np.inf
        least = exact.min(axis=1) if len(ids) > k else np.full(len(exact), -np.inf)
        left = (bound + slack[:, None] >= least[:, None]) & ~own
        if left.mean() > DENSE:
            products = np.where(left, queries[q] @ vectors.T, -np.inf)
            last = min(k, len(ids)) - 1
            at, row = np.nonzero((products >= -np.partition(-products, last, axis=1)[:, last, None]) & left)
            product = products[at, row]
        else:
            at, row = np.nonzero(left)
            for of_query, of_vector in levels[1:]:
                closer = np.einsum("nd,nd->n", of_query[q][at], of_vector[row]) + slack[at] >= least[at]
                at, row = at[closer], row[closer]
            product = np.einsum("nd,nd->n", queries[q][at], vectors[row])
        order = np.lexsort((ids[row], -product, at))
        at, row, product = at[order], row[order], product[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        best = place < k
        found.append((at[best] + start, row[best], product[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` vectors of the largest inner product.

    Both tables hold (id, array of whole numbers as double); a query does not
    find vectors of its own id, and vectors of another length don't match.  Rows
    without an id, and vectors that are null or hold null or non-finite values,
    take no part.  Ties go to smaller ids.  Rows of ``queries`` with the same id
    are one query, by the smallest of their usable vectors; repeated rows of
    ``vectors`` are found one by one.
    """
    name, vector = queries.columns
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    queries = queries.where(usable).groupBy(name).agg(F.min(vector).alias(vector))
    spark = vectors.sparkSession
    slots = max(2 * spark.sparkContext.defaultParallelism, vectors.count() // ROWS_PER_SLOT)
    blocks = packed(vectors, BLOCK_ROWS).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = packed(queries, QUERY_ROWS).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "width",
        F.explode(F.expr(f"sequence(0L, {slots - 1}L)")).alias("slot"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                x, q = (np.frombuffer(row[c]).reshape(-1, row["width"]) for c in ("vectors", "queries"))
                at, found, product = best_in_block(q, query_ids, x, ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[at]), pa.array(ids[found]),
                                                  pa.array(product.astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

    pairs = blocks.join(asked, ["slot", "width"]).select("ids", "vectors", "query_ids", "queries", "width")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

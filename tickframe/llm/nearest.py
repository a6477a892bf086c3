"""Exact top-k search by inner product with a pivot table.

Distances from every vector to a set of pivots are computed once. By the triangle
inequality they bound how near a candidate can be to a query, and so how high its
inner product can get. Candidates are scored in the order of that bound until it
falls below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import written

PIVOTS = 32
PIVOT_SAMPLE = 512
BLOCK = 4096


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; NULL if one is NULL, NaN or infinite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of longs; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = vectors.astype(np.float64), pivots.astype(np.float64)
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(1) for p in pivots], 1)) if len(pivots) else np.zeros((len(vectors), 0))


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other: each the farthest from those before it."""
    chosen = [0] if len(sample) else []
    nearest = np.full(len(sample), np.inf)
    while chosen and len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def best_in_block(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of a block; ``bounds`` has the
    highest inner product each can reach."""
    order = np.argsort(-bounds, kind="stable")
    found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(order), 128):
        if len(found) == k and bounds[order[at]] < found[-1]:
            break
        chunk = order[at : at + 128]
        chunk = chunk[ids[chunk] != own_id]
        found_ids = np.concatenate([found_ids, ids[chunk]])
        found = np.concatenate([found, vectors[chunk] @ query])
        best = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[best], found[best]
    return found_ids, found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have vec_id (long) and embedding (array of longs). Rows where
    either is NULL take no part, nor does a vector against a query of its own id.
    Vectors of different lengths are compared as if filled up with zeros. Equal
    scores rank the smaller vec_id first; of queries that repeat an id one counts,
    while a repeated vector counts as often as it occurs. Returns query_id, rank
    (from 1), vec_id and score (long; exact while it fits).

    Vectors and queries are packed into blocks, and every block of one meets every
    block of the other, spread over ``slots`` so that no task holds more than two.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and embedding is not null"
    vectors = vectors.where(usable).select("vec_id", "embedding")
    queries = queries.where(usable).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    width = max(1, vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 0)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()
    pivots = choose_pivots(_matrix(sample.column("embedding").combine_chunks(), width) if len(sample) else np.zeros((0, width), np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                rows = _matrix(pa.concat_arrays([part.column("embedding")]), width)
                own = [part.column("vec_id").to_numpy().tobytes(), rows.tobytes(), _distances(rows, pivots).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in own], ["ids", "rows", "distances"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                asked, rows = (np.frombuffer(row[c], np.int64).reshape(-1, width) for c in ("query_rows", "rows"))
                to_queries, to_rows = (np.frombuffer(row[c]).reshape(len(n), -1) for c, n in (("query_distances", asked), ("distances", rows)))
                lengths = (rows.astype(np.float64) ** 2).sum(1)
                # Doubles multiply faster and are exact up to 2 ** 53.
                largest = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * width
                kind = np.float64 if largest < 2**53 else np.int64
                typed = rows.astype(kind)
                out = []
                for query_id, query, own in zip(query_ids.tolist(), asked.astype(kind), to_queries):
                    apart = np.zeros(len(rows))
                    for p in range(len(own)):
                        np.maximum(apart, np.abs(to_rows[:, p] - own[p]), out=apart)
                    total = lengths + float((query.astype(np.float64) ** 2).sum())
                    bounds = (total - apart**2) / 2 + total * 1e-9 + 1
                    best, scores = best_in_block(query, query_id, ids, typed, bounds, k)
                    out.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    packed = "ids binary, rows binary, distances binary"
    candidate_blocks = vectors.mapInArrow(pack, packed)
    query_blocks = written(queries.mapInArrow(pack, packed).withColumn("query_block", F.monotonically_increasing_id()), "queries")
    blocks = [r.query_block for r in query_blocks.select("query_block").collect()]
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    slots = 2 * spark.sparkContext.defaultParallelism
    every_slot = query_blocks.select("query_block", *(F.col(c).alias(f"query_{c}") for c in ("ids", "rows", "distances")), F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    every_query = candidate_blocks.select("*", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int").alias("slot"), F.explode(F.array(*map(F.lit, blocks))).alias("query_block"))
    found = every_query.join(every_slot, ["slot", "query_block"]).select("query_ids", "query_rows", "query_distances", "ids", "rows", "distances").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

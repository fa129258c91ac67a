"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions and put in order along a Hilbert curve, several times with
other projections and shifts.  Each order is cut into ranges of equal size; a query meets the
vectors of its own range and the neighbouring ones, and the nearest found on all curves are merged
by their exact distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from emporia.llm.hilbert import hilbert_index

AXES, AXIS_BITS = 8, 6
#: Low bits of a key that spread equal vectors over the order.
SPREAD_BITS = 15
#: The grid's width over that of the middle 98 % of vectors: six standard deviations of a normal distribution.
GRID_WIDTH = 1.29
#: Vectors in a range, at least, for each neighbour asked for; so a small table is one range, and no query
#: finds too few.
LEAST_RANGE = 40


@dataclass(frozen=True)
class SearchSettings:
    """More curves, fewer ranges and a longer reach find more neighbours and compare more vectors.  Where
    vectors hardly cluster, only windows that cover most of the table reach a high recall."""

    curves: int = 3
    ranges: int = 5
    reach: int = 1
    #: Vectors, and queries, that one task compares at a time.
    block_rows: int = 20_000
    seed: int = 7


def _usable(vector: Column, length: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


class _Curves:
    """The projections of all curves, scaled by percentiles, so that nearly all vectors lie in the grid
    and a few extremely long ones do not widen it."""

    def __init__(self, length: int, settings: SearchSettings):
        random = np.random.default_rng(settings.seed)
        axes = min(AXES, length)
        self.projections = [np.linalg.qr(random.normal(size=(length, length)))[0][:, :axes] for _ in range(settings.curves)]
        self.shifts = random.uniform(0, 1, size=(settings.curves, axes))
        self.middle = self.width = None

    def fit(self, vectors: DataFrame) -> None:
        def places(batches):
            for batch in batches:
                y = _matrix(batch.column(0)) @ np.hstack(self.projections)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(y.shape[1]), len(y))), pa.array(y.ravel())], names=["axis", "place"])

        found = (vectors.mapInArrow(places, "axis long, place double").groupBy("axis")
                 .agg(F.percentile_approx("place", [0.0, 0.01, 0.99, 1.0], 1000).alias("steps")).orderBy("axis").collect())
        least, low, high, most = np.array([r["steps"] for r in found]).T
        same = low == high
        low, high = np.where(same, least, low), np.where(same, most, high)
        width = np.maximum(GRID_WIDTH * (high - low), 1e-15)
        self.middle, self.width = (a.reshape(len(self.projections), -1) for a in ((low + high) / 2, width))

    def keys(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Each vector's place on every curve; equal vectors are spread by their ids."""
        cells, keys = 1 << AXIS_BITS, []
        for c, projection in enumerate(self.projections):
            place = ((vectors @ projection - self.middle[c]) / self.width[c] + 0.5) * (cells - 1) + self.shifts[c]
            spread = (ids.astype(np.uint64) + np.uint64(c)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPREAD_BITS)
            keys.append(hilbert_index(np.clip(place, 0, cells - 1), AXIS_BITS) << SPREAD_BITS | spread.astype(np.int64))
        return np.array(keys)


def _nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                      k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and distances of the ``k`` nearest other vectors of each query, ties to smaller ids."""
    owner, other, score = [], [], []
    repeated = len(np.unique(ids)) < len(ids)
    norms = (vectors ** 2).sum(1)
    for query, query_id in zip(queries, query_ids):
        squares = norms - 2 * (vectors @ query) + query @ query
        squares[ids == query_id] = np.inf
        count = min(k, int(np.isfinite(squares).sum()))
        if not count:
            continue
        last = np.inf if repeated else np.partition(squares, count - 1)[count - 1]
        near = np.flatnonzero(squares <= last + 1e-9 * (abs(last) + norms.max() + query @ query))
        near = near[ids[near] != query_id]
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))
        if repeated:
            best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])]
        best = best[:k]
        owner.append(np.full(len(best), query_id))
        other.append(ids[near][best])
        score.append(exact[best])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *owner]), np.concatenate([empty, *other]), np.concatenate([np.zeros(0), *score])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, settings: SearchSettings = SearchSettings(),
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_column`` and ``score`` (Euclidean distance) of the ``k`` nearest vectors
    found for each row that ``is_query`` selects, ties to smaller ids.

    Ids are integers.  Vectors that are null, zero, of an unusual length, or hold nulls or non-finite
    numbers take no part, nor do rows without an id.  Rows that repeat an id count as one vector at
    its least distance, and never as their own neighbour.
    """
    rows = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("id", T.LongType()), T.StructField("score", T.DoubleType())])
    size = rows.where(F.size("vector") > 0).agg(F.mode(F.size("vector"), deterministic=True), F.count("*"), F.count_if("query")).first()
    length, total, asked = size[0] or 0, size[1], size[2]
    rows = rows.where(_usable(F.col("vector"), length))
    curves = _Curves(max(length, 1), settings)
    if rows.isEmpty():
        found = vectors.sparkSession.createDataFrame([], schema)
    else:
        curves.fit(rows.select("vector"))
        found = _search(rows, curves, settings, k, schema, total, asked)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def _search(rows: DataFrame, curves: _Curves, settings: SearchSettings, k: int, schema: T.StructType, total: int,
            asked: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(list(curves.keys(_matrix(vectors), ids.to_numpy()).T), pa.list_(pa.int64()))

    keyed = rows.withColumn("keys", keys("vector", "id"))
    count = max(1, min(settings.ranges, total // (LEAST_RANGE * k)))
    steps = [i / count for i in range(1, count)]
    borders = ([()] * settings.curves if not steps else
               keyed.agg(*(F.percentile_approx(F.col("keys")[c], steps, 10_000) for c in range(settings.curves))).first())
    ranges = F.array(*(F.struct(F.lit(c).alias("curve"), sum(((F.col("keys")[c] > b).cast("int") for b in borders[c]), F.lit(0)).alias("range"))
                       for c in range(settings.curves)))
    # Every block of a range's vectors meets every block of its queries.
    in_range = count * settings.block_rows
    vector_blocks, query_blocks = -(-total // in_range), max(1, -(-asked * (2 * settings.reach + 1) // in_range))
    block, all_blocks = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = keyed.select("id", "vector", "query", F.explode(ranges).alias("place")).select("id", "vector", "query", "place.*")
    held = placed.select("curve", "range", block(vector_blocks).cast("int").alias("vectors"),
                         all_blocks(query_blocks).alias("queries"), "id", "vector")
    near = F.explode(F.sequence(F.col("range") - settings.reach, F.col("range") + settings.reach))
    posed = (placed.where("query").select("curve", near.alias("range"), block(query_blocks).cast("int").alias("queries"), "id", "vector")
             .select("curve", "range", all_blocks(vector_blocks).alias("vectors"), "queries", "id", "vector"))

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if vectors.num_rows and queries.num_rows:
            (v, i), (q, j) = ((_matrix(t["vector"].combine_chunks()), t["id"].to_numpy()) for t in (vectors, queries))
            found = _nearest_in_block(q, j, v, i, k)
        return pa.table([pa.array(c) for c in found], names=schema.names)

    group = ("curve", "range", "vectors", "queries")
    return held.groupBy(*group).cogroup(posed.groupBy(*group)).applyInArrow(compare, schema)

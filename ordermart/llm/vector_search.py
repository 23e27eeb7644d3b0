"""Exact top-k maximum inner product search using a pivot-distance index.

Indexed vectors are augmented with one extra coordinate so that they all have the same norm. A
higher inner product then means a smaller Euclidean distance, and the triangle inequality applies.

Each vector is assigned to its nearest pivot. A pivot's vectors are sorted by distance and bucketed
into annuli with a fixed row count, so skewed pivots get more annuli rather than larger ones.
A search starts in the innermost annulus of the query's nearest pivot and expands in steps. The
current k-th best hit defines the search radius, and annuli whose distance lower bound exceeds it
are pruned. The choice of pivots affects only pruning efficiency, never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.tables import deduplicate_by_id
from ordermart.operators.joins import lookup_join
from ordermart.operators.ranking import with_running_totals
from ordermart.sources.scratch import materialize

# Fraction of the search radius covered at each step. The radius shrinks as better hits are found.
RADIUS_STEPS = (1 / 64, 1 / 8, 1)
# Annuli per lane. A lane is a bucket of one pivot's annuli; (pivot, lane) is the query join key.
LANE_ANNULI = 32
QUERY_BLOCK_ROWS = 512
# Floating-point tolerance, relative to the vector norms, used to widen distance bounds.
TOLERANCE = 1e-6

HIT_SCHEMA = "query_id long, vec_id long, score double"
ANNULUS_SCHEMA = (
    "pivot int, annulus long, inner double, outer double, ids binary, vectors binary"
)
PROBE_SCHEMA = "pivot int, lane long, nearest double, farthest double, states binary, queries binary"

# Search state of one query for one pivot. The query scans annuli whose lower bound is in
# (searched, reach] and keeps only hits that rank ahead of (last_score, last_id).
QUERY_STATE_DTYPE = np.dtype(
    [("id", "<i8"), ("last_id", "<i8")]
    + [
        (name, "<f8")
        for name in ("last_score", "searched", "reach", "distance", "cell_bound")
    ]
)


@dataclass(frozen=True)
class LiftedSpace:
    """Augmented space: indexed vectors have norm `length`, and a query's extra coordinate is 0."""

    dimensions: int
    length: float
    pivots: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, truncated or zero-padded to the index dimensions."""
        lengths = vectors.value_lengths().to_numpy()
        rows = np.zeros((len(vectors), max(self.dimensions, lengths.max(initial=0))))
        rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        return np.ascontiguousarray(rows[:, : self.dimensions])

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Append the extra coordinate that gives all indexed vectors the same norm."""
        return np.column_stack(
            [rows, _safe_sqrt(self.length**2 - _squared_row_norms(rows))]
        )


@dataclass(frozen=True)
class PivotIndex:
    """Vector index holding the materialized `annuli` and the number of `lanes` per pivot."""

    space: LiftedSpace
    annuli: DataFrame
    lanes: dict[int, int]

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return the top `k` inner products per query as `query_id`, `rank`, `vec_id`, `score`.

        `queries` follows the same input rules as the indexed table and may be any size. Ties go to
        the smaller id. Fewer than `k` rows are returned if the index is too small, none if empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        initial_state = {
            "reach": F.lit(-1.0),
            "last_score": F.lit(-np.inf),
            "last_id": F.lit(0).cast("long"),
        }
        state = queries.withColumns({"searched": F.lit(-1.0), **initial_state})
        top_hits = _top_k_hits(self._visit(state, k, skip_own_id, opening=True), k)
        for share in RADIUS_STEPS:
            state = materialize(self._widen(state, top_hits, k, share), "queries")
            hits = self._visit(
                state.filter("reach > searched"), k, skip_own_id, opening=False
            )
            top_hits = _top_k_hits(top_hits.drop("rank").unionByName(hits), k)
        return top_hits

    def _widen(
        self, state: DataFrame, top_hits: DataFrame, k: int, share: float
    ) -> DataFrame:
        """Update each query's radius from its k-th best score, or the lowest possible if absent."""
        kth_hit = top_hits.filter(F.col("rank") == k).drop("rank")
        norm = F.sqrt(_squared_norm("embedding"))
        min_score = F.coalesce("score", -norm * self.space.length)
        radius = F.sqrt(
            F.greatest(norm**2 + self.space.length**2 - 2 * min_score, F.lit(0.0))
        )
        step_radius = share * radius + TOLERANCE * (norm + self.space.length)
        return state.join(kth_hit, "query_id", "left").select(
            "query_id",
            "embedding",
            F.col("reach").alias("searched"),
            F.greatest("reach", step_radius).alias("reach"),
            F.coalesce("score", "last_score").alias("last_score"),
            F.coalesce("vec_id", "last_id").alias("last_id"),
        )

    def _visit(
        self, state: DataFrame, k: int, skip_own_id: bool, opening: bool
    ) -> DataFrame:
        """Join query blocks to the annuli within their search radius and scan them for hits."""
        annuli = self.annuli.filter("annulus = 0") if opening else self.annuli
        annuli = annuli.withColumn("lane", F.expr(f"annulus DIV {LANE_ANNULI}"))
        probes = state.mapInArrow(
            partial(_route_queries, self.space, self.lanes, opening), PROBE_SCHEMA
        )
        # Prevent a broadcast join: Spark estimates the probes to be as small as the queries.
        tiles = lookup_join(probes, annuli.hint("merge"), ["pivot", "lane"])
        tiles = (
            tiles
            if opening
            else tiles.filter("`inner` <= farthest AND `outer` >= nearest")
        )
        return tiles.mapInArrow(partial(_scan, k, skip_own_id, opening), HIT_SCHEMA)


def build_index(
    vectors: DataFrame,
    pivots: int = 32,
    annulus_rows: int = 512,
    sample_rows: int = 8_192,
    seed: int = 0,
) -> PivotIndex:
    """Index `vec_id` and `embedding`, choosing pivots by k-means on at most `sample_rows` rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id. Short and empty vectors are zero-padded.
    Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    count, dimensions, max_squared_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(_squared_norm("embedding"))
    ).first()
    base_space = LiftedSpace(
        dimensions or 1, (max_squared_norm or 0.0) ** 0.5, np.empty(0)
    )
    in_sample = (
        F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(count, 1))) < sample_rows
    )
    sample = vectors.filter(in_sample).orderBy("vec_id").limit(sample_rows).toArrow()
    points = base_space.lift(base_space.matrix(sample["embedding"].combine_chunks()))
    space = LiftedSpace(
        base_space.dimensions, base_space.length, _k_means(points, pivots, seed)
    )

    keyed = vectors.mapInArrow(
        partial(_key, space), "vec_id long, vector binary, pivot int, distance double"
    )
    order = [F.col("distance"), F.col("vec_id")]
    ranked = with_running_totals(
        materialize(keyed, "keys"), order, {"place": F.lit(1)}, ["pivot"]
    )
    annuli = (
        ranked.withColumn("annulus", F.expr(f"(place - 1) DIV {annulus_rows}"))
        .groupBy("pivot", "annulus")
        .applyInArrow(_build_annulus, ANNULUS_SCHEMA)
    )
    annuli = materialize(annuli, "annuli", wide=True)
    outermost = annuli.groupBy("pivot").agg(F.max("annulus")).collect()
    return PivotIndex(
        space, annuli, {pivot: last // LANE_ANNULI + 1 for pivot, last in outermost}
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < np.inf)
    return deduplicate_by_id(typed.filter(is_finite), "vec_id")


def _squared_norm(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return materialize(ranked.filter(F.col("rank") <= k), "hits")


def _squared_row_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _safe_sqrt(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(values, 0))


def _pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _safe_sqrt(
        _squared_row_norms(points)[:, None]
        + _squared_row_norms(centroids)
        - 2 * points @ centroids.T
    )


def _k_means(
    points: np.ndarray, num_clusters: int, seed: int, iterations: int = 10
) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
        :num_clusters
    ]
    for _ in range(iterations):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def _key(
    space: LiftedSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = space.matrix(batch["embedding"])
        distances = _pairwise_distances(space.lift(rows), space.pivots)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": pa.array([row.tobytes() for row in rows], pa.binary()),
                "pivot": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
        )


def _build_annulus(members: pa.Table) -> pa.Table:
    distances = members["distance"].to_numpy()
    return pa.table(
        {
            "pivot": members["pivot"][:1],
            "annulus": members["annulus"][:1],
            "inner": [distances.min()],
            "outer": [distances.max()],
            "ids": [members["vec_id"].to_numpy().tobytes()],
            "vectors": [b"".join(members["vector"].to_pylist())],
        }
    )


def _route_queries(
    space: LiftedSpace,
    lanes: dict[int, int],
    opening: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route query blocks to the lanes of each pivot whose Voronoi cell is in the search radius."""
    for batch in batches:
        queries = space.matrix(batch["embedding"])
        # Components beyond the index dimensions add the same amount to every squared distance.
        tail_sq = np.array(
            [
                _squared_tail_norm(vector, space.dimensions)
                for vector in batch["embedding"]
            ]
        )
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        # Compute row-wise so that a query's distances are identical regardless of batching.
        distances = np.sqrt(
            [_squared_row_norms(lifted - pivot) + tail_sq for pivot in space.pivots]
        )
        nearest = distances.argmin(axis=0)
        min_dist = distances.min(axis=0)
        states = np.zeros(len(queries), QUERY_STATE_DTYPE)
        states["id"] = batch["query_id"]
        for name in ("last_id", "last_score", "searched", "reach"):
            states[name] = batch[name]
        for pivot, lane_count in lanes.items():
            states["distance"] = distances[pivot]
            # This lower bound holds because a vector is nearer to its own pivot than to the
            # query's. The sentinel -1 marks the query's nearest pivot.
            states["cell_bound"] = np.where(
                nearest == pivot, -1, (distances[pivot] - min_dist) / 2
            )
            query_indices = np.flatnonzero(states["cell_bound"] <= states["reach"])
            for start in range(0, len(query_indices), QUERY_BLOCK_ROWS):
                block_indices = query_indices[start : start + QUERY_BLOCK_ROWS]
                block = states[block_indices]
                for lane in range(1 if opening else lane_count):
                    yield pa.record_batch(
                        {
                            "pivot": pa.array([pivot], pa.int32()),
                            "lane": [lane],
                            "nearest": [
                                (
                                    block["distance"] - _radius_with_tolerance(block)
                                ).min()
                            ],
                            "farthest": [
                                (
                                    block["distance"] + _radius_with_tolerance(block)
                                ).max()
                            ],
                            "states": [block.tobytes()],
                            "queries": [queries[block_indices].tobytes()],
                        }
                    )


def _squared_tail_norm(vector: pa.ListScalar, dimensions: int) -> float:
    return (
        float(np.square(vector.values[dimensions:]).sum())
        if len(vector) > dimensions
        else 0.0
    )


def _radius_with_tolerance(states: np.ndarray) -> np.ndarray:
    """Pad the search radius so that rounding errors cannot prune an annulus before `_scan`."""
    return states["reach"] + TOLERANCE * (states["reach"] + states["distance"])


def _scan(
    k: int, skip_own_id: bool, opening: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate top-k hits for each (query block, annulus) pair."""
    for batch in batches:
        for position in range(len(batch)):
            [tile] = batch.slice(position, 1).to_pylist()
            states = np.frombuffer(tile["states"], QUERY_STATE_DTYPE)
            ids = np.frombuffer(tile["ids"], "<i8")
            gap = np.maximum(
                tile["inner"] - states["distance"], states["distance"] - tile["outer"]
            )
            bound = np.maximum(gap, states["cell_bound"]).clip(0)
            is_initial = (states["cell_bound"] < 0) & (tile["annulus"] == 0)
            scan_mask = (
                ~is_initial & (states["searched"] < bound) & (bound <= states["reach"])
            )
            scan_mask = is_initial if opening else scan_mask
            if scan_mask.any():
                queries = np.frombuffer(tile["queries"]).reshape(len(states), -1)[
                    scan_mask
                ]
                scores = (
                    queries @ np.frombuffer(tile["vectors"]).reshape(len(ids), -1).T
                )
                yield _hits(states[scan_mask], ids, scores, k, skip_own_id)


def _hits(
    states: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, skip_own_id: bool
) -> pa.RecordBatch:
    """Return each query's top `k` hits in one annulus that outrank its current k-th hit."""
    row, column = np.nonzero(scores >= states["last_score"][:, None])
    score, hit_ids = scores[row, column], ids[column]
    is_candidate = (score > states["last_score"][row]) | (
        hit_ids < states["last_id"][row]
    )
    if skip_own_id:
        is_candidate &= hit_ids != states["id"][row]
    order = np.flatnonzero(is_candidate)
    order = order[np.lexsort((hit_ids[order], -score[order], row[order]))]
    order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
    return pa.record_batch(
        {
            "query_id": states["id"][row[order]],
            "vec_id": hit_ids[order],
            "score": score[order],
        }
    )

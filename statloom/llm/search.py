"""Exact top-k search over integer vectors, pruned by multi-resolution segment statistics.

When two vectors are split into segments of length ``n``, the squared distance within a segment is
at least ``n * ((mean - mean') ** 2 + (std - std') ** 2)``, and shorter segments give a tighter
lower bound (Hwang, Han and Ahn, 2012). Pairs are checked from coarse to fine, and only those not
pruned at any level are scored exactly. The same bounds apply to the inner product, which equals
``(|q| ** 2 + |x| ** 2 - distance ** 2) / 2``.

Queries and candidates are hash-partitioned into blocks of bounded size. Each tile (one query block
and one candidate block) yields a local top ``k`` per query, and a final ranking merges the results.
Neither side is collected or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import add_package_to_worker_path

BLOCK_COMPONENTS = 1 << 20

_QUERIES_PER_STEP = 128
_STEP_COMPONENTS = 1 << 22
_INT64_INFO = np.iinfo(np.int64)
# Bounds are doubles. This tolerance, relative to the squared norms, far exceeds the rounding error.
_PRUNING_TOLERANCE = 1e-9

Metric = Literal["inner_product", "distance"]


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``, computed as a double.

    Drops rows whose vector is null or contains a null or non-finite component.
    """
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    valid_df = vectors.filter(f"forall(embedding, x -> {is_finite})")
    return valid_df.withColumn(
        "embedding",
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` best candidates per query, breaking ties by the smaller id.

    Both inputs need ``vec_id`` and an integer ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``: the inner product, highest first, or
    the squared distance, lowest first. Scores that overflow 64 bits are clamped.

    A query never matches its own id. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded. Queries are deduplicated by id, keeping the lexicographically smallest
    vector; candidates are not deduplicated.
    """
    if k < 1 or metric not in ("inner_product", "distance"):
        raise ValueError("k must be positive, and the metric inner_product or distance")
    add_package_to_worker_path(candidates.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _n_blocks(queries, block_components)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _n_blocks(candidates, block_components), parallelism // n_query_blocks
    )

    tiles = _replicate_to_tiles(
        queries, "down", n_query_blocks, "across", n_candidate_blocks
    ).cogroup(
        _replicate_to_tiles(
            candidates, "across", n_candidate_blocks, "down", n_query_blocks
        )
    )
    local_top_k = tiles.applyInArrow(
        lambda query_rows, candidate_rows: _search_tile(
            query_rows, candidate_rows, k, metric
        ),
        "query_id long, vec_id long, merit long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("merit"), "vec_id")
    )
    score = F.col("merit") if metric == "inner_product" else -F.col("merit")
    ranked = local_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    )
    return ranked.filter(F.col("rank") <= k)


def segment_lengths(n_dimensions: int) -> list[int]:
    """Return segment lengths (..., 32, 8, 2), starting with the longest that gives two segments."""
    lengths = [2]
    while 8 * lengths[0] <= n_dimensions:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return scaled segment means and standard deviations.

    These preserve each vector's norm and give a lower bound on the distance between vectors.
    """
    padded = np.pad(vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


@dataclass(frozen=True)
class _Block:
    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, n_dimensions: int) -> "_Block":
        embeddings = rows["embedding"].combine_chunks()
        vectors = np.zeros((len(rows), n_dimensions), np.int64)
        has_value = (
            np.arange(n_dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        )
        vectors[has_value] = embeddings.flatten().to_numpy()
        levels = [segment_statistics(vectors, n) for n in segment_lengths(n_dimensions)]
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            (vectors.astype(float) ** 2).sum(1),
            levels,
        )

    def __getitem__(self, rows: slice) -> "_Block":
        levels = [level[rows] for level in self.levels]
        return _Block(self.ids[rows], self.vectors[rows], self.squares[rows], levels)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return typed.filter("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)")


def _n_blocks(vectors: DataFrame, block_components: int) -> int:
    n_rows, max_dimensions = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    return max(1, -(-n_rows * max(max_dimensions or 0, 16) // block_components))


def _replicate_to_tiles(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
):
    """Hash-partition rows along one axis of the tile grid and replicate them along the other."""
    partitioned = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    replicated = partitioned.withColumn(
        replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
    )
    return replicated.groupBy("down", "across")


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, metric: Metric
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_rows) and len(candidate_rows):
        lengths = (
            pc.list_value_length(rows["embedding"])
            for rows in (query_rows, candidate_rows)
        )
        n_dimensions = max(
            1, *(pc.max(side_lengths).as_py() for side_lengths in lengths)
        )
        queries = _Block.of(query_rows, n_dimensions)
        candidates = _Block.of(candidate_rows, n_dimensions)
        for start in range(0, len(query_rows), _QUERIES_PER_STEP):
            results.append(
                _search(
                    queries[start : start + _QUERIES_PER_STEP], candidates, k, metric
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "merit"])


def _search(queries: _Block, candidates: _Block, k: int, metric: Metric) -> np.ndarray:
    """Return the top ``k`` per query as three array rows: query ids, candidate ids and scores.

    Scores are inner products or negated squared distances, so higher is always better.
    """
    best = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in _iter_candidate_batches(candidates, k):
        query_idx, candidate_idx = _prune_candidates(queries, batch, thresholds, metric)
        scores = _compute_exact_scores(queries, batch, query_idx, candidate_idx, metric)
        is_eligible = (scores >= thresholds[query_idx]) & (
            queries.ids[query_idx] != batch.ids[candidate_idx]
        )
        best = np.hstack(
            [
                best,
                np.stack([query_idx, batch.ids[candidate_idx], scores])[:, is_eligible],
            ]
        )
        best = best[:, np.lexsort([best[1], -best[2], best[0]])]
        ranks = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        kth_best = best[:, (ranks == k - 1) & (best[2] > -_INT64_INFO.max)]
        best, thresholds[kth_best[0]] = best[:, ranks < k], kth_best[2]
    return np.stack([queries.ids[best[0]], best[1], best[2]])


def _iter_candidate_batches(candidates: _Block, k: int) -> Iterator[_Block]:
    """Yield candidate batches, starting small so that a pruning threshold is available early."""
    max_size = max(
        1, _STEP_COMPONENTS // (_QUERIES_PER_STEP * candidates.vectors.shape[1])
    )
    start = 0
    while start < len(candidates.ids):
        size = min(max(2 * k, start), max_size)
        yield candidates[start : start + size]
        start += size


def _prune_candidates(
    queries: _Block, batch: _Block, thresholds: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose score may reach ``thresholds``."""
    sq_norms = queries.squares[:, None] + batch.squares
    max_distance = (
        sq_norms - 2 * thresholds[:, None]
        if metric == "inner_product"
        else -thresholds[:, None]
    )
    max_distance = max_distance + _PRUNING_TOLERANCE * sq_norms
    candidate_idx = np.arange(len(batch.ids))
    is_active = np.ones(sq_norms.shape, bool)
    for query_stats, candidate_stats in zip(queries.levels, batch.levels):
        lower_bound = sq_norms - 2 * query_stats @ candidate_stats[candidate_idx].T
        is_active &= lower_bound <= max_distance
        if not (keep_mask := is_active.any(axis=0)).all():
            candidate_idx = candidate_idx[keep_mask]
            is_active = is_active[:, keep_mask]
            sq_norms = sq_norms[:, keep_mask]
            max_distance = max_distance[:, keep_mask]
    query_idx, active_cols = np.nonzero(is_active)
    return query_idx, candidate_idx[active_cols]


def _compute_exact_scores(
    queries: _Block,
    batch: _Block,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    left = queries.vectors[query_idx]
    right = batch.vectors[candidate_idx]
    if max(queries.squares.max(), batch.squares.max()) > _INT64_INFO.max / 8:
        left = left.astype(object)
        right = right.astype(object)
    if metric == "distance":
        left, right = left - right, right - left
    return np.clip(
        np.einsum("ij,ij->i", left, right), -_INT64_INFO.max, _INT64_INFO.max
    ).astype(np.int64)

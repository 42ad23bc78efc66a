"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Each document's set of word shingles is sketched in rounds of hashed bin placement (Dahlgaard,
   Knudsen and Thorup, 2017), and the sketch is split into bands.
2. Documents with identical shingle sets are deduplicated to one representative.
3. The smallest id in an LSH bucket is its *pivot*, and the documents in all buckets with that pivot
   form its *candidate group*. Every candidate pair falls within a candidate group, but the pairs
   are never materialized.
4. Candidate groups are split into blocks of bounded size. A task compares the full shingle sets of
   one block and its pivot, and returns a spanning forest of the matches.
5. If a candidate group has several blocks, the members outside its largest connected component are
   compared with all other members, two blocks at a time. The cost of a large near-duplicate cluster
   is thus proportional to its size times the number of members outside it, and no candidate is
   dropped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import (
    Columns,
    columns_except,
    rows_as_lists,
    with_text_columns,
)
from statloom.llm.components import connected_components
from statloom.llm.words import (
    GOLDEN_RATIO_64,
    RollingHash,
    Words,
    find_duplicate_keys,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    salt_hashes_by_text,
)
from statloom.operators.skew import size_aware_join
from statloom.session import materialize

# Target block size in shingles. Each document adds a fixed overhead, and repetitive documents are
# weighted by byte length, so this also bounds a block's document count and size in bytes.
SHINGLES_PER_BLOCK = 1 << 18
_DOCUMENT_SHINGLES = 512
_SHINGLE_BYTES = 8

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_SHIFT = 48
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding parameters."""

    shingle_words: int = 5
    min_percent: int = 80
    """Minimum Jaccard similarity, in percent, for two shingle sets to match."""
    band_rows: int = 6
    max_miss: float = 1e-6
    """LSH false negative rate for a pair exactly at the threshold; it drops quickly above that."""

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 1 to 100"
            )
        if 2 * self.n_bins >= 1 << (64 - _ROUND_SHIFT):
            raise ValueError("So low a threshold needs fewer band_rows")

    @property
    def n_bins(self) -> int:
        """Sketch size that provides enough bands to satisfy ``max_miss``."""
        band_miss_prob = max(
            1 - (self.min_percent / 100) ** self.band_rows, self.max_miss
        )
        return self.band_rows * math.ceil(
            math.log(self.max_miss) / math.log(band_miss_prob)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (true if the row has that id) for each input row. Other columns are ignored.

    ASCII letters are lowercased first. A text shorter than one shingle is treated as a single
    shingle. Null texts and texts with no words never match. Neither do rows with a null id: they
    are kept, with a null ``component_id``. Rows with the same id count as one document and are kept
    or dropped together.
    """
    sketches = with_text_columns(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda texts: _sketch_texts(texts, similarity),
        "n_shingles long, digest struct<high: long, low: long>, bands array<long>",
    )
    length = F.greatest(
        "n_shingles", F.expr(f"octet_length(text) DIV {_SHINGLE_BYTES}")
    )
    sketches = sketches.withColumn("weight", length + _DOCUMENT_SHINGLES)
    sketches = materialize(sketches.drop("text"), "sketches")
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_exact_duplicates(eligible)
    deduplicated = size_aware_join(
        eligible, duplicates.drop("first"), ["doc_id", "digest"], "left_anti"
    )

    candidates = _build_candidate_groups(deduplicated)
    edges = _verify_candidate_pairs(
        _build_blocks(candidates, block_shingles), docs, similarity
    )
    components = connected_components(edges.union(duplicates.select("doc_id", "first")))
    components = materialize(components.toDF("doc_id", "component_id"), "groups")
    block_pairs = _build_unresolved_block_pairs(candidates, components, block_shingles)
    if block_pairs is not None:
        components = connected_components(
            _verify_candidate_pairs(block_pairs, docs, similarity).union(components)
        )
        components = materialize(components.toDF("doc_id", "component_id"), "groups")

    clustered = size_aware_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    return clustered.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct(*columns_except(docs, ())).alias("row"))
    deduplicated = size_aware_join(
        rows, materialize(duplicate_ids, "dropped"), ["doc_id"], "left_anti"
    )
    return deduplicated.select("row.*")


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    starts = concat_ranges(
        words.offsets[:-1], np.where(widths > 0, words.counts - widths + 1, 0)
    )
    text_indices = words.owners[starts]
    shingles = mix64(RollingHash(words.hashes).at(starts, widths[text_indices]))
    _, is_duplicate = find_duplicate_keys(salt_hashes_by_text(shingles, text_indices))
    return shingles[~is_duplicate], np.bincount(
        text_indices[~is_duplicate], minlength=len(texts)
    )


def fast_sketches(shingles: np.ndarray, sizes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute one similarity sketch per set.

    Two sketches agree in a given bin with probability equal to the sets' Jaccard similarity.

    In round ``r`` every element is assigned a bin and a value between ``r`` and ``r + 1``, and each
    bin keeps its minimum. The first ``n_bins`` rounds choose the bin by hashing; each of the next
    ``n_bins`` assigns all elements to one fixed bin, so no bin stays empty. A set is finished once
    its bins are full, since later rounds only produce larger values. Large sets need one round and
    small sets need more.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    offsets = sizes_to_offsets(sizes)
    active_sets = np.flatnonzero(sizes)
    next_round = 0
    while len(active_sets):
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        elements = shingles[concat_ranges(offsets[active_sets], sizes[active_sets])]
        hashes = mix64(elements + (rounds + 1) * np.uint64(GOLDEN_RATIO_64))
        bins = ((hashes >> 32) * n_bins >> 32).view(np.int64)
        if rounds[-1] >= n_bins:
            bins = np.where(rounds < n_bins, bins, rounds.astype(np.int64) - n_bins)
        bins += np.repeat(active_sets * n_bins, sizes[active_sets])
        values = hashes & np.uint64((1 << _ROUND_SHIFT) - 1) | rounds << _ROUND_SHIFT
        np.minimum.at(sketches.ravel(), bins.ravel(), values.ravel())
        active_sets = active_sets[(sketches[active_sets] == _EMPTY_BIN).any(axis=1)]
        next_round += len(rounds)
    return sketches


def _sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingles, sizes = shingle_sets(texts, similarity.shingle_words)
    sketches = fast_sketches(shingles, sizes, similarity.n_bins)
    bands = mix64(sketches).reshape(len(sizes), -1, similarity.band_rows).sum(axis=2)
    digest_halves = [
        segment_sums(hashes, sizes_to_offsets(sizes), np.uint64)
        for hashes in (shingles, mix64(shingles))
    ]
    return {
        "n_shingles": sizes,
        "digest": pa.StructArray.from_arrays(
            [h.view(np.int64) for h in digest_halves], ["high", "low"]
        ),
        "bands": rows_as_lists(bands.view(np.int64)),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a document with a smaller id, ``first``."""
    with_min_id = _with_min_doc_id(
        sketches.select("doc_id", "digest"), "digest", "first"
    )
    return materialize(with_min_id.filter("doc_id != first"), "copies")


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Pair each LSH bucket's smallest id (``pivot``) with every other ``doc_id`` in the bucket."""
    buckets = sketches.select("doc_id", "weight", F.explode("bands").alias("band"))
    candidates = _with_min_doc_id(buckets, "band", "pivot").filter("doc_id != pivot")
    return materialize(candidates.drop("band").distinct(), "neighbourhoods")


def _with_min_doc_id(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Keep rows with a non-unique ``key`` and add the key's minimum id as ``output_col``."""
    key_stats = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("n")
    )
    return size_aware_join(
        df, materialize(key_stats.filter("n > 1").drop("n"), output_col), [key], "inner"
    )


def _n_blocks(weight: Column, block_shingles: int) -> Column:
    return F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / block_shingles)


def _build_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition candidates into work units (``pivot``, ``a``, ``b``).

    Each work unit contains one block and its pivot.
    """
    block_counts = candidates.groupBy("pivot").agg(
        _n_blocks(F.col("weight"), block_shingles).alias("n")
    )
    block_counts = materialize(block_counts, "block-counts")
    assignments = size_aware_join(
        candidates, block_counts, ["pivot"], "inner"
    ).selectExpr("pivot", "doc_id", "pmod(xxhash64(pivot, doc_id), n) AS a")
    pivots = block_counts.selectExpr(
        "pivot", "pivot AS doc_id", "explode(sequence(0L, n - 1)) AS a"
    )
    return materialize(assignments.union(pivots).withColumn("b", F.col("a")), "blocks")


def _build_unresolved_block_pairs(
    candidates: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame | None:
    """Build two-block work units covering every pair that could still merge two components.

    In each candidate group, members outside the largest component fill the first ``n_outside``
    blocks, and the largest component fills the rest. Two blocks are compared only if at least one
    is an outside block. Returns ``None`` if there is nothing left to compare.
    """
    weights = candidates.groupBy("pivot").agg(F.sum("weight").alias("weight"))
    large_groups = materialize(
        weights.filter(F.col("weight") > block_shingles).select("pivot"), "large"
    )
    if large_groups.isEmpty():
        return None
    candidates = size_aware_join(candidates, large_groups, ["pivot"], "left_semi")
    candidates = size_aware_join(candidates, components, ["doc_id"], "left")
    candidates = candidates.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    candidates = materialize(candidates, "large-neighbourhoods")
    block_counts = (
        candidates.groupBy("pivot", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("weight", "component_id")).alias("main"),
            F.sum("weight").alias("all"),
        )
        .filter("main.weight < all")
        .selectExpr(
            "pivot",
            "main.component_id AS main",
            f"ceil((all - main.weight) / {block_shingles}) AS n_outside",
            f"ceil(main.weight / {block_shingles}) AS n_inside",
        )
    )
    block_counts = materialize(block_counts, "tile-counts")
    if block_counts.isEmpty():
        return None
    doc_hash = F.xxhash64("doc_id")
    is_inside = F.col("component_id") == F.col("main")
    n_outside = F.col("n_outside")
    n_inside = F.col("n_inside")
    own_block = F.when(is_inside, n_outside + F.pmod(doc_hash, n_inside)).otherwise(
        F.pmod(doc_hash, n_outside)
    )
    n_partners = F.when(is_inside, n_outside).otherwise(n_outside + n_inside)
    partner_block = F.explode(F.sequence(F.lit(0).cast("long"), n_partners - 1))
    block_pairs = (
        size_aware_join(candidates, block_counts, ["pivot"], "inner")
        .select(
            "pivot", "doc_id", own_block.alias("own"), partner_block.alias("partner")
        )
        .filter("own != partner")
        .selectExpr(
            "pivot", "doc_id", "least(own, partner) AS a", "greatest(own, partner) AS b"
        )
    )
    return materialize(block_pairs, "tiles")


def _verify_candidate_pairs(
    work_units: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges of a spanning forest of each work unit's matches, using exact Jaccard."""

    def find_spanning_edges(work_unit: pa.Table) -> pa.Table:
        ids = work_unit["doc_id"].to_numpy()
        shingles, sizes = shingle_sets(
            work_unit["text"].combine_chunks(), similarity.shingle_words
        )
        intersections = _intersection_sizes(shingles, sizes)
        unions = sizes[:, None] + sizes - intersections
        roots = _find_component_roots(
            (100 * intersections >= similarity.min_percent * unions)
            & (intersections > 0)
        )
        is_non_root = ids != ids[roots]
        return pa.table({"doc_id": ids[is_non_root], "other": ids[roots][is_non_root]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    units_with_text = size_aware_join(texts, work_units, ["doc_id"], "inner")
    return units_with_text.groupBy("pivot", "a", "b").applyInArrow(
        find_spanning_edges, "doc_id long, other long"
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes using chunked products of the incidence matrix.

    Only the off-diagonal entries are meaningful.
    """
    n_sets = len(sizes)
    is_shared, _ = find_duplicate_keys(shingles)
    rows = np.repeat(np.arange(n_sets), sizes)[is_shared]
    distinct, columns = np.unique(shingles[is_shared], return_inverse=True)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // n_sets)
    for start in range(0, len(distinct), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (n_sets, min(chunk_size, len(distinct) - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest index in its component, using BFS."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots

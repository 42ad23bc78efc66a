"""Substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half the minimum passage length, so the first
occurrence of any duplicated passage contains a complete block, its *anchor*.

1. **Probe.** Anchors are indexed by hash, and every block-length rolling window is looked up in the
   index. When a window matches an anchor at another position, both are *hits*.
2. **Extend.** Each hit is extended left and right into every passage of the minimum length that
   contains it. Equal extensions are grouped, and all but the earliest are marked as duplicates.
   There is no pairwise comparison, so the cost is linear in the number of occurrences.
3. **Cut.** Overlapping duplicates are merged into maximal spans and removed from the text.

Documents are partitioned once into *shards* of bounded size, and hashes into the same number of
*buckets*. Each shard pre-aggregates its hashes and sends one packed array to each bucket. A probe
takes only four bytes because the shard can recover its position from the hash. A bucket receives
at most two entries per shard for a passage, however frequent it is, which limits skew. A probe hash
collision only costs an unnecessary extension. Extensions are compared by a 96-bit hash within their
bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.batches import (
    ROW_BYTES,
    as_batch,
    as_binary,
    as_lists,
    columns_except,
)
from statloom.llm.packets import PACKET_SCHEMA, pack, unpack
from statloom.llm.words import (
    HASH_MULTIPLIERS,
    RollingHash,
    Words,
    window_coverage_mask,
    sizes_to_offsets,
    segment_sums,
)
from statloom.session import add_package_to_worker_path

SHARD_BYTES = 6 << 20

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_EXTENSION_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("doc_id", "<i8"), ("start", "<u4")]
)
_UINT32 = np.dtype("<u4")
_MAX_DOC_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each ``text`` all passages of ``min_words`` or more words that occur earlier.

    Earlier means starting in a document with a smaller ``doc_id``, or at an earlier word of the
    same document. Duplicates are detected on the original input, so the first occurrence is kept.
    Words must match exactly; whitespace between them is ignored.

    Returns every row, with its other columns unchanged. ``text`` holds the remaining text with its
    whitespace preserved. Adds or overwrites ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the maximal removed spans as ``start`` and exclusive ``end`` word offsets.

    A null text stays null, and a fully removed text contains no words. Rows with the same id are
    ordered by text, so passages kept in one row are removed from its duplicates. Rows with a null
    id sort last, in an arbitrary but deterministic order.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word")
    spark = docs.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    add_package_to_worker_path(spark)
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*columns_except(docs, result_schema.names)).alias("row"),
    )
    n_bytes = input_df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    ).first()[0]
    n_shards = max(
        2 * spark.sparkContext.defaultParallelism, -(-(n_bytes or 0) // shard_bytes)
    )
    shard_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    # All three passes use the same grouping, so the texts are shuffled only once.
    shards = input_df.withColumn(
        "shard", F.pmod(shard_hash, F.lit(n_shards)).cast("int")
    ).groupBy("shard")

    output_schema = StructType([input_df.schema["row"], *result_schema])
    search = _ShardSearch(min_words, n_shards, to_arrow_schema(output_schema))
    probes = shards.applyInArrow(lambda shard: search.probe(shard), PACKET_SCHEMA)
    hits = probes.groupBy("bucket").applyInArrow(_match_anchors, PACKET_SCHEMA)
    extensions = shards.cogroup(hits.groupBy("shard")).applyInArrow(
        lambda shard, shard_hits: search.extend(shard, shard_hits), PACKET_SCHEMA
    )
    duplicates = extensions.groupBy("bucket").applyInArrow(
        _match_extensions, PACKET_SCHEMA
    )
    deduped = shards.cogroup(duplicates.groupBy("shard")).applyInArrow(
        lambda shard, shard_duplicates: search.cut(shard, shard_duplicates),
        output_schema,
    )
    return deduped.select("row.*", *result_schema.names)


@dataclass(frozen=True)
class _ShardSearch:
    """The three passes over a shard. Each sorts the rows so word indices match across passes."""

    min_words: int
    n_buckets: int
    output: pa.Schema

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        """Return the hash keys of all rolling windows, with the lowest bit set for anchors."""
        shard, words = _sort_and_tokenize(shard)
        starts = words.window_starts(self.block_words)
        keys = self._block_keys(RollingHash(words.hashes), starts)
        keys |= (starts - words.offsets[words.owners[starts]]) % self.block_words == 0
        keys.sort()
        # The last two entries per key are enough to tell if it repeats and if it is an anchor.
        keep_mask = np.ones(len(keys), bool)
        keep_mask[:-2] = keys[:-2] >> 1 != keys[2:] >> 1
        keys = keys[keep_mask]
        return pack(_get_shard_id(shard), keys >> 32, keys.astype(_UINT32))

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend the hits into passages of ``min_words`` words, deduplicated within the shard."""
        shard, words = _sort_and_tokenize(shard)
        hasher = RollingHash(words.hashes)
        block_starts = words.window_starts(self.block_words)
        _, buckets, keys = unpack(hits, _UINT32)
        is_hit = _is_in(
            self._block_keys(hasher, block_starts),
            buckets.astype(np.uint64) << 32 | keys,
        )
        # A passage's first anchor starts within one block of the start of the passage.
        min_starts = block_starts[is_hit] - self.block_words + 1
        starts = words.window_starts(self.min_words)
        starts = starts[
            window_coverage_mask(min_starts, self.block_words, len(words))[starts]
        ]

        secondary_hashes = RollingHash(words.hashes, HASH_MULTIPLIERS[0]).at(
            starts, self.min_words
        )
        passages = np.empty(len(starts), _EXTENSION_DTYPE)
        passages["high"], passages["low"] = (
            hasher.at(starts, self.min_words),
            secondary_hashes,
        )
        passages["doc_id"] = (
            shard["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[words.owners[starts]]
        )
        passages["start"] = starts

        shard_id = _get_shard_id(shard)
        is_duplicate = _has_earlier_duplicate(passages)
        unique_passages = passages[~is_duplicate]
        buckets = self._bucket(secondary_hashes[~is_duplicate])
        order = np.argsort(buckets, kind="stable")
        # Duplicates within the shard need no matching, so they use a pass-through negative bucket.
        local_duplicates = pack(
            shard_id, -1 - shard_id, passages["start"][is_duplicate]
        )
        return pa.concat_tables(
            [pack(shard_id, buckets[order], unique_passages[order]), local_duplicates]
        )

    def cut(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Return the shard's rows with the duplicate passages removed."""
        shard, words = _sort_and_tokenize(shard)
        _, _, starts = unpack(duplicates, _UINT32)
        is_removed = window_coverage_mask(
            starts.astype(np.int64), self.min_words, len(words)
        )
        first_words, last_words = _find_removed_spans(is_removed, words)
        text_idx = words.owners[first_words]
        spans = [
            first_words - words.offsets[text_idx],
            last_words + 1 - words.offsets[text_idx],
        ]
        span_offsets = np.searchsorted(first_words, words.offsets)

        deduped_texts = _remove_word_spans(words, first_words, last_words, span_offsets)
        columns = {
            "row": shard["row"].combine_chunks(),
            "text": pc.if_else(
                shard["text"].is_valid().combine_chunks(), deduped_texts, None
            ),
            "n_words": words.counts,
            "n_removed": words.per_text(is_removed),
            "removed": as_lists(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
            ),
        }
        return pa.Table.from_batches([as_batch(columns, self.output)])

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * self.n_buckets >> 32

    def _block_keys(self, hasher: RollingHash, starts: np.ndarray) -> np.ndarray:
        """Build 64-bit keys: the bucket id in the high half, 31 hash bits, then a zero flag bit."""
        hashes = hasher.at(starts, self.block_words)
        return self._bucket(hashes) << 32 | hashes & 0xFFFFFFFE


def _match_anchors(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the keys that match an anchor and occur at least twice."""
    shards, buckets, keys = unpack(bucket, _UINT32)
    sorted_keys = np.sort(keys)
    is_hit = _is_in(keys | 1, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1] | 1])
    return pack(shards[is_hit], buckets[is_hit], keys[is_hit] & 0xFFFFFFFE)


def _match_extensions(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the start positions of passages that also occur in an earlier document."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket
    shards, buckets, passages = unpack(bucket.sort_by("shard"), _EXTENSION_DTYPE)
    is_duplicate = _has_earlier_duplicate(passages)
    return pack(
        shards[is_duplicate], buckets[is_duplicate], passages["start"][is_duplicate]
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _has_earlier_duplicate(passages: np.ndarray) -> np.ndarray:
    """Flag passages that duplicate an earlier one, ordered by ``doc_id`` and then by position."""
    order = np.lexsort([passages[name] for name in ("doc_id", "low", "high")])
    high = passages["high"][order]
    low = passages["low"][order]
    is_duplicate = np.zeros(len(passages), bool)
    is_duplicate[order[1:]] = (high[1:] == high[:-1]) & (low[1:] == low[:-1])
    return is_duplicate


def _find_removed_spans(
    is_removed: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each maximal span of removed words."""
    continues = np.zeros(len(words) + 1, bool)
    continues[1:-1] = is_removed[1:] & is_removed[:-1]
    continues[words.offsets] = False
    return np.flatnonzero(is_removed & ~continues[:-1]), np.flatnonzero(
        is_removed & ~continues[1:]
    )


def _remove_word_spans(
    words: Words,
    first_words: np.ndarray,
    last_words: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.text_offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[last_words + 1]
    starts = words.starts[first_words]
    ends = np.minimum(next_starts, text_ends[words.owners[first_words]])
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    keep_mask[text_ends] = False
    sizes = np.diff(words.text_offsets) - 1 - segment_sums(ends - starts, span_offsets)
    return as_binary(words.data[keep_mask], sizes_to_offsets(sizes)).view(
        pa.large_string()
    )


def _sort_and_tokenize(shard: pa.Table) -> tuple[pa.Table, Words]:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard, Words.of(shard["text"].combine_chunks())


def _get_shard_id(shard: pa.Table) -> int:
    return shard["shard"][0].as_py()

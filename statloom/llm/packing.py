"""Pack tokenized documents into training sequences with minimal padding.

Documents are tokenized once, split into chunks (full sequences plus a remainder), and materialized
to the shared directory. Only the histogram of chunk lengths is collected to the driver, where
``packing_plan`` computes the plan. A chunk's position then follows from its length and its rank
among chunks of that length. Each task ranks its own chunks, and the ranks are offset by the counts
of the preceding tasks. This avoids a global sort or a skewed partition, even if a third of all
documents have the same length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.batches import Columns, as_binary, map_text_slices
from statloom.llm.encoder import SharedTokenizer
from statloom.llm.packing_plan import plan_packing
from statloom.llm.words import sizes_to_offsets, concat_ranges
from statloom.operators.skew import size_aware_join
from statloom.session import materialize

ID_TYPE = np.dtype("<u4")
"""Storage dtype of token ids. Decode them with ``np.frombuffer(ids, ID_TYPE)``."""


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.01,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Returns one row per chunk:
    ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequences are numbered from 0, and their chunks are contiguous
    from offset 0.

    Padding is at most ``max_padding`` of the window in every sequence except the last: chunks that
    can't be packed that tightly are concatenated and split at sequence boundaries. With
    ``max_padding=1``, documents are split only if they are longer than the window.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even if its id is null
    or duplicated, and other columns are ignored. The result is deterministic for the same input
    files and partitioning. The planner considers up to ``window ** 2 / 12`` patterns.
    """
    if window < 1:
        raise ValueError("A sequence holds at least one token")
    spark = docs.sparkSession
    split_fn = partial(
        _tokenize_and_split, SharedTokenizer.read(spark, tokenizer_file), window, end_id
    )
    chunks = map_text_slices(
        docs.select(F.col("doc_id").cast("long"), "text"),
        split_fn,
        "doc_id long, start long, length long, ids binary, doc_tokens long, task int, rank long",
    )
    chunks = materialize(chunks, "pieces", compression="zstd")

    rank_offset = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col(
        "n"
    )
    counts = chunks.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("n_before", rank_offset), "ranks")
    histogram = np.zeros(window + 1, np.int64)
    for length, n_chunks in counts.groupBy("length").sum("n").collect():
        histogram[length] = n_chunks
    plan_bc = spark.sparkContext.broadcast(
        plan_packing(histogram, int(max_padding * window))
    )

    @F.arrow_udf("long")
    def position(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array(plan_bc.value.position(lengths.to_numpy(), ranks.to_numpy()))

    ranked = size_aware_join(chunks, counts.drop("n"), ["length", "task"], "inner")
    positioned = ranked.withColumn(
        "position", position("length", F.expr("n_before + rank"))
    )
    return _assign_sequence_offsets(positioned, window)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``lengths``.

    The size of each group is bounded by the sequence length.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _tokenize_and_split(
    tokenizer: SharedTokenizer,
    window: int,
    end_id: int,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize a partition and split its documents into chunks of at most ``window`` tokens.

    Each chunk is ranked among the partition's chunks of the same length.
    """
    running_counts = np.zeros(window + 1, np.int64)
    for batch in parts:
        encoded = tokenizer.encoder().encode(batch["text"])
        ids = np.insert(encoded.ids.astype(ID_TYPE), encoded.text_ids[1:], end_id)
        doc_tokens = np.diff(encoded.text_ids) + 1
        n_chunks = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = window * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)

        ranks = np.empty_like(lengths)
        length_counts = np.bincount(lengths, minlength=window + 1)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, length_counts
        )
        running_counts += length_counts
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": as_binary(ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            "doc_tokens": doc_tokens[doc_indices],
            "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
            "rank": ranks,
        }


def _assign_sequence_offsets(chunks: DataFrame, window: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting chunks at boundaries."""
    remaining = f"{window} - position % {window}"
    itemsize = ID_TYPE.itemsize
    splits_sql = f"""if(
        length <= {remaining},
        array(struct(0L AS skipped, length AS taken)),
        array(
            struct(0L AS skipped, {remaining} AS taken),
            struct({remaining} AS skipped, length - ({remaining}) AS taken)))"""
    return chunks.selectExpr("*", f"inline({splits_sql})").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int({itemsize} * skipped + 1), int({itemsize} * taken)) AS ids",
        "doc_tokens",
        f"(position + skipped) DIV {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
    )

"""Test sequence packing for lossless token ID round trips and packing efficiency."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from statloom.llm.packing_plan import exact_patterns, plan_packing, solve_repeats
from statloom.llm.queries import packed_pieces
from statloom.llm.words import concat_ranges
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    token_ids,
    make_long_text,
    with_conflicting_columns,
    write_texts,
)
from tests.support import assert_rows, read_rows, collect_rows


def check_packed_lengths(pieces, group_col, offset_col):
    """Assert that each group's pieces are contiguous from 0 and return token counts per group."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == token_counts[piece[group_col]] and piece["length"] > 0
        )
        token_counts[piece[group_col]] += piece["length"]
    return token_counts


def test_packs_each_token_once_into_nearly_full_sequences(spark, sample_dir, tmp_path):
    samples = [row["text"] for row in read_rows(sample_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *samples,
        " a" * 2047,
        " a" * 2048,
        make_long_text(),
        *[" b" * 1100] * 400,
    ]
    ids = [[*token_ids(text), 1] for text in texts]
    pieces = packed_pieces(spark, write_texts(tmp_path, texts)).toArrow().to_pylist()
    for piece in pieces:
        doc_tokens = ids[piece["doc_id"]]
        piece_tokens = np.array(
            doc_tokens[piece["start"] : piece["start"] + piece["length"]], "<u4"
        )
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_tokens),
            len(doc_tokens),
        )
    assert check_packed_lengths(pieces, "doc_id", "start") == dict(
        enumerate(map(len, ids))
    )
    sequence_lengths = check_packed_lengths(pieces, "sequence_id", "offset")
    assert all(
        2028 <= sequence_lengths[n] <= 2048 for n in range(len(sequence_lengths) - 1)
    )
    assert sum(sequence_lengths.values()) > 0.997 * 2048 * len(sequence_lengths)


def test_sequences_round_trip_documents_without_splitting(
    spark, small_dir, as_if_large
):
    texts = [row["text"][:150] for row in read_rows(small_dir, "documents")]
    docs_df = make_documents_df(spark, enumerate(texts)).repartition(5)
    tokens_by_doc = {}
    for _, ids, doc_ids, lengths in collect_rows(
        assemble_sequences(pack_documents(docs_df, 256, 7, 1.0))
    ):
        assert sum(lengths) <= 256
        parts = np.split(np.frombuffer(ids, ID_TYPE), np.cumsum(lengths))
        tokens_by_doc |= {doc_id: part.tolist() for doc_id, part in zip(doc_ids, parts)}
    assert tokens_by_doc == {n: [*token_ids(text), 7] for n, text in enumerate(texts)}


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 300]), min_size=1, max_size=24),
    st.integers(0, 24),
)
@settings(deadline=None, max_examples=60)
def test_plan_assigns_non_overlapping_positions(counts, max_gap):
    histogram = np.array([0, *counts])
    window = len(counts)
    lengths = np.repeat(np.arange(window + 1), histogram)
    starts = plan_packing(histogram, max_gap).position(
        lengths, concat_ranges(0 * histogram, histogram)
    )
    occupancy = np.bincount(concat_ranges(starts, lengths))
    sequences = np.pad(occupancy, (0, -len(occupancy) % window)).reshape(-1, window)
    assert (sequences <= 1).all() and (np.diff(sequences, axis=1) <= 0).all()
    assert (sequences[:-1].sum(axis=1) >= max(window - max_gap, 1)).all()


def test_least_squares_finds_perfect_packing_when_feasible():
    rng = np.random.default_rng(1)
    patterns = exact_patterns(np.ones(129, np.int64))
    histogram = np.bincount(rng.choice(patterns, 300).ravel(), minlength=129) * 1_000
    histogram[0] = 0
    patterns = exact_patterns(histogram)
    repeats = solve_repeats(patterns, histogram)
    packed_counts = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 129)
    assert (
        repeats.min() >= 0
        and np.abs(packed_counts - histogram)[1:].sum() < 0.001 * histogram.sum()
    )


def test_handles_null_ids_duplicate_rows_column_conflicts_and_empty_input(spark):
    rows = [(None, None), (1, "a"), (1, "a")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "length", "rank", "task"
    )
    pieces_df = pack_documents(docs_df).select("doc_id", "length", "sequence_id")
    assert_rows(pieces_df, [(None, 1, 0), (1, 2, 0), (1, 2, 0)])
    assert pack_documents(make_documents_df(spark, [])).isEmpty()

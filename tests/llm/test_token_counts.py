"""Test incremental token counts against full retokenization of the edited texts."""

import random

from statloom.llm.token_counts import EDITS_SCHEMA, apply_edits, build_token_trees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    token_ids,
    make_long_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, local_table, read_rows, collect_rows

REPLACEMENTS = [
    "",
    "",
    " ",
    "\n",
    "x",
    "'s",
    "\u00a0",
    "😀 é",
    "  two words ",
    "many words " * 90,
]


def with_edits(spark, trees_df, edits_by_id):
    edits_df = local_table(spark, f"doc_id long, edits {EDITS_SCHEMA}", edits_by_id)
    return trees_df.join(edits_df, "doc_id", "left")


def random_edits(rng, text):
    """Return random non-overlapping edits, biased toward word boundaries, and the edited text."""
    boundaries = [
        n + rng.randrange(2) for n, character in enumerate(text) if character == " "
    ]
    positions = [
        *boundaries,
        0,
        len(text),
        *rng.choices(range(len(text) + 1), k=len(boundaries) // 2 + 1),
    ]
    starts = sorted(set(rng.choices(positions, k=rng.choice([1, 3, 40]))))
    edits = [
        (
            start,
            min(rng.choice([0, 1, 2, 600]), limit - start),
            rng.choice(REPLACEMENTS),
        )
        for start, limit in zip(starts, [*starts[1:], len(text)])
    ]
    for start, length, replacement in reversed(edits):
        text = text[:start] + replacement + text[start + length :]
    return rng.sample(edits, len(edits)), text


def test_stored_trees_remain_consistent_across_edit_batches(spark, small_dir):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(row["text"] for row in read_rows(small_dir, "documents")[:80]),
    ]
    trees_df = build_token_trees(make_documents_df(spark, enumerate(texts)))
    for _ in range(4):
        snapshot = trees_df.toArrow().sort_by("doc_id")
        assert snapshot["text"].to_pylist() == list(texts)
        assert snapshot["n_tokens"].to_pylist() == [
            len(token_ids(text)) for text in texts
        ]
        for sums in (
            snapshot["char_sums"].to_pylist() + snapshot["token_sums"].to_pylist()
        ):
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )
        edits, texts = zip(*(random_edits(rng, text or "") for text in texts))
        trees_df = apply_edits(
            with_edits(spark, spark.createDataFrame(snapshot), enumerate(edits))
        )


def test_editing_long_text_retokenizes_only_affected_region(spark):
    text = make_long_text()
    trees_df = build_token_trees(make_documents_df(spark, [(1, text)]))
    edited_df = apply_edits(
        with_edits(spark, trees_df, [(1, [(700_000, 5, "changed")])])
    )
    ((n_tokens, n_recoded),) = collect_rows(
        edited_df.select("n_tokens", "n_recoded_chars")
    )
    assert n_tokens == len(token_ids(f"{text[:700_000]}changed{text[700_005:]}"))
    assert n_recoded < 500


def test_handles_invalid_edits_null_ids_duplicate_rows_column_conflicts_and_empty_input(
    spark,
):
    edits = [
        (
            1,
            [
                (4, 99, "!"),
                (-2, 3, "<"),
                (2, 3, None),
                (2, None, "-"),
                (None, 1, "?"),
                None,
            ],
        ),
        (2, [(5, 1, "new")]),
        (3, []),
    ]
    rows = [(1, "abcdefg"), (1, "abcdefg"), (2, None), (3, None), (None, "as is")]
    trees_df = build_token_trees(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens", "N_EDITS")
    )
    edited_df = apply_edits(with_edits(spark, trees_df, edits)).select(
        "text", "n_edits", "n_tokens"
    )
    expected = [("<b-!", 4), ("<b-!", 4), ("new", 1), (None, 0), ("as is", 0)]
    assert_rows(edited_df, [(text, n, len(token_ids(text))) for text, n in expected])
    assert apply_edits(
        with_edits(spark, build_token_trees(make_documents_df(spark, [])), [])
    ).isEmpty()

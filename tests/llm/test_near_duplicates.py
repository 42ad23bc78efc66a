"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from statloom import session
from statloom.llm.components import connected_components
from statloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    fast_sketches,
    find_near_duplicates,
)
from statloom.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_long_text,
    with_conflicting_columns,
    words_of,
    write_texts,
)
from tests.support import assert_rows, local_table, read_rows


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            set(
                zip(
                    *(words[offset:] for offset in range(min(shingle_size, len(words))))
                )
            )
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    components = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), root, n == root) for n, root in components.items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = random_words(rng, 1, "xyz0123")[0]
    return " ".join(edited)


def test_groups_match_pairwise_reference(spark, sample_dir, tmp_path):
    words = [f"w{n}" for n in range(100)]
    long_text = make_long_text()
    around_threshold = [
        " ".join(words[a:b]) for a, b in ((0, 11), (0, 9), (20, 30), (20, 28))
    ]
    chain = [" ".join(words[n : n + 20]) for n in range(40, 80, 2)]
    samples = [row["text"] for row in read_rows(sample_dir, "documents")[:500]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *around_threshold,
        *chain,
        *samples,
    ]
    texts += [long_text, long_text[100_000:]]
    assert_rows(
        near_duplicate_groups(spark, write_texts(tmp_path, texts)),
        reference_duplicate_groups(texts, 2),
    )


@pytest.mark.parametrize("rows_per_task", [1_000_000, 20], ids=["broadcast", "salted"])
def test_large_sparse_group_preserves_edges_across_blocks(
    spark, configure, rows_per_task
):
    configure({session.ROWS_PER_TASK: rows_per_task})
    rng = random.Random(5)
    base_words = random_words(rng, 60)
    variants = [apply_random_edits(rng, base_words, 3) for _ in range(80)]
    texts = [
        *variants,
        *(apply_random_edits(rng, text.split(), 3) for text in variants[40:]),
    ]
    texts += [apply_random_edits(rng, base_words, 1) for _ in range(30)] + [
        variants[7]
    ] * 60
    docs_df = make_documents_df(spark, enumerate(texts))
    expected = reference_duplicate_groups(texts, 2)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 80
    assert_rows(
        find_near_duplicates(docs_df, SimilarityConfig(2), block_shingles=6_000),
        expected,
    )


@pytest.mark.parametrize("size", [2, 10, 3_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**64, (200, 3, size // 2), np.uint64
    )
    sets = np.concatenate([elements[:, :2], elements[:, 1:]])
    sketches = fast_sketches(sets.ravel(), np.full(len(sets), size), n_bins=256)
    assert sketches.max() < 2**64 - 1
    similarity = (sketches[:200] == sketches[200:]).mean(axis=1)
    assert (
        similarity.mean() == pytest.approx(1 / 3, abs=0.01) and similarity.std() < 0.035
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(range(-60, 0)),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(local_table(spark, "a long, b long", edges))
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_handles_null_ids_duplicate_rows_column_conflicts_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "other"),
        (3, None),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row", "kept", "slices", "pivot"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [row for row in rows if row[0] != 2]
    )
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()

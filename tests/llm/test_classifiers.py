"""Tests for the toxicity and quality classifiers: algorithms, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm.examples import bounded_sample
from statloom.llm.quality import fit_quality_model, score_quality, text_statistics
from statloom.llm.queries import quality_scores, toxicity_scores
from statloom.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_long_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows, local_table, read_rows, collect_rows

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic insults that share a stem.
INSULTS = ["zorquish", "zorquard", "zorquling"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_segments(scores, start, end):
    """Find the maximum-sum segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[a:b])) <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b - 1, total),
        *reference_segments(scores, b, end),
    ]


@pytest.fixture(scope="module")
def insult_examples(spark):
    rng = random.Random(1)
    texts = [
        random_words(rng, 80) + rng.choices(INSULTS, k=3 * (n % 8 == 0))
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    return docs_df, local_table(
        spark, LABELS_SCHEMA, [(n, int(n % 8 == 0)) for n in range(400)]
    )


@pytest.fixture(scope="module")
def insult_model(insult_examples):
    return fit_toxicity_model(*insult_examples)


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(toxicity_scores, "toxic", 0.5), (quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels_accurately_without_leakage(
    spark, sample_dir, tmp_path, query, column, threshold
):
    labels = read_rows(sample_dir, "labels")
    result = (
        query(spark, sample_dir)
        .select("doc_id", "held_out", "score", "predicted")
        .toArrow()
    )
    assert len(result) == len(read_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in collect_rows(result):
        assert held_out == is_held_out(doc_id) and 0 <= score <= 1
        assert predicted == (score >= threshold)
    predictions = {
        doc_id: predicted for doc_id, _, _, predicted in collect_rows(result)
    }
    held_out_rows = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean([row[column] == predictions[row["doc_id"]] for row in held_out_rows])
        > 0.95
    )

    for row in labels:
        row[column] ^= is_held_out(row["doc_id"])
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    data_dir = write_tables(
        tmp_path, documents=texts, labels=pa.Table.from_pylist(labels)
    )
    assert_rows(query(spark, data_dir).select(result.column_names), result)


@given(st.lists(st.integers(-4, 4), max_size=14))
@settings(deadline=None, max_examples=400)
def test_maximal_segments_matches_brute_force_reference(scores):
    assert maximal_segments(scores) == reference_segments(scores, 0, len(scores))


def test_locates_toxic_passages_in_long_texts_and_with_unseen_inflections(
    spark, insult_model
):
    first = "Zorquish ab ZORQUARD, cd zorquard"
    second = "zorquesque zorquish"
    filler = make_long_text()
    texts = [f"İ é 😀 {first}! {filler} {second}", f"é {second}", filler]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), insult_model)
    actual = [
        (score > 0.5, [text[passage["start"] : passage["end"]] for passage in passages])
        for _, text, score, passages in sorted(collect_rows(scored_df))
    ]
    assert actual == [(True, [first, second]), (True, [second]), (False, [])]


def test_toxicity_model_does_not_overfit_to_duplicated_document(spark):
    rng = random.Random(2)
    duplicated_words = random_words(rng, 80)
    texts = [*(random_words(rng, 80) for _ in range(300)), *[duplicated_words] * 30]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    labels_df = local_table(
        spark, LABELS_SCHEMA, [(n, int(n >= 300)) for n in range(330)]
    )
    non_toxic_df = make_documents_df(spark, [(1, " ".join(duplicated_words[::4]))])
    assert (
        score_toxicity(non_toxic_df, fit_toxicity_model(docs_df, labels_df))
        .first()
        .score
        < 0.5
    )


def test_lexicon_too_large_to_broadcast_raises_instead_of_truncating(
    insult_examples, insult_model
):
    n_entries = len(insult_model.lexicon.words.hashes)
    with pytest.raises(ValueError, match=f"{n_entries} words can score"):
        fit_toxicity_model(*insult_examples, max_entries=n_entries - 1)


def test_quality_scores_match_gaussian_posterior_with_covariance_shrinkage(
    spark, small_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    labels = sorted(
        (row["doc_id"], row["quality"]) for row in read_rows(small_dir, "labels")
    )
    features = text_statistics(pa.array([texts[doc_id] for doc_id, _ in labels]))
    shrinkage_target = np.diag(np.maximum(features.var(axis=0), 1e-4))
    log_weights = []
    for class_label in (0, 1):
        class_features = features[[label == class_label for _, label in labels]]
        covariance = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * shrinkage_target
        centered = features - class_features.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,ji->i", centered, np.linalg.solve(covariance, centered.T)
        )
        _, log_det = np.linalg.slogdet(covariance)
        log_weights.append(
            np.log(len(class_features) + 1) - (log_det + mahalanobis_sq) / 2
        )

    docs_df = make_documents_df(
        spark, [(doc_id, texts[doc_id]) for doc_id, _ in labels]
    )
    model = fit_quality_model(
        docs_df, local_table(spark, LABELS_SCHEMA, labels), shrinkage=0.3
    )
    scores = (
        score_quality(docs_df, model).toArrow().sort_by("doc_id")["score"].to_numpy()
    )
    assert scores == pytest.approx(
        np.exp(log_weights[1] - np.logaddexp(*log_weights)), rel=1e-6
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
def test_handles_edge_case_texts_null_ids_duplicates_column_conflicts_and_empty_input(
    spark, fit, score
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, make_long_text()),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "label", "x", "family"
    )
    labels = [
        *((n, n % 2) for n in range(8)),
        (8, None),
        (9, 7),
        (None, 1),
        (3, 1),
        (99, 0),
    ]
    model = fit(docs_df, local_table(spark, LABELS_SCHEMA, labels))
    scored_rows = collect_rows(score(docs_df, model).select("text", "score"))
    assert len(scored_rows) == len(rows) and all(
        0 <= value <= 1 for _, value in scored_rows
    )
    assert dict(scored_rows)[None] == pytest.approx(dict(scored_rows)[""])

    empty_df = make_documents_df(spark, [])
    untrained_model = fit(empty_df, local_table(spark, LABELS_SCHEMA, []))
    assert score(docs_df, untrained_model).select("score").distinct().count() == 1
    assert score(empty_df, untrained_model).isEmpty()


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [bounded_sample(spark.range(0, 9_000, 1, n), "id", 50) for n in (1, 7)]
    assert samples[0].count() == 50
    assert_rows(samples[0], collect_rows(samples[1]))

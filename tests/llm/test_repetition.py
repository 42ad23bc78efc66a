"""Test the repetition rules against a pure-Python reference implementation."""

import random
from collections import Counter

from statloom.llm.queries import repetition_verdicts
from statloom.llm.repetition import RepetitionRules, check_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    make_long_text,
    with_conflicting_columns,
    words_of,
    write_texts,
)
from tests.support import assert_rows, read_rows


def reference_repetition_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in words_of(line)
        ),
    }
    for n in RepetitionRules().max_ngram_shares:
        ngrams, first_seen = list(zip(*(words[offset:] for offset in range(n)))), {}
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if first_seen.setdefault(ngram, i) < i
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in duplicate_positions)
        if n == 3:
            first_positions = {
                first_seen[ngrams[i]] + offset
                for i in duplicate_starts
                for offset in range(n)
            }
            metrics["n_repeat_words"] = len(duplicate_positions | first_positions)
    metrics["base_failed"] = len(words) < 50 or 2 * metrics["n_repeat_words"] > len(
        words
    )
    return metrics


def test_metrics_match_python_reference(spark, small_dir, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bé ", "a\n", "\n"], k=n)) for n in range(0, 200, 7)
    ]
    samples = [row["text"] for row in read_rows(small_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        make_long_text(),
        *samples,
    ]
    actual = (
        repetition_verdicts(spark, write_texts(tmp_path, texts))
        .toArrow()
        .sort_by("doc_id")
    )
    for text, row in zip(texts, actual.to_pylist(), strict=True):
        assert reference_repetition_metrics(text).items() <= row.items()
        assert row["kept"] == (not row["failed_rules"]) and not (
            row["kept"] and row["base_failed"]
        )


def test_rules_reject_violations_and_accept_boundary_values(spark):
    words = [f"w{n:03d}" for n in range(100)]
    cases = [
        (words[:50], []),
        (words[:49], ["min_words"]),
        (words[:75] + words[:25], []),
        (words[:74] + words[:26], ["repeat_words"]),
        (
            [*words[:55], *["\n", *words[90:95]] * 9],
            ["dup_lines", "dup_5grams", "dup_7grams"],
        ),
        (
            [part for word in words[:30] for part in (word, "same", "pair")],
            ["dup_2grams"],
        ),
    ]
    rules = RepetitionRules(
        max_line_share=0.3, max_ngram_shares={2: 0.5, 5: 0.35, 7: 0.32}
    )
    docs_df = make_documents_df(
        spark, [(n, " ".join(text)) for n, (text, _) in enumerate(cases)]
    )
    expected = [(n, failed_rules) for n, (_, failed_rules) in enumerate(cases)]
    assert_rows(
        check_repetition(docs_df, rules).select("doc_id", "failed_rules"), expected
    )


def test_handles_null_ids_duplicate_rows_column_conflicts_and_empty_input(spark):
    text = " ".join(random_words(random.Random(2), 60))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text), (1, text), (1, text)]),
        "KEPT",
        "n_words",
    )
    result_df = check_repetition(docs_df).select(
        "doc_id", "n_words", "kept", "`odd.na``me`"
    )
    assert_rows(result_df, [(doc_id, 60, True, "extra") for doc_id in (None, 1, 1)])
    assert check_repetition(make_documents_df(spark, [])).isEmpty()

"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

Each text is processed independently, in a single pass with no shuffle. One rolling hash is reused
for all n-gram lengths. A duplicate n-gram always starts with a shorter duplicate n-gram, so each
length only checks the positions where the previous length found duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import Columns, with_text_columns
from statloom.llm.words import (
    RollingHash,
    Words,
    byte_lookup_table,
    window_coverage_mask,
    find_duplicate_keys,
    hash_spans,
    segment_sums,
    salt_hashes_by_text,
)

_SYMBOLS = byte_lookup_table("#*$%&|<>")
_BASE_WIDTH = 3
_COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "dup_line_chars"),
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text. Shares are fractions of the characters in its words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of words in repeated trigrams, including the first occurrence."""
    max_line_share: float = 0.20
    """Maximum share of characters in lines that duplicate an earlier line."""
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.30, 3: 0.25, 5: 0.20, 7: 0.17, 10: 0.15}
    )
    """Maximum share of characters in n-grams that duplicate an earlier n-gram, keyed by n."""


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics over each full ``text`` and evaluate them against ``rules``.

    Adds these columns, overwriting any with the same names:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_repeat_words``
    * ``dup_line_chars``, and ``dup_<n>gram_chars`` for each n-gram length in the rules
    * ``base_failed``: the text has too few words, or too many words in repeated trigrams
    * ``failed_rules``: the names of all failed rules, and ``kept``: true if no rule failed

    Lines with no words are ignored. A null or empty text has all-zero metrics and fails
    ``min_words``. A share equal to its threshold passes. Each input row produces one output row,
    including duplicate rows.
    """
    widths = sorted({_BASE_WIDTH, *rules.max_ngram_shares})
    count_cols = [*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in widths)]
    ddl = ", ".join(f"{name} long" for name in count_cols)
    metrics_df = with_text_columns(
        docs, partial(_measure_repetition, widths=widths), ddl
    )

    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failures = {
        "min_words": too_short,
        "repeat_words": repetitive,
        "dup_lines": _exceeds_char_share("dup_line_chars", rules.max_line_share),
    }
    for n, max_share in sorted(rules.max_ngram_shares.items()):
        failures[f"dup_{n}grams"] = _exceeds_char_share(f"dup_{n}gram_chars", max_share)
    failed = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in failures.items()))
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | repetitive,
            "kept": F.size(failed) == 0,
            "failed_rules": failed,
        }
    )


def _exceeds_char_share(chars_col: str, max_share: float) -> Column:
    return F.col(chars_col) > max_share * F.col("word_chars")


def _measure_repetition(texts: pa.Array, widths: Sequence[int]) -> Columns:
    words = Words.of(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.lengths),
        "n_symbols": segment_sums(_SYMBOLS[words.data], words.text_offsets),
        **_measure_duplicate_lines(words),
        **_measure_repeated_ngrams(words, widths),
    }


def _measure_duplicate_lines(words: Words) -> Columns:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    word_offsets = np.append(np.searchsorted(words.starts, starts), len(words))
    line_chars = segment_sums(words.lengths, word_offsets)

    nonblank_lines = np.flatnonzero(line_chars)
    text_idx = words.owners[word_offsets[nonblank_lines]]
    hashes = hash_spans(words.data, starts[nonblank_lines], ends[nonblank_lines])
    _, is_duplicate = find_duplicate_keys(salt_hashes_by_text(hashes, text_idx))
    line_offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    return {
        "n_lines": np.diff(line_offsets),
        "n_dup_lines": segment_sums(is_duplicate, line_offsets),
        "dup_line_chars": segment_sums(
            line_chars[nonblank_lines] * is_duplicate, line_offsets
        ),
    }


def _measure_repeated_ngrams(words: Words, widths: Sequence[int]) -> Columns:
    hasher, metrics = RollingHash(words.hashes), {}
    starts = words.window_starts(widths[0])
    for n in widths:
        starts = starts[starts + n <= words.offsets[words.owners[starts] + 1]]
        is_non_unique, is_duplicate = find_duplicate_keys(
            salt_hashes_by_text(hasher.at(starts, n), words.owners[starts])
        )
        dup_word_mask = window_coverage_mask(starts[is_duplicate], n, len(words))
        metrics[f"dup_{n}gram_chars"] = words.per_text(words.lengths * dup_word_mask)
        starts = starts[is_non_unique]
        if n == _BASE_WIDTH:
            metrics["n_repeat_words"] = words.per_text(
                window_coverage_mask(starts, n, len(words))
            )
    return metrics

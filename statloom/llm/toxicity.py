"""Toxic passage detection using maximal scoring segments.

* **Word scores.** The probability that a word occurs in a toxic document has a Dirichlet prior
  centred on its stem's probability, which in turn has a prior centred on the corpus rate. Rare
  words therefore stay neutral unless they share a known stem. A word's score is its log-odds minus
  a margin, floored at a small negative drift so that ordinary text lowers the running score.
* **Passages.** One linear scan finds all maximal scoring segments (Ruzzo and Tompa, 1999).
* **Significance.** In clean text of ``n`` words, the number of segments scoring at least ``s`` is
  Poisson with mean ``K n exp(-λ s)``, so the top score follows an extreme-value distribution
  (Karlin and Altschul, 1990). ``K`` and ``λ`` are fitted on leave-one-out scores of clean
  examples. A longer text therefore needs a higher-scoring passage, but cannot dilute its score.
* **Score.** A logistic model maps the sum of the passages' ``-log p`` to a probability.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import Columns, as_lists, map_text_slices, with_text_columns
from statloom.llm.examples import sample_labelled_texts
from statloom.llm.words import (
    RollingHash,
    Words,
    byte_lookup_table,
    byte_to_char_offsets,
    find_duplicate_keys,
    hash_spans,
    mix64,
    sizes_to_offsets,
    salt_hashes_by_text,
)
from statloom.operators.skew import size_aware_join
from statloom.session import materialize

STEM_BYTES = 5
PRIOR_STRENGTH = 10.0
"""Weight of each Dirichlet prior, as a number of documents."""
MARGIN = 1.25
"""How far a word's log-odds must exceed the corpus log-odds to get a positive score."""
DRIFT = 0.01
"""Penalty that each non-scoring word subtracts from a passage's score."""

_WORD_BYTES = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
_FAMILY_WORDS = 3
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, score: double, p_value: double>>"
)


@dataclass(frozen=True)
class TermCounts:
    """Toxic and total document frequencies per term. A stem's counts are summed over its words."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the toxic and total counts of each hash, returning zeros for unknown hashes."""
        indices = np.searchsorted(self.hashes, hashes)
        is_known = indices < len(self.hashes)
        is_known[is_known] = self.hashes[indices[is_known]] == hashes[is_known]
        counts = np.zeros((2, len(hashes)))
        counts[:, is_known] = self.counts[:, indices[is_known]]
        return counts


@dataclass(frozen=True)
class Lexicon:
    """Counts for every word and stem that can score, plus the toxic base rate over all words."""

    words: TermCounts
    stems: TermCounts
    toxic_share: float

    def scores(self, words: Words, held_out_labels: np.ndarray | None = None) -> tuple:
        """Return the indices and scores of the words that score above ``-DRIFT``.

        If ``held_out_labels`` is given, the texts are training examples and are scored
        leave-one-out: each text's own contribution is subtracted from the counts.
        """
        stems = _hash_stems(words)
        known_idx = np.flatnonzero(
            _is_in(words.hashes, self.words) | _is_in(stems, self.stems)
        )
        word_counts = self.words.of(words.hashes[known_idx])
        stem_counts = self.stems.of(stems[known_idx])
        if held_out_labels is not None:
            text_idx = words.owners[known_idx]
            own_counts = np.stack([held_out_labels[text_idx], np.ones(len(known_idx))])
            _, is_repeat = find_duplicate_keys(
                salt_hashes_by_text(words.hashes[known_idx], text_idx)
            )
            _, inverse = np.unique(
                salt_hashes_by_text(stems[known_idx], text_idx), return_inverse=True
            )
            word_counts = np.maximum(word_counts - own_counts, 0)
            stem_counts = np.maximum(
                stem_counts - own_counts * np.bincount(inverse, ~is_repeat)[inverse], 0
            )
        probs = _posterior_mean(
            *word_counts, _posterior_mean(*stem_counts, self.toxic_share)
        )
        scores = _logit(probs) - _logit(self.toxic_share) - MARGIN
        return known_idx[scores > -DRIFT], scores[scores > -DRIFT]


@dataclass(frozen=True)
class ExtremeValueParams:
    """Null model for clean text: ``rate`` segments per word, with exponential score ``decay``."""

    rate: float
    decay: float
    max_p_value: float

    def weigh(
        self, scores: np.ndarray, text_idx: np.ndarray, n_words: np.ndarray
    ) -> tuple:
        """Return the p-value of each segment and the evidence for each text.

        The evidence is the sum of ``-log p`` over the significant segments, or the best segment's
        ``-log p`` if none is significant.
        """
        log_expected = np.log(self.rate * n_words[text_idx]) - self.decay * scores
        # Below this bound, p equals the expected count, which may underflow a double.
        clipped = np.maximum(log_expected, -30)
        neg_log_p = clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
        p_values = np.exp(-neg_log_p)
        evidence = np.zeros(len(n_words))
        np.add.at(evidence, text_idx, neg_log_p * (p_values <= self.max_p_value))
        np.maximum.at(evidence, text_idx, neg_log_p)
        return p_values, evidence


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted scoring parameters. The log-odds of a text are linear in ``log(1 + evidence)``."""

    lexicon: Lexicon
    extremes: ExtremeValueParams
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_p_value: float = 0.01,
    max_labelled: int = 100_000,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    Label 1 is toxic and 0 is clean; other labels are ignored. Exact and near duplicates with the
    same label are deduplicated, since their rare words would otherwise look like evidence. Unless
    both classes are present, no word scores and every text gets roughly the smoothed positive rate.

    The lexicon holds every word that can score, along with its stem. It is broadcast at up to 48
    bytes per word, so a ``ValueError`` is raised if there are more than ``max_entries`` such words.
    """
    labels = labels.filter("label IN (0, 1)")
    examples = _deduplicate_examples(sample_labelled_texts(docs, labels, max_labelled))
    lexicon = _fit_lexicon(examples, max_entries)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_held_out_segments(texts: pa.Array, batch_labels: pa.Array) -> Columns:
        words = _tokenize(texts)
        text_idx, _, _, scores = _find_segments(
            words, *lexicon_bc.value.scores(words, batch_labels.to_numpy())
        )
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        return {"n_words": words.counts, "scores": as_lists(scores, offsets)}

    scored = with_text_columns(
        examples, score_held_out_segments, "n_words long, scores array<double>", "label"
    )
    scored = (
        scored.select("doc_id", "label", "n_words", "scores")
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = scored["label"].to_numpy() == 1
    n_words = scored["n_words"].to_numpy()
    scores = pc.list_flatten(scored["scores"]).to_numpy()
    text_idx = np.repeat(
        np.arange(len(scored)), pc.list_value_length(scored["scores"]).to_numpy()
    )

    # Maximum likelihood, with a pseudo-count so the fit stays finite if clean text has no segments.
    clean_scores = scores[~is_toxic[text_idx]]
    rate = (len(clean_scores) + 1) / (n_words[~is_toxic].sum() + 1)
    null_model = ExtremeValueParams(
        rate, (len(clean_scores) + 1) / (clean_scores.sum() + 1), max_p_value
    )
    _, evidence = null_model.weigh(scores, text_idx, n_words)
    return ToxicityModel(
        lexicon, null_model, *_fit_logistic(np.log1p(evidence), is_toxic)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each ``text`` in full, adding or replacing the ``score`` and ``passages`` columns.

    ``score`` is the probability that the text is toxic. ``passages`` lists the significant passages
    in order, each with ``start`` and exclusive ``end`` in code points, ``score`` and ``p_value``.

    Words are case-insensitive runs of letters and digits. A null or empty text gets no passages and
    the minimum score. Scores depend only on the text, so identical texts get identical scores.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: _score_texts(texts, model_bc.value),
        f"score double, passages {_PASSAGES_SCHEMA}",
    )


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first index, last index, score), in linear time."""
    # Each stack entry holds a segment's first and last index, the running total before and after
    # it, and the index of the nearest entry to its left that starts from a lower total.
    stack, total = [], 0.0
    for last, score in enumerate(scores):
        first, low, total = last, total, total + score
        left = len(stack) - 1
        while score > 0:
            while left >= 0 and stack[left][2] >= low:
                left = stack[left][4]
            if left < 0 or stack[left][3] >= total:
                stack.append((first, last, low, total, left))
                break
            first, _, low, _, next_left = stack[left]
            del stack[left:]
            left = next_left
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _score_texts(texts: pa.Array, model: ToxicityModel) -> Columns:
    words = _tokenize(texts)
    text_idx, first_idx, last_idx, scores = _find_segments(
        words, *model.lexicon.scores(words)
    )
    p_values, evidence = model.extremes.weigh(scores, text_idx, words.counts)

    is_significant = p_values <= model.extremes.max_p_value
    byte_offsets = np.stack(
        [words.text_offsets[text_idx], words.starts[first_idx], words.ends[last_idx]]
    )
    text_starts, starts, ends = byte_to_char_offsets(
        words.data, byte_offsets[:, is_significant]
    )
    passages = pa.StructArray.from_arrays(
        [
            starts - text_starts,
            ends - text_starts,
            scores[is_significant],
            p_values[is_significant],
        ],
        ["start", "end", "score", "p_value"],
    )
    n_passages = np.bincount(text_idx[is_significant], minlength=len(texts))
    return {
        "score": _sigmoid(model.intercept + model.slope * np.log1p(evidence)),
        "passages": as_lists(passages, sizes_to_offsets(n_passages)),
    }


def _find_segments(words: Words, word_idx: np.ndarray, scores: np.ndarray) -> tuple:
    """Return the text index, first and last word index, and score of every maximal segment.

    Each run of non-scoring words is collapsed into a single gap penalty. The penalty at a text
    boundary exceeds any possible segment score, so segments never span texts.
    """
    text_idx = words.owners[word_idx]
    deltas = np.zeros(2 * len(word_idx))
    deltas[1::2] = scores
    deltas[2::2] = -DRIFT * (np.diff(word_idx) - 1)
    max_scores = np.bincount(text_idx, np.maximum(scores, 0), len(words.counts))
    boundaries = np.flatnonzero(np.diff(text_idx))
    deltas[2::2][boundaries] = -1 - max_scores[text_idx[boundaries]]
    first_idx, last_idx, totals = (
        np.array(maximal_segments(deltas.tolist())).reshape(-1, 3).T
    )
    first_idx = first_idx.astype(np.int64) // 2
    last_idx = last_idx.astype(np.int64) // 2
    return (
        text_idx[first_idx],
        word_idx[first_idx],
        word_idx[last_idx],
        np.ascontiguousarray(totals),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and ``family``, the MinHash of the text's word trigrams."""

    def compute_minhash(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        starts = words.window_starts(_FAMILY_WORDS)
        trigram_hashes = mix64(RollingHash(words.hashes).at(starts, _FAMILY_WORDS))
        min_hashes = hash_spans(
            words.data, words.text_offsets[:-1], words.text_offsets[1:]
        )
        np.minimum.at(min_hashes, words.owners[starts], trigram_hashes)
        return {"family": min_hashes.view(np.int64)}

    examples = materialize(
        with_text_columns(examples, compute_minhash, "family long"), "toxicity-examples"
    )
    canonical_ids = examples.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        F.broadcast(canonical_ids), ["family", "label", "doc_id"], "left_semi"
    )


def _count_words(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each word's stem and its toxic and total document frequencies, per batch."""
    for batch in parts:
        words = _tokenize(batch["text"])
        distinct_idx = np.flatnonzero(
            ~find_duplicate_keys(salt_hashes_by_text(words.hashes, words.owners))[1]
        )
        hashes, first_idx, inverse = np.unique(
            words.hashes[distinct_idx], return_index=True, return_inverse=True
        )
        is_toxic = batch["label"].to_numpy()[words.owners[distinct_idx]] == 1
        yield {
            "word": hashes.view(np.int64),
            "stem": _hash_stems(words)[distinct_idx[first_idx]].view(np.int64),
            "toxic": np.bincount(inverse[is_toxic], minlength=len(hashes)),
            "n": np.bincount(inverse),
        }


def _fit_lexicon(examples: DataFrame, max_entries: int) -> Lexicon:
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    partial_counts = map_text_slices(
        examples.select("text", "label"),
        _count_words,
        "word long, stem long, toxic long, n long",
    )
    words = materialize(
        partial_counts.groupBy("word", "stem").agg(*sum_exprs), "word-counts"
    )
    n_toxic, n_total = words.agg(*sum_exprs).first()
    toxic_share = ((n_toxic or 0) + 0.5) / ((n_total or 0) + 1)
    min_prob = float(_sigmoid(_logit(toxic_share) + MARGIN - DRIFT))

    # Keep an entry if it could score with one clean example held out, as happens in calibration.
    def posterior_upper_bound(prior):
        return _posterior_mean(
            F.col("toxic"), F.greatest(F.col("n") - 1, F.col("toxic")), prior
        )

    stems = (
        words.groupBy("stem")
        .agg(*sum_exprs)
        .filter("toxic > 0")
        .withColumn("prior", posterior_upper_bound(toxic_share))
    )
    stems = materialize(stems, "stem-counts")
    words = size_aware_join(words, stems.select("stem", "prior"), ["stem"], "inner")
    can_score = F.greatest("prior", posterior_upper_bound(F.col("prior"))) > min_prob
    words = materialize(words.filter(can_score), "lexicon")
    if (n_entries := words.count()) > max_entries:
        raise ValueError(
            f"{n_entries} words can score; raise max_entries or lower max_labelled"
        )
    stems = stems.join(words.select("stem"), "stem", "left_semi")
    return Lexicon(
        _collect_counts(words, "word"), _collect_counts(stems, "stem"), toxic_share
    )


def _collect_counts(counts_df: DataFrame, key_col: str) -> TermCounts:
    table = counts_df.select(key_col, "toxic", "n").toArrow()
    hashes = table[key_col].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return TermCounts(
        hashes[order],
        np.stack([table[name].to_numpy()[order] for name in ("toxic", "n")]),
    )


def _fit_logistic(values: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit an intercept and non-negative slope by Newton's method, with Platt's smoothed targets."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    prior_log_odds = float(np.log((n_positive + 1) / (n_negative + 2)))
    if not n_positive or not n_negative:
        return prior_log_odds, 0.0
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    ridge = 1e-2 * np.eye(2)
    for _ in range(100):
        probs = _sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - ridge @ weights)
        weights += step / max(1, np.abs(step).max())
    return (
        (float(weights[0]), float(weights[1]))
        if weights[1] > 0
        else (prior_log_odds, 0.0)
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words. Lowercasing preserves code point offsets."""
    return Words.of(pc.utf8_lower(texts), _WORD_BYTES)


def _hash_stems(words: Words) -> np.ndarray:
    return hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )


def _is_in(hashes: np.ndarray, term_counts: TermCounts) -> np.ndarray:
    return pc.is_in(hashes, pa.array(term_counts.hashes)).to_numpy(zero_copy_only=False)


def _posterior_mean(n_toxic, n_total, prior):
    return (n_toxic + PRIOR_STRENGTH * prior) / (n_total + PRIOR_STRENGTH)


def _logit(prob):
    return np.log(prob) - np.log1p(-prob)


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))

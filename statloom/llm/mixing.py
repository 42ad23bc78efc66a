"""Resample a corpus to target domain weights, where a document may belong to several domains.

A naive Bayes classifier on token ids, fitted on a labelled table, gives document ``i`` a posterior
``p[i, d]`` for each domain. Sampled at ``rate[i]``, the corpus is expected to contain
``sum(rate[i] * tokens[i] * p[i, d])`` tokens of domain ``d``. The sampling rates are fitted by
least squares between these totals and the targets, using accelerated gradient descent projected
onto ``[0, max_rate]``.

Each step is one distributed pass over the posteriors and returns one total per domain. A step
updates every rate by the dot product of its posteriors and one shared vector, so rates need not be
stored between passes: each task replays the short list of update vectors, and a failed task loses
no state.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.batches import (
    Columns,
    map_text_slices,
    rows_as_lists,
    with_text_columns,
)
from statloom.llm.encoder import SharedTokenizer
from statloom.llm.examples import sample_labelled_texts, deterministic_uniform
from statloom.llm.words import segment_sums
from statloom.session import materialize

log = logging.getLogger(__name__)

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model with the log-likelihood of each token id (columns) per domain (rows)."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    tokenizer: SharedTokenizer


@dataclass(frozen=True)
class RatePath:
    """History of gradient steps, replayed to compute any document's sampling rate."""

    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    """Each step's momentum and, per domain, the rate update for a document fully in that domain."""

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute sampling rates from one row of posteriors per document."""
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for momentum, update in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) + posteriors @ update
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates

    def column(self) -> Column:
        """Return a column that computes the sampling rate from ``posteriors``.

        The UDF is wrapped in a generator expression so that downstream filters don't re-evaluate it.
        """

        @F.arrow_udf("double")
        def rate(posteriors: pa.Array) -> pa.Array:
            matrix = posteriors.flatten().to_numpy().reshape(len(posteriors), -1)
            return pa.array(self.rates(matrix))

        return F.explode(F.array(rate("posteriors")))


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 5_000,
    tokenizer_file: str | None = None,
) -> DomainModel:
    """Fit the classifier on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    Labels that are null or not in ``domains`` are ignored. A domain with no labelled tokens is
    assigned no documents. If no domain has labelled tokens, all posteriors are uniform.
    """
    domains = tuple(domains)
    tokenizer = SharedTokenizer.read(docs.sparkSession, tokenizer_file)
    label_index = (
        F.array_position(F.lit(list(domains)), F.col("label").cast("string")) - 1
    )
    indexed_labels = labels.select("doc_id", label_index.alias("label")).filter(
        "label >= 0"
    )
    examples = sample_labelled_texts(docs, indexed_labels, max_labelled)
    partial_counts = map_text_slices(
        examples, partial(_count_tokens, tokenizer), "domain long, id long, n long"
    )
    totals = partial_counts.groupBy("domain", "id").sum("n").toArrow()
    domain_ids, token_ids, token_counts = (
        column.to_numpy() for column in totals.columns
    )

    # The last column covers all ids above the largest one seen in training. It is neutral between
    # the domains that have examples.
    counts = np.zeros((len(domains), token_ids.max(initial=0) + 2))
    counts[domain_ids, token_ids] = token_counts
    is_seen_token = counts.any(axis=0)
    has_examples = counts.any(axis=1)
    smoothed = counts[:, is_seen_token] + _SMOOTHING
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, is_seen_token] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    if has_examples.any():
        log_likelihoods[~has_examples] = -np.inf
    return DomainModel(domains, log_likelihoods, tokenizer)


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    keep_text: bool = True,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Compute per-document sampling rates so that the domains' token shares match ``weights``.

    The target size of the mix is ``budget`` times the corpus's token count. Adds or replaces these
    columns: ``n_tokens``, ``posteriors`` (ordered as ``model.domains``), ``domain`` (the most
    likely, or the first on a tie), ``rate`` and ``n_copies``. ``n_copies`` is the rate after
    stochastic rounding keyed on ``doc_id``, ``n_tokens`` and ``seed``, so duplicate rows get the
    same result.

    The fit converges when every domain is within ``tolerance`` of its target, as a fraction of the
    mix size. If ``max_rate`` makes the targets infeasible, the closest fit is used and a warning is
    logged. The weight of a domain with no tokens is redistributed to the others. A null or empty
    text has zero tokens and uniform posteriors. The scored rows are materialized to the shared
    directory, including ``text`` only if ``keep_text`` is set.
    """
    target_weights = np.array(
        [weights.get(domain, 0) for domain in model.domains], float
    )
    if (
        set(weights) - set(model.domains)
        or target_weights.min() < 0
        or not target_weights.any()
    ):
        raise ValueError(
            "Weights must name the model's domains, none negative and one positive"
        )
    likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    domains = model.domains
    tokenizer = model.tokenizer
    scored = with_text_columns(
        docs,
        lambda texts: _classify(
            texts, DomainModel(domains, likelihoods_bc.value, tokenizer)
        ),
        "n_tokens long, posteriors array<double>, domain string",
    )
    scored = materialize(scored if keep_text else scored.drop("text"), "posteriors")

    rate_path = RatePath(min(budget, max_rate), max_rate)
    domain_tokens = _domain_totals(scored, F.lit(1.0), len(target_weights))
    target_weights[domain_tokens < 1] = 0
    if target_weights.any():
        targets = budget * domain_tokens.sum() * target_weights / target_weights.sum()
        rate_path = _fit_rates(
            scored, rate_path, domain_tokens, targets, tolerance, max_steps
        )
    rounding_noise = deterministic_uniform("doc_id", "n_tokens", F.lit(seed))
    docs_with_rates = scored.withColumn("rate", rate_path.column())
    return docs_with_rates.withColumn(
        "n_copies", F.floor(F.col("rate") + rounding_noise)
    )


def replicate_documents(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row from ``mix_domains`` ``n_copies`` times, adding a ``copy`` index."""
    sampled = docs_with_rates.filter("n_copies > 0")
    return sampled.withColumn("copy", F.expr("explode(sequence(0L, n_copies - 1))"))


def _fit_rates(
    scored: DataFrame,
    rate_path: RatePath,
    domain_tokens: np.ndarray,
    targets: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> RatePath:
    """Minimise the sum of ``(total - target) ** 2 / domain_tokens`` over the domains.

    With this weighting, and each rate's gradient divided by its document's token count, the
    curvature is at most 1. A step size of 1 is therefore always stable, and with hard domain
    assignments it converges in a single step.
    """
    totals = prev_totals = rate_path.first_rate * domain_tokens
    max_error = tolerance * targets.sum()
    for step in range(max_steps):
        has_stalled = step > 0 and np.abs(totals - prev_totals).max() < max_error / 20
        if np.abs(totals - targets).max() <= max_error or has_stalled:
            break
        momentum = step / (step + 3)
        lookahead = totals + momentum * (totals - prev_totals)
        update = (targets - lookahead) / np.maximum(domain_tokens, 1)
        rate_path = replace(rate_path, steps=(*rate_path.steps, (momentum, update)))
        totals, prev_totals = (
            _domain_totals(scored, rate_path.column(), len(domain_tokens)),
            totals,
        )
    if np.abs(totals - targets).max() > max_error:
        log.warning(
            "The mix has %s tokens by domain, not %s", totals.round(), targets.round()
        )
    return rate_path


def _domain_totals(scored: DataFrame, rate: Column, n_domains: int) -> np.ndarray:
    weighted = scored.withColumn("rate", rate).selectExpr(
        "rate * n_tokens AS tokens", "posteriors"
    )
    totals = weighted.selectExpr(
        *(f"sum(tokens * posteriors[{i}])" for i in range(n_domains))
    )
    return np.array([total or 0.0 for total in totals.first()])


def _count_tokens(
    tokenizer: SharedTokenizer, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in parts:
        encoded = tokenizer.encoder().encode(batch["text"])
        domain_ids = np.repeat(batch["label"].to_numpy(), np.diff(encoded.text_ids))
        keys, counts = np.unique(domain_ids << 32 | encoded.ids, return_counts=True)
        yield {"domain": keys >> 32, "id": keys & 0xFFFFFFFF, "n": counts}


def _classify(texts: pa.Array, model: DomainModel) -> Columns:
    encoded = model.tokenizer.encoder().encode(texts)
    offsets = encoded.text_ids
    ids = encoded.ids.astype(np.intp)
    scores = [
        segment_sums(row.take(ids, mode="clip"), offsets, float)
        for row in model.log_likelihoods
    ]
    # Tokens aren't independent, so normalise the log-likelihood by the square root of the length.
    scores = np.column_stack(scores) / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]
    scores += model.log_likelihoods[:, -1]
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return {
        "n_tokens": np.diff(offsets),
        "posteriors": rows_as_lists(odds / odds.sum(axis=1, keepdims=True)),
        "domain": pa.array(model.domains).take(odds.argmax(axis=1)),
    }

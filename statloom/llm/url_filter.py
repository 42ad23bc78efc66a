"""URL filtering with explicit rules first, then logistic regression on hashed character n-grams.

Parsing, feature extraction, training gradients and scoring are all Spark SQL expressions. No row
leaves the JVM, and classification needs no shuffle because rules and weights are plan literals.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.variants import bind
from statloom.llm.examples import bounded_sample
from statloom.session import cached

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_EXAMPLES_PER_TASK = 1_000


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights, one per hash bucket. A higher sum makes a block more likely."""

    weights: tuple[float, ...]
    intercept: float


def fit_url_model(
    labelled_df: DataFrame,
    n_buckets: int = 1 << 15,
    n_steps: int = 25,
    l2_penalty: float = 1e-4,
    max_labelled: int = 5_000,
) -> UrlModel:
    """Fit the model on at most ``max_labelled`` distinct rows of ``url`` and ``label``.

    Label 1 means block and 0 means allow; other labels and null URLs are ignored. Class weights are
    balanced, however rare one class is. If only one class is present, it is predicted for every
    URL; with no rows, every URL is allowed. Each step runs one aggregation and collects at most
    ``n_buckets`` sums to the driver.
    """
    valid_df = (
        labelled_df.select("url", "label")
        .filter("url IS NOT NULL AND label IN (0, 1)")
        .distinct()
    )
    sample = bounded_sample(valid_df, "url", max_labelled)
    sample = sample.withColumn("example", F.xxhash64("url", "label"))
    sample = sample.repartition(math.ceil(max_labelled / _EXAMPLES_PER_TASK), "example")
    with cached(_extract_features(sample, n_buckets)) as features:
        examples = features.filter(F.col("bucket") == n_buckets)
        n_rows, n_blocked = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_blocked in (0, n_rows):
            return UrlModel((0.0,), 1.0 if n_blocked else -1.0)
        class_weight = F.when(F.col("label") == 1, 0.5 / n_blocked).otherwise(
            0.5 / (n_rows - n_blocked)
        )

        # Use Adagrad so that n-gram weights learn as fast for rare hosts as for common ones.
        weights = [0.0] * (n_buckets + 1)
        grad_sq_sums = [1e-8] * (n_buckets + 1)
        for _ in range(n_steps):
            for bucket, gradient in _compute_gradient(
                features, class_weight, weights
            ).collect():
                gradient += l2_penalty * weights[bucket]
                grad_sq_sums[bucket] += gradient**2
                weights[bucket] -= 0.5 * gradient / math.sqrt(grad_sq_sums[bucket])
    return UrlModel(tuple(weights[:-1]), weights[-1])


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding or replacing the following columns.

    * ``host``: from the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased
    * ``path``: from the end of the host up to ``?``, ``#`` or the end
    * ``rule``: the name of the longest matching rule (the first listed wins ties), or null
    * ``block_score``: the predicted probability that the URL should be blocked
    * ``verdict``: the matching rule's verdict; otherwise ``block`` if the score is at least
      ``threshold``, else ``allow``

    A URL that is null or has no ``://`` gets an empty host and path and is scored by the intercept
    alone. Every input row produces one output row, including duplicates.
    """
    host = F.col("host")
    path = F.col("path")
    rule_conditions = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_conditions.append((matches, rule))
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    rule_names = (F.when(matches, rule.name) for matches, rule in rule_conditions)
    rule_verdicts = (F.when(matches, rule.verdict) for matches, rule in rule_conditions)
    return (
        _with_host_and_path(pages)
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_score", _hash_ngrams(len(model.weights)))
        .withColumn("block_score", _predict_probability(F.col("block_score"), model))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url, pattern = (
        F.coalesce(F.col("url").cast("string"), F.lit("")),
        "://([^/?#]*)([^?#]*)",
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, pattern, 1), uppercase, uppercase.lower())
    return df.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def _hash_ngrams(n_buckets: int) -> Column:
    """Return the hash bucket of every n-gram of ``host`` and ``path``, with boundary markers.

    A regex lookahead extracts all n-grams in one pass, so the cost is linear in the URL length.
    """
    bucket_exprs = (
        f"""transform(
            regexp_extract_all(concat('^', {col_name}, '$'), '(?s)(?=(.{{{n}}})).', 1),
            gram -> pmod(hash('{col_name}', gram), {n_buckets}))"""
        for col_name in ("host", "path")
        for n in NGRAM_LENGTHS
    )
    return F.expr(f"concat({', '.join(bucket_exprs)})")


def _feature_value(buckets: Column) -> Column:
    """Return the value of one n-gram, normalized so that long and short URLs have similar norms."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _predict_probability(buckets: Column, model: UrlModel) -> Column:
    # Pass the weights as JSON so the plan holds one literal instead of one expression per weight.
    # Parse them outside the loop: on local relations, Spark evaluates before constant folding.
    weight_sum = bind(
        F.from_json(F.lit(json.dumps(model.weights)), "array<double>"),
        lambda weights: F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        ),
    )
    return 1 / (1 + F.exp(-(model.intercept + weight_sum * _feature_value(buckets))))


def _extract_features(examples: DataFrame, n_buckets: int) -> DataFrame:
    """Return a ``bucket`` and ``value`` row per example and n-gram, plus one for the intercept."""
    buckets = F.col("buckets")
    hashed_df = _with_host_and_path(examples).select(
        "example", "label", _hash_ngrams(n_buckets).alias("buckets")
    )
    features = hashed_df.withColumn("value", _feature_value(buckets)).select(
        "example",
        "label",
        "value",
        F.explode(F.array_append(buckets, n_buckets)).alias("bucket"),
    )
    return features.withColumn("value", F.expr(f"if(bucket = {n_buckets}, 1, value)"))


def _compute_gradient(
    features: DataFrame, class_weight: Column, weights: Sequence[float]
) -> DataFrame:
    """Compute the gradient of the log loss with respect to each bucket's weight."""
    # Pass the weights as a single-row table to keep them out of the plan strings Spark retains.
    weights_df = features.sparkSession.sql(
        "VALUES (?) AS t (weights)", [json.dumps(weights)]
    )
    weight = weights_df.select(F.from_json("weights", "array<double>")).scalar()[
        F.col("bucket")
    ]
    margins = features.withColumn("weight", weight).selectExpr(
        "*", "sum(weight * value) OVER (PARTITION BY example) AS margin"
    )
    gradient = class_weight * F.expr("(1 / (1 + exp(-margin)) - label) * value")
    return margins.groupBy("bucket").agg(F.sum(gradient))

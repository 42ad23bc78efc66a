"""Bounded, deterministic sampling of labelled rows for training the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def deterministic_uniform(*keys: str | Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, keeping those with the lowest hash of ``key``."""
    key_hash = deterministic_uniform(key)
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    # Without this pre-filter, every partition would send ``max_rows`` rows to the final top-k.
    candidates_df = df.filter(key_hash < (2 * max_rows + 100) / n_rows)
    return candidates_df.orderBy(key_hash, *df.columns).limit(max_rows)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_labelled`` rows of ``labels_df``.

    Rows with a null id or label are dropped. The limit keeps the labels small enough to broadcast.
    """
    valid_labels_df = labels_df.select("doc_id", "label").dropna()
    sample_df = bounded_sample(valid_labels_df, "doc_id", max_labelled).distinct()
    return docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")

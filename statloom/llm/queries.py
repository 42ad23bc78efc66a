"""Queries that run the corpus operators on the tables of an input directory with standard settings.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``pages`` (``page_id``, ``url``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.mixing import fit_domain_model, mix_domains
from statloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from statloom.llm.packing import pack_documents
from statloom.llm.quality import fit_quality_model, score_quality
from statloom.llm.repetition import check_repetition
from statloom.llm.search import quantize, top_k
from statloom.llm.substrings import remove_repeated_passages
from statloom.llm.toxicity import fit_toxicity_model, score_toxicity
from statloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, fit_url_model
from statloom.sources.tables import read_columns

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.20, "fr": 0.20, "es": 0.15}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic passages.

    Labels in the 20% holdout set (``held_out``) are excluded from training.
    """
    docs = _load_texts(spark, data_dir)
    model = fit_toxicity_model(docs, _load_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(*_prediction_columns(0.5), "passages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a 0.3 threshold so borderline documents pass.

    Labels in the 20% holdout set (``held_out``) are excluded from training.
    """
    docs = _load_texts(spark, data_dir)
    model = fit_quality_model(docs, _load_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(*_prediction_columns(0.3))


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block pages by ``URL_RULES``, falling back to a model fit on ``labelled_urls``."""
    pages = read_columns(spark, data_dir, "pages", ("page_id", "url"))
    verdicts = filter_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sample counts to match ``LANGUAGE_WEIGHTS`` at the same corpus size."""
    docs = read_columns(
        spark, data_dir, "documents", ("doc_id", "text", "lang", "source")
    )
    model = fit_domain_model(
        docs, docs.selectExpr("doc_id", "lang AS label"), LANGUAGE_WEIGHTS
    )
    return mix_domains(docs, model, LANGUAGE_WEIGHTS, keep_text=False)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for every document and flag whether it passes the rules."""
    verdicts = check_repetition(_load_texts(spark, data_dir)).drop("text")
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    lead_cols += ["base_failed", "kept"]
    return verdicts.select(
        *lead_cols, *(name for name in verdicts.columns if name not in lead_cols)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum."""
    pieces = pack_documents(_load_texts(spark, data_dir), window=2048, end_id=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is a multiple of 100."""
    vectors = quantize(
        read_columns(spark, data_dir, "embeddings", ("vec_id", "embedding")), 1024
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words and checksum each document's remaining text."""
    deduped = remove_repeated_passages(_load_texts(spark, data_dir), min_words=20)
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    checksum = F.sha2(F.coalesce(single_spaced, F.lit("")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", checksum, "removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their two-word shingles, keeping the first per group."""
    return find_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", ("doc_id", "text"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_columns(spark, data_dir, "labels", ("doc_id", label_col))
    return labels.filter(~_is_held_out()).withColumnRenamed(label_col, "label")


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [
        F.col("doc_id"),
        _is_held_out().alias("held_out"),
        F.col("score"),
        predicted,
    ]

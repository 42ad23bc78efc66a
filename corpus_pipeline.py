"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files statloom.zip --conf spark.checkpoint.dir=<shared folder> \\
        corpus_pipeline.py <input folder> <output folder>

Each stage reads the full output of the previous stage and is materialized to the shared folder
before the next one starts. Every stage except the last preserves its input columns. Nulls,
duplicate rows and unusual text are handled as documented by each stage's operator in
``statloom.llm``. All stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.batches import columns_except
from statloom.llm.mixing import replicate_documents, fit_domain_model, mix_domains
from statloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from statloom.llm.packing import pack_documents
from statloom.llm.queries import LANGUAGE_WEIGHTS
from statloom.llm.repetition import check_repetition
from statloom.llm.substrings import remove_repeated_passages
from statloom.session import build_session, materialize
from statloom.sources.tables import table_path

# Fraction of the cleaned corpus's tokens to sample into the training mix.
TOKEN_BUDGET = 0.6


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or have null or empty text."""
    return _unnest_columns(
        check_repetition(_nest_columns(docs)).filter("kept"), like=docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that occur earlier in the corpus, and update ``n_chars``.

    A document is dropped if all of its words are removed.
    """
    deduped_df = remove_repeated_passages(_nest_columns(docs), min_words=50)
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("row.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unnest_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), like=docs
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a ``TOKEN_BUDGET`` fraction of the tokens to match the target language weights.

    The classifier is trained on documents with a known ``lang`` and labels every document from its
    text. No document is sampled twice, since that would undo the earlier deduplication.
    """
    model = fit_domain_model(
        docs, docs.selectExpr("doc_id", "lang AS label"), LANGUAGE_WEIGHTS
    )
    sampling_rates_df = mix_domains(
        _nest_columns(docs), model, LANGUAGE_WEIGHTS, budget=TOKEN_BUDGET, max_rate=1.0
    )
    return _unnest_columns(replicate_documents(sampling_rates_df), like=docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2,048-token sequences: one row per chunk, with token IDs and CRC."""
    chunks_df = pack_documents(docs, window=2048, end_id=1)
    checksummed_df = chunks_df.withColumn("ids_crc32", F.crc32("ids"))
    return checksummed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the other columns in a struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("row")
    )


def _unnest_columns(nested_df: DataFrame, like: DataFrame) -> DataFrame:
    return nested_df.select("text", "row.*").select(*columns_except(like, ()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("statloom corpus pipeline"), options.data).write.parquet(
        options.output
    )

"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  two\r\nOne  two\r\n\n\nOne  two",
    "nul\0 and\x1f bell\x08\x0e no\u00a0break \u00a0 em\u2003 \u2003space\u2028 \u0085 \u3000 end",
    "Ångström ångström İ ß 😀😀 é e\u0301 #*$%&|<> 日本語 の 文",
    "it's 'twas  we'll\n\n 123 4.5 <|endoftext|> a  <|endoftext|>\nb ",
    f"{'x' * 32} {'x' * 33} {'x' * 32}y {'x' * 33} {'x' * 5000}",
    "la " * 70,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, which may include duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def make_long_text(n_words: int = 250_000) -> str:
    """Generate a text long enough to span multiple slices."""
    rng = random.Random(0)
    return " ".join(rng.choices(random_words(rng, 3_000), k=n_words))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return local_table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.na`me")})


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_texts(data_dir: Path, texts: list[str | None]) -> str:
    """Write the ``documents`` table, using each text's index as its ``doc_id``."""
    doc_ids = pa.array(range(len(texts)), pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return write_tables(data_dir, documents=table)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids

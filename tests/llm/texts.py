"""Synthetic data and shared helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cross_checks import build_cross_check_sql
from tallyhouse.sources.storage import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases for every word-splitting implementation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two WORDS",
    "É é ß\x1cİ",
    "a\x0bb\x0cc\0d",
    "😀 漢字 😀",
    "!!! ???",
    "a " * 70,
]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate `num_words` random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], max_edits: int
) -> list[str]:
    """Return a copy of `words` with up to `max_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(max_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def split_words(text: str | None, fold_case: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if `fold_case` is set."""
    normalized = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if fold_case else {}
    )
    return re.findall(r"[^ \t-\r]+", normalized)


def shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. Non-empty input shorter than `width` produces a single shingle."""
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`. IDs start at 0 unless `texts` is a mapping."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_rows(data_dir: str) -> list[dict]:
    """Read the sample documents as a list of dicts."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_reference_query(name: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run the named DuckDB query over the documents and benchmark tables in `data_dir`, plus any extra tables."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    for table_name, table in extra_tables.items():
        connection.register(table_name, table)
    return connection.sql(build_cross_check_sql(name)).to_arrow_table()

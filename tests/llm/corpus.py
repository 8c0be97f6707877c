"""Helpers for building and reading small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hemalake.runtime import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ße çi".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É İ ǅ ß K no-break em\u0085next line \x1c\x00 nul",
    "😀 astral 𝒜𝒷 é 中文。 مرحبا",
    "\n\nblank lines\r\n\r\n",
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random three-syllable words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = ("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))
    return " ".join(
        f"{word}." if position % 10 == 0 else word
        for position, word in enumerate(words, start=1)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random syllables."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(SYLLABLES)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from ``texts``. By default, IDs are sequential from 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def stored(data_dir: str, table_name: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict mapping ``key_col`` to ``value_col``, sorted by key."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).sort_by(key_col)
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def read_document_texts(data_dir: str) -> list[str]:
    return list(stored(data_dir, "documents", "doc_id", "text").values())


def load_documents_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection

"""Synthetic text generators and shared test helpers."""

from __future__ import annotations

import random
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "soft": "la mi no su le ra vi o na me",
    "hard": "kr tz ug brak dorf pf ich zw ock gru",
    "cyrillic": "да но ми ру ка те сло во при ли",
}


def generate_prose(num_words: int, seed: int = 0, language: str = "soft") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def generate_gibberish(num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )


def read_table_rows(warehouse: str, table: str) -> list[dict]:
    return pq.read_table(f"{warehouse}/{table}.parquet").to_pylist()


def run_sql(sql: str, warehouse: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{warehouse}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(sql).fetchall())


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns set to "mine" whose names may collide with an operator's own columns."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def collect_by_key(df: DataFrame, key_col: str = "doc_id") -> dict:
    return {row[key_col]: row for row in df.toArrow().to_pylist()}

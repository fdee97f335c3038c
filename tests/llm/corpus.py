"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "size",
    "count",
    "field_0",
    "site",
    "host",
    "plan",
    "part",
    "part_number",
    "document",
    "record",
    "band",
    "first",
    "weight",
    "row",
    "vector",
    "odd.name",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 80) -> str:
    """Generate a sentence of random words. Different seeds share no word n-grams."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(words)) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        {"source": "web"} | dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)).collect()
    assert {value for row in rows for value in row} == {"mine"}


def run_sql(data_dir: Path, table: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(query).to_arrow_table()

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "document row rank size copies budget source_key text_hash model language ids kept keep start item "
    "queue place bytes spans weight fetch entry said part _salt a.b"
).split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate sentences of random words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "dor", "ph"]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(
    spark: SparkSession, rows: Sequence[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    records = [
        dict(zip(SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :]))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns or require quoting."""
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and IDs."""
    duplicate_text = generate_text(150, "shared")
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "en", None),
        (4, "word", "en", "Ünïcode"),
        (5, duplicate_text, "en", "web"),
        (6, duplicate_text, "de", "books"),
        (7, generate_text(120, 7), "en", "books"),
        (7, generate_text(120, 7), "en", "books"),
        (8, generate_text(100, "eight"), "en", "web"),
        (8, generate_text(110, "other eight"), "en", "web"),
        (None, generate_text(90, "nameless"), "en", "web"),
        (None, duplicate_text, None, None),
        (-(2**62), "😀 日本語のテキスト\x00 " * 40, "ja", ""),
        (2**62, generate_text(40_000, "long"), "en", "web"),
        (11, "x" * 5000, "en", "web"),
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: object) -> list:
    """Sort tuples that may contain nulls."""
    return sorted(rows, key=repr)

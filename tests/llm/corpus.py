"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

INT, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": INT,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": INT,
    },
    "labels": {"doc_id": INT, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": INT, "text": TEXT},
    "conversations": {"conv_id": INT, "turn": INT, "role": TEXT, "text": TEXT},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a b c \x1f \x00",
    "É é 😀 İ",
    "12 + 3!",
]


def table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def frame(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its `doc_id`."""
    return frame(spark, "documents", list(enumerate(texts)))


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def random_words(seed: object, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_words(words: list[str], positions: Sequence[int], tag: object) -> list[str]:
    """Return a copy of `words` with the given positions replaced by words derived from `tag`."""
    return [
        f"new{tag}at{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def split(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "12345 678",
    "x",
    "  two  spaces\tand\r\ntabs \x0b\x0c ",
    "nul \x00 byte",
    "naïve café à  la İstanbul ǅ   　 x",
    "汉字没有空格，也没有大小写。",
    "emoji 👩‍👩‍👧 and 𝔘𝔫𝔦𝔠𝔬𝔡𝔢",
    "the ▁mark, <s> and <|endoftext|> it's <0x41> we'll",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame. `ids` defaults to the index of each text."""
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "count", "a.b"))
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by `id_column`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def read_sample_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{table_name}.parquet")).to_pylist()


def write_source(spark: SparkSession, source_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)

"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "block",
    "ids",
    "score",
    "kept",
    "digest",
    "row_key",
    "label",
    "count",
    "_metadata",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ONE  two\n",
    "it's 12345, they'll say:\n\n  yes!  ",
    "Straße ΟΔΟΣ İstanbul é  no break\u0085 日本語のテキスト 👩‍🔬 \x00\x1c",
    "<|endoftext|> is only text here",
    "x" * 5_000,
]


def random_text(seed: int, n_words: int, alphabet: str = "aehinorst") -> str:
    """Generate a text of ``n_words`` short random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, n_words: int, seed: int) -> str:
    """Return the text with ``n_words`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_words):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 30_000)], start=-3))
    return [
        *rows,
        (100, random_text(1, 40)),
        (100, random_text(1, 40)),
        (100, random_text(2, 40)),
        (None, random_text(3, 9)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read the documents table in ``data_dir`` as a mapping from ``doc_id`` to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    }

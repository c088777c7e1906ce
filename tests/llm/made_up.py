"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
SCHEMAS |= dict.fromkeys(("chosen", "rejected"), SCHEMAS["conversations"])

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key salt site line lines content boilerplate counts peers kept quartiles fingerprint root component_id "
    "range target taken weight seed around spans score label answer digest payload copies piece fork chosen a.b "
    "row_no aligned a_id n word run chunk shard side said"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "É\xa0é \x1c \U0001f600 İ\x00",
    "\n\nx\n\nx\n",
)

_SYLLABLES = "an ble cor de en fi gal ho in jo ka lu mer no or pi qua re st tion un vé wo".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120) -> str:
    """Generate deterministic text from pseudo-words, with up to three sentences per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def _make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows],
        SCHEMAS[name],
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(name, rows))


def write_tables(folder, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(_make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in `COLLIDING_COLUMN_NAMES`, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def preserves_colliding_columns(rows: list, but: tuple[str, ...] = ()) -> bool:
    """Return whether the columns from `add_colliding_columns` are unchanged, ignoring those listed in `but`."""
    return all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMN_NAMES
        if name not in but
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

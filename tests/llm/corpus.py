"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import os
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

LONG_TEXT = " ".join(f"w{i * i % 9_973}" for i in range(60_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "Tied  text\nof five words"),
    (6, "Tied text of\t\tfive words"),
    (7, "A repeated row"),
    (7, "A repeated row"),
    (7, "Another text under a repeated id"),
    (None, "A row without an id"),
    (None, "A repeated row"),
    (None, None),
    (-(2**63), "Ünï\u00a0cödé İ 日本語 \U0001f600 e\u0301 \0 <|endoftext|> it's"),
    (2**63 - 1, LONG_TEXT),
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "body record key page owner overflow kept keep_id link identity fingerprint component_id first "
    "findings passages score spans verdict n_tokens start length offset ids origin key_bucket a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` rows, null-padded, plus ``CONFLICTING_COLUMNS``."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_df(spark, rows, SCHEMAS["documents"]).select("*", *extra_columns)


def collect_ids_and_texts(df: DataFrame) -> Counter:
    """Assert that the :func:`documents` columns are intact and count ``(doc_id, text)`` pairs."""
    assert df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    rows = df.collect()
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(row[:2] for row in rows)


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Iterable | DataFrame
) -> str:
    """Write all corpus tables to ``output_dir``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        rows = rows if isinstance(rows, DataFrame) else create_df(spark, rows, schema)
        rows.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against tables written by :func:`write_corpus`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


def library_ids(text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: Iterable[int]) -> int:
    return zlib.crc32(ids_to_bytes(ids))

"""Synthetic corpora and plain Python reference implementations for the corpus operators."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.tables import CORPUS_SCHEMAS
from tests.support import make_arrow_table

TEXT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ne su ta ri po ve da gu bi".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "id count row place score spans ids start length offset load host group draw rate vector "
    "weight toxic trusted domain content record payload fingerprint component_id _repeated a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  two  words ",
    "Straße été 汉字 🙂    　\n\nend.\x00",
    "it's they're 3.14, a.b!? x\u0085 y\x1f z",
    "a <|endoftext|> b  <|endoftext|>",
    "x" * 20_000,
    "la " * 30_000,
]


def prose(seed: int, n_words: int = 80, syllables=_SYLLABLES) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in _CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def compute_min_component_ids(ids, edges) -> dict:
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def serialize_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def compute_id_checksum(ids) -> int:
    return zlib.crc32(serialize_ids(ids))


def group_rows_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **rows_by_table) -> Path:
    for table, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return data_dir


def run_corpus_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(sql).to_arrow_table()

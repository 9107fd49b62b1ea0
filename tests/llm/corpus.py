"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "words",
    "lines",
    "given",
    "doc",
    "node",
    "row",
    "spans",
    "kept",
    "removed",
    "others",
    "a b.c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "a\x00b",
    "É ß İ 🙂 漢字",
    "a\x0bb\x0cc\x85d\xa0e\u2028f",
    "a " * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: int = 0) -> str:
    parts = text.split(" ")
    for position in positions:
        parts[position] = generate_text(1000 * seed + position + 10**6, 1)
    return " ".join(parts)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_documents_table(
    texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> pa.Table:
    """Build a documents table with extra columns that have conflicting names. IDs default to the row index."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {
            name: pa.array([name] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids)).repartition(2)


def make_duplicate_and_null_id_df(spark: SparkSession) -> DataFrame:
    """Return two identical rows, a row reusing their ID with different text, and a copy of the first with a null ID."""
    return make_documents_df(
        spark,
        [
            generate_text(1, 60),
            generate_text(1, 60),
            generate_text(2, 60),
            generate_text(1, 60),
        ],
        [7, 7, 7, None],
    )


def folder(
    path: Path,
    texts: Sequence[str | None],
    benchmark_texts: Sequence[str | None] = (),
    labels: Sequence[int | None] = (),
) -> str:
    pq.write_table(make_documents_table(texts), path / "documents.parquet")
    pq.write_table(
        make_documents_table(benchmark_texts).rename_columns({"doc_id": "item_id"}),
        path / "benchmark.parquet",
    )
    label_columns = {
        "doc_id": pa.array(range(len(labels)), pa.int64()),
        "quality": pa.array(labels, pa.int32()),
    }
    pq.write_table(pa.table(label_columns), path / "labels.parquet")
    return str(path)


def sample_texts(data_dir: str, table_name: str = "documents") -> list[str]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])["text"].to_pylist()


def collect_sorted_by_id(result: DataFrame) -> list[Row]:
    return sorted(result.collect(), key=lambda row: (row[0] is not None, row[0]))


def find_component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def components(sets: Sequence[set]) -> list[int]:
    """Return the lowest index in each set's connected component, linking all pairs with Jaccard similarity >= 0.8."""

    def is_similar(i: int, j: int) -> bool:
        num_shared = len(sets[i] & sets[j])
        return num_shared > 0 and 100 * num_shared >= 80 * (
            len(sets[i]) + len(sets[j]) - num_shared
        )

    return find_component_roots(
        len(sets),
        (pair for pair in combinations(range(len(sets)), 2) if is_similar(*pair)),
    )

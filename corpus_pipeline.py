"""Pipeline that turns raw documents into training-ready token IDs.

Each stage consumes the previous stage's output. All but the last preserve the input columns, regardless of
their names. Empty input gives empty output. Rows with the same ID are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amberline.llm import quality_rules
from amberline.llm.decontamination import find_contamination
from amberline.llm.expressions import DOCUMENT_KEY
from amberline.llm.jobs import read_table, tokenize
from amberline.llm.line_dedup import dedup_lines
from amberline.llm.near_dedup import find_near_duplicates
from amberline.llm.shuffles import join_to_texts, settle


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts always fail."""
    return quality_rules.filter_by_rules(docs, quality_rules.order_rules(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and drop documents with no lines left.

    `n_chars` is recomputed where lines were removed. Null and blank texts pass through unchanged.
    """
    passthrough = F.struct(
        F.lit(0).alias("text"),
        *(docs[f"`{name}`"] for name in docs.columns if name != "text"),
    )
    deduplicated = dedup_lines(
        docs.select("doc_id", "text", passthrough.alias("others"))
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(
            F.col("n_removed_lines") > 0, text_length
        ).otherwise(columns["n_chars"])
    remaining_docs = deduplicated.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of documents whose five-word shingles overlap by 80% or more.

    Rows with a null ID or no words are not clustered and are always kept.
    """
    return _exclude_documents(
        docs, "doc_id", find_near_duplicates(docs).where("NOT kept")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing all or part of a `benchmark` item from `sf_dir`. Null and empty texts are kept."""
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS doc_id", "text")
    return _exclude_documents(
        docs,
        DOCUMENT_KEY,
        find_contamination(keyed_docs, read_table(spark, sf_dir, "benchmark")),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text. Null text counts as empty."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(
    docs: DataFrame, key_expr: str, excluded_docs: DataFrame
) -> DataFrame:
    keyed_docs = docs.selectExpr("struct(*) AS given", f"{key_expr} AS doc_id")
    return join_to_texts(
        keyed_docs, excluded_docs.select("doc_id").distinct(), "doc_id", "anti"
    ).select("given.*")

"""Jobs that run each operator on a full table in a data directory with production settings."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from amberline.functions.sql import any_of, alias_exprs
from amberline.llm import bpe, quality_rules, secret_scan
from amberline.llm.context_mixing import score_with_mixing_model, train_mixing_model
from amberline.llm.decontamination import find_contamination
from amberline.llm.expressions import DOCUMENT_KEY
from amberline.llm.line_dedup import dedup_lines
from amberline.llm.near_dedup import BitMinHash, find_near_duplicates
from amberline.llm.quality_classifier import classify, train_classifier
from amberline.llm.shuffles import settle
from amberline.llm.suffix_dedup import remove_duplicate_substrings
from amberline.llm.unigram import score_with_unigram_model
from amberline.llm.url_filter import apply_url_rules
from amberline.skew.joins import join_null_safe

# URL filter rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
GOOD_QUALITY_SCORE = 0.7


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(map(list, zip(*URL_RULES))), ["verdict", "host", "path"])
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and a unigram baseline.

    One seventh of the documents is held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    train_df = docs.where(f"NOT {held_out}")
    keyed_df = docs.select(*alias_exprs(doc_id=DOCUMENT_KEY), "text")
    baseline = score_with_unigram_model(keyed_df, train_df).withColumnRenamed(
        "log10_probability", "base_score"
    )
    mixing = score_with_mixing_model(
        keyed_df, train_mixing_model(train_df)
    ).withColumnRenamed("log10_probability", "score")
    metrics = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    scores = baseline.join(mixing.dropDuplicates(["doc_id"]), "doc_id").select(
        "doc_id.doc_id", *metrics
    )
    return scores.select("doc_id", *alias_exprs(held_out=held_out), *metrics)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    docs = read_table(spark, data_dir, "documents")
    matches_by_doc = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    summary = matches_by_doc.agg(
        *alias_exprs(
            items="sort_array(collect_set(item_id))", min_distance="min(distance)"
        )
    )
    return join_null_safe(docs.select("doc_id"), summary, ["doc_id"], "left").select(
        "doc_id",
        *alias_exprs(
            contaminated="min_distance IS NOT NULL", item_ids="coalesce(items, array())"
        ),
        "min_distance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_held_out(folds=4)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(f"NOT {held_out}")
        .selectExpr("doc_id", "quality AS label")
    )
    score = "probabilities[1]"
    return classify(docs, train_classifier(docs.join(labels, "doc_id"))).select(
        "doc_id",
        *alias_exprs(
            held_out=held_out,
            score=score,
            predicted=f"int({score} >= {GOOD_QUALITY_SCORE}D)",
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_rules = (
        quality_rules.RULES[name] for name in ("too_short", "repeated_phrases")
    )
    base_failed = any_of(
        quality_rules.rule_to_sql(rule, metrics) for rule in base_rules
    )
    return quality_rules.evaluate_rules(
        docs, quality_rules.order_rules(docs), metrics
    ).select(
        "doc_id",
        *metrics,
        *alias_exprs(base_failed=base_failed, kept="rejected_by IS NULL"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count with digests of the ids and the text."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on four-word shingles, keeping the first per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), BitMinHash(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings, and return removal stats and a digest of the remainder."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=200, keep_first=False
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        *alias_exprs(
            n_removed="aggregate(spans, 0L, (removed, span) -> removed + span.end - span.start)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential counts by pattern, plus spans of credentials and random-looking strings."""
    scanned = settle(
        secret_scan.scan_documents(read_table(spark, data_dir, "documents"))
    )
    log_odds = secret_scan.train_markov_models(secret_scan.build_weak_labels(scanned))
    counts = {
        f"n_{pattern.kind}": f"bigint(size(filter(matches, span -> span.kind = '{pattern.kind}')))"
        for pattern in secret_scan.SECRET_PATTERNS
    }
    spans_sql = "concat_ws(',', transform({}, span -> concat_ws(':', span.kind, span.start, span.end)))".format
    return secret_scan.find_secrets(scanned, log_odds).select(
        "doc_id",
        *alias_exprs(
            **counts,
            base_sha256=f"sha2({spans_sql('matches')}, 256)",
            spans=spans_sql("spans"),
        ),
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token ids with digests of the ids and the decoded text. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    codec = bpe.BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    digests = alias_exprs(
        ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return bpe.encode(docs, codec, decode_again=True).select(
        "doc_id", "n_tokens", *digests, "token_ids"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(folds: int) -> str:
    return f"(crc32(string(doc_id)) % {folds} <=> 2)"

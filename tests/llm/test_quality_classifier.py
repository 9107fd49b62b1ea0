import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from amberline.llm.jobs import quality_scores
from amberline.llm.quality_classifier import classify, train_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    make_documents_df,
    generate_text,
    make_duplicate_and_null_id_df,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_on_both_classes(spark, medium_dir):
    rows = collect_sorted_by_id(quality_scores(spark, medium_dir))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    for quality in (0, 1):
        held_out_rows = [
            rows[row["doc_id"]]
            for row in labels
            if row["quality"] == quality and is_held_out(row["doc_id"])
        ]
        assert (
            sum(row.predicted == quality for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )


def test_ignores_held_out_labels_and_scores_edge_case_texts(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, 30) + " $$$" * 20 * (n % 2) for n in range(40)),
    ]
    labels = [None, 7, *([1, 0] * 24)]
    modified_labels = [0 if is_held_out(n) else label for n, label in enumerate(labels)]
    baseline_rows, modified_rows = (
        collect_sorted_by_id(
            quality_scores(
                spark,
                folder(tmp_path_factory.mktemp("labelled"), texts, labels=run_labels),
            )
        )
        for run_labels in (labels, modified_labels)
    )
    assert baseline_rows == modified_rows
    assert len(baseline_rows) == len(texts) and all(
        0 <= row.score <= 1 for row in baseline_rows
    )


def test_classifies_unseen_words_by_subword_features(spark):
    suffixes = ("ung ", "ción ", "ing ")
    docs_df = make_documents_df(
        spark, [generate_text(n, 12).replace(" ", suffixes[n % 3]) for n in range(150)]
    )
    model = train_classifier(
        docs_df.where("doc_id < 120").withColumn("label", F.col("doc_id") % 3),
        classes=3,
    )
    for doc_id, probabilities in classify(
        docs_df.where("doc_id >= 120"), model
    ).collect():
        assert (
            sum(probabilities) == pytest.approx(1) and probabilities[doc_id % 3] > 0.5
        )


def test_handles_duplicate_rows_null_ids_missing_labels_and_empty_table(
    spark, tmp_path
):
    untrained_model = train_classifier(
        make_duplicate_and_null_id_df(spark).withColumn(
            "label", F.lit(None).cast("int")
        )
    )
    assert [
        row.probabilities
        for row in classify(
            make_duplicate_and_null_id_df(spark), untrained_model
        ).collect()
    ] == [[0.5, 0.5]] * 4
    assert quality_scores(spark, folder(tmp_path, [])).collect() == []

import hashlib

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    generate_text,
    replace_words,
    make_duplicate_and_null_id_df,
)


def wrap_lines(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[n : n + words_per_line])
        for n in range(0, len(words), words_per_line)
    )


def test_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    footer = generate_text(1, 40)
    benchmark_item = generate_text(2, 30)
    texts = [
        f"{generate_text(3, 80)}\n{footer}",
        f"{generate_text(4, 80)}\n{replace_words(footer, [39])}",
        wrap_lines(generate_text(5, 120), 10),
        wrap_lines(generate_text(5, 120), 40),
        wrap_lines(generate_text(5, 120), 10),
        f"{generate_text(6, 60)} {benchmark_item}",
        generate_text(7, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    data_dir = folder(tmp_path, texts, [benchmark_item])
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [0, 1, 2, 3, 4, 5, 6],
        [0, 1, 2, 3, 5, 6],
        [0, 1, 2, 5, 6],
        [0, 1, 2, 6],
        [0, 1, 2, 6],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.where("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert [row.doc_id for row in collect_sorted_by_id(docs_df)] == expected_ids
    expected_texts = [texts[0], generate_text(4, 80), texts[2], texts[6]]
    assert [row.decoded_sha256 for row in collect_sorted_by_id(docs_df)] == [
        hashlib.sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_detects_contamination_after_line_dedup_removes_part_of_item(spark, tmp_path):
    benchmark_item = wrap_lines(generate_text(1, 48), 16)
    texts = [
        f"{generate_text(2, 60)} {benchmark_item} {generate_text(3, 60)}",
        f"{generate_text(4, 60)} {benchmark_item} {generate_text(5, 60)}",
        generate_text(6, 80),
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            corpus_pipeline.run(spark, folder(tmp_path, texts, [benchmark_item]))
        )
    ] == [2]


def test_handles_duplicate_rows_and_null_ids(spark, tmp_path):
    make_duplicate_and_null_id_df(spark).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert [
        row.doc_id
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    ] == [None, 7]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(tmp_path, [])).collect() == []

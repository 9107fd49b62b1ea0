import re
from collections import Counter

import pyarrow.parquet as pq

from amberline.llm.jobs import quality_verdicts
from amberline.llm.quality_rules import (
    RULES,
    evaluate_rules,
    order_rules,
    filter_by_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    make_documents_df,
    generate_text,
    sample_texts,
    make_duplicate_and_null_id_df,
    words,
)


def brute_force(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeated_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_reference(spark, small_dir, tmp_path):
    texts = [
        *sample_texts(small_dir),
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx",
        generate_text(1, 70_000) * 2,
    ]
    rows = collect_sorted_by_id(quality_verdicts(spark, folder(tmp_path, texts)))
    assert [row[1:7] for row in rows] == list(map(brute_force, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_filter_decisions_match_labels(spark, medium_dir):
    rows = collect_sorted_by_id(quality_verdicts(spark, medium_dir))
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    label_matches = [
        row.kept == bool(quality) for row, quality in labelled_rows if row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_each_rule_rejects_violating_document(spark):
    text_by_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} {generate_text(1, 30)}",
        "repeated_lines": generate_text(1, 200) + "\nmenu" * 4,
        "symbols": generate_text(1, 60).replace(" ", "## "),
        "word_length": " ".join(word * 4 for word in generate_text(1, 60).split()),
        "shouting": generate_text(1, 60).upper(),
        "digits": " ".join(map(str, range(1000, 1060))),
    }
    assert [
        row.rejected_by
        for row in collect_sorted_by_id(
            evaluate_rules(make_documents_df(spark, list(text_by_rule.values())), RULES)
        )
    ] == list(text_by_rule)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    expensive_predicate = "length(sha2(repeat(text, 5000), 512)) > 0 AND $n_words < 50"
    rules = {
        "costly": expensive_predicate,
        "idle": "$n_words < 0",
        "cheap": "$n_words < 50",
    }
    assert (
        list(
            order_rules(
                make_documents_df(
                    spark, [generate_text(n, n % 70) for n in range(300)]
                ),
                rules,
            )
        )[0]
        == "cheap"
    )


def test_rule_evaluation_short_circuits_for_rejected_documents(spark):
    rules = {"empty": "$n_words = 0", "would_divide_by_zero": "1 / $n_words < 0.1"}
    docs_df = make_documents_df(spark, [None, "", "one", generate_text(1, 20)])
    assert (
        filter_by_rules(docs_df, rules).collect()
        == docs_df.where("doc_id = 2").collect()
    )


def test_handles_duplicate_rows_null_ids_and_empty_table(spark, tmp_path):
    assert filter_by_rules(make_duplicate_and_null_id_df(spark), RULES).count() == 4
    assert quality_verdicts(spark, folder(tmp_path, [])).collect() == []

import random
from string import ascii_letters

from amberline.llm import line_dedup
from amberline.llm.line_dedup import LineSimilarity, dedup_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    components,
    make_documents_df,
    generate_text,
    replace_words,
    sample_texts,
    make_duplicate_and_null_id_df,
)


def reference_line_dedup(texts):
    documents = [(text or "").split("\n") for text in texts]
    lines = list(
        dict.fromkeys(
            line.encode().strip().decode() for lines in documents for line in lines
        )
    )
    encoded_lines = [line.encode("utf-16-be") for line in lines]
    roots = components(
        [
            {encoded[n : n + 16] for n in range(0, max(len(encoded) - 15, 1), 2)}
            for encoded in encoded_lines
        ]
    )
    root_by_line = dict(zip(lines, roots))
    seen = set()
    results = []
    for text, document in zip(texts, documents):
        retained_lines = []
        for line in document:
            content = line.encode().strip().decode()
            if not content or root_by_line[content] not in seen:
                retained_lines.append(line)
            seen.add(root_by_line[content])
        results.append(
            (text and "\n".join(retained_lines), len(document) - len(retained_lines))
        )
    return results


def test_sample_and_edge_case_texts_match_reference(spark, small_dir):
    long_text = generate_text(1, 30_000)
    texts = [
        *sample_texts(small_dir)[:120],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, [5]),
        "y\r\n\n y\n",
    ]
    docs_df = make_documents_df(spark, texts)
    result_df = dedup_lines(docs_df)
    rows = collect_sorted_by_id(result_df)
    assert [(row.text, row.n_removed_lines) for row in rows] == reference_line_dedup(
        texts
    )
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_handles_skewed_cluster_with_outliers_and_transitive_matches(
    spark, as_if_large
):
    rng = random.Random(0)
    base_text = generate_text(1, 45)
    chain = [generate_text(2, 60)]
    for step in range(12):
        chain.append(replace_words(chain[-1], [5 * step], step))
    texts = (
        [
            replace_words(base_text, rng.sample(range(45), 1 if n % 10 else 6), n)
            for n in range(900)
        ]
        + chain
        + [base_text] * 50
    )
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        dedup_lines(
            make_documents_df(spark, texts), LineSimilarity(band_rows=2, recall=0.99999)
        )
    )
    assert [(row.text, row.n_removed_lines) for row in rows] == reference_line_dedup(
        texts
    )


def test_default_lsh_bands_find_pairs_just_above_threshold(spark):
    originals = [generate_text(n, 50) for n in range(300)]
    texts = originals + [
        replace_words(text, [10, 30], n) for n, text in enumerate(originals)
    ]
    actual_counts = [
        row.n_removed_lines
        for row in collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))
    ]
    expected_counts = [count for _, count in reference_line_dedup(texts)]
    assert all(
        actual <= expected for actual, expected in zip(actual_counts, expected_counts)
    )
    assert sum(actual_counts) >= 0.97 * sum(expected_counts) > 250


def test_lines_repeating_same_phrase_match_regardless_of_length(spark):
    phrases = [generate_text(n, 4) + " " for n in range(40)]
    texts = [phrase * repeats for repeats in (3, 40, 2000) for phrase in phrases]
    rows = collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))
    assert [row.n_removed_lines for row in rows] == [0] * 40 + [1] * 80


def test_short_lines_with_mostly_empty_bins_are_matched(spark):
    originals = [generate_text(n, 5)[:16] for n in range(200)]
    texts = originals + [f"{text}x" for text in originals]
    actual_counts = [
        row.n_removed_lines
        for row in collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))
    ]
    expected_counts = [count for _, count in reference_line_dedup(texts)]
    assert all(
        actual <= expected for actual, expected in zip(actual_counts, expected_counts)
    )
    assert sum(actual_counts) >= 0.98 * sum(expected_counts) > 150


def test_shortest_pairs_at_threshold_meet_target_recall(spark):
    rng, pairs_per_size = random.Random(0), 3000
    sizes = [(11, 12), (12, 13), (14, 15), (15, 17)]
    lines = [
        ("".join(rng.sample(ascii_letters, long_len)), short_len)
        for short_len, long_len in sizes
        for _ in range(pairs_per_size)
    ]
    rows = collect_sorted_by_id(
        dedup_lines(
            make_documents_df(
                spark, [f"{line}\n{line[:short_len]}" for line, short_len in lines]
            )
        )
    )
    removed_counts = [
        sum(row.n_removed_lines for row in rows[n : n + pairs_per_size])
        for n in range(0, len(rows), pairs_per_size)
    ]
    assert min(removed_counts) >= 0.985 * pairs_per_size, removed_counts


def test_batched_shingles_produce_same_lsh_buckets_with_fewer_rows(spark):
    similarity = LineSimilarity()
    sizes = [*range(1, 60), 1000]
    lines_df = make_documents_df(
        spark, [generate_text(size, 400)[:size] for size in sizes]
    )
    lines_df = lines_df.selectExpr("doc_id AS node", "doc_id AS place", "text AS line")
    multipliers = random.Random(0).sample(range(1 << 30 | 1, 1 << 31, 2), 36)
    minhash_exprs = [
        f"array_min(transform(hashes, h -> pmod(pmod(h, {1 << 32}) * {multiplier}, {1 << 32})))"
        for multiplier in multipliers
    ]
    buckets_sql = ", ".join(
        f"xxhash64({n}, {', '.join(minhash_exprs[n::9])})" for n in range(9)
    )
    expected_df = lines_df.selectExpr(
        "node", f"{similarity.shingles('line')} AS hashes"
    )
    expected_df = expected_df.selectExpr("node", f"array({buckets_sql})")
    actual_df = line_dedup._compute_lsh_buckets(lines_df, similarity).select(
        "node", "buckets"
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())
    assert line_dedup._shingle_rows(lines_df, similarity).count() < sum(sizes) / 10


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = (
        dedup_lines(make_duplicate_and_null_id_df(spark))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(rows, key=str) == [
        (7, ""),
        (7, ""),
        (7, generate_text(2, 60)),
        (None, generate_text(1, 60)),
    ]
    assert dedup_lines(make_documents_df(spark, [])).collect() == []

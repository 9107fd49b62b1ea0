import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from amberline.llm.decontamination import (
    ItemIndex,
    find_contamination,
    substring_edit_distance,
)
from amberline.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    make_documents_df,
    generate_text,
    replace_words,
    sample_texts,
    make_duplicate_and_null_id_df,
)


def reference_edit_distance(pattern, words):
    row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (pattern_word != word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def plain(text):
    return (
        f" {' '.join(re.findall(r'[0-9a-z\x80-\U0010ffff]+', (text or '').lower()))} "
    )


def units(item):
    words = plain(item).split()
    lines = [plain(line).split() for line in item.split("\n")]
    return [
        words,
        *(words[n : n + 13] for n in range(len(words) - 12)),
        *(line for line in lines if len(line) >= 8),
    ]


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=70),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, words):
    assert substring_edit_distance(pattern, words) == reference_edit_distance(
        pattern, words
    )


def test_fuzzy_search_meets_target_recall_with_exact_distances():
    rng = random.Random(0)
    items = [generate_text(n, 5 + n % 140) for n in range(420)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        for edit in range(len(words) * (15 if n < 280 else 30) // 100):
            pos = rng.randrange(len(words))
            new_word = f"new{edit}"
            words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
        texts.append(
            f"{generate_text(n + 1000, n % 9)} {' '.join(words)} {generate_text(n + 2000, n % 7)}"
        )
    distances = [
        reference_edit_distance(item.split(), text.split())
        for item, text in zip(items, texts)
    ]
    expected = {
        (n, n, d)
        for n, d in enumerate(distances)
        if 100 * d <= 15 * len(items[n].split())
    }
    actual = set(ItemIndex.of(pa.array(items), 15, 0.95).search(pa.array(texts)))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) >= 266


def test_flags_contaminated_sample_documents_without_false_positives(spark, medium_dir):
    raw_items = sample_texts(medium_dir, "benchmark")
    items = list(map(plain, raw_items))
    expected = [
        [n for n, item in enumerate(items) if item in text]
        for text in map(plain, sample_texts(medium_dir))
    ]
    rows = collect_sorted_by_id(benchmark_leaks(spark, medium_dir))
    assert any(expected)
    for row, text, exact_match_ids in zip(
        rows, sample_texts(medium_dir), expected, strict=True
    ):
        assert set(exact_match_ids) <= set(row.item_ids) and row.contaminated == bool(
            row.item_ids
        )
        for fuzzy_match in (
            raw_items[n] for n in set(row.item_ids) - set(exact_match_ids)
        ):
            assert any(
                reference_edit_distance(unit, plain(text).split()) <= 0.15 * len(unit)
                for unit in units(fuzzy_match)
            )
        distances = [
            reference_edit_distance(items[n].split(), plain(text).split())
            for n in row.item_ids
        ]
        assert row.min_distance == min(distances, default=None)


def test_matches_item_passages_and_long_lines_but_not_short_phrases(spark):
    lines = [
        generate_text(1, 20),
        generate_text(2, 8),
        generate_text(3, 3),
        generate_text(4, 17),
    ]
    words = " ".join(lines).split()
    passages = [" ".join(words[n : n + 13]) for n in range(len(words) - 12)]
    contaminated = [*passages, lines[1], replace_words(lines[0], [9])]
    clean = [lines[2], " ".join(words[:11]), " ".join(words[20:26])]
    texts = [
        f"{generate_text(n + 100, 30)} {snippet} {generate_text(n + 200, n % 3)}"
        for n, snippet in enumerate(contaminated + clean)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(
            spark, [None, f"{generate_text(5, 9)}\n\n", "\n".join(lines)]
        ),
    )
    assert collect_sorted_by_id(matches_df) == [
        (n, 2, 48, reference_edit_distance(words, texts[n].split()))
        for n in range(len(contaminated))
    ]


def test_handles_edge_case_texts_and_items_across_multiple_blocks(spark):
    item = generate_text(1, 40)
    words = generate_text(1, 40).split()
    halves = [" ".join(words[:20]), " ".join(words[20:])]
    texts = [
        f"{generate_text(2, 200_000)} {replace_words(item, [0, 39])}",
        "!\n".join(words).upper(),
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [item, item, None, "", "?!", "漢字"], [1, 1, 2, 3, 4, None]
    )
    matches_df = find_contamination(
        make_documents_df(spark, texts).coalesce(1).orderBy("doc_id"),
        benchmark_df,
        block_bytes=200,
    )
    assert collect_sorted_by_id(matches_df) == [
        (0, 1, 40, 2),
        (1, 1, 40, 0),
        (2, 1, 40, 20),
        (3, 1, 40, 20),
        (10, None, 2, 0),
    ]


def test_handles_cjk_text_and_unicode_separators(spark):
    # The benchmark items and their surrounding text are synthetic.
    chinese = "小猫每天早上在花园里追蝴蝶"
    japanese = "ねこはコーヒーをのみません"
    spaced = generate_text(1, 6)
    texts = [
        f"据说{chinese}然后睡觉",
        f"据说{chinese.replace('猫', '狗')}然后睡觉",
        f"うちの{japanese}でした",
        spaced.replace(" ", "\xa0"),
        f"so—«{spaced}»…",
        f"🙂{spaced}🙂",
        "小狗每天晚上在家里睡觉",
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [chinese, japanese, spaced]),
    )
    assert collect_sorted_by_id(matches_df) == [
        (0, 0, 13, 0),
        (1, 0, 13, 1),
        (2, 1, 13, 0),
        (3, 2, 6, 0),
        (4, 2, 6, 0),
        (5, 2, 6, 0),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, tmp_path):
    matches_df = find_contamination(
        make_duplicate_and_null_id_df(spark),
        make_benchmark_df(spark, [generate_text(1, 20)]),
    )
    assert [row.doc_id for row in collect_sorted_by_id(matches_df)] == [None, 7, 7]
    assert (
        find_contamination(
            make_duplicate_and_null_id_df(spark), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        benchmark_leaks(spark, folder(tmp_path, [], [generate_text(1, 20)])).collect()
        == []
    )

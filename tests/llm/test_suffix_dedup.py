import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from amberline.llm.jobs import repeated_passages
from amberline.llm.suffix_dedup import (
    longest_previous_factors,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    folder,
    make_documents_df,
    generate_text,
    sample_texts,
    make_duplicate_and_null_id_df,
)


def reference_suffix_dedup(texts, min_length, keep_first):
    """Return the removed spans and retained bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[n : n + min_length]
        for text in encoded_texts
        for n in range(len(text) - min_length + 1)
    )
    seen, results = set(), []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for n in range(len(text) - min_length + 1):
            if window_counts[window := text[n : n + min_length]] > 1:
                if window in seen or not keep_first:
                    removal_mask[n : n + min_length] = b"x" * min_length
                seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 4))
def test_longest_previous_factors(text, min_length):
    suffix_array = sorted(range(len(text)), key=lambda n: text[n:])
    lcp_array = np.array(
        [len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffix_array)],
        int,
    )
    expected_lengths = [
        max((len(commonprefix([text[n:], text[m:]])) for m in range(n)), default=0)
        for n in suffix_array
    ]
    actual_lengths = longest_previous_factors(
        np.array(suffix_array), lcp_array, min_length
    )
    assert actual_lengths.tolist() == [
        length * (length >= min_length) for length in expected_lengths
    ]


def test_sample_and_edge_case_texts_match_reference(spark, small_dir, tmp_path):
    long_text = generate_text(1, 30_000)
    short_text = generate_text(2, 200)
    boundary_texts = [
        long_text[-200:],
        long_text[500:699],
        short_text[:100],
        short_text[100:200],
        short_text[:200],
        "é" * 101,
        "z" * 200,
    ]
    texts = [*sample_texts(small_dir), *EDGE_CASE_TEXTS, long_text, *boundary_texts]
    rows = collect_sorted_by_id(repeated_passages(spark, folder(tmp_path, texts)))
    for row, text, (spans, retained_bytes) in zip(
        rows, texts, reference_suffix_dedup(texts, 200, False), strict=True
    ):
        size = len((text or "").encode())
        assert row[1:] == (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_dense_duplicates_with_skewed_anchors(spark, as_if_large, keep_first):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(60)]
    texts += (
        [
            f"{generate_text(n, 3)}{generate_text(0, 5)}{generate_text(n + 100, 3)}"
            for n in range(40)
        ]
        + texts[:5]
        + ["ab" * 50]
    )
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), 12, keep_first, pieces_per_block=20
        )
    )
    assert [(row.spans, row.kept) for row in rows] == reference_suffix_dedup(
        texts, 12, keep_first
    )
    assert all(row.text == row.kept.decode(errors="replace") for row in rows)


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = (
        remove_duplicate_substrings(make_duplicate_and_null_id_df(spark))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(rows, key=str) == [
        (7, ""),
        (7, ""),
        (7, generate_text(2, 60)),
        (None, generate_text(1, 60)),
    ]
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []

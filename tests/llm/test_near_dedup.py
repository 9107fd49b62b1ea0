import random

import numpy as np
import pytest

from amberline.llm.jobs import near_duplicate_groups
from amberline.llm.near_dedup import BitMinHash, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    components,
    folder,
    make_documents_df,
    generate_text,
    replace_words,
    sample_texts,
    make_documents_table,
)
from tests.llm.corpus import make_duplicate_and_null_id_df, words


def shingles(text, shingle_size):
    tokens = words(text, lower=True)
    return {
        tuple(tokens[n : n + shingle_size])
        for n in range(max(len(tokens) - shingle_size + 1, 1))
    } - {()}


def reference_near_dedup(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in enumerate(components(shingle_sets))
    ]


def test_sample_and_edge_case_texts_match_reference(spark, small_dir, tmp_path):
    long_text = generate_text(1, 100_000)
    boundary_texts = [
        generate_text(2, 103),
        generate_text(2, 83),
        generate_text(3, 103),
        generate_text(3, 82),
    ]
    short_texts = ["One two", "one\tTWO", "two one", "é b", "É b", "a a a a"]
    texts = [
        *sample_texts(small_dir),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *short_texts,
        long_text,
        replace_words(long_text, [9]),
    ]
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, folder(tmp_path, texts))
    ) == reference_near_dedup(texts, 4)


def test_clusters_larger_than_block_size_stay_connected(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    chain = [generate_text(1, 150)]
    for step in range(14):
        chain.append(replace_words(chain[-1], [10 * step, 10 * step + 5], step))
    texts = [
        replace_words(base_text, rng.sample(range(150), n % 6), n) for n in range(240)
    ] + chain
    texts += [replace_words(text, [70], 999) for text in texts[5::6]]
    rng.shuffle(texts)
    assert collect_sorted_by_id(
        find_near_duplicates(make_documents_df(spark, texts), block_docs=24)
    ) == reference_near_dedup(texts, 5)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 200, 350])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash = BitMinHash(shingle_words=1, bits=bits)
    texts = [
        f"{generate_text(n // 2, shared)} {generate_text(n + 1000, 400 - shared)}"
        for n in range(200)
    ]
    packed = minhash.sketch(make_documents_table(texts).to_batches()[0])["signature"]
    signatures = np.frombuffer(b"".join(packed), np.uint64).reshape(200, bits, -1)
    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(shared / (800 - shared), abs=0.025)


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    assert (
        collect_sorted_by_id(find_near_duplicates(make_duplicate_and_null_id_df(spark)))
        == [(None, 56, None, True)] + [(7, 56, 7, True)] * 3
    )
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []

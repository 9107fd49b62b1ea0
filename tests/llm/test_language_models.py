import math
import random
import time
import timeit
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from amberline.llm import arrays, context_mixing, unigram
from amberline.llm.arrays import Ragged
from amberline.llm.context_mixing import (
    Contexts,
    score_with_mixing_model,
    train_mixing_model,
)
from amberline.llm.jobs import language_model_scores
from amberline.llm.shuffles import top_n_condition
from amberline.llm.unigram import score_with_unigram_model
from amberline.session import materialize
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
from tests.traffic import measure_shuffle_bytes


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_mixing_model(
        make_documents_df(spark, sample_texts(small_dir)[:150]),
        Contexts(slot_bits=16),
        warmup_docs=30,
    )


def reference_unigram_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield len(token_counts), sum(map(bool, token_counts)), total, pytest.approx(
            score
        )


def reference_total_bits(model, text):
    ngrams = model.contexts.grams(Ragged.of_bytes(pa.array([text])))
    logits = [
        model.logits[cells].view(np.int8).reshape(-1, 4)
        for cells in model.contexts.cells(ngrams)
    ]
    weights = model.weights.swapaxes(1, 2).astype(float)
    corrections = model.corrections.astype(float)
    total_bits = 0.0
    for block_start in range(0, len(text), context_mixing.BLOCK_BYTES):
        gradients = np.zeros_like(weights)
        errors = np.zeros_like(corrections)
        for pos in range(
            block_start, min(block_start + context_mixing.BLOCK_BYTES, len(text))
        ):
            gate = text[pos - 1] >> 5 if pos else 0
            for bit_index in range(8):
                inputs = (
                    np.array(
                        [
                            nibble_logits[pos, bit_index % 4]
                            for nibble_logits in logits[bit_index // 4 :: 2]
                        ]
                    )
                    / 16
                )
                mixed_logit = inputs @ weights[:, bit_index, gate]
                level = int(min(max(2 * mixed_logit + 16, 0), 31))
                prob_one = 1 / (
                    1 + math.exp(-mixed_logit - corrections[bit_index, level])
                )
                bit = text[pos] >> 7 - bit_index & 1
                total_bits -= math.log2(prob_one if bit else 1 - prob_one)
                gradients[:, bit_index, gate] += (bit - prob_one) * inputs
                errors[bit_index, level] += bit - prob_one
        weights += np.clip(
            context_mixing.MIXER_RATE * gradients,
            -context_mixing.MIXER_STEP,
            context_mixing.MIXER_STEP,
        )
        corrections += context_mixing.REFINER_RATE * errors
    return total_bits


def test_unigram_baseline_and_holdout_split_match_reference(spark, small_dir, tmp_path):
    texts = [*sample_texts(small_dir), *EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    held_out = [zlib.crc32(str(n).encode()) % 7 == 2 for n in range(len(texts))]
    rows = collect_sorted_by_id(language_model_scores(spark, folder(tmp_path, texts)))
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(
        reference_unigram_scores(texts, train_texts)
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert median(row.bits_per_byte for row in rows if row.held_out) < 3


def test_unigram_scores_match_reference_when_rare_words_are_joined(spark, small_dir):
    texts = sample_texts(small_dir)[:30]
    docs_df = make_documents_df(spark, texts)
    rows = collect_sorted_by_id(
        score_with_unigram_model(
            docs_df, docs_df.where("doc_id < 20"), frequent_words=100
        )
    )
    assert [row[1:] for row in rows] == list(
        reference_unigram_scores(texts, texts[:20])
    )


def test_joined_word_count_scales_linearly_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        unigram,
        "settle",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )

    def count_joined_words(num_docs):
        # Each synthetic document has 20 shared words and 10 unique words.
        docs_df = make_documents_df(
            spark,
            [
                f"{generate_text(0, 20)} {generate_text(n + 1, 10)}"
                for n in range(num_docs)
            ],
        )
        score_with_unigram_model(
            docs_df, docs_df.where("doc_id % 8 > 0"), frequent_words=100
        )
        return materialized_dfs[-1].selectExpr("sum(size(rare))").first()[0]

    assert 0 < count_joined_words(40) <= 5 * count_joined_words(8)


@pytest.mark.parametrize("orders", [(1, 2, 3, 4), (0,), (7, 2)])
@pytest.mark.parametrize("bucket_bits", [3, 19])
def test_slot_lookup_requests_exactly_the_non_broadcast_keys(
    monkeypatch, orders, bucket_bits
):
    monkeypatch.setattr(arrays, "_BUCKET_BITS", bucket_bits)
    contexts = Contexts(orders)
    texts = context_mixing._append_terminator(
        pa.array(
            [*(generate_text(n, 3000) for n in range(8)), *EDGE_CASE_TEXTS, "\0" * 9]
        )
    )
    keys, counts = np.unique(
        contexts.slots(contexts.grams(texts))[0], return_counts=True
    )
    for threshold in (0, 1, 20, counts.max()):
        missing_keys = contexts.keys_beyond(
            pa.chunked_array([keys[counts > threshold]]), texts
        )
        assert sorted(missing_keys.to_pylist()) == keys[counts <= threshold].tolist()


def test_missing_slot_lookup_avoids_sorting_most_broadcast_ngrams(monkeypatch):
    contexts, sort_sizes = Contexts(), []
    texts = context_mixing._append_terminator(
        pa.array([generate_text(n, 300) for n in range(8)])
    )
    broadcast_contexts, _ = contexts.of_texts(texts)
    monkeypatch.setattr(
        context_mixing,
        "counted",
        lambda ngrams: sort_sizes.append(len(ngrams)) or arrays.counted(ngrams),
    )
    assert (
        len(contexts.keys_beyond(pa.chunked_array([broadcast_contexts.keys]), texts))
        == 0
    )
    assert sum(sort_sizes) < len(texts.values) / 10


def test_context_counts_are_exact_for_broadcast_and_joined_slots(spark):
    texts = [*(generate_text(n, 100) for n in range(8)), *EDGE_CASE_TEXTS]
    expected = defaultdict(Counter)
    for text in texts:
        padded = bytes(4) + (text or "").encode() + b"\xff"
        for pos, byte in enumerate(padded[4:], 4):
            for context in (padded[pos - order : pos] for order in (1, 2, 3, 4)):
                expected[context, None][byte >> 4] += 1
                expected[context, byte >> 4][byte & 15] += 1
    counts = context_mixing.SlotCounts.of(
        make_documents_df(spark, texts), Contexts(slot_bits=8)
    )
    frequent, rare = (
        table["cells"].to_pylist()
        for table in (counts.frequent.value, counts.rare.toArrow())
    )
    assert 0 < len(frequent) <= 256
    expected_cells = (
        [16 * count + nibble for nibble, count in sorted(slot.items())]
        for slot in expected.values()
    )
    assert sorted(frequent + rare) == sorted(expected_cells)


def test_scores_are_independent_of_broadcast_slot_count(spark, small_dir, monkeypatch):
    monkeypatch.setattr(context_mixing, "_SCORED_AT_ONCE", 20_000)
    docs_df = make_documents_df(spark, sample_texts(small_dir)[:40])
    models = (
        train_mixing_model(
            docs_df.where("doc_id < 30"), Contexts(slot_bits=n), warmup_docs=8
        )
        for n in (6, 18)
    )
    small_broadcast_scores, large_broadcast_scores = (
        [
            row.bits_per_byte
            for row in collect_sorted_by_id(score_with_mixing_model(docs_df, model))
        ]
        for model in models
    )
    assert len(
        small_broadcast_scores
    ) == 40 and small_broadcast_scores == pytest.approx(large_broadcast_scores)


def test_mixer_training_is_order_independent_for_texts_exceeding_warmup_bytes(spark):
    docs_df = make_documents_df(spark, [generate_text(n, 200) for n in range(12)])
    forward_model, reversed_model = (
        train_mixing_model(df, warmup_bytes=1000)
        for df in (docs_df, docs_df.orderBy(-docs_df.doc_id))
    )
    assert forward_model.corrections.any() and np.ptp(forward_model.weights) > 0
    assert forward_model.weights == pytest.approx(
        reversed_model.weights
    ) and forward_model.corrections == pytest.approx(reversed_model.corrections)


def test_batched_mixing_matches_bitwise_reference(model, small_dir):
    texts = [
        text.encode()[:size]
        for text, size in zip(sample_texts(small_dir)[150:], (1, 700, 256, 3, 257))
    ]
    expected = [reference_total_bits(model, text) for text in texts]
    assert model.bits(Ragged.of_bytes(pa.array(texts))) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("orders", [(2,), (1, 3, 5)])
def test_mixing_matches_bitwise_reference_for_any_predictor_count(orders):
    texts = [generate_text(n, 30 * n + 1).encode() for n in range(4)]
    batch = Ragged.of_bytes(pa.array(texts))
    contexts, ngrams = Contexts(orders).of_texts(batch)
    logits = context_mixing._bit_logits(
        np.bincount(ngrams.cells.ravel(), minlength=16 * (len(contexts.keys) + 1))
    )
    weights = np.random.default_rng(0).uniform(
        0.1, 0.5, (len(orders), context_mixing.GATES, 8)
    )
    model = context_mixing.MixingModel(
        contexts, logits, weights, np.zeros((8, context_mixing.LEVELS))
    )
    assert model.bits(batch) == pytest.approx(
        [reference_total_bits(model, text) for text in texts], rel=1e-3
    )


def test_model_serialization_does_not_slow_down_scoring(model, small_dir):
    texts = Ragged.of_bytes(pa.array(sample_texts(small_dir)))

    def time_scoring(scorer):
        return min(
            timeit.repeat(
                lambda: scorer.bits(texts), timer=time.thread_time, number=1, repeat=5
            )
        )

    baseline_seconds = time_scoring(model)
    assert (
        time_scoring(cloudpickle.loads(cloudpickle.dumps(replace(model, counts=None))))
        < 2 * baseline_seconds
    )


def test_scoring_with_joined_slots_shuffles_texts_once(spark, monkeypatch):
    # Synthetic texts over a three-letter alphabet have few slots, so text dominates the shuffle size.
    docs_df = materialize(
        make_documents_df(
            spark,
            ["".join(random.Random(n).choices("abc", k=20_000)) for n in range(30)],
        )
    )
    trained_model = train_mixing_model(docs_df, Contexts(slot_bits=4))
    monkeypatch.setattr(context_mixing, "_SCORED_AT_ONCE", 50_000)
    monkeypatch.setattr(context_mixing, "settle", materialize)
    baseline_bytes, _ = measure_shuffle_bytes(
        spark, docs_df.select("doc_id", "text").repartition(2).collect
    )
    shuffle_bytes, scores_df = measure_shuffle_bytes(
        spark, lambda: score_with_mixing_model(docs_df, trained_model)
    )
    assert scores_df.count() == 30 and shuffle_bytes < 1.5 * baseline_bytes


def test_top_n_condition_respects_limit_without_splitting_ties(spark):
    counts_df = spark.createDataFrame(pa.table({"n": [1000, 3, 2, 2, 1]}))
    assert [
        counts_df.where(top_n_condition(counts_df, "n", limit)).count()
        for limit in (0, 3, 4, 9)
    ] == [0, 2, 4, 5]


def test_next_byte_probabilities_sum_to_one(model, small_dir):
    prefix = max(sample_texts(small_dir), key=len).encode()[:300]
    bits = model.bits(
        Ragged.of_bytes(
            pa.array([prefix] + [prefix + bytes([byte]) for byte in range(256)])
        )
    )
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_characters(
    spark, model, small_dir
):
    texts = [text for text in sample_texts(small_dir)[150:] if len(text) > 300]
    shuffled = ["".join(random.Random(0).sample(text, len(text))) for text in texts]
    scores = [
        row.bits_per_byte
        for row in collect_sorted_by_id(
            score_with_mixing_model(make_documents_df(spark, texts + shuffled), model)
        )
    ]
    assert all(
        original_score < shuffled_score
        for original_score, shuffled_score in zip(scores, scores[len(texts) :])
    )


def test_handles_duplicate_rows_null_ids_no_training_data_and_empty_table(
    spark, model, tmp_path
):
    docs_df = make_duplicate_and_null_id_df(spark)
    assert [
        row[1:] for row in score_with_unigram_model(docs_df, docs_df.limit(0)).collect()
    ] == [(61, 0, 0, 0.0)] * 4
    assert sorted(
        Counter(
            row.bits_per_byte
            for row in score_with_mixing_model(docs_df, model).collect()
        ).values()
    ) == [1, 3]
    assert language_model_scores(spark, folder(tmp_path, [])).collect() == []

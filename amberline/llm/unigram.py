"""A word unigram model with add-one smoothing, used as the baseline for more complex language models."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import Ragged, counted, take_unchecked, hash_words
from amberline.llm.batches import iter_chunks, map_documents
from amberline.llm.shuffles import settle

_HASH_BATCH_SIZE = 1 << 18
_LOOKUP_BATCH_SIZE = 8 << 20


def score_with_unigram_model(
    docs: DataFrame, train_docs: DataFrame, frequent_words: int = 1 << 21
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `log10_probability` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and each word is identified by a 64-bit hash. Every
    text, even a null one, ends with an end-of-text token. A token seen c times in N training tokens with
    vocabulary size V has probability (c + 1) / (N + V + 1).

    Words with a relative frequency above 1 / `frequent_words` are broadcast, so there are fewer than
    `frequent_words` of them. The rest are joined, one row per occurrence. Thresholding on frequency instead of
    rank keeps the joined fraction of tokens roughly constant, and the broadcast bounded, as the corpus and its
    vocabulary grow.
    """
    partial_counts = train_docs.select("text").mapInArrow(
        _count_words, "word long, n long"
    )
    counts = settle(partial_counts.groupBy("word").agg(*alias_exprs(n="sum(n)")))
    num_end_tokens = train_docs.count()
    num_words, vocab_size = counts.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    num_tokens = num_words + num_end_tokens
    vocab_size = vocab_size + (num_end_tokens > 0)
    is_frequent = f"n > {num_tokens // frequent_words}"
    frequent_counts = counts.where(is_frequent).toArrow()
    lookup = frequent_counts["word"].to_numpy(), np.log10(
        frequent_counts["n"].to_numpy() + 1
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(lookup)

    schema = "n_words long, n_frequent long, frequent_logs double, rare array<long>"
    texts = docs.select("doc_id", "text")
    partial_scores = map_documents(
        texts,
        lambda chunk: _look_up_log_probs(chunk, *lookup_bc.value),
        schema,
        _LOOKUP_BATCH_SIZE,
    )
    partial_scores = settle(
        partial_scores.select("*", *alias_exprs(row="monotonically_increasing_id()"))
    )
    rare_scores = (
        partial_scores.select("row", *alias_exprs(word="explode(rare)"))
        .join(counts.where(f"NOT {is_frequent}").hint("merge"), "word")
        .groupBy("row")
        .agg(*alias_exprs(n_rare="count(*)", rare_logs="sum(log10(n + 1))"))
    )
    log_count_sum = (
        f"frequent_logs + coalesce(rare_logs, 0) + log10({num_end_tokens + 1})"
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        *alias_exprs(
            n_tokens="n_words + 1",
            n_known=f"n_frequent + coalesce(n_rare, 0) + {int(num_end_tokens > 0)}",
            train_tokens=f"{num_tokens}L",
            log10_probability=f"{log_count_sum} - (n_words + 1) * log10({num_tokens + vocab_size + 1})",
        ),
    )


def _tokenize_and_hash(docs: pa.RecordBatch) -> Ragged:
    parts = [
        hash_words(Ragged.of_bytes(pc.ascii_lower(chunk["text"])))
        for chunk in iter_chunks([docs], _HASH_BATCH_SIZE)
    ]
    hashes = np.concatenate([part.values for part in parts]).view(np.int64)
    return Ragged.of_lengths(hashes, np.concatenate([part.lengths for part in parts]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(counted(_tokenize_and_hash(batch).values)), ["word", "n"]
        )


def _look_up_log_probs(
    docs: pa.RecordBatch, vocab: np.ndarray, vocab_log_counts: np.ndarray
) -> dict:
    words = _tokenize_and_hash(docs)
    indices = (
        pc.index_in(words.values, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
    )
    log_counts = Ragged(
        take_unchecked(np.append(vocab_log_counts, 0), indices), words.offsets
    )
    rare_words = words.where(log_counts.values == 0)
    return {
        "n_words": words.lengths,
        "n_frequent": words.lengths - rare_words.lengths,
        "frequent_logs": log_counts.sums(),
        "rare": rare_words.to_lists(),
    }

"""A text classifier on averaged subword embeddings (Joulin et al., 2016), trained by stochastic gradient descent."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import GOLDEN_RATIO_64, Ragged, hash_ngrams, hash_words
from amberline.llm.batches import iter_chunks, map_documents
from amberline.llm.shuffles import bounded_sample

_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes words, word bigrams and character n-grams (sizes `char_grams`) into 2 ** `bucket_bits` buckets.

    A document vector is the average of each feature family's mean embedding. Bigrams already seen in the text
    map to a single sentinel feature, since averaging alone can't detect repetition.
    """

    char_grams: Sequence[int] = (3, 4, 5)
    bucket_bits: int = 18

    def families(self, texts: pa.Array) -> list[Ragged]:
        words = hash_words(Ragged.of_bytes(texts))
        characters = Ragged.of_characters(texts)
        bigrams = hash_ngrams(words, 2)
        codes = (
            pa.array(bigrams.values + bigrams.rows.view(np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        bigrams.values[1:][
            codes[1:] <= np.maximum.accumulate(codes)[:-1]
        ] = GOLDEN_RATIO_64
        hashed = [
            words,
            bigrams,
            *(hash_ngrams(characters, width) for width in self.char_grams),
        ]
        return [
            Ragged(
                (ngrams.values >> 64 - self.bucket_bits).view(np.int64), ngrams.offsets
            )
            for ngrams in hashed
        ]

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in the document vector."""
        families = self.families(texts)
        for row in range(len(texts)):
            sizes = np.array([len(family[row]) for family in families])
            buckets, inverse = np.unique(
                np.concatenate([family[row] for family in families]),
                return_inverse=True,
            )
            weights = np.bincount(inverse, 1 / np.repeat(sizes * len(families), sizes))
            yield buckets.astype(np.int32), weights.astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    features: FeatureHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_classifier(
    labelled_docs: DataFrame,
    classes: int = 2,
    features: FeatureHasher = FeatureHasher(),
    dimensions: int = 8,
    epochs: int = 6,
    learning_rate: float = 0.2,
    max_rows: int = 4000,
    max_bytes: int = 10 << 20,
) -> SubwordClassifier:
    """Train a classifier on (`doc_id`, `text`, `label`) rows, ignoring those whose label isn't a valid class index.

    Training uses a deterministic random sample of whole texts, capped at `max_rows` and `max_bytes`. With no
    labelled rows, the model predicts a uniform distribution.
    """
    valid_docs = labelled_docs.where(f"label BETWEEN 0 AND {classes - 1}")
    sample = bounded_sample(
        valid_docs.select("doc_id", "label", *_sanitize_utf8()), max_rows, max_bytes
    )
    bags = [
        bag
        for chunk in iter_chunks(sample.to_batches(), _CHUNK_BYTES)
        for bag in features.bags(chunk["text"])
    ]
    labels = sample["label"].to_pylist()
    rng = np.random.default_rng(0)

    embeddings = np.zeros((1 << features.bucket_bits, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    shuffled_rows = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, row in enumerate(shuffled_rows):
        (buckets, weights), step_size = bags[row], learning_rate * (
            1 - step / len(shuffled_rows)
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = -_softmax(hidden @ output + bias)
        error[labels[row]] += 1
        # Normalize the update so the change in the document vector is independent of the number of features.
        embeddings[buckets] = vectors + np.outer(
            step_size * weights / (weights @ weights or 1), output @ error
        )
        output += step_size / dimensions * np.outer(hidden, error)
        bias += step_size * error
    return SubwordClassifier(features, embeddings, output, bias)


def classify(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return `doc_id` and class `probabilities` for each row. Empty and null texts are scored on the bias only."""
    # Averaging and the output layer are both linear, so tasks only need the precomputed per-bucket logits.
    bucket_logits = (model.embeddings @ model.output).T.copy()
    features = model.features
    bias = model.bias

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        families = features.families(chunk["text"])
        logits = np.tile(bias.astype(float), (len(chunk), 1))
        for family in families:
            sums = [
                Ragged(class_logits.take(family.values), family.offsets).sums()
                for class_logits in bucket_logits
            ]
            logits += np.transpose(
                sums / (np.maximum(family.lengths, 1) * len(families))
            )
        return {"probabilities": _softmax(logits).tolist()}

    return map_documents(
        docs.select("doc_id", *_sanitize_utf8()),
        predict_chunk,
        "probabilities array<double>",
        _CHUNK_BYTES,
    )


def _sanitize_utf8() -> list:
    return alias_exprs(text="make_valid_utf8(text)")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

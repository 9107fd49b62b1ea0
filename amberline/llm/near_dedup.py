"""Cluster near-duplicate documents using b-bit MinHash (Li and König, 2010)."""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import (
    Ragged,
    hash_ngrams,
    splitmix64_mix,
    hash_windows,
    hash_words,
)
from amberline.llm.batches import map_documents
from amberline.llm.components import union_find
from amberline.llm.group_links import find_spanning_edges
from amberline.llm.shuffles import join_to_texts, join_skewed, settle

# For block sizing, this many shingles count as one additional document.
_SHINGLES_PER_DOCUMENT = 256


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash that matches documents at `percent` Jaccard similarity on shingles of `shingle_words` words.

    A signature keeps the low `bits` of each of `bands` × `band_rows` MinHash values. With the defaults, banding
    and estimation have a combined false negative rate of a few per million for pairs at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    bits: int = 2

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    @property
    def lowest_estimate(self) -> float:
        """The cutoff for estimated similarity, five standard errors below the threshold."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self.percent / 100 - 5 * math.sqrt(
            match_prob * (1 - match_prob) / self.minima
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = hash_words(Ragged.of_bytes(pc.ascii_lower(texts)))
        ngrams = hash_ngrams(words, self.shingle_words)
        is_short = (words.lengths > 0) & (ngrams.lengths == 0)
        short_text_hashes = [
            hash_windows(words[row], len(words[row]))[0]
            for row in np.flatnonzero(is_short)
        ]
        hashes = splitmix64_mix(
            np.insert(ngrams.values, ngrams.offsets[:-1][is_short], short_text_hashes)
        )
        shingles = Ragged.of_lengths(hashes, ngrams.lengths + is_short)
        for row in range(len(shingles)):
            shingles[row].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[shingles.offsets] = True
        return shingles.where(is_new[:-1])

    def sketch(self, docs: pa.RecordBatch) -> dict:
        sets = self.shingle_sets(docs["text"])
        hashes = sets.values.astype(np.uint32)
        non_empty_rows = np.flatnonzero(sets.lengths)
        seeds = splitmix64_mix(np.arange(1, self.minima + 1, dtype=np.uint64))
        minhashes = np.zeros((len(sets), self.minima), np.uint32)
        for n, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            minhashes[non_empty_rows, n] = np.minimum.reduceat(
                hashes * multiplier, sets.offsets[non_empty_rows]
            )
        buckets = (
            splitmix64_mix(minhashes + seeds).reshape(-1, self.band_rows).sum(axis=1)
        )
        return {
            "n_shingles": sets.lengths,
            "digest": [
                hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))
            ],
            "signature": [planes.tobytes() for planes in self.pack(minhashes)],
            "buckets": Ragged.of_lengths(
                buckets.view(np.int64), np.full(len(sets), self.bands)
            ).to_lists(),
        }

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack each document's MinHash values into 64-bit words, with one bit plane per retained bit."""
        padded = np.pad(minhashes.astype(np.uint8), [(0, 0), (0, -self.minima % 64)])
        planes = padded[:, None, :] >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        return np.packbits(planes, axis=2).view(np.uint64)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random collisions in the low bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(other_signatures ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    def by_signature(
        self, docs: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = (
            Ragged.of_bytes(docs["signature"])
            .values.view(np.uint64)
            .reshape(len(docs), self.bits, -1)
        )
        return (
            lambda row, candidates: self.estimate(
                signatures[row], signatures[candidates]
            )
            >= self.lowest_estimate
        )

    def by_full_sets(
        self, docs: pa.RecordBatch
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        signature_filter = self.by_signature(docs)
        sets = Ragged.of_bytes(docs["shingles"]).viewed_as("u8")
        sizes = sets.lengths
        diffs = _diff_from_majority(sets)
        mask = np.zeros(diffs.values.max(initial=0) + 1, np.int32)

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = signature_filter(row, candidates)
            diff = diffs[row]
            other_diffs = diffs.take(candidates[is_match])
            mask[diff] = 1
            distances = (
                len(diff)
                + other_diffs.lengths
                - 2 * Ragged(mask[other_diffs.values], other_diffs.offsets).sums()
            )
            mask[diff] = 0
            total_sizes = sizes[row] + sizes[candidates[is_match]]
            is_match[is_match] = 100 * (total_sizes - distances) >= self.percent * (
                total_sizes + distances
            )
            return is_match

        return is_similar


def find_near_duplicates(
    docs: DataFrame, minhash: BitMinHash = BitMinHash(), block_docs: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. Rows with no words or a null id match nothing
    and are kept. Ids are integers, and rows with the same id count as one document.

    Identical shingle sets are deduplicated first. Signatures are compared within each LSH bucket to form candidate
    clusters, and only then are full shingle sets fetched to find the exact components of each cluster. Buckets
    and clusters of any size are processed in blocks of about `block_docs` documents.
    """
    docs = docs.select("doc_id", "text")
    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    sketches = settle(map_documents(docs, minhash.sketch, schema))
    unique_sketches = settle(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            *alias_exprs(
                node="bigint(min(doc_id))",
                signature="first(signature)",
                buckets="first(buckets)",
            )
        )
    )
    signatures = unique_sketches.select("node", "signature")

    entries = unique_sketches.select("node", *alias_exprs(group="explode(buckets)"))
    shared_buckets = entries.groupBy("group").count().where("count > 1")
    candidates = (
        join_skewed(entries, shared_buckets, ["group"], "semi")
        .join(signatures, "node")
        .selectExpr("*", "1 AS weight")
    )
    clusters = union_find(
        find_spanning_edges(settle(candidates), minhash.by_signature, block_docs)
    )

    clustered = clusters.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    ).distinct()
    members = _build_shingle_sets(docs, clustered, minhash).join(
        clustered.join(signatures, "node"), "node"
    )
    roots = union_find(
        find_spanning_edges(settle(members), minhash.by_full_sets, block_docs)
    )

    digest_roots = unique_sketches.join(roots, "node", "left").select(
        "digest", *alias_exprs(root="coalesce(root, node)")
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(root, doc_id))"
    return join_skewed(sketches, digest_roots, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        *alias_exprs(component_id=component_expr, kept=f"doc_id <=> {component_expr}"),
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: BitMinHash
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = minhash.shingle_sets(batch["text"])
        return {
            "shingles": sets.to_binary(),
            "weight": 1 + sets.lengths // _SHINGLES_PER_DOCUMENT,
        }

    texts = join_to_texts(docs, nodes.selectExpr("node AS doc_id"), "doc_id", "semi")
    sets = map_documents(texts, shingle_batch, "shingles binary, weight long")
    return sets.selectExpr("bigint(doc_id) AS node", "shingles", "weight")


def _diff_from_majority(sets: Ragged) -> Ragged:
    """Return each set's symmetric difference from the shingles in most sets, as zero-based shingle ids.

    Two sets differ exactly where their diffs do, and the diffs of near-duplicates are small.
    """
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_common = 2 * counts > len(sets)
    common_ids = np.flatnonzero(is_common)
    rows = sets.rows
    in_majority = is_common[shingle_ids]
    is_missing = np.ones((len(sets), len(common_ids)), bool)
    is_missing[
        rows[in_majority], np.cumsum(is_common)[shingle_ids[in_majority]] - 1
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.concatenate([rows[~in_majority], missing_rows])
    shingle_ids = np.concatenate([shingle_ids[~in_majority], common_ids[missing_cols]])
    return Ragged.of_lengths(
        shingle_ids[np.argsort(rows, kind="stable")],
        np.bincount(rows, minlength=len(sets)),
    )

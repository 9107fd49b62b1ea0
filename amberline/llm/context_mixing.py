"""Text scoring with online logistic context mixing, the bit prediction method of the PAQ family of compressors.

Each predictor estimates the odds of the next bit from corpus counts, conditioned on an exact match of the last
few bytes and the preceding bits of the current byte. A mixer takes a weighted sum of their logits, with weights
gated by bit position and the class of the previous byte, and an adaptive table corrects the sum. Both are updated
after every block of bytes and reset to the same initial state for each text, so rows are scored independently.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import (
    Ragged,
    empty_aligned,
    counted,
    sliding_uint64,
    factorize,
    take_unchecked,
    run_starts,
    prefilter_unknown,
    factorize_bounded,
)
from amberline.llm.batches import iter_chunks
from amberline.llm.shuffles import top_n_condition, join_skewed, settle

BLOCK_BYTES = 256
MIXER_RATE = 0.003
MIXER_STEP = 0.1
REFINER_RATE = 0.02

GATES, LEVELS = 8, 32
LOGIT_UNIT = 1 / 16

# Larger batches of texts or cells would not fit in the CPU cache.
_PARALLEL_TEXTS = 8
_SLOT_BATCH_SIZE = 768
_PREFILTER_BATCH_SIZE = 1 << 16
_SCORED_AT_ONCE = 4 << 20
_BUNDLES_PER_TASK = 4
_WARMUP_BATCH_SIZE = 4

# Weights are stored scaled by this power of two, so the mixer output is in units of correction table levels.
_WEIGHT_SCALE = 2 * LOGIT_UNIT
_STEP_RANGE = np.float32(-MIXER_STEP * _WEIGHT_SCALE), np.float32(
    MIXER_STEP * _WEIGHT_SCALE
)
_BOTH_LEAVES_MULTIPLIER = np.uint64(1 << 32 | 1)
_CLEAR_LOW_NIBBLE_MASK = ~np.uint64(15 << 56)


@dataclass(frozen=True)
class Contexts:
    """The predictors' context `orders` (in bytes, at most 7) and the `keys` of the currently loaded slots.

    A slot has 16 cells, one per nibble value. Each context has one slot for the high nibble of the next byte, and
    one low-nibble slot per high nibble. Keys encode all of this exactly, so slots never collide. Up to
    2 ** `slot_bits` of the most frequent slots are broadcast and the rest are joined, which does not affect results.
    """

    orders: Sequence[int] = (1, 2, 3, 4)
    slot_bits: int = 18
    keys: np.ndarray = field(default_factory=partial(np.empty, 0, np.int64))

    def grams(self, texts: Ragged) -> np.ndarray:
        """Return one uint64 n-gram per byte: the byte in the top bits, and its history within the same text below."""
        max_order = max(self.orders)
        ngrams = sliding_uint64(np.concatenate([np.zeros(7, np.uint8), texts.values]))[
            :-7
        ] & _high_bytes_mask(max_order + 1)
        for position in range(max_order):
            ngrams[
                texts.offsets[:-1][texts.lengths > position] + position
            ] &= _high_bytes_mask(position + 1)
        return ngrams

    def slots(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot keys and nibbles of each n-gram's top byte, with two rows per order: high, then low."""
        byte = ngrams >> 56
        history = ngrams << 8
        keys = []
        for order in self.orders:
            context = (history & _high_bytes_mask(order)) + np.uint64(order << 5)
            keys += [context, context + 16 + (byte >> 4)]
        nibbles = np.stack([byte >> 4, byte & 15]).astype(np.int8)
        return np.stack(keys).view(np.int64), np.tile(nibbles, (len(self.orders), 1))

    def of_grams(self, ngrams: np.ndarray) -> tuple["Contexts", np.ndarray]:
        """Return a copy with only the slots used by `ngrams`, and a row of cell indices per n-gram (see `cells`).

        `ngrams` must be sorted with `_argsort_by_context`, so that equal contexts of any order are contiguous.
        """
        history = ngrams << 8
        byte = (ngrams >> 56).view(np.int64)
        keys, cells_by_order, n_slots = [], {}, 0
        for order in set(self.orders):
            starts = run_starts(history & _high_bytes_mask(order))
            context_keys = (history[starts] & _high_bytes_mask(order)).view(
                np.int64
            ) + (order << 5)
            high_cells = np.repeat(
                16 * np.arange(len(starts)), np.diff(starts, append=len(ngrams))
            ) + (byte >> 4)
            used_cells, low_slots = factorize_bounded(high_cells, 16 * len(starts))
            keys += [
                context_keys,
                context_keys[used_cells >> 4] + 16 + (used_cells & 15),
            ]
            cells_by_order[order] = high_cells + 16 * n_slots, 16 * (
                low_slots + n_slots + len(starts)
            ) + (byte & 15)
            n_slots += len(starts) + len(used_cells)
        cell_indices = np.array(
            [cells for order in self.orders for cells in cells_by_order[order]]
        ).T.copy()
        return replace(self, keys=np.concatenate(keys)), cell_indices

    def of_texts(self, texts: Ragged) -> tuple["Contexts", "_Grams"]:
        """Return a copy with only the slots used by `texts`, and the texts' n-grams indexed against those slots."""
        ngrams, ngram_ids = factorize(self.grams(texts))
        sort_order = _argsort_by_context(ngrams)
        used_contexts, cells = self.of_grams(ngrams[sort_order])
        ranks = np.empty(len(ngrams), np.int32)
        ranks[sort_order] = np.arange(len(ngrams))
        return used_contexts, _Grams(texts, take_unchecked(ranks, ngram_ids), cells)

    def keys_beyond(self, frequent_keys: pa.ChunkedArray, texts: Ragged) -> pa.Array:
        """Return the slot keys used by `texts` that are not in `frequent_keys`.

        An n-gram's rarest slot is the low-nibble slot of its longest context, so checking that slot first
        filters out most n-grams.
        """
        max_order = max(self.orders)
        keys = frequent_keys.to_numpy().view(np.uint64)
        max_order_low_keys = keys[keys & 0xF0 == (max_order << 5) + 16]
        known_ngrams = (
            max_order_low_keys << 60
            | (max_order_low_keys & _high_bytes_mask(max_order)) >> 8
        )
        ngrams, _ = counted(
            prefilter_unknown(
                map(self.grams, texts.runs(_PREFILTER_BATCH_SIZE)),
                known_ngrams,
                _CLEAR_LOW_NIBBLE_MASK,
            )
        )
        used_contexts, _ = self.of_grams(ngrams[_argsort_by_context(ngrams)])
        matched_keys = frequent_keys.filter(
            pc.is_in(frequent_keys, pa.array(used_contexts.keys))
        )
        return pc.filter(
            used_contexts.keys, pc.invert(pc.is_in(used_contexts.keys, matched_keys))
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key among the loaded slots. Unknown keys map to an empty slot at the end."""
        return (
            pc.index_in(keys, pa.array(self.keys))
            .fill_null(len(self.keys))
            .to_numpy()
            .astype(np.int64)
        )

    def cells(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cell indices of each n-gram's top byte, with two rows per order: high nibble, then low."""
        keys, nibbles = self.slots(ngrams)
        return 16 * self.numbers(keys.ravel()).reshape(keys.shape) + nibbles

    def counts_in(self, *tables: pa.Table) -> np.ndarray:
        """Look up the count of every loaded cell in tables with the `SlotCounts` schema."""
        counts = np.zeros(16 * (len(self.keys) + 1))
        for table in tables:
            slot_ids = self.numbers(table["slot"].to_numpy())
            matches = np.flatnonzero(slot_ids < len(self.keys))
            cells = table["cells"].take(matches).combine_chunks()
            packed = cells.flatten().to_numpy()
            counts[
                np.repeat(16 * slot_ids[matches], cells.value_lengths().to_numpy())
                + (packed & 15)
            ] = (packed >> 4)
        return counts


@dataclass(frozen=True)
class _Grams:
    """Dictionary-encoded n-grams of `texts`: `numbers` has an n-gram id per byte, `cells` a row per distinct n-gram."""

    texts: Ragged
    numbers: np.ndarray
    cells: np.ndarray

    def left_out(
        self, first: int, end: int, counts: np.ndarray
    ) -> tuple["_Grams", np.ndarray]:
        """Hold out the texts in the range [`first`, `end`).

        Returns those texts, reindexed to the n-grams and slots they use, and the counts of those slots with the
        texts' own contribution subtracted.
        """
        offsets = self.texts.offsets[first : end + 1]
        byte_range = slice(offsets[0], offsets[-1])
        used_ngrams, ngram_ids = factorize_bounded(
            self.numbers[byte_range], len(self.cells)
        )
        cells = take_unchecked(self.cells, used_ngrams)
        used_slots, slot_ids = factorize_bounded(cells >> 4, len(counts) // 16)
        cells &= 15
        cells |= np.left_shift(slot_ids, 4, out=slot_ids)
        counts = take_unchecked(counts.reshape(-1, 16), used_slots).ravel()
        np.subtract.at(
            counts,
            cells.ravel(),
            np.bincount(ngram_ids).astype(np.float64).repeat(cells.shape[1]),
        )
        return (
            _Grams(
                Ragged(self.texts.values[byte_range], offsets - offsets[0]),
                ngram_ids,
                cells,
            ),
            counts,
        )

    def evidence(self, logits: np.ndarray) -> "_Evidence":
        gates = np.pad(self.texts.values >> 5, (1, 0))
        gates[self.texts.offsets] = 0
        padded_arrays = (
            np.pad(values, (0, BLOCK_BYTES))
            for values in (self.numbers, self.texts.values, gates)
        )
        return _Evidence(
            offsets=self.texts.offsets,
            blocks=[
                sliding_window_view(values, BLOCK_BYTES) for values in padded_arrays
            ],
            inputs=take_unchecked(
                logits, self.cells, empty_aligned(self.cells.shape, np.uint32)
            ).view(np.uint64),
        )


@dataclass(frozen=True)
class SlotCounts:
    """Training corpus counts: one row per `slot` with its non-empty `cells`, each packed as `16 * count + nibble`.

    `frequent` is sorted by ascending frequency. `size` is the number of bytes counted, including terminators.
    """

    contexts: Contexts
    frequent: Broadcast
    rare: DataFrame
    size: int

    @classmethod
    def of(cls, train_docs: DataFrame, contexts: Contexts) -> "SlotCounts":
        ngrams = train_docs.select("text").mapInArrow(
            partial(_count_ngrams, contexts), "gram long, n long"
        )
        ngrams = ngrams.groupBy("gram").agg(*alias_exprs(n="sum(n)"))
        nibbles = ngrams.mapInArrow(
            partial(_count_nibbles, contexts), "slot long, half byte, n long"
        )
        cells_sql = ", ".join(
            f"16 * sum(n) FILTER (WHERE half = {nibble}) + {nibble}"
            for nibble in range(16)
        )
        slots = settle(
            nibbles.groupBy("slot").agg(
                *alias_exprs(uses="sum(n)", cells=f"array_compact(array({cells_sql}))")
            )
        )
        is_frequent = top_n_condition(slots, "uses", 1 << contexts.slot_bits)
        frequent_slots = (
            slots.where(is_frequent)
            .toArrow()
            .sort_by("uses")
            .drop_columns("uses")
            .combine_chunks()
        )
        rare_slots = slots.where(f"NOT {is_frequent}").drop("uses")
        n_bytes = slots.selectExpr("coalesce(sum(uses), 0)").first()[0] // (
            2 * len(contexts.orders)
        )
        return cls(
            contexts,
            train_docs.sparkSession.sparkContext.broadcast(frequent_slots),
            rare_slots,
            n_bytes,
        )

    def map_groups(
        self,
        docs: DataFrame,
        n_groups: int,
        size: int,
        func: Callable[[pa.Table, _Grams, np.ndarray], dict],
        schema: StructType | str,
    ) -> DataFrame:
        """Hash `docs` (`size` bytes in total) into groups and call `func` with their rows, n-grams and cell counts.

        Small groups are bundled into one call so that they share a slot lookup. Rows are sorted by
        group id (`lot`) and then by text.
        """
        contexts = self.contexts
        frequent_slots = self.frequent

        def find_missing_slots(rows: pa.Table) -> pa.Table:
            keys = contexts.keys_beyond(
                frequent_slots.value["slot"],
                _append_terminator(rows["text"].combine_chunks()),
            )
            return pa.table(
                {"asked_by": pa.repeat(rows["bundle"][0], len(keys)), "slot": keys}
            )

        def process_bundle(rows: pa.Table, rare_slots: pa.Table) -> pa.Table:
            # Row order after a shuffle is nondeterministic, so sort to keep the learned parameters reproducible.
            rows = rows.sort_by([("lot", "ascending"), ("text", "ascending")])
            used_contexts, ngrams = contexts.of_texts(
                _append_terminator(rows["text"].combine_chunks())
            )
            return pa.table(
                func(
                    rows,
                    ngrams,
                    used_contexts.counts_in(frequent_slots.value, rare_slots),
                )
            )

        # Keep the number of bundles per task constant regardless of corpus size.
        n_bundles = min(n_groups, size // _SCORED_AT_ONCE + 1)
        n_partitions = -(-n_bundles // _BUNDLES_PER_TASK)
        grouped = docs.select(
            "doc_id",
            "text",
            *alias_exprs(lot=f"pmod(xxhash64(doc_id, text), {n_groups})"),
        )
        grouped = (
            grouped.select("*", *alias_exprs(bundle=f"lot % {n_bundles}"))
            .repartition(n_partitions, "bundle")
            .groupBy("bundle")
        )
        matched_slots = self.rare.limit(0).select("*", *alias_exprs(asked_by="0L"))
        if not self.rare.isEmpty():
            # Keeping the slot lookup and `func` in one query plan lets them reuse the same shuffle of the texts.
            matched_slots = join_skewed(
                grouped.applyInArrow(find_missing_slots, "asked_by long, slot long"),
                self.rare,
                ["slot"],
            )
        return settle(
            grouped.cogroup(
                matched_slots.repartition(n_partitions, "asked_by").groupBy("asked_by")
            ).applyInArrow(process_bundle, schema)
        )


@dataclass(frozen=True)
class MixingModel:
    """Model parameters: `logits` for the four bits of each loaded cell, and the initial `weights` and `corrections`.

    A trained model loads only the broadcast slots; `score_with_mixing_model` fetches the rest from `counts`.
    """

    contexts: Contexts
    logits: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    counts: SlotCounts | None = None

    def bits(self, texts: Ragged) -> np.ndarray:
        """Return the code length of each text in bits, using only the loaded slots."""
        ngrams, ngram_ids = factorize(self.contexts.grams(texts))
        evidence = _Grams(texts, ngram_ids, self.contexts.cells(ngrams).T).evidence(
            self.logits
        )
        return evidence.bits(self.weights, self.corrections)


@dataclass(frozen=True)
class _Evidence:
    """Predictor outputs for the texts delimited by `offsets`, computed once per distinct n-gram.

    `blocks` holds block-sized sliding windows, one per byte position, over the n-gram ids, target bytes and gates.
    `inputs` has one row per n-gram and one uint64 per predictor, which packs the per-bit logits as signed bytes.
    """

    offsets: np.ndarray
    blocks: Sequence[np.ndarray]
    inputs: np.ndarray

    def bits(self, weights: np.ndarray, corrections: np.ndarray) -> np.ndarray:
        """Return the code length of each text in bits."""
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        total_bits = np.zeros(len(lengths))
        mixers = _Mixers(self.inputs, _PARALLEL_TEXTS)
        for start in range(0, len(longest_first), _PARALLEL_TEXTS):
            rows = longest_first[start : start + _PARALLEL_TEXTS]
            mixers.start_from(weights, corrections)
            prob_products, miss_sums = zip(
                *(mixers.costs(*block) for block in self._read(rows, mixers))
            )
            text_indices = [i for block in miss_sums for i in range(len(block))]
            block_bits = _code_lengths(
                np.concatenate(prob_products), np.concatenate(miss_sums)
            )
            total_bits[rows] = np.bincount(text_indices, block_bits)
        return total_bits

    def warmed_up(
        self, weights: np.ndarray, corrections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and corrections after training on shuffled mini-batches of similar-length texts."""
        longest_first = np.argsort(-np.diff(self.offsets), kind="stable")
        batch_starts = range(0, len(longest_first), _WARMUP_BATCH_SIZE)
        mixers = _Mixers(self.inputs, _WARMUP_BATCH_SIZE)
        for start in np.random.default_rng(self.offsets[-1]).permutation(batch_starts):
            rows = longest_first[start : start + _WARMUP_BATCH_SIZE]
            mixers.start_from(weights, corrections)
            for _ in self._read(rows, mixers):
                pass
            weights, corrections = mixers.average(len(rows))
        return weights, corrections

    def _read(
        self, rows: np.ndarray, mixers: "_Mixers"
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Process a batch of texts, sorted longest first, and yield each block's predictions for unfinished texts."""
        text_starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - text_starts
        block_offsets = np.arange(0, lengths[0], BLOCK_BYTES)[:, None]
        block_starts = (text_starts + block_offsets)[block_offsets < lengths]
        end = 0
        ngram_ids, targets, gates = (windows[block_starts] for windows in self.blocks)
        for remaining in (lengths - block_offsets).tolist():
            active_lengths = [length for length in remaining if length > 0]
            start, end = end, end + len(active_lengths)
            yield mixers.predict_and_learn(
                ngram_ids[start:end],
                targets[start:end],
                gates[start:end],
                active_lengths,
            )


class _Mixers:
    """Per-text weights, corrections and scratch buffers for a batch of up to `batch_size` texts.

    Buffers are reused across blocks so that they stay in the CPU cache. They are all allocated inside the task,
    because `np.add.at` is many times slower on an array whose dtype was unpickled.
    """

    def __init__(self, inputs: np.ndarray, batch_size: int):
        n_orders = inputs.shape[1]
        self._inputs = inputs
        self._weights = empty_aligned((n_orders, batch_size, GATES, 8), np.float32)
        self._half_corrections = empty_aligned((batch_size * 8 * LEVELS,), np.float32)
        self._one_hot = np.eye(GATES, dtype=np.float32)
        self._signs = (
            np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
                np.float32
            )
            * 2
            - 1
        )
        self._first_gates = GATES * np.arange(batch_size)[:, None].repeat(
            BLOCK_BYTES, 1
        )
        self._first_levels = LEVELS * np.arange(8 * batch_size, dtype=np.int32).reshape(
            -1, 1, 8
        ).repeat(BLOCK_BYTES, 1)
        # Clipping is several times faster with array bounds than with scalars.
        self._zero, self._top_level, self._worst_miss = bounds = empty_aligned(
            (3, BLOCK_BYTES, 8), np.float32
        )
        bounds.T[:] = 0, LEVELS - 1, -7.5
        self._rooms = _Room.for_up_to(batch_size, n_orders)

    def start_from(self, weights: np.ndarray, corrections: np.ndarray) -> None:
        self._weights[:] = weights[:, None] * _WEIGHT_SCALE
        self._half_corrections.reshape(-1, 8, LEVELS)[:] = corrections / 2

    def average(self, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean weights and corrections over the first `n_texts` texts."""
        weights = np.add.reduce(self._weights[:, :n_texts], 1) / (
            n_texts * _WEIGHT_SCALE
        )
        corrections = np.add.reduce(
            self._half_corrections.reshape(-1, 8, LEVELS)[:n_texts]
        ) / (n_texts / 2)
        return weights, corrections

    def predict_and_learn(
        self,
        ngram_ids: np.ndarray,
        targets: np.ndarray,
        gates: np.ndarray,
        remaining_lengths: list[int],
    ) -> tuple[np.ndarray, ...]:
        """Predict one block of each text, then apply a gradient step to its weights and corrections.

        Returns the target bits as 1 or -1, the predicted half-logits, and their tanh (the expected sign).
        Padding past the end of a text is treated as perfectly predicted, so it adds no loss or gradient.
        """
        n_texts = len(remaining_lengths)
        buffers = self._rooms[n_texts]
        inputs = buffers.inputs
        terms = buffers.terms
        levels = buffers.levels
        signs, half_logits, expected_signs = buffers.predictions
        take_unchecked(self._inputs, ngram_ids, buffers.by_byte)
        buffers.by_order[:] = buffers.by_byte.transpose(2, 0, 1)
        inputs[:] = buffers.packed
        self._weights.reshape(len(inputs), -1, 8).take(
            gates + self._first_gates[:n_texts], 1, terms, "clip"
        )
        terms *= inputs
        weighted_sum, *other_terms = terms
        for term in other_terms:
            weighted_sum += term

        np.multiply(weighted_sum, 0.25, half_logits)
        level = np.add(weighted_sum, LEVELS // 2, expected_signs)
        buffers.own_levels[:] = np.minimum(
            np.maximum(level, self._zero, out=level), self._top_level, out=level
        )
        levels[:] = np.add(
            buffers.own_levels, self._first_levels[:n_texts], buffers.own_levels
        )
        half_logits += take_unchecked(self._half_corrections, levels, expected_signs)
        np.tanh(half_logits, expected_signs)
        take_unchecked(self._signs, targets, signs)
        for i, length in enumerate(remaining_lengths):
            if length < BLOCK_BYTES:
                half_logits[i, length:] = expected_signs[i, length:] = signs[i, length:]

        errors = np.subtract(signs, expected_signs, buffers.errors)
        inputs *= errors
        updates = (
            take_unchecked(self._one_hot, gates, buffers.gated).swapaxes(1, 2) @ inputs
        )
        updates *= MIXER_RATE * LOGIT_UNIT / 2 * _WEIGHT_SCALE
        self._weights[:, :n_texts] += updates.clip(*_STEP_RANGE, updates)
        errors *= REFINER_RATE / 4
        np.add.at(self._half_corrections, levels.ravel(), errors.ravel())
        return buffers.predictions

    def costs(
        self, signs: np.ndarray, half_logits: np.ndarray, expected_signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reduce each text's block predictions to the probability products and logit sums used by `_code_lengths`."""
        twice_max_probs = np.abs(expected_signs, expected_signs)
        twice_max_probs += 1
        factors = twice_max_probs.reshape(len(signs), 64, -1).swapaxes(0, 1).copy()
        half_logits *= signs
        miss_margins = np.minimum(
            np.maximum(half_logits, self._worst_miss, out=half_logits),
            self._zero,
            out=half_logits,
        )
        return np.multiply.reduce(factors), np.add.reduce(
            miss_margins.reshape(len(signs), -1), 1
        )


class _Room:
    """Scratch buffers for one block from each of `n_texts` texts. Buffers with disjoint lifetimes share memory.

    Each predictor has its own contiguous plane, so summing them and scaling them by the errors are sequential scans.
    """

    def __init__(self, n_texts: int, n_orders: int, buffers: Sequence[np.ndarray]):
        inputs, scratch, levels, predictions = buffers
        bit_shape = (n_texts, BLOCK_BYTES, 8)
        self.by_byte = np.ndarray((n_texts, BLOCK_BYTES, n_orders), np.uint64, inputs)
        self.by_order = np.ndarray((n_orders, n_texts, BLOCK_BYTES), np.uint64, scratch)
        self.packed = np.ndarray((n_orders, *bit_shape), np.int8, scratch)
        self.inputs = np.ndarray((n_orders, *bit_shape), np.float32, inputs)
        self.terms = np.ndarray((n_orders, *bit_shape), np.float32, scratch)
        self.own_levels = np.ndarray(bit_shape, np.int32, scratch)
        self.levels = np.ndarray(bit_shape, np.intp, levels)
        self.errors, self.gated = np.ndarray((2, *bit_shape), np.float32, scratch)
        self.predictions = tuple(np.ndarray((3, *bit_shape), np.float32, predictions))

    @classmethod
    def for_up_to(cls, max_texts: int, n_orders: int) -> list["_Room"]:
        """Return one instance per batch size from 0 to `max_texts`, all backed by the same memory."""
        buffers = [
            empty_aligned((n_planes, max_texts, BLOCK_BYTES, 8), np.float32)
            for n_planes in (n_orders, max(n_orders, 2), 2, 3)
        ]
        return [cls(n_texts, n_orders, buffers) for n_texts in range(max_texts + 1)]


def train_mixing_model(
    train_docs: DataFrame,
    contexts: Contexts = Contexts(),
    warmup_docs: int = 256,
    warmup_bytes: int = 2 << 20,
) -> MixingModel:
    """Count the contexts in the training texts and learn the initial mixer weights and corrections.

    Texts are hashed into groups of about `warmup_docs` texts or `warmup_bytes` bytes, whichever is smaller. Each
    group is trained on independently, and the resulting parameters are averaged, weighted by byte count. A group's
    own counts are held out during its warmup, or the mixer would overfit to contexts seen only in that group.
    With no training texts, every bit starts with probability 0.5.
    """
    texts = train_docs.select("doc_id", "text")
    counts = SlotCounts.of(texts, contexts)
    weights = np.full(
        (len(contexts.orders), GATES, 8), 1 / len(contexts.orders), np.float32
    )
    corrections = np.zeros((8, LEVELS), np.float32)

    def warm_up_bundle(rows: pa.Table, ngrams: _Grams, cell_counts: np.ndarray) -> dict:
        param_sums = np.zeros(weights.size + corrections.size)
        for start, end in pairwise([*run_starts(rows["lot"].to_numpy()), len(rows)]):
            held_out, other_counts = ngrams.left_out(start, end, cell_counts)
            group_params = held_out.evidence(_bit_logits(other_counts)).warmed_up(
                weights, corrections
            )
            param_sums += np.append(*group_params).astype(np.float64) * len(
                held_out.texts.values
            )
        return {
            "place": np.arange(len(param_sums)),
            "total": param_sums,
            "bytes": np.full(len(param_sums), len(ngrams.texts.values)),
        }

    n_docs, n_bytes = texts.count(), counts.size
    n_groups = max(-(-n_docs // warmup_docs), -(-n_bytes // warmup_bytes), 1)
    learned_params = counts.map_groups(
        texts, n_groups, n_bytes, warm_up_bundle, "place long, total double, bytes long"
    )
    learned_params = (
        learned_params.groupBy("place")
        .agg(*alias_exprs(value="sum(total) / sum(bytes)"))
        .toArrow()
    )
    params = np.append(weights, corrections)
    params[learned_params["place"].to_numpy()] = learned_params["value"].to_numpy()
    initial_params = params[: weights.size].reshape(weights.shape), params[
        weights.size :
    ].reshape(corrections.shape)
    frequent_contexts = replace(contexts, keys=counts.frequent.value["slot"].to_numpy())
    return MixingModel(
        frequent_contexts,
        _bit_logits(frequent_contexts.counts_in(counts.frequent.value)),
        *initial_params,
        counts,
    )


def score_with_mixing_model(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Score each document and return its `doc_id`, the `log10_probability` of its full text, and `bits_per_byte`.

    A text is scored as its UTF-8 bytes plus a terminator byte, so empty and null texts also have a probability.
    """
    weights = model.weights
    corrections = model.corrections

    def score_bundle(rows: pa.Table, ngrams: _Grams, cell_counts: np.ndarray) -> dict:
        bits = ngrams.evidence(_bit_logits(cell_counts)).bits(weights, corrections)
        scores = {
            "log10_probability": -bits * math.log10(2),
            "bits_per_byte": bits / ngrams.texts.lengths,
        }
        return {"doc_id": rows["doc_id"]} | scores

    n_bytes = docs.selectExpr(
        "count(*) + coalesce(sum(octet_length(text)), 0)"
    ).first()[0]
    schema = StructType(
        [
            docs.schema["doc_id"],
            *StructType.fromDDL("log10_probability double, bits_per_byte double"),
        ]
    )
    return model.counts.map_groups(
        docs, n_bytes // _SCORED_AT_ONCE + 1, n_bytes, score_bundle, schema
    )


def _append_terminator(texts: pa.Array) -> Ragged:
    """Return the bytes of each text followed by a 0xFF terminator, which never occurs in valid UTF-8."""
    return Ragged.of_bytes(
        pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"\xff", b""
        )
    )


def _count_ngrams(
    contexts: Contexts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_chunks = (
            _append_terminator(chunk["text"])
            for chunk in iter_chunks([batch], _SCORED_AT_ONCE)
        )
        ngrams, counts = map(
            np.concatenate,
            zip(*(counted(contexts.grams(texts)) for texts in text_chunks)),
        )
        sort_order = np.argsort(ngrams, kind="stable")
        starts = run_starts(ngrams[sort_order])
        totals = np.add.reduceat(counts[sort_order], starts)
        yield pa.record_batch(
            [ngrams[sort_order[starts]].view(np.int64), totals], ["gram", "n"]
        )


def _count_nibbles(
    contexts: Contexts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, nibbles = contexts.slots(batch["gram"].to_numpy().view(np.uint64))
        cells = pa.table(
            {
                "slot": keys.ravel(),
                "half": nibbles.ravel(),
                "n": np.tile(batch["n"].to_numpy(), len(keys)),
            }
        )
        totals = cells.group_by(["slot", "half"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from totals.select(["slot", "half", "n_sum"]).rename_columns(
            cells.column_names
        ).to_batches()


def _bit_logits(counts: np.ndarray) -> np.ndarray:
    """Return, for each cell, the logit of a 1 at each of its four bit positions, quantized to signed bytes."""
    # The 16 nibble values are the leaves of a binary tree with 15 internal nodes. `branches` sums the counts on
    # each side of a node, and `paths` selects the nodes on the path to each leaf.
    leaves = np.arange(16, 32)[:, None]
    depths = np.arange(4)
    ancestors = leaves >> 4 - depths
    branches = np.zeros((2, 16, 16))
    branches[leaves >> 3 - depths & 1, leaves - 16, ancestors] = 1
    paths = np.eye(16, dtype=np.float32).take(ancestors[::2].ravel(), axis=1)
    slots = counts.reshape(-1, 16)
    logits = np.empty((len(slots), 8), np.uint64)
    for start in range(0, len(slots), _SLOT_BATCH_SIZE):
        zero_counts, one_counts = (
            slots[start : start + _SLOT_BATCH_SIZE] @ branches
        ).astype(np.float32) + 0.2
        quantized = (
            np.rint(np.log(one_counts / zero_counts) * (1 / LOGIT_UNIT)).clip(-127, 127)
            @ paths
        )
        logits[start : start + _SLOT_BATCH_SIZE] = (
            quantized.astype(np.int8).view(np.uint32) * _BOTH_LEAVES_MULTIPLIER
        )
    return logits.view(np.uint32).ravel()


def _code_lengths(prob_products: np.ndarray, miss_sums: np.ndarray) -> np.ndarray:
    """Return the code length of each block in bits, given the products and sums from `_Mixers.costs`.

    A bit's loss is the loss of the more likely value, plus the absolute logit (capped at 15) if mispredicted.
    The more likely value has probability at least 0.5, so 64 such probabilities can be safely multiplied before
    taking a single logarithm.
    """
    return -np.log2(prob_products * 2.0**-64).sum(axis=1) - 2 / math.log(2) * miss_sums


def _argsort_by_context(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams by their context bytes, comparing the most recent byte first."""
    return np.argsort(ngrams << 8 | ngrams >> 56)


def _high_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 64) - (1 << 64 - 8 * n_bytes))

"""Detect benchmark contamination in a corpus using approximate word-level matching.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, and a hash of the step and word decides whether to advance. Walks misaligned by an edit quickly
resynchronize, so a small edit distance maps to a small Hamming distance, which is searchable by sampling positions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from amberline.llm.arrays import (
    Ragged,
    merge_spans,
    concat_ranges,
    splitmix64_mix,
    hash_windows,
    hash_words,
)
from amberline.llm.batches import map_documents
from amberline.llm.shuffles import settle

# Window sizes in words. Each search unit is indexed at the largest size that fits, with windows covering all of it.
WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64)
SAMPLED_POSITIONS = 5
# Sizes of partial matches that count as contamination. Shorter lines, such as "None of the above", match by chance.
PASSAGE_WORDS, LEAST_LINE_WORDS = 13, 8

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\x{3006}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}\p{Thai}\p{Lao}"
    r"\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
)
_SINGLE_CHAR_WORD = rf"[{_UNSPACED_SCRIPTS}\p{{Co}}]|[^\x00-\x7F\PS]"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN\pS\p{Co}]"
_PAIR_BITS = 22
_TRIALS = 400
_WALK_BATCH_SIZE = 1 << 16
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings of windows, defined by a seed per step and walk and a mask of sampled steps."""

    seeds: np.ndarray
    sampled: np.ndarray

    @classmethod
    def reaching(cls, recall: float, width: int, num_edits: int) -> "Walks":
        """Generate enough walks to reach the target `recall` on windows with `num_edits` random edits."""
        rng = np.random.default_rng(width)
        windows = rng.integers(1, 1 << 64, (_TRIALS, width), np.uint64)
        edited = np.array(
            [_apply_random_edits(window, num_edits, rng) for window in windows]
        )
        num_walks = 16
        while True:
            is_sampled = np.tile(
                np.arange(2 * width)[:, None] < SAMPLED_POSITIONS, num_walks
            )
            walks = cls(
                rng.integers(0, 1 << 64, is_sampled.shape, np.uint64),
                rng.permuted(is_sampled, axis=0),
            )
            recalls = np.logical_or.accumulate(
                walks.keys(windows) == walks.keys(edited), axis=1
            ).mean(axis=0)
            if recalls[-1] >= recall:
                min_walks = np.searchsorted(recalls, recall) + 1
                return cls(walks.seeds[:, :min_walks], walks.sampled[:, :min_walks])
            num_walks *= 2

    def __len__(self) -> int:
        return self.seeds.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash of the sampled embedding positions for each window and walk."""
        num_windows, width = windows.shape
        # A walk stops advancing at the zero after its window, which pads the embedding.
        words = np.pad(windows, [(0, 0), (0, 1)]).ravel()
        positions = np.tile(np.arange(num_windows) * (width + 1), (len(self), 1))
        keys = np.repeat(self.seeds[0][:, None], num_windows, axis=1)
        for seeds, sampled in zip(self.seeds, self.sampled):
            step_hashes = words.take(positions) * (seeds[:, None] | 1)
            keys[sampled] += step_hashes[sampled]
            positions += (step_hashes >> 63).view(np.int64)
        return keys.T


@dataclass(frozen=True)
class WindowTable:
    """Sorted keys of all unit windows of one `width`. A matching unit has a window with at most `edits` edits."""

    width: int
    edits: int
    walks: Walks
    keys: np.ndarray
    units: np.ndarray

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield distinct (start, unit) pairs for the windows at `starts` that share a key with a unit."""
        for batch_starts in np.array_split(
            starts, len(starts) * len(self.walks) // _WALK_BATCH_SIZE + 1
        ):
            keys = self.walks.keys(
                words[batch_starts[:, None] + np.arange(self.width)]
            ).ravel()
            hit_offsets = np.searchsorted(self.keys, keys)
            hit_counts = np.searchsorted(self.keys, keys, "right") - hit_offsets
            hit_starts = np.repeat(np.repeat(batch_starts, len(self.walks)), hit_counts)
            yield from set(
                zip(
                    hit_starts.tolist(),
                    self.units[concat_ranges(hit_offsets, hit_counts)].tolist(),
                )
            )


@dataclass(frozen=True)
class ItemIndex:
    """Index of benchmark items, stored as word hashes, and their search units: (start, length) word spans.

    Bit n of `pair_tables` marks the bigrams that occur in table n.
    """

    items: Ragged
    units: np.ndarray
    unit_items: np.ndarray
    allowed_edits: np.ndarray
    tables: list[WindowTable]
    pair_tables: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        edit_percent: int,
        recall: float,
        spans: Sequence[np.ndarray] = (),
    ) -> "ItemIndex":
        """Build an index with one search unit per full item, plus the additional units in `spans`."""
        items = _tokenize_and_hash(texts)
        units = np.unique(np.concatenate([_text_spans(items), *spans]), axis=0)
        offsets, sizes = units.T
        allowed_edits = sizes * edit_percent // 100
        widths = np.array([0, *WIDTHS])[np.searchsorted(WIDTHS, sizes, "right")]
        bigrams = _bigram_slots(items.values)
        tables = []
        pair_tables = np.zeros(1 << _PAIR_BITS, np.uint16)
        for width in sorted(set(widths.tolist()) - {0}):
            unit_ids = np.flatnonzero(widths == width)
            lengths = sizes[unit_ids]
            counts = -(-lengths // width)
            window_units = np.repeat(unit_ids, counts)
            starts = offsets[window_units] + np.minimum(
                width * concat_ranges(np.zeros_like(counts), counts),
                sizes[window_units] - width,
            )
            max_edits = int((allowed_edits[unit_ids] // (lengths // width)).max())
            walks = Walks.reaching(
                recall, width, min(max_edits, math.ceil(width * edit_percent / 100))
            )
            keys = walks.keys(items.values[starts[:, None] + np.arange(width)]).ravel()
            order = np.argsort(keys)
            pair_tables[bigrams[concat_ranges(offsets[unit_ids], lengths)]] |= 1 << len(
                tables
            )
            tables.append(
                WindowTable(
                    width,
                    max_edits,
                    walks,
                    keys[order],
                    window_units[order // len(walks)].astype(np.int32),
                )
            )
        return cls(
            items, units, items.row_at(offsets), allowed_edits, tables, pair_tables
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, full-item edit distance) where a text contains a unit within its allowed edits."""
        words, matched = _tokenize_and_hash(texts), set()
        for (row, unit), starts in self._candidates(words).items():
            item = self.unit_items[unit]
            if (row, item) not in matched and self._holds(
                words[row], unit, np.array(starts) - words.offsets[row]
            ):
                matched.add((row, item))
                yield row, item, substring_edit_distance(
                    self.items[item].tolist(), words[row].tolist()
                )

    def _holds(self, words: np.ndarray, unit: int, starts: np.ndarray) -> bool:
        (offset, size), max_edits = self.units[unit], self.allowed_edits[unit]
        pattern = self.items.values[offset : offset + size].tolist()
        max_length = size + max_edits
        regions = zip(
            *merge_spans(np.maximum(starts - max_length, 0), starts + 2 * max_length)
        )
        return any(
            substring_edit_distance(pattern, words[start:end].tolist()) <= max_edits
            for start, end in regions
        )

    def _candidates(self, words: Ragged) -> dict[tuple[int, int], list[int]]:
        """Return candidate start offsets by (row, unit), skipping windows with too few indexed bigrams.

        An edit changes at most two bigrams, so this prefilter adds no false negatives.
        """
        padded, padded_offsets = _pad_texts(words)
        bigram_masks = self.pair_tables.take(_bigram_slots(padded))
        candidates = defaultdict(list)
        for table_idx, table in enumerate(self.tables):
            cum_hits = np.concatenate(
                [[0], np.cumsum(bigram_masks >> table_idx & 1, dtype=np.int32)],
                dtype=np.int32,
            )
            window_hits = cum_hits[table.width - 1 : -1] - cum_hits[: -table.width]
            starts = np.flatnonzero(window_hits >= table.width - 1 - 2 * table.edits)
            for start, unit in table.collisions(padded, starts[padded[starts] != 0]):
                row = padded_offsets.searchsorted(start, "right") - 1
                candidates[row, unit].append(
                    start - padded_offsets[row] + words.offsets[row]
                )
        return candidates


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 15,
    recall: float = 0.95,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `item_words` and `distance` for each benchmark item found in a document.

    An item (`item_id`, `text`) matches if any of its search units does: the full item, any `PASSAGE_WORDS`
    consecutive words, or a line of at least `LEAST_LINE_WORDS` words. A unit matches if its word-level Levenshtein
    distance to some span of the document is at most `edit_percent` percent of its length. `distance` is measured
    against the full item, so it is high for partial copies.

    Matching is case-insensitive, and words are split on whitespace and punctuation in any script. Each non-ASCII
    symbol, and each character of a script written without spaces, counts as a separate word.
    Exact copies are always found, copies at the edit limit are found with a probability of about `recall`,
    and every match is verified. Items without words match nothing. Duplicate document rows produce duplicate
    results, while item rows are deduplicated.

    The benchmark is indexed in blocks of about `block_bytes` of text, each requiring one pass over the corpus.
    """
    docs, items = (
        docs.select("doc_id", "text"),
        benchmark.select("item_id", "text").distinct(),
    )
    num_blocks = (
        items.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        // block_bytes
        + 1
    )
    blocks = (
        items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {i}")
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.union,
        (
            settle(_match_benchmark_items(docs, block, edit_percent, recall))
            for block in blocks
        ),
    )


def substring_edit_distance(pattern: list[int], words: list[int]) -> int:
    """Return the minimum edit distance from `pattern` to any span of `words` (Myers' bit-parallel algorithm)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for word in words:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _match_benchmark_items(
    docs: DataFrame, items: DataFrame, edit_percent: int, recall: float
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = ItemIndex.of(
        texts, edit_percent, recall, [_passage_spans(texts), _line_spans(texts)]
    )

    def match_batch(batch: pa.RecordBatch) -> dict:
        rows, item_indices, distances = (
            np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 3).T
        )
        word_counts = index.items.lengths[item_indices]
        return {
            "row": rows,
            "item_id": item_ids.take(item_indices),
            "item_words": word_counts,
            "distance": distances,
        }

    return map_documents(
        docs,
        match_batch,
        f"item_id {dict(items.dtypes)['item_id']}, item_words long, distance long",
    )


def _tokenize_and_hash(texts: pa.Array) -> Ragged:
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return hash_words(
        Ragged.of_bytes(
            pc.replace_substring_regex(cleaned, _SINGLE_CHAR_WORD, r" \0 ")
        ),
        _IS_WORD_BYTE,
    )


def _text_spans(words: Ragged) -> np.ndarray:
    return np.column_stack([words.offsets[:-1], words.lengths])


def _passage_spans(texts: pa.Array) -> np.ndarray:
    starts = np.flatnonzero(_tokenize_and_hash(texts).window_fits(PASSAGE_WORDS))
    return np.column_stack([starts, np.full_like(starts, PASSAGE_WORDS)])


def _line_spans(texts: pa.Array) -> np.ndarray:
    """Return spans of lines long enough to index. Words never cross lines, so offsets match the full texts."""
    lines = _tokenize_and_hash(pc.split_pattern(texts, "\n").flatten())
    return _text_spans(lines)[lines.lengths >= LEAST_LINE_WORDS]


def _pad_texts(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Append a window of zeros to each text, and return the padded words with the new text offsets."""
    padded_offsets = words.offsets + WIDTHS[-1] * np.arange(len(words) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
    return padded, padded_offsets


def _bigram_slots(words: np.ndarray) -> np.ndarray:
    return (hash_windows(words, 2) >> 64 - _PAIR_BITS).view(np.int64)


def _apply_random_edits(
    window: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random edits to the window, then pad it with filler words or truncate it to its original length."""
    words = window.tolist()
    fillers = splitmix64_mix(window).tolist()
    for position in sorted(
        rng.choice(len(window), num_edits, replace=False), reverse=True
    ):
        replacements = ([], [fillers[position]], [fillers[position], words[position]])
        words[position : position + 1] = replacements[rng.integers(3)]
    return np.array((words + fillers)[: len(window)], np.uint64)

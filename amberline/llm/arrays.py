"""Ragged arrays backed by flat numpy buffers, and vectorized hashing of spans, words and n-grams."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_BUCKET_BITS = 19
_CACHE_LINE_BYTES = 64
_CACHE_BLOCK_SIZE = 1 << 14
_NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from a string or binary column. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, values = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_characters(cls, texts: pa.Array) -> "Ragged":
        """Build rows of code points from a string column. Nulls become empty rows."""
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls.of_lengths(decode_code_points(cls.of_bytes(texts).values), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def runs(self, size: int) -> Iterator["Ragged"]:
        """Yield chunks of about `size` values each, split on row boundaries."""
        for start, end in pairwise([*run_starts(self.offsets[1:] // size), len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def window_fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of `width` values stays within one row."""
        mask = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        mask[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return mask

    def viewed_as(self, dtype: str) -> "Ragged":
        """Reinterpret rows of bytes as a wider dtype."""
        return Ragged(self.values.view(dtype), self.offsets // np.dtype(dtype).itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and their counts. Sorts the input in place."""
    values.sort()
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode 64-bit values, returning the unordered unique values and each value's code.

    Each hash bucket caches one sampled value. Frequent values usually hit, so few need the much slower fallback.
    """
    sample = values[::8].copy()
    hash_table = np.full(1 << _BUCKET_BITS, -1, np.int32)
    hash_table[_hash_to_bucket(sample)] = np.arange(len(sample), dtype=np.int32)
    cached = sample[hash_table[hash_table >= 0]]
    bucket_codes = np.cumsum(hash_table >= 0, dtype=np.int32) - 1
    codes = np.empty(len(values), np.int32)
    is_miss = np.empty(len(values), bool)
    for start in range(0, len(values), _CACHE_BLOCK_SIZE):
        block = slice(start, start + _CACHE_BLOCK_SIZE)
        take_unchecked(bucket_codes, _hash_to_bucket(values[block]), codes[block])
        np.not_equal(
            take_unchecked(cached, codes[block]), values[block], out=is_miss[block]
        )
    miss_indices = np.flatnonzero(is_miss)
    encoded_misses = pa.array(take_unchecked(values, miss_indices)).dictionary_encode()
    codes[miss_indices] = len(cached) + encoded_misses.indices.to_numpy()
    return np.append(cached, encoded_misses.dictionary.to_numpy()), codes


def prefilter_unknown(
    parts: Iterable[np.ndarray], known: np.ndarray, mask: np.uint64
) -> np.ndarray:
    """Return all uint64 values in `parts` whose masked bits are not in `known`, plus a few false positives.

    On a hash collision only the last known value is retained, so put the most frequent values last.
    """
    # Empty buckets hold a sentinel that hashes to a different bucket, so lookups never match it.
    hash_table = np.zeros(1 << _BUCKET_BITS, np.uint64)
    hash_table[0] = 1
    hash_table[_hash_to_bucket(known)] = known
    candidates = [np.empty(0, np.uint64)]
    for part in parts:
        for start in range(0, len(part), _CACHE_BLOCK_SIZE):
            values = part[start : start + _CACHE_BLOCK_SIZE]
            masked = values & mask
            candidates.append(
                values[take_unchecked(hash_table, _hash_to_bucket(masked)) != masked]
            )
    return np.concatenate(candidates)


def _hash_to_bucket(values: np.ndarray) -> np.ndarray:
    hashes = values.view(np.uint64) * GOLDEN_RATIO_64
    hashes >>= 64 - _BUCKET_BITS
    return hashes.view(np.int64)


def factorize_bounded(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode integers in [0, upper_bound), returning the sorted unique values and each value's code."""
    is_present = np.zeros(upper_bound, bool)
    code_table = np.empty(upper_bound, values.dtype)
    values = values.astype(np.intp, copy=False)
    is_present[values.ravel()] = True
    uniques = np.flatnonzero(is_present)
    code_table[uniques] = np.arange(len(uniques))
    return uniques, take_unchecked(code_table, values)


def take_unchecked(
    table: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `table[indices]` without bounds checking, which is twice as fast. Indices must be valid."""
    return table.take(indices, 0, out, "wrap")


def empty_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses don't span two cache lines."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    block_counts = (lengths + 7) >> 3
    offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - offsets
    return Ragged.of_lengths(
        _hash_blocks(data, np.repeat(starts, block_counts) + offsets, remaining),
        block_counts,
    ).sums()


def _hash_blocks(
    data: np.ndarray, starts: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Compute each 8-byte block's contribution to its span's hash, given the span's `remaining` byte count."""
    blocks = sliding_uint64(data)[starts]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return splitmix64_mix(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)


def hash_words(texts: Ragged, word_byte_mask: np.ndarray = _NOT_WHITESPACE) -> Ragged:
    """Hash each word: a run of the bytes set in `word_byte_mask` (by default, all but ASCII whitespace)."""
    in_word = np.frombuffer(
        texts.values.tobytes().translate(word_byte_mask.tobytes()), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    lengths = ends - starts + 1
    # Fast path: most words fit in a single 8-byte block.
    hashes = _hash_blocks(texts.values, starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] += hash_spans(
        texts.values, starts[long_indices] + 8, lengths[long_indices] - 8
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` values. Only the high bits are well mixed."""
    if width == 1:
        return values * GOLDEN_RATIO_64
    half = width // 2
    left = hash_windows(values, half)
    right = left if 2 * half == width else hash_windows(values, width - half)
    hashes = left * np.uint64(pow(int(GOLDEN_RATIO_64), width - half, 1 << 64))
    hashes[:-half] += right[half:]
    return hashes


def hash_ngrams(sequences: Ragged, width: int) -> Ragged:
    """Hash every n-gram of length `width` within each row."""
    hashes = hash_windows(sequences.values, width)[sequences.window_fits(width)]
    return Ragged.of_lengths(hashes, np.maximum(sequences.lengths - width + 1, 0))

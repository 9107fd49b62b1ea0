"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized across all words in a chunk."""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import Ragged, decode_code_points, concat_ranges, run_starts
from amberline.llm.batches import map_documents

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """Lookup tables for a BPE tokenizer. `pair_keys` is sorted, with each key packed as `left_id << 32 | right_id`."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: Ragged
    added_tokens: dict[bytes, int]
    character_kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a `tokenizers` JSON file. Raises ValueError unless it defines a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in added_tokens.items()}
        return cls(
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            token_bytes=Ragged.of_bytes(
                pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)])
            ),
            added_tokens=added_tokens,
            character_kinds=_build_char_class_table(),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Words are deduplicated so that each is merged only once."""
        text_bytes = Ragged.of_bytes(texts)
        word_offsets = self._word_bounds(text_bytes)
        words = Ragged(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        tokens = self._merge(self._symbols(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return Ragged(
            tokens.values.astype("<u4"),
            tokens.offsets[np.searchsorted(word_offsets, text_bytes.offsets)],
        )

    def decode(self, token_ids: Ragged) -> list[str]:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        clipped_ids = np.minimum(token_ids.values, len(self.token_bytes) - 1)
        tokens = Ragged.of_bytes(self.token_bytes.to_binary().take(clipped_ids))
        texts = Ragged(tokens.values, tokens.offsets[token_ids.offsets])
        return [
            texts[row].tobytes().decode(errors="replace") for row in range(len(texts))
        ]

    def _word_bounds(self, texts: Ragged) -> np.ndarray:
        """Return the byte offset of each word, plus the end offset. Added tokens are split out as single words."""
        char_offsets = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        added_spans = np.searchsorted(char_offsets, self._added_token_spans(texts))
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[np.searchsorted(char_offsets, texts.offsets)] = is_boundary[
            added_spans
        ] = True
        code_points = decode_code_points(texts.values)
        is_word_start = _word_starts(
            code_points, self.character_kinds.take(code_points), is_boundary
        )
        is_word_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return char_offsets[is_word_start]

    def _added_token_spans(self, texts: Ragged) -> np.ndarray:
        data, spans = texts.values.tobytes(), []
        if present_tokens := [token for token in self.added_tokens if token in data]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
            )
            spans = [
                match.span()
                for bounds in pairwise(texts.offsets)
                for match in pattern.finditer(data, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _symbols(self, words: pa.Array) -> Ragged:
        """Return the initial symbols of each word: one per byte, or a single symbol for an added token."""
        word_bytes = Ragged.of_bytes(words)
        symbols = self.byte_ids[word_bytes.values]
        keep_mask = np.ones(len(word_bytes.values), bool)
        for content, token_id in self.added_tokens.items():
            if (row := pc.index(words, content).as_py()) >= 0:
                symbols[word_bytes.offsets[row]] = token_id
                keep_mask[word_bytes.offsets[row] + 1 : word_bytes.offsets[row + 1]] = (
                    False
                )
        return Ragged(symbols, word_bytes.offsets).where(keep_mask)

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges. Each pass merges the lowest-ranked pair of every word; finished words skip later passes."""
        symbols = words.values
        word_ids = words.rows.astype(np.int32)
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        final_symbols = [symbols[:0]]
        final_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            final_symbols.append(symbols[~is_active])
            final_word_ids.append(word_ids[~is_active])
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            word_ids = word_ids[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks(symbols, word_ids, stale_indices)
        symbols = np.concatenate(final_symbols)
        word_ids = np.concatenate(final_word_ids)
        return Ragged.of_lengths(
            symbols[np.argsort(word_ids, kind="stable")], np.bincount(word_ids)
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        key_indices = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (
            (self.pair_keys[key_indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(is_mergeable, self.pair_ranks[key_indices], _NO_MERGE)


def encode(
    docs: DataFrame, codec: BytePairCodec, decode_again: bool = False
) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens` and `token_ids` (packed little-endian uint32).

    Special tokens are never inserted, but are recognized where they appear in the text. Null text yields no
    tokens. If `decode_again` is set, an extra `decoded` column holds the round-tripped text.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        token_ids = codec.encode(chunk["text"])
        encoded = {"n_tokens": token_ids.lengths, "token_ids": token_ids.to_binary()}
        return (
            encoded | {"decoded": codec.decode(token_ids)} if decode_again else encoded
        )

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if decode_again else ""
    )
    return map_documents(
        docs.select("doc_id", *alias_exprs(text="make_valid_utf8(text)")),
        encode_chunk,
        schema,
        _CHUNK_BYTES,
    )


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed `token_ids` and return `doc_id` and `text`. Null decodes to an empty string."""

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        return {"text": codec.decode(Ragged.of_bytes(chunk["text"]).viewed_as("<u4"))}

    return map_documents(
        encoded.select("doc_id", *alias_exprs(text="token_ids")),
        decode_chunk,
        "text string",
    )


def _word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts under the byte-level pre-tokenizer pattern, given a mask of text boundaries.

    A word is a run of letters, numbers, other characters or whitespace. The last whitespace character before
    a word is split off, and is attached to that word if it is a space.
    """
    is_word_start = is_boundary.copy()
    is_space = char_classes == _SPACE
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting from the left."""
    starts = run_starts(indices - np.arange(len(indices)))
    return indices[
        (indices - np.repeat(indices[starts], np.diff(starts, append=len(indices)))) & 1
        == 0
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_level_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class using `tokenizers`, whose Unicode version differs from Python's."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        members = normalizers.Replace(Regex(pattern), "").normalize_str(all_chars)
        char_classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return char_classes

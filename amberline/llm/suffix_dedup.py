"""Removing long passages that occur more than once, by longest-previous-factor arrays.

No machine can hold the suffix array of a corpus, and most of it is not needed. The suffixes are dealt out
by an anchor, the minimizer of their first `min_length` bytes, so those with a long common prefix meet.
Successive suffixes mostly have the same anchor and travel together as one piece of text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs
from amberline.llm.arrays import (
    Ragged,
    merge_spans,
    concat_ranges,
    run_starts,
    hash_spans,
    hash_windows,
)
from amberline.llm.batches import map_documents, map_groups
from amberline.llm.expressions import DOCUMENT_KEY, let
from amberline.llm.shuffles import join_to_texts, join_skewed, settle

_PIECE_SCHEMA = "start int, length int, anchor long, digest long"
_HASH_BATCH_SIZE = 1 << 17
_PIECES_PER_SORT_BATCH = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    pieces_per_block: int = 512,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs at an earlier position.

    Positions are ordered by `doc_id` (nulls first) and offset. Matches are computed on the original input, may
    overlap or fall within one document, and never cross document boundaries. If `keep_first` is false, the first
    occurrence is removed too. Rows with the same id and text share a position, so none counts as the later one.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal removed `spans` (UTF-8 offsets, end exclusive), the
    remaining bytes as `kept`, and their decoded `text`, in which a split character becomes U+FFFD.

    Identical pieces, identified by two 64-bit hashes, are deduplicated before suffix sorting. Each sort is
    limited to roughly `pieces_per_block` pieces, regardless of anchor skew.
    """
    texts = docs.select(*alias_exprs(doc_id=DOCUMENT_KEY), "text")
    pieces = _filter_shared_anchors(
        map_documents(
            texts,
            partial(_split_by_minimizer, min_length),
            _PIECE_SCHEMA,
            _HASH_BATCH_SIZE,
        )
    )
    position = "struct(doc_id, start, length)"
    distinct_pieces = settle(
        pieces.groupBy("anchor", "digest").agg(
            *alias_exprs(copies="count(*)", first=f"min({position})")
        )
    )
    duplicates = join_skewed(
        pieces, distinct_pieces.where("copies > 1"), ["anchor", "digest"]
    )
    if keep_first:
        duplicates = duplicates.where(f"{position} != first")
    spans = settle(
        _find_duplicate_spans(
            _build_candidate_blocks(distinct_pieces, texts, pieces_per_block),
            min_length,
            keep_first,
        )
        .union(duplicates.select("doc_id", "start", "length"))
        .groupBy("doc_id")
        .agg(*alias_exprs(spans="collect_list(struct(start, length))"))
    )
    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_documents(
        texts.join(spans.hint("merge"), "doc_id", "left"), _remove_spans, schema
    ).select(
        "doc_id.doc_id",
        "n_bytes",
        "spans",
        "kept",
        *alias_exprs(text="make_valid_utf8(string(kept))"),
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return, for each sorted suffix, the length of its longest prefix that also starts at a smaller position.

    `lcp[i]` is the length of the longest common prefix (LCP) of suffixes i and i + 1. The best earlier match is
    the nearest suffix on either side with a smaller position. Factors shorter than `min_length` are set to 0.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    pointer = np.arange(len(positions)) - 1
    min_lcp = np.concatenate([[0], lcp])
    active = np.flatnonzero(min_lcp >= min_length)
    while len(
        active := active[
            (positions[pointer[active]] > positions[active])
            & (min_lcp[active] >= min_length)
        ]
    ):
        skipped = pointer[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointer[active] = pointer[skipped]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _split_by_minimizer(min_length: int, docs: pa.RecordBatch) -> dict:
    """Emit one piece per run of suffixes whose first `min_length` bytes have the same minimizer position."""
    texts = Ragged.of_bytes(docs["text"])
    anchor_length = 1 << max((min_length // 3).bit_length() - 1, 0)
    position_mask = np.uint64((1 << len(texts.values).bit_length()) - 1)
    # Compare only the high 32 bits of each hash, so the minimizer doesn't depend on the chunk size.
    minimizers = hash_windows(texts.values, anchor_length) & np.uint64(0xFFFFFFFF << 32)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    width = 1
    num_candidates = min_length - anchor_length + 1
    while step := min(width, num_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    suffixes = np.flatnonzero(texts.window_fits(min_length))
    anchor_positions = (minimizers[suffixes] & position_mask).view(np.int64)
    run_offsets = run_starts(anchor_positions)
    anchors = hash_spans(
        texts.values,
        anchor_positions[run_offsets],
        np.full(len(run_offsets), anchor_length),
    )
    lengths = np.diff(run_offsets, append=len(suffixes)) + min_length - 1
    starts = suffixes[run_offsets]
    rows = texts.row_at(starts)
    return {
        "row": rows,
        "start": starts - texts.offsets[rows],
        "length": lengths,
        "anchor": anchors.view(np.int64),
        "digest": hash_spans(texts.values, starts, lengths).view(np.int64),
    }


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Drop pieces with a unique anchor, since they can't match any other piece."""
    pieces = settle(pieces)
    shared_anchors = (
        pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return settle(join_to_texts(pieces, shared_anchors, "anchor", "semi"))


def _build_candidate_blocks(
    distinct_pieces: DataFrame, texts: DataFrame, pieces_per_block: int
) -> DataFrame:
    """Assign each distinct piece with a shared anchor to one of that anchor's `blocks` and fetch its `content`."""
    block_counts = distinct_pieces.groupBy("anchor").count().where("count > 1")
    block_counts = block_counts.select(
        "anchor", *alias_exprs(blocks=f"ceil(count / {pieces_per_block})")
    )
    candidates = (
        join_skewed(distinct_pieces, block_counts, ["anchor"])
        .select(
            "first.*", "anchor", "blocks", *alias_exprs(block="pmod(digest, blocks)")
        )
        .groupBy("doc_id")
        .agg(
            *alias_exprs(
                pieces="collect_list(struct(anchor, blocks, block, start, length))"
            )
        )
    )
    piece = "struct(p.anchor, p.blocks, p.block, p.start, substring(bytes, p.start + 1, p.length) AS content)"
    contents = let("bytes", "binary(text)", f"transform(pieces, p -> {piece})")
    return settle(
        texts.join(candidates.hint("merge"), "doc_id").selectExpr(
            "doc_id", f"inline({contents})"
        )
    )


def _find_duplicate_spans(
    pieces: DataFrame, min_length: int, keep_first: bool
) -> DataFrame:
    """Return the spans (`doc_id`, `start`, `length`) of each piece that also occur in another piece.

    Each block is sorted independently. For anchors with multiple blocks, the first occurrences within each
    block are repartitioned by content, which finds cross-block matches without creating a hot key.
    """
    position_schema = (
        f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, start int"
    )
    match = partial(_match_suffixes, min_length, keep_first)
    span_schema = f"{position_schema}, length int"
    pieces = pieces.select("*", *alias_exprs(task="xxhash64(anchor, block)"))
    suffix_groups = map_groups(
        pieces.where("blocks > 1"),
        "task",
        partial(_distribute_unmatched_suffixes, min_length),
        f"anchor long, block long, suffixes array<struct<{position_schema}, content binary>>",
    ).select("suffixes", *alias_exprs(task="xxhash64(anchor, block)"))
    cross_block_spans = map_groups(
        suffix_groups,
        "task",
        lambda batch: match(
            pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
        ),
        span_schema,
    )
    return map_groups(pieces, "task", match, span_schema, _PIECES_PER_SORT_BATCH).union(
        cross_block_spans
    )


def _match_suffixes(min_length: int, keep_first: bool, pieces: pa.RecordBatch) -> dict:
    pieces = _sort_and_deduplicate_pieces(pieces)
    contents = Ragged.of_bytes(pieces["content"])
    positions, lcp = _build_suffix_array(contents, min_length)
    factors = longest_previous_factors(positions, lcp, min_length)
    if not keep_first:
        factors = np.maximum(
            factors, longest_previous_factors(-positions, lcp, min_length)
        )
    matched = positions[factors > 0]
    rows = contents.row_at(matched)
    rows, starts, ends = _merge_spans_per_row(
        contents, rows, matched - contents.offsets[rows], factors[factors > 0]
    )
    return _to_document_positions(pieces, rows, starts) | {"length": ends - starts}


def _distribute_unmatched_suffixes(min_length: int, pieces: pa.RecordBatch) -> dict:
    """Hash-partition suffixes with no previous factor, truncated to `min_length` bytes, over the anchor's blocks."""
    pieces = _sort_and_deduplicate_pieces(pieces)
    contents = Ragged.of_bytes(pieces["content"])
    positions, lcp = _build_suffix_array(contents, min_length)
    unmatched = positions[longest_previous_factors(positions, lcp, min_length) == 0]
    blocks = (hash_windows(contents.values, min_length)[unmatched] >> 32) % pieces[
        "blocks"
    ][0].as_py()
    order = np.argsort(blocks, kind="stable")
    unmatched = unmatched[order]
    blocks = blocks[order]
    rows = contents.row_at(unmatched)
    block_starts = run_starts(blocks)
    windows = sliding_window_view(contents.values, min_length)[unmatched].ravel()
    fields = _to_document_positions(pieces, rows, unmatched - contents.offsets[rows])
    fields["content"] = Ragged.of_lengths(
        windows, np.full(len(unmatched), min_length)
    ).to_binary()
    suffixes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "anchor": np.full(len(block_starts), pieces["anchor"][0].as_py()),
        "block": blocks[block_starts],
        "suffixes": pa.ListArray.from_arrays(
            np.append(block_starts, len(unmatched)).astype(np.int32), suffixes
        ),
    }


def _sort_and_deduplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces by document and offset, dropping the duplicates produced by repeated input rows."""
    positions = pa.table(
        [*pieces["doc_id"].flatten(), pieces["start"]], ["id", "text_hash", "start"]
    )
    sort_keys = [(name, "ascending") for name in positions.column_names]
    indexed = positions.append_column("row", [np.arange(len(positions))])
    first_rows = indexed.group_by(positions.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    return pieces.take(
        first_rows.sort_by(sort_keys, null_placement="at_start")["row_min"].to_numpy()
    )


def _to_document_positions(
    pieces: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray
) -> dict:
    return {
        "doc_id": pieces["doc_id"].take(rows),
        "start": pieces["start"].to_numpy()[rows] + offsets,
    }


def _build_suffix_array(
    pieces: Ragged, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for suffixes of at least `min_length` bytes."""
    width = pieces.lengths.max() + 1
    padded = np.zeros((len(pieces), 2 * width), np.uint8)
    padded[np.arange(2 * width) < pieces.lengths[:, None]] = pieces.values
    positions = np.flatnonzero(pieces.window_fits(min_length))
    rows = pieces.row_at(positions)
    suffixes = sliding_window_view(padded, width, axis=1)[
        rows, positions - pieces.offsets[rows]
    ]
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    suffixes = suffixes[order]
    lengths = (pieces.offsets[rows + 1] - positions)[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    return positions[order], np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def _remove_spans(docs: pa.RecordBatch) -> dict:
    texts = Ragged.of_bytes(docs["text"])
    rows, starts, ends = _merge_spans_per_row(texts, *_flatten_spans(docs))
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(texts.offsets[rows] + starts, ends - starts)] = False
    removed = Ragged(ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1)))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(removed.offsets.astype(np.int32), spans),
        "kept": Ragged.of_lengths(
            texts.values[keep_mask], texts.lengths - removed.sums()
        ).to_binary(),
    }


def _flatten_spans(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = docs["spans"].value_lengths().fill_null(0).to_numpy()
    starts, lengths = (
        field.to_numpy().astype(np.int64) for field in docs["spans"].flatten().flatten()
    )
    return np.repeat(np.arange(len(docs)), counts), starts, lengths


def _merge_spans_per_row(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of each merged span. Padding after each row prevents merging across rows."""
    row_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_spans(
        row_offsets[rows] + starts, row_offsets[rows] + starts + lengths
    )
    rows = np.searchsorted(row_offsets, starts, "right") - 1
    return rows, starts - row_offsets[rows], ends - row_offsets[rows]

"""Split CSV files of any size into complete records, even when quoted fields span lines and blocks.

Only a line with an odd number of quotes can open a multiline record, and only the next such line can close it.
The lines from one to the other are merged if they form a well-formed record with the expected field count.
Otherwise the first line becomes a malformed record on its own, and parsing resumes at the next line.

Tasks read the blocks (input splits) of a file independently. A first pass computes a small summary per block,
which determines the records that cross block boundaries. Only their fragments are shuffled or materialized.
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from amberline.functions.sql import alias_exprs
from amberline.session import materialize, settings

# Pickle the block readers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = re.compile(rb'"[^"]*+(?:""[^"]*+)*+"')
_FIELD = rb'(?:%b|[^,"\n]*+)' % _QUOTED.pattern
_RECORD = re.compile(rb"%b(?:,%b)*+\r?\n" % (_FIELD, _FIELD))

_BLOCK_SUMMARY_SCHEMA = "file_name string, start long, lines long, last_odd long, head double, tails array<double>"
_FRAGMENT_SCHEMA = (
    "file_name string, start long, line_no long, is_whole boolean, content binary"
)


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits identical across scans within a `with` block, even if executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = (
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return settings(spark, {conf_key: str(min_partitions)})


def read_csv_records(
    spark: SparkSession, paths: str | Sequence[str], fields: int
) -> DataFrame:
    """Return the `file_name`, starting `line_no` and `record_text` of every record, skipping file headers.

    Records are read lazily from the files, so create and evaluate the result within `pin_file_splits`. A task
    fails if it finds that a file's splits differ from those of the first pass.
    """
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        *alias_exprs(
            file_name="_metadata.file_path",
            start="_metadata.file_block_start",
            is_split="_metadata.file_block_length < _metadata.file_size",
            line=r"binary(concat(value, '\n'))",
        )
    )
    with pin_file_splits(spark):
        # Safe to collect: one small row per block of a split file, no more than Spark's own task list.
        summaries = (
            lines_df.where("is_split")
            .mapInArrow(partial(_summarize_blocks, fields), _BLOCK_SUMMARY_SCHEMA)
            .collect()
        )
        boundaries = _resolve_block_boundaries(summaries, fields)
        split_records = partial(
            _split_records, fields, spark.sparkContext.broadcast(boundaries)
        )
        fragmented_files = sorted(
            {
                file_name
                for (file_name, _), boundary in boundaries.items()
                if "runs_out" in boundary
            }
        )
        fragments_df = lines_df.where(
            F.col("file_name").isin(fragmented_files)
        ).mapInArrow(partial(split_records, False), _FRAGMENT_SCHEMA)
        fragments_df = materialize(fragments_df)
    concat_expr = "array_join(sort_array(collect_list(struct(start, string(content) AS text))).text, '')"
    reassembled_df = (
        fragments_df.where("NOT is_whole")
        .groupBy("file_name", "line_no")
        .agg(*alias_exprs(content=f"binary({concat_expr})"))
    )
    text_expr = "string(substring(content, 1, length(content) - if(endswith(content, X'0D0A'), 2, 1)))"
    records_df = (
        lines_df.mapInArrow(partial(split_records, True), _FRAGMENT_SCHEMA)
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    return records_df.where("line_no > 1").select(
        "file_name", "line_no", *alias_exprs(record_text=text_expr)
    )


class _Block:
    """The lines that start in one block of a file, including their line terminators."""

    def __init__(self, lines: pa.Array, fields: int, is_split: bool):
        self.size = len(lines)
        self._fields = fields
        self.is_split = is_split
        self._offsets = np.frombuffer(lines.buffers()[1], np.int64, len(lines) + 1)
        self._data = lines.buffers()[2]
        self.odd = np.flatnonzero(
            pc.count_substring(lines, '"').to_numpy() % 2
        ).tolist()

    def separators(
        self, first: int, last: int, before: bytes = b"", after: bytes = b""
    ) -> float:
        """Count the field separators in lines `first` to `last`, or return NaN if they don't form a valid record."""
        text = (
            before
            + self._data[self._offsets[first] : self._offsets[last + 1]].to_pybytes()
            + after
        )
        return (
            _QUOTED.sub(b"", text).count(b",") if _RECORD.fullmatch(text) else math.nan
        )

    def spans(self, starts_in_quotes: bool) -> list[tuple[int, int]]:
        """Return the first and last line index of each multiline record that ends in this block."""
        spans = (
            [(0, self.odd[0] if self.odd else self.size - 1)]
            if starts_in_quotes
            else []
        )
        for first, last in pairwise(self.odd):
            if (
                not (spans and spans[-1][1] == first)
                and self.separators(first, last) == self._fields - 1
            ):
                spans.append((first, last))
        return spans

    def head(self) -> float:
        """Count the separators that this block adds to a record continued from the previous block."""
        if self.odd:
            return self.separators(0, self.odd[0], before=b'"')
        return self.separators(0, self.size - 1, before=b'"', after=b'"\n')

    def tail(self, starts_in_quotes: bool) -> float:
        """Count the separators in a record opened by the last line with unbalanced quotes; NaN if it can't open one."""
        if any(last == self.odd[-1] for _, last in self.spans(starts_in_quotes)[-1:]):
            return math.nan
        return self.separators(self.odd[-1], self.size - 1, after=b'"\n')

    def contents(self, start_indices: np.ndarray) -> pa.Array:
        """Return the text from each line in `start_indices` up to the next, or to the end of the block."""
        offsets = pa.py_buffer(self._offsets[np.append(start_indices, self.size)])
        return pa.Array.from_buffers(
            pa.large_binary(), len(start_indices), [None, offsets, self._data]
        ).cast(pa.binary())


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], fields: int
) -> Iterator[tuple[str, int, _Block]]:
    def iter_block_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = np.union1d(
                *(
                    pc.run_end_encode(batch[key]).run_ends
                    for key in ("file_name", "start")
                )
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *run_ends])
            )

    for block_key, slices in groupby(
        iter_block_slices(), lambda batch: (batch[0][0].as_py(), batch[1][0].as_py())
    ):
        slices = list(slices)
        lines = pa.concat_arrays(
            [batch["line"].cast(pa.large_binary()) for batch in slices]
        )
        is_split = slices[0]["is_split"][0].as_py()
        slices.clear()
        yield *block_key, _Block(lines, fields, is_split)


def _summarize_blocks(
    fields: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_name, start, block in _iter_blocks(batches, fields):
        tails = [block.tail(False), block.tail(True)] if block.odd else None
        yield pa.record_batch(
            {
                "file_name": [file_name],
                "start": [start],
                "lines": [block.size],
                "last_odd": [max(block.odd, default=-1) + 1],
                "head": [float(block.head())],
                "tails": pa.array([tails], pa.list_(pa.float64())),
            }
        )


def _resolve_block_boundaries(
    summaries: list[Row], fields: int
) -> dict[tuple[str, int], dict]:
    """Return each block's line offset, the start line of any record it continues, and whether one extends past it."""
    boundaries = {}
    for _, blocks in groupby(
        sorted(summaries, key=lambda block: block[:2]), lambda block: block.file_name
    ):
        lines_before = 0
        separator_count = math.nan
        spanned = []
        for block in blocks:
            boundary = {
                "lines": block.lines,
                "lines_before": lines_before,
                "last_odd": lines_before + block.last_odd,
            }
            boundaries[block[:2]] = boundary
            lines_before = lines_before + block.lines
            separator_count = separator_count + block.head
            spanned.append(boundary)
            if block.tails:
                if closes_record := separator_count == fields - 1:
                    spanned[0]["runs_out"] = True
                    for continuation in spanned[1:]:
                        continuation["opened_at"] = spanned[0]["last_odd"]
                separator_count = block.tails[closes_record]
                spanned = [boundary]
    return boundaries


def _split_records(
    fields: int, edges: Broadcast, whole: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's complete records if `whole`, and otherwise the fragments of those crossing its boundaries."""
    for file_name, start, block in _iter_blocks(batches, fields):
        boundary = edges.value.get(
            (file_name, start),
            {"lines": 0 if block.is_split else block.size, "lines_before": 0},
        )
        if boundary["lines"] != block.size:
            raise RuntimeError(
                f"{file_name} was cut into other blocks between two passes over it"
            )
        trailing_spans = (
            [(block.odd[-1], block.size - 1)] if "runs_out" in boundary else []
        )
        is_record_start = np.ones(block.size, bool)
        for first, last in block.spans("opened_at" in boundary) + trailing_spans:
            is_record_start[first + 1 : last + 1] = False
        start_indices = np.flatnonzero(is_record_start)
        line_numbers = boundary["lines_before"] + start_indices + 1
        is_whole = np.ones(len(start_indices), bool)
        is_whole[-1] = not trailing_spans
        if "opened_at" in boundary:
            line_numbers[0], is_whole[0] = boundary["opened_at"], False
        block_columns = {
            "file_name": pa.repeat(file_name, len(start_indices)),
            "start": pa.repeat(start, len(start_indices)),
        }
        fragments = block_columns | {
            "line_no": line_numbers,
            "is_whole": is_whole,
            "content": block.contents(start_indices),
        }
        fragments = pa.table(fragments)
        first = int(not is_whole[0])
        whole_count = int(is_whole.sum())
        yield from (
            fragments.slice(first, whole_count)
            if whole
            else fragments.filter(~is_whole)
        ).to_batches(max_chunksize=10_000)

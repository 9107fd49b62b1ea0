"""Apply numpy kernels to documents or groups in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from amberline.llm.arrays import run_starts

CHUNK_BYTES = 1 << 20

Kernel = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def map_documents(
    docs_df: DataFrame, kernel: Kernel, schema_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply a kernel to chunks of whole documents, returning `doc_id` and the columns in `schema_ddl`.

    The kernel returns one row per document, or includes a "row" entry with each output row's document index.
    """
    kernel_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(kernel_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            result = kernel(chunk)
            doc_ids = (
                chunk["doc_id"].take(result["row"])
                if "row" in result
                else chunk["doc_id"]
            )
            yield _to_batch(result, arrow_schema).add_column(0, "doc_id", doc_ids)

    return docs_df.mapInArrow(
        process_partition, StructType([docs_df.schema["doc_id"], *kernel_schema])
    )


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema_ddl: str, chunk_rows: int = 1
) -> DataFrame:
    """Group by `key` and apply a kernel to whole groups. The caller must bound the group size.

    Small groups are batched into chunks of about `chunk_rows` rows. The key must be numeric.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            starts = run_starts(batch[key].to_numpy())
            results = [
                kernel(chunk)
                for chunk in _split_batch(
                    batch, starts[run_starts(starts // chunk_rows)]
                )
            ]
            columns = {
                name: _concat_parts([result[name] for result in results])
                for name in arrow_schema.names
            }
            yield _to_batch(columns, arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `chunk_bytes` of `text` each, split on row boundaries."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from _split_batch(batch, run_starts(np.cumsum(sizes) // chunk_bytes))


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _split_batch(batch: pa.RecordBatch, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts, len(batch)])
    )


def _concat_parts(parts: list) -> Sequence:
    return (
        pa.concat_arrays(parts)
        if isinstance(parts[0], pa.Array)
        else np.concatenate(parts)
    )


def _to_batch(columns: Mapping[str, Sequence], layout: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in layout.names], schema=layout
    )

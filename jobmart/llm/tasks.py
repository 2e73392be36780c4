"""Helpers for applying Python functions to Arrow batches with bounded memory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from jobmart.session import enable_pickle_by_value

ResultSchema = Mapping[str, pa.DataType]
Worker = Callable[..., Sequence]

_MAX_BATCH_BYTES = 2 << 20
_GROUPS_PER_BATCH = 500


def map_column(
    df: DataFrame,
    column: str,
    result_schema: ResultSchema,
    worker_factory: Callable[[], Worker],
    rows_at_once: int = 1000,
) -> DataFrame:
    """Replace ``column`` with the columns in ``result_schema``, overwriting existing columns of the same name.

    Each task calls ``worker_factory`` once. The worker maps an Arrow array to one sequence per result column.
    """
    input_df = df.drop(*[name for name in result_schema if name != column])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker = None
        for batch in batches:
            worker = worker or worker_factory()
            for chunk in _split_batch_by_size(batch, column, rows_at_once):
                output = chunk
                for (name, dtype), values in zip(
                    result_schema.items(), worker(chunk[column]), strict=True
                ):
                    output = output.append_column(name, pa.array(values, dtype))
                yield output.remove_column(chunk.schema.get_field_index(column))

    enable_pickle_by_value()
    return input_df.mapInArrow(
        process_partition,
        StructType(
            [
                *input_df.drop(column).schema,
                *from_arrow_schema(pa.schema(result_schema)),
            ]
        ),
    )


def map_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    result_schema: ResultSchema,
    worker_factory: Callable[[], Worker],
) -> DataFrame:
    """Apply a worker to the ``text`` column and return the ``keep`` and ``result_schema`` columns.

    The worker receives a list of UTF-8 byte strings, with nulls replaced by empty strings.
    """

    def create_worker() -> Worker:
        worker = worker_factory()
        return lambda texts: worker(texts.to_pylist())

    encoded = coalesce(col(text), lit("")).cast("binary")
    return map_column(
        df.select(*keep, encoded.alias("_utf8")), "_utf8", result_schema, create_worker
    )


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by integer key columns and apply ``func`` to each group. The caller must ensure group sizes are bounded.

    Most groups have two or three rows, so they are batched together; ``applyInArrow`` would send each one separately.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (
                pair
                for batch in batches
                for pair in _split_batch_by_key(batch, key_columns)
            ),
            itemgetter(0),
        )
        results = (
            func(pa.Table.from_batches([chunk for _, chunk in keyed_chunks]))
            for _, keyed_chunks in groups
        )
        while tables := list(islice(results, _GROUPS_PER_BATCH)):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    enable_pickle_by_value()
    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, schema)
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _split_batch_by_key(
    batch: pa.RecordBatch, key_columns: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
    starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield keys[start].tolist(), batch.slice(start, end - start)


def _split_batch_by_size(
    batch: pa.RecordBatch, column: str, rows_at_once: int
) -> Iterator[pa.RecordBatch]:
    row_weights = np.full(batch.num_rows, 1 / rows_at_once)
    if pa.types.is_binary(batch[column].type):
        row_weights = np.maximum(
            row_weights, pc.binary_length(batch[column]).to_numpy() / _MAX_BATCH_BYTES
        )
    starts = np.unique(
        np.floor(np.cumsum(row_weights) - row_weights), return_index=True
    )[1]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)

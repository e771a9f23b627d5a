"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BATCH_BYTES = 1 << 20

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It must yield lists of columns matching ``schema``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in split_oversized_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, output_schema)


def derive(
    rows: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Replace ``input_col`` with the columns in ``schema``, produced by applying ``compute`` to each batch of it."""
    passthrough_fields = [field for field in rows.schema if field.name != input_col]
    output_schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    names = [field.name for field in passthrough_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in split_oversized_batch(batch)
        ):
            yield pa.record_batch(
                [*chunk.select(names).columns, *compute(chunk[input_col])],
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_partition, output_schema)


def split_oversized_batch(batch: Batch) -> Iterator[Batch]:
    """Recursively halve a batch into zero-copy slices until each is a single row or at most ``BATCH_BYTES``."""
    if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
        yield from split_oversized_batch(batch.slice(0, len(batch) // 2))
        yield from split_oversized_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def to_hash_list_array(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to an ``array<bigint>`` column."""
    return pa.array(
        [hashes.view(np.int64) for hashes in hash_arrays], pa.list_(pa.int64())
    )

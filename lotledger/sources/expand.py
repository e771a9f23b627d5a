"""Apply a lightweight Python decoder to documents in formats that Spark has no reader for."""

from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_BLOB_BYTES_PER_BATCH = 16 * 1024 * 1024


def expand_rows(
    df: DataFrame,
    decode: Callable[..., Iterable[tuple]],
    schema: str,
    *modules: ModuleType,
) -> DataFrame:
    """Flat-map each row to the tuples that ``decode`` yields for its values, transferring data in Arrow batches.

    ``modules`` are pickled by value and shipped with the tasks, so executors need nothing installed beyond PySpark.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values for batch in batches for values in zip(*batch.columns, strict=True)
        )
        buffer, blob_bytes = [], 0
        for row in (
            row
            for values in input_rows
            for row in decode(*(value.as_py() for value in values))
        ):
            buffer.append(row)
            blob_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if len(buffer) == _ROWS_PER_BATCH or blob_bytes > _BLOB_BYTES_PER_BATCH:
                yield pa.record_batch(
                    list(zip(*buffer, strict=True)), schema=arrow_schema
                )
                buffer, blob_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=arrow_schema)

    return df.mapInArrow(decode_batches, output_schema)

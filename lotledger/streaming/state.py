"""Stream deduplication backed by Spark's state store."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, sha2, unhex, xxhash64

from lotledger.session import sql_settings

# State is unbounded, so keep it on executor disks and checkpoint only each micro-batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SLICES_PER_TASK = 32


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply RocksDB defaults to start a stream whose state exceeds memory. Session settings take priority."""
    missing_settings = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    return sql_settings(spark, missing_settings)


def deduplicate_stream(
    df: DataFrame, key: Column, order_by: Sequence[str]
) -> DataFrame:
    """Keep a stream's first row for each string ``key``. Null keys compare equal; nulls sort first in ``order_by``.

    ``dropDuplicates`` keeps a hash of each key in state, but picks an arbitrary row among duplicates in a micro-batch.
    Streams do not support window functions, so the first row is selected beforehand with Arrow: within each task,
    which reduces skew from hot keys, and then within hash buckets of the keys.
    """
    sort_keys = [(name, "ascending") for name in ("_key", *order_by)]

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ordered = batch.sort_by(sort_keys, null_placement="at_start")
        is_new_key = pc.not_equal(ordered["_key"][1:], ordered["_key"][:-1])
        return pa.concat_batches([ordered[:1], ordered[1:].filter(is_new_key)])

    def deduplicate_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        result = []
        for batch in batches:
            result = [deduplicate_batch(pa.concat_batches([*result, batch]))]
        yield from result

    num_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_TASK
    )
    keyed = df.withColumn("_key", unhex(coalesce(sha2(key, 256), lit(""))))
    schema = keyed.schema.toNullable()
    candidates = keyed.mapInArrow(
        lambda batches: map(deduplicate_batch, batches), schema
    )
    first_rows = candidates.groupBy(
        pmod(xxhash64("_key"), lit(num_buckets))
    ).applyInArrow(deduplicate_bucket, schema)
    return first_rows.dropDuplicates(["_key"]).drop("_key")

"""Size-based heuristics for joins and partitioning. They affect the query plan, never the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_BROADCAST_ROW = 48

# Cleaning costs far more per byte than scanning, so tables that Spark scans in few tasks are worth repartitioning.
_BYTES_PER_CLEANING_TASK = 256 * 1024
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024
_BYTES_PER_JOIN_TASK = 16 * 1024 * 1024
_BYTES_PER_HASH_TABLE = 32 * 1024 * 1024
_BYTES_PER_BUCKET = 64 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size for a scan, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether the total size of all scanned sources is within Spark's auto-broadcast threshold."""
    return (
        sum(_get_scan_sizes(rows))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_bucket_count(table: DataFrame) -> int:
    """Return enough buckets for each to fit in a task, given the known size, and at least one per shuffle partition."""
    shuffle_partitions = int(
        table.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, known_bytes(table) // _BYTES_PER_BUCKET)


def estimate_join_partitions(*dfs: DataFrame) -> int:
    """Return enough partitions to bound the input size per join task, and no fewer than the shuffle partition count."""
    shuffle_partitions = int(
        dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, sum(map(known_bytes, dfs)) // _BYTES_PER_JOIN_TASK)


def known_bytes(rows: DataFrame) -> int:
    """Return the total size of all scanned sources, excluding those whose size Spark cannot estimate."""
    return sum(
        size
        for size in _get_scan_sizes(rows)
        if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def _get_scan_sizes(rows: DataFrame) -> list[int]:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    ]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's file size is known to be within ``BROADCAST_LIMIT_BYTES``."""
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Hint the lookup side of a join based on the size of the table it was derived from.

    The lookup is broadcast if ``source_df`` is known to be small. Otherwise it is rebalanced, adding a shuffle that
    lets adaptive query execution split skewed partitions on the other side.
    """
    return (
        broadcast(lookup_df)
        if fits_broadcast(source_df)
        else lookup_df.hint("rebalance")
    )


def should_broadcast_keys(keys: DataFrame, rows: DataFrame) -> bool:
    """Return whether ``rows`` comes from large tables and the ``keys`` that filter it are small enough to broadcast.

    The optimizer cannot estimate the output size of a filter or aggregate, so this runs a job to measure the keys.
    That is much cheaper than the shuffle of ``rows`` it may avoid.
    """
    return (
        not has_small_sources(rows)
        and _measure_size_bytes(keys) <= BROADCAST_LIMIT_BYTES
    )


def choose_join_strategy(lookup_df: DataFrame) -> str:
    """Return the hint for joining a lookup with few rows per key to large tables. Runs a job to measure its size.

    A lookup that is too large to broadcast uses a shuffle hash join, which avoids sorting the other side.
    A sort-merge join, which can spill to disk, is used only if the per-task hash table would be too large.
    """
    size = _measure_size_bytes(
        lookup_df.select(*(col(name).cast("string") for name in lookup_df.columns))
    )
    if size <= BROADCAST_LIMIT_BYTES:
        return "broadcast"
    shuffle_partitions = int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash"
        if size <= shuffle_partitions * _BYTES_PER_HASH_TABLE
        else "merge"
    )


def _measure_size_bytes(rows: DataFrame) -> int:
    row_bytes = octet_length(concat_ws("", *rows.columns)) + _BYTES_PER_BROADCAST_ROW
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def repartition_if_small(table: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small table to increase parallelism. Large tables have enough partitions and are not shuffled."""
    if table.isStreaming:
        return table
    size = estimate_size_bytes(table)
    cores = table.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size // _BYTES_PER_CLEANING_TASK)
    return (
        table.repartition(num_partitions, *partition_cols)
        if num_partitions > 1 and size < cores * _BYTES_PER_SCAN_TASK
        else table
    )

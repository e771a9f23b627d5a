"""Lookup joins that detect and salt hot keys instead of relying on adaptive query execution (AQE) to handle skew.

AQE detects skew by compressed partition size and cannot split the output of a single map task. Rows from the same file
or project compress very well and are stored contiguously, so this module detects skew by row count instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import (
    has_small_sources,
    is_auto_broadcast,
    choose_join_strategy,
)

# Columns that uniquely identify facts, records from other feeds, and files.
ROW_ID_COLUMNS = ("surrogate_id", "record_id", "file_id", "row_no")

# Salt buckets are hash-partitioned, so each must be much smaller than a partition for the load to balance.
_SALT_BUCKETS_PER_TASK = 4
_MIN_ROWS_PER_SALT_BUCKET = 1024


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_id: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Run a left, inner, semi or anti ``join_null_safe`` with ``left_df`` distributed roughly evenly across tasks.

    ``right_df`` is broadcast if its measured size is small. Otherwise one pass over the join keys finds the hot keys.
    Their rows are split into salt buckets, and only the matching ``right_df`` rows are replicated, once per bucket.
    ``left_df`` is not sorted as long as each partition of ``right_df`` fits in a task's memory.

    Args:
        row_id: columns hashed to compute the salt. Those present in ``left_df`` are used, or all of its columns if none
            are present. The salt is therefore deterministic across task retries.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if has_small_sources(left_df) or is_auto_broadcast(right_df):
        return join_null_safe(left_df, right_df, join_keys, how)
    if (strategy := choose_join_strategy(right_df)) == "broadcast":
        return join_null_safe(left_df, broadcast(right_df), join_keys, how)
    # Cast to the left side's key types, since equal numbers of different widths hash differently.
    key_hash = xxhash64(
        *(col(key).try_cast(left_df.schema[key].dataType) for key in join_keys)
    )
    if (hot_keys := _find_hot_keys(left_df, key_hash)) is None:
        return join_null_safe(left_df, right_df.hint(strategy), join_keys, how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(hot_keys), key_hash == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop(*hot_keys.columns)

    num_buckets = coalesce("_pieces", lit(1))
    salt_cols = [name for name in row_id if name in left_df.columns] or [
        to_json(struct(*left_df.columns))
    ]
    salted_df = add_salt(left_df, pmod(xxhash64(*salt_cols), num_buckets))
    replicated_df = add_salt(right_df, explode(sequence(lit(0), num_buckets - 1)))
    return join_null_safe(
        salted_df, replicated_df.hint(strategy), [*join_keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hash and bucket count of each key that needs multiple salt buckets, or None if there are none.

    There are always fewer than ``_SALT_BUCKETS_PER_TASK`` such keys per task, regardless of table size.
    """
    spark = df.sparkSession
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(key_hash.alias("_hot_key")).count()
    rows_per_bucket = key_counts.agg(
        greatest(F.sum("count") / total_buckets, lit(_MIN_ROWS_PER_SALT_BUCKET))
    ).scalar()
    num_buckets = ceil(col("count") / rows_per_bucket).alias("_pieces")
    hot_keys = (
        key_counts.select("_hot_key", num_buckets).filter("_pieces > 1").toArrow()
    )
    return spark.createDataFrame(hot_keys) if len(hot_keys) else None

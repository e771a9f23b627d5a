"""Skew-tolerant joins and per-group row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    equal_null,
    expr,
    isnotnull,
    max_by,
    min_by,
    struct,
)

from lotledger.operators.sizing import (
    should_broadcast_keys,
    is_auto_broadcast,
    estimate_join_partitions,
)

ROWS_PER_BLOCK = 2048
_BLOCKS_PER_FILE = 65_536


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of ``left_df``.

    Use this whenever ``left_df`` may have a hot key. It keeps that key's rows distributed across tasks in two ways:

    * Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, which is
      not true of a side just grouped by the plain key. Null-safe keys force a small extra shuffle on that side.
    * Spark may broadcast either side of an inner join, and badly underestimates the size of string and array rows. An
      inner join therefore runs as a left join, where only ``right_df`` can be broadcast. To preserve this plan, filter
      ``right_df`` before the join rather than after.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if how == "inner":
        # A predicate on ``right_df`` alone would let the optimizer rewrite this as an inner join.
        has_key = isnotnull(join_keys[0])
        joined_df = join_null_safe(
            left_df, right_df.withColumn("_has_key", has_key), join_keys
        )
        return joined_df.filter(equal_null("_has_key", has_key)).drop("_has_key")
    right_keys = {key: f"_other_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def join_files_salted(df: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Null-safe join ``files`` (one row per ``file_id``) to rows that have a ``row_no``, salting large files.

    Unless ``files`` is broadcast, the join key is salted with a block id shared by consecutive rows. Each file's row is
    replicated once per block present in that file, which costs a second scan of two ``df`` columns, for large files
    only. If the file ids alone can be broadcast, rows from other files are filtered out before the shuffle.

    A shuffle hash join keeps only one partition of ``files`` in each task and avoids sorting ``df``. The partition
    count is based on table size, because AQE would coalesce millions of rows that compress to a few MB into one task.
    """
    if is_auto_broadcast(files):
        return join_null_safe(df, files, "file_id", how)
    if how in ("inner", "left_semi") and should_broadcast_keys(
        file_ids := files.select("file_id"), df
    ):
        df = join_null_safe(df, broadcast(file_ids), "file_id", "left_semi")
        if how == "left_semi":
            return df
    block_id = expr(
        f"pmod(greatest(row_no, 0) DIV {ROWS_PER_BLOCK}, {_BLOCKS_PER_FILE})"
    )
    large_files = df.filter(col("row_no") >= ROWS_PER_BLOCK).groupBy("file_id")
    file_blocks = files.join(
        large_files.agg(collect_set(block_id).alias("_blocks")), "file_id", "left"
    )
    salted_files = file_blocks.selectExpr(
        "* EXCEPT (_blocks)",
        "explode(array_union(array(0L), nvl(_blocks, array()))) AS _block",
    )
    num_partitions = estimate_join_partitions(df, files)
    join_keys = ["_file", "_block"]

    def repartition_by_salted_key(side_df: DataFrame) -> DataFrame:
        """Repartition with a sentinel block for null ids, since null-safe keys would reshuffle both sides."""
        non_null_keys = {
            "_file": expr("nvl(file_id, 0L)"),
            "_block": expr("if(file_id IS NULL, -1L, _block)"),
        }
        return side_df.withColumns(non_null_keys).repartition(
            num_partitions, *join_keys
        )

    lookup_df = (
        repartition_by_salted_key(salted_files).drop("file_id").hint("shuffle_hash")
    )
    return (
        repartition_by_salted_key(df.withColumn("_block", block_id))
        .join(lookup_df, join_keys, how)
        .drop(*join_keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group.

    Uses an aggregate rather than a ranking window, so a large group is reduced to one row per task before the shuffle.
    """
    return _select_per_group(df, group_by, order_by, min_by)


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group; see ``first_per_group``."""
    return _select_per_group(df, group_by, order_by, max_by)


def _select_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in group_by))
    return (
        df.groupBy(*group_by)
        .agg(agg_func(values, struct(*order_by)).alias("_chosen"))
        .select(*group_by, "_chosen.*")
    )

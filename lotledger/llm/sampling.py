"""Deterministic sampling and exact order statistics, without a global sort or collecting the table on one node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from lotledger.llm.ranking import top_k
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import broadcast_if_small
from lotledger.sinks.scratch import Scratch

_DIGIT_BITS = 16


def sample_distinct(
    df: DataFrame, value_col: str, group_col: str, sample_size: int, scratch: Scratch
) -> DataFrame:
    """Sample the ``sample_size`` distinct values with the lowest hashes per group, for any number of groups.

    A first pass selects the hashes, so that unsampled values are not shuffled.
    """
    hashed = df.select(group_col, value_col, xxhash64(value_col).alias("_draw"))
    sample_keys = scratch.keep(
        top_k(
            hashed.drop(value_col).distinct(), [group_col], ["_draw"], sample_size
        ).drop("rank")
    )
    sampled = join_null_safe(
        hashed,
        broadcast_if_small(sample_keys, sample_keys),
        sample_keys.columns,
        "left_semi",
    )
    return sampled.dropDuplicates(sample_keys.columns).drop("_draw")


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the ``k``-th largest value of a bigint column, its minimum if there are fewer, or None if there are none.

    Uses radix selection: each of four scans counts the candidates by their next 16 bits.
    """
    prefix = None
    candidates = df.filter(col(column).isNotNull())
    for shift in reversed(range(0, 64, _DIGIT_BITS)):
        leading_bits = shiftright(column, shift)
        for prefix, count in sorted(
            candidates.groupBy(leading_bits).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        else:
            return candidates.agg(F.min(column)).first()[0]
        candidates = df.filter(leading_bits == prefix)
    return prefix

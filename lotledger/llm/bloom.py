"""A size-bounded Bloom filter, built with Spark and broadcast to filter rows before a shuffle."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr

# A hash's low bits select a 64-bit slot, and its next bits select six bits in that slot. The filter is at most 32 MB.
_SLOT_BITS = 22
_BIT_SHIFTS = range(_SLOT_BITS, _SLOT_BITS + 36, 6)
_SLOTS_PER_HASH = 4

# Number of hashes at which the largest filter reaches a false positive rate of about 25%.
CAPACITY = 16 << _SLOT_BITS


class BloomFilter:
    """A Bloom filter over the 64-bit ``hashes`` of approximately ``count`` rows.

    There are no false negatives. The false positive rate increases as the filter fills up.
    """

    def __init__(self, rows: DataFrame, hashes: Column, count: int):
        slots = np.zeros(
            1 << min((count * _SLOTS_PER_HASH).bit_length(), _SLOT_BITS), np.int64
        )
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        by_slot = rows.select(hashes.alias("hash")).groupBy(
            col("hash").bitwiseAND(len(slots) - 1).alias("slot")
        )
        slot_masks = by_slot.agg(bit_or(mask).alias("bits")).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        self._slots = rows.sparkSession.sparkContext.broadcast(slots)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that might be in the filter."""
        slots = self._slots.value
        masks = reduce(
            operator.or_,
            (np.int64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS),
        )
        return slots[hashes & (len(slots) - 1)] & masks == masks

    def passes(self, hashes: Column) -> Column:
        """Apply ``admits`` to a column with no nulls. Only the hashes are sent to Python, not the full rows."""
        return arrow_udf(
            lambda values: pa.array(self.admits(values.to_numpy())), "boolean"
        )(hashes)

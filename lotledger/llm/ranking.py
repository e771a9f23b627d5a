"""Shared search utilities for broadcasting queries in blocks and selecting the top-k results per query."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lotledger.operators.joins import union_all
from lotledger.operators.numbering import running_totals
from lotledger.sinks.scratch import Scratch

BLOCK_BYTES = 16 << 20

_SALT_BUCKETS = 256
_CANDIDATE_BUFFER_SIZE = 1 << 16


def map_query_blocks(
    queries: DataFrame,
    key: str,
    query_bytes: Column,
    process_block: Callable[[Broadcast], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Apply ``process_block`` to each block of ``queries``, materialize the results and return their union.

    ``key`` must uniquely identify a query. Each block is passed as a broadcast Arrow table, and only one exists at a
    time. Measured by ``query_bytes``, a block exceeds ``BLOCK_BYTES`` by less than one query. Empty input produces a
    single empty block.
    """
    with_totals = running_totals(
        queries, [key], {"_bytes_so_far": query_bytes}, scratch
    )
    with_block_ids = scratch.keep(
        with_totals.select(
            *queries.columns, expr(f"_bytes_so_far DIV {BLOCK_BYTES} AS _block")
        )
    )
    results = []
    for block_id in with_block_ids.agg(collect_set("_block")).first()[0] or [0]:
        block = scratch.spark.sparkContext.broadcast(
            with_block_ids.filter(col("_block") == block_id).toArrow()
        )
        results.append(scratch.keep(process_block(block)))
        block.destroy()
    return union_all(results)


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. A salted first pass shrinks large groups."""

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    return rank_and_limit(
        rank_and_limit(
            rows, *group_cols, pmod(xxhash64(*rows.columns), lit(_SALT_BUCKETS))
        ),
        *group_cols,
    )


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists), dtype)
    return values.reshape(len(lists), len(values) // len(lists))


def get_list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists), np.int64)


def top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` largest entries in each row, including ties."""
    cutoff = max(values.shape[1] - k, 0)
    return values >= np.partition(values, cutoff, axis=1)[:, cutoff, None]


class TopKBuffer:
    """Tracks the top ``k`` scores for each of several result lists within a task. Ties go to the smaller id.

    Attributes:
        floors: the minimum score a candidate needs to enter each list.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self._k = floors.copy(), k
        self.lists = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = floors[:0]

    def take_in(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        """Add batches of (list indices, ids, scores), deduplicating entries and updating ``floors`` on each merge."""
        pending, n_pending = [], 0
        for batch in batches:
            pending.append(batch)
            if (n_pending := n_pending + len(batch[0])) > max(
                len(self.lists), _CANDIDATE_BUFFER_SIZE
            ):
                self._merge(pending)
                pending, n_pending = [], 0
        if n_pending:
            self._merge(pending)

    def _merge(self, batches: Sequence[tuple[np.ndarray, ...]]) -> None:
        entries = list(
            map(
                np.concatenate,
                zip((self.lists, self.ids, self.scores), *batches, strict=True),
            )
        )
        entries = [column[entries[2] >= self.floors[entries[0]]] for column in entries]
        order = np.lexsort((entries[1], -entries[2], entries[0]))
        is_first = np.ones(len(order), bool)
        is_first[1:] = np.any(
            [column[order[1:]] != column[order[:-1]] for column in entries], axis=0
        )
        lists, ids, scores = (column[order[is_first]] for column in entries)
        ranks = np.arange(len(lists)) - np.searchsorted(lists, lists) + 1
        self.floors[lists[ranks == self._k]] = scores[ranks == self._k]
        self.lists, self.ids, self.scores = (
            column[ranks <= self._k] for column in (lists, ids, scores)
        )

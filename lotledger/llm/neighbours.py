"""Approximate nearest neighbour search by inner product, using a permutation index.

Similar vectors rank a fixed set of pivots in a similar order (Chávez, Figueroa and Navarro, 2008). Each vector is
stored, with a prefix of that order, in the posting lists of its nearest pivots (Amato and Savino, 2008). A query probes
only the lists of its own nearest pivots, ranks each by Spearman's footrule, and scores the top candidates exactly.

The posting lists form one table, range-partitioned and sorted by pivot, so a skewed list is spread across tasks.
Queries are broadcast in blocks, and a search shuffles only results. The number of lists to probe depends on the data: a
few for clustered vectors, and a large fraction for vectors spread evenly over many dimensions. It is therefore tuned on
a sample. If it is large, the nearest few lists are probed first, and their ``k``-th score is used to prune the rest.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from lotledger.llm.batches import derive, map_partitions
from lotledger.llm.ranking import (
    TopKBuffer,
    map_query_blocks,
    get_list_lengths,
    to_matrix,
    top_k,
)
from lotledger.operators import sizing
from lotledger.sinks.scratch import Scratch

# Pivot order prefix lengths: the one stored per indexed vector, and the query prefix it is compared with.
_KEPT_PLACES, _COMPARED_PLACES = 64, 128
_POSTINGS_AT_ONCE, _QUERIES_AT_ONCE = 1024, 256
_MAX_PUSHDOWN_PIVOTS = 512
# Posting lists probed in the first pass, and the total probe count at which a second pass becomes worthwhile.
_FIRST_FILES, _FILES_WORTH_TWO_SCANS = 8, 32


@dataclass(frozen=True)
class SearchParams:
    """The number of posting lists to probe, and of postings per list to score exactly (as a multiple of ``k``)."""

    probed: int
    reranked: int = 1


@dataclass(frozen=True)
class PermutationIndex:
    """An approximate nearest neighbour index. Create one with ``build_index``.

    Attributes:
        pivots: maps each vector dimension to a matrix whose rows are unit vectors.
        entries: a materialized table of ``vec_id``, ``embedding`` and the ``order`` of its nearest pivots.
        postings: a materialized table with one row per entry and ``pivot`` whose posting list contains it.
    """

    pivots: Broadcast
    entries: DataFrame
    postings: DataFrame
    scratch: Scratch

    def search(
        self, queries: DataFrame, k: int = 20, params: SearchParams | None = None
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding its id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties
        go to the smaller id. A query is compared only with vectors of the same dimension, and falls back to brute force
        if its posting lists yield fewer than ``k``. Queries that ``build_index`` would reject return no rows, and an
        empty index gives an empty result. Queries are deduplicated, and other columns are ignored.

        Args:
            params: defaults to the result of ``effort_needed`` for a recall of 0.95.
        """
        valid_queries = self.scratch.keep(_deduplicate_valid_vectors(queries))
        if not (params := params or self.effort_needed(valid_queries, k)):
            return self._answers(valid_queries, k)
        results = self._answers(valid_queries, k, params)
        complete_ids = results.filter(col("rank") == k).select("query_id")
        if (
            incomplete := valid_queries.join(
                complete_ids, expr("vec_id = query_id"), "left_anti"
            )
        ).isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self._answers(incomplete, k)
        )

    def exact(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Find the exact ``k`` nearest neighbours by brute force, with the same output schema as ``search``."""
        return self._answers(_deduplicate_valid_vectors(queries), k)

    def recall(
        self, queries: DataFrame, k: int = 20, params: SearchParams | None = None
    ) -> float:
        """Return the fraction of the true ``k`` nearest neighbours that ``search`` finds, or 1 if there are none."""
        return _compute_recall(self.search(queries, k, params), self.exact(queries, k))

    def effort_needed(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> SearchParams | None:
        """Return the cheapest parameters that reach ``recall`` on a query sample, or None if it has no neighbours.

        The true neighbours are found by brute force and then located in the posting lists. For each neighbour, this
        gives the number of lists that must be probed to reach it, and its footrule rank within the list.
        """
        sample = _deduplicate_valid_vectors(
            _filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id"), "embedding")
            .limit(sample_size)
        )
        n_pivots = max(map(len, self.pivots.value.values()), default=1)
        truth = (
            self._answers(sample, k)
            .groupBy("query_id")
            .agg(collect_list("vec_id"))
            .toDF("vec_id", "neighbours")
        )

        def locate(block: Broadcast) -> DataFrame:
            schema = "query_id bigint, vec_id bigint, probed bigint, passed bigint"
            return map_partitions(
                self.postings,
                partial(_locate_neighbours, block=block, pivots=self.pivots),
                schema,
            )

        labelled = _with_pivot_order(
            sample.join(truth, "vec_id"), self.pivots, n_pivots
        )
        vector_bytes = 8 * F.size("embedding")
        locations = map_query_blocks(
            labelled,
            "vec_id",
            vector_bytes + 4 * n_pivots + 8 * k,
            locate,
            self.scratch,
        )
        rerank_factors = [
            2**power for power in range((_POSTINGS_AT_ONCE // k).bit_length() + 1)
        ]
        min_probes = (
            F.min(when(col("passed") <= k * factor, col("probed")))
            for factor in rerank_factors
        )
        if not (
            rows := locations.groupBy("query_id", "vec_id")
            .agg(array(*min_probes).alias("probed"))
            .collect()
        ):
            return None
        required_probes = np.sort(
            np.array([row.probed for row in rows], float), axis=0
        )[math.ceil(recall * len(rows)) - 1]
        best_idx = np.nanargmin(required_probes * (1 + np.array(rerank_factors)))
        return SearchParams(int(required_probes[best_idx]), rerank_factors[best_idx])

    def _answers(
        self, queries: DataFrame, k: int, params: SearchParams = SearchParams(probed=0)
    ) -> DataFrame:
        """Return the top ``k`` results per query. If ``params.probed`` is 0, score every entry."""
        n_probes = params.probed
        prepared = (
            _with_pivot_order(queries, self.pivots, max(n_probes, _COMPARED_PLACES))
            if n_probes
            else queries
        )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return top_k(
                candidates.distinct(), ["query_id"], [desc("score"), "vec_id"], k
            )

        def search_block(block: Broadcast) -> DataFrame:
            probe = partial(self._offers, block, k=k, scored=k * params.reranked + 1)
            if n_probes < _FILES_WORTH_TWO_SCANS:
                return select_top_k(probe(slice(0, n_probes)))
            first_pass = self.scratch.keep(select_top_k(probe(slice(0, _FIRST_FILES))))
            min_scores = dict(
                first_pass.filter(col("rank") == k)
                .select("query_id", "score")
                .collect()
            )
            return select_top_k(
                first_pass.drop("rank").union(
                    probe(slice(_FIRST_FILES, n_probes), floors=min_scores)
                )
            )

        query_bytes = (
            8 * F.size("embedding") + 4 * max(n_probes, _COMPARED_PLACES) + 24 * k
        )
        return map_query_blocks(
            prepared, "vec_id", query_bytes, search_block, self.scratch
        ).select("query_id", "rank", "vec_id", "score")

    def _offers(
        self,
        block: Broadcast,
        met: slice,
        k: int,
        scored: int,
        floors: Mapping[int, float] | None = None,
    ) -> DataFrame:
        """Return each task's top ``k`` candidates per query.

        ``met`` is the slice of each query's pivot order to probe, and ``floors`` maps query ids to minimum scores.
        """
        source = sizing.repartition_if_small(self.entries, "vec_id")
        if met.stop:
            pivot_ids = pc.unique(
                pc.list_flatten(
                    pc.list_slice(block.value["order"], met.start, met.stop)
                )
            ).to_pylist()
            source = self.postings.filter(
                col("pivot").isin(pivot_ids)
                if len(pivot_ids) <= _MAX_PUSHDOWN_PIVOTS
                else "true"
            )
        min_scores = np.array(
            [
                (floors or {}).get(query_id, -np.inf)
                for query_id in block.value["vec_id"].to_pylist()
            ]
        )
        search = partial(
            _search_partition,
            block=block,
            pivots=self.pivots,
            met=met,
            floors=min_scores,
            k=k,
            scored=scored,
        )
        return map_partitions(
            source, search, "query_id bigint, vec_id bigint, score double"
        )


def build_index(
    vectors: DataFrame,
    scratch: Scratch,
    n_pivots: int | None = None,
    postings_per_vector: int = 2,
) -> PermutationIndex:
    """Index each row of ``vectors`` (``vec_id``, ``embedding``) under its ``postings_per_vector`` nearest pivots.

    The pivots are a deterministic sample of ``n_pivots`` distinct vectors: by default eight times the square root of
    the vector count, and always capped by the broadcast limit. Each vector dimension has its own pivots. A dimension
    too rare to have any gets a single posting list, which is scored exhaustively.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite component.
    Duplicate ids are resolved by keeping the smallest vector.
    """
    n_vectors, max_dim = (
        _filter_valid_vectors(vectors)
        .agg(F.count("*"), F.max(F.size("embedding")))
        .first()
    )
    sample_size = min(
        n_pivots or 8 * math.isqrt(n_vectors),
        sizing.BROADCAST_LIMIT_BYTES // (8 * (max_dim or 1)),
    )
    sample_df = (
        _filter_valid_vectors(vectors)
        .select("embedding")
        .distinct()
        .orderBy(xxhash64("embedding"))
        .limit(sample_size)
    )
    sample = sorted(
        (vector.values.to_numpy() for vector in sample_df.toArrow()["embedding"]),
        key=len,
    )
    pivots_by_dim = {
        dim: _normalize_vectors(np.array(list(group), np.float64))
        for dim, group in groupby(sample, len)
    }
    pivots = scratch.spark.sparkContext.broadcast(pivots_by_dim)
    entries = scratch.keep(
        _with_pivot_order(_deduplicate_valid_vectors(vectors), pivots, _KEPT_PLACES)
    )
    exploded = entries.withColumns(
        {
            "length": F.size("embedding"),
            "pivot": explode(F.slice("order", 1, postings_per_vector)),
        }
    )
    sort_keys = ("length", "pivot", "vec_id")
    postings = exploded.repartitionByRange(
        sizing.estimate_bucket_count(entries), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return PermutationIndex(pivots, entries, scratch.keep(postings), scratch)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero vector whose components are all non-null and finite.

    NaN sorts above infinity, so checking the minimum and maximum catches every non-finite component.
    """
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    is_valid = (
        has_no_nulls
        & (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id") & is_valid
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _compute_recall(results: DataFrame, truth: DataFrame) -> float:
    joined = truth.join(
        results.select("query_id", "vec_id", lit(1).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(avg(coalesce("found", lit(0))), lit(1.0))).first()[0]


def _with_pivot_order(vectors: DataFrame, pivots: Broadcast, count: int) -> DataFrame:
    find_pivots = partial(_find_nearest_pivots, pivots=pivots, count=count)
    return derive(
        vectors.withColumn("vector", col("embedding")),
        "vector",
        find_pivots,
        "order array<int>",
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )


def _find_nearest_pivots(
    vectors: pa.Array, pivots: Broadcast, count: int
) -> list[list]:
    dims = get_list_lengths(vectors)
    orders = [np.zeros(1, np.int32)] * len(vectors)
    for dim in pivots.value.keys() & set(dims.tolist()):
        pivot_matrix = pivots.value[dim]
        for rows in _iter_chunks(
            np.flatnonzero(dims == dim), max((1 << 20) // len(pivot_matrix), 1)
        ):
            distances = (
                -_normalize_vectors(to_matrix(vectors.take(rows))) @ pivot_matrix.T
            )
            nearest = np.argpartition(
                distances, min(count, len(pivot_matrix)) - 1, axis=1
            )[:, :count]
            ranked = np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
            for row, order in zip(rows, ranked.astype(np.int32), strict=True):
                orders[row] = order
    return [orders]


class _QueryGroup:
    """The queries in a block that share a dimension. ``places`` holds their row indices in the block."""

    def __init__(self, block: pa.Table, indices: np.ndarray, n_pivots: int, met: slice):
        queries = block.take(indices)
        self.places = indices
        self._n_pivots = n_pivots if met.stop else 0
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = to_matrix(queries["embedding"])
        if self._n_pivots:
            self._orders = to_matrix(queries["order"], np.int32)
            probed_pivots = self._orders[:, met]
            sort_order = np.argsort(probed_pivots, axis=None)
            self._files = probed_pivots.ravel()[sort_order]
            self._visitors = sort_order // probed_pivots.shape[1]

    def meeting(self, pivot: int) -> np.ndarray:
        """Return the indices of the queries that probe the posting list of ``pivot``."""
        if not self._n_pivots:
            return np.arange(len(self.ids))
        return self._visitors[
            slice(*np.searchsorted(self._files, np.array([pivot, pivot + 1], np.int32)))
        ]

    def reach(
        self,
        query_indices: np.ndarray,
        rows: np.ndarray,
        pivot: int,
        postings: pa.RecordBatch,
    ) -> tuple:
        """Return the pivot's 1-based rank and the posting's 0-based footrule rank for each (query, posting) pair."""
        if not self._n_pivots:
            return np.ones_like(rows), np.zeros_like(rows)
        unique_indices, inverse = np.unique(query_indices, return_inverse=True)
        norms = np.linalg.norm(to_matrix(postings["embedding"]), axis=1)
        posting_ranks = self.shortlists(
            unique_indices, postings, norms, len(postings)
        ).argsort(axis=1)
        return (
            1 + (self._orders[unique_indices] == pivot).argmax(axis=1)[inverse],
            posting_ranks[inverse, rows],
        )

    def shortlists(
        self,
        query_indices: np.ndarray,
        postings: pa.RecordBatch,
        norms: np.ndarray,
        size: int,
    ) -> np.ndarray | None:
        """Return the indices of each query's top ``size`` postings by footrule, or None if all must be scored."""
        if not self._n_pivots:
            return None
        prefixes = self._orders[query_indices, :_COMPARED_PLACES]
        pivot_ranks = np.full(
            (self._n_pivots, len(query_indices)), _COMPARED_PLACES, np.uint8
        )
        pivot_ranks[prefixes, np.arange(len(query_indices))[:, None]] = np.arange(
            prefixes.shape[1]
        )
        # Missing pivots rank last. A shared pivot lowers the footrule by 2 * (last rank - the larger of its two ranks).
        similarity = np.zeros((len(postings), len(query_indices)), np.uint16)
        for rank, pivots in enumerate(to_matrix(postings["order"], np.intp).T):
            similarity += _COMPARED_PLACES - np.maximum(pivot_ranks[pivots], rank)
        # Weight by norm: pivot orders capture only the angle, and at equal angles a larger norm scores higher.
        return np.argsort(-np.sqrt(similarity.T) * norms, axis=1, kind="stable")[
            :, :size
        ]


def _group_queries_by_dimension(
    block: Broadcast, pivots: Broadcast, met: slice
) -> dict[int, _QueryGroup]:
    dims = get_list_lengths(block.value["embedding"])
    return {
        dim: _QueryGroup(
            block.value,
            np.flatnonzero(dims == dim),
            len(pivots.value.get(dim, ())),
            met,
        )
        for dim in set(dims.tolist())
    }


def _locate_neighbours(
    batches: Iterator[pa.RecordBatch], block: Broadcast, pivots: Broadcast
) -> Iterator[Iterator[tuple]]:
    """Yield the required probe count and the footrule rank for each posting of a query's ``neighbours``."""
    query_groups = _group_queries_by_dimension(block, pivots, slice(0, 1))
    queries_by_neighbour = defaultdict(list)
    for queries in query_groups.values():
        for query_idx, neighbours in enumerate(
            block.value["neighbours"].take(queries.places).to_pylist()
        ):
            for vec_id in neighbours:
                queries_by_neighbour[vec_id].append(query_idx)
    locations = []
    for dim, pivot, postings in (
        chunk for batch in batches for chunk in _iter_posting_chunks(batch)
    ):
        ids = postings["vec_id"].to_pylist()
        if pairs := [
            (query_idx, row)
            for row, vec_id in enumerate(ids)
            for query_idx in queries_by_neighbour.get(vec_id, ())
        ]:
            queries, (query_indices, rows) = query_groups[dim], np.array(pairs).T
            probe_counts, posting_ranks = queries.reach(
                query_indices, rows, pivot, postings
            )
            locations += zip(
                queries.ids[query_indices],
                np.array(ids)[rows],
                probe_counts,
                posting_ranks,
                strict=True,
            )
    if locations:
        yield zip(*locations, strict=True)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    pivots: Broadcast,
    met: slice,
    floors: np.ndarray,
    k: int,
    scored: int,
) -> Iterator[list]:
    query_groups = _group_queries_by_dimension(block, pivots, met)
    buffer = TopKBuffer(floors, k)
    search_chunk = partial(
        _search_posting_list, floors=buffer.floors, k=k, scored=scored
    )
    for batch in batches:
        chunks = (
            (query_groups[dim], *chunk)
            for dim, *chunk in _iter_posting_chunks(batch)
            if dim in query_groups
        )
        buffer.take_in(
            candidates for chunk in chunks for candidates in search_chunk(*chunk)
        )
    yield [block.value["vec_id"].to_numpy()[buffer.lists], buffer.ids, buffer.scores]


def _iter_posting_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (dimension, pivot, postings) chunks per posting list. Without ``pivot``, each dimension is one list."""
    dims = get_list_lengths(batch["embedding"])
    list_keys = dims << 32 | (
        batch["pivot"].to_numpy() if "pivot" in batch.schema.names else 0
    )
    rows = np.argsort(list_keys, kind="stable")
    for start, end in pairwise(
        np.flatnonzero(np.diff(list_keys[rows], prepend=-1, append=-1))
    ):
        for chunk in _iter_chunks(rows[start:end], _POSTINGS_AT_ONCE):
            yield *divmod(int(list_keys[chunk[0]]), 1 << 32), batch.take(chunk)


def _search_posting_list(
    queries: _QueryGroup,
    pivot: int,
    postings: pa.RecordBatch,
    floors: np.ndarray,
    k: int,
    scored: int,
) -> Iterator[tuple]:
    """Yield (query indices, vector ids, scores) for the candidates in one posting list.

    Rounding in a matrix product depends on row position, so candidates are rescored to make duplicates tie exactly.
    """
    ids = postings["vec_id"].to_numpy()
    vectors = to_matrix(postings["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    for query_indices in _iter_chunks(queries.meeting(pivot), _QUERIES_AT_ONCE):
        query_vectors = queries.vectors[query_indices]
        rows = queries.shortlists(query_indices, postings, norms, scored)
        approx_scores = (
            query_vectors @ vectors.T
            if rows is None
            else np.einsum("qrd,qd->qr", vectors[rows], query_vectors)
        )
        cutoff_scores = np.partition(
            approx_scores, cutoff := max(approx_scores.shape[1] - k - 1, 0), axis=1
        )[:, cutoff]
        thresholds = np.maximum(
            cutoff_scores, floors[queries.places[query_indices]]
        ) - 1e-9 * norms.max() * np.linalg.norm(query_vectors, axis=1)
        query_rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
        posting_rows = columns if rows is None else rows[query_rows, columns]
        is_not_self = ids[posting_rows] != queries.ids[query_indices[query_rows]]
        for pairs in _iter_chunks(np.flatnonzero(is_not_self), 4096):
            scores = (
                query_vectors[query_rows[pairs]] * vectors[posting_rows[pairs]]
            ).sum(axis=1)
            yield queries.places[query_indices[query_rows[pairs]]], ids[
                posting_rows[pairs]
            ], scores

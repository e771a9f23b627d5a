import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import input_file_name

from lotledger.llm import neighbours, ranking
from lotledger.llm.neighbours import SearchParams, PermutationIndex, build_index
from lotledger.llm.queries import nearest_neighbours
from tests.builders import table
from tests.llm.corpus import with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )


def brute_force_neighbours(vectors_df, k):
    """Return exact top-k scores keyed by (query ID, neighbour ID), for query IDs divisible by 20."""
    rows = [
        row
        for row in vectors_df.collect()
        if row.embedding and None not in row.embedding and any(row.embedding)
    ]
    ids = np.array([row.vec_id for row in rows])
    matrix = np.array([row.embedding for row in rows])
    neighbour_scores = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        neighbour_scores |= {(ids[query_idx], ids[idx]): scores[idx] for idx in top_k}
    return neighbour_scores


def assert_recall(result_df, expected, at_least):
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert len(scores) == len(expected)
    assert all(
        scores[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in scores.keys() & expected.keys()
    )
    assert len(scores.keys() & expected.keys()) >= at_least * len(expected)


def test_nearest_neighbours_query_has_high_recall(spark, data_dir):
    expected = brute_force_neighbours(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), 20
    )
    assert_recall(nearest_neighbours(spark, data_dir), expected, at_least=0.95)


def test_search_handles_multiple_blocks_varying_norms_and_duplicates(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 250_000)
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, scratch)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert_recall(
        index.search(queries_df, k=10),
        brute_force_neighbours(vectors_df, 10),
        at_least=0.9,
    )
    assert_recall(
        index.exact(queries_df, k=10),
        brute_force_neighbours(vectors_df, 10),
        at_least=1,
    )
    assert index.recall(queries_df, 10, SearchParams(probed=1)) < 0.9
    assert (
        max(
            size
            for _, size in index.postings.groupBy(input_file_name()).count().collect()
        )
        < 2000
    )


@pytest.mark.parametrize("n_vectors", [5000, 20_000])
def test_clustered_vectors_need_few_probes(spark, scratch, n_vectors):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((n_vectors // 50, 32))
    matrix = rng.choice(centres, n_vectors) + 0.3 * rng.standard_normal((n_vectors, 32))
    vectors_df = make_vectors_df(
        spark, enumerate((matrix / np.linalg.norm(matrix, axis=1)[:, None]).tolist())
    )
    index = build_index(vectors_df, scratch)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    search_params = index.effort_needed(queries_df, k=10)
    assert search_params.probed <= 16 < len(index.pivots.value[32]) / 30
    assert_recall(
        index.search(queries_df, 10, search_params),
        brute_force_neighbours(vectors_df, 10),
        at_least=0.93,
    )


def test_threshold_pruning_reduces_shuffle_without_changing_results(
    spark, scratch, monkeypatch
):
    matrix = np.random.default_rng(3).standard_normal((1500, 16))
    matrix[1::50] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index, queries_df, candidate_dfs = (
        build_index(vectors_df, scratch),
        vectors_df.filter("vec_id % 20 = 0"),
        [],
    )
    index, get_candidates = (
        replace(index, postings=index.postings.repartition(32, "pivot")),
        PermutationIndex._offers,
    )

    def record_candidates(*args, **kwargs):
        candidate_dfs.append(scratch.keep(get_candidates(*args, **kwargs)))
        return candidate_dfs[-1]

    def search():
        candidate_dfs.clear()
        results = sorted(
            index.search(
                queries_df, 10, SearchParams(probed=64, reranked=128)
            ).collect()
        )
        return results, sum(df.count() for df in candidate_dfs)

    monkeypatch.setattr(PermutationIndex, "_offers", record_candidates)
    two_scan_results, n_two_scan_candidates = search()
    monkeypatch.setattr(neighbours, "_FILES_WORTH_TWO_SCANS", math.inf)
    single_scan_results, n_single_scan_candidates = search()
    assert two_scan_results == single_scan_results and len(two_scan_results) == 750
    assert n_two_scan_candidates < n_single_scan_candidates / 2


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, scratch):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    results = sorted(build_index(vectors_df, scratch).search(vectors_df).collect())
    assert results[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert [row.query_id for row in results] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


@pytest.mark.parametrize("n_pivots", [1, None])
def test_search_only_matches_vectors_of_same_dimension(spark, scratch, n_pivots):
    embeddings = [
        [1.0, 2.0, 3.0],
        [1.0, 1.0],
        [1.0, 2.0],
        [2.0, 1.0],
        [0.0, 0.0, 2.0],
        [5.0],
        *[[1.0] * 50_000] * 2,
    ]
    vectors_df = make_vectors_df(spark, enumerate(embeddings))
    assert sorted(
        build_index(vectors_df, scratch, n_pivots)
        .search(vectors_df, 1, SearchParams(3, 2))
        .collect()
    ) == [
        (0, 1, 4, 6.0),
        (1, 1, 2, 3.0),
        (2, 1, 3, 4.0),
        (3, 1, 2, 4.0),
        (4, 1, 0, 6.0),
        (6, 1, 7, 5e4),
        (7, 1, 6, 5e4),
    ]


def test_search_returns_no_rows_for_empty_or_single_vector_input(spark, scratch):
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (empty_df, empty_df),
    ]:
        assert build_index(vectors_df, scratch).search(queries_df).count() == 0

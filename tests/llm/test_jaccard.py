import random
from itertools import combinations

import pytest

from lotledger.llm import jaccard
from lotledger.llm.jaccard import JaccardJoin, choose_size_boundary
from lotledger.llm.queries import near_duplicate_groups
from lotledger.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.expected import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(shingle_sets, threshold_percent=75):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_connected_components(count, edges):
    component_ids = list(range(count))
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return component_ids


def edited(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(2)
    return words


@pytest.fixture(scope="module")
def texts():
    """Build clusters near the threshold, a transitive chain, a large near-duplicate cluster and boilerplate-heavy texts."""
    rng, word_lists = random.Random(6), []
    for seed, size in enumerate([5, 7, 8, 9, 12, 16, 25, 40, 60, 90, 150, 400]):
        word_lists += [
            edited(generate_words(seed, size), rng, rng.randrange(2 + size // 40))
            for _ in range(8)
        ]
        word_lists += [
            generate_words(seed, size + n_extra_words)
            for n_extra_words in (1, 2, size // 3)
        ]
    word_lists += [
        generate_words(20, 400)[start : start + 60] for start in range(0, 300, 7)
    ]
    word_lists += [
        edited(generate_words(21, 120), rng, rng.randrange(6)) for _ in range(120)
    ]
    word_lists += [
        generate_words(22, 50) + generate_words(100 + seed, rng.randrange(25))
        for seed in range(80)
    ]
    rng.shuffle(word_lists)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        *(" ".join(words) for words in word_lists),
    ]


def test_near_duplicate_groups_matches_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), data_dir, NEAR_DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize(
    ("boundary", "percent", "width"), [(0, 75, 5), (40, 75, 5), (10**6, 60, 2)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, scratch, monkeypatch, texts, boundary, percent, width
):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BLOCK", 50)
    members_df, edges_df = JaccardJoin(scratch, percent / 100, width, boundary).links(
        documents(spark, enumerate(texts))
    )
    shingle_sets = [shingles(text, width) for text in texts]
    set_ids = {row.doc_id: row.set_id for row in members_df.collect()}
    expected = {
        (
            *sorted([set_ids[i], set_ids[j]]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in find_similar_pairs(shingle_sets, percent)
    }
    assert all(
        (left_id == right_id) == (similarity == 1)
        for left_id, right_id, similarity in expected
    )
    assert sorted(edges_df.collect()) == sorted(
        edge for edge in expected if edge[2] < 1
    )


@pytest.mark.parametrize("boundary", [None, 100])
def test_groups_match_connected_components(spark, scratch, texts, boundary):
    groups = collect_by_id(
        JaccardJoin(scratch, boundary=boundary).groups(
            documents(spark, enumerate(texts))
        )
    )
    shingle_sets = list(map(shingles, texts))
    expected = zip(
        map(len, shingle_sets),
        find_connected_components(len(shingle_sets), find_similar_pairs(shingle_sets)),
        strict=True,
    )
    assert [
        (groups[doc_id].n_shingles, groups[doc_id].component_id)
        for doc_id in range(len(shingle_sets))
    ] == list(expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(
    spark, scratch, monkeypatch
):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(self, pairs_df, sets_df):
        pair_counts.append(pairs_df.count())
        return original_verify(self, pairs_df, sets_df)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    base_words = generate_words(7, 100)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *base_words[: doc_id % 100],
                    f"own{doc_id}",
                    *base_words[doc_id % 100 :],
                ]
            ),
        )
        for doc_id in range(3000)
    ]
    groups_df = JaccardJoin(scratch).groups(documents(spark, rows))
    assert groups_df.select("component_id", "group_size").distinct().collect() == [
        (0, 3000)
    ]
    assert sum(pair_counts) <= 3 * len(rows)


def test_size_boundary_is_chosen_by_estimated_cost(spark):
    def compute_boundary(*set_specs, is_outsider=True, min_size=1):
        rows = [
            (size, length) for size, length in set_specs for _ in range(size // 4 + 2)
        ]
        postings_df = spark.createDataFrame(
            rows, "size bigint, length bigint"
        ).selectExpr(
            "*",
            "size AS set_id",
            "size AS first_reach",
            f"{min_size} AS least_size",
            f"{is_outsider} AS is_outsider",
        )
        return choose_size_boundary(postings_df)

    assert compute_boundary((8, 500), (40, 500), (400, 500)) == 40
    assert compute_boundary((8, 5000), (40, 5000), (400, 5000)) == 400
    assert (
        compute_boundary((40, 2))
        == compute_boundary((40, 500), is_outsider=False)
        == compute_boundary((40, 500), min_size=41)
        == 0
    )


def test_deduplicate_keeps_one_row_per_group(spark, scratch):
    long_text, other_text, null_id_text = (
        " ".join(generate_words(seed, size))
        for seed, size in ((1, 100_000), (2, 30), (3, 30))
    )
    rows = [
        (5, long_text),
        (3, f"{long_text} end"),
        (3, f"{long_text} end"),
        (None, long_text),
        (3, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = documents(spark, [*rows, (8, None), (8, None), (9, " ")])
    deduplicated_df = JaccardJoin(scratch).deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (3, f"{long_text} end"),
        (3, other_text),
        (None, null_id_text),
        (8, None),
        (8, None),
        (9, " "),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark, scratch):
    assert JaccardJoin(scratch).groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(scratch, threshold=0.5)

"""Compare the distributed algorithms with brute-force implementations on random input."""

from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col

from lotledger.operators.graphs import connected_components, find_terminal_nodes
from lotledger.operators.members import find_misspelling_clusters
from lotledger.operators.numbering import number_rows, running_totals
from lotledger.operators.spelling import find_fuzzy_matches
from lotledger.session import sql_settings
from tests.builders import PROJECTS, make_project, table, values


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def generate_random_words(rng: Random, count: int, max_length: int) -> list[str]:
    return sorted(
        {
            "".join(rng.choices("ab明苑😀", k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_matching_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = Random(max_distance)
    query_words = generate_random_words(rng, 200, 9)
    reference_words = generate_random_words(rng, 200, 9)
    matches_df = find_fuzzy_matches(
        table(spark, "value string, block int", [(word, None) for word in query_words]),
        "value",
        table(
            spark,
            "spelling string, block int",
            [*((word, None) for word in reference_words), (query_words[0], 1)],
        ),
        "spelling",
        ["block"],
        max_distance,
    )
    distances = (
        (value, spelling, edit_distance(value, spelling))
        for value in query_words
        for spelling in reference_words
    )
    expected = {pair for pair in distances if pair[2] <= max_distance}
    assert set(values(matches_df, "value", "spelling", "distance")) == expected


def test_misspelling_clusters_match_brute_force(spark, scratch):
    rng = Random(4)
    names = dict(enumerate(rng.choices(generate_random_words(rng, 300, 8), k=330)))
    projects = [
        make_project(key, rng.choice([name, f" {name.upper()}"]))
        for key, name in names.items()
    ]
    projects += [
        make_project(900, names[0], project_grade=None),
        make_project(901, None),
        make_project(902, " "),
    ]
    labels = find_connected_components(
        [
            (a, b)
            for a, b in combinations(names, 2)
            if edit_distance(names[a], names[b]) <= 1
        ]
    )

    clusters_df = find_misspelling_clusters(table(spark, PROJECTS, projects), scratch)
    assert values(clusters_df, "project_key", "cluster_key", "cluster_size") == [
        (key, labels[key], list(labels.values()).count(labels[key]))
        for key in sorted(labels)
    ]


def test_connected_components_handles_long_paths_stars_and_loops(spark, scratch):
    path = Random(5).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 701),
        (701, 700),
    ]
    components_df = connected_components(
        table(spark, "node bigint, other bigint", edges), scratch
    )
    assert values(components_df, "node", "component") == sorted(
        find_connected_components(edges).items()
    )


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(
    spark, scratch
):
    rng = Random(6)
    successors = {node: node + 1 for node in range(100)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
    }
    successors |= {node: rng.randrange(300, 420) for node in range(300, 400)}

    def follow_chain(node: int) -> tuple:
        for hops in range(len(successors) + 1):
            if node not in successors:
                return node, hops
            node = successors[node]
        return None, None

    terminals_df = find_terminal_nodes(
        table(spark, "node bigint, successor bigint", successors.items()), scratch
    )
    assert values(terminals_df, "node", "terminus", "hops") == [
        (node, *follow_chain(node)) for node in sorted(successors)
    ]


@pytest.mark.parametrize("small_tables", ["-1", "10m"])
def test_row_numbers_and_running_totals_continue_across_partitions(
    spark, scratch, small_tables
):
    rng = Random(7)
    rows = [
        (row_id, rng.choice(["big", "big", "small", None]), rng.randrange(5))
        for row_id in range(500)
    ]
    unsorted_df = table(
        spark, "id int, part string, amount int", rng.sample(rows, len(rows))
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with sql_settings(
        spark, no_coalesce_conf | {"spark.sql.autoBroadcastJoinThreshold": small_tables}
    ):
        totals_df = running_totals(
            unsorted_df, ["id"], {"total": col("amount")}, scratch
        )
        numbered_df = number_rows(unsorted_df, "line", ["id"], scratch, within=["part"])

    assert values(totals_df, "id", "total") == list(
        enumerate(accumulate(amount for _, _, amount in rows))
    )
    assert values(numbered_df, "id", "line") == [
        (row_id, sum(part == other_part for _, other_part, _ in rows[: row_id + 1]))
        for row_id, part, _ in rows
    ]
    assert number_rows(unsorted_df.filter("id < 0"), "line", ["id"], scratch).isEmpty()

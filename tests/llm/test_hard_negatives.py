import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from lotledger.llm import ranking
from lotledger.llm.hard_negatives import mine_hard_negatives
from lotledger.llm.residues import OVERFLOW, compute_exact_inner_products
from tests.builders import table
from tests.expected import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def brute_force_hard_negatives(rows: list[tuple], every: int) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in (*row, *(row[2] or ())) and all(map(math.isfinite, row[2]))
    ]
    quantized_by_id = {
        row[0]: (row[1], [math.floor(256 * x) for x in row[2]])
        for row in sorted(valid_rows, reverse=True)
    }
    results = []
    for anchor_id in (vec_id for vec_id in quantized_by_id if vec_id % every == 0):
        anchor_label, anchor_vector = quantized_by_id[anchor_id]
        scored = [
            (
                sum(a * b for a, b in zip(anchor_vector, vector, strict=True)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in quantized_by_id.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        ]
        ranked = sorted(
            (entry for entry in scored if abs(entry[0]) < 2**63),
            key=lambda entry: (-entry[0], entry[1]),
        )
        for positive_score, positive_id, _ in [entry for entry in ranked if entry[2]][
            :5
        ]:
            negatives = [
                entry
                for entry in ranked
                if not entry[2]
                and 30 * positive_score <= 100 * entry[0] <= 90 * positive_score
            ][:10]
            results += [
                (anchor_id, positive_id, rank, negative[1], positive_score, negative[0])
                for rank, negative in enumerate(negatives, 1)
            ]
    return results


def collect_hard_negatives(spark, scratch, rows: list[tuple], every: int) -> list:
    vectors_df = with_clashing_columns(
        table(spark, "vec_id bigint, label string, embedding array<double>", rows)
    )
    return mine_hard_negatives(
        vectors_df, col("vec_id") % every == 0, scratch
    ).collect()


@pytest.mark.parametrize(
    ("bits", "length"),
    [(0, 5), (8, 0), (8, 64), (13, 5000), (30, 9), (32, 4), (136, 2)],
)
def test_inner_products_are_exact_or_flagged_as_overflow(bits, length):
    rng = np.random.default_rng(bits)
    left, right = (
        np.trunc(rng.uniform(-1, 1, (n_rows, length)) * 2.0**bits)
        for n_rows in (12, 20)
    )
    left[0], right[0], right[1] = 125, 125, -125
    exact_products = [
        [
            sum(int(a) * int(b) for a, b in zip(left_row, right_row, strict=True))
            for right_row in right
        ]
        for left_row in left
    ]
    expected = [
        [value if abs(value) < 2**63 else OVERFLOW for value in row]
        for row in exact_products
    ]
    assert compute_exact_inner_products(left, right).tolist() == expected


def test_inner_product_is_exact_when_large_terms_cancel():
    assert (
        compute_exact_inner_products(
            np.array([[2.0**130, 2.0**130, 3]]), np.array([[2.0**100, -(2.0**100), -5]])
        )
        == -15
    )


def test_negative_score_bounds_are_inclusive(spark, scratch):
    scores = {
        1: ("a", 100),
        2: ("b", 91),
        3: ("b", 90),
        4: ("b", 30),
        5: ("b", 29),
        6: ("c", 90),
        7: ("a", -10),
    }
    rows = [
        (0, "a", [1 / 256]),
        *(
            (vec_id, label, [(score + 0.9) / 256])
            for vec_id, (label, score) in scores.items()
        ),
    ]
    expected = [(0, 1, 1, 3, 100, 90), (0, 1, 2, 6, 100, 90), (0, 1, 3, 4, 100, 30)]
    assert_same_rows(collect_hard_negatives(spark, scratch, rows, every=100), expected)


def test_edge_cases_match_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 100_000)
    rng = random.Random(1)
    vectors = [
        [rng.gauss(0, rng.choice([0.01, 1, 1e3])) for _ in range(rng.choice([3, 8]))]
        for _ in range(600)
    ]
    vectors += (
        [vectors[0]] * 300 + [[]] * 12 + [[0.0] * 3] * 12 + [[3e38] * 3, [1e9] * 3] * 6
    )
    vectors += [[rng.random() for _ in range(3000)] for _ in range(12)]
    vectors += [None, [1.0, None, 1.0], [math.nan] * 3, [1.0, -math.inf, 1.0]] * 5
    rows = [
        (vec_id - 20, rng.choice(["a", "a", "b", "c", None]), vector)
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        *rows[:30],
        (None, "a", vectors[1]),
        (10, "b", vectors[2]),
        (10, "a", vectors[3]),
    ]
    expected = brute_force_hard_negatives(rows, every=10)
    assert len(expected) > 1000
    assert_same_rows(collect_hard_negatives(spark, scratch, rows, every=10), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", [1.0])], [(0, "a", [1.0]), (1, "a", [1.0])]]
)
def test_returns_empty_without_rows_anchors_or_other_labels(spark, scratch, rows):
    assert collect_hard_negatives(spark, scratch, rows, every=100) == []


def test_embeddings_dataset_matches_brute_force(spark, scratch, data_dir):
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    expected = brute_force_hard_negatives(
        list(map(tuple, vectors_df.select("vec_id", "label", "embedding").collect())),
        every=100,
    )
    assert_same_rows(
        mine_hard_negatives(vectors_df, col("vec_id") % 100 == 0, scratch).collect(),
        expected,
    )

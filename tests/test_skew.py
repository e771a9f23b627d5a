"""Test that salted joins return the same rows as regular joins."""

from collections import Counter

import pytest

from lotledger.operators import sizing
from lotledger.operators.skew import join_skewed
from lotledger.session import sql_settings
from tests.builders import table
from tests.plans import (
    SIMULATED_CLUSTER_CONF,
    AQE_DISABLED_CONF,
    assert_no_skew,
    get_executed_plan,
)

LABELS = [
    (-1, "hot"),
    (-1, "hot again"),
    (None, "null"),
    (3, "cold"),
    (4, "unused"),
    (1 << 40, "beyond an int"),
]


@pytest.fixture
def rows(spark, monkeypatch):
    """Yield rows where keys -1, -2 and null each make up a quarter. The key is int here but bigint in ``labels``."""
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    key_expr = (
        "int(CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN -2 WHEN 3 THEN id END) AS key"
    )
    with sql_settings(spark, SIMULATED_CLUSTER_CONF | AQE_DISABLED_CONF):
        yield spark.range(80_000, numPartitions=4).selectExpr("id AS row_no", key_expr)


@pytest.fixture
def labels(spark):
    return table(spark, "key bigint, label string", LABELS)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_handles_hot_null_duplicate_and_unmatched_keys(rows, labels, how):
    rows = rows.filter("row_no < 10000")
    expected = Counter()
    for row in rows.collect():
        matches = [(label,) for key, label in LABELS if key == row.key]
        right_rows_by_join = {
            "left": matches or [(None,)],
            "inner": matches,
            "left_semi": [()] * bool(matches),
        }
        expected.update(
            (*row, *right_row)
            for right_row in right_rows_by_join.get(how, [()] * (not matches))
        )
    joined_df = join_skewed(rows, labels, "key", how)
    assert Counter(map(tuple, joined_df.collect())) == expected
    assert "_salt" in get_executed_plan(joined_df)


def test_salt_uses_all_columns_when_row_id_is_missing(rows, labels):
    no_id_df = rows.selectExpr("key", "map('cell', row_no) AS cells")
    assert_no_skew(
        join_skewed(no_id_df, labels.filter("label <> 'hot again'"), "key"), 80_000
    )


@pytest.mark.parametrize("kept", ["key >= 0", "row_no < 0"])
def test_skips_salting_without_hot_keys(rows, labels, kept):
    assert "_salt" not in get_executed_plan(
        join_skewed(rows.filter(kept), labels, "key")
    )


def test_lookup_under_broadcast_limit_avoids_shuffle(rows, labels, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 1024)
    assert "hashpartitioning" not in get_executed_plan(join_skewed(rows, labels, "key"))


@pytest.mark.parametrize("kept", ["key >= 0", "true"])
def test_uses_sort_merge_join_only_if_lookup_partition_exceeds_hash_table_limit(
    rows, labels, kept, monkeypatch
):
    assert "Sort" not in get_executed_plan(
        join_skewed(rows.filter(kept), labels, "key")
    )
    monkeypatch.setattr(sizing, "_BYTES_PER_HASH_TABLE", 1)
    assert "SortMergeJoin" in get_executed_plan(
        join_skewed(rows.filter(kept), labels, "key")
    )

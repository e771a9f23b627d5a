"""Tests for query plan properties that affect scalability. Broadcast joins are disabled to simulate cluster scale."""

import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    spark_partition_id,
    transform,
    when,
)

from lotledger.feeds.market import COMMENTARY, MAIN_SECTOR
from lotledger.functions import headers
from lotledger.operators import gate, keys, sizing
from lotledger.operators.joins import join_null_safe, join_files_salted
from lotledger.operators.versions import current_rows, with_expiry
from lotledger.plans.judge import get_raw_rows
from lotledger.plans.load import load_feeds
from lotledger.queries import audits, checks, files, history, market, projects
from lotledger.queries.trial import Sandbox
from lotledger.reports.quality import broken_links, summarize_stored_files
from lotledger.reports.summaries import summarize_market
from lotledger.session import sql_settings
from lotledger.sinks.scratch import Scratch
from lotledger.sources.inbox import Inbox
from tests.builders import (
    FACTS,
    PROJECTS,
    RUN,
    Sheet,
    calendar,
    make_inbox,
    make_project,
    make_row,
    table,
    values,
    make_warehouse,
)
from tests.plans import (
    SIMULATED_CLUSTER_CONF,
    AQE_DISABLED_CONF,
    assert_no_skew,
    get_executed_plan,
    get_pre_shuffle_operators,
)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Yield rows where a third are duplicates in one file, simulating too many files to broadcast even their keys."""
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    with sql_settings(spark, SIMULATED_CLUSTER_CONF):
        yield spark.range(90_000, numPartitions=8).selectExpr(
            "id AS row_no",
            "if(id % 3 = 0, -1, id DIV 10) AS file_id",
            "string(file_id) AS file_name",
            "timestamp_ntz'2024-01-01' AS import_date",
            "array(file_name) AS repeat_key",
        )


def test_duplicate_check_splits_skewed_file_across_tasks(skewed):
    plan = get_executed_plan(gate.find_duplicate_rows(skewed))
    assert "skew=true" in plan
    assert "Window" not in plan


@pytest.mark.parametrize(
    "operator", [current_rows, partial(with_expiry, cut_off=datetime(2025, 1, 1))]
)
def test_skewed_version_is_salted_without_aqe(spark, skewed, operator):
    with sql_settings(spark, AQE_DISABLED_CONF):
        assert_no_skew(result_df := operator(skewed), 90_000)
        assert "Window" not in get_executed_plan(result_df)


def test_skewed_project_is_salted_in_every_key_lookup(spark, skewed, scratch):
    shared_columns = ("'OFFICE' AS sector", "'x' AS city", "'y' AS district")
    df = keys.with_natural_key(
        skewed.selectExpr(
            "row_no", "file_id", "file_name AS sub_project_name", *shared_columns
        )
    )
    projects_df = spark.range(-1, 9000).selectExpr(
        "id AS project_key", "string(id) AS sub_project_name", *shared_columns
    )
    df = scratch.keep(df)
    projects_df = scratch.keep(
        keys.conform_projects(projects_df.withColumn("branded_flag", lit(1)))
    )
    with sql_settings(spark, AQE_DISABLED_CONF):
        for keyed_df in (
            keys.with_known_key(df, projects_df).withColumnRenamed(
                "known_key", "project_key"
            ),
            keys.with_required_key(df, projects_df),
            keys.with_key_across_cities(df, projects_df, "x"),
            keys.with_project_key(
                df.selectExpr("*", "bigint(NULL) AS known_key"), projects_df
            ),
        ):
            assert_no_skew(keyed_df.filter("project_key - file_id = 0"), 90_000)


def test_skewed_file_is_salted_without_aqe(spark, skewed):
    files_df = (
        skewed.select("file_id")
        .distinct()
        .filter("file_id <> 5")
        .withColumn("area", col("file_id") * 2)
    )
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_files_salted(skewed, files_df).filter("area = file_id * 2")
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == skewed.filter("file_id <> 5").count()
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_file_join_avoids_sort_and_scales_partitions_with_input_size(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(sizing, "_BYTES_PER_JOIN_TASK", 16 * 1024, raising=False)
    rows_df = skewed.selectExpr("row_no", "nullif(file_id, 5) AS file_id")
    files_df = spark.range(-1, 9000).selectExpr(
        "nullif(id, 5) AS file_id", "id AS area"
    )
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    with sql_settings(spark, low_parallelism_conf):
        joined_df = join_files_salted(rows_df, files_df).filter(
            "area - nvl(file_id, 5) = 0"
        )
        assert_no_skew(joined_df, 90_000)
        assert not re.search(r"Sort \[.*_block", get_executed_plan(joined_df))


def test_skewed_project_is_salted_in_report_joins(spark, skewed):
    project_columns = {
        "project_key": col("file_id"),
        "sub_project_name": col("file_name"),
        "sector": lit("OFFICE"),
    }
    df = skewed.withColumns(
        project_columns | {"date_key": col("row_no"), "surrogate_id": col("row_no")}
    )
    facts_df = df.unionByName(table(spark, FACTS, []), allowMissingColumns=True)
    projects_df = spark.range(-1, 9000).selectExpr(
        "id AS project_key", "string(id) AS sub_project_name"
    )
    dimension_df = projects_df.unionByName(
        table(spark, PROJECTS, []), allowMissingColumns=True
    )
    calendar_df = calendar(spark).selectExpr(
        "date_key % 9999 AS date_key", "* EXCEPT (date_key)"
    )
    with sql_settings(spark, AQE_DISABLED_CONF):
        for result_df in (
            broken_links(facts_df, dimension_df, calendar(spark)),
            summarize_market(facts_df, dimension_df, calendar_df),
        ):
            exchanges = re.findall(
                r"Exchange hashpartitioning\(coalesce\(project_key.*",
                get_executed_plan(result_df),
            )
            assert exchanges and all("_salt" in exchange for exchange in exchanges)


def test_rows_are_filtered_or_aggregated_before_first_shuffle(spark, data_dir):
    with sql_settings(spark, SIMULATED_CLUSTER_CONF):
        for df, column, operator_pattern in (
            (
                Sandbox(spark, data_dir).inbox.rows(COMMENTARY),
                "cells",
                "BroadcastHashJoin.*LeftSemi",
            ),
            (
                history.latest_version(spark, data_dir),
                "nla",
                "BroadcastHashJoin.*LeftSemi",
            ),
            (history.version_diff(spark, data_dir), "nla", "BroadcastHashJoin"),
            (market.market_summary(spark, data_dir), "nla", "HashAggregate"),
        ):
            assert all(
                re.search(operator_pattern, "\n".join(path))
                for path in get_pre_shuffle_operators(df, column)
            )


def test_get_raw_rows_reads_headers_only_for_requested_files(spark):
    files_df = spark.range(1, 100).selectExpr(
        "id AS file_id",
        "'Office_A_1.csv' AS base_name",
        "timestamp_ntz'2024-01-01' AS modified_at",
        "array(if(id = 1, 'Name', raise_error('another header was read'))) AS header_cells",
    )
    rows_df = table(
        spark,
        "file_id bigint, row_no bigint, cells array<string>",
        [(1, 1, ["x"]), (2, 1, ["y"])],
    )
    inbox = Inbox({"source_files": files_df, "sheet_rows": rows_df})
    rejected_df = table(spark, "file_id bigint, verdict string", [(1, "misses")])
    assert values(
        get_raw_rows("sheet_rows", inbox, rejected_df), "header", "cells"
    ) == [("name", ["x"])]


def test_inbox_rows_reads_headers_only_for_sectors_with_variants(spark, monkeypatch):
    def read_cell(cell):
        return when(cell == "Name", raise_error("another header was read")).otherwise(
            cell
        )

    monkeypatch.setattr(
        headers, "written_names", lambda cells: transform(cells, read_cell)
    )
    files_df = spark.range(1, 3).selectExpr(
        "id AS file_id",
        "if(id = 1, 'Apt_A_1.csv', 'Office_A_1.csv') AS base_name",
        "timestamp_ntz'2024-01-01' AS modified_at",
        "array(if(id = 1, 'Area_GFA_Max', 'Name')) AS header_cells",
    )
    rows_df = table(
        spark, "file_id bigint, row_no bigint, nla string", [(1, 1, "5"), (2, 1, "6")]
    )
    raw_df = Inbox({"source_files": files_df, "survey_rows": rows_df}).rows(MAIN_SECTOR)
    assert values(raw_df, "nla", "old_template", "branded") == [
        ("5", True, False),
        ("6", False, False),
    ]


def test_load_stages_measures_once_regardless_of_dimension_size(
    spark, tmp_path, monkeypatch
):
    staged_columns, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df, *args: staged_columns.append(df.columns)
        or original_keep(self, df, *args),
    )
    warehouse = make_warehouse(spark, tmp_path, projects=[make_project(5, "Old")])
    inbox = make_inbox(
        spark,
        Sheet("Office_A_1.csv", [make_row("Old", NLA="1"), make_row("New", NLA="2")]),
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_feeds([MAIN_SECTOR], inbox, warehouse, RUN)
    assert sum("nla" in columns for columns in staged_columns) == 1
    assert values(
        warehouse.read("market_facts"), "nla", "known_key", "project_key"
    ) == [(1.0, 5, 5), (2.0, None, 6)]
    assert values(warehouse.read("findings"), "kind", "row_no") == [("new_key", 2)]


def test_existing_and_new_keys_are_resolved_in_one_join(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    project_schema = "natural_key string, project_key bigint, branded_flag int"
    existing_projects_df = table(
        spark, project_schema, [("old", 1, 1), ("old", 2), ("plain", 3)]
    )
    new_projects_df = table(spark, project_schema, [("plain", 4, 1), ("new", 5)])
    rows = [
        (0, "old"),
        (1, "old", True),
        (2, "plain"),
        (3, "plain", True),
        (4, "new"),
        (5, "other"),
    ]
    df = table(spark, "row_no bigint, natural_key string, branded boolean", rows)
    with sql_settings(spark, SIMULATED_CLUSTER_CONF | AQE_DISABLED_CONF):
        keyed_df = keys.with_project_key(df, new_projects_df, existing_projects_df)
        assert get_executed_plan(keyed_df).count("Join") == 1
        expected = [
            (0, 2, 2),
            (1, 1, 1),
            (2, 3, 3),
            (3, None, 4),
            (4, None, 5),
            (5, None, None),
        ]
        assert values(keyed_df, "row_no", "known_key", "project_key") == expected


def test_stored_file_summary_aggregates_facts_before_shuffle(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 1024)
    facts_df = spark.range(1000).selectExpr(
        "string(id % 2) AS file_name",
        "timestamp_seconds(id DIV 500) AS import_date",
        "nullif(id, 600) AS project_key",
    )
    projects_df = spark.range(1, 996).toDF("project_key")
    with sql_settings(spark, SIMULATED_CLUSTER_CONF | AQE_DISABLED_CONF):
        summary_df = summarize_stored_files(
            scratch.keep(facts_df), scratch.keep(projects_df)
        )
        assert all(
            "HashAggregate" in " ".join(path)
            for path in get_pre_shuffle_operators(summary_df, "file_name")
        )
        assert values(summary_df, *summary_df.columns) == [
            ("0", 2, 500, 250, 3),
            ("1", 2, 500, 250, 2),
        ]


def test_wide_fact_scans_are_vectorized(spark, data_dir):
    assert "Batched: false" not in get_executed_plan(
        history.version_diff(spark, data_dir)
    )


def test_inner_join_never_broadcasts_left_side(spark):
    df = table(spark, "id bigint", [(1,), (2,), (None,)])
    joined_df = join_null_safe(
        df,
        spark.range(1000).selectExpr("nullif(id, 2) AS id", "id AS found"),
        "id",
        "inner",
    )
    assert values(joined_df, "id", "found") == [(None, 2), (1, 1)]
    assert "BuildRight" in get_executed_plan(joined_df)
    assert values(join_null_safe(df, df.dropna(), "id", "inner"), "id") == [1, 2]


def test_large_table_is_not_broadcast_or_repartitioned(spark):
    large_df = spark.range(10**10)
    joined_df = large_df.join(sizing.broadcast_if_small(large_df, large_df), "id")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert sizing.repartition_if_small(large_df, "id") is large_df


@pytest.mark.parametrize(
    "query",
    [
        audits.reconcile_rows,
        checks.length_violations,
        checks.submission_gaps,
        files.clean_cells,
        files.file_select,
        history.facts_as_of,
        market.market_trends,
        projects.attach_keys_max,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, data_dir, query):
    with sql_settings(spark, SIMULATED_CLUSTER_CONF):
        plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|MapInArrow", plan)


def test_version_selection_prunes_scan_to_two_columns(spark, data_dir):
    plan = get_executed_plan(history.latest_version(spark, data_dir))
    assert "ReadSchema: struct<file_name:string,import_date:timestamp_ntz>" in plan

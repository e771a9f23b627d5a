"""Tests for project dimension lookups using the persisted, bucketed key index."""

from dataclasses import replace

from lotledger.feeds.market import MAIN_SECTOR
from lotledger.operators import keys
from lotledger.plans.dimension import PROJECT_KEYS, find_candidate_members
from lotledger.plans.load import load_feeds
from lotledger.session import sql_settings
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from tests.builders import (
    LATER_RUN,
    PROJECTS,
    RUN,
    Sheet,
    make_base_tables,
    make_inbox,
    make_project,
    make_row,
    table,
    values,
    make_warehouse,
)
from tests.plans import SIMULATED_CLUSTER_CONF, get_pre_shuffle_operators


def get_candidate_project_keys(warehouse: Warehouse, *names: str) -> list[int]:
    projects_df = keys.conform_projects(
        table(warehouse.spark, PROJECTS, [make_project(0, name) for name in names])
    )
    return values(find_candidate_members(projects_df, warehouse), "project_key")


def test_load_does_not_shuffle_or_reindex_dimension(spark, tmp_path, monkeypatch):
    base_tables = make_base_tables(
        spark, projects=[make_project(key, f"Tower {key}") for key in range(1, 200)]
    )
    first_inbox = make_inbox(spark, Sheet("Office_A_1.csv", [make_row("New")]))
    load_feeds(
        [MAIN_SECTOR], first_inbox, Warehouse(spark, str(tmp_path), base_tables), RUN
    )

    base_tables["projects"] = base_tables["projects"].filter(
        "isnull(raise_error('the dimension was read again'))"
    )
    warehouse = Warehouse(spark, str(tmp_path), base_tables)
    captured_dfs = []
    original_keep = Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df, *args: captured_dfs.append(df)
        or original_keep(scratch, df, *args),
    )
    second_inbox = make_inbox(
        spark,
        Sheet(
            "Office_B_1.csv",
            [make_row("tower  7"), make_row("NEW"), make_row("Tower 7", Grade="B")],
        ),
    )
    with sql_settings(spark, SIMULATED_CLUSTER_CONF):
        load_feeds([MAIN_SECTOR], second_inbox, warehouse, LATER_RUN)
        (lookup_df,) = [
            df
            for df in captured_dfs
            if any("/project_keys/" in path for path in df.inputFiles())
        ]
        for operators in get_pre_shuffle_operators(lookup_df, "key_hash"):
            assert "Bucketed: true" in operators[0] and operators[-1].startswith(
                "AdaptiveSparkPlan"
            )
    assert values(
        warehouse.written_by(LATER_RUN, "market_facts"), "known_key", "project_key"
    ) == [(None, 201), (7, 7), (200, 200)]


def test_index_compacts_layers_and_scales_bucket_count(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    index = replace(PROJECT_KEYS, max_layers=2)

    def add_project(key: int) -> list[str]:
        warehouse.log(
            "projects", table(spark, PROJECTS, [make_project(key, "One")]), Run()
        )
        index.refresh(warehouse)
        return warehouse.parts(index.name)

    (first_part,), _, (retained_part, _) = map(add_project, (1, 2, 3))
    assert (retained_part, get_candidate_project_keys(warehouse, "one")) == (
        first_part,
        [1, 2, 3],
    )
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert len(add_project(4)) == 1
    assert (
        warehouse.layout(index.name).buckets,
        get_candidate_project_keys(warehouse, "one"),
    ) == (40, [1, 2, 3, 4])


def test_lookup_selects_latest_project_across_matching_cities(spark):
    cities = {1: "An Khe", 2: "Lâm Ân", 3: "lam an", 4: "Da Moc"}
    members = [
        make_project(key, "One", project_city_name=city) for key, city in cities.items()
    ]
    members += [
        make_project(5, "One", project_city_name="An", project_grade="B"),
        make_project(6, None, project_city_name="An"),
    ]
    lookup_keys = [
        ("ONE", "Tan Phu"),
        ("One", "Da Moc"),
        ("Two", "An Khe"),
        (None, "An Khe"),
        ("One", None),
    ]
    df = table(
        spark,
        "row_no int, sub_project_name string, city string, district string, grade string, sector string",
        [
            (row_no, *lookup_key, "District 1", "A", "OFFICE")
            for row_no, lookup_key in enumerate(lookup_keys)
        ],
    )
    matched_df = keys.with_key_across_cities(df, table(spark, PROJECTS, members), "AN")
    assert values(matched_df, "row_no", "project_key", "candidates") == [
        (0, 3, 3),
        (1, None, 0),
        (2, None, 0),
        (3, 6, 1),
        (4, None, 0),
    ]

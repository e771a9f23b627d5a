import pytest

from lotledger.feeds.market import MAIN_SECTOR
from lotledger.operators import corrections, sizing
from lotledger.operators.versions import current_rows
from lotledger.plans.corrections import (
    apply_key_changes,
    apply_patches,
    process_backlog,
    resolve_key_changes,
)
from lotledger.plans.load import load_feeds
from lotledger.queries.trial import Sandbox
from lotledger.reports.quality import double_counted
from lotledger.session import sql_settings
from tests.builders import (
    LATER_RUN,
    RUN,
    Sheet,
    day,
    make_fact,
    make_inbox,
    make_project,
    make_row,
    values,
    make_warehouse,
)

PROJECTS = [
    make_project(1, "One"),
    make_project(2, "Two"),
    make_project(3, "Two", project_grade="B"),
]


def patch(name, **cells):
    return make_row(name, Project_Status=None) | cells


@pytest.fixture(scope="module")
def patched(spark, tmp_path_factory):
    facts = [
        make_fact(1, 1, date_key=20231231),
        make_fact(
            2,
            1,
            import_date=day(2),
            nla=100.0,
            leased_area_end_of_q=80.0,
            form="Existing",
        ),
        make_fact(3, 2, import_date=day(2), nla=50.0),
        make_fact(4, 3, file_name="Office_South_20240331"),
    ]
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("patch"), projects=PROJECTS, facts=facts
    )
    inbox = make_inbox(
        spark,
        Sheet(
            "Update_Office_Late_1.csv",
            [patch("one", Leased_Area_End_Of_Q="0", Occupancy="0.5")],
            day(9),
        ),
        Sheet(
            "Update_Office_Early_1.csv",
            [patch("One", Leased_Area_End_Of_Q="5", Form="new, built")],
            day(3),
        ),
        Sheet(
            "Update_Office_Superseded_1.csv",
            [patch("One", Date_Key="20231231"), patch("Two", NLA="1")],
        ),
        Sheet(
            "Update_Office_Repeated_1.csv",
            [patch("Two", NLA="1"), patch("TWO", NLA="2")],
        ),
        Sheet(
            "Update_Office_Unknown_1.csv", [patch("Nine"), patch("Two", Date_Key=None)]
        ),
        Sheet("Update_Office_Ungraded_1.csv", [patch("Two", Grade=None)]),
    )
    for _ in range(2):
        apply_patches(["OFFICE"], inbox, warehouse, RUN)
    return warehouse


def test_patch_files_are_validated_against_current_facts(patched):
    assert values(
        patched.read("patch_verdicts"), "file_id", "verdict", "orphan_rows"
    ) == [
        (1, "accepted", 0),
        (2, "accepted", 0),
        (3, "orphans", 1),
        (4, "repeated_key", 0),
        (5, "unknown_key", 1),
        (6, "misses", 0),
    ]
    assert values(patched.read("rejected_rows"), "file_id") == [3, 3, 4, 4, 5, 5, 6]
    assert set(values(patched.read("findings").filter("blocking"), "file_id")) == {
        3,
        4,
        5,
        6,
    }


def test_patches_apply_latest_value_including_zero_and_preserve_unpatched_data(patched):
    current_df = current_rows(patched.read("market_facts"))
    columns = (
        "surrogate_id",
        "source_id",
        "patched",
        "nla",
        "leased_area_end_of_q",
        "occupancy",
        "form",
    )
    assert values(current_df, *columns) == [
        (4, None, None, None, None, None, None),
        (5, 2, True, 100.0, 0.0, None, "New Built"),
        (6, 3, False, 50.0, None, None, None),
    ]


def test_patching_preserves_history_and_is_idempotent(patched):
    assert values(patched.read("market_facts"), "surrogate_id") == [1, 2, 3, 4, 5, 6]
    assert values(patched.read("change_log"), "file_id", "taken", "values_set") == [
        (1, 0.0, 1),
        (2, 5.0, 2),
    ]


def test_key_changes_default_blanks_to_old_values_and_report_unmatched_side(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path, projects=PROJECTS)
    inbox = make_inbox(
        spark,
        Sheet(
            "Rekey_Office_A.csv",
            [
                make_row("One", New_Sub_Project_Name="two", New_Grade="-"),
                make_row("Two", New_Grade="B"),
            ],
        ),
        Sheet(
            "Rekey_Office_B.csv",
            [make_row("One"), make_row("One", New_Project_City_Name="Da Moc")],
        ),
    )
    assert values(
        resolve_key_changes(inbox, warehouse, RUN), "project_key", "new_project_key"
    ) == [(1, 2), (2, 3)]
    [(file_id, row_no, detail)] = values(
        warehouse.read("findings"), "file_id", "row_no", "detail"
    )
    assert (file_id, row_no) == (2, 2)
    assert '"side":"new"' in detail


def test_chained_key_changes_are_applied_once(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, projects=PROJECTS, facts=[make_fact(1, 1), make_fact(2, None)]
    )
    requests = [
        make_row("One", New_Sub_Project_Name="Two"),
        make_row("Two", New_Grade="B"),
    ]
    resolve_key_changes(
        make_inbox(spark, Sheet("Rekey_Office_A.csv", requests)), warehouse, RUN
    )
    assert values(apply_key_changes(warehouse, RUN), "source_id", "project_key") == [
        (1, 3),
        (2, None),
    ]
    assert apply_key_changes(warehouse, LATER_RUN).isEmpty()


def test_key_changes_skip_collisions_and_update_city_of_rekeyed_facts(spark, tmp_path):
    projects = [*PROJECTS[:2], make_project(3, "Far", project_city_name="Da Moc")]
    facts = [
        make_fact(1, 1),
        make_fact(2, 2),
        make_fact(3, 1, date_key=20231231),
        make_fact(4, 3, date_key=20231231),
    ]
    warehouse = make_warehouse(spark, tmp_path, projects=projects, facts=facts)
    requests = [
        make_row(name, New_Sub_Project_Name="Far", New_Project_City_Name="Da Moc")
        for name in ("One", "Two")
    ]
    resolve_key_changes(
        make_inbox(spark, Sheet("Rekey_Office_A.csv", requests)), warehouse, RUN
    )
    assert values(
        apply_key_changes(warehouse, RUN),
        "source_id",
        "project_key",
        "project_city_name",
    ) == [(1, 1, "Lam Khue"), (2, 3, "Da Moc"), (3, 1, "Lam Khue"), (4, 3, "Lam Khue")]
    assert values(warehouse.read("findings"), "kind") == ["collision"] * 2


def test_key_changes_do_not_double_count_projects(spark, data_dir):
    sandbox = Sandbox(spark, data_dir)
    resolve_key_changes(sandbox.inbox, sandbox.warehouse, sandbox.run)
    apply_key_changes(sandbox.warehouse, sandbox.run)
    assert (
        double_counted(sandbox.warehouse.read("market_facts")).count()
        == double_counted(sandbox.facts).count()
    )


def test_patch_is_not_reapplied_to_resubmitted_file(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, projects=PROJECTS, facts=[make_fact(1, 1, nla=100.0)]
    )
    inbox = make_inbox(
        spark,
        Sheet("Update_Office_North_1.csv", [patch("One", NLA="110")], day(2)),
        Sheet("Office_North_20240331.csv", [make_row("One", NLA="200")], day(3)),
    )
    assert values(apply_patches(["OFFICE"], inbox, warehouse, RUN), "nla") == [110.0]
    load_feeds([MAIN_SECTOR], inbox, warehouse, LATER_RUN)
    apply_patches(["OFFICE"], inbox, warehouse, LATER_RUN)
    assert values(
        current_rows(warehouse.read("market_facts")), "surrogate_id", "nla"
    ) == [(3, 200.0)]
    assert values(warehouse.read("change_log"), "nla") == [110.0]


def test_backlog_is_applied_once_in_arrival_order(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, projects=PROJECTS, facts=[make_fact(1, 1, nla=100.0)]
    )
    inbox = make_inbox(
        spark,
        Sheet("Update_Office_Discarded_1.csv", [patch("One", NLA="110")], day(2)),
        Sheet("Update_Office_Early_1.csv", [patch("Two", NLA="1")], day(2)),
        Sheet(
            "Office_North_20240331.csv",
            [make_row("One", NLA="200"), make_row("Two", NLA="20"), make_row("New")],
            day(3),
        ),
        Sheet("Update_Office_Kept_1.csv", [patch("Two", NLA="22")], day(4)),
        Sheet("Update_Office_Unknown_1.csv", [patch("New", NLA="1")], day(4)),
    )
    for run in (RUN, LATER_RUN):
        process_backlog(inbox, warehouse, run)
    facts_df = warehouse.read("market_facts")
    assert values(current_rows(facts_df), "project_key", "nla", "patch_hits") == [
        (1, 200.0, 0),
        (2, 22.0, 1),
        (4, None, 0),
    ]
    assert facts_df.count() == 1 + 3 + 3
    assert values(warehouse.read("patch_verdicts"), "file_id", "verdict") == [
        (1, "accepted"),
        (2, "orphans"),
        (4, "accepted"),
        (5, "unknown_key"),
    ]
    assert values(warehouse.read("change_log"), "file_id") == [1, 4]


@pytest.mark.parametrize("broadcast_limit", [0, 1024])
def test_only_facts_targeted_by_patches_are_joined_to_versions(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    captured_keys = []
    original_with_targets = corrections.with_targets
    original_near_versions = corrections.near_versions

    def spy_with_targets(patches_df, facts_df, versions_df):
        captured_keys.append(values(facts_df, "project_key"))
        return original_with_targets(patches_df, facts_df, versions_df)

    def spy_near_versions(facts_df, versions_df):
        captured_keys.append(
            values(
                candidates_df := original_near_versions(facts_df, versions_df),
                "project_key",
            )
        )
        return candidates_df

    monkeypatch.setattr(corrections, "with_targets", spy_with_targets)
    monkeypatch.setattr(corrections, "near_versions", spy_near_versions)
    facts = [
        make_fact(1, 3),
        make_fact(2, 1, import_date=day(2), nla=1.0),
        make_fact(3, 2, import_date=day(2), nla=2.0),
    ]
    warehouse = make_warehouse(spark, tmp_path, projects=PROJECTS, facts=facts)
    inbox = make_inbox(spark, Sheet("Update_Office_A_1.csv", [patch("One", NLA="7")]))
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        patched_df = apply_patches(["OFFICE"], inbox, warehouse, RUN)
    assert values(patched_df, "source_id", "nla", "patch_hits") == [
        (2, 7.0, 1),
        (3, 2.0, 0),
    ]
    assert captured_keys == [[1], [1, 2] if broadcast_limit else [1, 2, 3]]

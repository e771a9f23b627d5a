from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from lotledger.plans.watermarks import find_watermarks
from lotledger.sinks.folders import Location
from lotledger.sinks.indexes import PartIndex
from lotledger.sinks.layouts import WriteLayout
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.summaries import SummaryTable
from lotledger.sinks.warehouse import ConcurrentChangeError, Run, Warehouse
from tests.builders import LATER_RUN, RUN, table, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), base={"numbers": spark.range(2).toDF("id")})


def test_appends_extend_base_table_and_are_idempotent_per_run(spark, warehouse):
    for run in (RUN, RUN, LATER_RUN):
        warehouse.log("numbers", spark.range(5, 6), run)
    assert values(warehouse.read("numbers"), "id", "run_id") == [
        (0, None),
        (1, None),
        (5, "first"),
        (5, "second"),
    ]
    assert values(warehouse.written_by(LATER_RUN, "numbers"), "run_id") == ["second"]


def test_failed_transaction_commits_no_writes(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.change("job", RUN) as txn:
        txn.replace("numbers", spark.range(7, 8))
        txn.append("others", spark.range(1))
        raise ZeroDivisionError
    assert values(warehouse.read("numbers"), "id") == [0, 1]
    assert "others" not in warehouse
    assert not warehouse.is_done("job", RUN)
    assert len(warehouse.unused_folders("others")) == 1
    with pytest.raises(KeyError):
        warehouse.read("others")


def test_overwriting_table_from_itself_retains_old_files(warehouse):
    for run in (RUN, LATER_RUN):
        with warehouse.change("double", run) as txn:
            txn.replace("numbers", warehouse.read("numbers").selectExpr("id * 2 AS id"))
    assert values(Warehouse(warehouse.spark, warehouse.root).read("numbers"), "id") == [
        0,
        4,
    ]
    assert [
        Path(folder).exists() for folder in warehouse.unused_folders("numbers")
    ] == [True]


def test_concurrent_writes_to_same_table_fail_on_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentChangeError), warehouse.change(
        "slow", RUN
    ) as slow_txn:
        slow_txn.append("numbers", spark.range(8, 9))
        Warehouse(spark, warehouse.root).log("numbers", spark.range(9, 10), LATER_RUN)
    assert values(warehouse.read("numbers"), "id") == [0, 1, 9]


def test_appends_allow_mixed_schemas_mixed_partitioning_and_empty_input(
    spark, warehouse
):
    by_sector = WriteLayout(["sector"])
    with warehouse.change("job", RUN) as txn:
        txn.append(
            "mixed",
            table(spark, "id int, sector string", [(0, ""), (1, "007"), (2, None)]),
            by_sector,
        )
        txn.append("mixed", table(spark, "id int, sector string", []), by_sector)
        txn.append("mixed", table(spark, "id int, sector string", [(3, "IP")]))
        txn.append("mixed", table(spark, "note string, id int", [("new", 4)]))
    assert values(warehouse.read("mixed"), "id", "sector", "note") == [
        (0, "", None),
        (1, "007", None),
        (2, None, None),
        (3, "IP", None),
        (4, None, "new"),
    ]


def test_selected_parts_are_read_with_full_schema_and_replaced_independently(
    spark, warehouse
):
    for row_id, run in ((5, RUN), (6, LATER_RUN)):
        warehouse.log("numbers", spark.range(row_id, row_id + 1), run)
    base, first, second = warehouse.parts("numbers")
    assert values(warehouse.read("numbers", [base]), "id", "run_id") == [
        (0, None),
        (1, None),
    ]
    with warehouse.change("job", RUN) as txn:
        txn.append("numbers", spark.range(7, 8), instead_of=[base, second])
    assert values(warehouse.read_parts("numbers"), "id", "part") == [
        (5, first),
        (7, warehouse.parts("numbers")[1]),
    ]


def test_index_detects_base_table_changes(spark, tmp_path):
    index = PartIndex("sizes", "rows", lambda df: df.groupBy("part").count(), "part")
    for row_count in (3, 3, 4):
        warehouse = Warehouse(spark, str(tmp_path), {"rows": spark.range(row_count)})
        assert values(index.read(warehouse), "count") == [row_count]
        index.refresh(warehouse)
    assert (values(warehouse.read("sizes"), "count"), warehouse.position()) == ([4], 2)


def test_csv_export_round_trips_all_values(spark, warehouse):
    # Synthetic edge cases for CSV serialization.
    rng = Random(1)
    cells = [None, "", " ", "NULL", '""', "#note", "\\", "a\r\nb", "\rb", "đ" * 100_000]
    cells += [
        "".join(rng.choices(" ,\"\n\r\t\\'#aé\0", k=rng.randint(1, 5)))
        for _ in range(2000)
    ]
    rows = [(cell, row_id, cell) for row_id, cell in enumerate(cells)]
    with warehouse.change("export", RUN) as txn:
        txn.export(
            "cells",
            table(spark, "first string, id int, last string", [("stale", -1, None)]),
        )
        txn.export("cells", table(spark, "first string, id int, last string", rows))
    assert values(warehouse.read("cells"), "id", "first", "last") == [
        (row_id, cell, cell) for cell, row_id, _ in rows
    ]


def test_scratch_cleanup_removes_only_its_own_folder(spark, tmp_path):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert not Location(spark, scratch.folder).exists()
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()


def test_long_commit_log_loads_without_reading_every_commit_file(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("lotledger.sinks.warehouse.COMMITS_PER_BUNDLE", 10)
    for run_id in range(23):
        with warehouse.change("job", Run(str(run_id))):
            pass
    read_text, files_read = Location.read_text, []
    monkeypatch.setattr(
        Location, "read_text", lambda file: files_read.append(file) or read_text(file)
    )
    reopened = Warehouse(spark, warehouse.root)
    assert all(reopened.is_done("job", Run(str(run_id))) for run_id in range(23))
    assert len(files_read) == 2 + 3


def test_watermarks_scan_only_data_written_since_last_update(spark, tmp_path):
    def get_max_surrogate_id(warehouse):
        with warehouse.change("job", Run()) as txn:
            return find_watermarks(["rows"], warehouse, txn).surrogate_id

    assert (
        get_max_surrogate_id(
            Warehouse(
                spark, str(tmp_path), {"rows": spark.range(8).toDF("surrogate_id")}
            )
        )
        == 7
    )
    unreadable_df = spark.range(1).selectExpr(
        "bigint(raise_error('scanned again')) AS surrogate_id"
    )
    warehouse = Warehouse(spark, str(tmp_path), {"rows": unreadable_df})
    assert get_max_surrogate_id(warehouse) == 7
    warehouse.log("rows", spark.range(12).toDF("surrogate_id"), RUN)
    assert get_max_surrogate_id(warehouse) == 11


def test_summary_table_periodically_compacts_layers(spark, warehouse):
    summary = SummaryTable(
        "sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_layers=2
    )
    for row_count in (1, 2, 3, 1):
        with warehouse.change("job", Run()) as txn:
            summary.upsert(
                spark.range(row_count).selectExpr("id", "1L AS n"), warehouse, txn
            )
    assert values(summary.read(warehouse), "id", "n") == [(0, 4), (1, 2), (2, 1)]
    assert len(warehouse.folders("sums")) == 2

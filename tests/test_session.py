from threading import Event

import pytest

from lotledger.functions.text import tidy
from lotledger.session import run_concurrently, sql_settings, apply_sql_defaults
from tests.builders import table, values


def test_concurrent_actions_can_share_plan_over_in_memory_table(spark):
    cleaned_df = table(spark, "cell string", [(" a  b ",)] * 5000).select(
        tidy("cell").alias("cell")
    )
    assert (
        run_concurrently(spark, *[lambda: set(values(cleaned_df, "cell"))] * 8)
        == [{"a b"}] * 8
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = Event()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.wait(0.2) or finished.set()
        )
    assert finished.is_set()


def test_sql_defaults_do_not_override_session_settings(spark):
    session_conf = {"spark.sql.codegen.hugeMethodLimit": "7000"}
    with sql_settings(spark, session_conf):
        assert {
            key: apply_sql_defaults(spark).conf.get(key) for key in session_conf
        } == session_conf


def test_file_listing_parallelism_is_capped(spark, tmp_path):
    for index in range(400):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "upload.csv").write_text("x")
    sc = apply_sql_defaults(spark).sparkContext
    sc.addJobTag(tag := tmp_path.name)
    try:
        input_files = spark.read.load(
            str(tmp_path), "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = [
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert len(input_files) == 400
    assert (
        0 < sum(tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids) < 200
    )

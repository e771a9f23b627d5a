"""Test helpers for inspecting Spark execution plans, scans and partition skew."""

import re
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Scale down thresholds so that a few megabytes of test data behave like terabytes.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def assert_no_skew(df: DataFrame, n_rows: int) -> None:
    """Assert that the DataFrame has `n_rows` rows and each output partition holds less than 10% of them."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 10


def get_executed_plan(df: DataFrame) -> str:
    df._jdf.queryExecution().toRdd().count()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_pre_shuffle_operators(df: DataFrame, column: str) -> list[list[str]]:
    """For each file scan that reads `column`, return the operators from the scan up to the first exchange."""
    operators_per_scan, path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        operator = line.lstrip(" :+-")
        path[(len(line) - len(operator)) // 3 :] = [operator]
        if operator.startswith("FileScan") and re.search(rf"\b{column}#", operator):
            operators_per_scan.append(
                list(
                    takewhile(
                        lambda node: not node.startswith("Exchange"), reversed(path)
                    )
                )
            )
    assert operators_per_scan
    return operators_per_scan


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Count the rows output by all scans that read `column`. Adaptive query execution must be disabled."""
    get_executed_plan(df)
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if column in scan.schema().fieldNames()
    )


def get_scanned_parts(df: DataFrame, table: str) -> set[str]:
    return {
        match[1]
        for path in df.inputFiles()
        if (match := re.search(rf"/{table}/write=(\w+)", path))
    }

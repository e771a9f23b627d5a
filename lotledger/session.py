"""Spark session configuration for the library's jobs, and helpers for running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_METHOD_LIMIT_FOR_WIDE_ROWS = "2000"

SQL_DEFAULTS = {
    # One file or project can hold a large share of all rows. Split skewed join partitions even if it adds a shuffle,
    # and at lower thresholds than Spark's: rows of one key compress so well that a few megabytes take a minute to process.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # The JVM does not JIT-compile larger methods. A stage that would need one is faster without whole-stage codegen.
    _METHOD_LIMIT: "8000",
    # Rows sent to Python contain entire files or texts, and an idle worker retains the memory of its largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # By default Spark runs one listing task per path, up to 10,000, and lists a watched directory several times per batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs more than query planning for these wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# In local mode the data is small, so the fixed overhead per stage dominates.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
}

_EXCLUDED_RULES = "spark.sql.optimizer.excludedRules"
_LOCAL_EVALUATION = "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the value passed to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return apply_sql_defaults(active_session)
    is_local = master is not None and master.startswith("local")
    merged_settings = {
        **SESSION_SETTINGS,
        **(LOCAL_SETTINGS if is_local else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("lotledger").config(map=merged_settings)
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Lower the codegen method size limit while a job copies wide rows, unless the session has a custom limit.

    Whole-stage codegen handles all columns in one large method, which runs slowly until the JVM has optimized it.
    Stages with few columns still use whole-stage codegen. Settings are session-wide, so wrap the entire job rather than
    one of its concurrent writes.
    """
    uses_default_limit = spark.conf.get(_METHOD_LIMIT, None) in (
        None,
        SQL_DEFAULTS[_METHOD_LIMIT],
    )
    with sql_settings(
        spark,
        {_METHOD_LIMIT: _METHOD_LIMIT_FOR_WIDE_ROWS} if uses_default_limit else {},
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    _disable_local_evaluation(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _disable_local_evaluation(spark: SparkSession) -> None:
    """Prevent the optimizer from evaluating expressions over local relations.

    Threads optimizing plans with a common subplan would share one ``regexp_replace`` instance and its buffer, and
    corrupt each other's results. Tasks are unaffected because each has its own copy.
    """
    excluded_rules = spark.conf.get(_EXCLUDED_RULES, None) or ""
    if _LOCAL_EVALUATION not in excluded_rules:
        spark.conf.set(
            _EXCLUDED_RULES, f"{excluded_rules},{_LOCAL_EVALUATION}".lstrip(",")
        )

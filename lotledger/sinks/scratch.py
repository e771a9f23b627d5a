"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotledger.sinks.folders import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


class Scratch:
    """A temporary directory under ``spark.checkpoint.dir``.

    It is deleted when the ``with`` block exits or, if not used as a context manager, on application exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{_get_checkpoint_dir(spark)}/lotledger-{uuid4().hex}"
        self._location = Location(spark, self.folder)
        self._location.make_temporary_folder()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._location.remove_temporary_folder()

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Unlike a cache, the table survives executor loss, and downstream steps benefit from column pruning.
        Spark also knows its actual size, so a small aggregate of a huge table is broadcast in the initial plan.
        """
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(path)

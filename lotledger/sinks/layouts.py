"""Partitioning, sorting and bucketing of Parquet output, to enable data skipping or avoid shuffles on read."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Readers skip whole row groups, so sorted tables use smaller ones than Parquet's default of 128 MB.
SORTED_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class WriteLayout:
    """The physical layout of a single write.

    Attributes:
        partition_by: the partition columns. Each value gets its own subdirectory.
        sort_by: the sort order within each file. Filters on the first column can skip row groups using their statistics.
        buckets: if nonzero, rows are hash-bucketed by ``sort_by`` into this many files, so joins and aggregations on
            those columns need no shuffle. Cannot be combined with ``partition_by``.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: int = 0

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` to a new directory. Only bucketed writes require a shuffle."""
        if self.buckets:
            writer = rows.repartition(self.buckets, *self.sort_by).write.bucketBy(
                self.buckets, *self.sort_by
            )
            with _temporary_table_name(rows.sparkSession) as table_name:
                writer.sortBy(*self.sort_by).saveAsTable(
                    table_name, format="parquet", path=path
                )
        elif self.sort_by:
            sorted_df = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            writer = sorted_df.write.option(
                "parquet.block.size", SORTED_ROW_GROUP_BYTES
            )
            writer.parquet(path, partitionBy=list(self.partition_by))
        else:
            rows.write.parquet(path, partitionBy=list(self.partition_by))

    def read_buckets(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        """Read a bucketed directory through the catalog so that Spark can use its bucketing."""
        bucket_columns = ", ".join(self.sort_by)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS LOCATION :path",
                {"path": path},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it deletes no files.
    """
    table_name = f"lotledger_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

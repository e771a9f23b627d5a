"""Sandbox environment for running queries."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotledger import tables
from lotledger.feeds.spec import Feed
from lotledger.operators.conform import conform
from lotledger.operators.dictionaries import Dictionary
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.inbox import Inbox
from lotledger.sources.tables import TableCatalog

# Use a fixed timestamp so that results are comparable across sandbox runs.
SANDBOX_RUN = Run("trial", datetime(2025, 7, 1))


class Sandbox:
    """A temporary warehouse layered over a directory of input tables, kept for the life of the Spark application.

    Args:
        with_facts: if False, the warehouse starts without the input directory's fact table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, with_facts: bool = True):
        self.spark = spark
        self.tables = TableCatalog(
            spark, data_dir, hidden=() if with_facts else (tables.FACTS,)
        )
        self.inbox = Inbox(self.tables)
        self.run = SANDBOX_RUN

    @cached_property
    def scratch(self) -> Scratch:
        return Scratch(self.spark)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, f"{self.scratch.folder}/warehouse", base=self.tables
        )

    @cached_property
    def dictionary(self) -> Dictionary:
        return Dictionary(self.tables[tables.DICTIONARY])

    @property
    def facts(self) -> DataFrame:
        return self.tables[tables.FACTS]

    @property
    def projects(self) -> DataFrame:
        return self.tables[tables.PROJECTS]

    @property
    def calendar(self) -> DataFrame:
        return self.tables[tables.CALENDAR]

    def conformed(self, feed: Feed) -> DataFrame:
        """Return the conformed rows of all the feed's files, including files that fail validation."""
        return conform(self.inbox.rows(feed), feed, self.dictionary)

"""Read the warehouse's fact tables without scanning their full history.

Each fact table has a ``<table>_versions`` index with one row per version and the part containing it. Current versions
are resolved from the index, and only their parts are read. Rows within a part are sorted by file stem, so a job that
needs only a few files can skip all other row groups.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lotledger import tables
from lotledger.columns import SERIES_KEY, VERSION
from lotledger.feeds.market import STANDARD_FEEDS
from lotledger.feeds.spec import Feed
from lotledger.operators import versions as versioning
from lotledger.operators.joins import join_null_safe, union_all
from lotledger.operators.skew import join_skewed
from lotledger.session import run_concurrently
from lotledger.sinks.indexes import PartIndex
from lotledger.sinks.layouts import WriteLayout
from lotledger.sinks.warehouse import PART, Warehouse, get_part_names

VERSION_KEY = (*SERIES_KEY, "import_date")


@dataclass(frozen=True)
class FactTable:
    """A versioned fact table.

    Attributes:
        feed, date: SQL expressions that, together with the file stem, make up a row's ``SERIES_KEY``.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    feed: str = "string(NULL)"
    date: str = "bigint(NULL)"

    @property
    def layout(self) -> WriteLayout:
        return WriteLayout(self.partition_by, sort_by=VERSION)

    @property
    def index(self) -> PartIndex:
        def build_index_rows(rows: DataFrame) -> DataFrame:
            return versioning.describe_versions(
                self.with_series(rows), PART, *SERIES_KEY
            )

        return PartIndex(
            f"{self.name}_versions", self.name, build_index_rows, "file_name"
        )

    def with_series(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {"series_feed": expr(self.feed), "series_date": expr(self.date)}
        )

    def joined(self, rows: DataFrame, versions: DataFrame, how: str) -> DataFrame:
        """Join table rows to ``versions`` on ``VERSION_KEY``, broadcasting ``versions`` if it is small enough."""
        joined = join_skewed(self.with_series(rows), versions, VERSION_KEY, how)
        return joined.drop("series_feed", "series_date")

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows by file stem so each stem spans few output files. Very large versions are split."""
        id_cols = [
            name
            for name in ("surrogate_id", "record_id", "row_no")
            if name in rows.columns
        ]
        return rows.repartitionByRange(*self.partition_by, *VERSION, *id_cols)


def _is_current_per_date(feed: Feed) -> bool:
    return feed.control is not None and "date_key" in feed.control.current_per


_DATED_FEEDS = ", ".join(
    repr(feed.file_feeds[0]) for feed in STANDARD_FEEDS if _is_current_per_date(feed)
)

MARKET_FACT_TABLE = FactTable(tables.FACTS, ("sector",))
# Legacy shared table with the other feeds' loads from before each feed had its own table.
FEED_FACT_TABLE = FactTable(
    tables.FEED_FACTS,
    ("feed",),
    "feed",
    f"if(feed IN ({_DATED_FEEDS}), date_key, NULL)",
)


def table_of(feed: Feed) -> FactTable:
    """Return the feed's target fact table."""
    if feed.table == tables.FACTS:
        return MARKET_FACT_TABLE
    date_sql = "date_key" if _is_current_per_date(feed) else FactTable.date
    return FactTable(feed.table, feed.partition_by, repr(feed.file_feeds[0]), date_sql)


def index_versions(
    warehouse: Warehouse, fact_tables: Iterable[FactTable] = (MARKET_FACT_TABLE,)
) -> None:
    """Index the versions written since the last call. A stale index slows reads but does not affect correctness."""
    run_concurrently(
        warehouse.spark,
        *(partial(table.index.refresh, warehouse) for table in {*fact_tables}),
    )


class History:
    """Reader for the version history of the given fact tables, at least one of which must exist.

    Args:
        feeds: if given, restricts results to the series of these feeds.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        fact_tables: Iterable[FactTable] = (MARKET_FACT_TABLE,),
        feeds: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.tables = [
            table for table in dict.fromkeys(fact_tables) if table.name in warehouse
        ]
        self._feeds = list(feeds)
        if not self.tables:
            raise KeyError(
                f"The warehouse at {warehouse.root} has none of these fact tables."
            )

    @classmethod
    def of(cls, feed: Feed, warehouse: Warehouse) -> "History":
        """Return the feed's history: any legacy rows in ``feed_facts``, followed by its own table."""
        if feed.table == tables.FACTS:
            return cls(warehouse)
        return cls(warehouse, [FEED_FACT_TABLE, table_of(feed)], feed.file_feeds)

    def versions(self) -> DataFrame:
        """Return the ``describe_versions`` rows per series and ``part``, with the table name in ``stored_in``."""
        index_rows = union_all(
            table.index.read(self.warehouse).withColumn("stored_in", lit(table.name))
            for table in self.tables
        )
        return (
            index_rows.filter(col("series_feed").isin(self._feeds))
            if self._feeds
            else index_rows
        )

    def current_versions(self) -> DataFrame:
        return versioning.get_current_metrics(
            versioning.exclude_late_versions(self.versions()), SERIES_KEY
        )

    def rows(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return the rows of all versions, optionally restricted to the given parts."""
        return union_all(self._rows(table, parts) for table in self.tables)

    def near(self, versions: DataFrame) -> DataFrame:
        """Read the parts containing the given ``History.versions`` entries. May include rows of other versions."""
        return self.rows(self._parts_holding(versions))

    def rows_of(self, versions: DataFrame) -> DataFrame:
        """Return only the rows that belong to the given ``History.versions`` entries."""
        parts = self._parts_holding(versions)
        version_keys = versions.select(*VERSION_KEY)
        return union_all(
            table.joined(self._rows(table, parts), version_keys, "left_semi")
            for table in self.tables
        )

    def current(self) -> DataFrame:
        """Return the current rows, flagged ``is_current`` so that reports do not recompute the current versions."""
        return self.rows_of(self.current_versions()).withColumn("is_current", lit(True))

    def near_current(self, files: DataFrame) -> DataFrame:
        """Return a superset of the current rows for the file stems in ``files``, without shuffling fact rows."""
        return versioning.prefilter_by_file_name(
            self.near(versioning.filter_by_file_name(self.current_versions(), files)),
            files,
        )

    def last_reloads(self) -> DataFrame:
        """Return the rows of the current and previous versions of each file stem that has both."""
        versions = self.versions()
        return self.rows_of(
            join_null_safe(
                versions,
                versioning.get_last_two_versions(versions),
                VERSION,
                "left_semi",
            )
        )

    def _parts_holding(self, versions: DataFrame) -> list[str] | None:
        has_multiple_parts = (
            sum(len(self.warehouse.parts(table.name)) for table in self.tables) > 1
        )
        return get_part_names(versions) if has_multiple_parts else None

    def _rows(self, table: FactTable, parts: Collection[str] | None) -> DataFrame:
        rows = self.warehouse.read(table.name, parts)
        return rows.filter(expr(table.feed).isin(self._feeds)) if self._feeds else rows

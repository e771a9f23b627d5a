"""Read input tables from a directory of ``<name>.parquet`` files or datasets."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotledger.session import apply_sql_defaults
from lotledger.sinks.folders import Location

# These tables assign file IDs independently, so each gets a ``file_source`` column holding the table name.
UPLOAD_TABLES = ("file_uploads", "feed_uploads")

# Tables with a fixed schema. Other tables may include any of the templates' optional columns.
SCHEMAS = {
    "source_files": (
        "file_id bigint, folder string, base_name string, modified_at timestamp_ntz, modified_by bigint, "
        "header_cells array<string>"
    ),
    "sheet_rows": "file_id bigint, row_no bigint, cells array<string>",
    **dict.fromkeys(
        UPLOAD_TABLES,
        "upload_id bigint, base_name string, uploaded_at timestamp_ntz, file_bytes binary",
    ),
    "template_columns": "feed string, column_no bigint, header_name string, max_length int",
    "dictionary_entries": (
        "entry_id bigint, domain_name string, sector string, raw_value string, cleaned_value string, "
        "update_value string, last_update timestamp_ntz"
    ),
    "calendar_days": "date_key bigint, cal_date date, cal_year int, cal_quarter int",
    "news_pages": "page_id bigint, url string, crawl_time timestamp_ntz, html string",
    "news_articles": (
        "link string, title string, topic string, news_time string, crawl_time timestamp_ntz, "
        "short_description string, page_position string, import_date timestamp_ntz"
    ),
}

_SUFFIX = ".parquet"


class TableCatalog(Mapping[str, DataFrame]):
    """A directory's tables, keyed by name. Tables are opened lazily on first access; ``hidden`` ones are excluded."""

    def __init__(self, spark: SparkSession, folder: str, hidden: Collection[str] = ()):
        self.spark = apply_sql_defaults(spark)
        self.folder = folder.rstrip("/")
        self._hidden = hidden
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"{self.folder} has no table {name!r}.")
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if name in SCHEMAS
                else self.spark.read
            )
            df = reader.parquet(self._path(name))
            self._opened[name] = (
                df.withColumn("file_source", lit(name)) if name in UPLOAD_TABLES else df
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._opened or (
            name not in self._hidden and Location(self.spark, self._path(name)).exists()
        )

    def __iter__(self) -> Iterator[str]:
        entries = Location(self.spark, self.folder).children()
        names = (
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        )
        return (name for name in names if name not in self._hidden)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _path(self, name: object) -> str:
        return f"{self.folder}/{name}{_SUFFIX}"

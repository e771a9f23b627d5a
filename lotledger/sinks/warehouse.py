"""A directory of Parquet tables in which each job's writes are committed atomically and exactly once.

Plain Parquet has no transactions, so every write goes to a new subdirectory of its table, and a job commits by adding
a small manifest to ``_commits`` that lists its subdirectories. Readers open only committed subdirectories. As a result,
a failed job's partial output is never visible, retries create no duplicates, and a table can be replaced while it is
being read. Nothing is ever deleted; ``Warehouse.unused_folders`` lists what a retention job can remove.

A table's subdirectories are its *parts*. A job can read a subset of them, or replace a subset with a new part.

Commits are mutually exclusive only on file systems where a rename fails if the target exists, such as HDFS. Elsewhere,
and on object stores in particular, run one writer application at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.operators.joins import union_all
from lotledger.sinks.folders import Location
from lotledger.sinks.layouts import WriteLayout

# The column that identifies a row's source part, and its value for base table rows.
PART = "part"
BASE_PART = "base"
_SUBFOLDER = "write"

# CSV options for a lossless round trip of whitespace, line breaks, quotes, and nulls as distinct from empty strings.
# Options that require a character are effectively disabled by setting them to a Unicode noncharacter.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": "\ufdd1",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader treats every field equal to ``nullValue`` as null, even if quoted. Only missing fields should be null.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\ufdd0"},
}
# Sentinel for empty strings, which Spark would otherwise write to the same partition directory as nulls.
_EMPTY_TEXT_FOLDER = "__EMPTY_TEXT__"
# Each full bundle of commits is also stored in a single file, so that a long commit log loads quickly.
COMMITS_PER_BUNDLE = 100

_commit_lock = Lock()
_listeners: dict[SparkSession, tuple[str, Callable[[set[str]], None]]] = {}


@dataclass(frozen=True)
class Run:
    """One execution of a job. Running a job again with the same ``id`` is a retry.

    Attributes:
        time: the import timestamp of the rows it writes, as a naive datetime in UTC.
    """

    id: str = field(default_factory=lambda: uuid4().hex)
    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @property
    def import_date(self) -> Column:
        return to_timestamp_ntz_literal(self.time)

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add this run's ``import_date`` and ``run_id`` audit columns."""
        return rows.withColumns(
            {"import_date": self.import_date, "run_id": lit(self.id)}
        )


@dataclass(frozen=True)
class _TableWrite:
    """Metadata for a single write, which corresponds to one subdirectory of a table."""

    table: str
    subfolder: str
    replaces: bool
    file_format: str
    schema: str
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    buckets: int = 0
    instead_of: Sequence[str] = ()

    @property
    def part(self) -> str:
        return self.subfolder.removeprefix(f"{_SUBFOLDER}=")

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


@dataclass(frozen=True)
class _Commit:
    job: str
    run_id: str
    writes: list[_TableWrite]
    notes: dict[str, object] = field(default_factory=dict)

    @classmethod
    def parse(cls, record: dict) -> "_Commit":
        return cls(
            **record | {"writes": [_TableWrite(**write) for write in record["writes"]]}
        )


class ConcurrentChangeError(RuntimeError):
    """Another job modified a table while this one was writing to it. Nothing was committed; retry the job."""


class Warehouse:
    """The tables stored under ``root``.

    Args:
        base: existing external tables, which are read-only. Each is read as the first part of the table with the same
            name, until that table is replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {} if base is None else base
        self._known_commits: tuple[_Commit, ...] = ()

    def __contains__(self, table: str) -> bool:
        return bool(self.parts(table))

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table's committed rows, optionally limited to ``parts``.

        Other parts are not scanned, but their columns are still included in the schema.
        """
        return self._read(table, parts).drop(_SUBFOLDER)

    def read_parts(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table like ``read``, adding each row's source part in the ``PART`` column."""
        return self._read(table, parts).withColumnRenamed(_SUBFOLDER, PART)

    def parts(self, table: str, since: int | None = None) -> list[str]:
        """List the table's live parts, oldest first, optionally only those committed ``since`` a given ``position``."""
        writes = self._writes(table, since or 0)
        parts = dict.fromkeys(
            [BASE_PART] if since is None and table in self.base else []
        )
        for write in writes:
            for replaced_part in list(parts) if write.replaces else write.instead_of:
                parts.pop(replaced_part, None)
            parts[write.part] = None
        return list(parts)

    def layout(self, table: str) -> WriteLayout | None:
        """Return the layout of the table's latest write, if any."""
        writes = self._writes(table)
        return (
            WriteLayout(writes[-1].partition_by, writes[-1].sort_by, writes[-1].buckets)
            if writes
            else None
        )

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table's committed rows, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table)
            if table in self
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def written_since(self, position: int, table: str) -> list[DataFrame]:
        """Return the data committed to the table since the given commit log ``position``."""
        return [df.drop(_SUBFOLDER) for df in self._open(self._writes(table, position))]

    def position(self) -> int:
        """Return the current commit log position, which is the number of commits so far."""
        return len(self._commits())

    def last_note(self, name: str) -> object | None:
        """Return the latest value committed under ``name`` by ``Change.note``, if any."""
        return next(
            (
                commit.notes[name]
                for commit in reversed(self._commits())
                if name in commit.notes
            ),
            None,
        )

    def written_by(self, run: Run, table: str, job: str | None = None) -> DataFrame:
        """Return the rows that ``run`` committed to the table, optionally limited to one ``job``."""
        commits = [
            commit
            for commit in self._commits()
            if commit.run_id == run.id and job in (None, commit.job)
        ]
        writes = [
            write
            for commit in commits
            for write in commit.writes
            if write.table == table
        ]
        if not writes:
            raise KeyError(f"Run {run.id!r} has committed nothing to {table!r}.")
        return union_all(self._open(writes)).drop(_SUBFOLDER)

    def folders(self, table: str) -> list[str]:
        """List the directories containing the table's committed files, for readers outside Spark."""
        return [self._path(write) for write in self._live_writes(table)]

    def unused_folders(self, table: str) -> list[str]:
        """List the table's replaced and uncommitted directories. They are safe to delete while no job is running."""
        table_dir = f"{self.root}/{table}"
        return sorted(
            {
                f"{table_dir}/{name}"
                for name in Location(self.spark, table_dir).children()
            }
            - {*self.folders(table)}
        )

    def is_done(self, job: str, run: Run) -> bool:
        """Return whether the job has been committed under this run's id."""
        return any(
            (commit.job, commit.run_id) == (job, run.id) for commit in self._commits()
        )

    def change(self, job: str, run: Run) -> "Change":
        """Start a transaction that commits when its ``with`` block exits without an exception."""
        return Change(self, job, run)

    def follow(self, listener: Callable[[set[str]], None]) -> None:
        """Register a listener that receives the written table names after each commit by this application.

        Only commits to this warehouse are reported. A session has one listener at a time.
        """
        _listeners[self.spark] = self.root, listener

    def log(
        self,
        table: str,
        rows: DataFrame,
        run: Run,
        partition_by: Sequence[str] = (),
        job: str | None = None,
    ) -> DataFrame:
        """Append rows with the run's audit columns as a single idempotent job, and return the stored rows."""
        job = job or f"log {table}"
        if not self.is_done(job, run):
            with self.change(job, run) as change:
                change.append(table, run.stamp(rows), WriteLayout(partition_by))
        return self.written_by(run, table, job).select(rows.columns)

    def _commit_file(self, commit_index: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{commit_index:010d}.json")

    def _bundle_file(self, commit_index: int) -> Location:
        start_index = commit_index - commit_index % COMMITS_PER_BUNDLE
        return Location(
            self.spark,
            f"{self.root}/_commits/{start_index:010d}+{COMMITS_PER_BUNDLE}.json",
        )

    def _commits(self) -> tuple[_Commit, ...]:
        commits = self._known_commits
        while (commit_file := self._commit_file(len(commits))).exists():
            if (
                len(commits) % COMMITS_PER_BUNDLE == 0
                and (bundle_file := self._bundle_file(len(commits))).exists()
            ):
                commits += tuple(
                    map(_Commit.parse, json.loads(bundle_file.read_text()))
                )
            else:
                commits += (_Commit.parse(json.loads(commit_file.read_text())),)
        self._known_commits = commits
        return commits

    def _add_commit(self, commit: _Commit, after: Sequence[_Commit]) -> None:
        temp_suffix = f".{uuid4().hex}"
        self._commit_file(len(after)).create(json.dumps(asdict(commit)), temp_suffix)
        if (len(after) + 1) % COMMITS_PER_BUNDLE == 0:
            bundled_commits = [*after, commit][-COMMITS_PER_BUNDLE:]
            self._bundle_file(len(after)).create(
                json.dumps(list(map(asdict, bundled_commits))), temp_suffix
            )

    def _read(self, table: str, parts: Collection[str] | None) -> DataFrame:
        if not (live_parts := self.parts(table)):
            raise KeyError(f"The warehouse at {self.root} has no table {table!r}.")
        selected_parts = {*(live_parts if parts is None else parts)}
        scans = self._open(self._live_writes(table), selected_parts)
        if BASE_PART in live_parts:
            base_df = self.base[table].withColumn(_SUBFOLDER, lit(BASE_PART))
            scans.insert(
                0, base_df if BASE_PART in selected_parts else base_df.limit(0)
            )
        return union_all(scans)

    def _writes(self, table: str, since: int = 0) -> list[_TableWrite]:
        return [
            write
            for commit in self._commits()[since:]
            for write in commit.writes
            if write.table == table
        ]

    def _live_writes(self, table: str) -> list[_TableWrite]:
        live_parts = {*self.parts(table, since=0)}
        return [write for write in self._writes(table) if write.part in live_parts]

    def _path(self, write: _TableWrite) -> str:
        return f"{self.root}/{write.table}/{write.subfolder}"

    def _open(
        self, writes: Sequence[_TableWrite], wanted: Collection[str] | None = None
    ) -> list[DataFrame]:
        """Return one scan per distinct layout, limited to the ``wanted`` parts. Bucketed parts are scanned separately."""
        writes_by_layout = defaultdict(list)
        for write in writes:
            writes_by_layout[
                write.file_format,
                write.schema,
                *write.partition_by,
                write.buckets and write.part,
            ].append(write)
        return [
            self._scan(
                group[0],
                [
                    self._path(write)
                    for write in group
                    if wanted is None or write.part in wanted
                ],
            )
            for group in writes_by_layout.values()
        ]

    def _scan(self, write: _TableWrite, paths: list[str]) -> DataFrame:
        schema = write.columns.add(_SUBFOLDER, "string")
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if write.buckets:
            df = WriteLayout((), write.sort_by, write.buckets).read_buckets(
                self.spark, *paths, write.columns
            )
            return df.withColumn(_SUBFOLDER, lit(write.part))
        options = {
            "basePath": f"{self.root}/{write.table}",
            **_READ_OPTIONS[write.file_format],
        }
        df = self.spark.read.load(paths, write.file_format, schema, **options)
        return _replace_partition_values(df, write.partition_by, _EMPTY_TEXT_FOLDER, "")


def get_part_names(rows: DataFrame) -> list[str]:
    """Collect the distinct part names in rows from ``Warehouse.read_parts``.

    The result size is bounded by the number of parts in the commit log.
    """
    return sorted(rows.agg(collect_set(PART)).first()[0])


def _replace_partition_values(
    rows: DataFrame, partition_by: Sequence[str], old: str, new: str
) -> DataFrame:
    return rows.replace(old, new, subset=list(partition_by)) if partition_by else rows


class Change:
    """A transaction covering one job's writes. Writes may run in multiple threads, and each returns the written rows."""

    def __init__(self, warehouse: Warehouse, job: str, run: Run):
        self.run = run
        self._warehouse = warehouse
        self._commit = _Commit(job, run.id, [])
        self._commits_at_start = warehouse.position()

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, exc_type, *_) -> None:
        if exc_type is not None:
            return
        warehouse = self._warehouse
        written_tables = {write.table for write in self._commit.writes}
        with _commit_lock:
            commits = warehouse._commits()
            concurrently_modified = {
                write.table
                for commit in commits[self._commits_at_start :]
                for write in commit.writes
            }
            if conflicting_tables := concurrently_modified & written_tables:
                raise ConcurrentChangeError(
                    f"Changed by another job: {', '.join(sorted(conflicting_tables))}."
                )
            warehouse._add_commit(self._commit, after=commits)
        for session, (root, listener) in list(_listeners.items()):
            if (
                root == warehouse.root
                and session.sparkContext is warehouse.spark.sparkContext
            ):
                listener(written_tables)

    def note(self, name: str, value: object) -> None:
        """Store a small JSON value as commit metadata, for later jobs to resume from."""
        self._commit.notes[name] = value

    def append(
        self,
        table: str,
        rows: DataFrame,
        layout: WriteLayout = WriteLayout(),
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        """Append rows to a table as a new part, atomically replacing any parts listed in ``instead_of``."""
        return self._write(
            table, rows, layout, "parquet", replaces=False, instead_of=instead_of
        )

    def replace(
        self, table: str, rows: DataFrame, layout: WriteLayout = WriteLayout()
    ) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from that same table."""
        return self._write(table, rows, layout, "parquet", replaces=True)

    def export(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Export rows as CSV with headers for end users, replacing any previous export with the same name."""
        return self._write(name, rows, WriteLayout(partition_by), "csv", replaces=True)

    def extend_export(
        self, name: str, rows: DataFrame, instead_of: Collection[str] = ()
    ) -> DataFrame:
        """Append rows to an export as a new CSV part, replacing any parts listed in ``instead_of``."""
        return self._write(
            name, rows, WriteLayout(), "csv", replaces=False, instead_of=instead_of
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        layout: WriteLayout,
        file_format: str,
        replaces: bool,
        instead_of: Collection[str] = (),
    ) -> DataFrame:
        subfolder = f"{_SUBFOLDER}={uuid4().hex}"
        schema = rows.schema.toNullable().json()
        write = _TableWrite(
            table,
            subfolder,
            replaces,
            file_format,
            schema,
            **asdict(layout),
            instead_of=sorted(instead_of),
        )
        path = self._warehouse._path(write)
        rows = _replace_partition_values(
            rows, layout.partition_by, "", _EMPTY_TEXT_FOLDER
        )
        if file_format == "csv":
            rows.write.save(
                path,
                format="csv",
                partitionBy=list(layout.partition_by),
                **_CSV_DIALECT,
            )
        else:
            layout.write(rows, path)
        self._commit.writes.append(write)
        return self._warehouse._open([write])[0].drop(_SUBFOLDER)

"""Source files pending load: the file listing and the raw rows.

Row tables have two layouts. Tables for a known template have one string column per cell. Tables for arbitrary sheets
have a ``cells`` array ordered by the file's own header. ``Inbox`` abstracts over both. It resolves column positions
once per file, so reordered, padded and extended headers add no per-row cost.
"""

import operator
from collections import ChainMap
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    split,
    transform,
    when,
)

from lotledger.columns import FILE_COLUMNS, FILE_IDENTITY, FILE_LOCATION, ROW_KEY
from lotledger.feeds.spec import Feed, TemplateVariant
from lotledger.functions import file_names, headers
from lotledger.operators.joins import join_null_safe, join_files_salted, last_per_group
from lotledger.operators.sizing import repartition_if_small
from lotledger.sinks.scratch import Scratch

ROW_TABLES = ("survey_rows", "sheet_rows", "patch_rows")

_FOLDER_COLUMN = "feed_folder"


class Inbox:
    """The ``source_files`` listing and the ``ROW_TABLES`` that hold the listed files' rows.

    Blank rows and rows of unlisted files are ignored. ``file_id`` is unique within one inbox; data persisted across
    jobs identifies files by ``FILE_IDENTITY`` instead. If the listing lacks those columns, ``file_source`` defaults to
    ``source_files`` and ``file_digest`` to null.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    @cached_property
    def files(self) -> DataFrame:
        """The listing, enriched with metadata parsed from each file's name and header."""
        listing = _with_default_columns(
            repartition_if_small(self._tables["source_files"], "file_id")
        )
        named = listing.withColumns(
            {"file_name": file_names.stem("base_name"), "file_date": col("modified_at")}
        )
        enriched = named.withColumns(
            {
                "feed": file_names.feed("file_name"),
                "sector": file_names.sector("file_name"),
                "area": file_names.area("file_name"),
                "name_date": file_names.name_date("file_name"),
            }
        )
        return enriched.withColumn(
            "column_names", headers.column_names("header_cells", col("feed"))
        )

    def files_of(self, *feeds: Feed) -> DataFrame:
        """Return the listed files that belong to any of the given feeds."""
        return self.files.filter(reduce(operator.or_, map(_matches_feed, feeds)))

    def columns_of(self, feed: Feed) -> list[str]:
        """Return the feed's required columns, plus any optional columns present in the input."""
        rows = self._tables[feed.rows_table]
        present = rows.columns
        if feed.optional_columns and _is_positional(rows):
            in_header = explode(
                array_intersect(
                    "column_names", _string_array_literal(feed.optional_columns)
                )
            )
            present = [
                name
                for (name,) in self.files_of(feed)
                .select(in_header)
                .distinct()
                .collect()
            ]
        return [
            *feed.required_columns,
            *(name for name in feed.optional_columns if name in present),
        ]

    def with_listing(self, listing: DataFrame) -> "Inbox":
        """Return an inbox with the same row tables and a different file listing."""
        return self._with_tables({"source_files": listing})

    def only(self, files: DataFrame) -> "Inbox":
        """Return an inbox filtered to the files whose ``file_id`` is in ``files``."""
        return self.with_listing(
            self._tables["source_files"].join(
                files.select("file_id"), "file_id", "left_semi"
            )
        )

    def without(self, log: DataFrame) -> "Inbox":
        """Return an inbox that excludes files already in ``log``, unless their content has changed since."""
        listing = _with_default_columns(self._tables["source_files"])
        order_by = ["import_date", "file_date"]
        entries = join_null_safe(
            log.select(*FILE_IDENTITY, *order_by),
            listing.select(*FILE_LOCATION),
            FILE_LOCATION,
            "left_semi",
        )
        latest = last_per_group(entries, FILE_LOCATION, order_by).select(*FILE_IDENTITY)
        return self.with_listing(
            join_null_safe(listing, latest, FILE_IDENTITY, "left_anti")
        )

    def settled(self, scratch: Scratch) -> "Inbox":
        """Return an inbox with its listing materialized, so that downstream steps do not each recompute it."""
        return self.with_listing(scratch.keep(self._tables["source_files"]))

    def own(self, log: DataFrame) -> DataFrame:
        """Return the log entries that match the current content of this inbox's files."""
        return join_null_safe(
            log, self.files.select(*FILE_IDENTITY), FILE_IDENTITY, "left_semi"
        )

    def within_ids(
        self, tables: Iterable[str], min_id: int | None, max_id: int | None
    ) -> "Inbox":
        """Return an inbox with the given row tables filtered to a ``file_id`` range, which enables data skipping."""
        in_range = col("file_id").between(min_id, max_id)
        return self._with_tables(
            {name: self._tables[name].filter(in_range) for name in tables}
        )

    def sorted_by_feed(
        self, table: str, feeds: Sequence[Feed], scratch: Scratch
    ) -> "Inbox":
        """Return an inbox with the feeds' rows rewritten partitioned by feed, so each feed scans only its own."""
        file_partitions = self.files_of(*feeds).select(
            "file_id", col("feed").alias(_FOLDER_COLUMN)
        )
        rows = join_files_salted(self._tables[table], file_partitions)
        return self._with_tables({table: scratch.keep(rows, _FOLDER_COLUMN)})

    def rows(self, feed: Feed) -> DataFrame:
        """Return the feed's raw rows: file metadata, a flag per variant, the declared columns and ``other_cells``."""
        rows = self._table(feed.rows_table, feed.file_feeds)
        # The named layout needs the header only for the flags, so parse it inline, only for files in a variant's sector.
        names = (
            col("column_names")
            if _is_positional(rows)
            else headers.column_names("header_cells", col("feed"))
        )
        flags = [
            _matches_variant(variant, names).alias(variant.name)
            for variant in feed.variants
        ]
        files = self.files_of(feed).select(*FILE_COLUMNS, *flags, "column_names")
        return _select_cells(rows, files, self.columns_of(feed), feed.dropped)

    def cells(self, table: str, files: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows of ``table`` for ``files``, with the raw cells of ``columns`` as named columns.

        ``files`` is a selection from ``Inbox.files`` that includes ``column_names``; its other columns are kept.
        """
        return _select_cells(self._table(table), files, columns, dropped=())

    def sheets(self, table: str, files: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``table`` for ``files`` (default: all) as parallel ``cells`` and ``column_names`` arrays.

        A column name is null if its header cell yields no name or duplicates an earlier one.
        """
        rows = self._table(table)
        files = (
            self.files.select(*FILE_COLUMNS, "column_names") if files is None else files
        )
        if _is_positional(rows):
            return _join_positional(
                rows,
                files.withColumn(
                    "column_names", headers.mask_duplicate_names("column_names")
                ),
            )
        joined, aliases = _join_named(rows, files)
        array_columns = {
            "cells": array(*aliases.values()),
            "column_names": _string_array_literal(list(aliases)),
        }
        return joined.withColumns(array_columns).drop(*aliases.values())

    def _with_tables(self, tables: dict[str, DataFrame]) -> "Inbox":
        return Inbox(ChainMap(tables, self._tables))

    def _table(self, name: str, file_feeds: Sequence[str] = ()) -> DataFrame:
        rows = self._tables[name]
        if _FOLDER_COLUMN in rows.columns:
            rows = (
                rows.filter(col(_FOLDER_COLUMN).isin(*file_feeds))
                if file_feeds
                else rows
            ).drop(_FOLDER_COLUMN)
        return repartition_if_small(rows, *ROW_KEY)


def _with_default_columns(listing: DataFrame) -> DataFrame:
    defaults = {
        "file_source": lit("source_files"),
        "file_digest": lit(None).cast("bigint"),
    }
    return listing.withColumns(
        {name: value for name, value in defaults.items() if name not in listing.columns}
    )


def _matches_feed(feed: Feed) -> Column:
    name_matches = col("feed").isin(*feed.file_feeds)
    return name_matches & feed.claims() if feed.claims else name_matches


def _is_positional(rows: DataFrame) -> bool:
    return "cells" in rows.columns


def _string_array_literal(names: Sequence[str]) -> Column:
    """Build an array literal of column names, which never contain whitespace."""
    return split(lit(" ".join(names)), " ")


def _matches_variant(variant: TemplateVariant, column_names: Column) -> Column:
    has_marker = arrays_overlap(column_names, _string_array_literal(variant.markers))
    return when(col("sector") == variant.sector, has_marker).eqNullSafe(True)


def _join_positional(rows: DataFrame, files: DataFrame) -> DataFrame:
    return join_files_salted(rows, files).filter(isnotnull(array_max("cells")))


def _join_named(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the non-blank rows joined to their files, and a mapping from cell name to output column.

    A cell name may collide with a file metadata column, as ``sector`` does. Only colliding columns are renamed,
    because the optimizer infers a copy of the blank-row filter for every combination of aliases.
    """
    aliases = {
        name: f"_{name}_cell" if name in files.columns else name
        for name in rows.columns
        if name not in ROW_KEY
    }
    renamed = rows.withColumnsRenamed(
        {name: column for name, column in aliases.items() if name != column}
    )
    first_non_null = (
        f"coalesce({', '.join(f'`{column}`' for column in aliases.values())})"
    )
    return (
        join_files_salted(renamed, files.drop("column_names")).filter(
            f"{first_non_null} IS NOT NULL"
        ),
        aliases,
    )


def _select_cells(
    rows: DataFrame, files: DataFrame, columns: Sequence[str], dropped: Sequence[str]
) -> DataFrame:
    return (
        _select_cells_by_position if _is_positional(rows) else _select_cells_by_name
    )(rows, files, columns, dropped)


def _select_cells_by_name(
    rows: DataFrame, files: DataFrame, columns: Sequence[str], dropped: Sequence[str]
) -> DataFrame:
    joined, aliases = _join_named(rows, files)
    unselected = {
        name: column for name, column in aliases.items() if name not in columns
    }
    extras = {
        name: column for name, column in unselected.items() if name not in dropped
    }
    other_cells = (
        map_from_arrays(_string_array_literal(list(extras)), array(*extras.values()))
        if extras
        else create_map()
    )
    new_columns = {
        name: lit(None).cast("string") for name in columns if name not in aliases
    }
    new_columns["other_cells"] = other_cells.cast("map<string,string>")
    return joined.withColumns(new_columns).drop(*unselected.values())


def _select_cells_by_position(
    rows: DataFrame, files: DataFrame, columns: Sequence[str], dropped: Sequence[str]
) -> DataFrame:
    positions = {
        "_places": transform(
            _string_array_literal(columns),
            lambda name: headers.find_column_position("column_names", name),
        ),
        "_other_places": headers.build_column_position_map(
            "column_names", excluding=_string_array_literal([*columns, *dropped])
        ),
    }
    return _join_positional(
        rows, files.withColumns(positions).drop("column_names")
    ).selectExpr(
        "* EXCEPT (cells, _places, _other_places)",
        *(
            f"get(cells, _places[{index}] - 1) AS `{name}`"
            for index, name in enumerate(columns)
        ),
        "transform_values(_other_places, (name, place) -> get(cells, place - 1)) AS other_cells",
    )

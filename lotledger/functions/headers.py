"""Normalize raw header cells into column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_position,
    lower,
    map_from_entries,
    regexp_replace,
    struct,
    transform,
    when,
)

from lotledger.functions.text import WHITE_SPACE

# Maps column names from legacy templates to their current names.
ALIASES = {"date_import": "input_date", "rev_par": "rev_pau"}
FEED_ALIASES = {("HOTEL", "project_type"): "sub_project_type"}
_NUMBERED_INDUSTRY = (r"^industry_lv_([0-9]+)\z", "industry_lv$1")


def written_names(header_cells: Column | str) -> Column:
    """Remove whitespace from each header cell, preserving case.

    Blank cells and the placeholders that exports generate for missing headers, such as ``Unnamed: 3``, become null.
    """
    stripped = transform(
        header_cells, lambda cell: regexp_replace(cell, WHITE_SPACE, "")
    )
    return transform(
        stripped, lambda name: when((name != "") & ~name.contains("Unnamed"), name)
    )


def resolve_alias(name: Column, feed: Column) -> Column:
    """Resolve a lowercase column name to its current name for the given feed."""
    resolved = when(
        name.startswith("industry_lv_"), regexp_replace(name, *_NUMBERED_INDUSTRY)
    )
    for alias, replacement in ALIASES.items():
        resolved = resolved.when(name == alias, replacement)
    for (alias_feed, alias), replacement in FEED_ALIASES.items():
        resolved = resolved.when((name == alias) & (feed == alias_feed), replacement)
    return resolved.otherwise(name)


def column_names(header_cells: Column | str, feed: Column) -> Column:
    """Return each header cell's lowercase column name with aliases resolved. The result may contain duplicates."""
    lowercased = transform(written_names(header_cells), lower)
    return transform(lowercased, lambda name: resolve_alias(name, feed))


def mask_duplicate_names(names: Column | str) -> Column:
    """Replace duplicate names with null, keeping the first occurrence and preserving positions."""
    return transform(
        names,
        lambda name, index: when(find_column_position(names, name) == index + 1, name),
    )


def build_column_position_map(names: Column | str, excluding: Column) -> Column:
    """Map each column name not in the ``excluding`` array to the 1-based position of its first occurrence."""
    included = array_compact(array_except(names, excluding))
    return map_from_entries(
        transform(
            included, lambda name: struct(name, find_column_position(names, name))
        )
    )


def find_column_position(names: Column | str, name: Column | str) -> Column:
    """Return the 1-based position of the first occurrence of ``name`` in ``names``, or 0 if not found."""
    return array_position(names, name).cast("int")

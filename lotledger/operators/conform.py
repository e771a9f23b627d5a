"""Convert a feed's raw cells to typed, standardized columns across all files at once."""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from lotledger.columns import FILE_COLUMNS
from lotledger.feeds.spec import Feed, Field, Lookup
from lotledger.functions.text import spelling
from lotledger.operators.dictionaries import Dictionary

# Columns that ``conform`` adds for file validation; they are not stored with the rows.
VALIDATION_COLUMNS = ("repeat_key", "misses", "row_date_key")

_MISSES_TYPE = (
    "array<struct<domain_name: string, missing_value: string, blocking: boolean>>"
)


def remap_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Map raw cells to the feed's expected column names, resolving template variants and applying fallbacks.

    A variant's mappings are applied simultaneously, so one mapping's source column can be another's target.
    """
    remapped_columns = {
        name: when(col(variant.name), col(old_name)).otherwise(col(name))
        for variant in feed.variants
        for name, old_name in variant.moved.items()
    }
    return df.withColumns(
        remapped_columns
        | {name: coalesce(name, fallback) for name, fallback in feed.fallbacks.items()}
    )


def read_fields(df: DataFrame, feed: Feed, *extra_columns: Column) -> DataFrame:
    """Parse and clean the feed's fields in ``Inbox.rows``. ``extra_columns`` are evaluated on remapped raw cells."""
    groups = _group_fields_by_reader(feed, df)
    return _unpack_fields(_pack_fields(df, feed, groups, *extra_columns), groups)


def conform(
    df: DataFrame, feed: Feed, dictionary: Dictionary, *extra_columns: Column
) -> DataFrame:
    """Parse the feed's fields and look up their standard values without dropping or duplicating rows.

    In addition to the feed's columns and ``extra_columns`` (see ``read_fields``), each row gets validation columns:

    * ``repeat_key``: the raw cells used to detect duplicates, or null if the feed allows duplicates;
    * ``misses``: the domain, spelling and severity of each failed lookup;
    * ``row_date_key``: the row's original date, before any override by the date in the file name.
    """
    groups = _group_fields_by_reader(feed, df)
    duplicate_key = (
        array(*feed.duplicate_key)
        if feed.duplicate_key
        else lit(None).cast("array<string>")
    )
    lookup_cells = array(*(lookup.source for lookup in feed.lookups))
    spellings = transform(
        lookup_cells, lambda cell: spelling(cell, keep_zero=feed.zero_is_value)
    )
    packed = _pack_fields(
        df,
        feed,
        groups,
        duplicate_key.alias("repeat_key"),
        spellings.alias("_spellings"),
        *extra_columns,
    )

    lookup_keys = {
        lookup: _get_lookup_spelling(lookup, index)
        for index, lookup in enumerate(feed.lookups)
    }
    for lookup in feed.lookups:
        packed = dictionary.look_up(
            packed, lookup.domain, lookup_keys[lookup], into=lookup.name
        )

    output_columns = {
        lookup.name: _get_standardized_value(lookup)
        for lookup in feed.lookups
        if lookup.default or lookup.restyle
    }
    misses = array(
        *(_build_lookup_miss(lookup, lookup_keys[lookup]) for lookup in feed.lookups)
    )
    output_columns["misses"] = array_compact(misses.cast(_MISSES_TYPE))
    output_columns["row_date_key"] = col("date_key")
    if feed.dated_by_name:
        output_columns["date_key"] = col("name_date")
    return _unpack_fields(packed, groups).withColumns(output_columns).drop("_spellings")


def mask_other_sector_measures(df: DataFrame, feed: Feed) -> DataFrame:
    """Set fields that do not apply to the row's sector to null."""
    sector_fields = [
        field for field in feed.fields if field.sectors and field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: _when_sector_applies(field, col(field.name))
            for field in sector_fields
        }
    )


def _group_fields_by_reader(feed: Feed, df: DataFrame) -> dict[str, list[Field]]:
    """Group the fields present in ``df`` by their reader function.

    Each group is parsed as one array. Repeating the cleaning expression for each of about forty columns would make the
    generated code too large for the JVM to compile.
    """
    by_reader = defaultdict(list)
    for field in feed.fields:
        if field.source in df.columns:
            by_reader[field.read].append(field)
    return {f"_fields_{index}": group for index, group in enumerate(by_reader.values())}


def _pack_fields(
    df: DataFrame, feed: Feed, groups: Mapping[str, list[Field]], *extra_columns: Column
) -> DataFrame:
    arrays = [
        transform(
            expr(f"array({', '.join(field.source for field in group)})"),
            _get_field_parser(group[0]),
        ).alias(name)
        for name, group in groups.items()
    ]
    passthrough = [
        *(variant.name for variant in feed.variants),
        *(["other_cells"] if feed.keeps_other_cells else []),
    ]
    return remap_columns(df, feed).select(
        *FILE_COLUMNS, "row_no", *passthrough, *arrays, *extra_columns
    )


def _unpack_fields(packed: DataFrame, groups: Mapping[str, list[Field]]) -> DataFrame:
    exprs = [
        f"{name}[{index}] AS {field.name}"
        for name, group in groups.items()
        for index, field in enumerate(group)
    ]
    return (
        packed.selectExpr(f"* EXCEPT ({', '.join(groups)})", *exprs)
        if groups
        else packed
    )


def _get_field_parser(field: Field) -> Callable[[Column], Column]:
    """Wrap the field's reader so ``transform`` does not pass the element index as its optional second argument."""
    return lambda cell: field.read(cell)


def _when_sector_applies(spec: Field | Lookup, value: Column) -> Column:
    if not spec.sectors:
        return value
    return when(expr(f"sector IN ({', '.join(map(repr, spec.sectors))})"), value)


def _get_lookup_spelling(lookup: Lookup, index: int) -> Column:
    lookup_key = get("_spellings", index)
    if lookup.blank_reads:
        lookup_key = coalesce(lookup_key, spelling(lit(lookup.blank_reads)))
    return _when_sector_applies(lookup, lookup_key)


def _get_standardized_value(lookup: Lookup) -> Column:
    value = lookup.restyle(col(lookup.name)) if lookup.restyle else col(lookup.name)
    return (
        _when_sector_applies(lookup, coalesce(value, lit(lookup.default)))
        if lookup.default
        else value
    )


def _build_lookup_miss(lookup: Lookup, lookup_key: Column) -> Column:
    """Return a struct describing a failed lookup, or null. Empty cells count as misses only for blocking lookups."""
    is_miss = (
        isnull(lookup.name)
        if lookup.blocking
        else isnull(lookup.name) & isnotnull(lookup_key)
    )
    return _when_sector_applies(
        lookup,
        when(is_miss, struct(lit(lookup.domain), lookup_key, lit(lookup.blocking))),
    )

"""Lookup dictionaries that map spelling variants of a city, grade or developer to a standard value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    max_by,
    when,
)

from lotledger.feeds.sectors import INDUSTRIAL_PARK
from lotledger.functions.text import fold, match_form, tidy, title_case
from lotledger.operators.joins import join_null_safe, first_per_group, last_per_group
from lotledger.operators.numbering import number_rows
from lotledger.operators.sizing import broadcast_if_small
from lotledger.operators.spelling import find_fuzzy_matches
from lotledger.sinks.scratch import Scratch

# Domains maintained in workbooks, where corrections are appended, so the last entry wins. Elsewhere the first wins.
WORKBOOK_DOMAINS = (
    "Project_Name",
    "Investor_Nationality",
    "Industry_Lv1",
    "Investment_Form",
    "Infrastructure_Level_1",
    "Infrastructure_Level_2",
)
# Domains whose entries are scoped to a single sector.
SECTOR_DOMAINS = ("Type", "Sub_Type")
# Developer entries are scoped to either the six main sectors or industrial parks.
DEVELOPER_DOMAIN = "Developer"
MAIN_DEVELOPER_SCOPE = "Main Sector"
PARK_DEVELOPER_SCOPE = "Ip"

ENTRY_KEY = ("domain_name", "scope_name", "spelling")
MISS_KEY = ("domain_name", "scope_name", "missing_value")


def _with_precedence(entries: DataFrame) -> DataFrame:
    """Add each entry's scope, normalized spelling and ``precedence``. Among duplicates, the highest precedence wins."""
    domain = col("domain_name")
    entry_id = col("entry_id")
    return entries.withColumns(
        {
            "scope_name": when(
                domain.isin(*SECTOR_DOMAINS, DEVELOPER_DOMAIN), col("sector")
            ),
            "spelling": match_form("raw_value"),
            "precedence": when(domain.isin(*WORKBOOK_DOMAINS), entry_id).otherwise(
                bitwise_not(entry_id)
            ),
        }
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one entry per domain, scope and spelling, with the entry count and a flag for conflicting values."""
    non_null_count = count("cleaned_value")
    has_conflict = (non_null_count > 0) & (
        (non_null_count < count("*"))
        | (F.min("cleaned_value") != F.max("cleaned_value"))
    )
    by_key = _with_precedence(entries.filter(tidy("raw_value").isNotNull())).groupBy(
        *ENTRY_KEY
    )
    return by_key.agg(
        max_by("entry_id", "precedence").alias("entry_id"),
        max_by("cleaned_value", "precedence").alias("cleaned_value"),
        count("*").alias("entries"),
        has_conflict.alias("conflicting"),
    )


def get_domain_scope(domain: str) -> Column:
    """Return the lookup scope for a row's ``sector``, or null for unscoped domains."""
    if domain == DEVELOPER_DOMAIN:
        return when(
            col("sector") == INDUSTRIAL_PARK.name, PARK_DEVELOPER_SCOPE
        ).otherwise(MAIN_DEVELOPER_SCOPE)
    return col("sector") if domain in SECTOR_DOMAINS else lit(None)


def _lookup_key(
    domain: Column | str, scope: Column | str, spelling: Column | str
) -> Column:
    """Concatenate domain, scope and spelling into a join key, so all domains share one table and one broadcast."""
    return concat(concat_ws("\t", domain, scope), lit("\n"), spelling)


class Dictionary:
    """Lookup table of the highest-precedence entries across all domains, broadcast if the entries are small enough."""

    def __init__(self, entries: DataFrame):
        # Grouping by the join key also tells the optimizer the key is unique, so it can eliminate unused lookup joins.
        by_key = _with_precedence(entries).groupBy(_lookup_key(*ENTRY_KEY).alias("key"))
        self._values = broadcast_if_small(
            by_key.agg(max_by("cleaned_value", "precedence")), entries
        )

    def look_up(
        self, df: DataFrame, domain: str, spelling: Column, into: str
    ) -> DataFrame:
        """Add the column ``into`` with the domain's standard value for a spelling, or null if there is none."""
        join_key = _lookup_key(lit(domain), get_domain_scope(domain), spelling)
        return df.join(
            self._values.toDF("_key", into), join_key == col("_key"), "left"
        ).drop("_key")

    def still_missing(self, misses: DataFrame) -> DataFrame:
        """Return the rows of ``gate.missing_values`` that still have no standard value in this dictionary."""
        lookup_table = self._values.toDF("_key", "_value")
        joined = with_scope(misses).join(
            lookup_table, _lookup_key(*MISS_KEY) == col("_key"), "left"
        )
        return joined.filter(isnull("_value")).select(misses.columns)


def standardize_known_values(
    df: DataFrame, column: str, entries: DataFrame, domain: str
) -> DataFrame:
    """Standardize values found in the domain, keep unmatched values, and convert both to title case.

    Unlike a lookup, this rejects nothing, treats placeholders as text and always uses the latest entry. The added
    ``replaced`` column flags rows that matched an entry.
    """
    spellings = entries.filter(col("domain_name") == domain).select(
        match_form("raw_value").alias("_spelling"), "entry_id", "cleaned_value"
    )
    latest_entries = last_per_group(
        spellings.dropna(subset="_spelling"), ["_spelling"], ["entry_id"]
    )
    joined = join_null_safe(
        df.withColumn("_spelling", match_form(column)),
        broadcast_if_small(latest_entries, entries),
        "_spelling",
    )
    has_match = col("entry_id").isNotNull()
    value = title_case(when(has_match, col("cleaned_value")).otherwise(tidy(column)))
    return joined.withColumns({column: value, "replaced": has_match}).drop(
        *latest_entries.columns
    )


def with_pending_edits(entries: DataFrame, sheet: DataFrame) -> DataFrame:
    """Stage each non-blank ``update_value`` in the sheet as a pending edit on the entry with the same ``entry_id``."""
    edits = sheet.filter(tidy("update_value").isNotNull()).withColumn(
        "entry_id", col("entry_id").try_cast("long")
    )
    joined = join_null_safe(
        entries,
        edits.groupBy("entry_id").agg(F.max("update_value").alias("_edit")),
        "entry_id",
    )
    return joined.withColumn("update_value", coalesce("_edit", "update_value")).drop(
        "_edit"
    )


def apply_edits(entries: DataFrame, update_time: Column) -> DataFrame:
    """Apply each pending ``update_value``, normalize raw values and drop entries whose raw value is blank.

    The added ``edited`` column flags entries that had a pending edit.
    """
    has_edit = col("update_value").isNotNull()
    updated = entries.withColumns(
        {
            "raw_value": fold(tidy("raw_value")),
            "cleaned_value": coalesce("update_value", "cleaned_value"),
            "update_value": lit(None).cast("string"),
            "last_update": when(has_edit, update_time).otherwise(col("last_update")),
            "edited": has_edit,
        }
    )
    return updated.dropna(subset="raw_value")


def propose_entries(misses: DataFrame, proposal_date: Column) -> DataFrame:
    """Propose an entry for each blocking value, mapped to itself pending manual correction."""
    blocking_misses = misses.filter(col("blocking") & col("missing_value").isNotNull())
    miss_counts = blocking_misses.groupBy("domain_name", "sector", "missing_value").agg(
        count("*").alias("file_count"), F.sum("row_count").alias("row_count")
    )
    return miss_counts.select(
        "domain_name",
        "sector",
        col("missing_value").alias("raw_value"),
        col("missing_value").alias("cleaned_value"),
        proposal_date.alias("last_update"),
        "file_count",
        "row_count",
    )


def with_scope(misses: DataFrame) -> DataFrame:
    """Add ``scope_name``: the scope in which each missing value was looked up."""
    scopes = (
        when(col("domain_name") == name, get_domain_scope(name))
        for name in (*SECTOR_DOMAINS, DEVELOPER_DOMAIN)
    )
    return misses.withColumn("scope_name", coalesce(*scopes))


def suggest_entries(
    misses: DataFrame, entries: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match each distinct blocking value to the closest ``spelling`` with a value in its domain and scope.

    Ties go to the oldest entry. ``spelling``, ``cleaned_value`` and ``distance`` are null if no match is close enough.
    """
    missing_values = (
        with_scope(misses.filter("blocking").dropna(subset="missing_value"))
        .select(*MISS_KEY)
        .distinct()
    )
    mapped_entries = (
        deduplicate_entries(entries)
        .dropna(subset="cleaned_value")
        .select(*ENTRY_KEY, "entry_id", "cleaned_value")
    )
    candidates = broadcast_if_small(mapped_entries, entries)
    matches = find_fuzzy_matches(
        missing_values,
        "missing_value",
        candidates,
        "spelling",
        ["domain_name", "scope_name"],
        max_distance,
    )
    best_matches = first_per_group(matches, MISS_KEY, ["distance", "entry_id"])
    return join_null_safe(missing_values, best_matches.drop("entry_id"), MISS_KEY)


def apply_suggestions(
    entries: DataFrame, suggestions: DataFrame, update_time: Column, scratch: Scratch
) -> DataFrame:
    """Upsert entries that map each suggestion's missing value to its suggested value.

    A lookup can miss because its highest-precedence entry is blank, so existing entries with the same key are replaced.
    """
    updates = suggestions.selectExpr(
        "domain_name", "scope_name", "missing_value AS spelling", "cleaned_value"
    )
    unchanged_entries = join_null_safe(
        _with_precedence(entries), updates, ENTRY_KEY, "left_anti"
    ).select(entries.columns)
    max_id = entries.agg(F.max("entry_id")).first()[0] or 0
    new_entries = number_rows(updates, "entry_id", ENTRY_KEY, scratch).select(
        (col("entry_id") + max_id).alias("entry_id"),
        "domain_name",
        col("scope_name").alias("sector"),
        col("spelling").alias("raw_value"),
        "cleaned_value",
        update_time.alias("last_update"),
    )
    return unchanged_entries.unionByName(new_entries, allowMissingColumns=True)

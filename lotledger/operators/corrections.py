"""Validate and apply corrections: patches to stored facts and project key changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from lotledger.columns import (
    FACT_GRAIN,
    FACT_PRECEDENCE,
    FILE_COLUMNS,
    FILE_ORDER,
    ROW_KEY,
    ROW_ORDER,
    VERSION,
)
from lotledger.feeds.corrections import (
    KEY_CHANGE_COLUMNS,
    KEY_CHANGES,
    PATCH_TEXT_COLUMNS,
    PATCHES,
)
from lotledger.functions.text import has_value
from lotledger.operators import gate, keys
from lotledger.operators.conform import conform, mask_other_sector_measures
from lotledger.operators.dictionaries import Dictionary
from lotledger.operators.graphs import find_terminal_nodes
from lotledger.operators.joins import join_null_safe
from lotledger.operators.sizing import should_broadcast_keys, broadcast_if_small
from lotledger.operators.skew import join_skewed
from lotledger.operators.versions import exclude_late_versions, history_order
from lotledger.sinks.scratch import Scratch


def conform_patches(raw_df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Conform raw patch rows and add the natural key of the project each one references."""
    return keys.with_natural_key(
        mask_other_sector_measures(conform(raw_df, PATCHES, dictionary), PATCHES)
    )


def get_patched_columns(patches: DataFrame) -> list[str]:
    """Return the names of the conformed patch columns that hold updated values."""
    measures = [
        field.name
        for field in PATCHES.fields
        if field.sectors and field.name in patches.columns
    ]
    return [*PATCH_TEXT_COLUMNS, *measures]


def get_patchable_versions(
    version_metadata: DataFrame, in_turn: bool = False
) -> DataFrame:
    """Return the patchable versions from ``describe_versions``, with ``is_current``, ``first_id`` and ``last_id``.

    By default these are the current versions. With ``in_turn``, each loaded file has one, and a patch applies only if
    it falls between ``since`` and ``until`` in file order: after that file and before the next with the same stem.
    """
    id_bounds = (F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    latest_version = F.max(struct("import_date", "first_id", "last_id")).alias("newest")
    if not in_turn:
        per_stem = (
            exclude_late_versions(version_metadata)
            .groupBy(*VERSION)
            .agg(*id_bounds)
            .groupBy("file_name")
            .agg(latest_version)
        )
        return per_stem.selectExpr("file_name", "newest.*", "true AS is_current")
    valid_from = when(isnotnull("file_id"), struct(*FILE_ORDER)).alias("since")
    versions = version_metadata.groupBy(
        *VERSION, valid_from, history_order(version_metadata).alias("place")
    ).agg(*id_bounds)
    per_file = versions.groupBy("file_name", "since").agg(
        latest_version, F.max("place").alias("place")
    )
    valid_to = lead("since").over(Window.partitionBy("file_name").orderBy("place"))
    return per_file.select(
        "file_name",
        "newest.*",
        valid_to.isNull().alias("is_current"),
        "since",
        valid_to.alias("until"),
    )


def get_facts_for_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Inner join facts to a materialized table of versions, keeping that table's columns."""
    return join_skewed(facts, versions, VERSION, "inner")


def near_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Prefilter to a superset of ``get_facts_for_versions``. Small version sets filter scans before rows are copied."""
    version_keys = versions.select(*VERSION)
    return (
        join_null_safe(facts, broadcast(version_keys), VERSION, "left_semi")
        if should_broadcast_keys(version_keys, facts)
        else facts
    )


def get_facts_matching_patches(patches: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the version, project and date of all facts, current or not, that match a patch on project and date."""
    patch_keys = patches.select(*FACT_GRAIN).dropna().distinct()
    return join_skewed(facts, patch_keys, FACT_GRAIN, "left_semi").select(
        *VERSION, *FACT_GRAIN
    )


def with_targets(
    patches: DataFrame, facts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Match each patch row to its target facts within ``get_patchable_versions``. ``patches`` is read several times.

    Adds ``stems``, the current files with a matching fact, and ``key_fault``: ``unknown`` if the row has no project
    key, ``orphan`` if it matches no fact. ``facts`` only needs the rows from ``get_facts_matching_patches``.
    """
    patch_keys = patches.select(*FACT_GRAIN, *ROW_ORDER).dropna(subset=FACT_GRAIN)
    fact_keys = facts.select(*VERSION, *FACT_GRAIN)
    matches = join_null_safe(
        get_facts_for_versions(fact_keys, versions).distinct(),
        patch_keys,
        FACT_GRAIN,
        "inner",
    )
    if "since" in versions.columns:
        patch_order = struct(*FILE_ORDER)
        matches = matches.filter(
            (isnull("since") | (col("since") < patch_order))
            & (isnull("until") | (patch_order < col("until")))
        )
    targets = matches.groupBy(*ROW_KEY).agg(
        collect_set(when(col("is_current"), col("file_name"))).alias("stems")
    )
    key_error = when(isnull("project_key"), "unknown").when(isnull("stems"), "orphan")
    return join_null_safe(patches, targets, ROW_KEY).withColumn("key_fault", key_error)


def validate_patches(patches: DataFrame) -> DataFrame:
    """Validate the output of ``with_targets``, returning one row per file with the first applicable ``verdict``.

    In order: ``misses``, ``unknown_key``, ``repeated_key`` (multiple rows for one fact), ``orphans``, ``accepted``.
    """
    per_fact = patches.groupBy(*FILE_COLUMNS, *FACT_GRAIN).agg(
        count("*").alias("rows"),
        count_if(col("key_fault") == "orphan").alias("orphans"),
        bool_or(gate.has_blocking_miss()).alias("missed"),
    )
    verdict = (
        when(bool_or("missed"), "misses")
        .when(bool_or(isnull("project_key")), "unknown_key")
        .when(F.max("rows") > 1, "repeated_key")
        .when(F.sum("orphans") > 0, "orphans")
        .otherwise(gate.ACCEPTED)
    )
    return per_fact.groupBy(*FILE_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("orphans").alias("orphan_rows"),
        verdict.alias("verdict"),
    )


def merge_patches(patches: DataFrame) -> DataFrame:
    """Merge ``with_targets`` rows into one update per ``file_name``, project and date, counting them in ``patch_hits``.

    Each column takes the last non-null value in file order, so a patch cannot set a value to null.
    """
    sort_key = f"struct({', '.join(ROW_ORDER)})"
    latest_values = (
        f"max_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
        for name in get_patched_columns(patches)
    )
    by_target = patches.withColumn("file_name", explode("stems")).groupBy(
        "file_name", *FACT_GRAIN
    )
    return by_target.agg(
        count("*").alias("patch_hits"),
        expr(f"struct({', '.join(latest_values)})").alias("_new"),
    )


def apply_fact_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates from ``merge_patches`` or ``plan_key_changes`` to facts, flagging matched rows as ``patched``."""
    updated_columns = {
        name: (
            coalesce(f"_new.{name}", name)
            if name in facts.columns
            else col(f"_new.{name}")
        )
        for name in changes.schema["_new"].dataType.names
    }
    joined = join_null_safe(
        facts.drop("patch_hits"),
        broadcast_if_small(changes, changes),
        ["file_name", *FACT_GRAIN],
    )
    audit_columns = {
        "patched": isnotnull("patch_hits"),
        "patch_hits": coalesce("patch_hits", lit(0)),
    }
    return joined.withColumns(updated_columns | audit_columns).drop("_new")


def get_facts_in_patch_scope(current_facts: DataFrame, patches: DataFrame) -> DataFrame:
    """Return the current facts whose city and date each appear in the conformed patches for their sector."""
    cities = (
        patches.select("sector", col("city").alias("project_city_name"))
        .dropna()
        .distinct()
    )
    dates = patches.select("sector", "date_key").dropna().distinct()
    return join_null_safe(
        join_null_safe(current_facts, dates, dates.columns, "left_semi"),
        cities,
        cities.columns,
        "left_semi",
    )


def conform_key_changes(
    raw_df: DataFrame, dictionary: Dictionary, projects: DataFrame
) -> DataFrame:
    """Split each request into one row per ``side`` (``old`` and ``new``) and resolve each row's ``project_key``.

    Blank cells on the new side fall back to the old value. ``key_fault`` is ``unknown`` if no project matches.
    """
    sides = raw_df.withColumn("side", explode(lit(["old", "new"])))
    is_new = col("side") == "new"
    key_columns = {
        name: when(
            is_new & has_value(f"new_{name}", keep_zero=True), col(f"new_{name}")
        ).otherwise(col(name))
        for name in KEY_CHANGE_COLUMNS
    }
    resolved = keys.with_known_key(
        conform(sides.withColumns(key_columns), KEY_CHANGES, dictionary, col("side")),
        projects,
    )
    return resolved.select(
        *FILE_COLUMNS,
        "row_no",
        "side",
        *keys.PROJECT_DESCRIPTION_COLUMNS,
        "misses",
        col("known_key").alias("project_key"),
        when(isnull("known_key"), "unknown").alias("key_fault"),
    )


def build_key_mapping(key_changes: DataFrame) -> DataFrame:
    """Map ``project_key`` to ``new_project_key`` per request, excluding files with a blocking miss or key error."""
    invalid_files = (
        key_changes.filter(gate.has_blocking_miss() | isnotnull("key_fault"))
        .select("file_id")
        .distinct()
    )
    key_by_side = {
        side: F.max(when(col("side") == side, col("project_key")))
        for side in ("old", "new")
    }
    requests = join_null_safe(
        key_changes, invalid_files, "file_id", "left_anti"
    ).groupBy(*FILE_COLUMNS, "row_no")
    return requests.agg(
        key_by_side["old"].alias("project_key"),
        key_by_side["new"].alias("new_project_key"),
    )


def resolve_final_keys(key_mapping: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve key changes transitively using each key's latest request. ``endless`` flags chains that reach a cycle."""
    edges = key_mapping.groupBy(col("project_key").alias("node")).agg(
        max_by("new_project_key", struct(*ROW_ORDER)).alias("successor")
    )
    return find_terminal_nodes(edges.filter("node <> successor"), scratch).selectExpr(
        "node AS project_key",
        "successor",
        "terminus AS final_key",
        "int(hops) AS hops",
        "terminus IS NULL AS endless",
    )


def plan_key_changes(
    current_facts: DataFrame, resolved_keys: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the new key and city for each ``file_name``, project and date affected by ``resolve_final_keys``.

    A change is flagged ``collides`` and must not be applied if the target project already has a fact for that date. If
    several projects map to the same target and date, the one with the latest fact is rekeyed and the others collide.
    """
    cities = projects.selectExpr(
        "project_key AS final_key", "project_city_name AS final_city"
    )
    key_mapping = join_null_safe(
        resolved_keys.select("project_key", "final_key").dropna(), cities, "final_key"
    )
    incoming = (
        join_null_safe(current_facts, key_mapping, "project_key", "inner")
        .groupBy("file_name", *FACT_GRAIN, "final_key")
        .agg(
            F.max(struct(*FACT_PRECEDENCE)).alias("latest"),
            *(F.max(name).alias(name) for name in ("sector", "final_city")),
        )
    )
    target_key = ["final_key", "date_key"]
    existing = join_null_safe(
        current_facts.selectExpr("project_key AS final_key", *FACT_GRAIN),
        incoming,
        target_key,
        "left_semi",
    )
    candidates = existing.withColumn("is_resident", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    winners = candidates.groupBy(*target_key).agg(
        max_by("project_key", struct("is_resident", "latest")).alias("winner")
    )
    return join_null_safe(incoming, winners, target_key).selectExpr(
        *("file_name", *FACT_GRAIN, "sector", "final_key", "1L AS patch_hits"),
        "date_key IS NOT NULL AND winner <> project_key AS collides",
        "struct(final_key AS project_key, final_city AS project_city_name) AS _new",
    )

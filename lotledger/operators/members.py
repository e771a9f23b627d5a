"""Detect the duplicate, empty and misspelled members that accumulate in the insert-only project dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, equal_null, isnull, lit

from lotledger.functions.text import match_form, tidy
from lotledger.operators import keys
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import join_null_safe
from lotledger.operators.skew import join_skewed
from lotledger.operators.spelling import build_one_edit_edges
from lotledger.sinks.scratch import Scratch


def find_redundant_members(projects: DataFrame) -> DataFrame:
    """Return the members to remove, each with a ``reason``.

    A member without a date is ``empty``. Among the rest, a member that shares its natural key with a higher
    ``survivor_key`` is a ``duplicate``.
    """
    dated_members = keys.conform_projects(projects.dropna(subset="date_key")).select(
        "project_key", "natural_key"
    )
    groups = dated_members.groupBy("natural_key").agg(
        F.max("project_key").alias("survivor_key"), count("*").alias("size")
    )
    duplicates = join_null_safe(
        dated_members, groups.filter("size > 1"), "natural_key", "inner"
    )
    empty_members = projects.filter(isnull("date_key")).select(
        "project_key", lit("empty").alias("reason")
    )
    superseded_members = duplicates.filter(~equal_null("project_key", "survivor_key"))
    duplicate_members = superseded_members.select(
        "project_key", lit("duplicate").alias("reason"), "survivor_key"
    )
    return duplicate_members.unionByName(empty_members, allowMissingColumns=True)


def remap_project_keys(
    df: DataFrame, key_mapping: DataFrame, target_col: str
) -> DataFrame:
    """Replace each ``project_key`` with its ``target_col`` value in ``key_mapping``, keeping unmapped keys."""
    joined_df = join_skewed(
        df, key_mapping.select("project_key", target_col).dropna(), "project_key"
    )
    return joined_df.withColumn(
        "project_key", coalesce(target_col, "project_key")
    ).drop(target_col)


def find_misspelling_clusters(projects: DataFrame, scratch: Scratch) -> DataFrame:
    """Cluster members that are likely to be the same project.

    Members are linked if their names are within edit distance 1 and the rest of their natural keys match.
    Returns each member of a connected component of two or more, with the component's minimum key and size.
    """
    named_members = keys.conform_projects(
        projects.filter(tidy("sub_project_name").isNotNull())
    ).select(
        "project_key",
        keys.natural_key(without="sub_project_name").alias("block"),
        match_form("sub_project_name").alias("name"),
    )
    spellings = named_members.groupBy("name", "block").agg(
        F.min("project_key").alias("node"), count("*").alias("members")
    )
    names = scratch.keep(spellings)
    components = connected_components(
        build_one_edit_edges(names, "node", "name", "block"), scratch
    )

    name_clusters = names.join(components, "node", "left").withColumn(
        "cluster_key", coalesce("component", "node")
    )
    sizes = (
        name_clusters.groupBy("cluster_key")
        .agg(F.sum("members").alias("cluster_size"))
        .filter("cluster_size > 1")
    )
    clustered_df = join_null_safe(
        named_members,
        join_null_safe(name_clusters, sizes, "cluster_key", "inner"),
        ["name", "block"],
        "inner",
    )
    return clustered_df.select("project_key", "cluster_key", "cluster_size")

"""Project dimension lookups whose cost scales with the input rather than the size of the dimension.

The ``project_keys`` table stores each member's natural key and its precomputed hash, and is bucketed by that hash.
A job repartitions its distinct input hashes to match the buckets, so the dimension is never shuffled and a project with
many rows is looked up only once. The input rows are then joined to the small set of matching members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotledger import tables
from lotledger.operators import keys
from lotledger.operators.sizing import is_auto_broadcast
from lotledger.plans.judge import read_projects
from lotledger.sinks.indexes import PartIndex
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Warehouse

PROJECT_KEYS = PartIndex(
    "project_keys", tables.PROJECTS, keys.member_keys, "key_hash", bucketed=True
)


def is_added_by(run_id: str) -> Column:
    """Return a predicate that matches members added by the given run or stream."""
    return col("run_id").eqNullSafe(run_id)


def read_member_keys(warehouse: Warehouse) -> DataFrame:
    """Return the ``member_keys`` of the entire dimension, for read-only checks."""
    has_members = tables.PROJECTS in warehouse
    return (
        PROJECT_KEYS.read(warehouse)
        if has_members
        else keys.member_keys(read_projects(warehouse))
    )


def find_candidate_members(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ``member_keys`` that match an input row on name and location. ``rows`` must have natural keys."""
    if tables.PROJECTS not in warehouse:
        return read_member_keys(warehouse)
    PROJECT_KEYS.refresh(warehouse)
    lookup_hashes = rows.select(keys.key_hash().alias("key_hash")).distinct()
    partitioned_hashes = lookup_hashes.repartition(
        warehouse.layout(PROJECT_KEYS.name).buckets, "key_hash"
    )
    return PROJECT_KEYS.read(warehouse).join(
        partitioned_hashes, "key_hash", "left_semi"
    )


def with_known_key(rows: DataFrame, members: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply ``keys.with_known_key`` to two materialized tables. The result can be reused without another shuffle."""
    keyed = keys.with_known_key(rows, members)
    return keyed if is_auto_broadcast(members) else scratch.keep(keyed)

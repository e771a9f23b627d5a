"""Correction feeds: sparse patches to stored facts, and requests to reassign facts to another project.

An empty cell in a correction means "no change", so zero must be preserved as a value.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotledger.feeds import market, sectors
from lotledger.feeds.spec import Feed, Field, Lookup, fields
from lotledger.functions.parsing import number
from lotledger.functions.text import clean, label, title_case

PATCH_TEXT_COLUMNS = ("form", "project_status")


def _clean_patch_text(cell: Column) -> Column:
    return title_case(F.replace(clean(cell, keep_zero=True), lit(",")))


_PROJECT_FIELDS = (
    market.DATE_KEY,
    Field("sub_project_name", partial(label, keep_zero=True)),
)
_LOCATION_LOOKUPS = (market.PROJECT_CITY, market.PROJECT_DISTRICT)
_GRADE = replace(market.GRADE, blocking=True)
_PARK_SUB_TYPE = Lookup(
    "project_sub_type",
    "Sub_Type",
    "sub_project_type",
    sectors=(sectors.INDUSTRIAL_PARK.name,),
)

PATCHES = Feed(
    "patches",
    file_feeds=("UPDATE",),
    table="change_log",
    rows_table="patch_rows",
    fields=(
        *_PROJECT_FIELDS,
        *fields(_clean_patch_text, *PATCH_TEXT_COLUMNS),
        *market.build_measure_fields(sectors.SECTORS, partial(number, keep_zero=True)),
    ),
    lookups=(*_LOCATION_LOOKUPS, _GRADE, market.PROJECT_TYPE, _PARK_SUB_TYPE),
    keeps_other_cells=False,
    zero_is_value=True,
    partition_by=("sector",),
)

# These columns identify the stored project; the matching ``new_<column>`` columns identify the target project.
KEY_CHANGE_COLUMNS = (
    "sub_project_name",
    "project_city_name",
    "project_district_name",
    "grade",
    "sub_project_type",
)

KEY_CHANGES = Feed(
    "key_changes",
    file_feeds=("REKEY",),
    table="key_crosswalk",
    rows_table="patch_rows",
    fields=(
        *_PROJECT_FIELDS,
        *fields(label, *(f"new_{column}" for column in KEY_CHANGE_COLUMNS)),
    ),
    lookups=(
        *_LOCATION_LOOKUPS,
        replace(_GRADE, default=None),
        replace(
            market.PROJECT_TYPE,
            blocking=True,
            sectors=(sectors.RETAIL.name, sectors.VLTH.name),
        ),
        _PARK_SUB_TYPE,
    ),
    keeps_other_cells=False,
    zero_is_value=True,
)

"""Market feeds, which are validated per file and stored as versions. Column names match the templates."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column

from lotledger.feeds import sectors
from lotledger.feeds.spec import (
    ControlTotalSpec,
    Feed,
    Field,
    ProjectKeyMode,
    Lookup,
    TemplateVariant,
    fields,
)
from lotledger.functions.parsing import date_key, integer, iso_date, number
from lotledger.functions.text import accented_label, address, label, title_case
from lotledger.tables import FACTS

NO_INFORMATION = "No Information"
UNRATED = "Unrated"

# The old apartment template used "nfa" for net saleable area, and "gfa" or "cfa" for net floor area.
OLD_TEMPLATE = TemplateVariant(
    "old_template",
    sector=sectors.APARTMENT.name,
    markers=("area_gfa_max", "area_gfa_min"),
    moved={
        "area_nsa_min": "area_nfa_min",
        "area_nsa_max": "area_nfa_max",
        "area_nfa_min": "area_gfa_min",
        "area_nfa_max": "area_gfa_max",
        "nsa_primary_price": "nfa_primary_price",
        "nfa_primary_price": "cfa_primary_price",
        "nsa_secondary_price": "nfa_secondary_price",
        "nfa_secondary_price": "cfa_secondary_price",
    },
)
# Branded villas are surveyed in separate files, which may reference only branded projects.
BRANDED = TemplateVariant(
    "branded", sector=sectors.VLTH.name, markers=("branded_flag",)
)

DATE_KEY = Field("date_key", date_key)
CITY = Lookup("city", "City")
DISTRICT = Lookup("district", "District")
PROJECT_CITY = replace(CITY, column="project_city_name")
PROJECT_DISTRICT = replace(DISTRICT, column="project_district_name")
DEVELOPER = Lookup("developer", "Developer", blank_reads=NO_INFORMATION)
GRADE = Lookup(
    "grade",
    "Grade",
    blocking=False,
    default=UNRATED,
    sectors=sectors.GRADED_SECTOR_NAMES,
)
PROJECT_TYPE = Lookup(
    "project_type",
    "Type",
    "sub_project_type",
    blocking=False,
    sectors=sectors.TYPED_SECTOR_NAMES,
)
PARK_TYPE = Lookup("project_type", "Type", blocking=False)

_PROJECT_NAMES = fields(label, "project_name", "sub_project_name")
_PROJECT_FIELDS = (
    DATE_KEY,
    *_PROJECT_NAMES,
    Field("form", accented_label),
    Field("launch_year", integer),
    *fields(number, "latitude", "longtitude"),
)
_PARK_FALLBACKS = {
    "project_name": "sub_project_name",
    "project_sub_type": "project_type",
}


def build_measure_fields(
    sector_specs: Sequence[sectors.Sector], parser: Callable[[Column], Column]
) -> tuple[Field, ...]:
    """Build one field per measure of the given sectors. Each is stored only for the sectors that define it."""
    sectors_by_measure = defaultdict(tuple)
    for sector in sector_specs:
        for name in (*sector.measures, *sector.details):
            sectors_by_measure[name] += (sector.name,)
    return tuple(
        Field(name, parser, optional=name not in sectors.MEASURES, sectors=names)
        for name, names in sectors_by_measure.items()
    )


MAIN_SECTOR = Feed(
    "main_sector",
    file_feeds=sectors.MAIN_SECTOR_NAMES,
    table=FACTS,
    rows_table="survey_rows",
    fields=(
        *_PROJECT_FIELDS,
        Field("sub_project_type", accented_label),
        *fields(
            label,
            "project_phase",
            "constructor",
            "operator",
            "construction_status",
            "brand",
            optional=True,
        ),
        Field("branded_flag", integer, optional=True),
        *build_measure_fields(sectors.MAIN_SECTORS, number),
    ),
    lookups=(
        PROJECT_CITY,
        PROJECT_DISTRICT,
        Lookup("status", "Status", "project_status"),
        DEVELOPER,
        GRADE,
        PROJECT_TYPE,
    ),
    variants=(OLD_TEMPLATE, BRANDED),
    fallbacks={"project_name": "sub_project_name"},
    duplicate_key=(
        "date_key",
        "project_city_name",
        "project_district_name",
        "sub_project_name",
    ),
    dropped=("sector",),
    keys=ProjectKeyMode.ADD_UNKNOWN,
    control=ControlTotalSpec(totals=True),
    partition_by=("sector",),
)

INDUSTRIAL_PARK = Feed(
    "industrial_park",
    file_feeds=("IP",),
    table=FACTS,
    fields=(
        *_PROJECT_FIELDS,
        *fields(
            label,
            "phase",
            "zone",
            "developer_nationality",
            "target_industry",
            optional=True,
        ),
        *fields(number, *sectors.INDUSTRIAL_PARK.measures),
        *fields(number, *sectors.INDUSTRIAL_PARK.details, optional=True),
    ),
    lookups=(
        CITY,
        DISTRICT,
        Lookup("status", "Status"),
        Lookup("project_sub_type", "Sub_Type"),
        replace(DEVELOPER, column="developer_name"),
        PARK_TYPE,
    ),
    fallbacks=_PARK_FALLBACKS,
    duplicate_key=("date_key", "sub_project_name"),
    keys=ProjectKeyMode.ADD_UNKNOWN,
    control=ControlTotalSpec(counted="sub_project_name", read_back=True),
    partition_by=("sector",),
)

TENANT = Feed(
    "tenant",
    file_feeds=("TENANT",),
    table="park_tenants",
    fields=(
        DATE_KEY,
        *_PROJECT_NAMES,
        *fields(
            label,
            "project_sub_type",
            "tenant_name_vn",
            "tenant_name_eng",
            "industry_lv1",
        ),
        *fields(
            label,
            "slot",
            "industry_lv2",
            "industry_lv3",
            "industry_lv4",
            "industry_lv5",
            optional=True,
        ),
        *fields(number, "acquired_area", "tenant_latitude", "tenant_longtitude"),
    ),
    lookups=(
        CITY,
        DISTRICT,
        PARK_TYPE,
        Lookup("nationality", "Country", blocking=False),
    ),
    fallbacks=_PARK_FALLBACKS,
    duplicate_key=("date_key", "sub_project_name", "tenant_name_vn"),
    dropped=("ip_tenant_key", "is_new"),
    control=ControlTotalSpec(counted="sub_project_name"),
)

PRODUCT_MIX = Feed(
    "product_mix",
    file_feeds=("PM",),
    table="product_mix",
    fields=(
        DATE_KEY,
        *_PROJECT_NAMES,
        Field("product_code", accented_label),
        *fields(number, "gfa", "nsa", "la", "discount", "primary_price_gfa"),
        *fields(
            number,
            "balcony_gfa",
            "pool_gfa",
            "garden_gfa",
            "incentive",
            "rent",
            "secondary_price_gfa",
            "primary_price_nsa",
            "secondary_price_nsa",
            "primary_price_la",
            "secondary_price_la",
            optional=True,
        ),
        # The older template lists unit types rather than individual units.
        *fields(label, "mix_name", "sub_project_type", optional=True),
        *fields(
            number,
            "total_supply",
            "area_nfa_min",
            "area_nfa_max",
            "area_nsa_min",
            "area_nsa_max",
            "nfa_primary_price",
            "nsa_primary_price",
            "nsa_secondary_price",
            "nfa_secondary_price",
            "la_min",
            "la_max",
            "gfa_min",
            "gfa_max",
            "la_primary_price",
            "gfa_primary_price",
            "la_secondary_price",
            "gfa_secondary_price",
            optional=True,
        ),
    ),
    lookups=(PROJECT_CITY, PROJECT_DISTRICT, GRADE),
    fallbacks={"project_name": "sub_project_name"},
    duplicate_key=(
        "date_key",
        "project_city_name",
        "project_district_name",
        "product_code",
    ),
    dropped=("sector",),
    required_sectors=(sectors.APARTMENT.name, sectors.VLTH.name),
    keys=ProjectKeyMode.REJECT_UNKNOWN,
    control=ControlTotalSpec(counted="sub_project_name"),
    partition_by=("sector",),
)

MACRO = Feed(
    "macro",
    file_feeds=("MACRO",),
    table="macro_indicators",
    fields=(
        DATE_KEY,
        *fields(label, "district", "attribute_lv1", "attribute_lv2", "indicator_unit"),
        Field("indicator_value", number, "value"),
        Field("source_name", label, "source"),
        Field("input_date", iso_date),
    ),
    lookups=(CITY, Lookup("indicator", "Indicator")),
    control=ControlTotalSpec(counted="indicator"),
)

COMMENTARY = Feed(
    "commentary",
    file_feeds=("COMMENTARY",),
    table="commentaries",
    fields=(DATE_KEY, Field("commentary_image", address)),
    lookups=(CITY,),
    dated_by_name=True,
)

FOREIGN_INVESTMENT = Feed(
    "fdi",
    file_feeds=("FDI",),
    table="foreign_investments",
    fields=(
        DATE_KEY,
        *fields(label, "project_name", "investor_name", "project_objective"),
        *fields(
            label,
            "business_name",
            "investor_address",
            "unit",
            "investor_name_domestic",
            "scale",
            "duration",
            "project_implement_location",
            "headquarters_address",
            "capital_contribute_progress",
            "implement_progress",
            "business_representative",
            optional=True,
        ),
        *fields(number, "registered_fdi", "additional_fdi"),
        *fields(iso_date, "registered_date", "additional_fdi_date"),
        Field("email", address),
    ),
    lookups=(
        CITY,
        replace(DISTRICT, blank_reads=NO_INFORMATION),
        Lookup("project_name_eng", "Project_Name", "project_name", restyle=title_case),
        Lookup("investor_nationality", "Investor_Nationality"),
        Lookup("industry_lv1", "Industry_Lv1"),
        Lookup("investment_form", "Investment_Form", blocking=False),
    ),
    dated_by_name=True,
    control=ControlTotalSpec(
        counted="project_name",
        by_city=False,
        read_back=True,
        current_per=("file_name", "date_key"),
    ),
)

INFRASTRUCTURE = Feed(
    "infrastructure",
    file_feeds=("INFRA",),
    table="public_works",
    fields=(
        DATE_KEY,
        Field("work_name", label, "infratructure_project"),
        Field("region_name", label, "region"),
        Field("source_link", address),
    ),
    lookups=(
        CITY,
        DISTRICT,
        Lookup("infrastructure_level_1", "Infrastructure_Level_1"),
        Lookup("infrastructure_level_2", "Infrastructure_Level_2"),
    ),
    dated_by_name=True,
    control=ControlTotalSpec(counted="work_name"),
)

# Feeds included in a full load. Each file matches at most one of them.
STANDARD_FEEDS = (
    MAIN_SECTOR,
    INDUSTRIAL_PARK,
    TENANT,
    PRODUCT_MIX,
    MACRO,
    COMMENTARY,
    FOREIGN_INVESTMENT,
    INFRASTRUCTURE,
)


def single_period(feed: Feed) -> Feed:
    """Return a variant of ``feed`` for files that each cover a single quarter, given in the file name.

    If the feed checks for duplicates, the project name alone must be unique. Developers skip the dictionary lookup.
    """
    developer_lookups = [
        lookup for lookup in feed.lookups if lookup.domain == DEVELOPER.domain
    ]
    return replace(
        feed,
        name=f"{feed.name}_single_period",
        fields=(
            *feed.fields,
            *(Field(lookup.name, label, lookup.source) for lookup in developer_lookups),
        ),
        lookups=tuple(
            lookup for lookup in feed.lookups if lookup not in developer_lookups
        ),
        duplicate_key=("sub_project_name",) if feed.duplicate_key else (),
        dated_by_name=True,
    )


SINGLE_PERIOD_FEEDS = tuple(map(single_period, (MAIN_SECTOR, INDUSTRIAL_PARK, MACRO)))

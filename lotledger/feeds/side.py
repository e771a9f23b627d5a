"""Feeds for the side tables: reference data that is stored without validation."""

from pyspark.sql import Column

from lotledger.feeds.spec import Feed, Field, fields
from lotledger.functions.file_names import token
from lotledger.functions.parsing import number
from lotledger.functions.text import accented_label, label


def _passthrough(cell: Column) -> Column:
    return cell


def _is_retailer_input() -> Column:
    return token("file_name", 4).eqNullSafe("RetailerInput")


_DISTRICT_FIELDS = (*fields(label, "province", "district"), Field("residents", number))
_SHOP_FIELDS = (
    *fields(accented_label, "shop_name", "street"),
    Field("asking_rent", number),
)

COMMUNES = Feed(
    "commune", ("COMMUNE",), table="commune", fields=(*_DISTRICT_FIELDS, Field("ward"))
)
DISTRICTS = Feed("district", ("DISTRICT",), table="district", fields=_DISTRICT_FIELDS)
# Route points have no fixed schema, so all raw cell values are stored in ``other_cells``.
ROUTE_POINTS = Feed("infrastructure_map", ("INFRAMAP",), table="infrastructure_map")
RETAILER_INPUT = Feed(
    "retailer_input",
    ("SHOPS",),
    table="retailer_input",
    claims=_is_retailer_input,
    fields=(*_SHOP_FIELDS, *fields(accented_label, "contact_number", "note")),
)
STREET_RETAIL = Feed(
    "street_retail",
    ("SHOPS",),
    table="street_retail",
    claims=lambda: ~_is_retailer_input(),
    fields=(*_SHOP_FIELDS, *fields(label, "contact_number", "note")),
)
SCHOOLS = Feed(
    "schools",
    ("EDUCATION",),
    table="schools",
    fields=fields(label, "school_name", "location"),
    replaces=True,
)
CASE_STUDY = Feed(
    "case_study",
    ("CASESTUDY",),
    table="case_study",
    fields=fields(_passthrough, "site_name", "note"),
    replaces=True,
)
# Manually maintained change logs for industrial parks, with no fixed schema.
MANUAL_CHANGES = Feed("manual_change_log", ("CHANGELOG",), table="manual_change_log")

SIDE_FEEDS = (
    COMMUNES,
    DISTRICTS,
    ROUTE_POINTS,
    RETAILER_INPUT,
    STREET_RETAIL,
    SCHOOLS,
    CASE_STUDY,
)

"""Market sectors and their measures.

``nla`` is net lettable area, ``la`` is land area, and ``nsa``, ``nfa``, ``gfa`` and ``cfa`` are types of floor area.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Sector:
    """Definition of a market sector.

    Attributes:
        stock, taken, price: the measure columns for supply, leased or sold quantity, and price.
        project_class: the attribute that distinguishes projects with the same name and location.
        others: the sector's remaining standard measures.
        controls: the measures used as control totals when auditing a load.
        details: additional measures found only in the extended templates.
    """

    name: str
    stock: str
    taken: str
    price: str
    project_class: str
    others: tuple[str, ...] = ()
    controls: tuple[str, ...] = ()
    details: tuple[str, ...] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        return (self.stock, self.taken, self.price, *self.others)


_LEASING_CONTROL_MEASURES = ("stock", "taken", "new_supply")
_SALES_CONTROL_MEASURES = ("stock", "taken", "available_units", "quarterly_sales")

# Measure names are the lowercased column names from each sector's spreadsheet template.
RETAIL = Sector(
    "RETAIL",
    stock="nla",
    taken="leased_area",
    price="avg_gross_rent",
    project_class="project_type",
    others=("vacant_area", "new_supply"),
    controls=_LEASING_CONTROL_MEASURES,
    details=("service_charge", "gfa", "number_of_floors"),
)
OFFICE = Sector(
    "OFFICE",
    stock="nla",
    taken="leased_area_end_of_q",
    price="avg_gross_rent",
    project_class="grade",
    others=("vacant_area", "new_supply"),
    controls=_LEASING_CONTROL_MEASURES,
    details=("gross_office_area", "efficiency", "average_price", "avg_net_rent"),
)
HOTEL = Sector(
    "HOTEL",
    stock="total_supply",
    taken="leased_rooms",
    price="avg_room_price",
    project_class="grade",
    others=("occupancy", "new_supply"),
    controls=_LEASING_CONTROL_MEASURES,
    details=("land_area", "service_charge", "quoted_room_rate"),
)
SERVICED_APARTMENT = Sector(
    "SERVICED_APARTMENT",
    stock="total_supply",
    taken="leased_units",
    price="avg_rent",
    project_class="grade",
    others=("new_supply",),
    controls=_LEASING_CONTROL_MEASURES,
    details=(
        "launch_units",
        "net_lettable",
        "rev_pau",
        "rev_pau_m2",
        "rent_per_unit",
        "avg_unit_size",
        "vacant_units",
    ),
)
APARTMENT = Sector(
    "APARTMENT",
    stock="total_launched_units",
    taken="total_sold_units",
    price="nfa_primary_price",
    project_class="grade",
    others=("total_supply", "available_units", "quarterly_sales", "nsa_primary_price"),
    controls=_SALES_CONTROL_MEASURES,
    details=(
        "land_area",
        "min_size_area",
        "max_size_area",
        "secondary_supply",
        "newly_launch",
        "sold_units_end_of_q",
        "area_nsa_max",
        "area_nsa_min",
        "area_nfa_max",
        "area_nfa_min",
        "nsa_secondary_price",
        "nfa_secondary_price",
        "quarterly_sales_new_supply",
        "remaining_supply",
        "avg_asking_rent",
        "avg_unit_rent",
        "avg_primary_price",
        "unit_secondary_price",
        "avg_secondary_price",
    ),
)
VLTH = Sector(
    "VLTH",
    stock="total_launched_units",
    taken="total_sold_units",
    price="la_primary_price",
    project_class="project_type",
    others=("total_supply", "available_units", "quarterly_sales", "unit_primary_price"),
    controls=_SALES_CONTROL_MEASURES,
    details=(
        "land_area",
        "newly_launch",
        "sold_units_end_of_q",
        "remaining_supply",
        "la_secondary_price",
        "unit_secondary_price",
        "quarterly_sales_new_supply",
        "gfa_primary_price",
        "gfa_secondary_price",
    ),
)
INDUSTRIAL_PARK = Sector(
    "IP",
    stock="land_leaseable_land_area",
    taken="land_leased_land_area",
    price="land_avg_rent_actual",
    project_class="project_sub_type",
    details=(
        "lu_residental",
        "lu_administration",
        "lu_green_water",
        "lu_transportation",
        "lu_infra",
        "lu_commercial",
        "lu_factory_building",
        "lu_warehouse",
        "lu_other",
        "project_land_area",
        "land_available_land_area",
        "rb_land_area",
        "rb_total_gfa",
        "rb_nla",
        "rb_leased_area",
        "land_avg_rent_primary_price",
        "land_avg_rent_secondary_price",
        "land_avg_rent_last_transaction",
        "rb_avg_rent_primary_price",
        "rb_avg_rent_secondary_price",
        "rb_avg_rent_actual",
        "rb_avg_rent_last_transaction",
    ),
)

MAIN_SECTORS = (RETAIL, OFFICE, HOTEL, SERVICED_APARTMENT, APARTMENT, VLTH)
SECTORS = (*MAIN_SECTORS, INDUSTRIAL_PARK)

MAIN_SECTOR_NAMES = tuple(sector.name for sector in MAIN_SECTORS)
GRADED_SECTOR_NAMES = tuple(
    sector.name for sector in SECTORS if sector.project_class == "grade"
)
TYPED_SECTOR_NAMES = (RETAIL.name, APARTMENT.name, VLTH.name)

# Standard measures, in fact table column order.
MAIN_MEASURES = (
    "nla",
    "leased_area",
    "vacant_area",
    "avg_gross_rent",
    "new_supply",
    "leased_area_end_of_q",
    "total_supply",
    "leased_rooms",
    "occupancy",
    "avg_room_price",
    "leased_units",
    "avg_rent",
    "total_launched_units",
    "total_sold_units",
    "available_units",
    "quarterly_sales",
    "nsa_primary_price",
    "nfa_primary_price",
    "la_primary_price",
    "unit_primary_price",
)
MEASURES = (*MAIN_MEASURES, *INDUSTRIAL_PARK.measures)
CONTROL_MEASURES = tuple(
    dict.fromkeys(name for sector in SECTORS for name in sector.controls)
)

"""Names by which plain SQL reaches the warehouse: ``SELECT sum(nla) FROM office_current``.

They are views in the session's catalog, so nothing is copied and no server is needed. A view shows only committed
parts, and is defined anew after every commit that this application makes to a table behind it.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger import tables
from lotledger.feeds import market, sectors
from lotledger.feeds.spec import Feed
from lotledger.plans.history import History
from lotledger.session import run_concurrently
from lotledger.sinks.warehouse import Warehouse

# Each sector and feed view includes all versions; the view with this suffix includes only current versions.
CURRENT_SUFFIX = "_current"
SECTOR_VIEWS = {
    "retail": sectors.RETAIL,
    "office": sectors.OFFICE,
    "hotel": sectors.HOTEL,
    "serviced_apartment": sectors.SERVICED_APARTMENT,
    "apt": sectors.APARTMENT,
    "vlth": sectors.VLTH,
    "industrial_park": sectors.INDUSTRIAL_PARK,
}
FEED_VIEWS = {
    "industrial_park_tenant": market.TENANT,
    "product_mix": market.PRODUCT_MIX,
    "macro": market.MACRO,
    "fdi": market.FOREIGN_INVESTMENT,
    "infrastructure": market.INFRASTRUCTURE,
}
TABLE_VIEWS = {
    "calendar": tables.CALENDAR,
    "dictionary": tables.DICTIONARY,
    "news": tables.NEWS,
}

Views = dict[str, DataFrame]


def register_views(
    warehouse: Warehouse, feeds: Mapping[str, Feed] = FEED_VIEWS
) -> list[str]:
    """Register temporary views for existing tables, refresh them on commit, and return the view names.

    No data is written, so this is safe to call from any session at any time. Call it again to pick up commits from
    other applications. A session exposes one warehouse at a time.

    Args:
        feeds: mapping of view name to feed, for feeds that have their own tables.
    """
    warehouse.follow(partial(_create_views, warehouse, feeds))
    return _create_views(warehouse, feeds)


def _create_views(
    warehouse: Warehouse,
    feeds: Mapping[str, Feed],
    changed: Collection[str] | None = None,
) -> list[str]:
    affected = warehouse if changed is None else changed
    builders = [
        build
        for sources, build in _get_view_builders(feeds)
        if any(table in affected for table in sources)
    ]
    view_groups = run_concurrently(
        warehouse.spark, *(partial(build, warehouse) for build in builders)
    )
    views = {name: df for group in view_groups for name, df in group.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _get_view_builders(
    feeds: Mapping[str, Feed],
) -> Iterable[tuple[list[str], Callable[[Warehouse], Views]]]:
    """Yield a (source tables, builder function) pair for each group of views."""
    yield [tables.FACTS], _build_sector_views
    yield [tables.PROJECTS], _build_project_views
    for name, feed in feeds.items():
        yield [tables.FEED_FACTS, feed.table], partial(_build_feed_views, name, feed)
    for name, table in TABLE_VIEWS.items():
        yield [table], partial(_build_table_view, name, table)


def _build_history_views(history: History) -> Views:
    return {
        "": history.rows(),
        CURRENT_SUFFIX: history.rows_of(history.current_versions()),
    }


def _build_sector_views(warehouse: Warehouse) -> Views:
    return {
        name + suffix: df.filter(col("sector") == sector.name)
        for suffix, df in _build_history_views(History(warehouse)).items()
        for name, sector in SECTOR_VIEWS.items()
    }


def _build_feed_views(name: str, feed: Feed, warehouse: Warehouse) -> Views:
    return {
        name + suffix: df
        for suffix, df in _build_history_views(History.of(feed, warehouse)).items()
    }


def _build_project_views(warehouse: Warehouse) -> Views:
    projects = warehouse.read(tables.PROJECTS)
    is_park = col("sector").eqNullSafe(sectors.INDUSTRIAL_PARK.name)
    return {
        "industrial_park_project": projects.filter(is_park),
        "main_sector_project": projects.filter(~is_park),
    }


def _build_table_view(name: str, table: str, warehouse: Warehouse) -> Views:
    return {name: warehouse.read(table)}

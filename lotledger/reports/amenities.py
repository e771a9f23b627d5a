"""Proximity of each project to schools and route points."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from lotledger.columns import ROW_KEY
from lotledger.feeds import side
from lotledger.feeds.spec import Feed
from lotledger.operators import cells
from lotledger.operators.nearest import join_nearest_places
from lotledger.sinks.scratch import Scratch
from lotledger.sources.inbox import Inbox

AMENITIES = {"school": side.SCHOOLS, "route_point": side.ROUTE_POINTS}


def find_nearest_amenities(
    projects: DataFrame,
    inbox: Inbox,
    scratch: Scratch,
    feeds_by_kind: Mapping[str, Feed] = AMENITIES,
) -> DataFrame:
    """Return the source file and row of the nearest amenity per project and ``kind``, across all the feed's files.

    The file, row and ``distance_km`` are null if the project has no coordinates or there is no amenity of that kind.
    Ties are broken by lowest file ID, then lowest row number.
    """
    kind = coalesce(
        *(
            when(col("feed").isin(*feed.file_feeds), name)
            for name, feed in feeds_by_kind.items()
        )
    )
    map_files_df = cells.detect_coordinate_columns(
        inbox.files_of(*feeds_by_kind.values()).select(
            "file_id", "column_names", "feed"
        )
    )
    coordinates_df = cells.with_coordinates(inbox.sheets("sheet_rows", map_files_df))
    amenities_df = coordinates_df.select(
        kind.alias("kind"), "latitude", "longitude", *ROW_KEY
    )
    project_locations_df = projects.select(
        "project_key",
        explode(lit(list(feeds_by_kind))).alias("kind"),
        "latitude",
        col("longtitude").alias("longitude"),
    )
    return join_nearest_places(
        project_locations_df, amenities_df, ROW_KEY, scratch
    ).select("project_key", "kind", *ROW_KEY, "distance_km")

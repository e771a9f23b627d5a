"""Extract metadata from file names of the form ``FEED_area_yyyyMMdd.ext``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    lower,
    split,
    substring_index,
    try_element_at,
    upper,
    when,
)

# Feed name abbreviations used in file names.
FEED_ABBREVIATIONS = {"APT": "APARTMENT", "SA": "SERVICED_APARTMENT"}
# Multi-sector feeds, whose second file name token is the sector.
FEEDS_WITH_SECTOR_TOKEN = ("PM", "UPDATE", "REKEY")


def stem(base_name: Column | str) -> Column:
    """Return the name before the first dot. Files with the same stem are versions of the same file."""
    return substring_index(base_name, ".", 1)


def extension(base_name: Column | str) -> Column:
    """Return the lowercased text after the last dot, or null if there is no dot."""
    return when(
        contains(base_name, lit(".")), lower(substring_index(base_name, ".", -1))
    )


def token(file_name: Column | str, position: int) -> Column:
    """Return the stem's token at 1-based ``position`` (negative counts from the end), or null if out of range."""
    return try_element_at(split(file_name, "_"), lit(position))


def _parse_feed_token(file_name: Column | str, position: int) -> Column:
    feed_token = upper(token(file_name, position))
    feed_name = when(
        (feed_token == "IP") & (upper(token(file_name, position + 1)) == "TENANT"),
        "TENANT",
    )
    for abbreviation, full_name in FEED_ABBREVIATIONS.items():
        feed_name = feed_name.when(feed_token == abbreviation, full_name)
    return feed_name.otherwise(feed_token)


def feed(file_name: Column | str) -> Column:
    """Extract the feed name from the stem's first token: ``Apt_X_20230331`` gives ``APARTMENT``."""
    return _parse_feed_token(file_name, 1)


def sector(file_name: Column | str) -> Column:
    """Extract the market sector: ``PM_APT_X_20230331`` gives ``APARTMENT``."""
    has_sector_token = upper(token(file_name, 1)).isin(*FEEDS_WITH_SECTOR_TOKEN)
    return when(has_sector_token, _parse_feed_token(file_name, 2)).otherwise(
        feed(file_name)
    )


def area(file_name: Column | str) -> Column:
    """Extract the survey area from the stem's second-to-last token."""
    return token(file_name, -2)


def name_date(file_name: Column | str) -> Column:
    """Parse the stem's last token as a date key, or return null if it is not eight digits."""
    last_token = substring_index(file_name, "_", -1)
    return when(last_token.rlike(r"^[0-9]{8}\z"), last_token.try_cast("bigint"))

"""Per-site configuration for parsing stored web pages. Add a ``NewsSite`` to support another site."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, trim

from lotledger.sources.markup import ListingLayout


@dataclass(frozen=True)
class NewsSite:
    """Parsing rules for a news site. ``read_time`` extracts the publication time from surrounding text as a string."""

    host: str
    layout: ListingLayout
    read_time: Callable[[Column], Column] = lambda text: text


def first_day_and_time(text: Column) -> Column:
    """Extract the first substring in ``dd/MM/yyyy HH:mm`` format."""
    return regexp_extract(text, r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", 0)


def without_words(text: Column) -> Column:
    """Remove all characters except digits, commas, spaces, colons and slashes, then trim the result."""
    return trim(regexp_replace(text, r"[^0-9, :/]", ""))


NEWS_SITES = (
    NewsSite(
        "wire.example",
        ListingLayout("div.item", "span.time", "p.sapo", title_attribute="title"),
    ),
    NewsSite(
        "ledger.example", ListingLayout("article", "time", "p.lead"), without_words
    ),
    NewsSite(
        "estate.example",
        ListingLayout("li.card", "span.date", "div.info"),
        first_day_and_time,
    ),
)
ADVERTISING_LINKS = ("https://ads.example/",)
SHOP_HOST = "shops.example"
MAP_LINK_PREFIX = "https://maps.example/"

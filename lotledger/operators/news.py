"""Convert listing page records to articles and deduplicate them against stored articles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from lotledger.feeds.sites import NewsSite
from lotledger.functions.text import label, match_form
from lotledger.operators.joins import join_null_safe, first_per_group

CRAWL_ORDER = ("crawl_time", "page_id", "block_no")
ARTICLE_COLUMNS = (
    "link",
    "title",
    "topic",
    "news_time",
    "crawl_time",
    "short_description",
    "page_position",
)


def first_sightings(
    records: DataFrame, sites: Sequence[NewsSite], blocked_links: Sequence[str]
) -> DataFrame:
    """Return the first record per link with its ``news_time``, excluding links containing any of ``blocked_links``."""
    return with_news_time(
        first_per_group(
            exclude_blocked_links(records, blocked_links), ["link"], CRAWL_ORDER
        ),
        sites,
    )


def exclude_blocked_links(
    records: DataFrame, blocked_links: Sequence[str]
) -> DataFrame:
    """Filter out records whose link contains any of ``blocked_links``."""
    for blocked_link in blocked_links:
        records = records.filter(~col("link").contains(blocked_link))
    return records


def with_news_time(records: DataFrame, sites: Sequence[NewsSite]) -> DataFrame:
    """Replace ``time_text`` with ``news_time``, using the parser for each record's site."""
    parsed_times = [
        when(col("host") == site.host, site.read_time(col("time_text")))
        for site in sites
    ]
    return records.withColumn(
        "news_time", nullif(coalesce(*parsed_times), lit(""))
    ).drop("time_text")


def to_articles(records: DataFrame) -> DataFrame:
    """Convert records to articles, normalizing text with ``label``. Links are left unchanged so they stay valid."""
    renamed_df = records.withColumnRenamed("summary", "short_description")
    return renamed_df.withColumns(
        {
            name: label(name)
            for name in ARTICLE_COLUMNS
            if name not in ("link", "crawl_time")
        }
    )


def exclude_existing_rows(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``history``, using a null-safe anti join. ``df`` is evaluated twice.

    ``history`` is first semi-joined to the incoming keys, so that a small batch scans it without shuffling it.
    """
    existing_keys = join_null_safe(
        history.select(key), df.select(key).distinct(), key, "left_semi"
    ).distinct()
    return join_null_safe(df, existing_keys, key, "left_anti")


def unseen_articles(articles: DataFrame, stored_articles: DataFrame) -> DataFrame:
    """Return articles whose link and title are both new. Null titles are treated as equal."""
    title_key = {"_title": match_form("title")}
    new_links = exclude_existing_rows(
        articles.withColumns(title_key), stored_articles, "link"
    )
    return exclude_existing_rows(
        new_links, stored_articles.withColumns(title_key), "_title"
    ).drop("_title")


def deduplicate_by_title(articles: DataFrame) -> DataFrame:
    """Keep the earliest crawled article for each normalized title, regardless of link."""
    return first_per_group(
        articles.withColumn("_title", match_form("title")), ["_title"], CRAWL_ORDER
    ).drop("_title")

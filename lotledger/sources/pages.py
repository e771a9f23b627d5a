"""Extract records from stored web pages. A separate crawler fetches the pages; this module reads its output table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, when

from lotledger.feeds.sites import NewsSite
from lotledger.functions.text import tidy
from lotledger.operators.sizing import repartition_if_small
from lotledger.sources import markup
from lotledger.sources.expand import expand_rows

_TEXT_COLUMNS = ("link", "title", "time_text", "summary", "page_position", "topic")


def extract_host(url: Column | str) -> Column:
    """Extract the host from an absolute URL."""
    return regexp_extract(
        url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1
    )


def extract_articles(pages: DataFrame, sites: Sequence[NewsSite]) -> DataFrame:
    """Return one record per linked block on the given sites' listing pages, skipping other hosts and empty pages."""
    layouts = {site.host: site.layout for site in sites}

    def parse_page(page_id: int, crawl_time, host: str, html: str) -> Iterator[tuple]:
        return (
            (page_id, crawl_time, host, *block)
            for block in markup.parse_listing_blocks(html, layouts[host])
        )

    listings = repartition_if_small(pages, "page_id").select(
        "page_id", "crawl_time", extract_host("url").alias("host"), "html"
    )
    schema = f"page_id bigint, crawl_time timestamp_ntz, host string, block_no int, {' string, '.join(_TEXT_COLUMNS)} string"
    records = expand_rows(
        listings.filter(col("host").isin(*layouts)).dropna(subset="html"),
        parse_page,
        schema,
        markup,
    )

    cleaned = records.withColumns({name: tidy(name) for name in _TEXT_COLUMNS}).dropna(
        subset="link"
    )
    link = col("link")
    absolute_url = when(
        link.startswith("/"), concat(lit("https://"), "host", link)
    ).otherwise(link)
    return cleaned.withColumn("link", absolute_url)


def extract_links(pages: DataFrame, host: str, link_prefix: str) -> DataFrame:
    """Return the first ``link`` with the given prefix, or null, for each page of a host. Links are not followed."""

    def parse_page(page_id: int, url: str, html: str | None) -> list[tuple]:
        return [
            (page_id, url, markup.find_first_link(html, link_prefix) if html else None)
        ]

    host_pages = pages.filter(extract_host("url") == host).select(
        "page_id", "url", "html"
    )
    return expand_rows(
        host_pages, parse_page, "page_id bigint, url string, link string", markup
    )

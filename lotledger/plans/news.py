"""Ingest market news from fetched listing pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger import tables
from lotledger.feeds.sites import ADVERTISING_LINKS, NEWS_SITES, NewsSite
from lotledger.operators import news
from lotledger.sinks.warehouse import Run, Warehouse
from lotledger.sources.pages import extract_articles
from lotledger.sources.tables import SCHEMAS

NEWS_STAGING = "news_staging"


def extract_unique_articles(
    pages: DataFrame, sites: Sequence[NewsSite] = NEWS_SITES
) -> DataFrame:
    """Extract articles, excluding advertisements, and deduplicate by link, keeping the first occurrence."""
    return news.first_sightings(
        extract_articles(pages, sites), sites, ADVERTISING_LINKS
    )


def read_articles(warehouse: Warehouse) -> DataFrame:
    """Read the news table, or return an empty DataFrame before the first load."""
    return warehouse.read_or_empty(tables.NEWS, SCHEMAS[tables.NEWS])


def collect_news(
    pages: DataFrame,
    warehouse: Warehouse,
    run: Run,
    sites: Sequence[NewsSite] = NEWS_SITES,
) -> DataFrame:
    """Append the pages' unique articles to the staging table without further transformation, and return them."""
    return warehouse.log(NEWS_STAGING, extract_unique_articles(pages, sites), run)


def load_news(
    pages: DataFrame,
    warehouse: Warehouse,
    run: Run,
    sites: Sequence[NewsSite] = NEWS_SITES,
) -> DataFrame:
    """Stage the pages' articles, then append and return those whose link and title are both new to the news table."""
    staged_articles = news.to_articles(collect_news(pages, warehouse, run, sites))
    new_articles = news.unseen_articles(staged_articles, read_articles(warehouse))
    return warehouse.log(tables.NEWS, new_articles.select(*news.ARTICLE_COLUMNS), run)

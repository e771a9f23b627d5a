"""Queries that extract market news and shop locations from stored web pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotledger import tables
from lotledger.feeds.sites import MAP_LINK_PREFIX, NEWS_SITES, SHOP_HOST
from lotledger.models.topics import classify_articles
from lotledger.plans import news
from lotledger.queries.trial import Sandbox
from lotledger.sources.pages import extract_articles, extract_links

TOPIC_TRAINING_CUTOFF = datetime(2024, 1, 1)

_PAGES_TABLE = "news_pages"


def article_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all article blocks from the stored listing pages, including duplicates and advertisements."""
    return extract_articles(
        Sandbox(spark, data_dir).tables[_PAGES_TABLE], NEWS_SITES
    ).drop("crawl_time", "host")


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the map link from each stored shop page."""
    links_df = extract_links(
        Sandbox(spark, data_dir).tables[_PAGES_TABLE], SHOP_HOST, MAP_LINK_PREFIX
    )
    return links_df.withColumnRenamed("link", "map_link")


def collect_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the earliest record for each article link, excluding advertisements."""
    sandbox = Sandbox(spark, data_dir)
    return news.collect_news(
        sandbox.tables[_PAGES_TABLE], sandbox.warehouse, sandbox.run
    ).select(
        "link",
        "page_id",
        "crawl_time",
        "topic",
        "title",
        "news_time",
        "summary",
        "page_position",
    )


def load_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the collected articles whose link and title are both new."""
    sandbox = Sandbox(spark, data_dir)
    return news.load_news(sandbox.tables[_PAGES_TABLE], sandbox.warehouse, sandbox.run)


def classify_news_topic(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = TOPIC_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a topic for each recent or unlabeled article, using a model trained on older articles."""
    sandbox = Sandbox(spark, data_dir)
    classified_df = classify_articles(
        sandbox.tables[tables.NEWS], training_cutoff, sandbox.scratch
    )
    return classified_df.select(
        "link", "title", "crawl_time", "topic", "predicted_topic"
    )

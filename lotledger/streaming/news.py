"""Deduplicate and append news articles as pages are fetched.

Seen links and titles are keys in Spark's state store, so the cost of a micro-batch does not grow with the news table.
Articles written by other jobs are added to the state once, through a second input stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from lotledger import tables
from lotledger.feeds.sites import ADVERTISING_LINKS, NEWS_SITES, NewsSite
from lotledger.functions.text import match_form
from lotledger.operators import news
from lotledger.operators.joins import union_all
from lotledger.sinks.folders import Location
from lotledger.sinks.scratch import Scratch
from lotledger.sinks.warehouse import Change, Run, Warehouse
from lotledger.sources.pages import extract_articles
from lotledger.streaming.batches import arrivals, progress_folder, start_batches
from lotledger.streaming.state import deduplicate_stream, use_rocksdb_state_store


def stream_news(
    pages: DataFrame,
    warehouse: Warehouse,
    sites: Sequence[NewsSite] = NEWS_SITES,
    name: str = "news",
    every: str | None = None,
) -> StreamingQuery:
    """Append articles from a stream of pages, deduplicated by link and then by title in crawl order.

    Only the first record for a link is considered. The link stays in state even if that record is rejected, so an old
    story republished under a new headline is not stored. Articles written by other jobs, before the stream starts or
    between its micro-batches, count as seen.
    """
    external_articles = _ExternalArticles(warehouse, name)
    with warehouse.change(f"start {name}", Run()) as change:
        external_articles.hand_over(change)

    def deduplicate_by(df: DataFrame, key: str) -> DataFrame:
        """Keep the first row per unseen key. Stored articles have a null crawl order, so they sort first."""
        stored_keys = external_articles.stream.select(key).withColumn(
            "is_stored", lit(True)
        )
        deduplicated = deduplicate_stream(
            union_all([df, stored_keys]), col(key), news.CRAWL_ORDER
        )
        return deduplicated.filter(isnull("is_stored")).drop("is_stored")

    def write_batch(batch: DataFrame, run: Run) -> None:
        with Scratch(warehouse.spark) as scratch:
            # Recompute the batch even if it is already committed, or its keys would be missing from the state store.
            articles = scratch.keep(batch)
            if warehouse.is_done(name, run):
                return
            with warehouse.change(name, run) as change:
                if (
                    newly_committed := external_articles.hand_over(
                        change, stores_news=True
                    )
                ) is not None:
                    articles = news.unseen_articles(articles, newly_committed)
                change.append(tables.NEWS, run.stamp(articles))

    records = news.exclude_blocked_links(
        extract_articles(pages, sites), ADVERTISING_LINKS
    )
    new_links = news.to_articles(
        news.with_news_time(deduplicate_by(records, "link"), sites)
    )
    new_titles = deduplicate_by(
        new_links.withColumn("title_key", match_form("title")), "title_key"
    )
    with use_rocksdb_state_store(warehouse.spark):
        return start_batches(
            new_titles.select(*news.ARTICLE_COLUMNS),
            name,
            warehouse,
            write_batch,
            every,
        )


class _ExternalArticles:
    """Exposes the links and titles of articles written by other jobs as a separate ``stream``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse = warehouse
        self._note = f"{name} knows"
        self._folder = f"{progress_folder(warehouse, name)}-known"
        Location(warehouse.spark, self._folder).make_folder()
        self.stream = arrivals(
            warehouse.spark, self._folder, "link string, title_key string"
        )

    def hand_over(self, change: Change, stores_news: bool = False) -> DataFrame | None:
        """Publish external articles committed since the last call to ``stream`` and return them, if there are any.

        Args:
            stores_news: whether ``change`` writes the stream's own articles, which the next call must skip. Such a
                change fails if another job commits news first, so external articles are never skipped by mistake.
        """
        position = self._warehouse.position()
        parts = self._warehouse.parts(
            tables.NEWS, since=self._warehouse.last_note(self._note)
        )
        change.note(self._note, position + stores_news)
        if not parts:
            return None
        articles = self._warehouse.read(tables.NEWS, parts)
        articles.select("link", match_form("title").alias("title_key")).write.mode(
            "append"
        ).parquet(self._folder)
        return articles

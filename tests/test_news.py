"""Tests for page parsing and article loading. The HTML is synthetic, and some of it is deliberately malformed."""

import html
import re

import pyarrow.parquet as pq
import pytest

from lotledger.feeds.sites import MAP_LINK_PREFIX, NEWS_SITES, SHOP_HOST
from lotledger.plans.news import load_news, extract_unique_articles
from lotledger.queries import news
from lotledger.sinks.warehouse import Warehouse
from lotledger.sources.pages import extract_articles, extract_links
from lotledger.sources.tables import SCHEMAS
from tests.builders import LATER_RUN, RUN, day, table, values
from tests.expected import assert_matches_sql, assert_same_rows, database, statement


def make_pages_df(spark, *pages: tuple[str, str | None]):
    rows = [
        (page_id, f"https://{host}/news", day(page_id), markup)
        for page_id, (host, markup) in enumerate(pages, 1)
    ]
    return table(spark, SCHEMAS["news_pages"], rows)


def make_article_html(link: str, title: str, extra_html: str = "") -> str:
    return f'<article><a href="{link}">{title}</a>{extra_html}</article>'


def test_extract_articles_handles_nesting_scripts_comments_and_unclosed_tags(spark):
    wire_html = """<h1> Real <b>estate</b></h1><script>'<div class="item"><a href="/script">'</script>
        <div class="item-list"><!-- <div class="item"><a href="/comment"></a></div> -->
        <div class="item"><a href=" ">No link</a><a href="/second">Not the first anchor</a></div>
        <DIV class='big item' data-pos="Top"><div class="thumb"><img src=x></div>
          <a title="A &amp; B" href="/a?x=1&amp;y=2">More</a><p class="sapo">Un&nbsp;closed<br>.<p>Next</div>
        <div class="item"><a href="https://other.example/b"></a></div><span class="time">Outside</span></div>"""
    estate_html = '<ul><li class="card"><a href="/c">C</a><li class="card"><a href="/d">D</a><span class=date>Now</span><![x'
    pages_df = make_pages_df(
        spark,
        ("wire.example", wire_html),
        ("estate.example", estate_html),
        ("wire.example", None),
        ("else.example", wire_html),
    )
    articles_df = extract_articles(pages_df, NEWS_SITES).drop("crawl_time", "host")
    assert values(articles_df, *articles_df.columns) == [
        (
            1,
            2,
            "https://wire.example/a?x=1&y=2",
            "A & B",
            None,
            "Un closed.",
            "Top",
            "Real estate",
        ),
        (1, 3, "https://other.example/b", None, None, None, None, "Real estate"),
        (2, 1, "https://estate.example/c", "C", None, None, None, None),
        (2, 2, "https://estate.example/d", "D", "Now", None, None, None),
    ]


@pytest.fixture(scope="module")
def cut_by_pattern(data_dir) -> tuple[list[tuple], list[tuple]]:
    """Extract expected article records and map links from the stored pages using regexes instead of a tokenizer."""
    patterns = {
        "wire.example": (
            r'<div class="item[ "]',
            r'<span class="time">(.*?)</span>',
            r'<p class="sapo">(.*?)</p>',
        ),
        "ledger.example": (
            r"<article",
            r"<time>(.*?)</time>",
            r'<p class="lead">(.*?)</p>',
        ),
        "estate.example": (
            r'<li class="card"',
            r'"meta date">(.*?)</span>',
            r'<div class="info">(.*?)</div>',
        ),
    }

    def extract_first(pattern: str, markup: str) -> str | None:
        match = re.search(pattern, markup, re.DOTALL)
        return (
            match
            and " ".join(
                html.unescape(re.sub(r"<[^>]*>", "", match[match.lastindex])).split()
            )
        ) or None

    records, map_links = [], []
    for page in pq.read_table(f"{data_dir}/news_pages.parquet").to_pylist():
        host = page["url"].split("/")[2]
        markup = re.sub(r"(?s)<script.*?</script>|<!--.*?-->", "", page["html"] or "")
        if host == SHOP_HOST:
            map_links.append(
                (
                    page["page_id"],
                    page["url"],
                    extract_first(r'href="(https://maps\.example/.*?)"', markup),
                )
            )
            continue
        block_pattern, time_pattern, summary_pattern = patterns[host]
        for block_no, block in enumerate(re.split(block_pattern, markup)[1:], start=1):
            link = extract_first(r"""<a [^>]*href=(["'])(.*?)\1""", block)
            title = extract_first(
                (
                    r'<a [^>]*title="(.*?)"'
                    if host == "wire.example"
                    else r"<a .*?>(.*?)</a>"
                ),
                block,
            )
            fields = [
                extract_first(pattern, block)
                for pattern in (time_pattern, summary_pattern, r'data-pos="(.*?)"')
            ]
            if link:
                absolute_url = re.sub("^/", f"https://{host}/", link)
                records.append(
                    (
                        page["page_id"],
                        block_no,
                        absolute_url,
                        title,
                        *fields,
                        extract_first("<h1>(.*?)</h1>", markup),
                    )
                )
    return records, map_links


def test_extraction_matches_regex_reference(spark, data_dir, cut_by_pattern):
    assert_same_rows(news.article_extract(spark, data_dir).collect(), cut_by_pattern[0])
    assert_same_rows(news.link_extract(spark, data_dir).collect(), cut_by_pattern[1])


def test_collect_and_load_news_match_reference_sql(spark, data_dir, cut_by_pattern):
    connection = database(data_dir)
    text_columns = ", ".join(
        f"{name} TEXT"
        for name in ("link", "title", "time_text", "summary", "page_position", "topic")
    )
    connection.execute(
        f"CREATE TABLE page_records (page_id BIGINT, block_no INT, {text_columns})"
    )
    connection.executemany(
        "INSERT INTO page_records VALUES (?, ?, ?, ?, ?, ?, ?, ?)", cut_by_pattern[0]
    )
    connection.execute(
        f"CREATE TABLE first_sightings AS {statement('first_sightings')}"
    )
    assert_matches_sql(
        news.collect_news(spark, data_dir), data_dir, "FROM first_sightings"
    )
    assert_matches_sql(
        news.load_news(spark, data_dir), data_dir, statement("unseen_articles")
    )


def test_extract_links_returns_first_map_link_or_null_per_shop_page(spark):
    shop_html = '<!-- <a href="https://maps.example/old"> --><a href="/hours"></a><a href="https://maps.example/?a&amp;b">'
    pages_df = make_pages_df(
        spark, (SHOP_HOST, shop_html), (SHOP_HOST, None), ("wire.example", shop_html)
    )
    links_df = extract_links(pages_df, SHOP_HOST, MAP_LINK_PREFIX)
    assert values(links_df, "page_id", "link") == [
        (1, "https://maps.example/?a&b"),
        (2, None),
    ]


def test_keeps_first_article_per_link_and_extracts_site_specific_time(spark):
    pages_df = make_pages_df(
        spark,
        (
            "ledger.example",
            make_article_html(
                "/a", "First", "<time>At 17:39, 23/12/2024 (local)</time>"
            )
            + make_article_html("/a", "Again"),
        ),
        (
            "ledger.example",
            make_article_html("/a", "Later")
            + make_article_html("/go?https://ads.example/1", "Ad"),
        ),
        ("ledger.example", make_article_html("/b", "B", "<time>now")),
        (
            "estate.example",
            '<li class="card"><a href="/c">C</a><span class="date">1/1 or 27/10/2024 13:38 • Ed</span>',
        ),
    )
    assert values(extract_unique_articles(pages_df), "title", "news_time") == [
        ("B", None),
        ("C", "27/10/2024 13:38"),
        ("First", "17:39, 23/12/2024"),
    ]


def test_load_news_requires_new_link_and_title_and_is_idempotent(spark, tmp_path):
    existing_df = table(
        spark,
        SCHEMAS["news_articles"],
        [("x:known", "Gia Dat"), ("x:known", "Gia Dat"), (None, None)],
    )
    warehouse = Warehouse(spark, str(tmp_path), {"news_articles": existing_df})
    articles = [
        ("x:known", "New"),
        ("x:1", "giá  ĐẤT"),
        ("x:2", "n/a"),
        ("x:Known", "tin mới"),
        ("x:3", "tin mới"),
    ]
    pages_df = make_pages_df(
        spark,
        (
            "ledger.example",
            "".join(make_article_html(*article) for article in articles),
        ),
    )

    assert values(load_news(pages_df, warehouse, RUN), "link", "title") == [
        ("x:3", "Tin Moi"),
        ("x:Known", "Tin Moi"),
    ]
    assert load_news(pages_df, warehouse, LATER_RUN).isEmpty()
    assert warehouse.read("news_articles").count() == 5

"""Test that each model beats a naive baseline on held-out data without target leakage."""

import math
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from lotledger.models.grades import predict_grades
from lotledger.models.prices import estimate_prices
from lotledger.models.topics import classify_articles
from lotledger.queries import market, news
from lotledger.queries.trial import Sandbox
from lotledger.sources.tables import SCHEMAS
from tests.builders import (
    FACTS,
    PROJECTS,
    calendar,
    day,
    make_fact,
    make_project,
    table,
    values,
)
from tests.expected import query_expected_rows


def test_price_estimates_beat_sector_median_without_target_leakage(
    spark, data_dir, scratch
):
    training_sql = "current_facts JOIN calendar_days USING (date_key) WHERE cal_year < 2024 AND price > 0"
    medians = query_expected_rows(
        data_dir,
        f"SELECT sector, median(price) AS price FROM {training_sql} GROUP BY sector",
    )
    baseline = {row["sector"]: row["price"] for row in medians}
    estimates_df = market.estimate_prices(spark, data_dir)
    priced_rows = estimates_df.filter("price > 0").collect()
    median_error = median(abs(row.estimate / row.price - 1) for row in priced_rows)
    assert (
        median_error
        < median(abs(baseline[row.sector] / row.price - 1) for row in priced_rows) / 2
    )

    sandbox = Sandbox(spark, data_dir)
    masked_df = sandbox.facts.withColumn(
        "avg_gross_rent", expr("if(date_key < 20240000, avg_gross_rent, NULL)")
    )
    rerun_df = estimate_prices(
        masked_df.repartition(5), sandbox.projects, sandbox.calendar, 2024, scratch
    )
    assert values(rerun_df, "surrogate_id", "estimate") == values(
        estimates_df, "surrogate_id", "estimate"
    )


def test_price_estimates_follow_trend_and_handle_unknown_projects(spark, scratch):
    facts = [
        make_fact(1, 1, date_key=20220331, avg_gross_rent=10.0),
        make_fact(2, 1, date_key=20230331, avg_gross_rent=20.0),
        make_fact(3, 1, date_key=20230630, avg_gross_rent=-1.0),
        make_fact(4, 1),
        make_fact(5, None),
        make_fact(6, 9, sector="HOTEL"),
    ]
    projects_df = table(spark, PROJECTS, [make_project(1, "One")])
    estimates_df = estimate_prices(
        table(spark, FACTS, facts), projects_df, calendar(spark), 2024, scratch
    )
    assert values(
        estimates_df.withColumn("estimate", F.round("estimate", 1)),
        "surrogate_id",
        "estimate",
    ) == [(4, 40.0), (5, 40.0), (6, None)]


def test_predicted_grades_beat_majority_baseline_without_target_leakage(
    spark, data_dir, scratch
):
    predictions = market.predict_grade(spark, data_dir).collect()
    labeled_rows = [
        row for row in predictions if row.project_grade not in (None, "Unrated")
    ]
    grade_counts = defaultdict(Counter)
    for row in labeled_rows:
        grade_counts[row.sector][row.project_grade] += 1
    assert all(row.predicted_grade in grade_counts[row.sector] for row in predictions)
    num_correct = sum(row.predicted_grade == row.project_grade for row in labeled_rows)
    assert num_correct > sum(
        max(counts.values()) for counts in grade_counts.values()
    ) + math.sqrt(len(labeled_rows))

    sandbox = Sandbox(spark, data_dir)
    target_project = min(labeled_rows)
    is_target = col("project_key") == target_project.project_key
    relabeled_df = sandbox.projects.withColumn(
        "project_grade", when(is_target, "Own").otherwise(col("project_grade"))
    )
    rerun_df = predict_grades(
        relabeled_df, sandbox.facts.repartition(5), scratch
    ).filter(is_target)
    assert values(rerun_df, "predicted_grade") == [target_project.predicted_grade]


def test_predicted_topics_beat_majority_baseline(spark, data_dir):
    baseline_sql = "SELECT mode(topic) AS topic FROM (SELECT DISTINCT * FROM news_articles) WHERE year(crawl_time) < 2024"
    baseline = query_expected_rows(data_dir, baseline_sql)[0]["topic"]
    labeled_rows = (
        news.classify_news_topic(spark, data_dir).dropna(subset="topic").collect()
    )
    num_correct = sum(
        article.topic == article.predicted_topic for article in labeled_rows
    )
    assert num_correct > sum(
        article.topic == baseline for article in labeled_rows
    ) + math.sqrt(len(labeled_rows))


def test_topic_classifier_ignores_case_and_duplicates_and_requires_training_data(
    spark, scratch
):
    def make_article(title, topic, crawl_day):
        return {"title": title, "topic": topic, "crawl_time": day(crawl_day)}

    training_rows = [
        make_article("Giá đất", "Land", 1),
        make_article("Đất nền", "Land", 1),
        make_article("Lãi suất", "Money", 1),
    ]
    scoring_rows = [
        make_article("LAI SUAT", "Land", 9),
        make_article("LAI SUAT", "Land", 9),
        make_article(None, None, 1),
    ]
    articles_df = table(spark, SCHEMAS["news_articles"], training_rows + scoring_rows)
    assert values(
        classify_articles(articles_df, day(5), scratch), "title", "predicted_topic"
    ) == [(None, "Land"), ("LAI SUAT", "Money")]
    empty_vocab_df = table(
        spark,
        SCHEMAS["news_articles"],
        [make_article(None, "Land", 1), make_article("Tin", None, 1)],
    )
    assert values(
        classify_articles(empty_vocab_df, day(5), scratch), "predicted_topic"
    ) == ["Land"]
    assert (
        values(classify_articles(articles_df, day(1), scratch), "predicted_topic")
        == [None] * 5
    )

"""News article topic classification using multinomial naive Bayes on headline and summary tokens."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    log1p,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
)

from lotledger.functions.parsing import to_timestamp_ntz_literal
from lotledger.functions.text import fold
from lotledger.operators.skew import join_skewed
from lotledger.sinks.scratch import Scratch

_SMOOTHING = 0.3
# Decimal sums do not depend on row order, which keeps predictions deterministic across runs.
_EXACT_SUM_TYPE = "decimal(18,12)"


def classify_articles(
    articles: DataFrame, training_cutoff: datetime, scratch: Scratch
) -> DataFrame:
    """Train on labeled articles crawled before the cutoff and return the rest with a ``predicted_topic``.

    Exact duplicates are dropped. The prediction is null only if there is no training data. The model is a table of
    word counts per topic that is joined to the articles, so there is no limit on vocabulary size.
    """
    text = lower(fold(concat_ws(" ", "title", "short_description")))
    is_before_cutoff = col("crawl_time") < to_timestamp_ntz_literal(training_cutoff)
    derived_columns = {
        # The pattern also matches an empty token at the end of every text, so the vocabulary is never empty.
        "words": array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+|\z"), 0)),
        "article_no": monotonically_increasing_id(),
        "is_example": is_before_cutoff & isnotnull("topic"),
    }
    tokenized = scratch.keep(articles.distinct().withColumns(derived_columns))
    training_set = tokenized.filter("is_example")
    prediction_set = tokenized.filter("NOT is_example")
    topic_stats = sorted(
        training_set.groupBy("topic").agg(count("*"), F.sum(size("words"))).collect()
    )
    if not topic_stats:
        return prediction_set.select(
            *articles.columns, lit(None).cast("string").alias("predicted_topic")
        )

    word_counts = scratch.keep(
        training_set.select(explode("words").alias("word"), "topic")
        .groupBy("word", "topic")
        .count()
    )
    gain = log1p(col("count") / _SMOOTHING).cast(_EXACT_SUM_TYPE)
    is_first_topic = col("topic") == F.min("topic").over(Window.partitionBy("word"))
    model = word_counts.select(
        "word",
        "topic",
        gain.alias("gain"),
        is_first_topic.cast("int").alias("known_words"),
    )
    words = prediction_set.select("article_no", explode("words").alias("word"))
    matched_words = join_skewed(words, model, "word", "inner", row_id=["article_no"])
    per_topic = matched_words.groupBy("article_no", "topic").agg(
        *(F.sum(name).alias(name) for name in ("gain", "known_words"))
    )
    per_article = per_topic.groupBy("article_no").agg(
        map_from_entries(collect_list(struct("topic", "gain"))).alias("gains"),
        F.sum("known_words").alias("known_words"),
    )
    vocab_size = word_counts.select("word").distinct().count()
    best_topic = array_min(
        array(
            *(
                struct(-_log_likelihood(*stats, vocab_size), lit(stats[0]))
                for stats in topic_stats
            )
        )
    )
    return prediction_set.join(per_article, "article_no").select(
        *articles.columns, best_topic["col2"].alias("predicted_topic")
    )


def _log_likelihood(
    topic: str, article_count: int, word_count: int, vocab_size: int
) -> Column:
    """Score a topic: its log prior, a baseline treating all words as unseen, and the gain of the words seen in it."""
    unseen_log_prob = math.log(_SMOOTHING / (word_count + _SMOOTHING * vocab_size))
    gain = coalesce(try_element_at("gains", lit(topic)), lit(0)).cast("double")
    return math.log(article_count) + col("known_words") * unseen_log_prob + gain

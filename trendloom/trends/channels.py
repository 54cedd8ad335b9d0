"""Comparisons of entity coverage in the news and on social media."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from trendloom.functions.numbers import to_wide_decimal
from trendloom.functions.times import to_epoch_micros, duration_to_micros
from trendloom.news.titles import COMMENT_THRESHOLD, exceeds_comment_threshold
from trendloom.operators.lineage import materialise_with_metrics
from trendloom.operators.ranking import histogram_median, value_histogram
from trendloom.operators.sequences import as_of_join
from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import ENTITY, explode_distinct_entities

CHANNELS = ("news", "social")


def _count_by_channel(mentions: DataFrame, *group_cols: str) -> DataFrame:
    counts = [
        count_if(col("source") == channel).alias(f"{channel}_mentions")
        for channel in CHANNELS
    ]
    return (
        mentions.filter(col("source").isin(*CHANNELS))
        .groupBy(*ENTITY, *group_cols)
        .agg(*counts)
    )


def compare_channel_coverage(mentions: DataFrame) -> DataFrame:
    """Return each entity's share of news mentions and of social mentions, and which is greater."""
    news = col("news_mentions")
    social = col("social_mentions")
    counts, totals = materialise_with_metrics(
        _count_by_channel(mentions), news=F.sum(news), social=F.sum(social)
    )
    total_news = totals["news"] or 1
    total_social = totals["social"] or 1
    scaled_diff = (
        to_wide_decimal(news) * total_social - to_wide_decimal(social) * total_news
    )
    return counts.withColumns(
        {
            "news_share": news / total_news,
            "social_share": social / total_social,
            "leaning": when(scaled_diff > 0, "news")
            .when(scaled_diff < 0, "social")
            .otherwise("even"),
        }
    )


def compute_lead_lag(
    mentions: DataFrame, max_lag: int = 7, min_mentions: int = 10
) -> DataFrame:
    """Find the lag in days that maximises each entity's news-social cross-correlation.

    A positive lag means that social follows news. Ties go to the shorter, then the negative lag.
    """
    entity_window = Window.partitionBy(*ENTITY)
    lag_window = entity_window.orderBy(unix_date("date")).rangeBetween(
        -max_lag, max_lag
    )
    total_cols = ["news_mentions", "social_mentions"]
    daily_counts = (
        _count_by_channel(mentions, "date")
        .withColumns({"news": col("news_mentions"), "social": col("social_mentions")})
        .withColumns(
            {column: F.sum(column).over(entity_window) for column in total_cols}
        )
        .filter(least(*total_cols) >= min_mentions)
        .withColumn("around", collect_list(struct("date", "social")).over(lag_window))
        .filter(col("news") > 0)
        .withColumn("around", map_from_entries("around"))
    )
    lag, overlap = col("lag"), col("overlap")
    lagged_social = coalesce(try_element_at("around", date_add("date", lag)), lit(0))
    return (
        daily_counts.withColumn("lag", explode(sequence(lit(-max_lag), lit(max_lag))))
        .groupBy(*ENTITY, *total_cols, lag)
        .agg(F.sum(col("news") * lagged_social).alias("overlap"))
        .groupBy(*ENTITY, *total_cols)
        .agg(
            min_by(lag, struct(-overlap, F.abs(lag), lag)).alias("lag_days"),
            F.max(overlap).alias("overlap"),
            F.max(when(lag == 0, overlap)).alias("same_day_overlap"),
        )
    )


def compute_comment_engagement(
    posts: DataFrame, recogniser: Recogniser, comment_threshold: int = COMMENT_THRESHOLD
) -> DataFrame:
    """Aggregate post and comment counts per entity, with the exact median comments per post."""
    comments = col("num_comments")
    frequency = col("frequency")
    valid_posts = posts.filter(col("title").isNotNull() & (comments >= 0))
    post_entities = explode_distinct_entities(recogniser(valid_posts, "title"))
    posts_above_threshold = F.sum(
        when(exceeds_comment_threshold(comment_threshold), frequency).otherwise(0)
    )
    return (
        value_histogram(post_entities, ENTITY, "num_comments")
        .groupBy(*ENTITY)
        .agg(
            F.sum(frequency).alias("posts"),
            F.sum(frequency * comments).alias("comments"),
            histogram_median("num_comments").alias("median_comments"),
            (posts_above_threshold / F.sum(frequency)).alias("discussed_share"),
        )
    )


def find_latest_news_before_posts(
    tagged: DataFrame, lookback: datetime.timedelta = datetime.timedelta(hours=72)
) -> DataFrame:
    """As-of join each entity in a social title to its latest news title within ``lookback``."""

    def get_channel_entities(channel: str) -> DataFrame:
        titles = tagged.filter(
            (col("source") == channel) & col("published").isNotNull()
        )
        micros = to_epoch_micros(col("published")).alias("micros")
        return explode_distinct_entities(titles.select("tag_id", micros, "ner"))

    news = get_channel_entities("news").withColumnRenamed("tag_id", "news_tag_id")
    joined = as_of_join(
        get_channel_entities("social"),
        news,
        ENTITY,
        "micros",
        "news_tag_id",
        duration_to_micros(lookback),
    )
    delay = expr("(micros - event_time) div 1000000").alias("delay_seconds")
    return joined.select("tag_id", *ENTITY, "news_tag_id", delay)

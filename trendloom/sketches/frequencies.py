"""Heavy-hitter entities and comment quantiles, each from one fixed-size sketch per month."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    percentile_approx,
    struct,
    to_json,
)

from trendloom.functions.times import from_epoch_seconds, month_start
from trendloom.news.titles import COMMENT_THRESHOLD, exceeds_comment_threshold
from trendloom.recognition.mentions import ENTITY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def heavy_hitter_entities(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the entities that account for at least ``min_share`` of each month's mentions.

    False positives are possible, but only for entities above half of ``min_share``.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of all mentions. It
    is sized for an error of ``min_share / 10``, with the threshold midway between the two bounds.
    """
    num_counters = math.ceil(35 / min_share)
    max_items = math.ceil(2 / min_share)
    entity_json = to_json(struct(*ENTITY))
    top_k = call_function(
        "approx_top_k", entity_json, lit(max_items), lit(num_counters)
    )
    return (
        mentions.groupBy(month_start(col("date")).alias("month"))
        .agg(count("*").alias("month_mentions"), top_k.alias("leaders"))
        .select(
            "month", "month_mentions", inline("leaders").alias("entity", "estimate")
        )
        .filter(col("estimate") >= 0.75 * min_share * col("month_mentions"))
        .withColumn("entity", from_json("entity", "text string, label string"))
        .select("month", "entity.*", "estimate", "month_mentions")
    )


def comment_quantiles(
    posts: DataFrame, threshold: int = COMMENT_THRESHOLD, rank_error: float = 0.0002
) -> DataFrame:
    """Return monthly post counts (total and above ``threshold``) and comment ``QUANTILES``."""
    comments = col("num_comments")
    estimates = percentile_approx(
        comments, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        posts.withColumn("month", month_start(from_epoch_seconds(col("created_utc"))))
        .filter((comments >= 0) & col("month").isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("posts"),
            count_if(exceeds_comment_threshold(threshold)).alias(f"above_{threshold}"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )

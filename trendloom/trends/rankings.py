"""Entity rankings by mention count, growth and share of voice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, trim, unix_date

from trendloom.functions.text import clean_entity_text
from trendloom.functions.times import month_start, week_start
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.operators.ranking import most_frequent, top_per_group, value_histogram
from trendloom.recognition.mentions import ENTITY, count_mentions


def count_monthly_mentions(mentions: DataFrame) -> DataFrame:
    """Count mentions per entity and ``month``, represented by the month's first day."""
    return count_mentions(mentions, month_start(col("date")).alias("month"))


def rank_monthly_entities(mentions: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's most mentioned entities, with their share of the monthly total.

    Entity text is cleaned in the same way as in the star schema.
    """
    counts = (
        count_monthly_mentions(mentions)
        .filter(col("month").isNotNull())
        .groupBy("month", clean_entity_text(col("text")).alias("text"), "label")
        .agg(F.sum("mentions").alias("mentions"))
    )
    totals = counts.groupBy("month").agg(F.sum("mentions").alias("total"))
    top_entities = top_per_group(counts, ["month"], [desc("mentions"), *ENTITY], top_n)
    share = (col("mentions") / col("total")).alias("share")
    return top_entities.join(totals, "month").select(
        "month", "rank", *ENTITY, "mentions", share
    )


def rank_weekly_rising_entities(
    mentions: DataFrame, top_n: int = 10, min_mentions: int = 3, prior_weeks: int = 4
) -> DataFrame:
    """Rank each week's top entities by growth in mentions relative to the preceding weeks.

    ``score`` is the ratio of the current to the prior weekly rate, with add-one smoothing to keep
    it finite for new entities.
    """
    prior_window = (
        Window.partitionBy(*ENTITY)
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * prior_weeks, -1)
    )
    score = prior_weeks * (col("mentions") + 1) / (col("prior") + prior_weeks)
    rising_entities = (
        count_mentions(mentions, week_start(col("date")).alias("week"))
        .withColumn("prior", coalesce(F.sum("mentions").over(prior_window), lit(0)))
        .withColumn("score", score)
        .filter((col("mentions") >= min_mentions) & (col("score") > 1))
    )
    top_entities = top_per_group(
        rising_entities, ["week"], [desc("score"), desc("mentions"), *ENTITY], top_n
    )
    return top_entities.select("week", "rank", *ENTITY, "mentions", "prior", "score")


def compute_share_of_voice(mentions: DataFrame) -> DataFrame:
    """Compute each entity's monthly share, rank and cumulative share within its label.

    All three depend only on the entity's count, so they are computed over distinct counts to avoid
    sorting every entity in the group. ``n`` mentions yield at most ``sqrt(2n)`` distinct counts.
    """
    counts = count_monthly_mentions(mentions)
    group_cols = ["month", "label"]
    group_window = Window.partitionBy(*group_cols)
    mention_sum = F.sum(col("mentions") * col("frequency"))
    total = mention_sum.over(group_window)
    stats_by_count = value_histogram(counts, group_cols, "mentions").select(
        *group_cols,
        "mentions",
        (col("mentions") / total).alias("share"),
        (col("above") + 1).cast("int").alias("rank"),
        (mention_sum.over(group_window.orderBy(desc("mentions"))) / total).alias(
            "cumulative_share"
        ),
    )
    ranked = lookup_join(counts, stats_by_count, [*group_cols, "mentions"])
    return ranked.select(
        *group_cols, "text", "mentions", "share", "rank", "cumulative_share"
    )


def rank_peak_day_titles(
    mentions: DataFrame, top_n: int = 3, min_mentions: int = 5
) -> DataFrame:
    """Rank the titles that mention each entity most on its peak day (the earliest day if tied)."""
    peaks = (
        count_mentions(mentions, "date")
        .groupBy(*ENTITY)
        .agg(
            F.sum("mentions").alias("total"),
            most_frequent("date", "mentions").alias("date"),
        )
        .filter(col("total") >= min_mentions)
    )
    mentions_with_title = mentions.filter(col("title").isNotNull())
    peak_day_mentions = salted_join(
        mentions_with_title, peaks, [*ENTITY, "date"], "left_semi"
    )
    counts = count_mentions(
        peak_day_mentions, col("date").alias("peak_date"), trim("title").alias("title")
    )
    top_titles = top_per_group(counts, ENTITY, [desc("mentions"), "title"], top_n)
    return top_titles.select(*ENTITY, "rank", "peak_date", "title", "mentions")

"""Time series of mention counts per entity. Days without mentions count as zero."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from trendloom.functions.numbers import to_wide_decimal
from trendloom.operators.ranking import most_frequent
from trendloom.recognition.mentions import ENTITY, count_mentions
from trendloom.trends.rankings import count_monthly_mentions


def build_weekly_histories(
    mentions: DataFrame, start_date: datetime.date, *extra_aggs: Column
) -> DataFrame:
    """Return one row per entity with a ``by_week`` map of counts; week 0 starts on ``start_date``.

    ``extra_aggs`` are additional aggregates over the entity's ``week`` and ``mentions`` rows.
    """
    week = floor(datediff("date", lit(start_date)) / 7).cast("int").alias("week")
    by_week = map_from_entries(collect_list(struct("week", "mentions"))).alias(
        "by_week"
    )
    return count_mentions(mentions, week).groupBy(*ENTITY).agg(by_week, *extra_aggs)


def get_weekly_counts(first_week: Column | int, last_week: Column | int) -> Column:
    """Return a range of weekly counts from :func:`build_weekly_histories` as a zero-filled array."""
    return transform(
        sequence(lit(first_week), lit(last_week)),
        lambda week: coalesce(try_element_at("by_week", week), lit(0)),
    )


def _get_year_bounds(year: int) -> tuple[datetime.date, datetime.date]:
    return datetime.date(year, 1, 1), datetime.date(year, 12, 31)


def build_daily_series(
    mentions: DataFrame, year: int, min_mentions: int = 20, window_days: int = 7
) -> DataFrame:
    """Build each frequent entity's daily series for ``year``, with moving average and running total."""
    start_date, end_date = _get_year_bounds(year)
    frequent_entities = (
        count_mentions(
            mentions.filter(col("date").between(start_date, end_date)), "date"
        )
        .groupBy(*ENTITY)
        .agg(
            F.sum("mentions").alias("total"),
            map_from_entries(collect_list(struct("date", "mentions"))).alias("by_date"),
        )
        .filter(col("total") >= min_mentions)
    )
    running_window = Window.partitionBy(*ENTITY).orderBy("date")
    return (
        frequent_entities.withColumn(
            "date", explode(sequence(lit(start_date), lit(end_date)))
        )
        .withColumn("mentions", coalesce(try_element_at("by_date", "date"), lit(0)))
        .drop("total", "by_date")
        .withColumns(
            {
                f"average_{window_days}d": avg("mentions").over(
                    running_window.rowsBetween(1 - window_days, 0)
                ),
                "running_total": F.sum("mentions").over(running_window),
            }
        )
    )


def compute_monthly_change(mentions: DataFrame) -> DataFrame:
    """Compute each entity's month-over-month change in mentions, including to or from zero."""
    counts = count_monthly_mentions(mentions)
    max_month = counts.select(F.max("month")).scalar()
    lag = col("lag")
    change = col("mentions") - col("previous")
    return (
        counts.withColumn("lag", explode(lit([0, 1])))
        .groupBy(*ENTITY, add_months("month", lag).alias("month"))
        .agg(
            F.sum(col("mentions") * (1 - lag)).alias("mentions"),
            F.sum(col("mentions") * lag).alias("previous"),
        )
        .filter(col("month") <= max_month)
        .withColumns({"change": change, "growth": try_divide(change, "previous")})
    )


def detect_bursts(
    mentions: DataFrame,
    baseline_days: int = 28,
    min_mentions: int = 4,
    min_score: int = 3,
) -> DataFrame:
    """Detect days on which an entity's mentions spike relative to the previous ``baseline_days``.

    ``score`` is the z-score against that baseline, with the standard deviation floored at 1. The
    threshold check uses integers, so a score of exactly ``min_score`` is never lost to rounding.
    """
    entity_window = Window.partitionBy(*ENTITY)
    baseline_window = entity_window.orderBy(unix_date("date")).rangeBetween(
        -baseline_days, -1
    )
    count = col("mentions")
    total = col("baseline_total")
    daily_counts = (
        count_mentions(mentions, "date")
        .withColumn("peak", F.max(count).over(entity_window))
        .filter(col("peak") >= min_mentions)
        .withColumn("square", to_wide_decimal(count) * count)
        .withColumns(
            {
                "baseline_total": coalesce(F.sum(count).over(baseline_window), lit(0)),
                "squares": coalesce(F.sum("square").over(baseline_window), lit(0)),
            }
        )
    )
    # The deviation from the mean is scaled by baseline_days, and the variance by baseline_days**2.
    deviation = baseline_days * count - total
    variance = baseline_days * col("squares") - to_wide_decimal(total) * total
    variance = greatest(variance, lit(baseline_days**2))
    is_burst = (deviation > 0) & (
        to_wide_decimal(deviation) * deviation >= min_score**2 * variance
    )
    score = (deviation / sqrt(variance)).alias("score")
    return daily_counts.filter((count >= min_mentions) & is_burst).select(
        *ENTITY, "date", count, total, score
    )


def find_emerging_entities(
    mentions: DataFrame,
    new_from: datetime.date,
    early_days: int = 14,
    min_mentions: int = 3,
    min_active_days: int = 2,
) -> DataFrame:
    """Find new entities that meet the activity thresholds within their first ``early_days``.

    An entity is new if it was first seen on or after ``new_from``.
    """
    earliest = F.min(struct("published", "tag_id")).alias("earliest")
    is_early = datediff("date", "first_date") < early_days
    return (
        mentions.groupBy(*ENTITY, "date")
        .agg(F.count("*").alias("mentions"), earliest)
        .withColumn("first_date", F.min("date").over(Window.partitionBy(*ENTITY)))
        .filter(col("first_date") >= new_from)
        .groupBy(*ENTITY, "first_date")
        .agg(
            F.min("earliest")["tag_id"].alias("first_tag_id"),
            F.sum(when(is_early, col("mentions"))).alias("early_mentions"),
            count_if(is_early).cast("int").alias("early_days"),
            F.sum(when(is_early, 0).otherwise(col("mentions"))).alias("later_mentions"),
        )
        .filter(
            (col("early_mentions") >= min_mentions)
            & (col("early_days") >= min_active_days)
        )
    )


def summarize_lifecycles(mentions: DataFrame) -> DataFrame:
    """Return each entity's first, last and peak dates, and its longest streak and gap."""
    running_window = Window.partitionBy(*ENTITY).orderBy("date")
    starts_streak = ~col("silence").eqNullSafe(0)
    streak_start = F.max(when(starts_streak, col("date"))).over(running_window)
    return (
        count_mentions(mentions, "date")
        .withColumn("silence", datediff("date", F.lag("date").over(running_window)) - 1)
        .withColumn("streak", datediff("date", streak_start) + 1)
        .groupBy(*ENTITY)
        .agg(
            F.sum("mentions").alias("mentions"),
            F.count("*").cast("int").alias("active_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            most_frequent("date", "mentions").alias("peak_date"),
            F.max("mentions").alias("peak_mentions"),
            F.max("streak").alias("longest_streak"),
            coalesce(F.max("silence"), lit(0)).alias("longest_silence"),
        )
    )


def fit_trend_lines(
    mentions: DataFrame, year: int, min_mentions: int = 10
) -> DataFrame:
    """Fit a least-squares line to each entity's daily counts over the whole ``year``.

    Days without mentions add nothing to the regression sums, so the series need no zero-filling.
    """
    start_date, end_date = _get_year_bounds(year)
    num_days = (end_date - start_date).days + 1
    day_sum_squares = num_days * (num_days**2 - 1) / 12
    count = col("mentions")
    # Twice the offset from mid-year is an integer, which keeps the slope's sign exact.
    doubled_offset = 2 * datediff("date", lit(start_date)) - (num_days - 1)
    sums = (
        count_mentions(
            mentions.filter(col("date").between(start_date, end_date)), "date"
        )
        .groupBy(*ENTITY)
        .agg(
            F.sum(count).alias("mentions"),
            F.sum(doubled_offset * count).alias("moment"),
            F.sum(to_wide_decimal(count) * count).alias("squares"),
        )
    )
    sum_products = col("moment") / 2
    count_sum_squares = (
        num_days * col("squares") - to_wide_decimal(count) * count
    ).cast("double") / num_days
    direction = (
        when(sum_products > 0, "rising")
        .when(sum_products < 0, "falling")
        .otherwise("flat")
    )
    return sums.filter(count >= min_mentions).select(
        *ENTITY,
        count,
        (sum_products / day_sum_squares).alias("slope"),
        try_divide(
            sum_products * sum_products, day_sum_squares * count_sum_squares
        ).alias("r_squared"),
        direction.alias("direction"),
    )

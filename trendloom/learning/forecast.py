"""Forecasts of weekly mentions.

The forecast is an exponentially weighted median of an entity's past weekly counts. A median
minimises absolute error and, unlike a mean, is robust to spikes. The decay half-life is selected
by backtesting across all entities. The full history is used regardless of its length: weeks with
no mentions are never materialised and contribute only their combined weight.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    date_add,
    explode,
    floor,
    lit,
    map_entries,
    median,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from trendloom.functions.numbers import array_sum
from trendloom.operators.lineage import materialise_with_metrics
from trendloom.recognition.mentions import ENTITY
from trendloom.trends.series import get_weekly_counts, build_weekly_histories

HALF_LIVES_IN_WEEKS = (4, 8, 16, 32)
BACKTESTS = 3
BASELINE_WEEKS = 8


def forecast_weekly_mentions(
    mentions: DataFrame,
    start_date: datetime.date,
    weeks: int = 4,
    min_mentions: int = 10,
) -> DataFrame:
    """Forecast mentions per entity for ``weeks`` weeks from ``start_date``.

    Only entities with at least ``min_mentions`` before that date are included. Each row also has
    the held-out ``actual`` count and a naive ``baseline``: the mean of the last eight weeks.
    """
    histories = build_weekly_histories(
        mentions,
        start_date,
        F.sum(when(col("week") < 0, col("mentions"))).alias("past"),
        F.min("week").alias("first_week"),
    )
    # Weeks before the archive starts are missing, not zero. The median ignores early outliers.
    entities, metrics = materialise_with_metrics(
        histories.filter(col("past") >= min_mentions),
        begins=floor(median("first_week")),
    )
    start_week = metrics["begins"] or -1
    half_life = _select_half_life(entities, start_week, weeks)
    forecasts = entities.select(
        *ENTITY,
        get_weekly_counts(0, weeks - 1).alias("actuals"),
        (array_sum(get_weekly_counts(-BASELINE_WEEKS, -1)) / BASELINE_WEEKS).alias(
            "baseline"
        ),
        _decay_weighted_median(start_week, lit(0), lit(half_life)).alias("forecast"),
    )
    by_week = forecasts.select("*", posexplode("actuals").alias("ahead", "actual"))
    week_start = date_add(lit(start_date), 7 * col("ahead")).alias("week")
    return by_week.select(*ENTITY, week_start, "actual", "baseline", "forecast")


def _select_half_life(entities: DataFrame, begins: int, weeks: int) -> int:
    origins = [
        -weeks * fold for fold in range(1, BACKTESTS + 1) if -weeks * fold > begins
    ]
    if not origins:
        return HALF_LIVES_IN_WEEKS[0]
    origin = col("origin")
    errors = (
        entities.withColumn("origin", explode(lit(origins)))
        .withColumn("half_life", explode(lit(list(HALF_LIVES_IN_WEEKS))))
        .withColumn("guess", _decay_weighted_median(begins, origin, col("half_life")))
        .withColumn("truth", explode(get_weekly_counts(origin, origin + weeks - 1)))
        .groupBy("half_life")
        .agg(F.sum(F.abs(col("guess") - col("truth"))).alias("error"))
    )
    return errors.orderBy("error", "half_life").first()["half_life"]


def _decay_weighted_median(begins: int, origin: Column, half_life: Column) -> Column:
    """Return the exponentially weighted median of the weekly counts before ``origin``."""

    def weight_since(week: Column | int) -> Column:
        return 1 - F.pow(0.5, (origin - week) / half_life)

    def to_weighted_count(entry: Column) -> Column:
        week = entry["key"]
        count = entry["value"].cast("double").alias("count")
        weight = (weight_since(week) - weight_since(week + 1)).alias("weight")
        return struct(
            count, weight, when(week < begins, weight).otherwise(0).alias("stray")
        )

    def subtract_weight(acc: Column, week: Column) -> Column:
        updated = struct((acc["spare"] - week["weight"]).alias("spare"), week["count"])
        return when(acc["spare"] >= 0, updated).otherwise(acc)

    weeks = transform(
        F.filter(map_entries("by_week"), lambda e: e["key"] < origin), to_weighted_count
    )
    half_weight = (weight_since(begins) + array_sum(weeks["stray"])) / 2
    # Scan counts in descending order until half the weight is exceeded; otherwise the median is 0.
    return aggregate(
        sort_array(weeks, asc=False),
        struct(half_weight.alias("spare"), lit(0.0).alias("count")),
        subtract_weight,
        lambda acc: when(acc["spare"] < 0, acc["count"]).otherwise(0.0),
    )

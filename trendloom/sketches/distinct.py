"""Approximate distinct counts over any date range, using daily HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
    year,
)

from trendloom.functions.times import format_year_month
from trendloom.plays.facts import plays
from trendloom.recognition.mentions import ENTITY

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def _hll_sketch(value: Column) -> Column:
    return hll_sketch_agg(value, REGISTER_BITS)


def daily_summaries(mentions: DataFrame) -> DataFrame:
    """Compute the mention count and HLL sketches of entities and titles for each date."""
    # Hash the titles, because the sketch ignores empty strings.
    title_hash = when(col("title").isNotNull(), xxhash64("title"))
    return mentions.groupBy("date").agg(
        count("*").alias("mentions"),
        _hll_sketch(xxhash64(*ENTITY)).alias("entities"),
        _hll_sketch(title_hash).alias("titles"),
    )


def estimate_periods(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`daily_summaries` into daily, monthly and overall ('(all)') estimates."""
    periods = array(
        col("date").cast("string"), format_year_month(col("date")), lit("(all)")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("entities", "titles")
    ]
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("mentions").alias("mentions"), *estimates)
    )


def active_listeners(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return the play count and rolling distinct listener estimates for each date with plays."""
    daily_sketches = (
        plays(events)
        .groupBy(col("start_time").cast("date").alias("date"))
        .agg(count("*").alias("plays"), _hll_sketch(col("userid")).alias("listeners"))
    )
    # Replicate a day into the next year if it falls within one of that year's rolling windows,
    # so that the windows can be partitioned by year.
    years = sequence(year("date"), year(date_add("date", max(window_days) - 1)))
    year_window = Window.partitionBy("year").orderBy(unix_date("date"))
    estimates = {
        f"listeners_{days}d": hll_sketch_estimate(
            hll_union_agg("listeners").over(year_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return (
        daily_sketches.withColumn("year", explode(years))
        .withColumns(estimates)
        .filter(col("year") == year("date"))
        .select("date", "plays", *estimates)
    )

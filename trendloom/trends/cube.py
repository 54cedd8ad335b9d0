"""The reporting cube of mentions by period, label and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    substring_index,
)

from trendloom.functions.times import format_year_month, month_start
from trendloom.recognition.mentions import ENTITY, explode_mentions, named_entity_tags

ALL_VALUES = "(all)"
CUBE_DIMENSIONS = ("period", "label", "source")


def build_cube(tagged: DataFrame) -> DataFrame:
    """Compute exact mention, distinct title and distinct entity counts for each cell and subtotal.

    A plain ``CUBE`` with two distinct counts would copy each mention 48 times before its first
    shuffle. Instead, rows are pre-aggregated to the finest grain and then rolled up.
    """
    titles = tagged.filter(col("published").isNotNull()).select(
        month_start(col("published")).alias("month"),
        coalesce("source", lit("(unknown)")).alias("source"),
        "ner",
    )
    return _count_titles(titles).join(_count_entities(titles), list(CUBE_DIMENSIONS))


def _count_titles(titles: DataFrame) -> DataFrame:
    """Count mentions and distinct titles per cell.

    A title has one month and one source, so the counts are additive across both dimensions.
    """
    label = col("label")
    label_mentions = size(
        F.filter(
            "labels", lambda tag_label: (tag_label == label) | (label == ALL_VALUES)
        )
    )
    monthly_counts = (
        titles.withColumn("labels", named_entity_tags()["label"])
        .withColumn("label", explode(array_union("labels", lit([ALL_VALUES]))))
        .withColumn("own", label_mentions)
        .groupBy("month", "source", "label")
        .agg(F.sum("own").alias("mentions"), count_if(col("own") > 0).alias("titles"))
    )
    totals = [F.sum(measure).alias(measure) for measure in ("mentions", "titles")]
    return _with_subtotals(monthly_counts).groupBy(*CUBE_DIMENSIONS).agg(*totals)


def _count_entities(titles: DataFrame) -> DataFrame:
    """Count distinct entities per cell.

    An entity has one label, so the counts are additive across labels only.
    """
    distinct_mentions = explode_mentions(titles).distinct()
    return (
        _with_subtotals(distinct_mentions)
        .select("period", "source", *ENTITY)
        .distinct()
        .withColumn("label", _explode_with_subtotal("label"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(count("*").alias("entities"))
    )


def _with_subtotals(df: DataFrame) -> DataFrame:
    year = substring_index(format_year_month(col("month")), "-", 1)
    quarter = concat(year, lit("-Q"), F.quarter("month"))
    periods = array(format_year_month(col("month")), quarter, year, lit(ALL_VALUES))
    return df.withColumn("period", explode(periods)).withColumn(
        "source", _explode_with_subtotal("source")
    )


def _explode_with_subtotal(column: str) -> Column:
    return explode(array_distinct(array(column, lit(ALL_VALUES))))

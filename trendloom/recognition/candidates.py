"""Find candidate entities to add to the gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trendloom.functions.text import is_non_empty
from trendloom.operators.ranking import most_frequent
from trendloom.recognition.mentions import ENTITY, dated_mentions


def find_unlisted_entities(
    tagged: DataFrame, gazetteer: DataFrame, min_mentions: int = 3
) -> DataFrame:
    """Return recurring entities that the model found but that are missing from the gazetteer.

    Each ``phrase`` is assigned its most frequent ``label``. Entities seen on only one day are
    excluded, so that a single widely duplicated headline does not produce a candidate.
    """
    date_bounds = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    return (
        dated_mentions(tagged)
        .filter(is_non_empty(col("text")))
        .groupBy(*ENTITY)
        .agg(count("*").alias("mentions"), *date_bounds)
        .groupBy(col("text").alias("phrase"))
        .agg(
            most_frequent("label", "mentions").alias("label"),
            F.sum("mentions").alias("mentions"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(
            (col("mentions") >= min_mentions) & (col("first_date") < col("last_date"))
        )
        .join(gazetteer.select("phrase").distinct(), "phrase", "left_anti")
    )

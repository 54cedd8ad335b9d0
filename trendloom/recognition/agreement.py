"""Evaluate a recogniser against the tags of a reference model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    explode,
    least,
    size,
    try_divide,
)

from trendloom.recognition import Recogniser
from trendloom.recognition.mentions import ENTITY, texts_and_labels


def agreement_by_label(tagged_df: DataFrame, recogniser: Recogniser) -> DataFrame:
    """Compute precision, recall and F1 per label, using the stored ``ner`` as ground truth.

    Within a title, an entity's true positive count is the minimum of its reference and predicted
    counts. All labels are included. Titles are compared within their partitions, so only the
    per-label totals are shuffled.
    """
    titles = tagged_df.dropna(subset=["title", "ner"]).select(
        "title", col("ner").alias("tags")
    )
    predictions = recogniser(titles, "title").select(
        "tags", texts_and_labels().alias("matches")
    )

    def count_entity(array_col: str) -> Column:
        return size(array_col) - size(array_remove(array_col, col("entity")))

    entity_counts = (
        predictions.withColumn("entity", explode(array_union("tags", "matches")))
        .select(
            "entity.*",
            count_entity("tags").alias("tagged"),
            count_entity("matches").alias("found"),
        )
        .dropna(subset=list(ENTITY))
    )
    totals = entity_counts.groupBy("label").agg(
        F.sum("tagged").alias("tagged"),
        F.sum("found").alias("found"),
        F.sum(least("tagged", "found")).alias("agreed"),
    )
    return totals.withColumns(
        {
            "precision": try_divide("agreed", "found"),
            "recall": try_divide("agreed", "tagged"),
            "f1": 2 * col("agreed") / (col("tagged") + col("found")),
        }
    )

"""Convert arrays of NER tags into named entity mentions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, arrays_zip, col, count, explode_outer

# Temporal and numeric labels are not named entities, so they are excluded from trends.
NUMERIC_LABELS = ("DATE", "TIME", "PERCENT", "MONEY", "QUANTITY", "ORDINAL", "CARDINAL")

# The key columns of an entity. Both are compared by exact match.
ENTITY = ("text", "label")


def is_named_entity(tag: Column, excluded: Collection[str] = NUMERIC_LABELS) -> Column:
    """Check that a ``ner`` tag has a non-null text and label, and the label is not excluded."""
    return (
        tag["text"].isNotNull()
        & tag["label"].isNotNull()
        & ~tag["label"].isin(*excluded)
    )


def named_entity_tags() -> Column:
    """Filter ``ner`` to named entities, preserving order and duplicates."""
    return F.filter("ner", lambda tag: is_named_entity(tag))


def texts_and_labels() -> Column:
    """Select the text and label of each ``ner`` tag, dropping other fields such as offsets."""
    return arrays_zip(*[col("ner")[field].alias(field) for field in ENTITY])


def explode_mentions(
    tagged: DataFrame, excluded: Collection[str] = NUMERIC_LABELS
) -> DataFrame:
    """Explode and flatten ``ner`` into one row per named entity mention, keeping duplicates."""
    # With a plain explode, Spark adds a filter on the array that runs the recogniser twice.
    return (
        tagged.withColumn("ner", explode_outer("ner"))
        .filter(is_named_entity(col("ner"), excluded))
        .select("*", "ner.*")
        .drop("ner")
    )


def explode_distinct_entities(tagged: DataFrame) -> DataFrame:
    """Deduplicate the entities within each row, then apply :func:`explode_mentions`."""
    return explode_mentions(
        tagged.withColumn("ner", array_distinct(texts_and_labels()))
    )


def dated_mentions(tagged: DataFrame) -> DataFrame:
    """Return mentions from titles with a non-null ``published`` time, adding a ``date`` column."""
    dated = tagged.filter(col("published").isNotNull())
    return explode_mentions(dated.withColumn("date", col("published").cast("date")))


def count_mentions(mentions: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count mentions by entity and any additional ``group_by`` columns."""
    return mentions.groupBy(*ENTITY, *group_by).agg(count("*").alias("mentions"))

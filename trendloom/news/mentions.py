"""Extract entity mentions from merged titles and keep the stored mentions up to date."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    struct,
    trim,
)

from trendloom.news.titles import DATE_PARTS, title_date
from trendloom.operators.joins import salted_join
from trendloom.operators.lineage import Scratch
from trendloom.operators.ranking import top_n_rows
from trendloom.recognition import Recogniser
from trendloom.recognition.gazetteer import gazetteer_recogniser, labelled_phrases
from trendloom.recognition.mentions import ENTITY, NUMERIC_LABELS, explode_mentions
from trendloom.sources.partitioned import PartitionedDataset

MENTION_COLUMNS = ("title", "date", *ENTITY, *DATE_PARTS)

# Taking the top N titles leaves a single partition, so repartition to this many titles per task.
CAPPED_TITLES_PER_TASK = 1_000


def extract_mentions(
    titles_df: DataFrame,
    recogniser: Recogniser,
    excluded: Collection[str] = NUMERIC_LABELS,
    of_interest: Column | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Return one row per mention in each trimmed title, with the title's columns and ``date``.

    Entity recognition is the expensive step, so two options reduce its input: ``of_interest``
    filters the titles, and ``cap`` limits them to the first N ordered by date and text.
    """
    if of_interest is not None:
        titles_df = titles_df.filter(of_interest)
    titles_df = titles_df.withColumn("title", trim("title"))
    if cap is not None:
        capped_df = top_n_rows(titles_df, [*DATE_PARTS, "title"], cap)
        titles_df = capped_df.repartition(max(1, cap // CAPPED_TITLES_PER_TASK))
    return explode_mentions(
        recogniser(titles_df, "title").withColumn("date", title_date()), excluded
    )


def to_storage_schema(mentions_df: DataFrame, run_no: int = 0) -> DataFrame:
    """Convert mentions to the storage schema: nest the entity in a struct and add ``run_no``."""
    entity = struct(*ENTITY).alias("ner")
    return mentions_df.select(
        "title", "date", entity, lit(run_no).alias("run_no"), *DATE_PARTS
    )


def from_storage_schema(stored_df: DataFrame) -> DataFrame:
    """Flatten the entity struct of stored mentions into ``text`` and ``label`` columns."""
    return stored_df.select("title", "date", "ner.*", *DATE_PARTS, "run_no")


def read_mentions(dataset: PartitionedDataset) -> DataFrame:
    """Read all mentions from a dataset."""
    return from_storage_schema(dataset.read())


def refresh_day(
    dataset: PartitionedDataset,
    titles_df: DataFrame,
    recogniser: Recogniser,
    run_date: datetime.date,
    run_no: int,
    excluded: Collection[str] = NUMERIC_LABELS,
) -> None:
    """Extract mentions from the titles for ``run_date`` and overwrite that day's partition.

    Rerunning after a failure or to pick up late-arriving titles does not create duplicates.
    """
    if tuple(dataset.partition_by) != DATE_PARTS:
        raise ValueError("A daily refresh needs a dataset that is partitioned by day")
    partitions = [(run_date.year, run_date.month, run_date.day)]
    mentions_df = extract_mentions(
        titles_df, recogniser, excluded, of_interest=dataset.lies_in(partitions)
    )
    with Scratch(dataset.spark) as scratch:
        dataset.replace(
            partitions, scratch.store(to_storage_schema(mentions_df, run_no))
        )


def daily_report(dataset: PartitionedDataset) -> DataFrame:
    """Return the mention count, distinct entity count and latest run number for each date."""
    return (
        read_mentions(dataset)
        .groupBy("date")
        .agg(
            count("*").alias("mentions"),
            count_distinct(*ENTITY).alias("entities"),
            F.max("run_no").alias("run_no"),
        )
    )


def retag(
    dataset: PartitionedDataset,
    titles_df: DataFrame,
    old_gazetteer_df: DataFrame,
    new_gazetteer_df: DataFrame,
    run_no: int,
    excluded: Collection[str] = NUMERIC_LABELS,
    recogniser: Recogniser | None = None,
) -> None:
    """Incrementally update stored mentions after a gazetteer change.

    A title's mentions can change only if it contains an added, removed or relabelled phrase. A
    single search for those phrases finds the affected titles, and only these are passed to
    ``recogniser`` (by default built from the new gazetteer). Their new mentions replace the old
    ones within their partitions. The update is idempotent.
    """
    old_phrases_df = labelled_phrases(old_gazetteer_df).withColumnRenamed(
        "label", "old_label"
    )
    changed_phrases_df = (
        labelled_phrases(new_gazetteer_df)
        .join(old_phrases_df, "phrase", "full")
        .filter(~col("label").eqNullSafe(col("old_label")))
        .select("phrase", coalesce("label", "old_label").alias("label"))
    )
    trimmed_df = titles_df.select(*DATE_PARTS, trim("title").alias("title"))
    tagged_df = gazetteer_recogniser(changed_phrases_df)(trimmed_df, "title")
    with Scratch(dataset.spark) as scratch:
        affected_df = scratch.store(tagged_df.filter(size("ner") > 0).drop("ner"))
        stale_partitions = [
            tuple(row)
            for row in affected_df.select(*dataset.partition_by).distinct().collect()
        ]
        if stale_partitions:
            stored_df = dataset.read().filter(dataset.lies_in(stale_partitions))
            unaffected_df = salted_join(
                stored_df,
                affected_df.select("title").distinct(),
                ["title"],
                "left_anti",
            )
            recogniser = recogniser or gazetteer_recogniser(new_gazetteer_df)
            retagged_df = extract_mentions(affected_df, recogniser, excluded)
            dataset.replace(
                stale_partitions,
                scratch.store(
                    unaffected_df.unionByName(to_storage_schema(retagged_df, run_no))
                ),
            )


def diff_mention_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the entities whose ``mentions`` count changed, with the difference as ``change``."""
    return (
        before_df.withColumnRenamed("mentions", "mentions_before")
        .join(
            after_df.withColumnRenamed("mentions", "mentions_after"),
            list(ENTITY),
            "full",
        )
        .fillna(0)
        .withColumn("change", col("mentions_after") - col("mentions_before"))
        .filter(col("change") != 0)
    )

"""Incremental batch loading of the mentions star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from trendloom.news import star
from trendloom.operators.lineage import materialise
from trendloom.session import map_concurrently
from trendloom.sources.warehouse import Field, Table, Warehouse

QUARANTINED_MENTIONS = Table(
    "mentions_set_aside",
    (Field("title"), Field("date", "date"), Field("raw_text"), Field("label")),
    key=(),
)

# The entity dimension also stores the raw text, which later batches use to match existing rows.
DIM_NER = replace(
    star.DIM_NER, fields=(*star.DIM_NER.fields, Field("raw_text", required=True))
)

INCREMENTAL_STAR_TABLES = tuple(
    replace(table, batched=True)
    for table in (
        star.DIM_TITLE,
        star.DIM_DATE,
        DIM_NER,
        star.FACT_NEWS,
        QUARANTINED_MENTIONS,
    )
)


def merge_batch(warehouse: Warehouse, batch_id: int, mentions_df: DataFrame) -> None:
    """Merge ``(title, date, text, label)`` mentions into the ``INCREMENTAL_STAR_TABLES``.

    Only new values are inserted into each dimension, and existing rows keep their IDs. The fact
    table is written last to preserve referential integrity. The merge is idempotent: a redelivered
    or resumed batch writes only what is still missing.
    """
    if warehouse.has_batch(star.FACT_NEWS.name, batch_id):
        return
    keys_df = materialise(star.natural_keys(mentions_df))
    is_complete = col("title").isNotNull() & col("date").isNotNull()
    valid_df = keys_df.filter(is_complete)

    def read_matching_rows(name: str) -> DataFrame:
        """Read the dimension rows matching this batch; a small batch avoids shuffling the rest."""
        _, key_cols = star.DIMENSIONS[name]
        batch_keys_df = valid_df.select(*key_cols).distinct()
        return warehouse.read(name).join(batch_keys_df, list(key_cols), "left_semi")

    inserts = {QUARANTINED_MENTIONS.name: keys_df.filter(~is_complete)}
    for name, (_, key_cols) in star.DIMENSIONS.items():
        table = warehouse.table(name)
        batch_dim_df = star.build_dimension(valid_df, table)
        new_rows_df = batch_dim_df.join(
            read_matching_rows(name), list(key_cols), "left_anti"
        )
        inserts[name] = new_rows_df.select(*table.columns)
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.append_once(name, batch_id, inserts[name]),
        inserts,
    )

    facts_df = star.look_up_fact_rows(
        valid_df, {name: read_matching_rows(name) for name in star.DIMENSIONS}
    )
    warehouse.append_once(star.FACT_NEWS.name, batch_id, facts_df)


def entity_report(warehouse: Warehouse) -> DataFrame:
    """Return each stored entity with its first batch, mention count and distinct day count."""
    counts_df = (
        warehouse.read(star.FACT_NEWS.name)
        .groupBy(col("ner_id").alias("id"))
        .agg(count("*").alias("mentions"), count_distinct("date_id").alias("days"))
    )
    first_batch = col("batch").cast("int").alias("first_batch")
    entities_df = warehouse.read(DIM_NER.name).join(counts_df, "id", "left").fillna(0)
    return entities_df.select(
        "raw_text", "label", "id", "text", first_batch, "mentions", "days"
    )

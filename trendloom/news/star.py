"""Star schema for mentions: title, date and entity dimensions and a fact table of foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from trendloom.functions.keys import surrogate_key
from trendloom.functions.text import clean_entity_text, clean_title
from trendloom.operators.joins import find_hot_keys, lookup_join
from trendloom.recognition.mentions import ENTITY, explode_mentions
from trendloom.sources.warehouse import Field, Table


def _required_field(name: str, data_type: str = "string") -> Field:
    return Field(name, data_type, required=True)


FACT_KEYS = ("title_id", "date_id", "ner_id")

DIM_TITLE = Table(
    "dim_title", (_required_field("title"), _required_field("id")), key=("id",)
)
DIM_DATE = Table(
    "dim_date", (_required_field("date", "date"), _required_field("id")), key=("id",)
)
DIM_NER = Table(
    "dim_ner",
    (_required_field("id"), _required_field("text"), _required_field("label")),
    key=("id",),
)
FACT_NEWS = Table("fact_news", tuple(map(_required_field, FACT_KEYS)), key=FACT_KEYS)
STAR_TABLES = (DIM_TITLE, DIM_DATE, DIM_NER, FACT_NEWS)

# Maps each dimension to its foreign key in the fact table and its natural key columns.
DIMENSIONS = {
    "dim_title": ("title_id", ("title",)),
    "dim_date": ("date_id", ("date",)),
    "dim_ner": ("ner_id", ("raw_text", "label")),
}

Star = dict[str, DataFrame]


def tagged_mentions(tagged_df: DataFrame) -> DataFrame:
    """Return ``(title, date, text, label)`` for each entity mention in a model-tagged archive."""
    date = col("published").cast("date").alias("date")
    return explode_mentions(tagged_df.select("title", date, "ner"))


def natural_keys(mentions_df: DataFrame) -> DataFrame:
    """Return the natural keys of each mention: cleaned title, date, raw entity text and label."""
    title = clean_title(col("title")).alias("title")
    return mentions_df.select(title, "date", col("text").alias("raw_text"), "label")


def extract_dimension(rows: DataFrame, *columns: str) -> DataFrame:
    """Return distinct values of ``columns`` with a surrogate ``id``; null values get a null ID."""
    return (
        rows.select(*columns)
        .distinct()
        .withColumn("id", surrogate_key(*map(col, columns)))
    )


def build_dimension(keys: DataFrame, table: Table) -> DataFrame:
    """Build one dimension table from the output of :func:`natural_keys`.

    Entity text is cleaned after IDs are assigned, so different IDs may have the same text.
    """
    _, key_cols = DIMENSIONS[table.name]
    dim_df = extract_dimension(keys, *key_cols)
    if "raw_text" in key_cols:
        dim_df = dim_df.withColumn("text", clean_entity_text(col("raw_text")))
    return dim_df.select(*table.columns)


def fact_rows(keys: DataFrame) -> DataFrame:
    """Build one fact row per mention. IDs are hashes of the natural keys, so no join is needed."""
    id_cols = [
        surrogate_key(*map(col, key_cols)).alias(foreign_key)
        for foreign_key, key_cols in DIMENSIONS.values()
    ]
    return keys.select(*id_cols)


def look_up_fact_rows(keys: DataFrame, dimensions: Star) -> DataFrame:
    """Build one fact row per mention by looking up IDs in ``dimensions``; any ID scheme works."""
    joined_df = keys
    for name, (foreign_key, key_cols) in DIMENSIONS.items():
        lookup_df = dimensions[name].select(*key_cols, col("id").alias(foreign_key))
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            key_cols,
            "left",
            find_hot_keys(keys, lookup_df, key_cols),
        )
    return joined_df.select(*FACT_KEYS)


def build_star(mentions_df: DataFrame) -> Star:
    """Build the four tables, keyed by name, from ``(title, date, text, label)`` mentions."""
    keys_df = natural_keys(mentions_df)
    dim_dfs = {
        table.name: build_dimension(keys_df, table)
        for table in (DIM_TITLE, DIM_DATE, DIM_NER)
    }
    return {**dim_dfs, FACT_NEWS.name: fact_rows(keys_df)}


def join_star(star: Star, *dimensions: str) -> DataFrame:
    """Left join the fact table to the named dimensions."""
    joined_df = facts_df = star[FACT_NEWS.name]
    for name in dimensions:
        join_key, _ = DIMENSIONS[name]
        dim_df = star[name].withColumnRenamed("id", join_key)
        joined_df = lookup_join(
            joined_df,
            dim_df,
            [join_key],
            "left",
            find_hot_keys(facts_df, dim_df, [join_key]),
        )
    return joined_df


def daily_entity_report(star: Star) -> DataFrame:
    """Count mentions, distinct titles and distinct raw spellings per date and cleaned entity."""
    return (
        join_star(star, "dim_date", "dim_ner")
        .groupBy("date", *ENTITY)
        .agg(
            count("*").alias("mentions"),
            count_distinct("title_id").alias("titles"),
            count_distinct("ner_id").alias("entities"),
        )
    )

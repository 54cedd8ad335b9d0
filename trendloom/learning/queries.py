"""Ready-to-run machine learning jobs over a directory of input tables.

Predictive models are trained on the rows before a cut-off and applied to those after it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendloom.functions.times import seconds_since_epoch, timestamp_literal
from trendloom.inputs import (
    load_gazetteer_recogniser,
    read_merged_titles,
    tagged_titles,
)
from trendloom.learning.forecast import forecast_weekly_mentions
from trendloom.learning.recommender import recommend
from trendloom.learning.shapes import cluster_profiles, compute_monthly_profiles
from trendloom.learning.tagger import load_tagger, train_tagger
from trendloom.learning.title_scores import fit_discussion_scorer, fit_prefilter
from trendloom.learning.topics import compute_monthly_topics
from trendloom.news.mentions import MENTION_COLUMNS, extract_mentions
from trendloom.news.titles import DEFAULT_YEAR, exceeds_comment_threshold
from trendloom.plays.facts import plays
from trendloom.recognition.mentions import ENTITY, dated_mentions, explode_mentions
from trendloom.session import work_folder
from trendloom.sources.tables import read_table

TITLES_CUTOFF = datetime.datetime(2016, 10, 1)
PLAYS_CUTOFF = datetime.datetime(2016, 2, 1)
FORECAST_START_DATE = datetime.date(2016, 12, 5)


def _split_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split tagged titles at the cut-off into labelled training and unlabelled test sets."""
    tagged = tagged_titles(spark, data_dir).dropna(subset=["title", "ner", "published"])
    is_train = col("published") < timestamp_literal(TITLES_CUTOFF)
    return tagged.filter(is_train), tagged.filter(~is_train).select("tag_id", "title")


def learned_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a lightweight tagger on the expensive model's tags, then tag the test set."""
    train_df, test_df = _split_train_test(spark, data_dir)
    model_path = work_folder(spark, "tagger")
    train_tagger(train_df, model_path)
    mentions = explode_mentions(load_tagger(spark, model_path)(test_df, "title"))
    return mentions.select("tag_id", "start", *ENTITY)


def extract_entities_pretrained_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Extract named entities from all merged titles with a model trained on a separate corpus.

    If ``model_path`` is not given, a tagger is first trained on the tagged archive.
    """
    if model_path is None:
        model_path = work_folder(spark, "tagger")
        train_tagger(tagged_titles(spark, data_dir), model_path)
    titles = read_merged_titles(spark, data_dir)
    return extract_mentions(titles, load_tagger(spark, model_path)).select(
        *MENTION_COLUMNS
    )


def learned_title_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a prefilter for titles without entities and flag which test titles can skip NER."""
    train_df, test_df = _split_train_test(spark, data_dir)
    return fit_prefilter(train_df)(test_df).select("tag_id", "score", "keep")


def predict_discussed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from its title whether a new post will be discussed, alongside the actual outcome."""
    posts = read_table(spark, data_dir, "social_posts")
    posts = posts.dropna(subset=["title", "num_comments", "created_utc"])
    is_train = col("created_utc") < seconds_since_epoch(TITLES_CUTOFF)
    test_df = (
        posts.filter(~is_train)
        .withColumn("discussed", exceeds_comment_threshold())
        .drop("num_comments")
    )
    return fit_discussion_scorer(posts.filter(is_train))(test_df)


def forecast_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of mentions for entities with enough history, alongside the actuals."""
    return forecast_weekly_mentions(
        dated_mentions(tagged_titles(spark, data_dir)), FORECAST_START_DATE
    )


def cluster_trend_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities by monthly mention profile, such as rising, declining or seasonal."""
    mentions = dated_mentions(tagged_titles(spark, data_dir))
    return cluster_profiles(compute_monthly_profiles(mentions, DEFAULT_YEAR))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the merged titles, with their monthly share and top entities."""
    return compute_monthly_topics(
        read_merged_titles(spark, data_dir), load_gazetteer_recogniser(spark, data_dir)
    )


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten artists that each user had not yet played at the cut-off."""
    plays_df = plays(read_table(spark, data_dir, "play_log"))
    return recommend(
        plays_df.filter(col("ts") < seconds_since_epoch(PLAYS_CUTOFF) * 1000)
    )

"""Ready-to-run trend reports over a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from trendloom.inputs import (
    extract_gazetteer_mentions,
    load_gazetteer_recogniser,
    tagged_titles,
)
from trendloom.news.titles import DEFAULT_YEAR
from trendloom.recognition.mentions import dated_mentions, explode_mentions
from trendloom.sources.tables import read_table
from trendloom.trends import channels, names, rankings, series
from trendloom.trends.comovement import find_correlated_pairs
from trendloom.trends.context import rank_context_words
from trendloom.trends.cube import build_cube


def _load_dated_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dated_mentions(tagged_titles(spark, data_dir))


def monthly_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most mentioned entities per month from the raw news and posts."""
    return rankings.rank_monthly_entities(extract_gazetteer_mentions(spark, data_dir))


def weekly_rising_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten entities by growth over their own recent baseline."""
    return rankings.rank_weekly_rising_entities(_load_dated_mentions(spark, data_dir))


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's monthly share of mentions among entities with the same label."""
    return rankings.compute_share_of_voice(_load_dated_mentions(spark, data_dir))


def peak_day_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top titles on each entity's peak day to show what drove its trend."""
    return rankings.rank_peak_day_titles(_load_dated_mentions(spark, data_dir))


def entity_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series per frequent entity, with moving average and running total."""
    return series.build_daily_series(
        _load_dated_mentions(spark, data_dir), DEFAULT_YEAR
    )


def entity_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each entity's mentions."""
    return series.compute_monthly_change(_load_dated_mentions(spark, data_dir))


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an entity's mentions spike above its trailing four-week baseline."""
    return series.detect_bursts(_load_dated_mentions(spark, data_dir))


def emerging_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new entities that are mentioned repeatedly in their first two weeks.

    Entities first seen before February are excluded, as every entity looks new at that point.
    """
    return series.find_emerging_entities(
        _load_dated_mentions(spark, data_dir),
        new_from=datetime.date(DEFAULT_YEAR, 2, 1),
    )


def entity_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's first, last and peak dates, and its longest streak and gap."""
    return series.summarize_lifecycles(_load_dated_mentions(spark, data_dir))


def entity_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify entities as rising, falling or flat by linear regression on their daily mentions."""
    return series.fit_trend_lines(_load_dated_mentions(spark, data_dir), DEFAULT_YEAR)


def mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, titles and entities by period, label and source, with all subtotals."""
    return build_cube(tagged_titles(spark, data_dir))


def comoving_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs with correlated weekly mention counts over the 52 full weeks of 2016."""
    first_monday = datetime.date.fromisocalendar(DEFAULT_YEAR, 1, 1)
    return find_correlated_pairs(_load_dated_mentions(spark, data_dir), first_monday)


def entity_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five title words most strongly associated with each entity."""
    return rank_context_words(tagged_titles(spark, data_dir))


def entity_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that the model labels inconsistently, and resolve each to its majority label."""
    return names.find_label_conflicts(explode_mentions(tagged_titles(spark, data_dir)))


def entity_alias_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spellings that differ in case, spacing, article or possessive to one canonical name."""
    return names.merge_aliases(explode_mentions(tagged_titles(spark, data_dir)))


def resolve_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each day's surname-only mentions to the past month's most mentioned full-name match."""
    return names.resolve_surnames(_load_dated_mentions(spark, data_dir))


def entity_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rare misspellings to a much more common name at edit distance 1."""
    return names.find_spelling_corrections(
        explode_mentions(tagged_titles(spark, data_dir))
    )


def news_vs_social_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's share of mentions in the news and on social media."""
    return channels.compare_channel_coverage(
        extract_gazetteer_mentions(spark, data_dir)
    )


def news_social_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate by how many days each entity's social mentions lead or lag its news mentions."""
    return channels.compute_lead_lag(_load_dated_mentions(spark, data_dir))


def entity_comment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure comment engagement on the posts that mention each entity."""
    posts = read_table(spark, data_dir, "social_posts")
    return channels.compute_comment_engagement(
        posts, load_gazetteer_recogniser(spark, data_dir)
    )


def posts_after_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each social mention to the latest news title about the same entity."""
    return channels.find_latest_news_before_posts(tagged_titles(spark, data_dir))

"""Clean dated titles from multiple sources and merge them into one dataset."""

import datetime
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, lit, row_number

from trendloom.functions.logic import all_of
from trendloom.functions.numbers import lenient_int
from trendloom.functions.text import is_non_empty
from trendloom.functions.times import (
    calendar_date,
    date_parts,
    from_epoch_seconds,
    parse_zoned_time,
    seconds_since_epoch,
)
from trendloom.operators.lineage import with_pushdown_barrier

DATE_PARTS = ("year", "month", "day")
DEFAULT_YEAR = 2016

# A post must have more comments than this to be included.
COMMENT_THRESHOLD = 10


@dataclass(frozen=True)
class TitleSource:
    """A DataFrame with any schema, and the rules for extracting a date and title from it.

    ``date_columns`` names the raw columns used to derive the integer ``parts`` (year, month, day).
    ``wanted`` is an additional row filter. ``may_be_in`` takes a first and last day and returns a
    predicate on the raw columns that can be pushed down to the scan to skip other days.
    """

    name: str
    rows: DataFrame
    title_column: str
    date_columns: Sequence[str]
    parts: Mapping[str, Column]
    wanted: Column | bool = True
    may_be_in: Callable[[datetime.date, datetime.date], Column] | None = None


def news_source(news_df: DataFrame) -> TitleSource:
    """Create a source of news headlines, leniently parsing date parts such as ``3.0``."""
    parts = {part: lenient_int(F.col(part)) for part in DATE_PARTS}
    return TitleSource("news", news_df, "title", DATE_PARTS, parts)


def exceeds_comment_threshold(comments_above: int = COMMENT_THRESHOLD) -> Column:
    """Return a predicate for posts with more than ``comments_above`` comments."""
    return F.col("num_comments") > comments_above


def social_source(
    posts_df: DataFrame, comments_above: int = COMMENT_THRESHOLD
) -> TitleSource:
    """Create a source of posts above the comment threshold, with UTC dates from epoch seconds."""
    parts = date_parts(from_epoch_seconds(F.col("created_utc")))
    comment_filter = exceeds_comment_threshold(comments_above)
    return TitleSource(
        "social",
        posts_df,
        "title",
        ["created_utc"],
        parts,
        comment_filter,
        _posted_between,
    )


def _posted_between(first_day: datetime.date, last_day: datetime.date) -> Column:
    start = datetime.datetime.combine(first_day, datetime.time.min)
    end = datetime.datetime.combine(last_day, datetime.time.max)
    return F.col("created_utc").between(
        seconds_since_epoch(start), seconds_since_epoch(end)
    )


def article_source(articles_df: DataFrame) -> TitleSource:
    """Create a source of article headlines, with UTC dates from timestamps with an offset."""
    parts = date_parts(parse_zoned_time(F.col("issued")))
    return TitleSource("articles", articles_df, "headline", ["issued"], parts)


def clean_source(source: TitleSource, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(year, month, day, title)`` of the wanted, complete rows of one year.

    Titles are left as they are, and impossible dates such as 30 February stay.
    """
    title = F.col(source.title_column)
    df = source.rows.filter(is_non_empty(title) & source.wanted)
    if source.may_be_in:
        df = df.filter(
            source.may_be_in(datetime.date(year, 1, 1), datetime.date(year, 12, 31))
        )
    return (
        with_pushdown_barrier(df, **source.parts)
        .select(*DATE_PARTS, title.alias("title"))
        .filter(F.col("year") == year)
        .dropna(subset=["month", "day"])
    )


def flag_valid_rows(source: TitleSource, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add integer date parts and an ``is_kept`` flag marking rows :func:`clean_source` keeps."""
    has_date_in_year = (
        (F.col("year") == year) & F.col("month").isNotNull() & F.col("day").isNotNull()
    )
    is_valid = (
        is_non_empty(F.col(source.title_column)) & source.wanted & has_date_in_year
    )
    return with_pushdown_barrier(source.rows, **source.parts).withColumn(
        "is_kept", is_valid.eqNullSafe(True)
    )


def merge_sources(
    sources: Iterable[TitleSource], year: int = DEFAULT_YEAR
) -> DataFrame:
    """Union the cleaned titles of all sources, adding a ``source`` column. Duplicates are kept."""
    cleaned_dfs = [
        clean_source(source, year).select(lit(source.name).alias("source"), "*")
        for source in sources
    ]
    return reduce(DataFrame.unionByName, cleaned_dfs)


def merge_sources_for_day(
    sources: Iterable[TitleSource], day: datetime.date
) -> DataFrame:
    """Run :func:`merge_sources` for one day, pushing down the date filter where supported."""
    filtered_sources = [
        (
            replace(source, rows=source.rows.filter(source.may_be_in(day, day)))
            if source.may_be_in
            else source
        )
        for source in sources
    ]
    is_target_day = (F.col("month") == day.month) & (F.col("day") == day.day)
    return merge_sources(filtered_sources, day.year).filter(is_target_day)


def audit_sources(
    sources: Iterable[TitleSource], year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count rows remaining after each cleaning step, per source and in ``total``, in one scan."""
    counts_df = reduce(
        DataFrame.unionByName,
        [_count_rows_per_step(source, year) for source in sources],
    )
    return (
        counts_df.withColumn("source", explode(array("source", lit("total"))))
        .groupBy("source")
        .agg(*[F.sum(step).alias(step) for step in counts_df.columns[1:]])
    )


def _count_rows_per_step(source: TitleSource, year: int) -> DataFrame:
    raw_cols = [
        F.col(name).cast("string")
        for name in (*source.date_columns, source.title_column)
    ]
    predicates_by_step = {
        "rows_read": [],
        "complete_raw": [is_non_empty(col) for col in raw_cols],
        "complete_typed": [F.col(f"typed_{part}").isNotNull() for part in DATE_PARTS],
        "in_year": [F.col("typed_year") == year],
        "kept": [source.wanted],
    }
    cumulative_filter, count_cols = lit(True), []
    for step, predicates in predicates_by_step.items():
        cumulative_filter = all_of([cumulative_filter, *predicates])
        count_cols.append(count_if(cumulative_filter).alias(step))
    typed_df = source.rows.withColumns(
        {f"typed_{part}": source.parts[part] for part in DATE_PARTS}
    )
    return typed_df.agg(lit(source.name).alias("source"), *count_cols)


def title_date() -> Column:
    """Return a merged title's calendar date, or null if its parts do not form a valid date."""
    return calendar_date(*map(F.col, DATE_PARTS))


def counts_by_date(titles_df: DataFrame) -> DataFrame:
    """Count titles per date, sorted and numbered by date within each year, with nulls first."""
    counts_df = titles_df.groupBy("year", title_date().alias("date")).agg(
        count("*").alias("titles")
    )
    position = row_number().over(Window.partitionBy("year").orderBy("date"))
    sorted_df = counts_df.withColumn("position", position).orderBy("year", "position")
    return sorted_df.select("position", "date", "titles")


def counts_by_month_and_day(titles_df: DataFrame) -> DataFrame:
    """Count titles by month and by day of month across all months, labelled by ``grain``."""
    daily_counts_df = titles_df.groupBy(*DATE_PARTS).agg(count("*").alias("titles"))
    return (
        daily_counts_df.withColumnRenamed("day", "day_of_month")
        .unpivot(["year", "titles"], ["month", "day_of_month"], "grain", "period")
        .groupBy("grain", "period", "year")
        .agg(F.sum("titles").alias("titles"))
    )

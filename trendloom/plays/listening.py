"""Reports on song popularity, listening activity and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    hour,
    lit,
    struct,
    when,
)

from trendloom.functions.numbers import whole_number
from trendloom.functions.times import day_of_week, from_epoch_millis, week_start
from trendloom.operators.joins import lookup_join, salted_join
from trendloom.operators.ranking import top_per_group
from trendloom.plays.facts import (
    SONG_KEY,
    has_user_and_time,
    is_song_start,
    plays,
    build_song_lookup,
)

DURATION_MODES = ("truncate", "round")


def weekly_chart(events: DataFrame, catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top catalogue songs for each week, ranked by distinct listeners.

    Listens are deduplicated by song, user and second, so redelivered events and duplicate
    catalogue records count once.
    """
    keyed_plays = plays(events).withColumn("seconds", whole_number(col("length")))
    song_lookup = build_song_lookup(catalog).drop("artistid").dropna().distinct()
    totals = (
        salted_join(keyed_plays, song_lookup, SONG_KEY)
        .groupBy(week_start(col("start_time")).alias("week"), "songid", "userid")
        .agg(count_distinct("start_time").alias("listens"))
        .groupBy("week", "songid")
        .agg(count("*").alias("listeners"), F.sum("listens").alias("listens"))
    )
    order_by = [desc("listeners"), desc("listens"), "songid"]
    song_names = catalog.groupBy(col("song_id").alias("songid")).agg(
        F.min("title").alias("title"), F.min("artist_name").alias("artist_name")
    )
    chart = top_per_group(totals, ["week"], order_by, top_n).join(song_names, "songid")
    return chart.select(
        "week", "rank", "songid", "title", "artist_name", "listeners", "listens"
    )


def listening_hours(events: DataFrame) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with the share of the level's plays."""
    start = col("start_time")
    hourly_counts = (
        plays(events)
        .fillna("(unknown)", ["level"])
        .groupBy(
            day_of_week(start).alias("weekday"), hour(start).alias("hour"), "level"
        )
        .agg(count("*").alias("plays"), count_distinct("userid").alias("listeners"))
    )
    level_plays = F.sum("plays").over(Window.partitionBy("level"))
    return hourly_counts.withColumn("share", col("plays") / level_plays)


def sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and summarise each user session: duration, counts and entry/exit pages."""
    session_events = events.filter(
        has_user_and_time() & col("sessionid").isNotNull()
    ).distinct()
    is_named_play = (
        is_song_start() & col("artist").isNotNull() & col("song").isNotNull()
    )
    page_view = struct("ts", "iteminsession", "page")
    summaries = session_events.groupBy("userid", "sessionid").agg(
        F.min(page_view).alias("entry"),
        F.max(page_view).alias("exit"),
        count("*").alias("events"),
        count_if(is_song_start()).alias("plays"),
        count_distinct(when(is_named_play, struct("artist", "song"))).alias("songs"),
    )
    return summaries.select(
        "userid",
        "sessionid",
        from_epoch_millis(col("entry.ts")).alias("started"),
        from_epoch_millis(col("exit.ts")).alias("ended"),
        (col("exit.ts") - col("entry.ts")).alias("duration_ms"),
        "events",
        "plays",
        "songs",
        col("entry.page").alias("entry_page"),
        col("exit.page").alias("exit_page"),
    )


def count_match_outcomes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays by catalogue match outcome for each duration rounding mode.

    Plays are pre-aggregated by artist, song and length, so a popular song is looked up once.
    """
    play_counts = (
        plays(events).groupBy("artist", "song", "length").agg(count("*").alias("plays"))
    )
    songs = catalog.select("artist_name", "title", "duration").toDF(
        "artist", "song", "length"
    )
    lookups_by_outcome = {
        "matched": _unpivot_duration_modes(songs).drop("length"),
        "duration_differs": songs.select("artist", "song"),
        "unknown_song": songs.select("artist"),
    }
    joined = _unpivot_duration_modes(play_counts)
    is_incomplete = (
        col("artist").isNull() | col("song").isNull() | col("length").isNull()
    )
    outcome = when(is_incomplete, "incomplete")
    for name, lookup in lookups_by_outcome.items():
        flagged = lookup.distinct().withColumn(name, lit(True))
        joined = lookup_join(joined, flagged, lookup.columns, "left")
        outcome = outcome.when(col(name), name)
    outcome = outcome.otherwise("unknown_artist").alias("outcome")
    return joined.groupBy("mode", outcome).agg(F.sum("plays").alias("plays"))


def _unpivot_duration_modes(df: DataFrame) -> DataFrame:
    wide_df = df.withColumns(
        {mode: whole_number(col("length"), mode) for mode in DURATION_MODES}
    )
    return wide_df.unpivot(df.columns, list(DURATION_MODES), "mode", "seconds")


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by the week of the first play."""
    user_weeks = plays(events).select(
        "userid", week_start(col("start_time")).alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("userid")))
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )

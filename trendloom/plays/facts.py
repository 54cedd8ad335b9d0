"""Build the songplays fact table by joining song-start events to the catalogue.

These functions accept either the raw event log and catalogue or their staging tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5

from trendloom.functions.numbers import whole_number
from trendloom.functions.times import (
    MAX_EPOCH_SECONDS,
    from_epoch_seconds,
    millis_to_seconds,
)
from trendloom.operators.joins import find_hot_keys, lookup_join, salted_join
from trendloom.plays.tables import SONGPLAYS

# The log has no song ids, so the join key is title, artist and duration in whole seconds.
SONG_KEY = ("song", "artist", "seconds")

# Event columns required to build the fact table.
EVENT_COLUMNS = (
    "page",
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
    "song",
    "artist",
    "length",
)


def is_song_start() -> Column:
    """Return a predicate that matches song-start events."""
    return col("page") == "NextSong"


def has_user_and_time() -> Column:
    """Check that an event has a user id and a timestamp after the epoch and before year 10000."""
    return col("userid").isNotNull() & col("ts").between(
        1, MAX_EPOCH_SECONDS * 1000 + 999
    )


def start_time() -> Column:
    """Return the event timestamp truncated to whole seconds."""
    return from_epoch_seconds(millis_to_seconds(col("ts")))


def plays(events: DataFrame) -> DataFrame:
    """Filter to song starts with a valid user and time and add ``start_time``. Keep duplicates."""
    song_starts = events.filter(is_song_start() & has_user_and_time())
    return song_starts.withColumn("start_time", start_time())


def build_song_lookup(catalog: DataFrame, rounding: str = "truncate") -> DataFrame:
    """Map ``SONG_KEY`` to ``songid`` and ``artistid``, with one row per catalogue record."""
    return catalog.select(
        col("title").alias("song"),
        col("artist_name").alias("artist"),
        whole_number(col("duration"), rounding).alias("seconds"),
        col("song_id").alias("songid"),
        col("artist_id").alias("artistid"),
    )


def _with_song_key(events: DataFrame, rounding: str) -> DataFrame:
    return events.withColumn("seconds", whole_number(col("length"), rounding))


def find_hot_song_keys(
    events: DataFrame, catalog: DataFrame, rounding: str = "truncate"
) -> list[int]:
    """Return the hashes of the skewed song keys that :func:`match_songs` should salt."""
    return find_hot_keys(
        _with_song_key(events, rounding), build_song_lookup(catalog, rounding), SONG_KEY
    )


def match_songs(
    events: DataFrame,
    catalog: DataFrame,
    rounding: str = "truncate",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Left join events to the catalogue: one row per match, or one with null ids if unmatched.

    ``is_matched`` flags matches, since a catalogue record may itself have null ids. ``rounding``
    controls how durations are converted to whole seconds. Detecting hot keys evaluates ``events``
    a second time; if that is expensive, run :func:`find_hot_song_keys` on the upstream rows and
    pass the result as ``hot``.
    """
    keyed_events = _with_song_key(events, rounding)
    song_lookup = build_song_lookup(catalog, rounding).withColumn(
        "is_matched", lit(True)
    )
    if hot is None:
        joined = salted_join(keyed_events, song_lookup, SONG_KEY, "left")
    else:
        joined = lookup_join(keyed_events, song_lookup, SONG_KEY, "left", hot)
    return joined.fillna(False, ["is_matched"])


def matched_plays(
    events: DataFrame,
    catalog: DataFrame,
    rounding: str = "truncate",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Return the :func:`songplays` rows with all event and lookup columns retained."""
    playid = md5(col("start_time").cast("string"))
    joined = match_songs(plays(events), catalog, rounding, hot)
    return joined.withColumn("playid", playid).withColumnRenamed(
        "useragent", "user_agent"
    )


def songplays(
    events: DataFrame, catalog: DataFrame, rounding: str = "truncate"
) -> DataFrame:
    """Build the fact rows. ``playid`` hashes the start time, so same-second plays share an id."""
    return matched_plays(events, catalog, rounding).select(*SONGPLAYS.columns)


def session_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a fact table variant that includes anonymous plays, keyed by session and start time.

    Events need a session id or a timestamp; ``playid`` is null if either is missing.
    """
    has_time_or_session = col("ts").isNotNull() | col("sessionid").isNotNull()
    key_cols = [col(name).cast("string") for name in ("sessionid", "start_time")]
    return (
        match_songs(events.filter(is_song_start() & has_time_or_session), catalog)
        .withColumn("start_time", start_time())
        .withColumn("playid", md5(concat(*key_cols)))
        .withColumnRenamed("useragent", "user_agent")
        .select(*SONGPLAYS.columns)
    )

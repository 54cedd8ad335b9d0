"""The four dimension tables of the plays star schema.

Deduplication is on all columns, not by key: a user seen as both free and paid has two rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, month, weekofyear, year

from trendloom.functions.numbers import whole_number
from trendloom.functions.times import day_of_week
from trendloom.plays.facts import is_song_start
from trendloom.plays.tables import ARTISTS, SONGS, USERS


def users(events: DataFrame) -> DataFrame:
    """Return each user's distinct name, gender and level combinations from song-start events."""
    play_events = events.filter(is_song_start() & col("userid").isNotNull())
    users_df = play_events.select("userid", "firstname", "lastname", "gender", "level")
    return USERS.conform(users_df).distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Return distinct catalogue songs with a non-null id, with duration in whole seconds."""
    songs_df = catalog.filter(col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", whole_number(col("duration"))
    )
    return SONGS.conform(songs_df).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    """Return distinct catalogue artists with a non-null id, with coordinates in whole degrees."""
    coordinates = [
        whole_number(col(name)) for name in ("artist_latitude", "artist_longitude")
    ]
    artists_df = catalog.filter(col("artist_id").isNotNull()).select(
        "artist_id", "artist_name", "artist_location", *coordinates
    )
    return ARTISTS.conform(artists_df).distinct()


def calendar_parts(songplays: DataFrame) -> DataFrame:
    """Extract integer date parts from each fact row's start time, with ISO weeks and Sunday as 0.

    The ``time`` table declares ``weekday`` as a boolean, so once loaded it only means "not Sunday".
    """
    start_time = col("start_time")
    return songplays.filter(start_time.isNotNull()).select(
        start_time,
        hour(start_time).alias("hour"),
        dayofmonth(start_time).alias("day"),
        weekofyear(start_time).alias("week"),
        month(start_time).alias("month"),
        year(start_time).alias("year"),
        day_of_week(start_time).alias("weekday"),
    )

"""Table definitions for the plays warehouse: two staging tables, one fact and four dimensions."""

from dataclasses import replace

from trendloom.sources.warehouse import Field, Table

INTEGER_DECIMAL = "decimal(18,0)"


def _staging_text_field(name: str) -> Field:
    return Field(name, width=256)


STAGING_EVENTS = Table(
    "staging_events",
    (
        _staging_text_field("artist"),
        _staging_text_field("auth"),
        _staging_text_field("firstname"),
        _staging_text_field("gender"),
        Field("iteminsession", "int"),
        _staging_text_field("lastname"),
        Field("length", INTEGER_DECIMAL),
        _staging_text_field("level"),
        _staging_text_field("location"),
        _staging_text_field("method"),
        _staging_text_field("page"),
        Field("registration", INTEGER_DECIMAL),
        Field("sessionid", "bigint"),
        _staging_text_field("song"),
        Field("status", "int"),
        Field("ts", "bigint"),
        _staging_text_field("useragent"),
        Field("userid", "bigint"),
    ),
    key=("userid",),
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        _staging_text_field("artist_id"),
        _staging_text_field("artist_name"),
        Field("artist_latitude", INTEGER_DECIMAL),
        Field("artist_longitude", INTEGER_DECIMAL),
        _staging_text_field("artist_location"),
        _staging_text_field("song_id"),
        _staging_text_field("title"),
        Field("duration", INTEGER_DECIMAL),
        Field("year", "int"),
    ),
    key=("song_id",),
)

SONGPLAYS = Table(
    "songplays",
    (
        Field("playid", required=True),
        Field("start_time", "timestamp_ntz", required=True),
        Field("userid", "bigint", required=True),
        Field("level"),
        Field("songid"),
        Field("artistid"),
        Field("sessionid", "bigint"),
        Field("location"),
        Field("user_agent"),
    ),
    key=("playid",),
)

# The fact table for incremental loads, with one partition per run. It retains the event's ``ts``
# because Spark can push Parquet filters down on integers but not on timestamp_ntz columns.
# ``event`` is the event's row hash, and ``copy`` distinguishes duplicate events within a run.
BATCHED_SONGPLAYS = replace(
    SONGPLAYS,
    fields=(
        *SONGPLAYS.fields,
        Field("ts", "bigint"),
        Field("event", "binary"),
        Field("copy", "bigint"),
    ),
    batched=True,
)

USERS = Table(
    "users",
    (
        Field("userid", "bigint", required=True),
        Field("first_name"),
        Field("last_name"),
        Field("gender"),
        Field("level"),
    ),
    key=("userid",),
)

SONGS = Table(
    "songs",
    (
        Field("songid", required=True),
        Field("title"),
        Field("artistid"),
        Field("year", "int"),
        Field("duration", INTEGER_DECIMAL),
    ),
    key=("songid",),
)

# The misspelling "lattitude" is kept for compatibility with existing reports.
ARTISTS = Table(
    "artists",
    (
        Field("artistid", required=True),
        Field("name"),
        Field("location"),
        Field("lattitude", INTEGER_DECIMAL),
        Field("longitude", INTEGER_DECIMAL),
    ),
    key=("artistid",),
)

TIME = Table(
    "time",
    (
        Field("start_time", required=True),
        Field("hour", required=True),
        Field("day", required=True),
        Field("week", required=True),
        Field("month", required=True),
        Field("year", required=True),
        Field("weekday", "boolean", required=True),
    ),
    key=("start_time",),
)

PLAYS_TABLES = (STAGING_EVENTS, STAGING_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

"""Rows at the edges of every rule. All are made up for the tests, the damaged lines too."""

import datetime
import json

NAN, INFINITY = float("nan"), float("inf")
NEW_YEAR_EPOCH_SECONDS = 1_451_606_400
NOON = datetime.datetime(2016, 3, 7, 12)

# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIME = datetime.datetime(2016, 10, 16, 0, 30)


def hours(count: float) -> datetime.timedelta:
    return datetime.timedelta(hours=count)


def tagged(tag_id: int, *entities: str | tuple, published=NOON, **overrides) -> dict:
    """Build a ``tagged_titles`` row. Entities without a label default to PERSON."""
    pairs = [
        (entity, "PERSON") if isinstance(entity, str) else entity for entity in entities
    ]
    return {
        "tag_id": tag_id,
        "source": "news",
        "published": published,
        "received": published or NOON,
        "title": " meets ".join(str(text) for text, _ in pairs),
        "ner": [{"text": text, "label": label} for text, label in pairs],
        **overrides,
    }


def make_play_event(ts: int | None, userid: int | None = 1, **overrides) -> dict:
    """Build a NextSong event for the default song from :func:`record`."""
    song = {"page": "NextSong", "artist": "The Odds", "song": "Edge", "length": 218.2}
    return {
        **song,
        "ts": ts,
        "userid": userid,
        "sessionid": 1,
        "level": "free",
        **overrides,
    }


def record(**overrides) -> dict:
    """Build a ``song_catalog`` row."""
    song = {"song_id": "S1", "title": "Edge", "duration": 218.9, "year": 0}
    return {
        **song,
        "num_songs": 1,
        "artist_id": "A1",
        "artist_name": "The Odds",
        **overrides,
    }


def make_archive_rows(path: str, *lines: str) -> list[tuple]:
    """Build the ``(path, line_no, line)`` archive rows for one file."""
    return [(path, line_no, line) for line_no, line in enumerate(lines, start=1)]


EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "\\N",
    "null",
    "title",
    "#Vel",
    " \tPort Vel Courier ",
    "Vel,Vel;Velvet 5Vel Vel_ \U0001d400Vel \U0001f600Vel",
    'Vel said "no"\r\nand `left`\rwith Zürich\\',
    "Zürich, Zrich, Zu\u0308rich and 東京 /é/ BALLOT",
    "A.B. Inc.A.B. Inc. (Odd) x(Odd) on Vel Day",
    "Vel SUMMİT",
]
NON_CANONICAL_NUMBERS = ["3.7", " 3\t", "+3", "3e0", ".3e1", "3.", "-0.5", "13"]
INVALID_NUMBERS = ["1e10", "0x3", "3d", "\u0663", "", None]
POST_TIMES = [
    NEW_YEAR_EPOCH_SECONDS - 1,
    NEW_YEAR_EPOCH_SECONDS,
    1_476_577_800,
    1_483_228_799,
    -1,
    2**62,
    -(2**63),
    None,
]
EDGE_CASE_LENGTHS = [None, NAN, INFINITY, 1e18, -0.0, 0.0, 218.5, 219.0]
T0 = (NEW_YEAR_EPOCH_SECONDS + 14 * 86_400 + 17 * 3_600) * 1000

EDGE_CASE_JSON = [
    "",
    "null",
    "[{}]",
    "7",
    "{}",
    ' {"userid": "7", "userId": "8", "year": "2014", "Year": 1}\r',
    '{"userid":1} trailing',
    '{"userid":1}{"userid":2}',
    '{"userid":1},{"userid":2}',
    '{"userid":1}]}',
    "{'userid':1}",
    '{"userid":01}',
    '{"song":"cut of',
    '{"song":"bad \\q escape"}',
    '{"userid":"","ts":true,"status":2147483648,"length":-40.6,"duration":"1e2","year":" 7"}',
    '{"ts":9223372036854775807,"sessionid":9223372036854775808,"length":1e18,"duration":1e-999}',
    '{"song":1999,"title":true,"artist":{"a":[1,"b"]},"page":"","level":"\\u00e9\\n "}',
    '{"track":"text","http":{"0":"GET"},"artist_id":null}',
    '{"track":{"Artist":"x","title":7,"seconds":"218.9"},"http":["GET"]}',
    json.dumps({"location": "\U0001f600" * 256, "artist_location": "\U0001f600" * 256}),
    json.dumps({"location": "x" * 257, "title": "x" * 257}),
    *[json.dumps(record(title="Late", song_id="S9"))] * 2,
    json.dumps(record(song_id="S8")),
]

ROWS_BY_TABLE = {
    "news_articles": [
        *[
            ("2016", "2", day, title)
            for title in EDGE_CASE_TITLES
            for day in ("29", "30")
        ],
        *[
            ("2016", month, "1", "Vel")
            for month in NON_CANONICAL_NUMBERS + INVALID_NUMBERS
        ],
        *[("2016", "12", "29", "Vel")] * 2,
        ("year", "month", "day", "title"),
        (None, None, None, None),
    ],
    "social_posts": [
        *[(title, 11, title, NEW_YEAR_EPOCH_SECONDS) for title in EDGE_CASE_TITLES],
        *[("0", 2**31 - 1, "Vel", time) for time in POST_TIMES],
        *[
            ("0", comments, "Vel and Vel", 1_483_000_000)
            for comments in (None, -1, 0, 10, 11)
        ],
        ("row_label", None, "title", None),
        (None, None, None, None),
    ],
    "article_bodies": [
        (
            -1,
            "2015-12-31T23:30:00-05:00",
            "Vel",
            "\U0001f600 Port\nVel " + "Port Vel. " * 500,
        ),
        (-2, "2017-01-01T17:59:59+18:00", "Port Vel", "Vel"),
        (-3, "2016-06-01T00:00:00+18:01", "Too far east", ""),
        (-4, "2016-02-30T10:00:00Z", "No such day", None),
        (-5, "2016-06-01T24:00:00Z", "No such hour", "Vel Day"),
        (-6, "2016-06-01T23:45:00-00:30", "Just west", "Vel"),
        (-7, "2016-06-01T10:00:00Z\n", "Line end", "Vel"),
        (-8, None, None, "Vel"),
    ],
    "gazetteer": [
        ("Port Vel", "GPE", datetime.date(2016, 7, 1)),
        ("Vel", "PERSON", None),
        ("Vel", "GPE", datetime.date(2016, 8, 1)),
        ("Vel Courier", "ORG", None),
        ("Vel Day", "DATE", datetime.date(2016, 9, 1)),
        *[(phrase, "GPE", None) for phrase in ("Zürich", "Zrich", "東京", "")],
        *[(phrase, "ORG", None) for phrase in ("A.B. Inc.", "(Odd)", "(Odd)")],
    ],
    "tagged_titles": [
        tagged(
            -1,
            "Ada Quill",
            "Ada Quill",
            ("Ada Quill", "ORG"),
            (None, "GPE"),
            ("Vel", None),
        ),
        tagged(-2, "Ada Quill", ("", "ORG"), published=None),
        tagged(-3, "Ada Quill", title=None, source=None),
        tagged(-4, ner=None),
        tagged(-5, ner=[None, {"text": "Monday", "label": "DATE"}], source="News"),
        tagged(-6, "Ada Quill", title=" a/é/b ", published=NOON - hours(72)),
        tagged(-7, "Ada Quill", title="ab", source="social"),
        tagged(
            -8, "Ada Quil", "Ada Quills", "Ida Quill", "Ada Qiull", "Ada Qu\U0001f600ll"
        ),
        tagged(
            -9,
            "The  ADA\u00a0Quill’s ",
            "the the ada quill",
            "Ade\u0301",
            "ADÉ",
            "the 's",
        ),
        tagged(
            -10, "Bo", "Cy", published=DST_GAP_TIME, received=DST_GAP_TIME + hours(30.5)
        ),
        tagged(
            -11, "Bo", "Cy", published=DST_GAP_TIME, received=DST_GAP_TIME + hours(900)
        ),
        *[
            tagged(
                -12 - i,
                "Bo",
                "Cy",
                published=DST_GAP_TIME + hours(offset),
                source="social",
            )
            for i, offset in enumerate(
                [-0.001, 0, 24, 24.000001, 72, 72.000001, 120.000001, 169]
            )
        ],
        tagged(-28, "Bo", "Cy", published=datetime.datetime(1, 1, 8)),
        tagged(
            -29,
            "Bo",
            "Cy",
            published=datetime.datetime(1969, 12, 31, 23, 59, 59, 999_999),
        ),
        *[tagged(-30 - i, *[f"Guest {n}" for n in range(70 + i)]) for i in range(3)],
        *[tagged(-40 - i, f"Link {i}", f"Link {i + 1}") for i in range(3)],
    ],
    "documents": [
        (-1, None),
        (-2, ""),
        (-3, "McX iPhone Ada  Quill, Ada Quill\nÉa Ωb C3PO ǅa A\u0301b \U0001d400x Yz"),
    ],
    "play_log": [
        *[
            make_play_event(ts)
            for ts in (None, 0, -1, -1001, 1, 253_402_300_799_999, 253_402_300_800_000)
        ],
        *[
            make_play_event(T0 + i, length=length)
            for i, length in enumerate(EDGE_CASE_LENGTHS)
        ],
        *[
            make_play_event(T0, 2, level=level, firstname=level)
            for level in (None, "", "paid", "free") * 2
        ],
        *[
            make_play_event(T0 + offset, 3)
            for offset in (-1, 0, 1_800_000, 3_600_001, 10_800_000)
        ],
        *[
            make_play_event(T0 + 700_000 * i, 4, level="ab"[i % 7 > 4])
            for i in range(30)
        ],
        *[
            make_play_event(T0, 5, song=song)
            for song in ("Late", "No ids", "Edge ", None, "x" * 257)
        ],
        make_play_event(1_476_577_800_500, 6),
        make_play_event(T0, None),
        make_play_event(None, sessionid=None),
        make_play_event(T0, page="nextsong"),
        make_play_event(T0 - 5, page=None),
        {},
    ],
    "song_catalog": [
        *[record(artist_latitude=-0.4, artist_longitude=-40.6)] * 2,
        record(song_id="S2", duration=218.0, artist_location=""),
        record(title="No ids", song_id=None, artist_id=None),
        *[
            record(duration=length, artist_latitude=length)
            for length in EDGE_CASE_LENGTHS
        ],
        record(title="x" * 257),
        {},
    ],
    "json_lines": [
        row
        for folder in ("plays", "app", "songs", "other")
        for row in make_archive_rows(f"{folder}/odd name/_a=b%.json", *EDGE_CASE_JSON)
    ],
    "csv_lines": [
        *make_archive_rows(
            "posts/odd.csv",
            ",num_comments,title,created_utc",
            ",num_comments,title,created_utc",
            "",
            " ",
            ',,"",',
            '1,+12,"a,""b""",-007',
            '2,12.0,back\\slash,"5"',
            "3,2147483648, padded ,9223372036854775808",
            '4,1,"unclosed,5',
            '5,1,stray"quote,5',
            '6,1,"closed"early,5',
            "7,1",
            "7,1,carriage\rreturn,5\r",
            "8,1,extra,5,field",
        ),
        *make_archive_rows("posts/blank_header.csv", "", "1,2,three,4"),
        *make_archive_rows("news/only_header.csv", 'a,"",c'),
        *make_archive_rows("news/bad_header.csv", 'a,"b', "1,2"),
        *make_archive_rows(
            "news/types.csv",
            "a,b,c,d,e",
            "1,2147483648,1,NaN,",
            '"-2",1,.5e1,1,""',
            "x,y",
        ),
        *make_archive_rows(
            "songs/odd.csv",
            "1|first header|||||||1|1",
            "1|second header|||||||1|1",
            "1|A|'D''Odd | Co'|-40.6|+1e1|''|S| pad\\ |.5|2016.9",
            "x|A|N|NaN|1e18| |S|T|218.|99999999999",
            "1|A|D'Odd|||||||",
            "1|too|few",
            "|||||||||",
            "1|A|" + "x" * 257 + "|||||||",
        ),
    ],
}

"""Tests for streaming jobs with late data and failures between a batch write and its commit."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.odd_rows import NOON, T0, hours, make_play_event, tagged
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from trendloom.functions.times import to_epoch_micros
from trendloom.inputs import load_gazetteer_recogniser
from trendloom.plain_sql import load_statement
from trendloom.session import scoped_settings
from trendloom.sources.tables import read_table
from trendloom.streaming import state
from trendloom.streaming.echoes import HeadlineRepostCounts
from trendloom.streaming.entities import (
    EntityAlerts,
    EntityTable,
    PostMentions,
    TrendingWindows,
)
from trendloom.streaming.feeds import read_feed, replay_deliveries, split_by_arrival
from trendloom.streaming.job import MAX_TIME_RANGES, get_covering_time_ranges
from trendloom.streaming.plays import ListeningSessions, LiveSongplays

MINUTE_MS = 60_000

JOBS = [
    (PostMentions, "social_posts", "stream_post_mentions"),
    (TrendingWindows, "tagged_titles", "stream_trending_windows"),
    (EntityAlerts, "tagged_titles", "stream_entity_alerts"),
    (EntityTable, "tagged_titles", "stream_entity_dimension"),
    (HeadlineRepostCounts, "tagged_titles", "stream_news_social_echo"),
    (LiveSongplays, "play_log", "stream_songplays"),
    (ListeningSessions, "play_log", "stream_listening_spells"),
]


@pytest.mark.parametrize("job_class, table, sql", JOBS, ids=[job[2] for job in JOBS])
def test_matches_batch_sql_after_out_of_order_rows_and_crash(
    spark, odd_tables, tmp_path, monkeypatch, job_class, table, sql
):
    monkeypatch.setattr(state, "MAX_FOLDERS", 2)
    feed_dir = str(tmp_path / "feed")
    source_df = read_table(spark, odd_tables, table)

    def create_job():
        if job_class is PostMentions:
            return job_class(
                spark, str(tmp_path), load_gazetteer_recogniser(spark, odd_tables)
            )
        if job_class is LiveSongplays:
            return job_class(
                spark, str(tmp_path), read_table(spark, odd_tables, "song_catalog")
            )
        return job_class(spark, str(tmp_path))

    def start_query(job):
        if job_class is HeadlineRepostCounts:
            source_filters = [col("source") == source for source in ("news", "social")]
            return job.start(
                *[
                    read_feed(spark, feed_dir, table).filter(condition)
                    for condition in source_filters
                ]
            )
        return job.start(read_feed(spark, feed_dir, table))

    if job_class is EntityAlerts:
        batches = split_by_arrival(source_df, to_epoch_micros(col("received")), 3)
    else:
        batches = [
            source_df.filter(col("_metadata.row_index") % 3 == bucket)
            for bucket in range(3)
        ]

    def write_then_crash(batch_df, batch_id):
        create_job().process(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    failing_job = create_job()
    failing_job.process = write_then_crash
    replay_deliveries(batches[:1], feed_dir, lambda: start_query(create_job()))
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        replay_deliveries(batches[1:2], feed_dir, lambda: start_query(failing_job))
    replay_deliveries(batches[2:], feed_dir, lambda: start_query(create_job()))
    assert_same_rows(create_job().read(), run_sql(load_statement(sql), odd_tables))


def test_running_job_processes_new_files(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    job = EntityTable(spark, str(tmp_path))

    def append_to_feed(*titles):
        create_df(spark, titles, "tagged_titles").coalesce(1).write.mode(
            "append"
        ).parquet(feed_dir)

    append_to_feed(tagged(1, "Bo"))
    append_to_feed(tagged(2, "Bo", published=None))
    query = job.start(
        read_feed(spark, feed_dir, "tagged_titles", 1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_to_feed(tagged(3, "Bo", published=NOON - hours(5)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [batch_id for batch_id in range(5) if job.entities.has(batch_id)] == [
        0,
        1,
        2,
    ]
    assert collect_sorted_rows(job.read().drop("id")) == [
        ("Bo", "PERSON", NOON - hours(5), NOON, 3)
    ]


def test_late_plays_merge_sessions_and_update_session_start(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    play_counts = []
    for batch_id, minutes in enumerate([(0, 60, 200), (30, 60), (-30,), (200,)]):
        events_df = create_df(
            spark,
            [make_play_event(T0 + minute * MINUTE_MS) for minute in minutes],
            "play_log",
        )
        job.process(job.prepare(events_df), batch_id)
        play_counts.append(
            [row.plays for row in job.read().orderBy("started").collect()]
        )
    assert play_counts == [[1, 1, 1], [3, 1], [4, 1], [4, 1]]


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    job = EntityAlerts(spark, str(tmp_path))
    alerts = []
    for batch_id in range(3):
        received = NOON + hours(1_000 * batch_id)
        title = tagged(
            batch_id, "Bo", "Bo", published=datetime.datetime.min, received=received
        )
        job.process(job.prepare(create_df(spark, [title], "tagged_titles")), batch_id)
        alerts.append(collect_sorted_rows(job.read().select("tag_id")))
    assert alerts == [[], [(1,)], [(1,)]]


def test_very_late_row_gets_separate_time_range(spark):
    times = [(time,) for time in [-5_000, *range(1_000, 1_200)]]
    time_ranges = get_covering_time_ranges(
        create_df(spark, times, "time bigint"), col("time"), day_length=10
    )
    assert time_ranges[0] == (-5_000, -5_000) and len(time_ranges) == MAX_TIME_RANGES
    assert [
        (time,) for start, end in time_ranges for time in range(start, end + 1)
    ] == times


def test_state_table_limits_files_read_and_recovers_from_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "MAX_FOLDERS", 3)
    table = state.StateTable(
        spark, str(tmp_path), "time bigint", time="time", day_length=10
    )
    for batch_id in range(9):
        times = [batch_id, 1_000 * (batch_id + 1)]
        batch_df = create_df(spark, zip(times), "time bigint")
        time_ranges = [(time, time) for time in times]
        table.write(batch_id, batch_df, time_ranges)
    assert len(table.read([(0, 69)]).inputFiles()) <= 3
    assert collect_sorted_rows(table.read([(0, 69)])) == [
        (batch_id, batch_id) for batch_id in range(9)
    ]

    (tmp_path / "_finished" / "8").unlink()
    assert collect_sorted_rows(table.read([(0, 69)])) == [
        (batch_id, batch_id) for batch_id in range(8)
    ]
    table.write(8, batch_df, time_ranges)
    assert table.read().count() == table.read().distinct().count() == 18


def test_session_spans_week_boundary_in_state(spark, tmp_path):
    job = ListeningSessions(spark, str(tmp_path))
    week_end_ms = 2_400 * 7 * 24 * 60 * MINUTE_MS
    for batch_id, minutes in enumerate([(-20, 40), (10,)]):
        events_df = create_df(
            spark,
            [make_play_event(week_end_ms + minute * MINUTE_MS) for minute in minutes],
            "play_log",
        )
        job.process(job.prepare(events_df), batch_id)
    assert collect_sorted_rows(job.read().select("plays")) == [(3,)]


def test_plays_are_shuffled_once_for_deduplication_and_once_for_song_join(
    spark, tmp_path, monkeypatch
):
    song = {"title": "Tin", "artist_name": "Vel", "duration": 9.5, "song_id": "S1"}
    job = LiveSongplays(
        spark, str(tmp_path), create_df(spark, [song, song], "song_catalog")
    )
    first_play = {
        **make_play_event(T0),
        "song": "Tin",
        "artist": "Vel",
        "length": 9.1,
        "status": 200,
    }
    second_play = {**first_play, "status": None}
    unmatched_play = {**first_play, "song": None}
    write_plans, count_plans = [], []

    def capture_plans(target, action_name, plans):
        action = getattr(target, action_name)

        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        monkeypatch.setattr(target, action_name, wrapper)

    capture_plans(state, "write_partitioned", write_plans)
    capture_plans(type(job.catalog), "first", count_plans)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id, events in enumerate(
            [
                [first_play, first_play],
                [first_play, second_play, unmatched_play, unmatched_play],
            ]
        ):
            job.process(job.prepare(create_df(spark, events, "play_log")), batch_id)
    assert collect_sorted_rows(job.read().select("songid")) == [("S1",)] * 4 + [(None,)]
    # Two exchanges shuffle the plays; the other two shuffle the stored keys and the catalogue.
    assert write_plans[-1].count("Exchange") == 4
    assert "SPARK_PARTITION_ID" in write_plans[-1]
    assert len(count_plans) == 2 and not [
        plan for plan in count_plans if "hashpartitioning" in plan
    ]

"""Tests for the plays job: staging, quality checks, reruns and incremental updates. All records are synthetic."""

import datetime
import json

import pytest

from tests.odd_rows import T0, make_play_event, record
from tests.support import create_df, collect_sorted_rows
from trendloom.plans import plays_warehouse
from trendloom.plans.plays_deliveries import load_new_files
from trendloom.plays import dimensions, facts, tables
from trendloom.plays.incremental import RepairableSongplays, append_period
from trendloom.plays.staging import stage_files
from trendloom.plays.users import CurrentUsers
from trendloom.quality.keys import QualityError, load_report, require_no_null_keys
from trendloom.session import unique_name
from trendloom.sources.json_records import write_paths_file
from trendloom.sources.warehouse import Warehouse

HOUR = 3_600_000


def log(spark, *rows):
    return create_df(spark, rows, "play_log")


def catalog(spark, *rows):
    return create_df(spark, rows, "song_catalog")


def test_songplays_truncate_timestamp_and_duration_to_seconds_by_default(spark):
    events = log(spark, make_play_event(1_541_106_106_796))
    songs = catalog(spark, record())
    start_time = datetime.datetime(2018, 11, 1, 21, 1, 46)
    fact_df = facts.songplays(events, songs).select("playid", "start_time", "songid")
    assert collect_sorted_rows(fact_df) == [
        ("6c5c1e5346795a7bd4b25bc8fc265865", start_time, "S1")
    ]
    assert collect_sorted_rows(
        facts.songplays(events, songs, "round").select("songid")
    ) == [(None,)]


def test_time_dimension_handles_sunday_in_last_iso_week_of_previous_year(spark):
    sunday_df = create_df(
        spark, [(datetime.datetime(2016, 1, 3, 7, 5, 9),)], "start_time timestamp_ntz"
    )
    time_df = tables.TIME.conform(dimensions.calendar_parts(sunday_df))
    assert collect_sorted_rows(time_df) == [
        ("2016-01-03 07:05:09", "7", "3", "53", "1", "2016", False)
    ]


def test_staging_overwrites_rows_and_quarantines_malformed_lines_with_source_file(
    spark, tmp_path
):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "events.json").write_text('{"userid": "7"}\n{"userid": \n')
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    for _ in range(2):
        assert stage_files(warehouse, "staging_events", str(tmp_path)) == 1
    assert collect_sorted_rows(warehouse.read("staging_events").select("userid")) == [
        (7,)
    ]
    [(source_file, line, reason)] = collect_sorted_rows(
        warehouse.rejects("staging_events")
    )
    assert (
        source_file.endswith("deep/events.json")
        and line == '{"userid": '
        and "JSON" in reason
    )


def test_staging_rejects_unsupported_formats_and_incomplete_json_path_mappings(
    spark, tmp_path
):
    warehouse = Warehouse.fresh(spark, tables.PLAYS_TABLES)
    with pytest.raises(ValueError, match="Cannot stage 'xml'"):
        stage_files(warehouse, "staging_songs", str(tmp_path), "xml")
    write_paths_file(spark, f"{tmp_path}/paths.json", ["$.title"])
    with pytest.raises(ValueError, match="needs 10 JSON paths"):
        stage_files(
            warehouse,
            "staging_songs",
            str(tmp_path),
            paths_file=f"{tmp_path}/paths.json",
        )


def test_null_key_check_reports_each_failure_and_passes_empty_tables(spark):
    checks = {
        "log": (log(spark, make_play_event(1, None), {}), ["userid", "ts"]),
        "empty": (log(spark), ["ts"]),
    }
    with pytest.raises(QualityError, match="in log.ts: 1, log.userid: 2$"):
        require_no_null_keys(checks)
    require_no_null_keys({"empty": checks["empty"]})


def test_pipeline_is_idempotent_when_rerun_or_resumed(spark, tmp_path):
    root, schema = str(tmp_path), unique_name("test")
    plays_warehouse.write_landing_files(
        log(spark, make_play_event(T0)), catalog(spark, record()), root
    )
    for start_at in (None, None, "dimensions"):
        warehouse = plays_warehouse.run_plays_warehouse(spark, root, schema, start_at)
        assert (
            collect_sorted_rows(load_report(warehouse, {}).select("row_count"))
            == [(1,)] * 7
        )


def test_overlapping_and_empty_periods_do_not_create_duplicates(spark):
    events = log(spark, *[make_play_event(T0 + hours * HOUR) for hours in (0, 0, 1, 2)])
    warehouse = Warehouse.fresh(spark, [tables.BATCHED_SONGPLAYS])
    for run_no, hours in enumerate([(17, 18), (17, 19), (3, 4), (0, 23)]):
        start, end = (datetime.datetime(2016, 1, 15, hour) for hour in hours)
        append_period(warehouse, events, catalog(spark), run_no, start, end)
    assert collect_sorted_rows(warehouse.read("songplays").select("batch")) == [
        (0,),
        (0,),
        (1,),
        (3,),
    ]


def test_rematch_updates_only_unmatched_plays_and_is_idempotent(spark, tmp_path):
    fact_table = RepairableSongplays(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Load the fact first"):
        fact_table.rematch(1, catalog(spark))
    events = log(spark, *[make_play_event(T0, song=song) for song in "abcd"])
    fact_table.load(events, catalog(spark, record(title="a")))
    for batch_id, titles in [(1, "ab"), (1, "ab"), (2, "bc")]:
        records = [record(title=title, song_id=f"late {batch_id}") for title in titles]
        fact_table.rematch(batch_id, catalog(spark, *records))
    expected = [
        ("S1", "catalog"),
        ("late 1", "late"),
        ("late 2", "late"),
        (None, "none"),
    ]
    assert (
        collect_sorted_rows(fact_table.read().select("songid", "matched_in"))
        == expected
    )


def test_interrupted_upsert_leaves_last_committed_version_readable(spark, tmp_path):
    newer_events = log(spark, make_play_event(9, level=None))
    CurrentUsers(spark, str(tmp_path)).upsert(
        log(spark, make_play_event(5, level="paid"))
    )
    CurrentUsers(spark, str(tmp_path)).upsert(newer_events)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()

    users = CurrentUsers(spark, str(tmp_path))
    assert collect_sorted_rows(users.read().select("level", "last_ts")) == [("paid", 5)]
    users.upsert(newer_events)
    users.upsert(log(spark, make_play_event(7)))
    assert collect_sorted_rows(users.read().select("level", "last_ts")) == [(None, 9)]


def test_backfill_appends_late_plays_once_for_already_loaded_timestamp(spark):
    warehouse = Warehouse.fresh(spark, [tables.BATCHED_SONGPLAYS])
    ambiguous_catalog = catalog(spark, record(), record(song_id="S2"))
    append_period(
        warehouse,
        log(spark, make_play_event(T0, 1), make_play_event(T0, 1)),
        ambiguous_catalog,
        0,
        None,
        None,
    )
    backfill_events = log(
        spark,
        make_play_event(T0, 1),
        make_play_event(T0, 1),
        make_play_event(T0, 1),
        make_play_event(T0, 2),
    )
    for run_no in (1, 2):
        append_period(
            warehouse, backfill_events, catalog(spark, record()), run_no, None, None
        )
    actual = collect_sorted_rows(warehouse.read("songplays").select("batch", "userid"))
    assert actual == [(0, 1)] * 4 + [(1, 1), (1, 2)]


def test_calendar_parts_are_integers_with_sunday_as_zero(spark):
    sunday_epoch_ms = 1_451_779_200_000
    events = log(
        spark, *[make_play_event(sunday_epoch_ms + day * 24 * HOUR) for day in range(7)]
    )
    calendar_df = dimensions.calendar_parts(facts.songplays(events, catalog(spark)))
    expected = [(day, 3 + day, 1 if day else 53, 2016) for day in range(7)]
    assert (
        collect_sorted_rows(calendar_df.select("weekday", "day", "week", "year"))
        == expected
    )


def test_pipeline_supports_append_mode(spark, tmp_path):
    root, schema = str(tmp_path), unique_name("test")
    plays_warehouse.write_landing_files(
        log(spark, make_play_event(T0)), catalog(spark, record()), root
    )
    plays_warehouse.run_plays_warehouse(spark, root, schema)
    warehouse = plays_warehouse.run_plays_warehouse(
        spark, root, schema, "fact", mode="append"
    )
    assert [
        warehouse.read(name).count() for name in ("songplays", "users", "time")
    ] == [2, 2, 2]


def test_interrupted_batch_is_completed_before_loading_new_files(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    schema = unique_name("test")
    events_dir = tmp_path / "landing" / "events"
    events_dir.mkdir(parents=True)
    (events_dir / "first 100%.json").write_text(
        json.dumps(make_play_event(T0)) + "\n{cut off\n"
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(dimensions, "calendar_parts", None)
        load_new_files(spark, root, schema)
    (events_dir / "second.json").write_text(json.dumps(make_play_event(T0)) + "\n")
    warehouse = load_new_files(spark, root, schema)
    table_names = (
        "loaded_files",
        "staging_events_rejects",
        "songplays",
        "users",
        "time",
    )
    assert [warehouse.read(name).count() for name in table_names] == [2, 1, 2, 1, 2]

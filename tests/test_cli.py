"""End-to-end CLI tests, from landing files to output tables. All records are synthetic."""

from tests.odd_rows import NEW_YEAR_EPOCH_SECONDS, T0, tagged
from tests.support import create_df, collect_sorted_rows
from trendloom.cli import main
from trendloom.news import stages
from trendloom.session import unique_name


def write_landing_file(folder, text: str) -> str:
    folder.mkdir(parents=True)
    (folder / "delivery").write_text(text)
    return str(folder)


def test_train_news_and_refresh_commands(spark, tmp_path):
    root, schema = str(tmp_path), unique_name("test")
    write_landing_file(
        tmp_path / "landing" / "news", "year,month,day,title\n2016,1,1,Ada meets Bo\n"
    )
    write_landing_file(
        tmp_path / "landing" / "posts",
        f",num_comments,title,created_utc\n0,11,Bo,{NEW_YEAR_EPOCH_SECONDS}\n",
    )
    create_df(spark, [tagged(1, "Ada", "Bo")], "tagged_titles").write.parquet(
        f"{root}/tagged"
    )
    create_df(spark, [("Ada", "PERSON")], "gazetteer").write.parquet(
        f"{root}/gazetteer"
    )

    main(["train", f"{root}/tagged", f"{root}/model"])
    main(["news", root, schema, "--tagger", f"{root}/model"])
    assert collect_sorted_rows(spark.table(f"{schema}.dim_ner").select("text")) == [
        ("Ada",),
        ("Bo",),
    ]
    (tmp_path / "landing" / "news" / "late").write_text(
        "title,year,month,day\nAda,2016,1,1\n"
    )
    main(["refresh", root, "2016-01-01", "5", "--gazetteer", f"{root}/gazetteer"])
    refreshed_df = stages.mentions_dataset(spark, root).read()
    assert (
        collect_sorted_rows(refreshed_df.select("ner.text", "run_no"))
        == [("Ada", 5)] * 2
    )


def test_stage_both_sources_then_append_hourly_batch(spark, tmp_path):
    target = [str(tmp_path), unique_name("test")]
    event = f'{{"page":"NextSong","ts":{T0},"userid":1,"song":"Edge","artist":"Odds","length":2.5}}'
    events_dir = write_landing_file(tmp_path / "events", event)
    songs_dir = write_landing_file(tmp_path / "songs", "1;A1;Odds;;;;S1;Edge;2.1;0\r\n")

    main(["stage", *target, "staging_events", events_dir])
    csv_options = ["--type=csv", "--delimiter=;", "--header-lines=0"]
    main(["stage", *target, "staging_songs", songs_dir, *csv_options])
    main(["append", *target, "1", "--start=2016-01-15T17:00", "--end=2016-01-15T18:00"])
    assert collect_sorted_rows(
        spark.table(f"{target[1]}.songplays").select("songid", "batch")
    ) == [("S1", 1)]
    assert collect_sorted_rows(
        spark.table(f"{target[1]}.staging_songs").select("year")
    ) == [(0,)]


def test_report_command_writes_parquet(spark, odd_tables, tmp_path):
    main(
        [
            "report",
            "title_source_audit",
            odd_tables,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "audit"))
    assert collect_sorted_rows(report_df.select("source")) == [
        ("news",),
        ("social",),
        ("total",),
    ]

"""Tests for the titles job: stages, reruns and incremental updates. All titles are synthetic."""

import datetime
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.odd_rows import NEW_YEAR_EPOCH_SECONDS
from tests.support import create_df, get_physical_plan, collect_sorted_rows
from trendloom.news import history, incremental, landing, stages, star
from trendloom.news.mentions import (
    extract_mentions,
    read_mentions,
    refresh_day,
    retag,
    to_storage_schema,
)
from trendloom.news.titles import counts_by_date, social_source, merge_sources_for_day
from trendloom.plans.news_warehouse import run_news_warehouse
from trendloom.quality.integrity import foreign_key_audit
from trendloom.recognition.gazetteer import gazetteer_recogniser
from trendloom.recognition.models import model_recogniser
from trendloom.session import scoped_settings, unique_name
from trendloom.sources.warehouse import Database, Warehouse

TITLES_SCHEMA = "year int, month int, day int, title string"
MENTIONS_SCHEMA = "title string, date date, text string, label string"
FIRST = datetime.date(2016, 1, 1)
SECOND = datetime.date(2016, 1, 2)


def gazetteer(spark, *phrases: str):
    return create_df(spark, [(phrase, "GPE") for phrase in phrases], "gazetteer")


@pytest.fixture
def root(spark, tmp_path):
    news = create_df(
        spark,
        [
            (" Vel, Vel", "1", "1.0", "2016"),
            ("Vel", "30", "2", "2016"),
            ("Old", "1", "1", "2015"),
        ],
        "title string, day string, month string, year string",
    )
    posts = create_df(
        spark,
        [
            ("0", 11, "Vel", NEW_YEAR_EPOCH_SECONDS),
            ("1", 10, "Quiet", NEW_YEAR_EPOCH_SECONDS),
            ("2", 5, "Older", NEW_YEAR_EPOCH_SECONDS - 1),
        ],
        "social_posts",
    )
    landing.deliver_sources(news, posts, str(tmp_path))
    return str(tmp_path)


def test_merge_stage_applies_filters_and_requires_explicit_overwrite(spark, root):
    stages.merge_stage(spark, root)
    with pytest.raises(AnalysisException, match="already exists"):
        stages.merge_stage(spark, root)
    stages.merge_stage(spark, root, year=2015, comments_above=4, overwrite=True)
    expected = [("news", "Old", 2015, 1, 1), ("social", "Older", 2015, 12, 31)]
    assert collect_sorted_rows(stages.titles_dataset(spark, root).read()) == expected


def test_failed_pipeline_stops_and_can_be_resumed_or_rerun(spark, root, tmp_path):
    def failing_recogniser(df, column):
        raise RuntimeError("model unavailable")

    schema = unique_name("test")
    recogniser = gazetteer_recogniser(gazetteer(spark, "Vel"))
    with pytest.raises(RuntimeError, match="model unavailable"):
        run_news_warehouse(spark, root, schema, failing_recogniser)
    assert (tmp_path / "titles").exists() and not (tmp_path / "exports").exists()
    for downstream_stage in ("export", "load"):
        with pytest.raises(FileNotFoundError, match="missing or incomplete"):
            run_news_warehouse(
                spark, root, schema, recogniser, start_at=downstream_stage
            )

    for start_at in ("recognise", "load", None):
        warehouse = run_news_warehouse(
            spark, root, schema, recogniser, start_at=start_at
        )
        report = star.daily_entity_report(warehouse.read_all())
        assert collect_sorted_rows(report) == [(FIRST, "Vel", "GPE", 3, 2, 1)]
        assert collect_sorted_rows(warehouse.rejects("fact_news").select("reason")) == [
            ("date_id is null",)
        ]
    with pytest.raises(ValueError, match="Unknown stage"):
        run_news_warehouse(spark, root, schema, recogniser, start_at="publish")


@pytest.mark.parametrize("limits", [{"cap": 2}, {"of_interest": "day < 3"}])
def test_titles_are_filtered_before_recognition(spark, limits):
    def load_model():
        return lambda title: [({"a": "A", "b": "B"}[title], "ORG")]

    rows = [(2016, 1, 3, "skipped"), (2016, 1, 2, " b"), (2016, 1, 1, "a")]
    titles = create_df(spark, rows, TITLES_SCHEMA).repartition(3)
    mentions = extract_mentions(titles, model_recogniser(load_model), **limits)
    assert collect_sorted_rows(mentions.select("text")) == [("A",), ("B",)]


def test_counts_are_sorted_by_date_with_nulls_first(spark):
    rows = [
        (2016, 1, 2, "a"),
        (2016, 2, 30, "b"),
        (2016, 13, 1, "c"),
        (2016, 1, 1, "d"),
    ]
    counts = [
        tuple(row)
        for row in counts_by_date(create_df(spark, rows, TITLES_SCHEMA)).collect()
    ]
    assert counts == [(1, None, 2), (2, FIRST, 1), (3, SECOND, 1)]


def test_daily_refresh_reads_and_overwrites_only_target_partition(spark, tmp_path):
    titles = stages.titles_dataset(spark, str(tmp_path))
    titles.write(
        create_df(spark, [(2016, 1, 1, "Vel"), (2016, 1, 2, "Vel")], TITLES_SCHEMA)
    )
    mentions = stages.mentions_dataset(spark, str(tmp_path))
    recogniser = gazetteer_recogniser(gazetteer(spark, "Vel"))
    for run_no, date in enumerate([FIRST, SECOND, SECOND]):
        refresh_day(mentions, titles.read(), recogniser, date, run_no)
    assert collect_sorted_rows(read_mentions(mentions).select("date", "run_no")) == [
        (FIRST, 0),
        (SECOND, 2),
    ]
    partition_df = titles.read().filter(mentions.lies_in([(2016, 1, 2)]))
    assert "PartitionFilters: []" not in get_physical_plan(partition_df)


def test_retag_applies_phrase_changes_and_skips_unaffected_partitions(spark, tmp_path):
    texts = ["Port Vel", "Oster", "Vel"]
    titles = create_df(
        spark,
        [(2016, 1, day, text) for day, text in enumerate(texts, 1)],
        TITLES_SCHEMA,
    )
    old_gazetteer = gazetteer(spark, "Vel", "Oster")
    new_gazetteer = gazetteer(spark, "Vel", "Port Vel")
    dataset = stages.mentions_dataset(spark, str(tmp_path))
    dataset.write(
        to_storage_schema(extract_mentions(titles, gazetteer_recogniser(old_gazetteer)))
    )
    retag(dataset, titles, old_gazetteer, new_gazetteer, run_no=1)
    assert collect_sorted_rows(read_mentions(dataset).select("text", "run_no")) == [
        ("Port Vel", 1),
        ("Vel", 0),
    ]


def test_computed_ids_match_dimension_lookup_without_shuffle(spark):
    rows = [
        ("a/é/b", FIRST, "Zürich", "GPE"),
        ("ab", FIRST, "Zrich", "GPE"),
        (None, None, "", "ORG"),
    ]
    mentions = create_df(spark, rows * 2, MENTIONS_SCHEMA)
    tables = star.build_star(mentions)
    keys = star.natural_keys(mentions.repartition(5))
    tables_with_raw_text = {
        **tables,
        "dim_ner": star.build_dimension(keys, incremental.DIM_NER),
    }
    lookup_fact_df = star.look_up_fact_rows(keys, tables_with_raw_text)
    assert collect_sorted_rows(lookup_fact_df) == collect_sorted_rows(
        tables["fact_news"]
    )
    assert "Exchange" not in get_physical_plan(tables["fact_news"])
    assert collect_sorted_rows(tables["dim_ner"].select("text")) == [
        ("",),
        ("Zrich",),
        ("Zrich",),
    ]
    assert collect_sorted_rows(tables["dim_title"].select("title")) == [
        ("ab",),
        (None,),
    ]


def test_audit_detects_missing_duplicate_and_unreferenced_dimension_rows(spark):
    rows = [
        ("a", FIRST, "Vel", "GPE"),
        ("b", None, "Vel", "GPE"),
        ("c", SECOND, "Idle", "GPE"),
    ]
    tables = star.build_star(create_df(spark, rows, MENTIONS_SCHEMA))
    tables["fact_news"] = star.build_star(create_df(spark, rows[:2], MENTIONS_SCHEMA))[
        "fact_news"
    ]
    tables["dim_title"] = tables["dim_title"].filter("title = 'a'")
    tables["dim_ner"] = tables["dim_ner"].union(tables["dim_ner"])
    assert collect_sorted_rows(foreign_key_audit(tables)) == [
        ("dim_date", 1, 1, 0, 0, 1),
        ("dim_ner", 0, 0, 0, 2, 1),
        ("dim_title", 1, 0, 1, 0, 0),
    ]


def test_merge_preserves_existing_ids_and_recovers_from_failure_before_fact_load(
    spark, monkeypatch
):
    warehouse = Warehouse.fresh(spark, incremental.INCREMENTAL_STAR_TABLES)
    legacy_df = create_df(
        spark, [("legacy-7", "Vel", "GPE", "Vel")], incremental.DIM_NER.schema
    )
    warehouse.append_once("dim_ner", 0, legacy_df)
    rows = [
        ("t", FIRST, "Vel", "GPE"),
        ("t", SECOND, "Oster", "GPE"),
        (None, FIRST, "Lost", "GPE"),
    ]
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(star, "look_up_fact_rows", None)
        incremental.merge_batch(warehouse, 1, create_df(spark, rows, MENTIONS_SCHEMA))
    incremental.merge_batch(warehouse, 1, create_df(spark, rows, MENTIONS_SCHEMA))

    report = incremental.entity_report(warehouse).withColumn(
        "id", col("id") == "legacy-7"
    )
    expected = [("Oster", False, 1, 1), ("Vel", True, 0, 1)]
    assert (
        collect_sorted_rows(report.select("text", "id", "first_batch", "mentions"))
        == expected
    )
    assert collect_sorted_rows(
        warehouse.read("mentions_set_aside").select("raw_text")
    ) == [("Lost",)]


def write_landing_files(root, **files: str) -> None:
    """Write one landing file per keyword, e.g. ``news_a`` to ``landing/news/a [1].csv``."""
    for name, content in files.items():
        source, file_prefix = name.split("_")
        (root / "landing" / source).mkdir(parents=True, exist_ok=True)
        (root / "landing" / source / f"{file_prefix} [1].csv").write_text(content)


def test_unclosed_quote_quarantines_one_line_and_csv_stays_splittable(spark, tmp_path):
    # The malformed lines and headers are synthetic.
    valid_lines = [f"Title {i},1,1,2016\n" for i in range(1_000)]
    write_landing_files(
        tmp_path,
        news_a="".join(
            [
                "title,day,month,year\n",
                valid_lines[0],
                '"Unclosed,1,1,2016\n',
                *valid_lines[1:],
            ]
        ),
        news_b="year,month,day,title,year\n2016,1,1,Twice,2016\n",
        posts_a=f',a,b,c\n0,11,"Cut\n\n1,11,"A ""post""",{NEW_YEAR_EPOCH_SECONDS}\n2,1,Quiet,{NEW_YEAR_EPOCH_SECONDS}\n',
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        landing_df = landing.read_landing_records(spark, str(tmp_path), 2016, 10)
        partition_ids = (
            landing_df.filter("title LIKE 'Title%'")
            .select(spark_partition_id())
            .distinct()
        )
        assert partition_ids.count() >= 9
        records = stages.merge_stage(spark, str(tmp_path))
    outcome_counts = dict(records.groupBy("outcome").count().collect())
    assert outcome_counts == {"kept": 1_001, "dropped": 1, "malformed": 3}
    assert stages.titles_dataset(spark, str(tmp_path)).read().count() == 1_001
    quarantined_rows = spark.read.parquet(str(tmp_path / "malformed")).collect()
    assert sorted(row.line for row in quarantined_rows) == [
        '"Unclosed,1,1,2016',
        '0,11,"Cut',
        "2016,1,1,Twice,2016",
    ]


def test_daily_stage_reads_only_new_files_and_files_containing_target_date(
    spark, tmp_path
):
    header = "year,month,day,title\n"
    recogniser = gazetteer_recogniser(gazetteer(spark, "Vel"))
    write_landing_files(
        tmp_path,
        news_a=f"{header}2016,1,1,Vel\n",
        news_b=f"{header}2016,1,2,Vel\n",
        posts_a="h",
    )
    stages.daily_stage(spark, str(tmp_path), recogniser, FIRST, 1)
    write_landing_files(
        tmp_path,
        news_b=f"{header}2016,1,1,Vel unread\n",
        news_c=f"{header}2016,1,1,Vel late\n",
    )
    stages.daily_stage(spark, str(tmp_path), recogniser, FIRST, 2)
    mentions = read_mentions(stages.mentions_dataset(spark, str(tmp_path)))
    assert collect_sorted_rows(mentions.select("title", "run_no")) == [
        ("Vel late", 2),
        ("Vel", 2),
    ]


def test_post_date_filter_is_pushed_down(spark, tmp_path):
    posts = [
        ("0", 11, "In", NEW_YEAR_EPOCH_SECONDS + 86_399),
        ("1", 11, "Out", NEW_YEAR_EPOCH_SECONDS + 86_400),
    ]
    create_df(spark, posts, "social_posts").write.parquet(str(tmp_path / "posts"))
    titles = merge_sources_for_day(
        [social_source(spark.read.parquet(str(tmp_path / "posts")))], FIRST
    )
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            f"LessThanOrEqual(created_utc,{NEW_YEAR_EPOCH_SECONDS + 86_399})"
            in get_physical_plan(titles)
        )
    assert collect_sorted_rows(titles.select("title")) == [("In",)]


def test_retag_processes_only_affected_titles_and_is_idempotent(spark, tmp_path):
    titles = create_df(
        spark,
        [(2016, 1, 1, text) for text in ("Port Vel", " Port Vel", "Vel")],
        TITLES_SCHEMA,
    )
    old_gazetteer = gazetteer(spark, "Vel")
    new_gazetteer = gazetteer(spark, "Vel", "Port Vel")
    calls = []

    def spy_recogniser(df, column):
        calls.append(collect_sorted_rows(df.select(column)))
        return gazetteer_recogniser(new_gazetteer)(df, column)

    dataset = stages.mentions_dataset(spark, str(tmp_path))
    dataset.write(
        to_storage_schema(extract_mentions(titles, gazetteer_recogniser(old_gazetteer)))
    )
    for _ in range(2):
        retag(
            dataset,
            titles,
            old_gazetteer,
            new_gazetteer,
            run_no=1,
            recogniser=spy_recogniser,
        )
    assert calls == [[("Port Vel",)] * 2] * 2
    actual = collect_sorted_rows(read_mentions(dataset).select("text", "run_no"))
    assert actual == [("Port Vel", 1), ("Port Vel", 1), ("Vel", 0)]


def test_pipeline_forwards_options_to_stages(spark, root, tmp_path):
    schema = unique_name("test")
    recogniser = gazetteer_recogniser(gazetteer(spark, "Vel"))
    run_news_warehouse(spark, root, schema, recogniser, single_file=True)
    assert len(list(tmp_path.glob("exports/fact_news/*.csv"))) == 1
    database = Database("jdbc:example:", "reports")
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        options = {"start_at": "load", "mode": "append", "database": database}
        warehouse = run_news_warehouse(spark, root, schema, recogniser, **options)
    assert warehouse.read("fact_news").count() == 6
    jdbc_writes = [call.args[1:3] for call in mock_jdbc.call_args_list]
    assert jdbc_writes == [
        (f"reports.{table.name}", "overwrite") for table in star.STAR_TABLES
    ]
    run_news_warehouse(
        spark, root, schema, recogniser, start_at="recognise", excluded=["GPE"]
    )
    assert warehouse.read("fact_news").count() == 0


def test_archive_rerun_recovers_from_failure_between_table_loads(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, history.ARCHIVED_STAR_TABLES)
    rows = [("old", FIRST, "Vel", "GPE")] * 2 + [("new", SECOND, "Vel", "GPE")]
    for name, table in star.build_star(create_df(spark, rows, MENTIONS_SCHEMA)).items():
        warehouse.load(name, table)

    def fail_on_fact_load(name, df):
        assert name != "fact_news", "stopped for the test"
        Warehouse.load(warehouse, name, df)

    with monkeypatch.context() as patched, pytest.raises(
        AssertionError, match="stopped"
    ):
        patched.setattr(warehouse, "load", fail_on_fact_load)
        history.archive_history(warehouse, SECOND)
    history.archive_history(warehouse, SECOND)
    assert collect_sorted_rows(warehouse.read("fact_monthly").drop("ner_id")) == [
        (FIRST, 2)
    ]
    assert collect_sorted_rows(warehouse.read("dim_title").select("title")) == [
        ("new",)
    ]
    assert warehouse.read("fact_news").count() == 1

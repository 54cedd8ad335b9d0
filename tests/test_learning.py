"""Test ML jobs for held-out accuracy and output invariants."""

import datetime
from collections import Counter, defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, xxhash64

from tests.brute_force import read_tagged_titles
from tests.odd_rows import make_play_event, tagged
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
)
from trendloom.learning import forecast, queries, recommender
from trendloom.learning.factors import compute_dominant_factors
from trendloom.learning.forecast import forecast_weekly_mentions
from trendloom.learning.shapes import cluster_profiles
from trendloom.learning.tagger import train_tagger
from trendloom.learning.topics import compute_monthly_topics
from trendloom.plain_sql import load_statement
from trendloom.recognition.gazetteer import gazetteer_recogniser
from trendloom.recognition.mentions import dated_mentions
from trendloom.sources.tables import read_table


@pytest.fixture(scope="module")
def tables():
    return get_sample_data_dir("sf0.01")


def split_train_test(data_dir: str) -> tuple[list[dict], list[dict]]:
    rows = [
        r
        for r in read_tagged_titles(data_dir)
        if None not in (r["title"], r["ner"], r["published"])
    ]
    train_rows = [row for row in rows if row["published"] < queries.TITLES_CUTOFF]
    return train_rows, [
        row for row in rows if row["published"] >= queries.TITLES_CUTOFF
    ]


def test_tagger_is_accurate_and_finds_unseen_entities(spark, tables):
    train_rows, test_rows = split_train_test(tables)
    mentions = collect_sorted_rows(queries.learned_entity_tagger(spark, tables))
    predicted = Counter((tag_id, text, label) for tag_id, _, text, label in mentions)
    expected = Counter(
        (row["tag_id"], *entity) for row in test_rows for entity in row["names"]
    )
    assert (
        2 * (predicted & expected).total() / (predicted.total() + expected.total())
        > 0.8
    )

    seen = {text for row in train_rows for text, _ in row["names"]}
    detected = {tag[:2] for tag in predicted}
    assert (
        np.mean(
            [tag[:2] in detected for tag in expected.elements() if tag[1] not in seen]
        )
        > 0.75
    )


def test_tagger_returns_correct_offsets_without_overlaps(spark, odd_tables):
    train_rows, test_rows = split_train_test(odd_tables)
    titles = {row["tag_id"]: row["title"] for row in test_rows}
    labels = {label for row in train_rows for _, label in row["names"]}
    mentions = sorted(
        collect_sorted_rows(queries.learned_entity_tagger(spark, odd_tables))
    )
    assert mentions
    for tag_id, start, text, label in mentions:
        assert text and titles[tag_id].startswith(text, start) and label in labels
    for (tag_id, start, text, _), next_mention in pairwise(mentions):
        assert (tag_id, start + len(text)) <= next_mention[:2]


def test_pretrained_tagger_recalls_gazetteer_entities_in_unseen_text(spark, tables):
    mentions_df = queries.extract_entities_pretrained_model(spark, tables)
    predicted = Counter(row[:3] for row in collect_sorted_rows(mentions_df))
    expected = Counter(
        row[:3]
        for row in collect_sorted_rows(
            run_sql(load_statement("entity_mentions"), tables)
        )
    )
    assert (predicted & expected).total() > 0.8 * expected.total()


def test_prefilter_separates_titles_with_and_without_entities(spark, tables):
    labels_by_id = {
        row["tag_id"]: bool(row["names"]) for row in split_train_test(tables)[1]
    }
    scored = queries.learned_title_prefilter(spark, tables).toPandas()
    has_entity = scored["tag_id"].map(labels_by_id)
    assert (
        sorted(scored["tag_id"]) == sorted(labels_by_id)
        and scored["score"].between(0, 1).all()
    )
    assert (
        scored["score"][scored["keep"]].min() > scored["score"][~scored["keep"]].max()
    )
    assert (
        scored["keep"][has_entity].mean() >= 0.9
        and scored["keep"][~has_entity].mean() <= 0.3
    )


def test_discussed_posts_auc_meets_threshold(spark, tables):
    scored = queries.predict_discussed_posts(spark, tables).toPandas()
    negatives, positives = (
        scores.to_numpy() for _, scores in scored.groupby("discussed")["score"]
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.6
    assert (scored.groupby("title")["score"].nunique() == 1).all()


def test_all_held_out_edge_case_rows_are_scored(spark, odd_tables):
    posts_df = queries.predict_discussed_posts(spark, odd_tables).where(
        "score BETWEEN 0 AND 1"
    )
    assert_same_rows(
        posts_df.drop("score"),
        run_sql(load_statement("later_post_outcomes"), odd_tables),
    )
    titles_df = queries.learned_title_prefilter(spark, odd_tables).dropna()
    assert titles_df.count() == len(split_train_test(odd_tables)[1])


def test_forecast_beats_baseline(spark, tables):
    forecasts = queries.forecast_entity_mentions(spark, tables).toPandas()
    errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts["actual"], axis=0).abs().sum()
    )
    assert (
        errors["forecast"] < errors["baseline"] and (forecasts["forecast"] >= 0).all()
    )


def test_forecast_reports_actuals_without_data_leakage(spark, odd_tables):
    forecast_df = queries.forecast_entity_mentions(spark, odd_tables)
    expected = run_sql(load_statement("weekly_actuals_and_baselines"), odd_tables)
    assert_same_rows(forecast_df.drop("forecast"), expected)
    mentions_df = dated_mentions(read_table(spark, odd_tables, "tagged_titles"))
    history_df = mentions_df.where(col("date") < queries.FORECAST_START_DATE)
    backtest_df = forecast_weekly_mentions(history_df, queries.FORECAST_START_DATE)
    assert collect_sorted_rows(backtest_df.drop("actual")) == collect_sorted_rows(
        forecast_df.drop("actual")
    )


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_shape_clusters_are_compact_and_converged(spark, request, folder):
    result = queries.cluster_trend_shapes(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    shapes = np.stack(result["shape"])
    cluster_ids = result["cluster"].to_numpy()
    assert set(cluster_ids) == set(range(6)) and shapes.sum(axis=1) == pytest.approx(1)
    centroids = np.stack([shapes[cluster_ids == i].mean(axis=0) for i in range(6)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(shapes)), cluster_ids]
    assert result["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.85 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_one_cluster_per_distinct_shape_when_fewer_than_k(spark):
    rows = [("a", [1.0, 0.0]), ("b", [0.5, 0.5]), ("c", [1.0, 0.0])]
    clusters_df = cluster_profiles(
        create_df(spark, rows, "text string, shape array<double>")
    )
    assert collect_sorted_rows(clusters_df.drop("shape")) == [
        ("a", 1, 0.0),
        ("b", 0, 0.0),
        ("c", 1, 0.0),
    ]


def test_topic_model_recovers_synthetic_topics(spark):
    topics = ["sport", "music", "money", "space", "crime", "cooking"]
    rows = [
        (2016, month, 1, f"{topic.title()}{person} says {topic}{word} today")
        for month in (1, 2, 3)
        for topic in topics
        for person in "abcd"
        for word in "wxyz"
    ]
    entities = [
        (f"{topic.title()}{person}", "PERSON") for topic in topics for person in "abcd"
    ]
    titles_df = create_df(spark, rows, "year int, month int, day int, title string")
    recogniser = gazetteer_recogniser(create_df(spark, entities, "gazetteer"))
    result = compute_monthly_topics(titles_df, recogniser, topics=6).collect()
    assert len(result) == 18
    for row in result:
        assert (row.titles, row.share) == (16, pytest.approx(1 / 6))
        assert (
            len({term[:-1].lower() for term in row.top_words + row.leading_entities})
            == 1
        )


def test_every_title_has_one_topic(spark, odd_tables):
    totals_df = (
        queries.title_topics(spark, odd_tables).groupBy("month").sum("titles", "share")
    )
    expected = run_sql(load_statement("monthly_title_totals"), odd_tables)
    assert_same_rows(totals_df.toDF("month", "titles", "share"), expected)


def check_recommendations(
    recommendations: list[tuple], history: dict[int, set]
) -> None:
    artists = set().union(*history.values())
    by_user = defaultdict(list)
    for userid, rank, artist, score in sorted(recommendations):
        by_user[userid].append((-score, artist))
        assert rank == len(by_user[userid]) and artist in artists - history[userid]
    for userid, played in history.items():
        assert by_user[userid] == sorted(set(by_user[userid]))
        assert len(by_user[userid]) == min(10, len(artists - played))


def test_recommendations_beat_popularity_baseline(spark, tables):
    history = defaultdict(set)
    held_out = defaultdict(set)
    for is_train, userid, artist in collect_sorted_rows(
        run_sql(load_statement("artists_heard"), tables)
    ):
        (history if is_train else held_out)[userid].add(artist)
    recommendations = collect_sorted_rows(queries.recommend_artists(spark, tables))
    check_recommendations(recommendations, history)

    listener_counts = Counter(
        artist for played in history.values() for artist in played
    )
    popular = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_hits = sum(
        len(
            held_out[userid].intersection(
                [artist for artist in popular if artist not in played][:10]
            )
        )
        for userid, played in history.items()
    )
    assert (
        sum(artist in held_out[userid] for userid, _, artist, _ in recommendations)
        > 1.2 * baseline_hits
    )


def test_recommendations_are_independent_of_block_size(spark, monkeypatch):
    history = {
        user: {f"artist {i}" for i in range(user)} for user in (1, 2, 15, 27, 30)
    }
    rows = [
        make_play_event(1, user, artist=artist)
        for user, played in history.items()
        for artist in [*played, None]
    ]
    plays_df = create_df(spark, rows, "play_log")
    default_result = collect_sorted_rows(recommender.recommend(plays_df, groups=1))
    monkeypatch.setattr(recommender, "RANKS_PER_BLOCK", 7)
    assert (
        collect_sorted_rows(recommender.recommend(plays_df, groups=1)) == default_result
    )
    check_recommendations(default_result, history)


def test_candidates_are_limited_to_ranks_needed_per_user(spark):
    listeners_df = create_df(
        spark, [(1, 0, 12), (2, 0, 950)], "userid int, taste int, ranks_needed long"
    )
    ranking_df = spark.range(5_000).selectExpr(
        "0 taste", "id place", "id artist", "-id score"
    )
    candidates_by_user = recommender.candidates(listeners_df, ranking_df).groupBy(
        "userid"
    )
    assert collect_sorted_rows(candidates_by_user.agg(count("*"), F.max("artist"))) == [
        (1, 12, 11),
        (2, 950, 949),
    ]


def test_keys_with_hash_collision_get_distinct_ids(spark):
    keys_df = spark.range(400_000).select(xxhash64("id").alias("id"))
    by_hash_df = keys_df.groupBy(F.hash("id")).agg(collect_list("id").alias("keys"))
    first, second = by_hash_df.where(size("keys") == 2).first().keys
    ratings_df = create_df(
        spark, [(first, second, 9.0), (second, first, 1.0)], "a long, b long, n double"
    )
    with mock.patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as mock_fit:
        factors_df = compute_dominant_factors(
            ratings_df, rank=2, iterations=3, penalty=0.1
        )
    assert collect_sorted_rows(mock_fit.call_args.args[1].select("user", "item")) == [
        (0, 1),
        (1, 0),
    ]
    assert {row.a for row in factors_df.collect()} == {first, second}


def test_forecast_uses_full_three_year_history(spark, monkeypatch):
    monkeypatch.setattr(forecast, "HALF_LIVES_IN_WEEKS", (10_000,))
    dates = [
        queries.FORECAST_START_DATE - datetime.timedelta(weeks=lag)
        for lag in range(66, 157)
    ]
    rows = [("Vel", "GPE", date) for date in dates * 2]
    mentions_df = create_df(spark, rows, "text string, label string, date date")
    forecast_df = forecast_weekly_mentions(mentions_df, queries.FORECAST_START_DATE)
    assert collect_sorted_rows(forecast_df.select("forecast")) == [(2.0,)] * 4


def test_monthly_topics_include_titles_with_invalid_day(spark):
    rows = [
        (2016, 2, 30, "Vel wins"),
        (2016, 2, 1, "Vel loses"),
        (2016, 13, 1, "Vel rests"),
    ]
    titles_df = create_df(spark, rows, "year int, month int, day int, title string")
    gazetteer_df = create_df(spark, [("Vel", "GPE")], "gazetteer")
    topics_df = compute_monthly_topics(titles_df, gazetteer_recogniser(gazetteer_df))
    expected = [(None, 1, ["Vel"]), (datetime.date(2016, 2, 1), 2, ["Vel"])]
    assert (
        collect_sorted_rows(topics_df.select("month", "titles", "leading_entities"))
        == expected
    )


def test_rejects_too_many_labels_before_training(spark, tmp_path):
    titles_df = create_df(spark, [tagged(1, ("Vel", "GPE"), "Bo")], "tagged_titles")
    with pytest.raises(ValueError, match="2 labels"):
        train_tagger(titles_df, str(tmp_path / "model"), max_labels=1)
    assert not (tmp_path / "model").exists()

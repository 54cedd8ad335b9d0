"""Threshold boundary tests for trend analyses, with hand-computed results and fictional names."""

import datetime

import pytest

from tests.odd_rows import tagged
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)
from trendloom.trends import names, queries

# A Monday, and the first day on which an entity can count as emerging.
START = datetime.datetime(2016, 2, 1, 12)


def date(day_offset: int) -> datetime.date:
    return START.date() + datetime.timedelta(days=day_offset)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on ``(name, day_offset, count[, source])`` mentions; source defaults to news."""

    def run_query(query, *mentions):
        titles = []
        for name, day_offset, count, *optional_source in mentions:
            published = START + datetime.timedelta(days=day_offset)
            for _ in range(count):
                source = optional_source[0] if optional_source else "news"
                titles.append(
                    tagged(len(titles), name, published=published, source=source)
                )
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, tagged_titles=titles))
        )

    return run_query


def test_burst_requires_four_mentions_and_score_of_three(run):
    # Four mentions every other day give a mean of 2 and a standard deviation of 2.
    baseline = [
        (name, day_offset, 4)
        for name in ("At", "Below")
        for day_offset in range(-28, 0, 2)
    ]
    current_mentions = [("At", 0, 8), ("Below", 0, 7), ("Few", 0, 3), ("New", 0, 4)]
    actual = [
        row
        for row in run(queries.entity_bursts, *baseline, *current_mentions)
        if row[2] == date(0)
    ]
    assert actual == [
        ("At", "PERSON", date(0), 8, 56, 3.0),
        ("New", "PERSON", date(0), 4, 0, 4.0),
    ]


def test_emerging_entity_requires_three_mentions_across_two_of_first_fourteen_days(run):
    actual = run(
        queries.emerging_entities,
        *[("At", 0, 2), ("At", 13, 1), ("At", 14, 5)],
        *[("Slow", 0, 2), ("Slow", 14, 1)],
        *[("Early", -1, 2), ("Early", 0, 2)],
        *[("Twice", 0, 1), ("Twice", 1, 1)],
        ("One day", 0, 9),
    )
    assert actual == [("At", "PERSON", date(0), 0, 3, 2, 5)]


def test_comoving_entities_require_five_mentions_and_minimum_correlation(run):
    # Over 52 weeks, (5, 0) and (4, 5) correlate at 995 / sqrt(1275 * 2051) = 0.615.
    # (5, 0) and (3, 4) reach only 745 / sqrt(1275 * 1251) = 0.590, below the 0.6 threshold.
    mentions = [
        ("A", 0, 5),
        ("B", 0, 4),
        ("B", 7, 5),
        ("C", 0, 3),
        ("C", 14, 4),
        ("Rare", 0, 4),
    ]
    correlation = pytest.approx(995 / (1275 * 2051) ** 0.5)
    actual = run(queries.comoving_entities, *mentions)
    assert actual == [("A", "PERSON", "B", "PERSON", correlation)]


def test_lead_lag_requires_ten_mentions_per_source_and_breaks_ties_by_earlier_lag(run):
    actual = run(
        queries.news_social_lead_lag,
        *[("Far", 0, 10), ("Far", 7, 1, "social"), ("Far", 8, 9, "social")],
        *[("Tie", 0, 10), ("Tie", -2, 5, "social"), ("Tie", 2, 5, "social")],
        *[("Few", 0, 10), ("Few", 0, 9, "social")],
    )
    assert actual == [
        ("Far", "PERSON", 10, 10, 7, 10, 0),
        ("Tie", "PERSON", 10, 10, -2, 50, 0),
    ]


def test_cube_sums_mentions_and_counts_distinct_entities(run):
    cube = {
        row[:3]: row[3:]
        for row in run(queries.mention_cube, ("A", 59, 2), ("A", 60, 1, None))
    }
    assert (
        cube["2016-03", "PERSON", "news"]
        == cube["2016-Q1", "(all)", "(all)"]
        == (2, 2, 1)
    )
    assert cube["2016-Q2", "PERSON", "(unknown)"] == (1, 1, 1)
    assert cube["(all)", "(all)", "(all)"] == (3, 3, 1) and len(cube) == 28


def test_surname_resolution_uses_thirty_day_lookback_without_lookahead(run):
    actual = run(
        queries.resolve_surnames,
        *[("Vel", 0, 2), ("Bo Vel", -30, 1), ("Bo Vel", 0, 1), ("Cy van Vel", -3, 2)],
        *[("Al Vel", -31, 9), ("Al Vel", 1, 9), ("Al vel", 0, 9), ("Oster", 0, 1)],
    )
    assert actual == [
        ("Oster", date(0), 1, 0, None, 0),
        ("Vel", date(0), 2, 2, "Bo Vel", 2),
    ]


def test_spelling_correction_handles_very_long_names(spark):
    name = "".join(str(number) for number in range(12_000))
    misspellings = [name[1:], f"{name}x", f"{name[:999]}x{name[1000:]}"]
    rows = [(text, "ORG") for text in [*[name] * 5, *misspellings, name[2:]]]
    corrections_df = names.find_spelling_corrections(
        create_df(spark, rows, "text string, label string")
    )
    assert dict(
        corrections_df.select("text", "corrected_text").collect()
    ) == dict.fromkeys(misspellings, name)


def test_spelling_correction_does_not_broadcast_names_or_edit_keys(spark):
    rows = [
        (text, "ORG") for text in [*["Velmora"] * 5, "Velmara", "Velmor", "Osterby"]
    ]
    corrections_df = names.find_spelling_corrections(
        create_df(spark, rows, "text string, label string")
    )
    expected = [(text, "ORG", 1, "Velmora", 5) for text in ("Velmara", "Velmor")]
    assert sorted(corrections_df.collect()) == expected
    assert "Broadcast" not in get_physical_plan(corrections_df)

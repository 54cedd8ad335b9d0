"""CSV and line-based files. The damaged lines are made up for the tests."""

import csv
import json

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, transform

from tests.odd_rows import EDGE_CASE_TITLES, make_archive_rows
from tests.support import create_df, collect_sorted_rows
from trendloom.functions.numbers import lenient_int, parse_truncated
from trendloom.plays.staging import parse_json_records
from trendloom.plays.tables import STAGING_EVENTS
from trendloom.session import scoped_settings
from trendloom.sources import csv_files
from trendloom.sources.archive import restore_files
from trendloom.sources.json_records import extract_json_fields
from trendloom.sources.lines import CsvDialect, read_lines

EDGE_CASE_TEXT = st.none() | st.text(
    alphabet='`",\\N#\n\r\t é\0\ufeff\U0001f600', max_size=6
)


@pytest.mark.parametrize("single_file", [False, True])
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150, unique=True))
@example([("a", "b"), ("a", "b"), *zip(EDGE_CASE_TITLES, EDGE_CASE_TITLES)])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, single_file, pairs):
    input_df = create_df(spark, pairs, "a string, b string")
    csv_files.write_csv(
        input_df.repartition(3), str(tmp_path / "out"), "`", True, single_file
    )
    result_df = csv_files.read_by_position(
        spark, str(tmp_path / "out"), input_df.schema, "`"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert len(list(tmp_path.glob("out/*.csv"))) == (1 if single_file else 3)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(spark.range(1), str(tmp_path), overwrite=True)
    assert (tmp_path / "notes.txt").exists()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text('year,title\n2016,"two\nlines"\n')
    (tmp_path / "second +1.csv").write_bytes(b"title,extra,year\r\nswapped,x,2015\r\n")
    result_df = csv_files.read_by_name(spark, str(tmp_path), ["year", "title"])
    assert collect_sorted_rows(result_df.drop("file")) == [
        ("2015", "swapped"),
        ("2016", "two\nlines"),
    ]
    with pytest.raises(ValueError, match="extra"):
        csv_files.read_by_name(spark, str(tmp_path), ["extra"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_invalid_values_become_null_with_explicit_schema(spark, tmp_path, line_end):
    (tmp_path / "posts.csv").write_text(",other name\na,1\nb,many\n", newline=line_end)
    result_df = csv_files.read_by_position(
        spark, str(tmp_path), "label string, comments int"
    )
    assert collect_sorted_rows(result_df) == [("a", 1), ("b", None)]


def test_headers_are_skipped_once_per_file_across_input_splits(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(900))
    )
    (tmp_path / "short.txt").write_text("header\n")
    (tmp_path / "tiny.txt").write_text("h\n\nh\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with scoped_settings(spark, small_split_conf):
        lines = [
            row.line
            for row in read_lines(spark, str(tmp_path), header_lines=2).collect()
        ]
    assert sorted(lines) == sorted(["h", *map(str, range(2, 900))])


def test_large_archived_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    lines = make_archive_rows(
        "songs/a.csv", "first", "second", *map(str, range(20))
    ) + make_archive_rows("x/b", "no")
    archive_df = create_df(spark, lines, "csv_lines")
    restore_files(archive_df, "songs/", str(tmp_path / "out"), 2, lines_per_file=8)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert [part[:2] for part in parts] == [["first", "second"]] * 3
    assert [line for part in parts for line in part[2:]] == list(map(str, range(20)))


@given(
    st.lists(
        st.text(alphabet="|'a\\ ", min_size=1, max_size=8), min_size=150, unique=True
    )
)
def test_dialect_matches_stdlib_csv_parser(spark, lines):
    dialect = CsvDialect("|", "'")
    values = transform(dialect.split(col("line")), lambda field: dialect.value(field))
    parsed_df = create_df(spark, [(line,) for line in lines], "line string").select(
        "line", values
    )
    for line, fields in parsed_df.collect():
        if fields is None:
            assert "'" in line
        else:
            expected = next(
                csv.reader([line], delimiter="|", quotechar="'", strict=True)
            )
            assert fields == [field or None for field in expected]


def test_rejects_invalid_dialects():
    for args in [("||", "'"), ("'", "'"), (",", '"', -1)]:
        with pytest.raises(ValueError):
            CsvDialect(*args)


def test_is_record_flags_lines_that_parse_as_one_json_object(spark):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    valid_json = '{"a":"x\\n","b":{"c":[1.5,{"d":"y"}]},"e":[true,"z"],"f":-10}'
    mutated_lines = {
        (valid_json[:offset] + replacement + valid_json[offset + num_deleted :],)
        for offset in range(len(valid_json) + 1)
        for replacement in ["", *'{}[]",:\\0\t']
        for num_deleted in (0, 1, len(valid_json))
    }
    parsed_df = extract_json_fields(
        create_df(spark, mutated_lines, "line string"), {"a": "$.a", "c": "$.b.c[0]"}
    )
    assert [
        row.line
        for row in parsed_df.collect()
        if row.is_record != is_json_object(row.line)
    ] == []


def test_json_paths_are_case_sensitive(spark):
    input_df = create_df(
        spark, [('{"id":1,"ID":2,"a b":{"c":["x"]},"id":3}',)], "line string"
    )
    paths = {
        "lower": "$.id",
        "upper": "$.ID",
        "deep": "$['a b'].c[0]",
        "nowhere": "$.Id",
    }
    assert collect_sorted_rows(extract_json_fields(input_df, paths).select(*paths)) == [
        ("3", "2", "x", None)
    ]
    with pytest.raises(ValueError, match="not a JSON path"):
        extract_json_fields(input_df, {"id": "id"})


def test_json_numbers_preserve_source_text(spark):
    expected = {
        "9007199254740993.0": 9007199254740993,
        "123456789012345678.9": 123456789012345678,
        "218.99999999999999999": 218,
        "999999999999999999.5": 999999999999999999,
        "2.1899999999999999999999e2": 218,
        "12345678.5": 12345678,
        "1.50": 1,
        "-0": 0,
        "1e999": None,
    }
    lines = [(f'{{"userid":{number},"song": {number} }}',) for number in expected]
    staged_df = parse_json_records(
        create_df(spark, lines, "line string"), STAGING_EVENTS
    )
    assert dict(staged_df.select("song", "userid").collect()) == expected


def test_nested_values_preserve_number_format_and_key_order(spark):
    line = (
        '{"track":{"title":"a 1.0","x":1,"x":2,"n":1.0,"o":{"z":1.50,"a":[null,1e2]}},'
        '"http":[null,"null"],"text":"{\\"a\\":1}"}'
    )
    expected = {
        "$.track.title": "a 1.0",
        "$.track.n": "1.0",
        "$.track.o": '{"z":1.50,"a":[null,1e2]}',
        "$.http[0]": None,
        "$.http[1]": "null",
        "$.text": '{"a":1}',
        "$.text.a": None,
    }
    paths = {f"value_{index}": path for index, path in enumerate(expected)}
    parsed_df = extract_json_fields(create_df(spark, [(line,)], "line string"), paths)
    assert collect_sorted_rows(parsed_df.select("is_record", *paths)) == [
        (True, *expected.values())
    ]


def test_high_precision_decimals_are_truncated_without_rounding(spark):
    expected = {
        "+218.99999999999999999999": 218,
        " 3.99999999999999999999": 3,
        "-.39999999999999999999999E+1": -3,
        "0.000000000000000000000000000000000000000012e42": 12,
        "0e999999999999999999999": 0,
        "7e-999999999999999999999": 0,
        "7e999999999999999999999": None,
        "0012.": 12,
    }
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", lenient_int(col("text"))).collect()) == expected
    max_bigint = parse_truncated(
        lit("+9223372036854775807.99999999999999999999"), "bigint"
    )
    assert input_df.select(max_bigint).first()[0] == 2**63 - 1


def test_schema_inference_keeps_single_line_csv_splittable(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "n,name\n" + "".join(f"{n},x\n" for n in range(2_000))
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.read_inferred(spark, str(tmp_path))
        assert df.dtypes == [("n", "int"), ("name", "string")] and df.count() == 2_000
        assert df.select(spark_partition_id()).distinct().count() > 5

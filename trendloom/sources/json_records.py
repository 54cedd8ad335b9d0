"""Extract fields from JSON Lines by JSONPath, preserving the exact text of numbers."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from trendloom.functions.numbers import JSON_NUMBER
from trendloom.session import unique_name
from trendloom.sources import files

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Captures a path's top-level key (``.key`` or ``['key']``) and the remaining subpath.
JSON_PATH = re.compile(r"""\$(?:\.([^.\[]+)|\[['"](.+?)['"]\])(.*)""")

# Captures everything up to the next number or null outside a string, and then that value.
NEXT_UNQUOTED_VALUE_PATTERN = (
    rf'\G((?:[^"0-9n-]++|"(?:[^"\\]++|\\.)*+")*+)({JSON_NUMBER}|null)(?=\s*+[,\]}}])'
)


def read_paths_file(spark: SparkSession, path: str) -> list[str]:
    """The paths in a file of the form ``{"jsonpaths": ["$.track.title", "$.http[0]"]}``."""
    return json.loads(files.read_text(spark, path))["jsonpaths"]


def write_paths_file(spark: SparkSession, path: str, json_paths: Sequence[str]) -> None:
    """Write a JSONPaths file in the format expected by :func:`read_paths_file`."""
    files.write_text(spark, path, json.dumps({"jsonpaths": list(json_paths)}, indent=2))


def extract_json_fields(lines: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add a string column per path and an ``is_record`` flag, true if ``line`` is one JSON object.

    Keys are case-sensitive. Missing paths and JSON nulls return null. Strings are unescaped, and
    other values are returned as compact JSON that preserves the original text of numbers.
    """
    fields = {name: _split_path(path) for name, path in paths.items()}
    keys = list(dict.fromkeys(key for key, subpath in fields.values() if not subpath))

    # Encode numbers as marker-prefixed strings, or Spark's parsers would convert them to doubles.
    marker = unique_name("b")
    end_marker = unique_name("end")
    marked_line = regexp_replace("line", NEXT_UNQUOTED_VALUE_PATTERN, f'$1"{marker}$2"')

    def strip_markers(value: Column) -> Column:
        return (
            when(value == f"{marker}null", None)
            .when(value.startswith(marker), substr(value, lit(len(marker) + 1)))
            .when(
                value.contains(marker),
                regexp_replace(value, f'"{marker}([^"]*)"', "$1"),
            )
            .otherwise(value)
        )

    # Spark ignores trailing content after the first JSON value. Wrap the line in an array, where
    # the end marker is the second element only if the line is exactly one value.
    wrapped = concat(lit('{"values":['), "marked", lit(f',{{"{end_marker}":""}}]}}'))
    record_schema = StructType()
    positional_schema = StructType()
    for index, key in enumerate([*keys, end_marker]):
        record_schema.add(key, StringType())
        positional_schema.add(f"key_{index}", StringType())
    schema = (
        StructType()
        .add("values", ArrayType(record_schema))
        .add("malformed", StringType())
    )

    def extract(key: str, subpath: str) -> Column:
        if subpath:
            return get_json_object("marked", f"$['{key}']" + subpath.replace('"', "'"))
        return get("values", 0)[f"key_{keys.index(key)}"]

    is_record = (
        col("parsed.malformed").isNull()
        & get("values", 0).isNotNull()
        & get("values", 1)[f"key_{len(keys)}"].isNotNull()
    )
    # Rename fields by position, because Spark resolves field names case-insensitively.
    return (
        lines.withColumn("marked", marked_line)
        .withColumn("parsed", from_json(wrapped, schema, STRICT_JSON_OPTIONS))
        .withColumn("values", col("parsed.values").cast(ArrayType(positional_schema)))
        .withColumns(
            {
                "is_record": is_record,
                **{name: extract(*fields[name]) for name in fields},
            }
        )
        .withColumns({name: strip_markers(col(name)) for name in fields})
        .drop("marked", "parsed", "values")
    )


def _split_path(path: str) -> tuple[str, str]:
    match = JSON_PATH.fullmatch(path)
    if not match:
        raise ValueError(f"{path!r} is not a JSON path like '$.track.title'")
    return match[1] or match[2], match[3]

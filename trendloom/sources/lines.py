"""Readers for line-delimited text files.

Reading by line keeps files splittable and stops a malformed line from corrupting later records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    broadcast,
    col,
    concat,
    explode_outer,
    get,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    size,
    substr,
    transform,
    when,
)

from trendloom.functions.logic import all_of
from trendloom.functions.numbers import matches_pattern
from trendloom.operators.joins import lookup_join

MAX_BROADCAST_HEADER_LINES = 2_000_000
MAX_BROADCAST_LAYOUTS = 200_000

Paths = str | list[str]


@dataclass(frozen=True)
class CsvDialect:
    """A strict CSV dialect.

    A field is either unquoted with no quote characters, or fully quoted with inner quotes doubled.
    Whitespace is not trimmed and a backslash is not an escape character.
    """

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise ValueError(
                "The delimiter and the quote must be two different characters"
            )
        if self.header_lines < 0:
            raise ValueError("The number of header lines cannot be negative")

    def split(self, line: Column) -> Column:
        """Split a line into fields without unquoting them; return null if it is malformed."""
        delimiter, quote = (
            rf"\x{{{ord(char):x}}}" for char in (self.delimiter, self.quote)
        )
        quoted_regex = f"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        field_regex = f"({quoted_regex}|[^{quote}{delimiter}]*+){delimiter}"
        terminated = concat(line, lit(self.delimiter))
        return when(~line.contains(self.quote), F.split(line, delimiter)).when(
            matches_pattern(terminated, f"(?:{field_regex})++"),
            regexp_extract_all(terminated, lit(field_regex), 1),
        )

    def value(self, field: Column) -> Column:
        """Unquote a field from :meth:`split`. Empty fields, quoted or not, become null."""
        unquoted = substr(field, lit(2), length(field) - 2)
        return (
            when(field.isin("", self.quote * 2), None)
            .when(~field.startswith(self.quote), field)
            .otherwise(replace(unquoted, lit(self.quote * 2), lit(self.quote)))
        )


def read_lines(
    spark: SparkSession,
    paths: Paths,
    header_lines: int = 0,
    line_end: str | None = None,
) -> DataFrame:
    """Recursively read the files under ``paths`` as ``(file, line)`` rows, skipping headers.

    LF, CRLF and CR are all treated as line separators unless ``line_end`` specifies one.
    """
    text_df = spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True)
    lines_df = _add_line_positions(text_df)
    if not header_lines:
        return lines_df.select("file", "line")
    last_header_position = least(F.min("place") + header_lines - 1, F.max("place"))
    headers_df = (
        lines_df.filter("in_first_block")
        .groupBy("file")
        .agg(sequence(F.min("place"), last_header_position).alias("places"))
        .select(explode_outer("places").alias("place"))
    )
    if len(text_df.inputFiles()) * header_lines <= MAX_BROADCAST_HEADER_LINES:
        headers_df = broadcast(headers_df)
    return lines_df.join(headers_df, "place", "left_anti").select("file", "line")


def read_named_fields(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    line_end: str | None = None,
) -> DataFrame:
    """Parse non-empty CSV lines into ``file``, ``line``, ``is_malformed`` and string ``columns``.

    Column positions come from each file's first line. Missing and empty fields are null. A line is
    malformed if it violates the dialect, or if its header does not name every column exactly once.
    """
    text_df = spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True)
    lines_df = _add_line_positions(text_df)
    line = col("line")

    def get_column_index(column: str) -> Column:
        is_unique = size("names") == size(array_remove("names", column)) + 1
        index = when(is_unique, array_position("names", column).cast("int") - 1)
        return min_by(index, "place").alias(column)

    # A cheap substring check avoids parsing the data rows in the first block.
    is_header_candidate = all_of(line.contains(column) for column in columns)
    header_names = transform(dialect.split(line), lambda field: dialect.value(field))
    layouts_df = (
        lines_df.filter("in_first_block")
        .withColumn("names", when(is_header_candidate, header_names))
        .groupBy("file")
        .agg(F.min("place").alias("header_place"), *map(get_column_index, columns))
    )
    if len(text_df.inputFiles()) <= MAX_BROADCAST_LAYOUTS:
        layouts_df = broadcast(layouts_df)
    is_valid = all_of(col(name).isNotNull() for name in ("fields", *columns))
    values = [
        dialect.value(get("fields", col(column))).alias(column) for column in columns
    ]
    return (
        lookup_join(lines_df, layouts_df, ["file"])
        .filter((col("place") != col("header_place")) & (line != ""))
        .withColumn("fields", dialect.split(line))
        .select("file", "line", (~is_valid).alias("is_malformed"), *values)
    )


def _add_line_positions(text_df: DataFrame) -> DataFrame:
    """Add line positions that are consecutive per file block and stable across scans of one plan.

    A file's header lines therefore have the lowest positions in its first block.
    """
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("value").alias("line"),
        (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        monotonically_increasing_id().alias("place"),
    )

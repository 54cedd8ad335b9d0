"""Infer the column types of landed CSV files to detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    size,
    when,
)

from trendloom.functions.numbers import DECIMAL_NUMBER, parse_integer, matches_pattern
from trendloom.sources.lines import CsvDialect

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
TYPES = ("int", "bigint", "double", "string")


def infer_column_types(
    lines: DataFrame, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Infer the narrowest type and count non-empty and empty values for each column of each file.

    ``lines`` are ``(path, line_no, line)`` rows, and line 1 is the header. Malformed lines and
    lines whose field count differs from the header's are ignored. Values are pre-aggregated by
    file, field count and position before the header join, so a large file does not cause skew.
    """
    fields = lines.withColumn("fields", dialect.split(col("line"))).select(
        "path",
        "line_no",
        size("fields").alias("width"),
        posexplode_outer("fields").alias("position", "field"),
    )
    values = fields.dropna(subset="position").withColumn(
        "value", dialect.value(col("field"))
    )
    column_name = coalesce("value", concat(lit("_c"), "position")).alias("name")
    headers = values.filter(col("line_no") == 1).select(
        "path", "width", "position", column_name
    )
    column_stats = (
        values.filter(col("line_no") > dialect.header_lines)
        .groupBy("path", "width", "position")
        .agg(
            F.max(_narrowest_type(col("value"))).alias("widest"),
            count("value").alias("filled_values"),
            count_if(col("value").isNull()).alias("empty_values"),
        )
    )
    data_type = get(lit(list(TYPES)), "widest").alias("data_type")
    return (
        headers.join(column_stats, ["path", "width", "position"], "left")
        .fillna(
            {"widest": TYPES.index("string"), "filled_values": 0, "empty_values": 0}
        )
        .select("path", "position", "name", data_type, "filled_values", "empty_values")
    )


def _narrowest_type(value: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that fits ``value``; null for null."""
    integer = parse_integer(value, "bigint")
    return (
        when(~matches_pattern(value, DECIMAL_NUMBER), TYPES.index("string"))
        .when(integer.between(-(2**31), 2**31 - 1), TYPES.index("int"))
        .when(integer.isNotNull(), TYPES.index("bigint"))
        .when(value.isNotNull(), TYPES.index("double"))
    )

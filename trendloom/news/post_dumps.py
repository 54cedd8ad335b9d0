"""Read raw post dumps with one post per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from trendloom.functions.numbers import parse_integer
from trendloom.sources.lines import CsvDialect, Paths, read_lines

COLUMNS = ("row_label", "num_comments", "title", "created_utc")


def read_post_dumps(
    spark: SparkSession,
    paths: Paths,
    dialect: CsvDialect = CsvDialect(),
    line_end: str | None = None,
) -> DataFrame:
    """Parse each non-empty line into a post, keeping its source ``file`` and raw ``line``.

    Fields are matched by position, and invalid values become null. ``is_malformed`` flags lines
    that violate the CSV dialect. ``damaged`` flags those lines as well as any with missing or extra
    fields, or with something other than a plain integer in a numeric field.
    """
    lines_df = read_lines(spark, paths, dialect.header_lines, line_end).filter(
        col("line") != ""
    )
    fields_df = lines_df.withColumn("fields", dialect.split(col("line"))).select(
        "file",
        "line",
        col("fields").isNull().alias("is_malformed"),
        array_size("fields").eqNullSafe(len(COLUMNS)).alias("has_all_fields"),
        *[
            dialect.value(get("fields", index)).alias(name)
            for index, name in enumerate(COLUMNS)
        ],
    )
    num_comments = parse_integer(col("num_comments"), "int")
    created_utc = parse_integer(col("created_utc"), "bigint")
    is_corrupt = (
        ~col("has_all_fields")
        | (col("num_comments").isNotNull() & num_comments.isNull())
        | (col("created_utc").isNotNull() & created_utc.isNull())
    )
    typed_cols = {
        "num_comments": num_comments,
        "created_utc": created_utc,
        "damaged": is_corrupt,
    }
    return fields_df.withColumns(typed_cols).drop("has_all_fields")

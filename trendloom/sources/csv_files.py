"""Read and write CSV files with headers, round-tripping any string losslessly.

Null is written as an empty field and an empty string as a pair of quotes, so no string can be
mistaken for a null marker. Quotes inside a field are doubled, and fields may span lines. Line
endings may differ between files.

Reading by name or position assumes valid quoting and uses one task per file, which suits the
size-limited files written here. Use ``sources.lines`` for external files, which may be very large
or malformed.
"""

import csv
from collections.abc import Container, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from trendloom.session import unique_name
from trendloom.sources import files
from trendloom.sources.lines import Paths

# Files with multi-line records are not splittable, so keep each small enough for one task.
ROWS_PER_FILE = 1_000_000

# The delivery partition for files that have valid quoting and may contain multi-line records.
MULTI_LINE = "multi_line=true"

MAX_HEADER_LENGTH = 10_000


def _dialect_options(quote: str) -> dict[str, str | bool]:
    return {
        "header": True,
        "quote": quote,
        "escape": quote,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }


def _reader(spark: SparkSession, quote: str) -> DataFrameReader:
    return spark.read.options(
        **_dialect_options(quote),
        multiLine=True,
        # Any field equal to nullValue becomes null, even if quoted. A unique sentinel ensures
        # that only unquoted empty fields are null.
        nullValue=unique_name("null"),
        emptyValue="",
        # The default is NUL, which the parser would drop from fields that contain a quote.
        charToEscapeQuoteEscaping=quote,
    )


def write_csv(
    df: DataFrame,
    folder: str,
    quote: str = '"',
    overwrite: bool = False,
    single_file: bool = False,
) -> None:
    """Write ``df`` as CSV in parallel or, for a small extract, as a ``single_file``.

    Fails if ``folder`` exists, unless it contains a previous export and ``overwrite`` is set.
    """
    writer = (df.repartition(1) if single_file else df).write
    if overwrite:
        files.require_replaceable(df.sparkSession, folder)
        writer = writer.mode("overwrite")
    _save_csv(writer, folder, quote, 0 if single_file else ROWS_PER_FILE)


def write_delivery(df: DataFrame, folder: str) -> None:
    """Write CSV to a new directory, partitioned by whether a record contains a line break.

    Multi-line records go to unsplittable files under :data:`MULTI_LINE`. All other files have one
    record per line and are splittable.
    """
    row_text = concat_ws(
        "", *[name for name, data_type in df.dtypes if data_type == "string"]
    )
    is_multi_line = row_text.contains("\n") | row_text.contains("\r")
    _save_csv(
        df.withColumn("multi_line", is_multi_line).write.partitionBy("multi_line"),
        folder,
    )
    if not any("=" in name for name in files.list_names(df.sparkSession, folder)):
        # An empty DataFrame writes no partitions, but the delivery still needs a header.
        _save_csv(df.limit(0).write.mode("append"), folder)


def _save_csv(
    writer: DataFrameWriter,
    folder: str,
    quote: str = '"',
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    writer.options(
        **_dialect_options(quote),
        **files.SUCCESS_MARKER_OPTIONS,
        lineSep="\n",
        nullValue="",
        emptyValue=quote * 2,
        maxRecordsPerFile=rows_per_file,
    ).csv(folder)


def list_delivery_files(
    spark: SparkSession, folder: str, excluded_uris: Container[str] = ()
) -> tuple[list[str], list[str]]:
    """Return a delivery's single-line and multi-line file paths, skipping ``excluded_uris``."""
    single_line_paths, multi_line_paths = [], []
    for uri in files.list_data_files(spark, folder):
        if uri not in excluded_uris:
            paths = multi_line_paths if f"/{MULTI_LINE}/" in uri else single_line_paths
            paths.append(files.path_of(uri))
    return single_line_paths, multi_line_paths


def read_by_position(
    spark: SparkSession, paths: Paths, schema: StructType | str, quote: str = '"'
) -> DataFrame:
    """Read CSV with an explicit schema, ignoring header names. Invalid values become null."""
    return _reader(spark, quote).schema(schema).csv(paths)


def read_inferred(spark: SparkSession, folder: str, quote: str = '"') -> DataFrame:
    """Read a delivery with schema inference, at the cost of an extra pass over the data.

    Large files are split across tasks, except those under :data:`MULTI_LINE`.
    """
    paths_by_mode = dict(zip((False, True), list_delivery_files(spark, folder)))
    if not any(paths_by_mode.values()):
        raise ValueError(f"There is no CSV file in {folder}")

    def read_file_groups(**options) -> list[DataFrame]:
        return [
            _reader(spark, quote).csv(
                paths, enforceSchema=False, multiLine=multi_line, **options
            )
            for multi_line, paths in paths_by_mode.items()
            if paths
        ]

    # Fall back to string where the types inferred for single-line and multi-line files differ.
    schema = StructType()
    for fields in zip(*[df.schema for df in read_file_groups(inferSchema=True)]):
        schema.add(
            fields[0].name, fields[0].dataType if fields[0] == fields[-1] else "string"
        )
    return reduce(DataFrame.union, read_file_groups(schema=schema))


def read_by_name(
    spark: SparkSession, paths: Paths, columns: Sequence[str], quote: str = '"'
) -> DataFrame:
    """Read ``columns`` as strings by header name, along with each record's source ``file``.

    Spark applies one header to all files in a scan, so files are grouped by header first.
    """
    dfs = [
        _read_with_header(spark, group_paths, header, columns, quote)
        for header, group_paths in _group_files_by_header(spark, paths).items()
    ]
    if not dfs:
        raise ValueError(f"There is no CSV file with a header in {paths}")
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(spark: SparkSession, paths: Paths) -> dict[str, list[str]]:
    """Group file paths by header line. The collected result is about the size of a file listing."""
    headers = (
        spark.read.text(paths)
        .filter(col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(min_by(left("value", lit(MAX_HEADER_LENGTH)), "place").alias("header"))
        .groupBy("header")
        .agg(collect_list("file_path"))
    )
    return {header: [*map(files.path_of, uris)] for header, uris in headers.collect()}


def _read_with_header(
    spark: SparkSession,
    paths: list[str],
    header: str,
    columns: Sequence[str],
    quote: str,
) -> DataFrame:
    header_names = next(csv.reader([header], quotechar=quote))
    missing = [column for column in columns if column not in header_names]
    if missing:
        raise ValueError(f"{paths[0]} lacks the columns {missing}")
    # Give unused columns placeholder names, as their header names may be empty or duplicated.
    columns_by_index = {header_names.index(column): column for column in columns}
    schema = StructType()
    for index in range(len(header_names)):
        schema.add(columns_by_index.get(index, f"unused_{index}"), "string")
    df = read_by_position(spark, paths, schema, quote)
    return df.select(col("_metadata.file_path").alias("file"), *columns)

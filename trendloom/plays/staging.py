"""Parse landed JSON or CSV files and load them into typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from trendloom.functions.numbers import DECIMAL_NUMBER, JSON_NUMBER, parse_truncated
from trendloom.sources.json_records import extract_json_fields, read_paths_file
from trendloom.sources.lines import CsvDialect, read_lines
from trendloom.sources.warehouse import Table, Warehouse


def stage_files(
    warehouse: Warehouse,
    table_name: str,
    landing_dir: str,
    file_format: str = "json",
    paths_file: str | None = None,
    dialect: CsvDialect = CsvDialect(),
    line_end: str | None = None,
) -> int:
    """Overwrite a table with the records of all files under ``landing_dir``, read recursively.

    JSON keys are matched to column names, unless a ``paths_file`` gives one JSON path per column.
    CSV fields are mapped by position. Numbers are truncated toward zero, and invalid ones become
    null. Malformed lines and lines with text exceeding a column's width are quarantined with
    their source file path. Return the number of rejected lines.
    """
    spark = warehouse.spark
    table = warehouse.table(table_name)
    if file_format == "json":
        paths = read_paths_file(spark, paths_file) if paths_file else None
        records = parse_json_records(
            read_lines(spark, landing_dir, line_end=line_end), table, paths
        )
    elif file_format == "csv":
        lines = read_lines(spark, landing_dir, dialect.header_lines, line_end)
        records = parse_csv_records(lines, table, dialect)
    else:
        raise ValueError(f"Cannot stage {file_format!r} files; use 'json' or 'csv'")
    return warehouse.load_accepted(table_name, records)


def parse_json_records(
    lines: DataFrame, table: Table, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse JSON ``lines`` into the table's typed columns; set ``reason`` on malformed lines."""
    if paths is None:
        paths = [f"$.{name}" for name in table.columns]
    if len(paths) != len(table.fields):
        raise ValueError(
            f"{table.name} needs {len(table.fields)} JSON paths, not {len(paths)}"
        )
    raw_df = extract_json_fields(lines, dict(zip(table.columns, paths)))
    reason = when(~col("is_record"), "not exactly one JSON object")
    return _cast_numeric_columns(
        raw_df.withColumn("reason", reason).drop("is_record"), table, JSON_NUMBER
    )


def parse_csv_records(lines: DataFrame, table: Table, dialect: CsvDialect) -> DataFrame:
    """Parse CSV ``lines`` into the table's typed columns; set ``reason`` on malformed lines."""
    column_exprs = {
        name: dialect.value(get("fields", index))
        for index, name in enumerate(table.columns)
    }
    reason = when(col("fields").isNull(), "misplaced or unclosed quote").when(
        size("fields") != len(column_exprs), f"not exactly {len(column_exprs)} fields"
    )
    split_df = lines.withColumn("fields", dialect.split(col("line")))
    raw_df = split_df.withColumns({**column_exprs, "reason": reason}).drop("fields")
    return _cast_numeric_columns(raw_df, table, DECIMAL_NUMBER)


def _cast_numeric_columns(
    raw_df: DataFrame, table: Table, number_pattern: str
) -> DataFrame:
    numeric_cols = {
        field.name: parse_truncated(col(field.name), field.data_type, number_pattern)
        for field in table.fields
        if field.data_type != "string"
    }
    return raw_df.withColumns(numeric_cols)

"""Restore landed files from an archive table of ``(path, line_no, line)`` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    regexp_extract,
    replace,
    sequence,
    url_decode,
)

from trendloom.sources.partitioned import parallel_file_creation

LINES_PER_FILE = 500_000

# Read restored files with only this line separator, because carriage returns are part of the data.
LINE_END = "\n"


def archived_path(file_uri: Column) -> Column:
    """Extract the original archive ``path`` from a restored file's URI, as reported by a scan."""
    path = regexp_extract(file_uri, r"/path=([^/]*)/piece=", 1)
    # The path is percent-encoded twice: once as a partition value and again in the URI.
    for _ in range(2):
        path = url_decode(replace(path, lit("+"), lit("%2B")))
    return path


def restore_files(
    archive: DataFrame,
    prefix: str,
    folder: str,
    header_lines: int = 0,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Restore each archived file whose path starts with ``prefix`` into a new ``folder``.

    Each file is written to ``path=<its path>/piece=<n>/part-*``. Large files are split into chunks
    that are written in parallel, each starting with the file's ``header_lines``.
    """
    lines = archive.filter(col("path").startswith(prefix))
    records = lines.withColumn("piece", floor(col("line_no") / lines_per_file))
    if header_lines:
        records = records.filter(col("line_no") > header_lines)
        headers = (
            records.select("path", "piece")
            .distinct()
            .withColumn("line_no", explode(sequence(lit(1), lit(header_lines))))
            .join(
                lines.filter(col("line_no") <= header_lines),
                ["path", "line_no"],
                "left",
            )
            .fillna("", ["line"])
        )
        records = records.unionByName(headers)
    with parallel_file_creation(archive.sparkSession):
        (
            records.repartition("path", "piece")
            .sortWithinPartitions("path", "piece", "line_no")
            .select("path", "piece", "line")
            .write.partitionBy("path", "piece")
            .text(folder, lineSep=LINE_END)
        )

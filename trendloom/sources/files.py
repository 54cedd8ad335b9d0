"""File utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Write options that enable the _SUCCESS marker for :func:`is_complete`; some clusters disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Matches the output of a Spark write: part files, partition directories and hidden markers.
SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|[_.]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if the write to ``folder`` never ran or was interrupted."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} is missing or incomplete; run the stage that writes it"
        )


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``folder`` would delete non-Spark files."""
    for name in list_names(spark, folder):
        if not SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{folder} holds {name}, which is not an earlier output"
            )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the data files in ``folder``, as URIs in ``_metadata.file_path`` format."""
    if not exists(spark, folder):
        return []
    uris = spark.read.text(folder, recursiveFileLookup=True).inputFiles()
    return sorted(uri.replace(":///", ":/", 1) for uri in uris)


def path_of(address: str) -> str:
    """Decode a URI from :func:`list_data_files` into a glob-escaped path for only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(address))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small config file as UTF-8 text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small config file as UTF-8 text, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()

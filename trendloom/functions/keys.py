"""Deterministic hash keys.

A hash key is stable across tasks, runs and tables, so fact tables can compute their foreign
keys directly, without a dimension join or a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, octet_length, unhex


def _prefix_with_length(value: Column) -> Column:
    """Prefix a value with its byte length so that ('ab', 'c') and ('a', 'bc') do not collide."""
    text = value.cast("string")
    return concat(octet_length(text).cast("string"), lit(":"), text)


def surrogate_key(*values: Column) -> Column:
    """Return a 128-bit hash key for the given values, or null if any of them is null."""
    return md5(concat(*map(_prefix_with_length, values)))


def row_digest(df: DataFrame) -> Column:
    """Return a null-safe 128-bit hash of all columns in ``df``, which are assumed to be scalar."""
    # Adding zero normalises -0.0 to 0.0: the two are equal but cast to different strings.
    values = [
        col(name) + 0.0 if data_type in ("float", "double") else col(name)
        for name, data_type in df.dtypes
    ]
    encoded_values = [
        coalesce(_prefix_with_length(value), lit("-")) for value in values
    ]
    return unhex(md5(concat(*encoded_values)))

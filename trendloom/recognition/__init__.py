"""Named-entity recognition over a text column.

A recogniser takes a DataFrame and the name of a text column. It adds a ``ner`` column: an array of
the entities in order of appearance, as structs with at least ``text`` and ``label``. Null text
yields an empty array.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

Recogniser = Callable[[DataFrame, str], DataFrame]

# Schema for entities with a ``start`` offset into the text (zero-based, in code points).
MATCHES_TYPE = "array<struct<text: string, label: string, start: int>>"
ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "label": pa.string(), "start": pa.int32()})
)


def empty_matches() -> Column:
    """Return an empty array of type ``MATCHES_TYPE``."""
    return array().cast(MATCHES_TYPE)

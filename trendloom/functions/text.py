"""Text cleaning and tokenisation."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from trendloom.functions.logic import any_of

# The star schema strips sequences of characters outside U+0020-U+005F and a-z. They are always
# removed from entity names. In titles, only slash-delimited ones are removed, slashes included.
SPECIAL_CHARACTERS = r"[^\x20-\x5Fa-z]+"
SLASHED_SPECIAL_CHARACTERS = f"/{SPECIAL_CHARACTERS}/"


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def clean_title(title: Column, pattern: str = SLASHED_SPECIAL_CHARACTERS) -> Column:
    """Trim a title and remove ``pattern`` matches; by default ``a/é/b`` becomes ``ab``."""
    return regexp_replace(trim(title), pattern, "")


def clean_entity_text(text: Column, pattern: str = SPECIAL_CHARACTERS) -> Column:
    """Remove ``pattern`` matches from an entity name. The result may be empty."""
    return regexp_replace(text, pattern, "")


def fold_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether a string contains any keyword as a substring, ignoring ASCII case."""
    lowercased = fold_ascii(text)
    return any_of(lowercased.contains(fold_ascii(lit(keyword))) for keyword in keywords)


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenise text into words of at least ``min_length`` letters, lowercasing ASCII letters."""
    return regexp_extract_all(fold_ascii(text), lit(rf"\p{{L}}{{{min_length},}}+"), 0)

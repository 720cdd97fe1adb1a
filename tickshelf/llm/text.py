"""Column expressions for text normalization and tokenization, shared across operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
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

from tickshelf.functions.columns import ColumnLike, as_column

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with the empty string."""
    return coalesce(as_column(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def split_words(text: ColumnLike) -> Column:
    """Split text on whitespace into an array of words. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(_WORD), 0)


def normalize_whitespace(text: ColumnLike) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
    return trim(regexp_replace(null_to_empty(text), whitespace_pattern, " "))

"""Text cleaning and hashing helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    create_map,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    trim,
    try_element_at,
    when,
)

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_CHARS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def strip_spaces(text: Column | str) -> Column:
    """Strip Unicode spaces from both ends. ASCII has only one space character, so it uses the much faster ``trim``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_CHARS)))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if there is no exact match."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def surrogate_key(first_col: str, *other_cols: str) -> Column:
    """Return the MD5 hex digest of the columns concatenated with '|', or null if any of them is null."""
    hash_input = col(first_col).cast("string")
    for name in other_cols:
        hash_input = concat(hash_input, lit("|"), col(name).cast("string"))
    return md5(hash_input)

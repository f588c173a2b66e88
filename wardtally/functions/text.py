"""String helpers for whitespace and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

UNKNOWN = "Unknown"

# The highest Unicode whitespace code point is U+3000, the ideographic space.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only U+0020."""
    # Fast path: nearly all values start and end with visible ASCII, and checking for that is much
    # cheaper than trimming.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(_WHITE_SPACE)))


def may_be_padded(texts: Column) -> Column:
    """Check whether any string in an array might need stripping.

    Much cheaper than ``strip``. False positives are possible, but false negatives are not.
    """
    joined = concat_ws("|", lit(""), texts, lit(""))
    return joined.rlike("[^ -~]") | joined.contains("| ") | joined.contains(" |")


def strip_each(texts: Column) -> Column:
    """Strip every string in an array."""
    return when(may_be_padded(texts), transform(texts, strip)).otherwise(texts)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def unknown_if_empty(text: Column) -> Column:
    """Replace null or empty strings with ``Unknown``."""
    return coalesce(null_if_empty(text), lit(UNKNOWN))


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, a grouping key that avoids shuffling long strings."""
    return unhex(sha2(text, 256))

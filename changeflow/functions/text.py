"""Text expressions: locale-free lowercasing and single-space tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowercase(col: Column | str) -> Column:
    """Unicode default full lowercase mapping, independent of any locale.

    Spark's `lower` applies the full mapping: a word-final capital sigma
    becomes ς and a dotted capital I becomes i followed by U+0307.
    """
    return F.lower(F.col(col) if isinstance(col, str) else col)


def split_on_space(col: Column | str) -> Column:
    """Split text on the space character U+0020 only, keeping empty tokens.

    An empty string gives one empty token; otherwise trailing empty tokens are
    dropped while leading and inner ones are kept, so a string of only spaces
    gives no token at all. Tabs, newlines and carriage returns are not
    separators. Null text gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # rtrim with an explicit trim string removes trailing U+0020 only.
    trimmed = F.rtrim(c, F.lit(" "))
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def tokens(col: Column | str) -> Column:
    """Lowercase then split a line into its word tokens."""
    return split_on_space(lowercase(col))

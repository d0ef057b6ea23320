"""Vote parsing: the `user,color` pattern, its fields and the allowed colors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole value: ASCII word characters, one comma, ASCII word characters.
# \A and \z anchor the whole string; `$` would also accept a trailing newline.
VOTE_PATTERN = r"\A[A-Za-z0-9_]+,[A-Za-z0-9_]+\z"

# Colors counted by the tally, lowercase.
ALLOWED_COLORS = ("green", "red", "blue")


def is_well_formed(value: Column | str) -> Column:
    """True when the whole value is `word,word` in ASCII word characters."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.rlike(VOTE_PATTERN), F.lit(False))


def vote_user(value: Column | str) -> Column:
    """First field, lowercased (ASCII only, since the pattern admits nothing else)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lower(F.split_part(v, F.lit(","), F.lit(1)))


def vote_color(value: Column | str) -> Column:
    """Second field, lowercased."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lower(F.split_part(v, F.lit(","), F.lit(2)))


def is_allowed_color(color: Column | str, colors=ALLOWED_COLORS) -> Column:
    c = F.col(color) if isinstance(color, str) else color
    return c.isin(list(colors))

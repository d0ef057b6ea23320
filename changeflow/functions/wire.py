"""Fixed-width binary encodings of numbers, as written to keyed logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(col: Column | str) -> Column:
    """A 64-bit integer as exactly 8 bytes, big-endian two's complement.

    `hex` of a long is its two's-complement hex text without leading zeros,
    so padding to 16 digits and unhexing gives the 8-byte form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))


def bytes_to_long(col: Column | str) -> Column:
    """Inverse of `long_to_bytes`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.hex(c), 16, -10).cast("bigint")

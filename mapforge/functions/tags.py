"""Lookups in OpenStreetMap tag lists, ``array<struct<key, value>>``.

Keys and values compare exactly as written, so case and white space count. A key that is present
with any value "is had"; a missing key reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has(tags, key: str) -> Column:
    """True when the key is present, whatever its value; false for NULL or empty tags."""
    return F.coalesce(F.exists(_c(tags), lambda t: t.key == F.lit(key)), F.lit(False))


def value(tags, key: str) -> Column:
    """The key's value as written, NULL when absent."""
    hit = F.filter(_c(tags), lambda t: t.key == F.lit(key))
    return F.when(F.size(hit) > 0, hit[0].value)


def equals(tags, key: str, *values: str) -> Column:
    """True when the key's value equals one of ``values`` exactly."""
    return F.coalesce(
        F.exists(_c(tags), lambda t: (t.key == F.lit(key)) & t.value.isin(*values)), F.lit(False)
    )

"""Deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    overlay,
)

_HYPHEN_POSITIONS = (9, 14, 19, 24)


def canonical_text(*columns: str) -> Column:
    """Encode ``columns`` as one string. Length prefixes disambiguate nulls, empty strings and embedded separators."""
    strings = [col(name).cast("string") for name in columns]
    return concat_ws(
        "|", *(coalesce(concat(length(s), lit(":"), s), lit("-")) for s in strings)
    )


def stable_id(namespace: str, *keys: str) -> Column:
    """Hash ``namespace`` and the row's ``keys`` into a deterministic 128-bit ID in UUID format (8-4-4-4-12 hex)."""
    # Overlay on binary so that Spark does not have to count characters.
    digest = md5(concat(lit(f"{namespace}|"), canonical_text(*keys))).cast("binary")
    for position in _HYPHEN_POSITIONS:
        digest = overlay(digest, lit(b"-"), position, 0)
    return digest.cast("string")

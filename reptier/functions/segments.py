"""Canonical segment keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reptier import config
from reptier.functions.dates import col


def canonical_key(category: str | Column, mapping: dict[str, int] | None = None,
                  unmapped: int = config.UNMAPPED_KEY) -> Column:
    """Map a category's exact text to its canonical semester key; anything else (NULL
    included) gives ``unmapped``."""
    mapping = config.SEGMENT_KEYS if mapping is None else mapping
    c = col(category)
    expr = F.lit(unmapped).cast("bigint")
    for text, key in reversed(list(mapping.items())):
        expr = F.when(c == F.lit(text), F.lit(key).cast("bigint")).otherwise(expr)
    return expr


def is_canonical(category: str | Column, mapping: dict[str, int] | None = None) -> Column:
    mapping = config.SEGMENT_KEYS if mapping is None else mapping
    return col(category).isin(list(mapping))

"""Publishing labels: pseudonyms, rank labels and confidence grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reptier import config
from reptier.functions.dates import col


def pseudonym(rep_id: str | Column, salt: str = "", length: int = 6) -> Column:
    """'Rep-' + the first ``length`` hex digits (upper case) of MD5(salt + id as decimal text).

    Unsalted 24-bit pseudonyms can be reversed by enumerating ids and do collide; a salt and
    a longer length are the caller's remedy.
    """
    text = col(rep_id).cast("bigint").cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.concat(F.lit("Rep-"), F.upper(F.substring(F.md5(text), 1, length)))


def rank_label(rank: str | Column) -> Column:
    """NULL -> 'NA', -1 -> 'Unranked', n -> 'Rn'."""
    r = col(rank)
    return (F.when(r.isNull(), F.lit("NA"))
            .when(r == -1, F.lit("Unranked"))
            .otherwise(F.concat(F.lit("R"), r.cast("string"))))


def confidence(calls: str | Column, contacts: str | Column,
               low: tuple[int, int] = config.CONFIDENCE_LOW,
               medium: tuple[int, int] = config.CONFIDENCE_MEDIUM) -> Column:
    """'Low' if calls or contacts fall below ``low``; else 'Medium' if either falls below
    ``medium``; else 'High'."""
    c, k = col(calls), col(contacts)
    return (F.when((c < low[0]) | (k < low[1]), F.lit("Low"))
            .when((c < medium[0]) | (k < medium[1]), F.lit("Medium"))
            .otherwise(F.lit("High")))


CONFIDENCE_ORDER = {"Low": 0, "Medium": 1, "High": 2}


def confidence_level(grade: str | Column) -> Column:
    """Low < Medium < High as 0, 1, 2."""
    g = col(grade)
    expr = F.lit(None).cast("int")
    for name, level in CONFIDENCE_ORDER.items():
        expr = F.when(g == name, F.lit(level)).otherwise(expr)
    return expr

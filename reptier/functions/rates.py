"""Safe ratios and shares (NULL on a zero or NULL denominator, never an error)."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from reptier.functions.dates import col


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale * num / den as double; NULL when den is 0 or NULL."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    if scale != 1.0:
        n = n * F.lit(float(scale))
    return F.when(d != 0, n / d)


def share(value: str | Column, *partition: str) -> Column:
    """100 * value / sum(value) over the partition, as double; NULL on a zero total."""
    v = col(value).cast("double")
    total = F.sum(v).over(Window.partitionBy(*partition)) if partition \
        else F.sum(v).over(Window.partitionBy())
    return F.when(total != 0, F.lit(100.0) * v / total)


def lift(rate: str | Column, baseline: str | Column) -> Column:
    """(rate / baseline - 1) * 100; NULL if either is NULL or the baseline is 0."""
    r, b = col(rate), col(baseline)
    return F.when(b != 0, (r / b - F.lit(1.0)) * F.lit(100.0))

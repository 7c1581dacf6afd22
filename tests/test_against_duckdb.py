"""Each job at sf0.01 against its DuckDB statement, written the direct way (range joins for
the trailing windows, a key spine with left joins, fractional quartile positions)."""

from __future__ import annotations

import os

import pytest

from reptier import jobs
from reptier.plans import  quality
from tests.compare import assert_same_rows
from tests.conftest import duck_frame


def test_fact_validation_matches_duckdb(spark, sf001, tmp_path):
    actual = jobs.fact_validation(spark, sf001, store=str(tmp_path)).toPandas()
    assert_same_rows(actual, duck_frame(sf001, quality.FACT_VALIDATION_SQL))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / "rep_calls"))
    assert quarantined.count() > 0

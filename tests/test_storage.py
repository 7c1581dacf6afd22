"""Stored tables and exports: round trips, refreshes and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from reptier import config, jobs
from reptier.plans import ranking, storage
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse
from tests import mini
from tests.compare import assert_same_rows


def _pdf(df):
    return df.toPandas()


def test_backfill_round_trip_and_refresh(spark, sf0001, tmp_path):
    wh = Warehouse(spark, sf0001)
    table = str(tmp_path / "ranks")
    expected = _pdf(ranking.rank_history(wh))
    assert_same_rows(_pdf(storage.rank_backfill(wh, table)), expected)
    stored = _pdf(tables.read_table(spark, table, tables.RANK_SCHEMA))
    assert_same_rows(stored, expected)
    runs = spark.read.parquet(table + "_runs").collect()
    assert runs[-1].null_language_rows == 0
    # Refreshing any range twice leaves the table equal to the backfill.
    for _ in range(2):
        refreshed = storage.rank_weekly_refresh(wh, table, dt.date(2024, 3, 3), dt.date(2024, 4, 7))
        assert refreshed.select("Date").distinct().count() == 6
    assert_same_rows(_pdf(tables.read_table(spark, table, tables.RANK_SCHEMA)), expected)


def test_weekly_refresh_empties_weeks(spark, tmp_path):
    s = dt.date(2024, 3, 17)
    rost = mini.roster([1], [s])
    full = mini.build(spark, tmp_path / "a", rep_calls=[mini.call(1, s)], rep_dim=[mini.rep(1)],
                      rep_roster=rost)
    table = str(tmp_path / "ranks")
    storage.rank_weekly_refresh(full, table, s, s, as_of=dt.date(2024, 3, 18))
    assert tables.read_table(spark, table, tables.RANK_SCHEMA).count() == 1
    emptied = mini.build(spark, tmp_path / "b", rep_dim=[mini.rep(1)], rep_roster=rost)
    out = storage.rank_weekly_refresh(emptied, table, s, s, as_of=dt.date(2024, 3, 18))
    assert out.count() == 0
    assert tables.read_table(spark, table, tables.RANK_SCHEMA).count() == 0


def _load_cut(spark, root):
    calls = spark.read.parquet(f"{root}/rep_calls.parquet")
    return calls.select(F.percentile_approx("LoadedAt", 0.6)).first()[0]


def test_rank_incremental_refresh_replays_arrivals(spark, sf0001, tmp_path):
    table, state = str(tmp_path / "ranks"), str(tmp_path / "wm")
    cut = _load_cut(spark, sf0001)
    first = storage.rank_incremental_refresh(Warehouse(spark, sf0001, loaded_until=cut), table, state)
    assert first.count() > 0
    second = storage.rank_incremental_refresh(Warehouse(spark, sf0001), table, state)
    assert second.count() > 0
    # Nothing new: nothing to do, and the table equals a full backfill.
    assert storage.rank_incremental_refresh(Warehouse(spark, sf0001), table, state).count() == 0
    expected = _pdf(ranking.rank_history(Warehouse(spark, sf0001)))
    assert_same_rows(_pdf(tables.read_table(spark, table, tables.RANK_SCHEMA)), expected)


def test_rank_table_merge_replaces_keys(spark, sf0001, tmp_path):
    wh = Warehouse(spark, sf0001)
    table = str(tmp_path / "ranks")
    storage.rank_backfill(wh, table)
    last = dt.date(2025, 6, 29)
    update = ranking.rank_history(wh, sundays=(last, last)).withColumn("NumOfCalls", F.lit(-5).cast("bigint"))
    merged = storage.rank_table_merge(wh, table, update)
    assert merged.where(F.col("NumOfCalls") != -5).count() == 0
    assert merged.count() == update.count()
    before = ranking.rank_history(wh).where(F.col("Date") < last).count()
    assert tables.read_table(spark, table, tables.RANK_SCHEMA).where(F.col("Date") < last).count() == before


def test_kpi_ingest_rejects_values_outside_the_schema(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("not a date",)], "Date string").write.csv(path, header=True)
    with pytest.raises(Exception):
        storage.read_kpi_export(spark, path, "csv").collect()


def test_live_and_segment_exports(spark, sf0001, tmp_path):
    live = jobs.live_scope_export(spark, sf0001, str(tmp_path))
    keys = dict(storage.COMPACT_KEYS)
    expected = jobs.monthly_facts_live(spark, sf0001)
    assert_same_rows(_pdf(live), _pdf(expected.select(*[F.col(c).alias(keys[c]) for c in keys])))
    meta = spark.read.json(str(tmp_path / "compact_live" / "meta")).first()
    assert (meta.Scope, meta.TotalRows) == ("live_segments_only", live.count())
    assert set(meta.Schools) <= set(config.LIVE_SEGMENTS) and set(meta.Languages) <= set(config.LIVE_LANGUAGES)

    by_segment = jobs.segment_export(spark, sf0001, str(tmp_path))
    expected = jobs.monthly_facts(spark, sf0001)
    assert_same_rows(_pdf(by_segment), _pdf(expected.select(*[F.col(c).alias(keys[c]) for c in keys if c != "LanguageName"])))
    meta = spark.read.json(str(tmp_path / "compact_segments" / "meta")).first()
    assert meta.TotalRows == by_segment.count() and meta.Segments == sorted({r.s for r in by_segment.collect()})
    assert not {"Languages", "Schools", "Scope"} & set(meta.asDict())


def test_reports_leave_the_sql_view_alone(spark, sf0001):
    jobs.kpi_daily(spark, sf0001).limit(0).createOrReplaceTempView("kpi_daily")
    jobs.report_totals(spark, sf0001)
    assert spark.table("kpi_daily").isEmpty()
    jobs.kpi_daily(spark, sf0001)
    assert not spark.table("kpi_daily").isEmpty()


def test_experiment_arms(spark, sf0001):
    """Reps without an arm are left out."""
    arms = spark.createDataFrame([(1001, "a")], "EmployeeID long, arm string")
    rows = jobs.experiment_readout(spark, sf0001, arms=arms).collect()
    assert rows and all((r.arm, r.reps) == ("a", 1) for r in rows)


def test_refreshes_follow_a_later_day(spark, sf0001, tmp_path):
    """Nothing new is loaded between the runs; only the day they are made for moves on."""
    wh, early, late = Warehouse(spark, sf0001), dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    table = str(tmp_path / "ranks")
    storage.rank_backfill(wh, table, as_of=early)
    replaced = {r.Date for r in storage.rank_incremental_refresh(wh, table, as_of=late).collect()}
    assert dt.date(2025, 6, 29) in replaced and dt.date(2025, 1, 5) not in replaced
    stored = spark.read.schema(tables.RANK_SCHEMA).parquet(table).select(*tables.RANK_SCHEMA.names)
    assert_same_rows(_pdf(stored), _pdf(ranking.rank_history(wh, as_of=late).where("MainLanguageID IS NOT NULL")))


def test_only_snapshots_are_listed_and_refreshed(spark, sf0001, tmp_path):
    wh = Warehouse(spark, sf0001)
    for day in (dt.date(2023, 12, 3), dt.date(2025, 6, 25)):
        assert ranking.rank_listing(wh, day).count() == 0
    before = storage.rank_weekly_refresh(wh, str(tmp_path / "t"), dt.date(2023, 12, 3), dt.date(2023, 12, 10))
    assert before.count() == 0


def test_files_without_their_columns_are_refused(spark, tmp_path):
    path = str(tmp_path / "other")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError, match="lacks the columns"):
        storage.read_kpi_export(spark, path)


def test_catalog_and_folder_layouts(spark, sf0001, tmp_path):
    from reptier.sources.warehouse import SCHEMAS, CatalogWarehouse
    expected = _pdf(ranking.rank_history(Warehouse(spark, sf0001)))
    for name in SCHEMAS:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        df.createOrReplaceTempView(name)
        df.repartition(3).write.parquet(str(tmp_path / name))
    assert_same_rows(_pdf(ranking.rank_history(CatalogWarehouse(spark))), expected)
    folders = Warehouse(spark, str(tmp_path), layout="{root}/{name}")
    assert_same_rows(_pdf(ranking.rank_history(folders)), expected)


def test_reports_from_the_stored_rank_table(spark, sf0001, tmp_path):
    from reptier import jobs
    table = str(tmp_path / "ranks")
    storage.rank_backfill(Warehouse(spark, sf0001), table)
    assert_same_rows(_pdf(jobs.rep_scorecard(spark, sf0001, rank_table=table)),
                     _pdf(jobs.rep_scorecard(spark, sf0001)))


def test_partitions_are_replaced_in_one_pass(spark, tmp_path):
    """The rows are computed once, and a day that lost its rows is emptied all the same."""
    schema, path, computed = "n long, Date date", f"{tmp_path}/table", spark.sparkContext.accumulator(0)
    days = [dt.date(2025, 1, day) for day in (5, 12, 19)]

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def replace(rows, values):
        df = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
        tables.write_partitions(df, path, "Date", values, df.schema)
        return sorted(map(tuple, tables.read_table(spark, path, df.schema).collect()))
    assert replace([(1, days[0]), (2, days[1]), (3, days[2])], days) == [(1, days[0]), (2, days[1]), (3, days[2])]
    assert replace([(4, days[1])], days[:2]) == [(3, days[2]), (4, days[1])]
    assert replace([], days[1:]) == []
    assert computed.value == 4

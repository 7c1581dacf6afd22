"""Plan shape: every fact scanned once, filters in the scan, no Python, no product joins."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from reptier import jobs
from reptier.operators.tiers import add_weighted_tiers
from reptier.operators.trailing import fan_out, window_sums
from reptier.plans import diagnostics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + \
        df._jdf.queryExecution().optimizedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(df) -> Counter:
    """How often each table was read to collect ``df``; a shuffle that is used twice counts once."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return Counter(re.findall(r"FileScan parquet .*?Location: InMemoryFileIndex\S*\(1 paths\)\[\S*?(\w+)\.parquet", final))


def test_rank_history_scans_each_fact_once(spark, sf0001):
    read = scans(jobs.rank_history(spark, sf0001))
    assert {fact: read[fact] for fact in ("rep_leads", "rep_orders", "rep_calls")} == {"rep_leads": 1, "rep_orders": 1, "rep_calls": 1}
    text = _formatted(jobs.rank_history(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Date), IsNotNull(LeadActionID), GreaterThanOrEqual(Date" in text


def test_no_python_or_products(spark, sf0001):
    for job in (jobs.rank_history, jobs.kpi_daily, jobs.rep_scorecard, jobs.feedback_audit,
                jobs.rep_tenure, jobs.quality_profile, jobs.export_metadata, jobs.segment_comparison,
                jobs.allocation_plan, jobs.concentration_caps):
        text = _formatted(job(spark, sf0001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_scan_prunes_columns(spark, sf0001):
    text = _formatted(jobs.daily_activity(spark, sf0001))
    calls_schema = re.search(r"rep_calls\.parquet\]\n.*?ReadSchema: (struct<[^>]*>)", text, re.S)
    assert calls_schema and "LoadedAt" not in calls_schema.group(1) and "CallID" not in calls_schema.group(1)


def test_filter_on_ranks_searches_no_list_of_ranges(spark, sf0001):
    """A filter on a rank repeats its expression, which must not search all ranges of the peer group."""
    assert "map_from_entries" not in _plan(jobs.segment_baselines(spark, sf0001))


def test_buckets_are_shuffled_before_they_are_dealt_to_sundays(spark):
    first, last = dt.date(2024, 1, 7), dt.date(2024, 3, 31)
    buckets = spark.createDataFrame([(None, dt.date(2024, 1, 7), True, 2), (None, dt.date(2024, 1, 7), False, 3), (5, first, True, 1)],
                                    "rep long, _wk date, _sun boolean, n long")
    dealt = fan_out(buckets, ["rep"], ["n"], first, last, 14)
    assert {(r.Date.day, r.rep): r.n for r in dealt.collect()} == {(7, None): 2, (14, None): 5, (21, None): 5, (7, 5): 1, (14, 5): 1, (21, 5): 1}
    windows = window_sums(buckets, ["rep"], ["n"], {"w": (-14, 0, F.lit(True))}, first, last)
    for df in (dealt, windows):
        above, below = df._jdf.queryExecution().executedPlan().toString().split("Generate", 1)
        assert "Exchange" not in above.split("== Initial Plan ==")[-1] and "Exchange" in below


def test_cells_are_computed_once(spark):
    cells = spark.createDataFrame(
        [("a", "R1", 1.0, 1.0, 5.0), ("a", "R2", None, None, 6.0), ("a", "R4", 3.0, 2.0, 7.0), ("b", "R1", 2.0, 2.0, 1.0),
         ("b", "R2", 2.0, 1.0, 3.0), ("c", "R3", None, None, None)],
        "SemesterCategory string, RankCalls string, SOVperCall double, OrdersPerCall double, AcqPerCall double")
    rising, agreeing = diagnostics.rank_monotonicity(cells), diagnostics.acquisition_agreement(cells)
    assert "Join" not in _plan(rising) + _plan(agreeing)
    assert sorted(map(tuple, rising.collect())) == [("a", True, "R4", 3.0), ("b", False, "R1", None), ("c", True, None, None)]
    assert sorted(map(tuple, agreeing.collect())) == [("a", 2, True), ("b", 2, False), ("c", 0, True)]


def test_reports_on_one_rank_do_not_compute_the_other(spark, sf0001):
    for job, read, unread in ((jobs.segment_rank_calls, "RegFromCalls", "RegFromContacted"),
                              (jobs.segment_rank_contacted, "RegFromContacted", "RegFromCalls")):
        text = _plan(job(spark, sf0001))
        assert read in text and unread not in text


def test_stretches_are_sorted_in_a_fixed_number_of_tasks(spark):
    rows = spark.range(100).select("id", (F.col("id") % 10).alias("score"), F.lit(1).alias("weight"), F.lit("a").alias("peers"))
    text = _plan(add_weighted_tiers(rows, ["peers"], [("tier", "weight", ["score", "id"])]))
    assert "REPARTITION_BY_NUM" in text.split("Window", 1)[1].split("Join", 1)[0]

"""Small exact cases of the ranking, KPI and report rules (all inputs are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reptier.functions import dates
from reptier.functions.labels import confidence, pseudonym
from reptier.plans import diagnostics, ranking, reports
from tests import mini

D = dt.date
S = D(2024, 3, 17)          # the snapshot Sunday of most cases
AS_OF = D(2024, 3, 18)      # makes S the last snapshot


def ranks_of(wh, **kw):
    rows = ranking.rank_history(wh, as_of=AS_OF, sundays=(S, S), **kw).collect()
    return {(r.EmployeeID, r.gk_semester): r for r in rows}


def test_weighted_quartiles(spark, tmp_path):
    # (rep, calls, contacts, orders) of one peer group: 800 calls and 80 contacts.
    spec = [(1, 100, 10, 1), (2, 100, 20, 2), (3, 200, 10, 6), (4, 0, 40, 8), (5, 400, 0, 20)]
    calls, leads, orders = [], [], []
    for r, c, k, o in spec:
        calls += [mini.call(r, S) for _ in range(c)]
        leads += [mini.lead(r, S) for _ in range(k)]
        orders += [mini.order(r, S) for _ in range(o)]
    wh = mini.build(spark, tmp_path, rep_calls=calls, rep_leads=leads, rep_orders=orders,
                    rep_dim=[mini.rep(r) for r, *_ in spec], rep_roster=mini.roster(range(1, 6), [S]))
    got = ranks_of(wh)
    assert [got[(r, 330)].RankRegFromCalls for r in range(1, 6)] == [1, 1, 2, -1, 3]
    assert [got[(r, 330)].RankRegFromContacted for r in range(1, 6)] == [1, 1, 4, 3, -1]


def test_lone_and_identical_reps(spark, tmp_path):
    calls = [mini.call(1, S, sem=327) for _ in range(5)]
    calls += [mini.call(r, S) for r in (2, 3) for _ in range(5)]
    wh = mini.build(spark, tmp_path, rep_calls=calls, rep_dim=[mini.rep(r) for r in (1, 2, 3)],
                    rep_roster=mini.roster([1, 2, 3], [S]))
    got = ranks_of(wh)
    assert got[(1, 327)].RankRegFromCalls == 2
    assert (got[(2, 330)].RankRegFromCalls, got[(3, 330)].RankRegFromCalls) == (1, 3)


def test_window_edges(spark, tmp_path):
    days = [D(2024, 1, 6), D(2024, 1, 7), D(2024, 1, 8), D(2024, 3, 17), D(2024, 3, 18)]
    calls = [mini.call(r, d) for r, d in enumerate(days, start=1)]
    wh = mini.build(spark, tmp_path, rep_calls=calls)
    counts = ranking.trailing_counts(wh, as_of=D(2024, 6, 30), backfill_from=D(2023, 12, 31))
    per_rep = {r.EmployeeID: r["n"] for r in counts.groupBy("EmployeeID")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_rep[2] == 11 and per_rep[3] == 10
    in_s = {r.EmployeeID for r in counts.where(F.col("Date") == S).collect()}
    assert in_s == {2, 3, 4}


def test_tenure(spark, tmp_path):
    starts = {1: D(2024, 2, 29), 2: D(2024, 1, 3), 3: D(2024, 1, 2), 4: D(2024, 3, 10), 5: None}
    wh = mini.build(spark, tmp_path, rep_dim=[mini.rep(r, s) for r, s in starts.items()])
    rows = ranking.rep_tenure(wh, as_of=D(2024, 3, 4), backfill_from=D(2024, 3, 3)).collect()
    got = {r.EmployeeID: (r.AgeInMonth, r.AgeInWeeks, r.IsBelow2Months) for r in rows}
    assert got == {1: (1, 1, 1), 2: (2, 9, 1), 3: (2, 9, 0), 4: (0, -1, 1), 5: (None, None, 0)}


def test_scorecard(spark):
    rows = [(1, 1, 100, 100.0), (1, -1, 100, 500.0), (2, 4, 100, 300.0), (2, None, 0, 0.0)]
    labelled = spark.createDataFrame(
        [("Biblical Related", e, f"Rep-{e}", 0, c, 0, 0, sov, 0.0, rank, None)
         for e, rank, c, sov in rows],
        "SemesterCategory string, EmployeeID bigint, Rep string, Contacted bigint, Calls bigint, "
        "Orders bigint, Acquisitions bigint, StatSOVCRM double, UpsalesAmount double, "
        "RankRegFromCalls int, RankRegFromContacted int")
    card = {r.Rep: r for r in reports.rep_scorecard(labelled).collect()}
    assert card["Rep-1"].BaselineSOVperCall == 2.0
    assert card["Rep-1"].SOVperCall == card["Rep-2"].SOVperCall == 3.0
    assert card["Rep-1"].LiftSOVperCall == card["Rep-2"].LiftSOVperCall == 50.0
    assert (card["Rep-1"].AvgRankCalls, card["Rep-2"].AvgRankCalls) == (0.0, 4.0)


def test_labels(spark):
    df = spark.createDataFrame([(1,), (42,), (1001,), (4982,), (10760,)], "id bigint")
    got = [r[0] for r in df.select(pseudonym("id")).collect()]
    assert got == ["Rep-C4CA42", "Rep-A1D0C6", "Rep-B8C37E", "Rep-8E0384", "Rep-8E0384"]
    salted = df.select(pseudonym("id", salt="s3cret", length=10)).collect()
    assert len({r[0] for r in salted}) == 5 and all(len(r[0]) == 14 for r in salted)
    grades = spark.createDataFrame([(199, 500), (5000, 29), (200, 30), (999, 100), (1000, 99),
                                    (1000, 100)], "c int, k int")
    assert [r[0] for r in grades.select(confidence("c", "k")).collect()] == \
        ["Low", "Low", "Medium", "Medium", "Medium", "High"]


def _cells(spark, values, metric="SOVperCall"):
    rows = [("Seg", f"R{i + 1}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"SemesterCategory string, RankCalls string, {metric} double")


def test_published_figures(spark):
    calls = spark.createDataFrame([("Seg", f"R{i + 1}", c) for i, c in
                                   enumerate([441519, 444954, 460280, 456331])],
                                  "SemesterCategory string, RankCalls string, Calls bigint")
    from reptier.functions.rates import share
    shares = [round(r[0], 1) for r in calls.orderBy("RankCalls")
              .select(share("Calls", "SemesterCategory")).collect()]
    assert shares == [24.5, 24.7, 25.5, 25.3]
    mono = diagnostics.rank_monotonicity(_cells(spark, [2.20, 2.79, 3.79, 6.39])).first()
    assert mono.monotonic and mono.best_rank == "R4" and round(mono.multiple, 4) == 2.9045
    assert not diagnostics.rank_monotonicity(_cells(spark, [0.55, 0.52, 0.98, 1.92])).first().monotonic
    gap = spark.createDataFrame([("Seg", "R4", 27.6, 30.0, 51.6)],
                                "SemesterCategory string, RankCalls string, CallShare double, "
                                "ContactShare double, SOVShare double")
    g = diagnostics.allocation_gap(gap).first()
    assert round(g.gap, 1) == 24.0 and g.flag == "under-allocated"
    shift = diagnostics.shift_value(_cells(spark, [2.20, 2.79, 3.79, 6.39]), calls=700).first()
    assert round(shift.value) == 2933


def test_snapshot_calendar(spark):
    cal = dates.snapshot_calendar(spark).collect()
    assert cal[0].Date == D(2023, 12, 31) and cal[-1].Date == D(2025, 6, 29)
    assert all(r.window_from == r.Date - dt.timedelta(days=70) for r in cal)


def test_one_huge_peer_group(spark):
    """A hundred thousand reps of one group, two thirds of them without an order: the tiers equal those
    of a single window over the group, though no task sums more than a part of it."""
    n = 100_000
    keys = spark.range(n).select(
        F.col("id").alias("EmployeeID"), F.lit(S).alias("Date"), F.lit(None).cast("string").alias("Category"),
        F.lit(1).cast("bigint").alias("MainLanguageID"), (F.col("id") * 37 % 90).alias("NumOfCalls"),
        (F.col("id") * 11 % 40).alias("NumOfContacted"), F.greatest(F.lit(0), F.col("id") * 7 % 9 - 5).alias("NumOfReg")) \
        .withColumn("RegFromCalls", ranking.truncated_ratio("NumOfReg", "NumOfCalls")) \
        .withColumn("RegFromContacted", ranking.truncated_ratio("NumOfReg", "NumOfContacted"))
    keys.createOrReplaceTempView("one_group")
    position = """CASE WHEN {0} = 0 THEN -1 ELSE CAST(greatest(1, ceil(4 * (
        sum({0}) OVER (ORDER BY {1}, NumOfReg, EmployeeID ROWS UNBOUNDED PRECEDING) - {0} / 2) / sum({0}) OVER ())) AS INT) END"""
    expected = spark.sql(f"""SELECT EmployeeID, {position.format("NumOfContacted", "RegFromContacted")} AS contacts,
        {position.format("NumOfCalls", "RegFromCalls")} AS calls FROM one_group""")
    ranked = ranking.rank_keys(keys)
    both = ranked.join(expected, "EmployeeID")
    assert both.where("RankRegFromContacted = contacts AND RankRegFromCalls = calls").count() == n


def test_feedback_tells_languages_apart_by_id(spark, tmp_path):
    """Two languages share a name and one has none: no call is counted twice or lost."""
    from reptier import jobs
    week = [S + dt.timedelta(days=i) for i in range(8)]
    calls = [mini.call(1, d, lang=lang) for d in week for lang, n in ((1, 1), (2, 3), (3, 2)) for _ in range(n)]
    mini.build(spark, tmp_path, rep_calls=calls, rep_dim=[mini.rep(1)], rep_roster=mini.roster([1], [S, week[-1]]),
               language_dim=[{"LanguageID": 1, "LanguageName": "English"}, {"LanguageID": 2, "LanguageName": "English"},
                             {"LanguageID": 3, "LanguageName": None}])
    rows = {r.RankDate: r for r in jobs.feedback_audit(spark, str(tmp_path)).collect()}
    assert (rows[S].Calls, rows[S].call_share, rows[week[-1]].Calls) == (42, 100.0, 6)
    assert rows[S].prior_rank is None and rows[week[-1]].prior_rank == 2


def test_allocation_plan_splits_calls(spark):
    """Buckets get 70, 20 and 10 % of a segment's calls, or their part of what is present."""
    cards = spark.createDataFrame([
        ("Hebrew Related", 1, "a", 600, 10.0, "High"), ("Hebrew Related", 2, "b", 300, 90.0, "High"),
        ("Hebrew Related", 3, "c", 75, -5.0, "Low"), ("Hebrew Related", 4, "d", 25, 30.0, "High"),
        ("Langaroo", 5, "e", 50, 5.0, "High"), ("Coding", 6, "f", 10, 5.0, "High")],
        "SemesterCategory string, EmployeeID long, Rep string, Calls long, LiftSOVperCall double, Confidence string")
    ranks = spark.createDataFrame([
        (1, 327, 1, S, 5, 4, 0), (2, 327, 1, S, 5, 2, 0), (3, 327, 1, S, 5, 1, 0), (4, 327, 1, S, 5, 4, 1),
        (1, 327, 1, S - dt.timedelta(days=7), 9, 1, 0), (2, 327, 2, S, 4, 4, 0)],
        "EmployeeID long, gk_semester long, MainLanguageID long, Date date, NumOfCalls long, RankRegFromCalls int, IsBelow2Months int")
    segments = spark.createDataFrame([("Hebrew Related", "High"), ("Langaroo", "High"), ("Coding", "Medium")],
                                     "SemesterCategory string, Confidence string")
    plan = {r.Rep: (r.bucket, round(r.target_calls, 6), round(r.bucket_share, 6))
            for r in diagnostics.allocation_plan(cards, ranks, segments).collect()}
    assert plan == {"a": ("exploit", 700.0, 70.0), "b": ("develop", 200.0, 20.0), "c": ("explore", 75.0, 10.0),
                    "d": ("explore", 25.0, 10.0), "e": ("explore", 50.0, 100.0)}


def test_call_quantiles_of_small_segments(spark):
    cards = spark.createDataFrame([("A", 10 * i) for i in range(1, 9)] + [("B", 7)], "SemesterCategory string, Calls long")
    got = {r.SemesterCategory: tuple(r)[1:] for r in diagnostics.segment_call_quantiles(cards).collect()}
    assert got == {"A": (8, 20, 40, 60), "B": (1, 7, 7, 7)}

"""Allocation diagnostics: are calls going to the reps and ranks that convert them?

These jobs read the report tables (segment x rank cells, the rep scorecard) or the KPI
table. Cells are bounded by segments x ranks and the scorecard by reps x segments, so the
windows here work on small, already-aggregated inputs; only the KPI-level jobs
(quality_profile, revenue_reconciliation, feedback_audit, experiment_readout) aggregate
large inputs, and they do so with map-side combining ``groupBy`` aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reptier.functions.labels import confidence, confidence_level
from reptier.functions.rates import ratio
from reptier.functions.segments import canonical_key
from reptier.plans import reports


def quality_profile(kpi: DataFrame) -> DataFrame:
    """One-row data-quality profile of the KPI table, in a single aggregate."""
    cr, tr = F.col("RankRegFromCalls"), F.col("RankRegFromContacted")
    key = F.struct("Date", "SemesterCategory", "LanguageName", "EmployeeID")
    return kpi.agg(
        F.count(F.lit(1)).alias("rows"), F.min("Date").alias("date_min"),
        F.max("Date").alias("date_max"), F.count_distinct("EmployeeID").alias("reps"),
        F.count_distinct("SemesterCategory").alias("segments"),
        F.count_distinct("LanguageName").alias("languages"),
        F.count_if(F.col("SemesterCategory").isNull()).alias("null_segment_rows"),
        F.count_if(cr.isNull()).alias("calls_rank_null"),
        F.count_if(cr == -1).alias("calls_rank_unranked"),
        F.count_if(tr.isNull()).alias("contacts_rank_null"),
        F.count_if(tr == -1).alias("contacts_rank_unranked"),
        # A struct with NULL fields is itself not NULL, so every key is counted.
        F.count_distinct(key).alias("_keys")) \
        .withColumn("duplicate_key_rows", F.col("rows") - F.col("_keys")).drop("_keys")


def revenue_reconciliation(kpi: DataFrame) -> DataFrame:
    """The two revenue definitions side by side per segment (NULL its own row) and 'ALL'."""
    def sums(df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.sum("ActualStatCRMCourseSOV"), F.lit(0)).cast("decimal(28,2)")
                      .alias("actual_sov"),
                      F.coalesce(F.sum("StatSOVCRM"), F.lit(0)).cast("decimal(28,2)")
                      .alias("stat_sov"))
    per_segment = (kpi.groupBy(F.col("SemesterCategory").alias("segment"))
                   .agg(F.coalesce(F.sum("ActualStatCRMCourseSOV"), F.lit(0)).cast("decimal(28,2)")
                        .alias("actual_sov"),
                        F.coalesce(F.sum("StatSOVCRM"), F.lit(0)).cast("decimal(28,2)")
                        .alias("stat_sov")))
    overall = sums(kpi).select(F.lit("ALL").alias("segment"), "actual_sov", "stat_sov")
    both = per_segment.unionByName(overall)
    return both.select("segment", "actual_sov", "stat_sov",
                       (F.col("stat_sov") - F.col("actual_sov")).cast("decimal(28,2)").alias("gap"),
                       ratio(F.col("stat_sov") - F.col("actual_sov"), "stat_sov", 100.0)
                       .alias("gap_pct"))


def segment_comparison(totals: DataFrame) -> DataFrame:
    """Each segment's share of all calls, contacts, SOV and orders, rates and confidence.

    ``totals`` is the segment_totals report: one row per distinct category, so the
    all-segment totals are a window over a few rows.
    """
    return totals.select(
        "SemesterCategory", "Calls", "Contacted", "SOV", "Orders",
        share_of_all("Calls").alias("CallShare"), share_of_all("Contacted").alias("ContactShare"),
        share_of_all("SOV").alias("SOVShare"), share_of_all("Orders").alias("OrderShare"),
        ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"),
        confidence("Calls", "Contacted").alias("Confidence"))


def share_of_all(value: str) -> Column:
    """100 * value / total over all rows; only for inputs bounded by a dimension."""
    total = F.sum(F.col(value).cast("double")).over(Window.partitionBy(F.lit(0)))
    return F.when(total != 0, F.lit(100.0) * F.col(value).cast("double") / total)


def rank_efficiency(labelled: DataFrame, rank_type: str = "calls") -> DataFrame:
    """Efficiency of each rank pooled over all segments, with calls per contact."""
    raw, label = reports._rank_columns(rank_type)
    cells = (labelled.where(F.col(raw).between(1, 4))
             .groupBy(F.col(label).alias("Rank"))
             .agg(F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
                  F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
                  F.coalesce(F.sum("StatSOVCRM"), F.lit(0)).cast("double").alias("SOV")))
    return cells.select(
        "*", ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"),
        ratio("SOV", "Contacted").alias("SOVperContact"),
        ratio("Orders", "Contacted", 100.0).alias("OrdersPerContact"),
        ratio("Acquisitions", "Calls", 100.0).alias("AcqPerCall"),
        ratio("Calls", "Contacted").alias("CallsPerContact"))


def monthly_reslice(monthly: DataFrame, month_from: str = "2024-07", month_to: str = "2025-06",
                    segment: str | None = None) -> DataFrame:
    """Segment x calls-rank totals, shares and rates recomputed from monthly facts."""
    rows = monthly.where(F.col("Month").between(month_from, month_to)
                         & F.col("RankCalls").isin(reports.RANK_LABELS))
    if segment is not None:
        rows = rows.where(F.col("SemesterCategory") == segment)
    cells = rows.groupBy("SemesterCategory", "RankCalls").agg(
        F.sum("Calls").alias("Calls"), F.sum("Contacted").alias("Contacted"),
        F.sum("Orders").alias("Orders"), F.sum("Acquisitions").alias("Acquisitions"),
        F.sum("SOV").alias("SOV"))
    from reptier.functions.rates import share
    return cells.select(
        "*", share("Calls", "SemesterCategory").alias("CallShare"),
        share("SOV", "SemesterCategory").alias("SOVShare"),
        ratio("SOV", "Calls").alias("SOVperCall"),
        ratio("Orders", "Calls", 100.0).alias("OrdersPerCall"))


def _rank_number(label: str | Column) -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.regexp_extract(c, r"^R(\d+)$", 1).cast("int")


def rank_monotonicity(cells: DataFrame, metric: str = "SOVperCall",
                      label: str = "RankCalls") -> DataFrame:
    """Does ``metric`` rise strictly from R1 to R4 in each segment? Best rank and R4/R1."""
    n = _rank_number(label)
    # Cells without the metric stay in, so that their segment has a row, but are never a step.
    present = cells.select("SemesterCategory", n.alias("_rank"), F.col(label).alias("_label"),
                           F.col(metric).cast("double").alias("_m"))
    before = Window.partitionBy("SemesterCategory").orderBy("_rank") \
        .rowsBetween(Window.unboundedPreceding, -1)
    steps = present.select("*", F.last("_m", ignorenulls=True).over(before).alias("_prev"))
    best = F.max(F.when(F.col("_m").isNotNull(), F.struct(F.col("_m"), -F.col("_rank"), F.col("_label").alias("label"))))
    per_segment = steps.groupBy("SemesterCategory").agg(
        F.bool_and(F.col("_prev").isNull() | (F.col("_m") > F.col("_prev"))).alias("monotonic"),
        best["label"].alias("best_rank"),
        F.max(F.when(F.col("_rank") == 4, F.col("_m"))).alias("_r4"),
        F.max(F.when(F.col("_rank") == 1, F.col("_m"))).alias("_r1"))
    return per_segment.select("SemesterCategory", F.coalesce("monotonic", F.lit(True)).alias("monotonic"),
                              "best_rank", ratio("_r4", "_r1").alias("multiple"))


def acquisition_agreement(cells: DataFrame, label: str = "RankCalls") -> DataFrame:
    """Do acquisitions per call and orders per call order a segment's ranks the same way?"""
    # Cells without both rates stay in, so that their segment has a row, but are placed apart.
    valid = F.col("OrdersPerCall").isNotNull() & F.col("AcqPerCall").isNotNull()
    w = Window.partitionBy("SemesterCategory", "_valid")
    placed = cells.select("*", valid.alias("_valid")).select(
        "SemesterCategory", "_valid", F.dense_rank().over(w.orderBy("OrdersPerCall")).alias("_o"),
        F.dense_rank().over(w.orderBy("AcqPerCall")).alias("_a"))
    return placed.groupBy("SemesterCategory").agg(
        F.count_if("_valid").alias("ranks"),
        F.coalesce(F.bool_and(F.when(F.col("_valid"), F.col("_o") == F.col("_a"))), F.lit(True)).alias("agree"))


def allocation_gap(cells: DataFrame, threshold: float = 10.0, label: str = "RankCalls"
                   ) -> DataFrame:
    """SOV share minus call share (and minus contact share) per cell, flagged beyond
    +/- ``threshold`` points: positive means the cell earns more than its calls."""
    gap = F.col("SOVShare") - F.col("CallShare")
    return cells.select(
        "SemesterCategory", F.col(label).alias("Rank"), "CallShare", "ContactShare", "SOVShare",
        gap.alias("gap"), (F.col("SOVShare") - F.col("ContactShare")).alias("contact_gap"),
        F.when(gap > threshold, F.lit("under-allocated"))
        .when(gap < -threshold, F.lit("over-allocated"))
        .when(gap.isNotNull(), F.lit("balanced")).alias("flag"))


def _with_segment_median(scorecard: DataFrame) -> DataFrame:
    medians = scorecard.groupBy("SemesterCategory").agg(
        F.median("Calls").cast("double").alias("median_calls"))
    return scorecard.join(medians, "SemesterCategory")


def high_potential_reps(scorecard: DataFrame, min_lift: float = 20.0) -> DataFrame:
    """High-confidence reps beating their baseline by over ``min_lift``% on fewer calls than
    the segment median."""
    s = _with_segment_median(scorecard)
    return s.where((F.col("Confidence") == "High") & (F.col("LiftSOVperCall") > min_lift)
                   & (F.col("Calls") < F.col("median_calls"))) \
        .select("SemesterCategory", "Rep", "Calls", "SOVperCall", "LiftSOVperCall", "median_calls")


def over_exposed_reps(scorecard: DataFrame, min_lift: float = 20.0) -> DataFrame:
    """High-confidence reps trailing their baseline by over ``min_lift``% on more calls than
    the segment median."""
    s = _with_segment_median(scorecard)
    return s.where((F.col("Confidence") == "High") & (F.col("LiftSOVperCall") < -min_lift)
                   & (F.col("Calls") > F.col("median_calls"))) \
        .select("SemesterCategory", "Rep", "Calls", "SOVperCall", "LiftSOVperCall", "median_calls")


def best_weakest_reps(scorecard: DataFrame, k: int = 5) -> DataFrame:
    """The k best and k weakest high-confidence reps per segment by SOV per call."""
    rows = scorecard.where((F.col("Confidence") == "High") & F.col("SOVperCall").isNotNull())
    w = Window.partitionBy("SemesterCategory")
    sides = []
    for side, order in (("best", F.col("SOVperCall").desc()),
                        ("weakest", F.col("SOVperCall").asc())):
        pos = F.row_number().over(w.orderBy(order, F.col("Rep").asc()))
        sides.append(rows.select("*", pos.alias("position")).where(F.col("position") <= k)
                     .select("SemesterCategory", F.lit(side).alias("side"),
                             F.col("position").cast("int").alias("position"), "Rep",
                             "SOVperCall", "Calls"))
    return sides[0].unionByName(sides[1])


def rep_leaderboard(scorecard: DataFrame, segment: str = "Biblical Related",
                    min_calls: int = 200, min_confidence: str = "Medium", top: int = 20
                    ) -> DataFrame:
    """The ``top`` reps of a segment by orders per 100 calls (a top-k report)."""
    graded = confidence_level("Confidence") >= confidence_level(F.lit(min_confidence))
    rows = scorecard.where((F.col("SemesterCategory") == segment) & (F.col("Calls") >= min_calls)
                           & graded & F.col("OrdersPerCall").isNotNull())
    leaders = rows.orderBy(F.col("OrdersPerCall").desc(), F.col("Rep").asc()).limit(top)
    pos = F.row_number().over(Window.orderBy(F.col("OrdersPerCall").desc(), F.col("Rep").asc()))
    return leaders.select(pos.cast("int").alias("position"), "Rep", "Calls", "Orders",
                          "OrdersPerCall", "Confidence")


def shift_value(cells: DataFrame, from_rank: str = "R1", to_rank: str = "R4",
                calls: float = 1000, label: str = "RankCalls") -> DataFrame:
    """Extra SOV from moving ``calls`` calls from one rank to another, per segment."""
    rates = cells.groupBy("SemesterCategory").agg(
        F.max(F.when(F.col(label) == from_rank, F.col("SOVperCall"))).alias("from_rate"),
        F.max(F.when(F.col(label) == to_rank, F.col("SOVperCall"))).alias("to_rate"))
    return (rates.where(F.col("from_rate").isNotNull() & F.col("to_rate").isNotNull())
            .select("SemesterCategory", "from_rate", "to_rate",
                    (F.lit(float(calls)) * (F.col("to_rate") - F.col("from_rate"))).alias("value")))


def concentration_caps(cells: DataFrame, scorecard: DataFrame, rank_cap: float = 40.0,
                       rep_cap: float = 15.0, margin: float = 50.0,
                       label: str = "RankCalls") -> DataFrame:
    """Cells and reps holding more of a segment's calls than the caps allow without the
    efficiency margin that would justify it.

    Rank rule: CallShare > rank_cap needs SOVperCall >= (1 + margin/100) x the best SOV per
    call among the segment's other cells (``tested`` is that ratio). Rep rule: a share of
    the segment's scorecard calls above rep_cap needs lift >= margin and High confidence
    (``tested`` is the lift).
    """
    w = Window.partitionBy("SemesterCategory")
    ordered = w.orderBy(F.col("SOVperCall").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top1 = F.nth_value("SOVperCall", 1).over(ordered)
    top2 = F.nth_value("SOVperCall", 2).over(ordered)
    n_top = F.sum((F.col("SOVperCall") == F.col("_top1")).cast("int")).over(w)
    c = (cells.select("*", top1.alias("_top1"), top2.alias("_top2"))
         .select("*", n_top.alias("_n_top")))
    other_best = (F.when(F.col("SOVperCall").isNull(), F.col("_top1"))
                  .when((F.col("SOVperCall") == F.col("_top1")) & (F.col("_n_top") == 1),
                        F.col("_top2"))
                  .otherwise(F.col("_top1")))
    tested = ratio("SOVperCall", other_best)
    rank_rows = (c.select("*", other_best.alias("_other"), tested.alias("tested"))
                 .where((F.col("CallShare") > rank_cap)
                        & ~F.coalesce(F.col("SOVperCall") >= (1 + margin / 100.0) * F.col("_other"), F.lit(False)))
                 .select("SemesterCategory", F.lit("rank").alias("kind"),
                         F.col(label).alias("subject"), F.col("CallShare").alias("share"),
                         "tested"))
    seg_calls = F.sum("Calls").over(Window.partitionBy("SemesterCategory"))
    reps = scorecard.select("*", F.when(seg_calls != 0, F.lit(100.0) * F.col("Calls") / seg_calls)
                            .alias("share"))
    justified = (F.col("LiftSOVperCall") >= margin) & (F.col("Confidence") == "High")
    rep_rows = (reps.where((F.col("share") > rep_cap) & ~F.coalesce(justified, F.lit(False)))
                .select("SemesterCategory", F.lit("rep").alias("kind"),
                        F.col("Rep").alias("subject"), "share",
                        F.col("LiftSOVperCall").cast("double").alias("tested")))
    return rank_rows.unionByName(rep_rows)


def under_tested(cells: DataFrame, ranks: DataFrame, min_rank_share: float = 5.0,
                 min_contacts: int = 30, label: str = "RankCalls") -> DataFrame:
    """Ranks holding too little of a segment's calls, and rank rows whose trailing contacts
    are too few to rank reliably."""
    rank_rows = (cells.where(F.col("CallShare") < min_rank_share)
                 .select(F.lit("rank").alias("kind"), F.col("SemesterCategory").alias("segment"),
                         F.lit(None).cast("date").alias("Date"), F.col(label).alias("subject"),
                         F.col("CallShare").cast("double").alias("value")))
    rep_rows = (ranks.where(F.col("NumOfContacted") < min_contacts)
                .select(F.lit("rep").alias("kind"),
                        F.col("gk_semester").cast("string").alias("segment"), "Date",
                        F.col("EmployeeID").cast("string").alias("subject"),
                        F.col("NumOfContacted").cast("double").alias("value")))
    return rank_rows.unionByName(rep_rows)


def feedback_audit(kpi: DataFrame, ranks: DataFrame, segment_keys: dict[str, int] | None = None) -> DataFrame:
    """Each rep's share of a segment's weekly calls against the calls rank held the week
    before, in the rep's busiest language of that week (lowest language id on a tie).

    ``kpi`` must carry MainLanguageID (``kpi_daily(language_ids=True)``): names of languages can be
    missing or shared.
    """
    per_lang = (kpi.groupBy("RankDate", "SemesterCategory", "EmployeeID", "MainLanguageID")
                .agg(F.sum("Calls").alias("_calls")))
    weekly = per_lang.groupBy("RankDate", "SemesterCategory", "EmployeeID").agg(
        F.sum("_calls").alias("Calls"),
        F.min_by("MainLanguageID", F.struct(-F.col("_calls"), F.col("MainLanguageID")))
        .alias("MainLanguageID"))
    totals = weekly.groupBy(F.col("RankDate").alias("_week"), F.col("SemesterCategory").alias("_segment")) \
        .agg(F.sum("Calls").alias("_all"))
    shares = (weekly.where(F.col("Calls") > 0)
              .join(totals, (F.col("RankDate") == F.col("_week")) & F.col("SemesterCategory").eqNullSafe(F.col("_segment")))
              .select("RankDate", "SemesterCategory", "EmployeeID", "Calls", "MainLanguageID",
                      ratio("Calls", "_all", 100.0).alias("call_share"),
                      canonical_key("SemesterCategory", segment_keys).alias("gk_semester"),
                      F.date_sub("RankDate", 7).alias("_prior")))
    prior = (ranks.groupBy("EmployeeID", "gk_semester", "MainLanguageID",
                           F.col("Date").alias("_prior"))
             .agg(F.min("RankRegFromCalls").alias("prior_rank")))
    return (shares.join(prior, ["EmployeeID", "gk_semester", "MainLanguageID", "_prior"], "left")
            .select("RankDate", "SemesterCategory", "EmployeeID", "Calls", "call_share",
                    "prior_rank"))


def experiment_readout(kpi: DataFrame, period_from: dt.date = dt.date(2025, 5, 4),
                       period_to: dt.date = dt.date(2025, 6, 28),
                       arms: DataFrame | None = None) -> DataFrame:
    """Revenue, orders and calls of experiment arms by segment over a test period.

    ``arms`` is an (EmployeeID, arm) assignment; by default odd ids are 'test' and even ids
    'control'. Reps without an arm are left out.
    """
    rows = kpi.where(F.col("Date").between(F.lit(period_from), F.lit(period_to)))
    if arms is None:
        rows = rows.withColumn("arm", F.when(F.col("EmployeeID") % 2 == 1, F.lit("test"))
                               .otherwise(F.lit("control")))
    else:
        rows = rows.join(arms.select("EmployeeID", "arm"), "EmployeeID")
    return (rows.groupBy("SemesterCategory", "arm")
            .agg(F.count_distinct("EmployeeID").alias("reps"), F.sum("Calls").alias("Calls"),
                 F.sum("Orders").alias("Orders"),
                 F.coalesce(F.sum("ActualStatCRMCourseSOV"), F.lit(0)).cast("double").alias("SOV"))
            .select("*", ratio("SOV", "Calls").alias("SOVperCall")))


def segment_call_quantiles(scorecard: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of rep call volume per segment.

    ``percentile_approx`` keeps a bounded sketch per group instead of all values, and returns
    values that occur in the data; its rank error is at most reps / ``accuracy``.
    """
    q = F.percentile_approx("Calls", [0.25, 0.5, 0.75], accuracy)
    return (scorecard.groupBy("SemesterCategory")
            .agg(F.count(F.lit(1)).alias("reps"), q.alias("_q"))
            .select("SemesterCategory", "reps", F.col("_q")[0].cast("bigint").alias("q25"),
                    F.col("_q")[1].cast("bigint").alias("q50"),
                    F.col("_q")[2].cast("bigint").alias("q75")))


PLAN_SPLIT = {"exploit": 0.7, "develop": 0.2, "explore": 0.1}


def allocation_plan(scorecard: DataFrame, ranks: DataFrame, segments: DataFrame,
                    split: dict[str, float] | None = None,
                    segment_keys: dict[str, int] | None = None) -> DataFrame:
    """Split each high-confidence segment's calls into exploit, develop and explore buckets.

    ``scorecard`` must carry EmployeeID (``rep_scorecard(keep_ids=True)``), ``segments`` is
    segment_comparison (its Confidence picks the segments) and ``ranks`` the rank table.

    Each rep's standing is their latest calls rank in the segment, from the busiest language
    of their latest Sunday, with the new-hire flag of that rank row. Explore takes new hires,
    R1 and unranked or never-ranked reps; Exploit takes R3-R4 with positive lift and High
    confidence; everyone else is Develop. The segment's current calls are split by ``split``
    (renormalised over the buckets present) and each bucket's target is shared among its
    reps in proportion to their current calls (equally when the bucket has no calls).
    """
    split = split or PLAN_SPLIT
    latest = (ranks.groupBy("EmployeeID", "gk_semester").agg(
        F.max_by(F.struct("RankRegFromCalls", "IsBelow2Months"),
                 F.struct("Date", "NumOfCalls", -F.col("MainLanguageID"))).alias("_latest")))
    high = segments.where(F.col("Confidence") == "High").select("SemesterCategory")
    reps = (scorecard.join(high, "SemesterCategory", "left_semi")
            .withColumn("gk_semester", canonical_key("SemesterCategory", segment_keys))
            .join(latest, ["EmployeeID", "gk_semester"], "left")
            .select("*", F.col("_latest.RankRegFromCalls").alias("latest_rank"),
                    F.col("_latest.IsBelow2Months").alias("new_hire")))
    r = F.col("latest_rank")
    bucket = (F.when((F.col("new_hire") == 1) | r.isNull() | r.isin(1, -1), F.lit("explore"))
              .when(r.isin(3, 4) & (F.col("LiftSOVperCall") > 0) & (F.col("Confidence") == "High"),
                    F.lit("exploit"))
              .otherwise(F.lit("develop")))
    weight = F.lit(0.0)
    for name, w in split.items():
        weight = F.when(F.col("bucket") == name, F.lit(float(w))).otherwise(weight)
    seg = Window.partitionBy("SemesterCategory")
    seg_bucket = Window.partitionBy("SemesterCategory", "bucket")
    first_in_bucket = F.row_number().over(seg_bucket.orderBy("Rep", "EmployeeID")) == 1
    planned = (reps.select("*", bucket.alias("bucket"))
               .select("*", weight.alias("_w"),
                       F.sum("Calls").over(seg).alias("_seg_calls"),
                       F.sum("Calls").over(seg_bucket).alias("_bucket_calls"),
                       F.count(F.lit(1)).over(seg_bucket).alias("_bucket_reps"),
                       first_in_bucket.alias("_first")))
    present = F.sum(F.when(F.col("_first"), F.col("_w")).otherwise(F.lit(0.0))).over(seg)
    bucket_target = F.col("_seg_calls") * F.col("_w") / present
    rep_part = F.when(F.col("_bucket_calls") != 0, F.col("Calls") / F.col("_bucket_calls")) \
        .otherwise(F.lit(1.0) / F.col("_bucket_reps"))
    return planned.select(
        "SemesterCategory", "Rep", "bucket", "latest_rank", "Calls",
        ratio("Calls", "_seg_calls", 100.0).alias("current_share"),
        (bucket_target * rep_part).alias("target_calls"),
        (F.col("_w") / present * 100.0).alias("bucket_share"))


# DuckDB statements of the diagnostics at default parameters; tests compare against them.
def _sql():
    from reptier.plans import kpi as k
    from reptier.plans import ranking as rk
    from reptier.plans import reports as r
    return k, rk, r


_k, _rk, _r = _sql()

QUALITY_PROFILE_SQL = f"""
WITH kpi AS ({_k.KPI_DAILY_SQL})
SELECT count(*) AS rows, min(Date) AS date_min, max(Date) AS date_max,
  count(DISTINCT EmployeeID) AS reps, count(DISTINCT SemesterCategory) AS segments,
  count(DISTINCT LanguageName) AS languages,
  count(*) FILTER (WHERE SemesterCategory IS NULL) AS null_segment_rows,
  count(*) FILTER (WHERE RankRegFromCalls IS NULL) AS calls_rank_null,
  count(*) FILTER (WHERE RankRegFromCalls = -1) AS calls_rank_unranked,
  count(*) FILTER (WHERE RankRegFromContacted IS NULL) AS contacts_rank_null,
  count(*) FILTER (WHERE RankRegFromContacted = -1) AS contacts_rank_unranked,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT Date, SemesterCategory, LanguageName,
                                     EmployeeID FROM kpi)) AS duplicate_key_rows
FROM kpi
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH kpi AS ({_k.KPI_DAILY_SQL}),
s AS (
  SELECT SemesterCategory AS segment, coalesce(sum(ActualStatCRMCourseSOV), 0) AS a,
    coalesce(sum(StatSOVCRM), 0) AS t FROM kpi GROUP BY SemesterCategory
  UNION ALL
  SELECT 'ALL', coalesce(sum(ActualStatCRMCourseSOV), 0), coalesce(sum(StatSOVCRM), 0) FROM kpi)
SELECT segment, CAST(a AS DECIMAL(28,2)) AS actual_sov, CAST(t AS DECIMAL(28,2)) AS stat_sov,
  CAST(t - a AS DECIMAL(28,2)) AS gap,
  CASE WHEN t <> 0 THEN 100.0 * CAST(t - a AS DOUBLE) / CAST(t AS DOUBLE) END AS gap_pct
FROM s
"""

SEGMENT_COMPARISON_SQL = f"""
WITH t AS ({_r.SEGMENT_TOTALS_SQL})
SELECT SemesterCategory, Calls, Contacted, SOV, Orders,
  100.0 * Calls / nullif(sum(Calls) OVER (), 0) AS CallShare,
  100.0 * Contacted / nullif(sum(Contacted) OVER (), 0) AS ContactShare,
  100.0 * SOV / nullif(sum(SOV) OVER (), 0) AS SOVShare,
  100.0 * Orders / nullif(sum(Orders) OVER (), 0) AS OrderShare,
  SOV / nullif(Calls, 0) AS SOVperCall, 100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall,
  CASE WHEN Calls < 200 OR Contacted < 30 THEN 'Low'
       WHEN Calls < 1000 OR Contacted < 100 THEN 'Medium' ELSE 'High' END AS Confidence
FROM t
"""

RANK_EFFICIENCY_SQL = f"""
WITH c AS (
  SELECT RankCalls AS Rank, CAST(sum(Calls) AS BIGINT) AS Calls,
    CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Orders) AS BIGINT) AS Orders,
    CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions,
    CAST(coalesce(sum(StatSOVCRM), 0) AS DOUBLE) AS SOV
  FROM ({_r.KPI_LABELLED_SQL}) l WHERE RankRegFromCalls BETWEEN 1 AND 4 GROUP BY RankCalls)
SELECT *, SOV / nullif(Calls, 0) AS SOVperCall, 100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall,
  SOV / nullif(Contacted, 0) AS SOVperContact,
  100.0 * Orders / nullif(Contacted, 0) AS OrdersPerContact,
  100.0 * Acquisitions / nullif(Calls, 0) AS AcqPerCall,
  CAST(Calls AS DOUBLE) / nullif(Contacted, 0) AS CallsPerContact
FROM c
"""

MONTHLY_RESLICE_SQL = f"""
WITH c AS (
  SELECT SemesterCategory, RankCalls, CAST(sum(Calls) AS BIGINT) AS Calls,
    CAST(sum(Contacted) AS BIGINT) AS Contacted, CAST(sum(Orders) AS BIGINT) AS Orders,
    CAST(sum(Acquisitions) AS BIGINT) AS Acquisitions, sum(SOV) AS SOV
  FROM ({_r.MONTHLY_FACTS_SQL}) m
  WHERE Month BETWEEN '2024-07' AND '2025-06' AND RankCalls IN ('R1', 'R2', 'R3', 'R4')
  GROUP BY ALL)
SELECT *, 100.0 * Calls / nullif(sum(Calls) OVER w, 0) AS CallShare,
  100.0 * SOV / nullif(sum(SOV) OVER w, 0) AS SOVShare,
  SOV / nullif(Calls, 0) AS SOVperCall, 100.0 * Orders / nullif(Calls, 0) AS OrdersPerCall
FROM c WINDOW w AS (PARTITION BY SemesterCategory)
"""

RANK_MONOTONICITY_SQL = f"""
WITH cells AS ({_r.SEGMENT_RANK_CALLS_SQL}),
v AS (SELECT SemesterCategory, RankCalls, CAST(substr(RankCalls, 2) AS INTEGER) AS rk,
             SOVperCall AS m FROM cells WHERE SOVperCall IS NOT NULL),
steps AS (SELECT *, lag(m) OVER (PARTITION BY SemesterCategory ORDER BY rk) AS prev FROM v),
agg AS (
  SELECT SemesterCategory, bool_and(prev IS NULL OR m > prev) AS monotonic,
    arg_max(RankCalls, (m, -rk)) AS best_rank,
    max(m) FILTER (WHERE rk = 4) AS r4, max(m) FILTER (WHERE rk = 1) AS r1
  FROM steps GROUP BY SemesterCategory)
SELECT s.SemesterCategory, coalesce(a.monotonic, true) AS monotonic, a.best_rank,
  a.r4 / nullif(a.r1, 0) AS multiple
FROM (SELECT DISTINCT SemesterCategory FROM cells) s LEFT JOIN agg a USING (SemesterCategory)
"""

ACQUISITION_AGREEMENT_SQL = f"""
WITH cells AS ({_r.SEGMENT_RANK_CALLS_SQL}),
p AS (SELECT SemesterCategory,
        dense_rank() OVER (PARTITION BY SemesterCategory ORDER BY OrdersPerCall) AS o,
        dense_rank() OVER (PARTITION BY SemesterCategory ORDER BY AcqPerCall) AS a
      FROM cells WHERE OrdersPerCall IS NOT NULL AND AcqPerCall IS NOT NULL),
g AS (SELECT SemesterCategory, count(*) AS ranks, bool_and(o = a) AS agree FROM p GROUP BY 1)
SELECT s.SemesterCategory, coalesce(g.ranks, 0) AS ranks, coalesce(g.agree, true) AS agree
FROM (SELECT DISTINCT SemesterCategory FROM cells) s LEFT JOIN g USING (SemesterCategory)
"""

ALLOCATION_GAP_SQL = f"""
SELECT SemesterCategory, RankCalls AS Rank, CallShare, ContactShare, SOVShare,
  SOVShare - CallShare AS gap, SOVShare - ContactShare AS contact_gap,
  CASE WHEN SOVShare - CallShare > 10 THEN 'under-allocated'
       WHEN SOVShare - CallShare < -10 THEN 'over-allocated'
       WHEN SOVShare - CallShare IS NOT NULL THEN 'balanced' END AS flag
FROM ({_r.SEGMENT_RANK_CALLS_SQL}) c
"""

_SCORECARD_MEDIAN_SQL = f"""
SELECT s.*, CAST(median(Calls) OVER (PARTITION BY SemesterCategory) AS DOUBLE) AS median_calls
FROM ({_r.REP_SCORECARD_SQL}) s
"""

HIGH_POTENTIAL_REPS_SQL = f"""
SELECT SemesterCategory, Rep, Calls, SOVperCall, LiftSOVperCall, median_calls
FROM ({_SCORECARD_MEDIAN_SQL}) s
WHERE Confidence = 'High' AND LiftSOVperCall > 20 AND Calls < median_calls
"""

OVER_EXPOSED_REPS_SQL = f"""
SELECT SemesterCategory, Rep, Calls, SOVperCall, LiftSOVperCall, median_calls
FROM ({_SCORECARD_MEDIAN_SQL}) s
WHERE Confidence = 'High' AND LiftSOVperCall < -20 AND Calls > median_calls
"""

BEST_WEAKEST_REPS_SQL = f"""
WITH s AS (SELECT * FROM ({_r.REP_SCORECARD_SQL}) x
           WHERE Confidence = 'High' AND SOVperCall IS NOT NULL),
b AS (SELECT SemesterCategory, 'best' AS side, CAST(row_number() OVER (
        PARTITION BY SemesterCategory ORDER BY SOVperCall DESC, Rep) AS INTEGER) AS position,
        Rep, SOVperCall, Calls FROM s),
w AS (SELECT SemesterCategory, 'weakest' AS side, CAST(row_number() OVER (
        PARTITION BY SemesterCategory ORDER BY SOVperCall ASC, Rep) AS INTEGER) AS position,
        Rep, SOVperCall, Calls FROM s)
SELECT * FROM b WHERE position <= 5 UNION ALL SELECT * FROM w WHERE position <= 5
"""

REP_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY OrdersPerCall DESC, Rep) AS INTEGER) AS position,
  Rep, Calls, Orders, OrdersPerCall, Confidence
FROM ({_r.REP_SCORECARD_SQL}) s
WHERE SemesterCategory = 'Biblical Related' AND Calls >= 200
  AND Confidence IN ('Medium', 'High') AND OrdersPerCall IS NOT NULL
ORDER BY OrdersPerCall DESC, Rep LIMIT 20
"""

SHIFT_VALUE_SQL = f"""
WITH c AS ({_r.SEGMENT_RANK_CALLS_SQL}),
r AS (SELECT SemesterCategory, max(SOVperCall) FILTER (WHERE RankCalls = 'R1') AS from_rate,
        max(SOVperCall) FILTER (WHERE RankCalls = 'R4') AS to_rate FROM c GROUP BY 1)
SELECT SemesterCategory, from_rate, to_rate, 1000.0 * (to_rate - from_rate) AS value
FROM r WHERE from_rate IS NOT NULL AND to_rate IS NOT NULL
"""

CONCENTRATION_CAPS_SQL = f"""
WITH c AS ({_r.SEGMENT_RANK_CALLS_SQL}),
o AS (SELECT a.SemesterCategory, a.RankCalls, a.CallShare, a.SOVperCall,
        (SELECT max(b.SOVperCall) FROM c b WHERE b.SemesterCategory = a.SemesterCategory
           AND b.RankCalls <> a.RankCalls) AS other_best
      FROM c a),
ranks AS (
  SELECT SemesterCategory, 'rank' AS kind, RankCalls AS subject, CallShare AS share,
    SOVperCall / nullif(other_best, 0) AS tested
  FROM o WHERE CallShare > 40 AND NOT coalesce(SOVperCall >= 1.5 * other_best, false)),
s AS (SELECT *, 100.0 * Calls / nullif(sum(Calls) OVER (PARTITION BY SemesterCategory), 0) AS share
      FROM ({_r.REP_SCORECARD_SQL}) x),
reps AS (
  SELECT SemesterCategory, 'rep' AS kind, Rep AS subject, share, LiftSOVperCall AS tested
  FROM s WHERE share > 15 AND NOT coalesce(LiftSOVperCall >= 50 AND Confidence = 'High', false))
SELECT * FROM ranks UNION ALL SELECT * FROM reps
"""

UNDER_TESTED_SQL = f"""
SELECT 'rank' AS kind, SemesterCategory AS segment, CAST(NULL AS DATE) AS Date,
  RankCalls AS subject, CAST(CallShare AS DOUBLE) AS value
FROM ({_r.SEGMENT_RANK_CALLS_SQL}) c WHERE CallShare < 5
UNION ALL
SELECT 'rep', CAST(gk_semester AS VARCHAR), Date, CAST(EmployeeID AS VARCHAR),
  CAST(NumOfContacted AS DOUBLE)
FROM ({_rk.RANK_HISTORY_SQL}) r WHERE NumOfContacted < 30
"""

FEEDBACK_AUDIT_SQL = f"""
WITH spoken AS (
  SELECT RankDate, SemesterCategory, EmployeeID, MainLanguageID, sum(Calls) AS calls
  FROM ({_k.kpi_daily_sql("MainLanguageID")}) GROUP BY ALL),
weeks AS (
  SELECT RankDate, SemesterCategory, EmployeeID, CAST(sum(calls) AS BIGINT) AS Calls,
    arg_min(MainLanguageID, (-calls, MainLanguageID)) AS busiest,
    100.0 * sum(calls) / nullif(sum(sum(calls)) OVER (PARTITION BY RankDate, SemesterCategory), 0) AS call_share
  FROM spoken GROUP BY RankDate, SemesterCategory, EmployeeID)
SELECT RankDate, SemesterCategory, EmployeeID, Calls, call_share,
  (SELECT min(RankRegFromCalls) FROM ({_rk.RANK_HISTORY_SQL}) r
   WHERE r.EmployeeID = w.EmployeeID AND r.MainLanguageID = w.busiest AND r.Date = w.RankDate - 7
     AND r.gk_semester = CAST(CASE SemesterCategory WHEN 'Biblical Related' THEN 330 WHEN 'Hebrew Related' THEN 327
       WHEN 'Langaroo' THEN 1044 WHEN 'Popular Languages' THEN 2083 WHEN 'Coding' THEN 652 ELSE -1 END AS BIGINT)) AS prior_rank
FROM weeks w WHERE Calls > 0
"""

EXPERIMENT_READOUT_SQL = f"""
SELECT SemesterCategory, CASE WHEN EmployeeID % 2 = 1 THEN 'test' ELSE 'control' END AS arm,
  count(DISTINCT EmployeeID) AS reps, CAST(sum(Calls) AS BIGINT) AS Calls,
  CAST(sum(Orders) AS BIGINT) AS Orders,
  CAST(coalesce(sum(ActualStatCRMCourseSOV), 0) AS DOUBLE) AS SOV,
  CAST(coalesce(sum(ActualStatCRMCourseSOV), 0) AS DOUBLE) / nullif(sum(Calls), 0) AS SOVperCall
FROM ({_k.KPI_DAILY_SQL}) kpi
WHERE Date BETWEEN DATE '2025-05-04' AND DATE '2025-06-28'
GROUP BY ALL
"""

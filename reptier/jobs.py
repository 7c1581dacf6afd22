"""Entry points: one function per job, each taking (spark, root) plus keyword parameters.

``root`` is the folder holding the warehouse tables (``<root>/<table>.parquet``). Every job
returns a DataFrame; the jobs that store tables write them under ``store`` (by default a
folder inside the session's shared checkpoint directory) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reptier import config
from reptier.plans import kpi as kpi_plans
from reptier.plans import ranking
from reptier.plans import diagnostics, effects, hindsight, publishing, quality, reports, storage
from reptier.sources import tables
from reptier.sources.warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _kpi(spark: SparkSession, root: str, rank_table: str | None = None,
         kpi_from: dt.date = config.KPI_FROM, as_of: dt.date = config.AS_OF,
         view_name: str | None = None, only: str | None = None) -> DataFrame:
    """The KPI table; with ``rank_table`` the stored ranks are attached instead of being
    recomputed from the facts. ``only`` names the one rank that the job reads."""
    wh = _wh(spark, root)
    ranks = (tables.read_table(spark, rank_table, tables.RANK_SCHEMA) if rank_table
             else ranking.rank_history(wh, as_of=as_of, only=only))
    return kpi_plans.kpi_daily(wh, kpi_from, as_of, ranks=ranks, view_name=view_name)


# --- ranks --------------------------------------------------------------------------------

def snapshot_calendar(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF,
                      backfill_from: dt.date = config.BACKFILL_FROM) -> DataFrame:
    """Snapshot Sundays with their window bounds, rostered reps and the fact rows each
    trailing window holds."""
    return ranking.snapshot_coverage(_wh(spark, root), as_of, backfill_from)


def trailing_counts(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Trailing 71-day contact, order and call row counts per Sunday, rep, category, language."""
    return ranking.trailing_counts(_wh(spark, root), as_of=as_of)


def rep_tenure(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Tenure of every rep on every snapshot Sunday."""
    return ranking.rep_tenure(_wh(spark, root), as_of=as_of)


def rank_history(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Weekly volume-weighted conversion quartiles of every rostered rep."""
    return ranking.rank_history(_wh(spark, root), as_of=as_of)


# --- KPI table ----------------------------------------------------------------------------

def daily_activity(spark: SparkSession, root: str, kpi_from: dt.date = config.KPI_FROM,
                   as_of: dt.date = config.AS_OF) -> DataFrame:
    """Seven daily activity measures per day, segment key, language and rep."""
    return kpi_plans.daily_activity(_wh(spark, root), kpi_from, as_of)


def kpi_daily(spark: SparkSession, root: str, kpi_from: dt.date = config.KPI_FROM,
              as_of: dt.date = config.AS_OF, rank_table: str | None = None) -> DataFrame:
    """The daily KPI table, also registered as the temporary view ``kpi_daily``."""
    return _kpi(spark, root, rank_table, kpi_from, as_of, view_name="kpi_daily")


def kpi_slice(spark: SparkSession, root: str, segment: str = "Hebrew Related",
              language: str = "English") -> DataFrame:
    """KPI rows of one segment and language."""
    return kpi_plans.kpi_slice(kpi_plans.kpi_daily(_wh(spark, root)), segment, language)


def conversion_by_rank(spark: SparkSession, root: str, segment: str = "Biblical Related",
                       language: str = "English") -> DataFrame:
    """Orders per 100 calls and per 100 contacts by calls rank of one slice."""
    return kpi_plans.conversion_by_rank(kpi_plans.kpi_daily(_wh(spark, root)), segment, language)


def kpi_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rollup of the KPI table with that week's ranks."""
    return kpi_plans.kpi_weekly(kpi_plans.kpi_daily(_wh(spark, root)))


def rank_coverage_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per week: KPI rows and calls that are ranked, unranked or without a rank row."""
    return kpi_plans.rank_coverage_weekly(kpi_plans.kpi_daily(_wh(spark, root)))


# --- reports ------------------------------------------------------------------------------

def _labelled(spark: SparkSession, root: str, rank_table: str | None = None, only: str | None = None) -> DataFrame:
    return reports.kpi_labelled(_kpi(spark, root, rank_table, only=only))


def kpi_labelled(spark: SparkSession, root: str, salt: str = "") -> DataFrame:
    """KPI rows prepared for publishing."""
    return reports.kpi_labelled(kpi_plans.kpi_daily(_wh(spark, root)), salt)


def report_totals(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Grand totals of the published report."""
    return reports.report_totals(_labelled(spark, root, rank_table))


def segment_totals(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Per-segment totals and rep counts."""
    return reports.segment_totals(_labelled(spark, root, rank_table))


def segment_rank_calls(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Segment x calls-rank cells with shares and rates."""
    return reports.segment_rank_cells(_labelled(spark, root, rank_table, "calls"), "calls")


def segment_rank_contacted(spark: SparkSession, root: str,
                           rank_table: str | None = None) -> DataFrame:
    """Segment x contacts-rank cells with shares and rates."""
    return reports.segment_rank_cells(_labelled(spark, root, rank_table, "contacted"), "contacted")


def segment_baselines(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Baseline SOV per call and orders per 100 calls per segment."""
    return reports.segment_baselines(_labelled(spark, root, rank_table, "calls"))


def segment_language_baselines(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """The same baselines per segment and language, for lifts over peers who speak the language."""
    return reports.segment_baselines(_labelled(spark, root, rank_table, "calls"), by_language=True)


def rep_scorecard(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Per segment and rep scorecard, published under pseudonyms."""
    return reports.rep_scorecard(_labelled(spark, root, rank_table))


def monthly_facts(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Monthly rollup by segment, pseudonym and both rank labels."""
    return reports.monthly_facts(_labelled(spark, root, rank_table))


def monthly_facts_language(spark: SparkSession, root: str,
                           rank_table: str | None = None) -> DataFrame:
    """Monthly rollup with the language as a dimension."""
    return reports.monthly_facts(_labelled(spark, root, rank_table), by_language=True)


def monthly_facts_live(spark: SparkSession, root: str,
                       segments=config.LIVE_SEGMENTS, languages=config.LIVE_LANGUAGES) -> DataFrame:
    """Monthly rollup by language limited to the live scope."""
    return reports.monthly_facts(_labelled(spark, root), by_language=True,
                                 segments=segments, languages=languages)


def export_metadata(spark: SparkSession, root: str,
                    generated_at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """The metadata record of the monthly export."""
    labelled = _labelled(spark, root)
    facts = reports.monthly_facts(labelled, by_language=True)
    return reports.export_metadata(labelled, facts, generated_at)


def pseudonym_map(spark: SparkSession, root: str, salt: str = "", length: int = 6) -> DataFrame:
    """The pseudonym of every rep."""
    return reports.pseudonym_map(_wh(spark, root).rep_dim, salt, length)


def pseudonym_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Pseudonyms shared by more than one rep."""
    return reports.pseudonym_collisions(_wh(spark, root).rep_dim)


def segment_language_rank_calls(spark: SparkSession, root: str,
                                rank_table: str | None = None) -> DataFrame:
    """Segment x language x calls-rank cells."""
    return reports.segment_language_rank_calls(_labelled(spark, root, rank_table, "calls"))


def segment_language_totals(spark: SparkSession, root: str,
                            rank_table: str | None = None) -> DataFrame:
    """Totals per segment and language pair."""
    return reports.segment_language_totals(_labelled(spark, root, rank_table))


def live_scope_share(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """How much of the labelled KPI table the live scope keeps."""
    return reports.live_scope_share(_labelled(spark, root, rank_table))


# --- rank table views ---------------------------------------------------------------------

def peer_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size and total volume of every peer group per Sunday."""
    return ranking.peer_group_sizes(_wh(spark, root))


def rank_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rank rows per Sunday, rank type and rank."""
    return ranking.rank_distribution(ranking.rank_history(_wh(spark, root)))


def rank_min_volume(spark: SparkSession, root: str, min_contacts: int = 20,
                    min_calls: int = 100) -> DataFrame:
    """Ranks with a minimum trailing volume."""
    return ranking.rank_min_volume(_wh(spark, root), min_contacts, min_calls)


def rank_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Calls-weighted quartiles of trailing revenue per call."""
    return ranking.rank_by_revenue(_wh(spark, root))


def rank_listing(spark: SparkSession, root: str,
                 sunday: dt.date = dt.date(2025, 6, 29)) -> DataFrame:
    """One Sunday's rank rows in inspection order."""
    return ranking.rank_listing(_wh(spark, root), sunday)


def rank_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between calls ranks from one Sunday to the next."""
    return ranking.rank_transitions(ranking.rank_history(_wh(spark, root)))


def rank_stability(spark: SparkSession, root: str) -> DataFrame:
    """Share of ranked reps moving at most one tier from one Sunday to the next."""
    return ranking.rank_stability(ranking.rank_history(_wh(spark, root)))


def new_hire_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Calls rank distribution of new hires against tenured reps."""
    return ranking.new_hire_ranks(ranking.rank_history(_wh(spark, root)))


def rep_rank_timeline(spark: SparkSession, root: str, employee_id: int = 1001) -> DataFrame:
    """One rep's weekly ranks and trailing counts."""
    return ranking.rep_rank_timeline(ranking.rank_history(_wh(spark, root)), employee_id)


# --- diagnostics --------------------------------------------------------------------------

def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row data-quality profile of the KPI table."""
    return diagnostics.quality_profile(kpi_plans.kpi_daily(_wh(spark, root)))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The two revenue definitions per segment and overall."""
    return diagnostics.revenue_reconciliation(kpi_plans.kpi_daily(_wh(spark, root)))


def segment_comparison(spark: SparkSession, root: str, rank_table: str | None = None) -> DataFrame:
    """Segment shares, rates and confidence."""
    return diagnostics.segment_comparison(
        reports.segment_totals(_labelled(spark, root, rank_table)))


def rank_efficiency(spark: SparkSession, root: str, rank_type: str = "calls") -> DataFrame:
    """Efficiency per rank pooled over segments."""
    return diagnostics.rank_efficiency(_labelled(spark, root, only=rank_type), rank_type)


def monthly_reslice(spark: SparkSession, root: str, month_from: str = "2024-07",
                    month_to: str = "2025-06", segment: str | None = None) -> DataFrame:
    """Segment x calls-rank rollup recomputed from monthly facts for a month range."""
    return diagnostics.monthly_reslice(reports.monthly_facts(_labelled(spark, root)),
                                       month_from, month_to, segment)


def rank_monotonicity(spark: SparkSession, root: str, metric: str = "SOVperCall") -> DataFrame:
    """Does the metric rise strictly from R1 to R4 per segment?"""
    return diagnostics.rank_monotonicity(
        reports.segment_rank_cells(_labelled(spark, root, only="calls"), "calls"), metric)


def acquisition_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Do acquisitions and orders per call order the ranks alike?"""
    return diagnostics.acquisition_agreement(
        reports.segment_rank_cells(_labelled(spark, root, only="calls"), "calls"))


def allocation_gap(spark: SparkSession, root: str, threshold: float = 10.0,
                   rank_type: str = "calls") -> DataFrame:
    """SOV share minus call share per segment and rank, flagged."""
    _, label = reports._rank_columns(rank_type)
    return diagnostics.allocation_gap(
        reports.segment_rank_cells(_labelled(spark, root, only=rank_type), rank_type), threshold, label)


def high_potential_reps(spark: SparkSession, root: str, lift: float = 20.0,
                        rank_table: str | None = None) -> DataFrame:
    """Strong reps receiving fewer calls than their segment median."""
    return diagnostics.high_potential_reps(
        reports.rep_scorecard(_labelled(spark, root, rank_table)), lift)


def over_exposed_reps(spark: SparkSession, root: str, lift: float = 20.0,
                      rank_table: str | None = None) -> DataFrame:
    """Weak reps receiving more calls than their segment median."""
    return diagnostics.over_exposed_reps(
        reports.rep_scorecard(_labelled(spark, root, rank_table)), lift)


def best_weakest_reps(spark: SparkSession, root: str, k: int = 5,
                      rank_table: str | None = None) -> DataFrame:
    """The k best and weakest high-confidence reps per segment."""
    return diagnostics.best_weakest_reps(
        reports.rep_scorecard(_labelled(spark, root, rank_table)), k)


def rep_leaderboard(spark: SparkSession, root: str, segment: str = "Biblical Related",
                    min_calls: int = 200, confidence: str = "Medium") -> DataFrame:
    """Top twenty reps of a segment by orders per 100 calls."""
    return diagnostics.rep_leaderboard(reports.rep_scorecard(_labelled(spark, root)),
                                       segment, min_calls, confidence)


def allocation_plan(spark: SparkSession, root: str) -> DataFrame:
    """Exploit / develop / explore buckets with target calls per rep (70/20/10)."""
    wh = _wh(spark, root)
    ranks = ranking.rank_history(wh)
    labelled = reports.kpi_labelled(kpi_plans.kpi_daily(wh, ranks=ranks))
    return diagnostics.allocation_plan(
        reports.rep_scorecard(labelled, keep_ids=True), ranks,
        diagnostics.segment_comparison(reports.segment_totals(labelled)))


def concentration_caps(spark: SparkSession, root: str, rank_cap: float = 40.0,
                       rep_cap: float = 15.0, margin: float = 50.0) -> DataFrame:
    """Cells and reps over the concentration caps without the efficiency to justify it."""
    labelled = _labelled(spark, root, only="calls")
    return diagnostics.concentration_caps(reports.segment_rank_cells(labelled, "calls"),
                                          reports.rep_scorecard(labelled), rank_cap, rep_cap,
                                          margin)


def under_tested(spark: SparkSession, root: str, min_rank_share: float = 5.0,
                 min_contacts: int = 30) -> DataFrame:
    """Ranks with too small a call share and rank rows with too few contacts."""
    wh = _wh(spark, root)
    ranks = ranking.rank_history(wh, only="calls")
    labelled = reports.kpi_labelled(kpi_plans.kpi_daily(wh, ranks=ranks))
    return diagnostics.under_tested(reports.segment_rank_cells(labelled, "calls"), ranks,
                                    min_rank_share, min_contacts)


def shift_value(spark: SparkSession, root: str, from_rank: str = "R1", to_rank: str = "R4",
                calls: float = 1000) -> DataFrame:
    """Extra SOV from moving calls between ranks per segment."""
    return diagnostics.shift_value(reports.segment_rank_cells(_labelled(spark, root, only="calls"), "calls"),
                                   from_rank, to_rank, calls)


def feedback_audit(spark: SparkSession, root: str) -> DataFrame:
    """Weekly call share against the calls rank held the week before."""
    wh = _wh(spark, root)
    ranks = ranking.rank_history(wh)
    return diagnostics.feedback_audit(kpi_plans.kpi_daily(wh, ranks=ranks, language_ids=True), ranks)


def experiment_readout(spark: SparkSession, root: str,
                       period_from: dt.date = dt.date(2025, 5, 4),
                       period_to: dt.date = dt.date(2025, 6, 28),
                       arms: DataFrame | None = None) -> DataFrame:
    """Revenue, orders and calls of test and control reps by segment. ``arms`` assigns reps
    (EmployeeID, arm); without it, odd ids are the test."""
    return diagnostics.experiment_readout(kpi_plans.kpi_daily(_wh(spark, root)),
                                          period_from, period_to, arms)


def segment_call_quantiles(spark: SparkSession, root: str,
                           rank_table: str | None = None) -> DataFrame:
    """Approximate quartiles of rep call volume per segment."""
    return diagnostics.segment_call_quantiles(
        reports.rep_scorecard(_labelled(spark, root, rank_table)))


def experiment_effect(spark: SparkSession, root: str, period_from: dt.date = dt.date(2025, 5, 4),
                      period_to: dt.date = dt.date(2025, 6, 28), arms: DataFrame | None = None) -> DataFrame:
    """Effect of an allocation experiment on revenue per call by segment, with its uncertainty. Only the
    two periods are read, and no ranks are computed."""
    before = period_from - (period_to - period_from) - dt.timedelta(days=1)
    no_ranks = spark.createDataFrame([], tables.RANK_SCHEMA)
    kpi = kpi_plans.kpi_daily(_wh(spark, root), before, period_to + dt.timedelta(days=1), ranks=no_ranks)
    return effects.experiment_effect(kpi, period_from, period_to, arms)


def mix_adjusted_efficiency(spark: SparkSession, root: str, prior: float = 5.0) -> DataFrame:
    """Each rep's order efficiency with the mix of segments and languages taken out."""
    no_ranks = spark.createDataFrame([], tables.RANK_SCHEMA)
    return effects.mix_adjusted_efficiency(kpi_plans.kpi_daily(_wh(spark, root), ranks=no_ranks), prior)


def rank_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Orders of each segment and calls rank by price band."""
    wh = _wh(spark, root)
    return effects.rank_price_bands(effects.new_orders(wh), ranking.rank_history(wh))


def rank_restatements(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Rank rows that rows loaded after the snapshot changed."""
    return hindsight.rank_restatements(_wh(spark, root), as_of)


def rank_backtest(spark: SparkSession, root: str, window_weeks: tuple[int, ...] = (4, 10, 26), horizon: int = 28,
                  as_of: dt.date = config.AS_OF) -> DataFrame:
    """Results of each calls rank in the weeks after the snapshot, for several trailing windows."""
    return hindsight.rank_backtest(_wh(spark, root), window_weeks, horizon, as_of)


# --- fact quality -------------------------------------------------------------------------

def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Ids loaded more than once per fact table and month."""
    return quality.duplicate_loads(_wh(spark, root))


def late_arrivals(spark: SparkSession, root: str, min_lag_days: int = 2) -> DataFrame:
    """Rows loaded well after their day, and the Sundays they change."""
    return quality.late_arrivals(_wh(spark, root), min_lag_days)


def roster_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Activity dropped because the rep was off that week's roster."""
    return quality.roster_gaps(_wh(spark, root))


def unmapped_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories that fall to the unmapped key, with their activity."""
    return quality.unmapped_categories(_wh(spark, root))


def order_reversals(spark: SparkSession, root: str) -> DataFrame:
    """New-business orders and revenue reversed per month and category."""
    return quality.order_reversals(_wh(spark, root))


# --- stored tables and exports ------------------------------------------------------------

def _store(spark: SparkSession, root: str, store: str | None, name: str) -> str:
    return f"{(store or tables.store_root(spark, root)).rstrip('/')}/{name}"


def rank_backfill(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF,
                  store: str | None = None) -> DataFrame:
    """Rebuild and store the whole rank table; returns the stored rows."""
    return storage.rank_backfill(_wh(spark, root), _store(spark, root, store, "rank_table"), as_of)


def rank_weekly_refresh(spark: SparkSession, root: str, from_sunday: dt.date | None = None,
                        to_sunday: dt.date | None = None, as_of: dt.date = config.AS_OF,
                        store: str | None = None) -> DataFrame:
    """Recompute a range of Sundays and replace only those weeks of the stored rank table."""
    return storage.rank_weekly_refresh(_wh(spark, root), _store(spark, root, store, "rank_table"),
                                       from_sunday, to_sunday, as_of)


def rank_incremental_refresh(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF,
                             store: str | None = None, table: str = "rank_table_incremental") -> DataFrame:
    """Apply rows loaded since the last run to a stored rank table; with ``table="rank_table"``
    it continues from ``rank_backfill``."""
    return storage.rank_incremental_refresh(_wh(spark, root), _store(spark, root, store, table), as_of=as_of)


def rank_table_merge(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF,
                     store: str | None = None) -> DataFrame:
    """Upsert the recomputed last Sunday into the stored rank table."""
    return storage.rank_table_merge(_wh(spark, root), _store(spark, root, store, "rank_table"),
                                    as_of=as_of)


def kpi_incremental_refresh(spark: SparkSession, root: str, store: str | None = None,
                            kpi_from: dt.date = config.KPI_FROM, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Apply rows loaded since the last run to the stored daily KPI table."""
    return storage.kpi_incremental_refresh(_wh(spark, root), _store(spark, root, store, "kpi_table_incremental"),
                                           kpi_from=kpi_from, as_of=as_of)


def report_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the all-time report sections as JSON; returns records per section."""
    return storage.report_export(_labelled(spark, root), _store(spark, root, store, "report"))


def compact_export(spark: SparkSession, root: str, store: str | None = None,
                   generated_at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Write the compact monthly facts and metadata as JSON; returns the fact records."""
    return storage.compact_export(_labelled(spark, root), _store(spark, root, store, "compact"),
                                  generated_at)


def live_scope_export(spark: SparkSession, root: str, store: str | None = None,
                      generated_at: dt.datetime = dt.datetime(2025, 7, 1),
                      segments=config.LIVE_SEGMENTS, languages=config.LIVE_LANGUAGES) -> DataFrame:
    """The compact export of the live segments and languages only, marked so in its metadata."""
    labelled = _labelled(spark, root)
    live = labelled["SemesterCategory"].isin(list(segments)) & labelled["LanguageName"].isin(list(languages))
    return storage.compact_export(labelled.where(live), _store(spark, root, store, "compact_live"),
                                  generated_at, scope="live_segments_only")


def segment_export(spark: SparkSession, root: str, store: str | None = None,
                   generated_at: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """The compact export without languages; rows of an unnamed language count too."""
    return storage.compact_export(_labelled(spark, root), _store(spark, root, store, "compact_segments"),
                                  generated_at, by_language=False)


def report_from_export(spark: SparkSession, root: str, export: str | None = None, store: str | None = None) -> DataFrame:
    """Build the whole report from a stored KPI export; without ``export``, one is written first."""
    if export is None:
        export = _store(spark, root, store, "kpi_export")
        storage.write_kpi_export(kpi_plans.kpi_daily(_wh(spark, root)), export)
    return publishing.report_from_export(spark, export, _store(spark, root, store, "report_from_export"))


def weekly_publish(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF, store: str | None = None) -> DataFrame:
    """Bring ranks, KPI table and published facts up to date; returns the published figures that changed."""
    return publishing.weekly_publish(_wh(spark, root), _store(spark, root, store, "weekly"), as_of)


def active_reps_any_period(spark: SparkSession, root: str, month_from: str = "2024-07", month_to: str = "2025-06",
                           store: str | None = None) -> DataFrame:
    """Store who was active per month and cell, and count distinct reps for a range under any filter."""
    path = _store(spark, root, store, "active_reps")
    publishing.store_active_reps(_labelled(spark, root), path)
    return publishing.active_reps(spark, path, month_from, month_to)


def fact_validation(spark: SparkSession, root: str, as_of: dt.date = config.AS_OF,
                    store: str | None = None) -> DataFrame:
    """Count rows per fact and problem and write rows with unknown keys to quarantine."""
    wh = _wh(spark, root)
    storage.write_quarantine(quality.quarantine(wh, as_of),
                             _store(spark, root, store, "quarantine"))
    return quality.fact_validation(wh, as_of)

"""Publications: whole or not at all, equal to a full rebuild, and reported change by change."""

from __future__ import annotations

import datetime as dt

import pytest

from reptier import jobs
from tests import mini

D = dt.date


def small_warehouse(spark, folder, more_calls=()):
    """Three reps over a spring (made up for the tests)."""
    days = [D(2025, 3, 2) + dt.timedelta(days=i) for i in range(0, 60, 3)]
    calls = [mini.call(r, d, lang=1 + r % 2) for d in days for r in (1, 2, 3) for _ in range(r + 1)]
    orders = [mini.order(r, d, lang=1 + r % 2, sov=f"{r}0.10") for d in days[::2] for r in (1, 2)]
    leads = [mini.lead(r, d, lang=1 + r % 2) for d in days for r in (1, 3)]
    sundays = [D(2025, 3, 2) + dt.timedelta(days=7 * i) for i in range(10)]
    return mini.build(spark, folder, rep_calls=[*calls, *more_calls], rep_orders=orders, rep_leads=leads,
                      rep_dim=[mini.rep(r) for r in (1, 2, 3)], rep_roster=mini.roster([1, 2, 3], sundays))


def test_experiment_rejects_a_rep_in_two_arms(spark, sf0001):
    arms = spark.createDataFrame([(1001, "test"), (1001, "control")], "EmployeeID long, arm string")
    with pytest.raises(ValueError, match="1001"):
        jobs.experiment_effect(spark, sf0001, arms=arms)

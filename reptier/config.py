"""Default parameters of the rank and KPI jobs.

Every job takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

import datetime as dt

# First snapshot Sunday of the rank backfill.
BACKFILL_FROM = dt.date(2023, 12, 31)
# First day of the KPI table.
KPI_FROM = dt.date(2024, 1, 1)
# Run date: snapshots end on the Sunday on or before it, KPI days end the day before it.
AS_OF = dt.date(2025, 7, 1)
# Trailing window: a snapshot Sunday S sees days S - 70 .. S, both ends included (71 days).
WINDOW_DAYS = 70

# Canonical segment keys: a semester's Category text, matched exactly, gives the key the
# rank table and KPI table use; any other text (or NULL) maps to UNMAPPED_KEY.
SEGMENT_KEYS = {
    "Biblical Related": 330,
    "Hebrew Related": 327,
    "Langaroo": 1044,
    "Popular Languages": 2083,
    "Coding": 652,
}
UNMAPPED_KEY = -1

# Lead filters: the rank job counts a contact by IsQualityLead, the KPI job by LeadType.
CONTACT_ACTION_ID = 3
RANK_QUALITY_FLAG = "Quality Lead"
KPI_QUALITY_TYPE = "Quality"
# Order type name of new business in the KPI job.
NEW_ORDER_TYPE = "New"

# Number of tiers of the weighted quantile ranks (4 = quartiles R1..R4).
TIERS = 4

# Confidence grade thresholds: Low below (calls, contacts) LOW, Medium below MEDIUM, else High.
CONFIDENCE_LOW = (200, 30)
CONFIDENCE_MEDIUM = (1000, 100)

# Live dashboard scope.
LIVE_SEGMENTS = ("Hebrew Related", "Biblical Related")
LIVE_LANGUAGES = ("English", "Spanish")

"""reptier: rank call-centre representatives by conversion and check where calls go.

The package is a set of DataFrame-to-DataFrame jobs on Spark:

* ``plans.ranking``     weekly volume-weighted conversion quartiles of every rostered rep
* ``plans.kpi``         the daily KPI table that joins activity, names, ranks and roster
* ``plans.reports``     published rollups, the rep scorecard and monthly dashboard facts
* ``plans.diagnostics`` allocation diagnostics built on the reports
* ``plans.quality``     checks of the raw facts (duplicates, late rows, unknown keys)
* ``plans.storage``     rank and KPI tables on disk: backfill, refresh, merge, export
* ``streaming``         the rank and KPI tables kept current from streaming facts
"""

__version__ = "0.1.0"

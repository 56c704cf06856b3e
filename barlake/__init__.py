"""barlake: market-bar, intake and sync data jobs on Spark.

The package is organised by what each module contributes to a Spark plan:

* ``functions``  column expressions (cleaning, JSON typing, numeric guards),
* ``sources``    readers for landed bar extractions, API responses and payloads,
* ``operators``  DataFrame-to-DataFrame steps (indicators, merges, reports),
* ``sinks``      writers (Parquet snapshots, keyed tables, JDBC staging),
* ``plans``      whole jobs over a folder of tables, one function per report,
* ``streaming``  Structured Streaming versions of the intake, sync and bar loads.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]

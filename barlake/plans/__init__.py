"""Whole jobs over a table folder.

Every public function takes ``(spark, root)`` — a session and the folder holding the
``<table>.parquet`` datasets — plus keyword parameters with the documented defaults, and returns
a DataFrame.  Jobs that write (merges, snapshots, audits, backups) write below a fresh folder in
the session's checkpoint area unless told where, and return what they read back.

Modules:

* ``market``   landed-bar scans, indicators, the bar upsert, views, snapshots, quality, the market job
* ``history``  reports over the consolidated bar history (gaps, restatements, actions, back-tests)
* ``intake``   validation, rejects, receipts and reports over pushed payloads
* ``sync``     API records, projection, rejects, the sync upsert, cycle summaries and change log
* ``runs``     workflow-run audit rows, pruning, retry chains and statistics
* ``backups``  backup, restore, readiness and retention
* ``streams``  the intake, sync and bar-load streams run until everything landed is processed
* ``operations``  the daily report across all flows
* ``warehouse``  rebuilding the stored tables from landed data
* ``custom``   provider fetch, caller-supplied series and record steps, the direction model

``market_sql`` and ``runs_sql`` hold DuckDB SQL stating the results of the deterministic reports.
Run any job from the shell with ``python -m barlake <module>.<job> <table_folder>``.
"""

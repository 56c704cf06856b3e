"""Reference SQL (DuckDB dialect) for the workflow-run and backup reports."""

RUN_OUTCOME_COUNTS_SQL = """
SELECT workflow_name, CAST(started_at AS DATE) AS day, status, count(*) AS runs, count(retry_of) AS retries
FROM workflow_runs GROUP BY workflow_name, CAST(started_at AS DATE), status
"""

HISTORY_PRUNE_SQL = "SELECT * FROM workflow_runs WHERE started_at >= TIMESTAMP '2024-12-17 00:00:00'"

# Walk each execution's retry links one hop at a time; a walk that reaches a node without a
# (known) parent has found the root.  Walks on a cycle stop at the row-count bound and find none.
RETRY_CHAINS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT execution_id, retry_of FROM workflow_runs),
links AS (SELECT i.execution_id, CASE WHEN p.execution_id IS NULL THEN NULL ELSE i.retry_of END AS parent
          FROM ids i LEFT JOIN (SELECT DISTINCT execution_id FROM ids) p ON p.execution_id = i.retry_of),
walk(start_id, node, depth) AS (
  SELECT execution_id, execution_id, 0 FROM links
  UNION ALL
  SELECT w.start_id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.execution_id = w.node
  WHERE l.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM links)),
roots AS (SELECT w.start_id, w.node, w.depth FROM walk w JOIN links l ON l.execution_id = w.node
          WHERE l.parent IS NULL)
SELECT l.execution_id, r.node AS root_id, CAST(r.depth AS INTEGER) AS depth
FROM links l LEFT JOIN roots r ON r.start_id = l.execution_id
"""

BACKUP_READINESS_SQL = """
WITH l AS (SELECT DISTINCT * FROM backup_catalog),
t AS (SELECT snapshot_stamp, table_name,
             max(CASE WHEN status = 'complete' AND row_count IS NOT NULL AND byte_size > 0 THEN 1 ELSE 0 END) AS c,
             sum(row_count) AS r
      FROM l GROUP BY snapshot_stamp, table_name)
SELECT snapshot_stamp, count(*) AS tables, CAST(sum(c) AS BIGINT) AS complete_tables,
       CAST(sum(r) AS BIGINT) AS total_rows, count(*) = sum(c) AS usable
FROM t GROUP BY snapshot_stamp
"""

SNAPSHOT_RETENTION_SQL = """
SELECT * FROM backup_catalog
WHERE snapshot_stamp IN (SELECT DISTINCT snapshot_stamp FROM backup_catalog ORDER BY snapshot_stamp DESC LIMIT 7)
"""

RUN_ERROR_SUMMARY_SQL = """
WITH retried AS (SELECT DISTINCT retry_of AS execution_id FROM workflow_runs WHERE retry_of IS NOT NULL)
SELECT r.workflow_name, r.error_message, count(*) AS failures, count(t.execution_id) AS retried,
       min(r.started_at) AS first_started, max(r.started_at) AS last_started
FROM workflow_runs r LEFT JOIN retried t ON t.execution_id = r.execution_id
WHERE r.status IN ('error', 'crashed')
GROUP BY r.workflow_name, r.error_message
"""

WORKFLOW_INCIDENTS_SQL = """
WITH d AS (
  SELECT *, status = 'success' AS ok,
         count(*) FILTER (WHERE status = 'success') OVER (PARTITION BY workflow_name ORDER BY started_at, execution_id) AS k
  FROM workflow_runs WHERE status NOT IN ('running', 'waiting'))
SELECT f.workflow_name, arg_min(f.execution_id, (f.started_at, f.execution_id)) AS first_execution_id,
       min(f.started_at) AS began_at, max(f.started_at) AS last_failed_at, count(*) AS failures,
       (array_agg(f.error_message ORDER BY f.started_at DESC, f.execution_id DESC))[1] AS last_error,
       any_value(s.started_at) AS recovered_at
FROM d f LEFT JOIN d s ON s.ok AND s.workflow_name = f.workflow_name AND s.k = f.k + 1
WHERE NOT f.ok GROUP BY f.workflow_name, f.k
"""

"""Reference SQL (DuckDB dialect) for the run-ledger queries."""

from __future__ import annotations

# The fold of the event log into one row per run.
RUN_HISTORY_CTES = """counted AS (
  SELECT DISTINCT * FROM ledger_events WHERE status IN ('STARTED', 'SUCCESS', 'FAILED')
), ends AS (
  SELECT * FROM counted WHERE status IN ('SUCCESS', 'FAILED')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
), starts AS (
  SELECT * FROM counted WHERE status = 'STARTED'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1
), runs AS (SELECT DISTINCT run_id FROM counted),
history AS (
  SELECT r.run_id,
         CASE WHEN s.run_id IS NOT NULL THEN s.job_name ELSE e.job_name END AS job_name,
         coalesce(e.status, 'STARTED') AS status,
         s.event_time AS start_time, e.event_time AS end_time, s.input_path, s.output_path,
         e.records_in, e.records_out,
         CASE WHEN e.run_id IS NOT NULL THEN e.message ELSE s.message END AS message
  FROM runs r LEFT JOIN ends e ON e.run_id = r.run_id LEFT JOIN starts s ON s.run_id = r.run_id
)"""

RUN_HISTORY_SQL = f"WITH {RUN_HISTORY_CTES}\nSELECT * FROM history"

RUN_CONSTRAINT_VIOLATIONS_SQL = """WITH l AS (SELECT * FROM ledger_snapshot)
SELECT 'duplicate_id' AS rule, id, count(*) AS offending_rows FROM l WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'null_id', NULL, count(*) FROM l WHERE id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_job_name', id, count(*) FROM l WHERE job_name IS NULL GROUP BY id
UNION ALL SELECT 'null_status', id, count(*) FROM l WHERE status IS NULL GROUP BY id
UNION ALL SELECT 'unknown_status', id, count(*) FROM l WHERE status NOT IN ('STARTED', 'SUCCESS', 'FAILED') GROUP BY id
UNION ALL SELECT 'null_start_time', id, count(*) FROM l WHERE start_time IS NULL GROUP BY id"""

LEDGER_DRIFT_SQL = f"""WITH {RUN_HISTORY_CTES}, s AS (SELECT DISTINCT id, status AS snapshot_status FROM ledger_snapshot)
SELECT s.id, s.snapshot_status, h.status AS event_status,
       CASE WHEN s.snapshot_status = 'STARTED' AND h.status IN ('SUCCESS', 'FAILED') THEN 'finished_since_export' ELSE 'conflict' END AS kind
FROM s JOIN history h ON h.run_id = s.id
WHERE s.snapshot_status IS DISTINCT FROM h.status"""

LEDGER_MERGE_SQL = f"""WITH {RUN_HISTORY_CTES}
SELECT s.id, s.job_name,
       CASE WHEN h.status IN ('SUCCESS', 'FAILED') THEN h.status ELSE s.status END AS status,
       s.start_time,
       CASE WHEN h.status IN ('SUCCESS', 'FAILED') THEN h.end_time ELSE s.end_time END AS end_time,
       s.input_path, s.output_path,
       CASE WHEN h.status IN ('SUCCESS', 'FAILED') THEN h.records_in ELSE s.records_in END AS records_in,
       CASE WHEN h.status IN ('SUCCESS', 'FAILED') THEN h.records_out ELSE s.records_out END AS records_out,
       CASE WHEN h.status IN ('SUCCESS', 'FAILED') THEN h.message ELSE s.message END AS message
FROM ledger_snapshot s LEFT JOIN history h ON h.run_id = s.id
UNION ALL
SELECT run_id, job_name, status, start_time, end_time, input_path, output_path, records_in, records_out, message
FROM history WHERE run_id NOT IN (SELECT id FROM ledger_snapshot WHERE id IS NOT NULL)"""

JOB_RUN_STATS_SQL = f"""WITH {RUN_HISTORY_CTES}, d AS (
  SELECT job_name, status,
         CASE WHEN status = 'SUCCESS' AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
              THEN epoch_us(end_time) - epoch_us(start_time) END AS us
  FROM history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY us) AS rn,
         count(us) OVER (PARTITION BY job_name) AS n
  FROM d
)
SELECT job_name, count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'STARTED') AS unfinished,
       sum(us)::DOUBLE / count(us) / 1e6 AS mean_seconds,
       min(us) FILTER (WHERE us IS NOT NULL AND rn >= (n + 1) // 2) / 1e6 AS median_seconds
FROM r GROUP BY job_name"""

FAILED_RUNS_LATEST_SQL = f"""WITH {RUN_HISTORY_CTES}, f AS (
  SELECT * FROM history WHERE status = 'FAILED' AND end_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY end_time DESC, run_id DESC) = 1
), lines AS (
  SELECT job_name, run_id, end_time,
         list_filter(list_transform(string_split(message, chr(10)), lambda x: regexp_replace(x, '\\s+$', '')), lambda x: x <> '') AS l
  FROM f
)
SELECT job_name, run_id, end_time, CASE WHEN len(l) > 0 THEN l[len(l)] END AS error_line FROM lines"""

LAST_SUCCESS_PER_JOB_SQL = f"""WITH {RUN_HISTORY_CTES}
SELECT job_name, run_id, end_time, output_path, records_in, records_out FROM history
WHERE status = 'SUCCESS' AND end_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY end_time DESC, run_id DESC) = 1"""

STUCK_RUNS_SQL = f"""WITH {RUN_HISTORY_CTES}, n AS (SELECT max(event_time) AS now FROM ledger_events)
SELECT run_id, job_name, start_time, (epoch_us(n.now) - epoch_us(start_time)) / 3.6e9 AS hours_open
FROM history, n
WHERE status = 'STARTED' AND start_time IS NOT NULL AND start_time < n.now - INTERVAL 24 HOUR"""

DAILY_JOB_OUTCOMES_SQL = f"""WITH {RUN_HISTORY_CTES}
SELECT job_name, CAST(end_time AS DATE) AS day, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM history WHERE status IN ('SUCCESS', 'FAILED') AND end_time IS NOT NULL GROUP BY 1, 2"""

JOB_SUCCESS_GAPS_SQL = f"""WITH {RUN_HISTORY_CTES}, s AS (
  SELECT job_name, run_id, end_time,
         lag(end_time) OVER (PARTITION BY job_name ORDER BY end_time, run_id) AS prev,
         count(*) OVER (PARTITION BY job_name) AS successes
  FROM history WHERE status = 'SUCCESS' AND end_time IS NOT NULL
)
SELECT job_name, successes, (epoch_us(end_time) - epoch_us(prev)) / 3.6e9 AS max_gap_hours, prev AS gap_start, end_time AS gap_end
FROM s WHERE prev IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY epoch_us(end_time) - epoch_us(prev) DESC, prev) = 1"""

INGEST_VOLUME_TREND_SQL = f"""WITH {RUN_HISTORY_CTES}
SELECT job_name, CAST(date_trunc('month', end_time) AS DATE) AS month, count(*) AS runs,
       sum(records_in)::BIGINT AS total_records_in, sum(records_in)::DOUBLE / count(*) AS avg_records_in,
       min(records_in) AS min_records_in, max(records_in) AS max_records_in
FROM history WHERE status = 'SUCCESS' AND records_in IS NOT NULL AND end_time IS NOT NULL GROUP BY 1, 2"""

SERVING_FRESHNESS_SQL = f"""WITH {RUN_HISTORY_CTES}, done AS (SELECT * FROM history WHERE status = 'SUCCESS'), i AS (
  SELECT run_id AS ingest_run_id, end_time AS landed_at FROM done WHERE job_name = 'trip_raw_ingest'
), a AS (
  SELECT i.*, d.run_id AS agg_run_id, d.end_time AS ready_at
  FROM i LEFT JOIN done d ON d.job_name = 'trip_quarterly_agg' AND d.start_time <= d.end_time AND d.start_time >= landed_at
  QUALIFY row_number() OVER (PARTITION BY ingest_run_id ORDER BY d.end_time, d.run_id) = 1
)
SELECT a.ingest_run_id, landed_at, agg_run_id, d.run_id AS load_run_id, d.end_time AS served_at,
       (epoch_us(d.end_time) - epoch_us(landed_at)) / 1e6 AS lag_seconds
FROM a LEFT JOIN done d ON d.job_name = 'trip_serving_load' AND d.start_time <= d.end_time AND d.start_time >= ready_at
QUALIFY row_number() OVER (PARTITION BY ingest_run_id ORDER BY d.end_time, d.run_id) = 1"""

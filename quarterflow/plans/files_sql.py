"""Reference SQL (DuckDB dialect) for the listing and dropped-file queries."""

from __future__ import annotations

FILE_CATALOG_SQL = """SELECT object_key, last_modified, size_bytes FROM raw_objects
WHERE bucket = 'raw' AND starts_with(object_key, 'trip_duration/') AND NOT ends_with(object_key, '/')"""

LATEST_SNAPSHOT_SQL = FILE_CATALOG_SQL + "\nORDER BY last_modified DESC, object_key ASC LIMIT 1"

_RUNS = """WITH k AS (
  SELECT *, regexp_extract(object_key, '^trip_duration/quarterly_aggregates/run=([^/]+)/', 1) AS run_stamp
  FROM raw_objects WHERE bucket = 'processed' AND starts_with(object_key, 'trip_duration/quarterly_aggregates/')
), r AS (
  SELECT *, substr(object_key, length('trip_duration/quarterly_aggregates/run=') + length(run_stamp) + 2) AS rel,
         split_part(object_key, '/', -1) AS name
  FROM k WHERE run_stamp <> ''
)"""

ORPHAN_RUN_OUTPUTS_SQL = _RUNS + """, per_run AS (
  SELECT run_stamp, bool_or(rel = '_SUCCESS') AS complete,
         count(*) FILTER (WHERE NOT ends_with(object_key, '/') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
                           AND position('/_temporary/' IN '/' || rel || '/') = 0) AS data_files,
         count(*) FILTER (WHERE rel <> '_SUCCESS' AND NOT (NOT ends_with(object_key, '/') AND NOT starts_with(name, '.')
                           AND NOT starts_with(name, '_') AND position('/_temporary/' IN '/' || rel || '/') = 0)) AS leftovers,
         sum(size_bytes)::BIGINT AS bytes
  FROM r GROUP BY run_stamp
)
SELECT run_stamp, complete, data_files, leftovers, bytes FROM per_run WHERE NOT complete OR leftovers > 0"""

NEWEST_COMPLETE_RUN_SQL = _RUNS + """, newest AS (
  SELECT max(run_stamp) AS s FROM r WHERE rel = '_SUCCESS'
), f AS (
  SELECT run_stamp, regexp_extract(rel, '^year=(-?\\d+)/quarter=(\\d+)/([^/]+)$', 1) AS y,
         regexp_extract(rel, '^year=(-?\\d+)/quarter=(\\d+)/([^/]+)$', 2) AS q,
         regexp_extract(rel, '^year=(-?\\d+)/quarter=(\\d+)/([^/]+)$', 3) AS fname, size_bytes
  FROM r WHERE run_stamp = (SELECT s FROM newest)
)
SELECT run_stamp, CAST(y AS INT) AS year, CAST(q AS INT) AS quarter, count(*) AS files, sum(size_bytes)::BIGINT AS bytes
FROM f WHERE fname <> '' AND NOT starts_with(fname, '.') AND NOT starts_with(fname, '_')
GROUP BY run_stamp, y, q"""

STORAGE_USAGE_SQL = """SELECT bucket, split_part(object_key, '/', 1) AS prefix, count(*) AS objects,
       sum(size_bytes)::BIGINT AS bytes, max(last_modified) AS newest
FROM raw_objects WHERE NOT ends_with(object_key, '/') GROUP BY 1, 2"""

RAW_LINE_COUNT_SQL = """SELECT object_key, count(*) AS lines, greatest(count(*) - 1, 0) AS estimated_rows
FROM trip_csv_lines GROUP BY object_key"""

_DATA_LINES = """d AS (
  SELECT object_key, line_no, regexp_replace(line, '\\r$', '') AS line FROM trip_csv_lines WHERE line_no > 1
), b AS (
  SELECT * FROM d WHERE NOT regexp_matches(line, '^\\s*$')
)"""

LINE_VS_ROW_COUNT_SQL = f"""WITH {_DATA_LINES}, l AS (
  SELECT object_key, greatest(count(*) - 1, 0) AS estimated_rows FROM trip_csv_lines GROUP BY object_key
), p AS (SELECT object_key, count(*) AS parsed_rows FROM b GROUP BY object_key)
SELECT l.object_key, l.estimated_rows, coalesce(p.parsed_rows, 0) AS parsed_rows,
       l.estimated_rows - coalesce(p.parsed_rows, 0) AS difference
FROM l LEFT JOIN p USING (object_key)"""

HEADER_MISMATCH_FILES_SQL = """WITH h AS (
  SELECT object_key, line AS header, regexp_replace(line, '\\r$', '') AS t FROM trip_csv_lines WHERE line_no = 1
)
SELECT object_key, 'bom' AS problem, header FROM h WHERE starts_with(t, chr(65279))
UNION ALL
SELECT object_key, 'names', header FROM h
WHERE regexp_replace(t, '^' || chr(65279), '') <> 'id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration'"""

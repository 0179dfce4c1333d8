"""Reference SQL (DuckDB dialect) for the queries across trip extracts."""

from __future__ import annotations

from quarterflow.plans.trips_sql import KEEP_ORDER_SQL, PICKUP_TS_SQL, TRIP_COLUMNS_SQL

_CONTENT = (
    "vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude, "
    "dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration"
)

# Extracts in landing order (ascending modification time, ties smaller key first).
ORDER_CTE = """ex AS (
  SELECT k.object_key, o.last_modified,
         row_number() OVER (ORDER BY o.last_modified ASC NULLS LAST, k.object_key) AS extract_rank,
         max(o.last_modified) OVER (ORDER BY o.last_modified ASC NULLS LAST, k.object_key
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_modified
  FROM (SELECT DISTINCT object_key FROM trip_records) k
  LEFT JOIN (SELECT object_key, last_modified FROM raw_objects WHERE bucket = 'raw') o USING (object_key)
)"""

# Every extract cleaned on its own.
CLEAN_ALL_CTE = f"""pa AS (
  SELECT object_key, {TRIP_COLUMNS_SQL}, {PICKUP_TS_SQL} AS pickup_ts FROM trip_records
), ca AS (
  SELECT *, CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter FROM pa
  WHERE pickup_ts IS NOT NULL AND trip_duration IS NOT NULL AND trip_duration > 0
  QUALIFY row_number() OVER (PARTITION BY object_key, id ORDER BY {KEEP_ORDER_SQL}) = 1
)"""

DUPLICATE_ID_CONFLICTS_SQL = f"""WITH v AS (
  SELECT object_key, id, {_CONTENT}, count(*) AS n FROM trip_records WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT object_key, id, sum(n)::BIGINT AS rows, count(*) AS versions,
       list_sort(list_distinct(list(trip_duration))) AS durations
FROM v GROUP BY object_key, id HAVING count(*) >= 2"""

SNAPSHOT_DIFF_SQL = f"""WITH c AS (
  SELECT object_key FROM raw_objects
  WHERE bucket = 'raw' AND starts_with(object_key, 'trip_duration/') AND NOT ends_with(object_key, '/')
  ORDER BY last_modified DESC, object_key LIMIT 2
), n AS (SELECT object_key FROM c ORDER BY object_key = (SELECT object_key FROM raw_objects
  WHERE bucket = 'raw' AND starts_with(object_key, 'trip_duration/') AND NOT ends_with(object_key, '/')
  ORDER BY last_modified DESC, object_key LIMIT 1) DESC LIMIT 1),
a AS (SELECT DISTINCT id, {_CONTENT} FROM trip_records WHERE id IS NOT NULL AND object_key = (SELECT object_key FROM n)),
b AS (SELECT DISTINCT id, {_CONTENT} FROM trip_records WHERE id IS NOT NULL
      AND object_key IN (SELECT object_key FROM c) AND object_key <> (SELECT object_key FROM n)),
only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
diff AS (SELECT DISTINCT id FROM only_a UNION SELECT DISTINCT id FROM only_b)
SELECT id, CASE WHEN id NOT IN (SELECT id FROM b) THEN 'added' WHEN id NOT IN (SELECT id FROM a) THEN 'removed'
                ELSE 'changed' END AS change
FROM diff"""

SNAPSHOT_ROW_COUNTS_SQL = f"""WITH p AS (
  SELECT object_key, id, {PICKUP_TS_SQL} AS pickup_ts, trip_duration FROM trip_records
), s AS (
  SELECT object_key, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
         count(DISTINCT id) AS distinct_ids FROM p GROUP BY object_key
), v AS (
  SELECT object_key, count(DISTINCT coalesce(id, chr(0) || 'null')) AS valid_trips FROM p
  WHERE pickup_ts IS NOT NULL AND trip_duration > 0 GROUP BY object_key
)
SELECT s.object_key, o.last_modified, s.rows, s.null_id_rows, s.distinct_ids, coalesce(v.valid_trips, 0) AS valid_trips
FROM s LEFT JOIN v USING (object_key)
LEFT JOIN (SELECT object_key, last_modified FROM raw_objects WHERE bucket = 'raw') o USING (object_key)"""

TRIP_LINEAGE_SQL = f"""WITH {ORDER_CTE}, t AS (
  SELECT t.*, ex.extract_rank FROM trip_records t JOIN ex USING (object_key) WHERE id IS NOT NULL
), ks AS (
  SELECT id, list(object_key ORDER BY extract_rank) AS extracts FROM (SELECT DISTINCT id, object_key, extract_rank FROM t)
  GROUP BY id
), vs AS (
  SELECT id, count(*) AS rows FROM t GROUP BY id
), dv AS (
  SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, {_CONTENT} FROM t) GROUP BY id
)
SELECT ks.id, extracts, extracts[1] AS first_key, extracts[len(extracts)] AS last_key, rows, versions
FROM ks JOIN vs USING (id) JOIN dv USING (id)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {ORDER_CTE}, {CLEAN_ALL_CTE}, firsts AS (
  SELECT id, min(extract_rank) AS r FROM trip_records JOIN ex USING (object_key) WHERE id IS NOT NULL GROUP BY id
), k AS (
  SELECT f.id, e.object_key AS first_key, e.last_modified AS lm, e.prev_modified AS prev_lm, c.pickup_ts
  FROM firsts f JOIN ex e ON e.extract_rank = f.r
  JOIN ca c ON c.object_key = e.object_key AND c.id = f.id
)
SELECT first_key, CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter,
       count(*) AS late_trips, CAST(max(floor((epoch_us(lm) - epoch_us(pickup_ts)) / 86400000000.0)) AS INT) AS max_lag_days
FROM k WHERE prev_lm > pickup_ts GROUP BY 1, 2, 3"""

QUARTER_RESTATEMENT_SQL = f"""WITH {ORDER_CTE}, {CLEAN_ALL_CTE}, s AS (
  SELECT object_key, year, quarter, count(*) AS trip_count, sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds
  FROM ca GROUP BY 1, 2, 3
), r AS (SELECT s.*, ex.extract_rank FROM s JOIN ex USING (object_key))
SELECT a.object_key, a.year, a.quarter, a.trip_count, a.avg_trip_duration_seconds,
       CASE WHEN a.extract_rank = 1 THEN NULL ELSE coalesce(b.trip_count, 0) END AS prev_trip_count,
       a.trip_count - CASE WHEN a.extract_rank = 1 THEN NULL ELSE coalesce(b.trip_count, 0) END AS delta_count
FROM r a LEFT JOIN r b ON b.extract_rank = a.extract_rank - 1 AND b.year = a.year AND b.quarter = a.quarter"""

TRIPS_CURRENT_CTE = f"""{ORDER_CTE}, {CLEAN_ALL_CTE}, cur AS (
  SELECT ca.id, vendor_id, pickup_datetime, pickup_ts, trip_duration, year, quarter, ca.object_key AS source_key
  FROM ca JOIN ex USING (object_key) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_rank DESC) = 1
)"""

TRIPS_CURRENT_UPSERT_SQL = f"WITH {TRIPS_CURRENT_CTE}\nSELECT * FROM cur"

CURRENT_QUARTERLY_STATS_SQL = f"""WITH {TRIPS_CURRENT_CTE}, ranked AS (
  SELECT year, quarter, trip_duration, row_number() OVER (PARTITION BY year, quarter ORDER BY trip_duration) AS rn,
         count(*) OVER (PARTITION BY year, quarter) AS n FROM cur
)
SELECT year, quarter, count(*) AS trip_count, sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n + 1) // 2) AS INT) AS median_trip_duration_seconds
FROM ranked GROUP BY year, quarter"""

_FIRST_APPEARANCES = f"""{ORDER_CTE}, {CLEAN_ALL_CTE}, firsts AS (
  SELECT id, min(extract_rank) AS r FROM trip_records JOIN ex USING (object_key) WHERE id IS NOT NULL GROUP BY id
), k AS (
  SELECT c.*, e.prev_modified AS prev_lm
  FROM firsts f JOIN ex e ON e.extract_rank = f.r
  JOIN ca c ON c.object_key = e.object_key AND c.id = f.id
)"""

VENDOR_LATE_SHARE_SQL = f"""WITH {_FIRST_APPEARANCES}
SELECT vendor_id, year, quarter, count(*) AS trips, count(*) FILTER (WHERE prev_lm > pickup_ts) AS late_trips,
       (count(*) FILTER (WHERE prev_lm > pickup_ts))::DOUBLE / count(*) AS late_share
FROM k GROUP BY 1, 2, 3"""

EXTRACT_COLUMN_CHANGES_SQL = f"""WITH {ORDER_CTE}, {CLEAN_ALL_CTE}, c AS (
  SELECT ca.*, ex.extract_rank FROM ca JOIN ex USING (object_key) WHERE id IS NOT NULL
), pairs AS (
  SELECT a.object_key, b.object_key AS previous_key,
         (a.vendor_id IS DISTINCT FROM b.vendor_id)::INT AS vendor_id,
         (a.pickup_datetime IS DISTINCT FROM b.pickup_datetime)::INT AS pickup_datetime,
         (a.dropoff_datetime IS DISTINCT FROM b.dropoff_datetime)::INT AS dropoff_datetime,
         (a.passenger_count IS DISTINCT FROM b.passenger_count)::INT AS passenger_count,
         (a.pickup_longitude IS DISTINCT FROM b.pickup_longitude)::INT AS pickup_longitude,
         (a.pickup_latitude IS DISTINCT FROM b.pickup_latitude)::INT AS pickup_latitude,
         (a.dropoff_longitude IS DISTINCT FROM b.dropoff_longitude)::INT AS dropoff_longitude,
         (a.dropoff_latitude IS DISTINCT FROM b.dropoff_latitude)::INT AS dropoff_latitude,
         (a.store_and_fwd_flag IS DISTINCT FROM b.store_and_fwd_flag)::INT AS store_and_fwd_flag,
         (a.trip_duration IS DISTINCT FROM b.trip_duration)::INT AS trip_duration
  FROM c a JOIN c b ON b.id = a.id AND b.extract_rank = a.extract_rank - 1
), s AS (
  SELECT object_key, previous_key, count(*) AS common_ids, sum(vendor_id) AS vendor_id, sum(pickup_datetime) AS pickup_datetime,
         sum(dropoff_datetime) AS dropoff_datetime, sum(passenger_count) AS passenger_count,
         sum(pickup_longitude) AS pickup_longitude, sum(pickup_latitude) AS pickup_latitude,
         sum(dropoff_longitude) AS dropoff_longitude, sum(dropoff_latitude) AS dropoff_latitude,
         sum(store_and_fwd_flag) AS store_and_fwd_flag, sum(trip_duration) AS trip_duration
  FROM pairs GROUP BY 1, 2
)
SELECT object_key, previous_key, column_name, common_ids, CAST(changed_ids AS BIGINT) AS changed_ids
FROM s UNPIVOT (changed_ids FOR column_name IN (vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration))"""

EXTRACT_DELETIONS_SQL = f"""WITH {ORDER_CTE}, {CLEAN_ALL_CTE}, held AS (
  SELECT DISTINCT object_key, id FROM trip_records WHERE id IS NOT NULL
)
SELECT n.object_key, p.object_key AS previous_key, c.year, c.quarter, count(*) AS removed_ids
FROM ca c JOIN ex p ON p.object_key = c.object_key JOIN ex n ON n.extract_rank = p.extract_rank + 1
WHERE c.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held h WHERE h.object_key = n.object_key AND h.id = c.id)
GROUP BY 1, 2, 3, 4"""

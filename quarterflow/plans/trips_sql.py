"""Reference SQL (DuckDB dialect) for the trip queries, over tables registered as views.

Each constant is one self-contained SELECT that states what the query of the
same name returns; tests run it in DuckDB and compare with the Spark result.
"""

from __future__ import annotations

# Strict trip-time rule: yyyy-M-d[( |T)H:m:s[.fraction]][Z|+-HH:MM], white space around.
_TIME_PATTERN = r"^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\s*$"


def _time_sql(col: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({col}, '{_TIME_PATTERN}', {i})"

    hms = [f"coalesce(try_cast(nullif({g(i)}, '') AS INT), 0)" for i in (4, 5, 6)]
    zone = g(8)
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INT) * 3600 + CAST(substr({zone}, 5, 2) AS INT) * 60) END)"
    )
    micros = f"coalesce(try_cast(rpad(left(nullif({g(7)}, ''), 6), 6, '0') AS BIGINT), 0)"
    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', try_cast({g(1)} AS INT), try_cast({g(2)} AS INT), "
        f"try_cast({g(3)} AS INT), {hms[0]}, {hms[1]}, {hms[2]})"
    )
    return (
        f"(CASE WHEN regexp_matches({col}, '{_TIME_PATTERN}') AND {hms[0]} <= 23 AND {hms[1]} <= 59 AND {hms[2]} <= 59 "
        f"THEN try_cast({text} AS TIMESTAMP) + to_microseconds({micros}) - to_seconds({offset}) END)"
    )


PICKUP_TS_SQL = _time_sql("pickup_datetime")
DROPOFF_TS_SQL = _time_sql("dropoff_datetime")

TRIP_COLUMNS_SQL = (
    "id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, "
    "pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration"
)
KEEP_ORDER_SQL = (
    "pickup_ts, trip_duration, vendor_id NULLS FIRST, pickup_datetime NULLS FIRST, dropoff_datetime NULLS FIRST, "
    "passenger_count NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, "
    "dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, store_and_fwd_flag NULLS FIRST"
)

# CTEs: newest (the newest extract's key), snap (its rows), parsed, valid, clean.
CLEAN_TRIPS_CTES = f"""
newest AS (
  SELECT object_key FROM raw_objects
  WHERE bucket = 'raw' AND starts_with(object_key, 'trip_duration/') AND NOT ends_with(object_key, '/')
  ORDER BY last_modified DESC, object_key ASC LIMIT 1
), snap AS (
  SELECT {TRIP_COLUMNS_SQL} FROM trip_records WHERE object_key = (SELECT object_key FROM newest)
), parsed AS (
  SELECT *, {PICKUP_TS_SQL} AS pickup_ts FROM snap
), valid AS (
  SELECT * FROM parsed WHERE pickup_ts IS NOT NULL AND trip_duration IS NOT NULL AND trip_duration > 0
), clean AS (
  SELECT *, CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter FROM valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {KEEP_ORDER_SQL}) = 1
)"""

CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTES}\nSELECT {TRIP_COLUMNS_SQL}, pickup_ts, year, quarter FROM clean"


def _lower_median_stats(keys: str) -> str:
    return f"""WITH {CLEAN_TRIPS_CTES}, ranked AS (
  SELECT {keys}, trip_duration,
         row_number() OVER (PARTITION BY {keys} ORDER BY trip_duration) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM clean
)
SELECT {keys}, count(*) AS trip_count, sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n + 1) // 2) AS INT) AS median_trip_duration_seconds
FROM ranked GROUP BY {keys}"""


QUARTERLY_STATS_EXACT_MEDIAN_SQL = _lower_median_stats("year, quarter")
QUARTERLY_STATS_BY_VENDOR_SQL = _lower_median_stats("year, quarter, vendor_id")
MONTHLY_TRIP_STATS_SQL = _lower_median_stats("year, month").replace(
    "SELECT *, CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter FROM valid",
    "SELECT *, CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter, "
    "CAST(month(pickup_ts) AS INT) AS month FROM valid",
)

RECORD_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT (SELECT count(*) FROM snap) AS records_in, (SELECT count(*) FROM valid) AS valid_rows,
       (SELECT count(*) FROM clean) AS distinct_trips,
       (SELECT count(*) FROM (SELECT DISTINCT year, quarter FROM clean)) AS records_out"""

DAILY_TRIP_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count,
       sum(trip_duration)::BIGINT AS total_duration_seconds,
       sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds
FROM clean GROUP BY 1"""

HOURLY_WEEKDAY_PROFILE_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT CAST(isodow(pickup_ts) AS INT) AS weekday, CAST(hour(pickup_ts) AS INT) AS hour, count(*) AS trip_count,
       sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds
FROM clean GROUP BY 1, 2"""

DURATION_PERCENTILES_SQL = f"""WITH {CLEAN_TRIPS_CTES}, ranked AS (
  SELECT year, quarter, trip_duration,
         row_number() OVER (PARTITION BY year, quarter ORDER BY trip_duration) AS rn,
         count(*) OVER (PARTITION BY year, quarter) AS n
  FROM clean
)
SELECT year, quarter, count(*) AS trip_count,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 10 + 99) // 100) AS INT) AS p10,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 25 + 99) // 100) AS INT) AS p25,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS INT) AS p50,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 75 + 99) // 100) AS INT) AS p75,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS INT) AS p90,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS INT) AS p99
FROM ranked GROUP BY year, quarter"""

DURATION_HISTOGRAM_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT year, quarter, CAST(CAST(1 AS BIGINT) << (length(ltrim(bin(trip_duration::BIGINT), '0')) - 1) AS INT) AS bin_low, count(*) AS trip_count
FROM clean GROUP BY 1, 2, 3"""

DURATION_OUTLIERS_IQR_SQL = f"""WITH {CLEAN_TRIPS_CTES}, ranked AS (
  SELECT year, quarter, trip_duration,
         row_number() OVER (PARTITION BY year, quarter ORDER BY trip_duration) AS rn,
         count(*) OVER (PARTITION BY year, quarter) AS n
  FROM clean
), q AS (
  SELECT year, quarter, min(trip_duration) FILTER (WHERE rn >= (n + 3) // 4) AS q1,
         min(trip_duration) FILTER (WHERE rn >= (3 * n + 3) // 4) AS q3
  FROM ranked GROUP BY year, quarter
)
SELECT c.id, c.year, c.quarter, c.trip_duration, CAST(q.q1 AS INT) AS q1, CAST(q.q3 AS INT) AS q3
FROM clean c JOIN q USING (year, quarter)
WHERE c.trip_duration < q.q1 - 1.5 * (q.q3 - q.q1) OR c.trip_duration > q.q3 + 1.5 * (q.q3 - q.q1)"""

PASSENGER_COUNT_MIX_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT year, quarter, passenger_count, count(*) AS trip_count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year, quarter) AS share
FROM clean GROUP BY year, quarter, passenger_count"""

STORE_FWD_SHARE_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT year, quarter, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE upper(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) = 'Y') AS flagged,
       (count(*) FILTER (WHERE upper(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) = 'Y'))::DOUBLE / count(*) AS share
FROM clean GROUP BY year, quarter, vendor_id"""

VENDOR_QUARTER_PIVOT_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT vendor_id, year, count(*) FILTER (WHERE quarter = 1) AS q1, count(*) FILTER (WHERE quarter = 2) AS q2,
       count(*) FILTER (WHERE quarter = 3) AS q3, count(*) FILTER (WHERE quarter = 4) AS q4
FROM clean GROUP BY vendor_id, year"""

VENDOR_PERIOD_ROLLUP_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT 'vendor' AS level, year, quarter, vendor_id, count(*) AS trip_count, sum(trip_duration)::BIGINT AS total_duration_seconds
FROM clean GROUP BY year, quarter, vendor_id
UNION ALL SELECT 'quarter', year, quarter, NULL, count(*), sum(trip_duration)::BIGINT FROM clean GROUP BY year, quarter
UNION ALL SELECT 'year', year, NULL, NULL, count(*), sum(trip_duration)::BIGINT FROM clean GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), sum(trip_duration)::BIGINT FROM clean HAVING count(*) > 0"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""WITH {CLEAN_TRIPS_CTES}, s AS (
  SELECT year, quarter, count(*) AS trip_count, sum(trip_duration)::DOUBLE / count(*) AS avg_d,
         year * 4 + quarter - 1 AS k
  FROM clean GROUP BY year, quarter
)
SELECT s.year, s.quarter, s.trip_count, p.trip_count AS prev_trip_count,
       100.0 * (s.trip_count - p.trip_count) / p.trip_count AS count_change_pct,
       s.avg_d - p.avg_d AS avg_change_seconds
FROM s LEFT JOIN s AS p ON p.k = s.k - 1"""

ROLLING_7DAY_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTES}, d AS (
  SELECT CAST(pickup_ts AS DATE) AS day, count(*) AS n, sum(trip_duration) AS s FROM clean GROUP BY 1
)
SELECT a.day AS pickup_date, sum(b.n)::BIGINT AS trips_7d, sum(b.s)::DOUBLE / sum(b.n) AS avg_duration_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day"""

_USABLE_PICKUP = (
    "pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude <> 0.0 AND pickup_latitude <> 0.0"
)
_USABLE_DROPOFF = (
    "dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude <> 0.0 AND dropoff_latitude <> 0.0"
)

PICKUP_GRID_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT year, quarter, CAST(floor(pickup_longitude * 100.0) AS INT) AS cell_lon,
       CAST(floor(pickup_latitude * 100.0) AS INT) AS cell_lat, count(*) AS trip_count,
       sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds
FROM clean WHERE {_USABLE_PICKUP} GROUP BY 1, 2, 3, 4"""

TOP_PICKUP_CELLS_SQL = f"""WITH g AS ({PICKUP_GRID_COUNTS_SQL})
SELECT year, quarter, CAST(rank AS INT) AS rank, cell_lon, cell_lat, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY trip_count DESC, cell_lon, cell_lat) AS rank FROM g
) WHERE rank <= 10"""

OD_CELL_FLOWS_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT CAST(floor(pickup_longitude * 100.0) AS INT) AS pu_cell_lon, CAST(floor(pickup_latitude * 100.0) AS INT) AS pu_cell_lat,
       CAST(floor(dropoff_longitude * 100.0) AS INT) AS do_cell_lon, CAST(floor(dropoff_latitude * 100.0) AS INT) AS do_cell_lat,
       count(*) AS trip_count, sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds
FROM clean WHERE {_USABLE_PICKUP} AND {_USABLE_DROPOFF} GROUP BY 1, 2, 3, 4"""

COORDINATE_OUT_OF_RANGE_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT id, pickup_ts, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
            THEN 'missing' ELSE 'outside' END AS problem
FROM clean
WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL
   OR NOT (pickup_longitude BETWEEN -74.3 AND -73.6) OR NOT (dropoff_longitude BETWEEN -74.3 AND -73.6)
   OR NOT (pickup_latitude BETWEEN 40.4 AND 41.0) OR NOT (dropoff_latitude BETWEEN 40.4 AND 41.0)"""

DURATION_DROPOFF_MISMATCH_SQL = f"""WITH {CLEAN_TRIPS_CTES}, d AS (
  SELECT id, pickup_ts, {DROPOFF_TS_SQL} AS dropoff_ts, trip_duration FROM clean
), g AS (
  SELECT *, CAST(trunc((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1000000.0) AS BIGINT) AS gap_seconds FROM d
)
SELECT id, pickup_ts, dropoff_ts, trip_duration, gap_seconds FROM g
WHERE gap_seconds IS NULL OR abs(gap_seconds - trip_duration) > 60"""

IMPLIED_SPEED_OUTLIERS_SQL = f"""WITH {CLEAN_TRIPS_CTES}, d AS (
  SELECT id, trip_duration,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
             * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2))) AS distance_km
  FROM clean WHERE {_USABLE_PICKUP} AND {_USABLE_DROPOFF}
)
SELECT id, distance_km, trip_duration, distance_km * 3600 / trip_duration AS speed_kmh FROM d
WHERE distance_km * 3600 / trip_duration > 120"""

TRIP_REJECT_QUARANTINE_SQL = f"""WITH {CLEAN_TRIPS_CTES}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {KEEP_ORDER_SQL}) AS rn FROM valid
)
SELECT {TRIP_COLUMNS_SQL},
       CASE WHEN pickup_ts IS NULL THEN 'bad_pickup_time' WHEN trip_duration IS NULL THEN 'missing_duration'
            ELSE 'nonpositive_duration' END AS reason
FROM parsed WHERE pickup_ts IS NULL OR trip_duration IS NULL OR trip_duration <= 0
UNION ALL
SELECT {TRIP_COLUMNS_SQL}, 'duplicate_id' FROM numbered WHERE rn > 1"""

VALIDATION_SUMMARY_SQL = f"""WITH p AS (
  SELECT object_key, id, {PICKUP_TS_SQL} AS pickup_ts, trip_duration FROM trip_records
), r AS (
  SELECT object_key, id,
         CASE WHEN pickup_ts IS NULL THEN 'bad_pickup_time' WHEN trip_duration IS NULL THEN 'missing_duration'
              WHEN trip_duration <= 0 THEN 'nonpositive_duration' END AS reason
  FROM p
), v AS (
  SELECT object_key, id, row_number() OVER (PARTITION BY object_key, id) AS rn FROM r WHERE reason IS NULL
)
SELECT object_key, reason AS outcome, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT object_key, CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate_id' END, count(*) FROM v GROUP BY 1, 2"""

APPROX_DISTINCT_IDS_SQL = f"""WITH {CLEAN_TRIPS_CTES}
SELECT CAST(year(pickup_ts) AS INT) AS year, CAST(quarter(pickup_ts) AS INT) AS quarter,
       count(*) AS valid_rows, count(DISTINCT id) AS distinct_ids
FROM valid GROUP BY 1, 2"""

QUARTERLY_TRIP_STATS_SQL = QUARTERLY_STATS_EXACT_MEDIAN_SQL

_PROFILE_PARTS = [
    ("id", "count(*) FILTER (WHERE id = '')", "0"),
    ("vendor_id", "0", "0"),
    ("pickup_datetime", "count(*) FILTER (WHERE pickup_datetime = '')",
     f"count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND {PICKUP_TS_SQL} IS NULL)"),
    ("dropoff_datetime", "count(*) FILTER (WHERE dropoff_datetime = '')",
     f"count(*) FILTER (WHERE dropoff_datetime IS NOT NULL AND {DROPOFF_TS_SQL} IS NULL)"),
    ("passenger_count", "0", "0"),
    ("pickup_longitude", "0", "count(*) FILTER (WHERE pickup_longitude = 0.0)"),
    ("pickup_latitude", "0", "count(*) FILTER (WHERE pickup_latitude = 0.0)"),
    ("dropoff_longitude", "0", "count(*) FILTER (WHERE dropoff_longitude = 0.0)"),
    ("dropoff_latitude", "0", "count(*) FILTER (WHERE dropoff_latitude = 0.0)"),
    ("store_and_fwd_flag", "count(*) FILTER (WHERE store_and_fwd_flag = '')", "0"),
    ("trip_duration", "0", "count(*) FILTER (WHERE trip_duration <= 0)"),
]

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT object_key, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"CAST({empties} AS BIGINT) AS empties, CAST({unusable} AS BIGINT) AS unusable FROM trip_records GROUP BY object_key"
    for c, empties, unusable in _PROFILE_PARTS
)

VENDOR_DURATION_DRIFT_SQL = f"""WITH s AS ({QUARTERLY_STATS_BY_VENDOR_SQL}), k AS (
  SELECT *, year * 4 + quarter - 1 AS qk FROM s
)
SELECT a.vendor_id, a.year, a.quarter, a.trip_count, a.median_trip_duration_seconds,
       b.median_trip_duration_seconds AS prev_median_seconds,
       a.median_trip_duration_seconds - b.median_trip_duration_seconds AS median_change_seconds
FROM k a LEFT JOIN k b ON b.vendor_id IS NOT DISTINCT FROM a.vendor_id AND b.qk = a.qk - 1"""

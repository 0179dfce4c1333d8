"""Reference SQL (DuckDB dialect) for the tables that remember earlier extracts and runs."""

from __future__ import annotations

from quarterflow.plans.extracts_sql import CLEAN_ALL_CTE, ORDER_CTE
from quarterflow.plans.trips_sql import TRIP_COLUMNS_SQL

# Extracts by landing, those missing from the listing first.
_ORDER = ORDER_CTE.replace("NULLS LAST", "NULLS FIRST")

TRIP_VERSION_HISTORY_SQL = f"""WITH {_ORDER}, {CLEAN_ALL_CTE}, c AS (
  SELECT {TRIP_COLUMNS_SQL}, extract_rank AS r, row({TRIP_COLUMNS_SQL}) AS content
  FROM ca JOIN ex USING (object_key) WHERE id IS NOT NULL
), marked AS (
  SELECT *, (lag(r) OVER w IS DISTINCT FROM r - 1 OR lag(content) OVER w IS DISTINCT FROM content)::INT AS starts
  FROM c WINDOW w AS (PARTITION BY id ORDER BY r)
), numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY r) AS n FROM marked),
v AS (SELECT {TRIP_COLUMNS_SQL}, n, min(r) AS a, max(r) AS b FROM numbered GROUP BY ALL)
SELECT {TRIP_COLUMNS_SQL}, f.object_key AS from_key, u.object_key AS until_key,
       f.last_modified AS valid_from, u.last_modified AS valid_to
FROM v JOIN ex f ON f.extract_rank = a LEFT JOIN ex u ON u.extract_rank = b + 1"""

SERVING_HISTORY_APPEND_SQL = f"""WITH {_ORDER}, {CLEAN_ALL_CTE}, ranked AS (
  SELECT object_key, year, quarter, trip_duration, extract_rank,
         row_number() OVER (PARTITION BY object_key, year, quarter ORDER BY trip_duration) AS rn,
         count(*) OVER (PARTITION BY object_key, year, quarter) AS n
  FROM ca JOIN ex USING (object_key)
)
SELECT extract_rank AS run_id, object_key, year, quarter, count(*) AS trip_count,
       sum(trip_duration)::DOUBLE / count(*) AS avg_trip_duration_seconds,
       CAST(min(trip_duration) FILTER (WHERE rn >= (n + 1) // 2) AS INT) AS median_trip_duration_seconds
FROM ranked GROUP BY extract_rank, object_key, year, quarter"""

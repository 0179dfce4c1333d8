"""Reference SQL (DuckDB dialect) for fleet planning; it compares all trips that could meet."""

from __future__ import annotations

from quarterflow.plans.trips_sql import CLEAN_TRIPS_CTES

PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH {CLEAN_TRIPS_CTES}, t AS (
  SELECT pickup_ts AS a, pickup_ts + to_seconds(trip_duration) AS b FROM clean WHERE trip_duration < 86400
), days AS (SELECT DISTINCT a::DATE AS day FROM t),
moments AS (SELECT DISTINCT a AS m FROM t UNION SELECT day::TIMESTAMP FROM days),
busy AS (SELECT m, count(*) AS n FROM moments JOIN t ON a <= m AND m < b GROUP BY m)
SELECT day, max(n) AS peak_trips, arg_min(m, (-n, m)) AS peak_at FROM busy JOIN days ON m::DATE = day GROUP BY day"""


def _far(end: str) -> str:
    lat = f"radians(y.{end}_latitude - x.{end}_latitude) / 2"
    lon = f"radians(y.{end}_longitude - x.{end}_longitude) / 2"
    return (
        f"2 * 6371.0 * asin(sqrt(sin({lat}) ** 2 + "
        f"cos(radians(x.{end}_latitude)) * cos(radians(y.{end}_latitude)) * sin({lon}) ** 2))"
    )


SHAREABLE_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTES}, t AS (
  SELECT *, row_number() OVER () AS n FROM clean
  WHERE least(pickup_longitude, dropoff_longitude) >= -74.3 AND greatest(pickup_longitude, dropoff_longitude) <= -73.6
    AND least(pickup_latitude, dropoff_latitude) >= 40.4 AND greatest(pickup_latitude, dropoff_latitude) <= 41.0
    AND pickup_longitude + dropoff_longitude + pickup_latitude + dropoff_latitude IS NOT NULL
), found AS (
  SELECT DISTINCT x.n FROM t x JOIN t y
    ON y.pickup_ts BETWEEN x.pickup_ts - INTERVAL 600 SECONDS AND x.pickup_ts + INTERVAL 600 SECONDS
  WHERE x.n <> y.n AND {_far("pickup")} <= 1 AND {_far("dropoff")} <= 1
)
SELECT year, quarter, count(*) AS trips, count(found.n) AS shareable_trips, count(found.n) / count(*) AS share
FROM t LEFT JOIN found USING (n) GROUP BY year, quarter"""

"""Trip queries against their reference SQL on the small scale and on the odd tables."""

import pytest

from quarterflow.plans import trip_quality, trip_stats, trips_sql
from quarterflow.plans.snapshot import newest_clean_trips
from tests.compare import assert_same

CASES = [
    (newest_clean_trips, trips_sql.CLEAN_TRIPS_SQL),
    (trip_stats.quarterly_stats_exact_median, trips_sql.QUARTERLY_STATS_EXACT_MEDIAN_SQL),
    (trip_stats.quarterly_stats_by_vendor, trips_sql.QUARTERLY_STATS_BY_VENDOR_SQL),
    (trip_stats.monthly_trip_stats, trips_sql.MONTHLY_TRIP_STATS_SQL),
    (trip_stats.record_counts, trips_sql.RECORD_COUNTS_SQL),
    (trip_stats.daily_trip_counts, trips_sql.DAILY_TRIP_COUNTS_SQL),
    (trip_stats.hourly_weekday_profile, trips_sql.HOURLY_WEEKDAY_PROFILE_SQL),
    (trip_stats.duration_percentiles, trips_sql.DURATION_PERCENTILES_SQL),
    (trip_stats.duration_histogram, trips_sql.DURATION_HISTOGRAM_SQL),
    (trip_stats.duration_outliers_iqr, trips_sql.DURATION_OUTLIERS_IQR_SQL),
    (trip_stats.passenger_count_mix, trips_sql.PASSENGER_COUNT_MIX_SQL),
    (trip_stats.store_fwd_share, trips_sql.STORE_FWD_SHARE_SQL),
    (trip_stats.vendor_quarter_pivot, trips_sql.VENDOR_QUARTER_PIVOT_SQL),
    (trip_stats.vendor_period_rollup, trips_sql.VENDOR_PERIOD_ROLLUP_SQL),
    (trip_stats.quarter_over_quarter_change, trips_sql.QUARTER_OVER_QUARTER_CHANGE_SQL),
    (trip_stats.rolling_7day_trips, trips_sql.ROLLING_7DAY_TRIPS_SQL),
    (trip_quality.pickup_grid_counts, trips_sql.PICKUP_GRID_COUNTS_SQL),
    (trip_quality.top_pickup_cells, trips_sql.TOP_PICKUP_CELLS_SQL),
    (trip_quality.od_cell_flows, trips_sql.OD_CELL_FLOWS_SQL),
    (trip_quality.coordinate_out_of_range, trips_sql.COORDINATE_OUT_OF_RANGE_SQL),
    (trip_quality.duration_dropoff_mismatch, trips_sql.DURATION_DROPOFF_MISMATCH_SQL),
    (trip_quality.implied_speed_outliers, trips_sql.IMPLIED_SPEED_OUTLIERS_SQL),
    (trip_quality.trip_reject_quarantine, trips_sql.TRIP_REJECT_QUARANTINE_SQL),
    (trip_quality.validation_summary, trips_sql.VALIDATION_SUMMARY_SQL),
    (trip_quality.column_null_profile, trips_sql.COLUMN_NULL_PROFILE_SQL),
    (trip_stats.vendor_duration_drift, trips_sql.VENDOR_DURATION_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)

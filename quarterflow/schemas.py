"""Declared schemas of the trip extracts, the aggregates and the run ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven declared trip columns, in extract order.
TRIP_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
    ]
)

# The header line a well-formed extract starts with.
TRIP_HEADER = ",".join(TRIP_COLUMNS)

TRIP_STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIP_COLUMNS])

CLEAN_TRIP_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [
        T.StructField("pickup_ts", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)

# Quarterly aggregates as published: partition columns first when read by name.
QUARTERLY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_trip_duration_seconds", T.DoubleType()),
        T.StructField("median_trip_duration_seconds", T.IntegerType()),
    ]
)
QUARTERLY_MEASURES = T.StructType(QUARTERLY_SCHEMA.fields[2:])

LEDGER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("records_in", T.LongType()),
        T.StructField("records_out", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("input_path", T.StringType()),
        T.StructField("output_path", T.StringType()),
        T.StructField("records_in", T.LongType()),
        T.StructField("records_out", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

RUN_HISTORY_COLUMNS = [
    "run_id",
    "job_name",
    "status",
    "start_time",
    "end_time",
    "input_path",
    "output_path",
    "records_in",
    "records_out",
    "message",
]

# Statuses the ledger accepts; anything else breaks its CHECK rule.
RUN_STATUSES = ["STARTED", "SUCCESS", "FAILED"]
END_STATUSES = ["SUCCESS", "FAILED"]

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

OBJECT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
    ]
)

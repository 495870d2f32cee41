"""Explicit schemas for every input table; nothing is inferred."""

from pyspark.sql import types as T

RIDE_EVENTS = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("arrival_time", T.TimestampType()),
])

RIDE_FARES = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("arrival_time", T.TimestampType()),
])

# Records landed from a message topic: one row per (partition, offset).
TOPIC_RECORDS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

QUOTATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_user", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("products", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

QUOTATION_REQUESTS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_user", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("products", T.StringType()),
])

# The JSON a telemetry frame carries.  Measurement values may be JSON numbers
# or strings, so they are read as text.
MEASUREMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
])
TELEMETRY_FRAME = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("measurements", T.ArrayType(MEASUREMENT)),
])
ODD_TELEMETRY_FRAME = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("measurements", T.ArrayType(T.StringType())),     # each element's JSON text
])

# The JSON a billing event carries; members may be JSON strings or numbers.
BILLING_EVENT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("fraud", T.StringType()),
])

TABLE_SCHEMAS = {
    "ride_events": RIDE_EVENTS,
    "ride_fares": RIDE_FARES,
    "telemetry_frames": TOPIC_RECORDS,
    "search_lines": TOPIC_RECORDS,
    "request_lines": TOPIC_RECORDS,
    "billing_feed": TOPIC_RECORDS,
    "quotations": QUOTATIONS,
    "quotation_requests": QUOTATION_REQUESTS,
}

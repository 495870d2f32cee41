"""Billing-feed jobs: typed ingest with quarantine, JSON export, dedupe,
ordering and the hourly fraud share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.codecs import billing_json, read_billing
from eventlens.operators.ordering import dedupe_exact, order_by_time
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table


def typed_billing(feed: DataFrame) -> DataFrame:
    """Every feed record with ``event_time``, ``fraud`` and ``error``."""
    return read_billing(feed.select("topic_partition", "topic_offset", "arrival_time", "value"))


def valid_billing(feed: DataFrame) -> DataFrame:
    return typed_billing(feed).where(F.col("error").isNull())


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return valid_billing(read_table(spark, data_dir, "billing_feed"))


def ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed records, typed; bad ones keep null fields and an error."""
    ensure_utc(spark)
    return typed_billing(read_table(spark, data_dir, "billing_feed"))


def export_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events re-serialised with numeric members."""
    return _valid(spark, data_dir).select(
        "topic_partition", "topic_offset",
        billing_json(F.col("event_time"), F.col("fraud")).alias("payload"))


def dedupe_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (event_time, fraud) events."""
    return dedupe_exact(_valid(spark, data_dir), ["event_time", "fraud"])


def order_billing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events in ascending event time."""
    return order_by_time(_valid(spark, data_dir).select("event_time", "fraud"), "event_time")


def hour_end_millis(event_time: Column, size_ms: int) -> Column:
    """End of the window an epoch-millisecond time falls in, for any 64-bit time."""
    return F.try_add(event_time - F.pmod(event_time, F.lit(size_ms)), F.lit(size_ms))


def billing_fraud_rate(spark: SparkSession, data_dir: str, size_ms: int = 3_600_000) -> DataFrame:
    """Events, fraud-flagged events and their share per hour of event time
    (epoch milliseconds)."""
    events = _valid(spark, data_dir).withColumn("window_end", hour_end_millis(F.col("event_time"), size_ms))
    counted = (events.groupBy("window_end")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.count(F.when(F.col("fraud") == 1, 1)).alias("fraud_events")))
    return counted.select("window_end", "events", "fraud_events",
                          (F.col("fraud_events") / F.col("events")).cast("double").alias("fraud_share"))


# --- SQL statements of the same results (DuckDB) --------------------------

_TYPED_BILLING_SQL = """
    WITH txt AS (SELECT *, try(decode(value)) AS s FROM billing_feed),
    js AS (
        SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
        FROM txt),
    members AS (
        SELECT *, json_extract_string(j, '$.timestamp') AS ts_txt,
               json_extract_string(j, '$.fraud') AS fraud_txt
        FROM js),
    typed AS (
        SELECT *, CASE WHEN regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN TRY_CAST(ts_txt AS BIGINT) END AS ts,
               CASE WHEN regexp_full_match(fraud_txt, '[+-]?[0-9]+') THEN TRY_CAST(fraud_txt AS INTEGER) END AS fr
        FROM members),
    judged AS (
        SELECT *, CASE WHEN j IS NULL THEN 'not_json' WHEN ts IS NULL THEN 'bad_timestamp'
                       WHEN fr IS NULL THEN 'bad_fraud' END AS error
        FROM typed)"""

INGEST_BILLING_SQL = _TYPED_BILLING_SQL + """
    SELECT topic_partition, topic_offset, arrival_time, value,
           CASE WHEN error IS NULL THEN ts END AS event_time,
           CASE WHEN error IS NULL THEN fr END AS fraud, error
    FROM judged"""

EXPORT_BILLING_SQL = _TYPED_BILLING_SQL + """
    SELECT topic_partition, topic_offset,
           '{"timestamp":' || CAST(ts AS VARCHAR) || ',"fraud":' || CAST(fr AS VARCHAR) || '}' AS payload
    FROM judged WHERE error IS NULL"""

DEDUPE_BILLING_EVENTS_SQL = _TYPED_BILLING_SQL + """
    SELECT DISTINCT ts AS event_time, fr AS fraud FROM judged WHERE error IS NULL"""

ORDER_BILLING_EVENTS_SQL = _TYPED_BILLING_SQL + """
    SELECT ts AS event_time, fr AS fraud FROM judged WHERE error IS NULL ORDER BY ts"""

BILLING_FRAUD_RATE_SQL = _TYPED_BILLING_SQL + """
    SELECT (ts // 3600000) * 3600000 + 3600000 AS window_end, count(*) AS events,
           count(*) FILTER (WHERE fr = 1) AS fraud_events,
           CAST(count(*) FILTER (WHERE fr = 1) AS DOUBLE) / count(*) AS fraud_share
    FROM judged WHERE error IS NULL GROUP BY 1"""

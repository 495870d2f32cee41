"""Message topics: Kafka topics, or folders of topic records.

A topic record has ``topic_partition``, ``topic_offset``, ``arrival_time``
and a binary ``value``.  A topic is named by its location: a folder, to which
publishing appends Parquet files, or ``kafka://broker:9092,broker2:9092/topic``,
which needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import TOPIC_RECORDS
from eventlens.sources.tables import read_table_stream


def to_topic_records(df: DataFrame, payload: Column | str,
                     partition_col: Column | str | None = None) -> DataFrame:
    """Shape rows as topic records with a UTF-8 ``value``.

    Offsets are the row's position in its Spark partition, combined with the
    partition id, so they are unique without a global sort.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    part = (F.spark_partition_id() if partition_col is None
            else (F.col(partition_col) if isinstance(partition_col, str) else partition_col))
    return df.select(
        part.cast("int").alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("arrival_time"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def write_topic(records: DataFrame, topic_dir: str) -> None:
    """Append a batch of topic records to a topic folder."""
    records.select(*TOPIC_RECORDS.fieldNames()).write.mode("append").parquet(topic_dir)


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Batch read of every record in a topic folder."""
    return spark.read.schema(TOPIC_RECORDS).parquet(topic_dir)


def kafka_address(location: str) -> tuple[str, str] | None:
    """``(brokers, topic)`` of a ``kafka://`` location, None for a folder."""
    if not location.startswith("kafka://"):
        return None
    brokers, _, topic = location.removeprefix("kafka://").partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://brokers/topic, got {location}")
    return brokers, topic


def read_topic_stream(spark: SparkSession, location: str,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume a topic as a stream, from its earliest record on.  For Kafka the
    record's ``timestamp`` stands in for ``arrival_time``."""
    address = kafka_address(location)
    if address is None:
        return read_table_stream(spark, location, TOPIC_RECORDS, max_files_per_trigger)
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", address[0])
           .option("subscribe", address[1])
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("arrival_time"),
                      F.col("value"))

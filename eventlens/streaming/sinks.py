"""Writing streams: exactly-once file sinks and multi-output micro-batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.topics import kafka_address

INTERVAL_SETTING = "eventlens.trigger.interval"


def _trigger(writer, once: bool, interval: str | None):
    """Process what is there and stop, or start a micro-batch every ``interval``
    (default: the session setting, else 10 seconds)."""
    if once:
        return writer.trigger(availableNow=True)
    spark = SparkSession.active()
    return writer.trigger(processingTime=interval or spark.conf.get(INTERVAL_SETTING, "10 seconds"))


def to_table(df: DataFrame, path: str, checkpoint: str, *, mode: str = "append",
             once: bool = False, interval: str | None = None,
             name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table.  The file sink commits each
    micro-batch in its own log, so a restart from ``checkpoint`` neither
    loses nor repeats rows."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode(mode))
    if name:
        w = w.queryName(name)
    return _trigger(w, once, interval).start()


def to_tables(df: DataFrame, outputs: Mapping[str, tuple], checkpoint: str, *,
              once: bool = False, interval: str | None = None,
              name: str | None = None) -> StreamingQuery:
    """Route one stream's rows to several tables by condition.

    ``outputs`` maps a name to ``(path, condition)``, followed by the columns to
    write if not all.  Each micro-batch is cached once and written to ``<path>/batch_id=<n>`` with overwrite, so a
    batch replayed after a failure replaces its own earlier attempt: every
    output holds each batch exactly once.  Readers see ``batch_id`` as a
    partition column.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, cond, *columns in outputs.values():
                batch.where(cond).select(*columns or "*").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, once, interval).start()


def to_topic(df: DataFrame, payload_col: str, topic_path: str, checkpoint: str, *,
             mode: str = "append", once: bool = False, interval: str | None = None,
             name: str | None = None) -> StreamingQuery:
    """Publish a stream's payloads to a topic.

    In append mode a window is published once, when the watermark passes it, so
    a topic that falls quiet holds its last windows back.  In update mode every
    micro-batch publishes the windows it changed as they stand; of several
    records for one window the latest counts.

    To Kafka, payloads go unkeyed and at least once.  In a topic folder each
    micro-batch becomes ``<topic>/batch_id=<n>``, overwritten if the
    batch is replayed, so every payload lands exactly once.  A record's
    partition is the Spark partition that wrote it and its offset is
    ``batch_id * 2^33 +`` its position there, unique across batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        mono = F.monotonically_increasing_id()
        records = batch.select(
            F.shiftright(mono, 33).cast("int").alias("topic_partition"),
            (F.lit(batch_id).cast("bigint") * F.lit(1 << 33) + mono.bitwiseAND(F.lit((1 << 33) - 1)))
            .alias("topic_offset"),
            F.current_timestamp().alias("arrival_time"),
            F.encode(F.col(payload_col), "UTF-8").alias("value"))
        records.write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")

    address = kafka_address(topic_path)
    if address is None:
        w = df.writeStream.foreachBatch(write)
    else:
        w = (df.select(F.col(payload_col).cast("string").alias("value")).writeStream.format("kafka")
             .option("kafka.bootstrap.servers", address[0]).option("topic", address[1]))
    w = w.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    return _trigger(w, once, interval).start()


def to_console(df: DataFrame, checkpoint: str, *, mode: str = "append", once: bool = False,
               interval: str | None = None) -> StreamingQuery:
    """Print all rows of each micro-batch, for watching a job by eye."""
    w = (df.writeStream.format("console").option("checkpointLocation", checkpoint)
         .option("numRows", 2**31 - 1).option("truncate", "false").outputMode(mode))
    return _trigger(w, once, interval).start()

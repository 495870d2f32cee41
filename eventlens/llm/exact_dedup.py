"""Exact deduplication of documents with keyed streaming state.

1. Every document is logged once: id, SHA-256 of its text without blanks,
   length, and a locator (file and row) of its content.
2. A stream follows that log.  Its keyed state never expires and lives on disk
   (RocksDB, checkpointed to the shared folder); per digest it retains the row
   to keep, that row's locator and the number of rows seen.
3. Where a digest was hit more than once, the full texts are fetched by their
   locators and compared byte by byte, so equal digests alone never merge rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import BLANKS, new_folder, remove_folder, settle

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A run that stops when it has caught up need not keep its stores open; each
    # open one holds several megabytes of local disk.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def without_blanks(text: Column) -> Column:
    """The text with every blank deleted; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def follow_digests(spark: SparkSession, log_folder: str, checkpoint: str,
                   files_per_batch: int = 1000) -> DataFrame:
    """Run the keyed state over all digest-log files that have landed since the
    checkpoint, and return it: digest, keep (length, id, locator), seen.

    Calling it again with the same checkpoint processes only new files.
    """
    before = {k: spark.conf.get(k, None) for k in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        log = spark.read.parquet(log_folder).schema
        state = (spark.readStream.schema(log).option("maxFilesPerTrigger", files_per_batch)
                 .parquet(log_folder)
                 .groupBy("digest").agg(F.max("row").alias("keep"), F.count("*").alias("seen")))
        (state.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())
        kept = spark.read.format("statestore").load(checkpoint)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    keep, seen = (F.col("value")[f.name] for f in kept.schema["value"].dataType.fields)
    return kept.select(F.col("key.digest").alias("digest"), keep.alias("keep"), seen.alias("seen"))


def deduplicate(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group the Parquet rows under ``path`` by equal text, blanks ignored.

    Of equal texts the one with the most code points stays, then the smallest
    id.  Returns id, keep_id, group_size, kept and text_digest for every row,
    dropped ones too.  Null texts equal empty ones; rows repeated with the same
    id are separate rows of one group and all carry ``kept`` for that id; an
    empty table gives no rows; other columns are ignored.
    """
    docs = spark.read.parquet(path).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("locator"))
    folder = new_folder(spark, "exact-dedup")
    log_folder = f"{folder}/log"
    (docs.select(digest(without_blanks(F.col("text"))).alias("digest"),
                 F.struct(F.length(F.coalesce("text", F.lit(""))).alias("length"),
                          (-F.col("id")).alias("minus_id"), "locator").alias("row"))
     .write.parquet(log_folder))
    log = spark.read.parquet(log_folder)
    state = settle(follow_digests(spark, log_folder, f"{folder}/state"))

    hits = (log.join(state.where("seen > 1").select("digest"), "digest")
            .select("digest", F.col("row.locator").alias("locator")))
    texts = (docs.select("locator", "text").join(hits, "locator")
             .select("digest", without_blanks(F.col("text")).alias("content")))
    clashes = settle(texts.groupBy("digest")
                     .agg(F.min("content").alias("low"), F.max("content").alias("high"))
                     .where("low <> high").select("digest"))

    rows = log.select("digest", F.col("row.minus_id").alias("minus_id"))
    grouped = (rows.join(state, "digest")
               .select((-F.col("minus_id")).alias(id_col),
                       (-F.col("keep.minus_id")).alias("keep_id"),
                       F.col("seen").alias("group_size"), F.col("digest").alias("text_digest")))
    if not clashes.isEmpty():
        grouped = (grouped.join(clashes.select(F.col("digest").alias("text_digest")),
                                "text_digest", "left_anti")
                   .select(*grouped.columns)
                   .unionByName(_group_by_content(docs, clashes, digest, id_col)))
    result = settle(grouped.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
    remove_folder(spark, folder)
    return result


def _group_by_content(docs: DataFrame, clashes: DataFrame,
                      digest: Callable[[Column], Column], id_col: str) -> DataFrame:
    """Exact groups, keyed by the whole text, for digests that different texts share."""
    rows = settle(docs.select("id", F.length(F.coalesce("text", F.lit(""))).alias("length"),
                              without_blanks(F.col("text")).alias("content"))
                  .withColumn("digest", digest(F.col("content")))
                  .join(clashes, "digest", "left_semi"))
    best = rows.groupBy("content").agg(
        F.max(F.struct("length", (-F.col("id")).alias("minus_id"))).alias("keep"),
        F.count("*").alias("group_size"))
    return rows.join(best, "content").select(
        F.col("id").alias(id_col), (-F.col("keep.minus_id")).alias("keep_id"), "group_size",
        F.col("digest").alias("text_digest"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return (deduplicate(spark, f"{data_dir.rstrip('/')}/documents.parquet")
            .select("doc_id", "keep_id", "group_size", "kept",
                    F.col("text_digest").alias("text_sha256")))

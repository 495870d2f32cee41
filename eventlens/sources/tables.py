"""Explicit-schema access to the input tables, in batch and as streams.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Reads always pass the schema, so no file is sampled to infer one, and the
Parquet scan prunes columns and takes pushed filters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def deal_out(df: DataFrame, rows: int, *keys: str | Column, rows_per_task: int = 2_000_000) -> DataFrame:
    """Spread ``df``, which has about ``rows`` rows, over tasks by ``keys``, so that a
    task's share stays the same however large the table is.

    Spark cuts files by their bytes.  Where millions of short rows pack into few bytes,
    a task that groups or sorts its share would need more memory the more there are."""
    tasks = max(math.ceil(rows / rows_per_task), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the files of a table folder in the order they landed.

    The file source lists files by modification time, so a folder that
    receives one file per landing interval is replayed in arrival order, a
    few files per micro-batch.  Progress lives in the query's checkpoint.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def land_in_order(rows: DataFrame, folder: str, time_col: str, slice_s: int, files: int | None = None,
                  rows_per_file: int = 250_000) -> int:
    """Write rows into a landing folder as they would have arrived: one slice of
    ``slice_s`` seconds after the other, each in exactly ``files`` files.  Returns
    ``files``, by default as many as the largest slice needs at ``rows_per_file``.

    The rows are sorted into slices once, beside the landing folder, so that landing
    a slice reads no other.

    A stream of the folder that takes ``files`` files per micro-batch then sees one
    slice at a time.  Every file also holds a row of nulls, so that none is missing
    where a slice has few rows; readers must drop rows without a ``time_col``.
    """
    spark = rows.sparkSession
    first, last = rows.agg(F.unix_seconds(F.min(time_col)), F.unix_seconds(F.max(time_col))).first()
    if first is None:
        return files or 1
    sliced = rows.where(F.col(time_col).isNotNull()).withColumn(
        "_slice", F.expr(f"(unix_seconds({time_col}) - {first}) div {slice_s}"))
    sliced.write.partitionBy("_slice").parquet(f"{folder}-slices")
    sizes = dict(spark.read.parquet(f"{folder}-slices").groupBy("_slice").count().collect())
    files = files or math.ceil(max(sizes.values()) / rows_per_file)
    blank = spark.range(files).select(F.col("id").cast("int").alias("_file"),
                                      *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    for number in range((last - first) // slice_s + 1):
        part = (spark.read.schema(rows.schema).parquet(f"{folder}-slices/_slice={number}") if number in sizes
                else spark.createDataFrame([], rows.schema))
        (part.withColumn("_file", (F.monotonically_increasing_id() % files).cast("int")).unionByName(blank)
         .repartitionById(files, F.col("_file")).drop("_file")
         .write.parquet(f"{folder}/{number:08d}"))
    return files

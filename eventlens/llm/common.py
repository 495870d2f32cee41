"""Folders, text columns and Arrow batches shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import shared_work_dir

#: The blanks every operator here strips, splits at or deletes.
BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rows of a few numbers each that keep one task busy for longer than it takes to start.
ROWS_PER_TASK = 100_000


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to the Python workers, once per application, so that
    they need not have it installed."""
    application = spark.sparkContext.applicationId
    if application not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='eventlens-')}/{package.name}", "zip",
                                      package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _shipped.add(application)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, for a job whose tasks may run this package's code."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder under the cluster's shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that came from :func:`new_folder` in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def open_shared(url: str, write: bool = False):
    """A file in the shared work folder, opened by a task."""
    system, path = pyarrow.fs.FileSystem.from_uri(url)
    if write:
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)


def one_per_task(files: DataFrame, name: str) -> DataFrame:
    """Deal a table of files, one row each and told apart by column ``name``, so
    that every task gets one file."""
    return files.repartitionByRange(max(files.count(), 1), name)


def tasks_for(rows: int) -> int:
    """How many tasks so many rows of a few numbers are worth.  Loops over small tables
    coalesce to it, or each step would start a task for every shuffle partition."""
    return 1 + rows // ROWS_PER_TASK


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage, so lost
    executors cost a re-read instead of a recomputation."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark))
    return df.checkpoint()


def store(df: DataFrame, path: str, compression: str | None = None, tasks: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back, both in ``tasks`` tasks at most
    if given.  Unlike :func:`settle`, what Spark knows of its size then comes from the
    files, so a loop that joins its own earlier results does not pile up estimates."""
    few = (lambda rows: rows.coalesce(tasks)) if tasks else (lambda rows: rows)
    few(df).write.parquet(path, compression=compression)
    return few(df.sparkSession.read.schema(df.schema).parquet(path))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII text takes the fast built-in path."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; null counts as empty."""
    for value in column.cast(pa.binary() if pa.types.is_string(column.type)
                             else pa.large_binary()):
        yield value.as_py() or b""


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20
                  ) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one holds a few megabytes of text at most (or
    one very long text), which bounds a task's Python memory."""
    for batch in batches:
        start = 0
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step

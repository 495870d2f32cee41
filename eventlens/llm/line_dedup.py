"""Removal of lines that many documents repeat, over levelled sorted runs.

Each batch of documents adds one run of line hashes with document counts,
sorted by hash.  Runs of a level are compacted into one run of the next level
when enough have gathered.  A new run is anti-joined with the older ones: lines
found in none of them belong to the batch that holds them first.  Batches go
from the largest ids to the smallest, so the first holder is the one that keeps
the line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import (BLANKS, lower_ascii, new_folder, read_table, remove_folder,
                                  settle, tasks_for)

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled runs of (line, docs), each a Parquet table of at most ``tasks`` files
    sorted by line."""

    def __init__(self, spark: SparkSession, folder: str, tasks: int, runs_per_level: int = 3):
        self.spark, self.folder, self.tasks, self.runs_per_level = spark, folder, tasks, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.coalesce(self.tasks).sortWithinPartitions("line").write.parquet(path)
        return self.spark.read.parquet(path)

    def all(self) -> DataFrame | None:
        runs = [run.select("line", "docs") for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of (line, docs, last) and return its lines that no older
        run holds."""
        run = self._write(lines)
        older = self.all()
        new = run if older is None else run.join(older.select("line"), "line", "left_anti")
        first = self._write(new.select("line", F.col("last").alias("keeper")))
        self.levels[0].append(run)
        for depth, level in enumerate(self.levels):
            if len(level) >= self.runs_per_level:
                merged = reduce(DataFrame.union, [r.select("line", "docs") for r in level])
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(
                    self._write(merged.groupBy("line").agg(F.sum("docs").alias("docs"))))
                level.clear()
        return first


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                        batches: int = 4) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, except in the
    document with the largest id among them.

    Lines are equal when they agree without outer blanks and with A-Z in lower
    case; shorter ones than ``min_length`` code points always stay.  Returns
    ``docs`` with the text rewritten and the columns n_lines and n_dropped added
    (columns of those names in ``docs`` are replaced).  A null or empty text is
    one empty line and becomes empty; ids are expected to be unique, and rows
    repeated whole are treated alike; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "line-dedup")
    cuts = docs.select(F.percentile_approx(
        id_col, [i / batches for i in range(1, batches)], 10000)).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(F.col("id") <= cut).cast("int") for cut in cuts], F.lit(0))
    line = lower_ascii(F.btrim(F.col("raw"), F.lit(BLANKS)))
    (docs.select(F.col(id_col).alias("id"), F.posexplode(lines_of(F.col(text_col))).alias("at", "raw"))
     .where(F.length("raw") >= min_length)
     .select("id", "at", line.alias("key")).where(F.length("key") >= min_length)
     .select("id", "at", F.unhex(F.md5("key")).alias("line"), batch.alias("batch"))
     .write.partitionBy("batch").parquet(f"{folder}/lines"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, at int, line binary, batch int"
    log = spark.read.schema(schema).parquet(f"{folder}/lines")

    tasks = tasks_for(log.count())
    runs, first = LineRuns(spark, folder, tasks), []
    for number in range(len(cuts) + 1):
        held = log.where(F.col("batch") == number).select("line", "id").distinct()
        first.append(runs.add(held.groupBy("line").agg(F.count("*").alias("docs"),
                                                       F.max("id").alias("last"))))
    repeated = (runs.all().groupBy("line").agg(F.sum("docs").alias("docs"))
                .where(F.col("docs") >= min_documents)
                .join(reduce(DataFrame.union, first), "line").select("line", "keeper"))
    drops = settle(log.join(repeated, "line").where(F.col("id") != F.col("keeper"))
                   .groupBy(F.col("id").alias("drop_id"))
                   .agg(F.sort_array(F.collect_set("at")).alias("drop_at")).coalesce(tasks))
    remove_folder(spark, folder)

    # As one struct, so that no column of ``docs`` can share a name with those below.
    rest, doc = docs.drop("n_lines", "n_dropped"), F.col("doc")
    joined = rest.select(F.struct("*").alias("doc")).join(drops, doc[id_col] == F.col("drop_id"), "left")
    lines, at = lines_of(doc[text_col]), F.col("drop_at")
    # What lies between dropped lines is copied in whole slices, in linear time.
    starts = F.concat(F.array(F.lit(0)), F.transform(at, lambda i: i + 1))
    ends = F.concat(at, F.array(F.size(lines)))
    text = F.when(at.isNull(), F.coalesce(doc[text_col], F.lit(""))).otherwise(F.array_join(
        F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(F.col("all_lines"), a + 1, b - a))),
        "\n"))
    return (joined.withColumn("all_lines", lines)
            .select(*[(text if c == text_col else doc[c]).alias(c) for c in rest.columns],
                    F.size("all_lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size(at), F.lit(0)).cast("long").alias("n_dropped")))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and the digest of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("text", 256).alias("kept_sha256"))

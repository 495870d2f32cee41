"""The quotation batch job: apply a batch of requests to the current table
snapshot and write the next snapshot with the per-request statuses."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens.operators.quotations import (QUOTATION_COLUMNS, apply_requests, inserted_rows,
                                            next_id_offset, request_facts, request_statuses,
                                            valid_requests)
from eventlens.schemas import QUOTATIONS
from eventlens.session import ensure_utc, shared_work_dir
from eventlens.sources.snapshots import write_snapshot
from eventlens.sources.tables import read_table, table_path

BATCH_LOG = "batch string, base long, first_seq long, last_id long, finished boolean"


def run_quotation_batch(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Read ``quotations`` and ``quotation_requests`` from ``data_dir``;
    write ``<output_dir>/quotations`` (the new table) and
    ``<output_dir>/statuses``.  New ids depend only on the inputs, so a
    rerun after a stop writes the same table."""
    ensure_utc(spark)
    table = read_table(spark, data_dir, "quotations")
    requests = read_table(spark, data_dir, "quotation_requests")
    base, first_seq = next_id_offset(table, requests)
    inputs = [table_path(data_dir, "quotations"), table_path(data_dir, "quotation_requests")]
    facts = request_facts(table, requests)
    new_table = apply_requests(table, facts, base, first_seq).select(*QUOTATION_COLUMNS)
    statuses = request_statuses(facts, base, first_seq)
    write_snapshot(new_table, f"{output_dir.rstrip('/')}/quotations", read_from=inputs)
    write_snapshot(statuses, f"{output_dir.rstrip('/')}/statuses", read_from=inputs)
    return {"quotations": f"{output_dir.rstrip('/')}/quotations",
            "statuses": f"{output_dir.rstrip('/')}/statuses"}


def append_inserts(spark: SparkSession, data_dir: str, table_dir: str) -> dict:
    """Append the rows created by the batch's valid POSTs to a Parquet
    quotation table (typically the one in ``data_dir``).

    The id range of a batch is logged in the table's ``_batches`` folder before
    any row is added, and once more when all are.  A repeated run finds it there
    by the requests' content: after a stop it adds the rows still missing, after
    a finished run none."""
    ensure_utc(spark)
    requests = read_table(spark, data_dir, "quotation_requests")
    content = requests.select("request_seq", F.xxhash64(*requests.columns).cast("decimal(38,0)").alias("h"))
    count, total, last_seq = content.agg(F.count("h"), F.sum("h"), F.max("request_seq")).first()
    batch, log_dir = f"{count}-{total}", f"{table_dir.rstrip('/')}/_batches"

    def log(*entries: tuple) -> None:
        spark.createDataFrame(list(entries), BATCH_LOG).coalesce(1).write.mode("append").parquet(log_dir)

    if not count:
        return {"appended": 0, "table": table_dir}
    log()                                   # makes sure that there is a log to read
    logged = spark.read.schema(BATCH_LOG).parquet(log_dir)
    entry = (logged.where(F.col("batch") == batch)
             .agg(F.min(F.struct("base", "first_seq")).alias("ids"), F.max("finished").alias("finished")).first())
    if entry["finished"]:
        return {"appended": 0, "table": table_dir}
    if entry["ids"]:
        base, first_seq = entry["ids"]
    else:
        # Ids that an unfinished batch has been given count as taken.
        taken = read_table(spark, data_dir, "quotations").select("id").union(logged.select("last_id"))
        base, first_seq = next_id_offset(taken, requests)
        log((batch, base, first_seq, base + last_seq - first_seq + 1, False))
    present = spark.read.schema(QUOTATIONS).parquet(table_dir).where(F.col("id") > base).select("id")
    rows = (inserted_rows(valid_requests(requests, "POST"), base, first_seq).select(*QUOTATION_COLUMNS)
            .join(present, "id", "left_anti"))
    shared_work_dir(spark)
    rows = rows.checkpoint()
    rows.write.mode("append").parquet(table_dir)
    log((batch, base, first_seq, None, True))
    return {"appended": rows.count(), "table": table_dir}

"""The command-line entry point, run in-process on the test session."""

import os
import shutil

from eventlens.streaming import runner


def test_quotation_batch_writes_snapshot_and_statuses(spark, sf_small, scratch):
    assert runner.main(["quotation_requests_apply", "--data", sf_small,
                        "--output", f"{scratch}/v2"]) == 0
    assert spark.read.parquet(f"{scratch}/v2/quotations").count() > 0
    assert spark.read.parquet(f"{scratch}/v2/statuses").count() > 0


def test_batch_output_may_not_overlap_its_input(spark, sf_small, scratch):
    import pytest
    with pytest.raises(ValueError):
        runner.main(["batch", "list_quotations", "--data", sf_small,
                     "--output", os.path.join(sf_small, "listing")])


def test_inserts_append_to_a_copy_of_the_table(spark, sf_small, scratch):
    data = f"{scratch}/tables"
    os.makedirs(data)
    for t in ("quotations", "quotation_requests"):
        spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")).write.parquet(f"{data}/{t}.parquet")
    before = spark.read.parquet(f"{data}/quotations.parquet").count()
    assert runner.main(["append_quotations", "--data", data,
                        "--output", f"{data}/quotations.parquet"]) == 0
    after = spark.read.parquet(f"{data}/quotations.parquet")
    from eventlens.plans import quotations
    assert after.count() == before + quotations.insert_quotations(spark, sf_small).count()
    assert after.select("id").distinct().count() == after.count()


def test_inserts_are_added_once_even_after_a_stop(spark, scratch):
    """Requests and table rows are made up for the test."""
    import datetime as dt

    from eventlens.plans.quotation_jobs import append_inserts
    from eventlens.schemas import QUOTATION_REQUESTS, QUOTATIONS
    now, table = dt.datetime(2024, 3, 5), f"{scratch}/quotations.parquet"

    def requests(*sequence):
        spark.createDataFrame([(n, now, "POST", None, 1, 5, f"p{n}") for n in sequence], QUOTATION_REQUESTS) \
            .write.mode("overwrite").parquet(f"{scratch}/quotation_requests.parquet")

    def products():
        return sorted(r.products for r in spark.read.parquet(table).collect())

    spark.createDataFrame([(10, 1, 5, "old", now, now)], QUOTATIONS).write.parquet(table)
    requests(1, 2, 3)
    assert append_inserts(spark, scratch, table)["appended"] == 3
    assert append_inserts(spark, scratch, table)["appended"] == 0
    assert products() == ["old", "p1", "p2", "p3"]

    # A run stopped half-way: the log's last entry and some rows are missing.
    log = spark.read.parquet(f"{table}/_batches").where("not finished").collect()
    rest = spark.read.parquet(table).where("products <> 'p2'").collect()
    table = f"{scratch}/stopped.parquet"
    spark.createDataFrame(rest, QUOTATIONS).write.parquet(table)
    spark.createDataFrame(log).write.parquet(f"{table}/_batches")
    assert append_inserts(spark, scratch, table)["appended"] == 1
    assert products() == ["old", "p1", "p2", "p3"]
    requests(4)
    assert append_inserts(spark, scratch, table)["appended"] == 1
    ids = [r.id for r in spark.read.parquet(table).collect()]
    assert len(set(ids)) == 5

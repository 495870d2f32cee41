"""Sources and sinks: the ride text feed through a folder, topic folders,
snapshots, and the quotation table over JDBC (an in-memory Derby database
inside the test's own JVM)."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import quotations
from eventlens.sources import quotation_store, snapshots, tables
from eventlens.sources.tables import read_table
from tests.compare import spark_rows


def test_snapshot_refuses_to_overwrite_its_input(spark, scratch):
    df = spark.range(3)
    with pytest.raises(ValueError):
        snapshots.write_snapshot(df, f"{scratch}/in", read_from=[f"{scratch}/in"])
    snapshots.write_snapshot(df, f"{scratch}/out", read_from=[f"{scratch}/in"])
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_quotations_over_jdbc(spark, sf_small):
    url = "jdbc:derby:memory:quotations_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    table = quotations.list_quotations(spark, sf_small)
    table.write.jdbc(url, "QUOTATION", mode="overwrite", properties=props)
    back = quotation_store.read_quotations_jdbc(spark, url, "QUOTATION", props, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert spark_rows(back) == spark_rows(table)
    new = quotations.insert_quotations(spark, sf_small).drop("request_seq")
    quotation_store.append_quotations_jdbc(new, url, "QUOTATION", props)
    after = quotation_store.read_quotations_jdbc(spark, url, "QUOTATION", props)
    assert after.count() == table.count() + new.count()


def test_topic_locations_name_folders_or_kafka(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from eventlens.sources.topics import kafka_address, read_topic_stream
    assert kafka_address("/landing/searches") is None
    assert kafka_address("kafka://a:9092,b:9092/searches") == ("a:9092,b:9092", "searches")
    with pytest.raises(ValueError):
        kafka_address("kafka://a:9092")
    with pytest.raises(AnalysisException, match="(?i)kafka"):       # no connector in the test session
        read_topic_stream(spark, "kafka://a:9092/searches")


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    for rows in (4_000, 16_000):
        dealt = tables.deal_out(spark.range(rows), rows, "id", rows_per_task=200)
        assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 300


def test_slices_land_in_as_many_files_as_the_largest_needs(spark, scratch):
    at = F.timestamp_seconds(F.when(F.col("id") < 7, 0).otherwise(250))
    rows = spark.range(10).select("id", at.alias("at"))
    assert tables.land_in_order(rows, f"{scratch}/landed", "at", 100, rows_per_file=2) == 4
    landed = [spark.read.parquet(f"{scratch}/landed/{number:08d}") for number in range(3)]
    assert [len(part.inputFiles()) for part in landed] == [4, 4, 4]
    assert [part.where("at is not null").count() for part in landed] == [7, 0, 3]

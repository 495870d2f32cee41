"""The quotation table in a relational database, over JDBC.

Reads are split into ``num_partitions`` ranges of the primary key, so the
database serves many small range scans in parallel instead of one full scan
into one task.  The key bounds come from one ``MIN``/``MAX`` aggregate that
Spark pushes down for the database to answer.  Writes append rows; updates and deletes are published as a
new snapshot table (see :mod:`eventlens.sources.snapshots`), since Spark's
JDBC writer cannot update rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schemas import QUOTATIONS


def read_quotations_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                         num_partitions: int = 64) -> DataFrame:
    """Every row of the quotation table, read in parallel key ranges and
    typed with the quotation schema."""
    whole = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
             .option("pushDownAggregate", "true").options(**properties).load())
    lo, hi = whole.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                              numPartitions=max(1, num_partitions), properties=properties)
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name)
                        for f in QUOTATIONS.fields])


def append_quotations_jdbc(rows: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append new quotation rows (inserts) to the table."""
    rows.select(*QUOTATIONS.fieldNames()).write.jdbc(url, table, mode="append",
                                                     properties=properties)

"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_col: str, order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Rows are first ranked inside ``(group, hash(salt_col) % salt_buckets)``
    and only each bucket's first ``k`` survive; the final ranking then sorts
    at most ``k * salt_buckets`` rows per group.  The result is exact: a
    row in a group's top k is in its bucket's top k.  ``order`` must be a
    total order (end it with a unique column) for a deterministic cut.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)) if salt_col else F.lit(0)
    salted = df.withColumn("_salt", salt)
    local = F.row_number().over(Window.partitionBy(group_col, "_salt").orderBy(*order))
    candidates = salted.withColumn("_local", local).where(F.col("_local") <= k)
    final = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return (candidates.withColumn(rank_col, final.cast("int")).where(F.col(rank_col) <= k)
            .drop("_salt", "_local"))

"""Which rows a stream with bounded disorder would treat as late.

A row's ``max_seen_time`` is the latest event time among rows that arrived
strictly earlier.  It is a running maximum over arrival order, computed in
levels so that no task sees more than a slice of the table:

1. per arrival second, the maximum event time -- a partial-aggregated
   ``groupBy``; per hour, the maximum of those;
2. the running maximum over earlier hours (a window over one row per hour)
   and over earlier seconds of the same hour (a window partitioned by hour,
   at most 3600 rows each);
3. inside one arrival second, the running maximum over strictly earlier
   arrival times -- a window over one row per distinct time, so any number of
   rows may share one.

The result is the largest of these.  The per-second table grows with the
time span covered, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_max_seen(df: DataFrame, event_col: str, arrival_col: str,
                  bucket_seconds: int = 1, out_col: str = "max_seen_time") -> DataFrame:
    """Add ``out_col``: the latest ``event_col`` among rows whose
    ``arrival_col`` is strictly earlier (null when there are none)."""
    return with_running_maxima(df, arrival_col, {out_col: F.col(event_col)}, bucket_seconds)


def with_running_maxima(df: DataFrame, arrival_col: str, events: dict,
                        bucket_seconds: int = 1, group_seconds: int = 3600) -> DataFrame:
    """For each ``name -> expression`` in ``events``, add column ``name``:
    the maximum of the expression over rows that arrived strictly earlier.
    Rows where an expression is null do not count for it, so one pass can
    track several feeds merged into one table.

    ``bucket_seconds`` is the arrival slice whose rows are ordered together;
    ``group_seconds`` (a multiple of it) the slice whose buckets are.
    """
    names = list(events)
    rows = df.withColumn("_arr_us", F.unix_micros(F.col(arrival_col)))
    rows = rows.withColumn("_bucket", F.floor(F.col("_arr_us") / F.lit(bucket_seconds * 1_000_000)))
    for name, expr in events.items():
        rows = rows.withColumn(f"_ev_{name}", expr)
    group_of = F.floor(F.col("_bucket") * F.lit(bucket_seconds) / F.lit(group_seconds))
    per_bucket = (rows.groupBy("_bucket").agg(*[F.max(f"_ev_{n}").alias(f"_bmax_{n}") for n in names])
                  .withColumn("_group", group_of))
    per_group = per_bucket.groupBy("_group").agg(
        *[F.max(f"_bmax_{n}").alias(f"_gmax_{n}") for n in names])
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = per_group.select(
        "_group", *[F.max(f"_gmax_{n}").over(earlier_groups).alias(f"_gbefore_{n}") for n in names])
    earlier_buckets = (Window.partitionBy("_group").orderBy("_bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    buckets_before = per_bucket.select(
        "_bucket", "_group",
        *[F.max(f"_bmax_{n}").over(earlier_buckets).alias(f"_sbefore_{n}") for n in names])
    before = buckets_before.join(groups_before, "_group", "left").select(
        "_bucket", *[F.greatest(f"_sbefore_{n}", f"_gbefore_{n}").alias(f"_before_{n}")
                     for n in names])
    earlier_times = (Window.partitionBy("_bucket").orderBy("_arr_us")
                     .rowsBetween(Window.unboundedPreceding, -1))
    per_time = (rows.groupBy("_bucket", "_arr_us").agg(*[F.max(f"_ev_{n}").alias(f"_tmax_{n}") for n in names])
                .select("_bucket", "_arr_us", *[F.max(f"_tmax_{n}").over(earlier_times).alias(f"_inside_{n}")
                                                for n in names]))
    seen = per_time.join(before, "_bucket", "left").drop("_bucket")
    joined = rows.join(seen, "_arr_us", "left")
    for n in names:
        joined = joined.withColumn(n, F.greatest(f"_before_{n}", f"_inside_{n}"))
    drop = ["_bucket", "_arr_us"] + [f"_{k}_{n}" for n in names for k in ("ev", "before", "inside")]
    return joined.drop(*drop)


def late_rows(df: DataFrame, event_col: str, arrival_col: str, tolerance_s: int,
              bucket_seconds: int = 1) -> DataFrame:
    """Rows whose event time is more than ``tolerance_s`` behind
    ``max_seen_time``; exactly ``tolerance_s`` behind is on time."""
    seen = with_max_seen(df, event_col, arrival_col, bucket_seconds)
    bound = F.col("max_seen_time") - F.make_dt_interval(secs=F.lit(tolerance_s))
    return seen.where(F.col(event_col) < bound)

"""Running values along the rows of a key, without one task per key.

A key's rows are cut into chunks of their order, such as hours.  Each chunk is
scanned on its own; one summary row per chunk carries on what came before.  A key
with a flood of rows is thus spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(rows: DataFrame, key: str, chunk: Column, order: Column, name: str, value: Column,
                 how: str = "max", inclusive: bool = False) -> DataFrame:
    """Add ``name``: ``value`` summed up over the key's rows before this one in
    ``order``, or, if ``inclusive``, over those up to it and any equal to it in order.

    ``how`` is ``max``, ``sum`` or ``last`` (the nearest row's value, even if null).
    ``chunk`` must never fall as ``order`` rises.  Without rows to sum up the result
    is null, for ``sum`` 0.
    """
    rows = rows.withColumns({"_chunk": chunk, "_order": order,
                             "_value": F.struct(value.alias("v")) if how == "last" else value})
    total = {"max": F.max, "sum": F.sum, "last": F.last}[how]
    whole = F.max_by("_value", "_order") if how == "last" else total("_value")
    inside = Window.partitionBy(key, "_chunk").orderBy("_order")
    inside = (inside.rangeBetween(Window.unboundedPreceding, Window.currentRow) if inclusive
              else inside.rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(key, "_chunk").agg(whole.alias("_whole"))
              .select(key, "_chunk", total("_whole").over(earlier).alias("_before")))
    near, far = F.col("_near"), F.col("_before")
    found = {"max": F.greatest(near, far), "last": F.coalesce(near, far)["v"],
             "sum": F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0))}[how]
    return (rows.withColumn("_near", total("_value").over(inside)).join(chunks, [key, "_chunk"])
            .withColumn(name, found).drop("_chunk", "_order", "_value", "_near", "_before"))


def with_stretches(rows: DataFrame, key: str, start: str, end: str, max_gap_s: float, *,
                   split_at_gap: bool = False) -> DataFrame:
    """Join a key's intervals into stretches with no gap longer than ``max_gap_s``
    (with ``split_at_gap``: no gap that long).

    Adds ``covered_until``, the latest end of the intervals before this one (null for
    the first), and ``stretch_start``.  Intervals may overlap; none ends before it starts.
    """
    hour, order = F.expr(f"unix_seconds({start}) div 3600"), F.struct(start, end)
    rows = with_running(rows, key, hour, order, "covered_until", F.col(end))
    limit = F.col("covered_until") + F.make_dt_interval(secs=F.lit(max_gap_s))
    begins = F.col(start) >= limit if split_at_gap else F.col(start) > limit
    return with_running(rows, key, hour, order, "stretch_start",
                        F.when(F.col("covered_until").isNull() | begins, F.col(start)), inclusive=True)

"""Event ordering and event equality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def order_by_time(df: DataFrame, time_col: str) -> DataFrame:
    """Ascending time, nulls first; ties in any order.

    A global sort: Spark range-partitions on sampled bounds, then sorts each
    range.  A hash of the whole row is the second sort key, so rows sharing
    one time value (a burst stamped with the same instant) are spread over
    several ranges instead of landing in one task."""
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.orderBy(F.asc_nulls_first(time_col), spread)


def dedupe_exact(df: DataFrame, keys: list[str], float_cols: list[str] = ()) -> DataFrame:
    """One row per distinct value of ``keys + float_cols``.

    Spark's grouping treats ``-0.0`` and ``0.0`` as one key, and all NaNs as
    one.  Floats here group by their exact text instead (``-0.0`` differs
    from ``0.0``; NaN still equals NaN) and are read back from it, so each
    distinct value keeps its sign.  The aggregate is partial on the map side,
    so many copies of one event cost one row per task.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    text_cols = [F.col(c).cast("string").alias(f"_txt_{c}") for c in float_cols]
    grouped = df.select(*keys, *text_cols).groupBy(*keys, *[f"_txt_{c}" for c in float_cols]).agg(
        F.count(F.lit(1)).alias("_n"))
    out = [F.col(k) for k in keys]
    for c in float_cols:
        dtype = schema[c] if isinstance(schema[c], (T.FloatType, T.DoubleType)) else T.DoubleType()
        out.append(F.col(f"_txt_{c}").cast(dtype).alias(c))
    return grouped.select(*out)

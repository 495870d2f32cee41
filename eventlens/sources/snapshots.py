"""Versioned table snapshots: a table is updated by writing a new snapshot
folder, never by overwriting the one being read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def _norm(path: str) -> str:
    return os.path.normpath(path.rstrip("/"))


def write_snapshot(df: DataFrame, output_path: str, *, read_from: list[str] = ()) -> str:
    """Write ``df`` as a complete Parquet snapshot at ``output_path``.

    Refuses to write over any input folder of the same job.  Rerunning the
    job with the same inputs rewrites the same snapshot, so a rerun after a
    failure converges on one result.
    """
    for src in read_from:
        s, o = _norm(src), _norm(output_path)
        if s == o or s.startswith(o + os.sep) or o.startswith(s + os.sep):
            raise ValueError(f"snapshot {output_path} would overlap its input {src}")
    df.write.mode("overwrite").parquet(output_path)
    return output_path

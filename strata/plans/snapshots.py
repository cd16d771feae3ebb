"""Snapshot maintenance: compaction of a dataset's latest snapshot into fewer sorted files."""

from __future__ import annotations

from pyspark.sql import functions as F

from .lake import Lake


def compact(lake: Lake, zone: str, dataset: str, target_files: int, sort_by: str | None = None) -> str:
    """Rewrite the latest snapshot as a new one of at most ``target_files`` files; return its path.

    With ``sort_by`` rows are range-partitioned on it and sorted inside each file, so files
    cover disjoint ranges. The new snapshot becomes the latest only once fully written;
    readers see the old one until then.
    """
    df = lake.read_latest(zone, dataset)
    if sort_by:
        out = df.repartitionByRange(target_files, F.col(sort_by).asc_nulls_first()).sortWithinPartitions(
            F.col(sort_by).asc_nulls_first()
        )
    else:
        out = df.repartition(target_files)
    return lake.write_snapshot(out, zone, dataset)

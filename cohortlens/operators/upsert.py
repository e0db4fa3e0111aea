"""Merging repeated and corrected export loads into the current version of each test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.workspace import checkpointed

# Keys of repeated rows are sent to every task up to this many, some 60 bytes each.
BROADCAST_KEYS = 4_000_000


def latest_versions(rows: DataFrame, key: str = "TestID", version: str = "ExportedAt", broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """One row per ``key``: the row with the latest ``version``, all columns unchanged.

    Rows equal in key and version are copies, so which of them is kept does not matter.
    Most tests are exported once. The keys of the others are found first, at once, from that column
    alone; only their rows are then shuffled and compared, and ``rows`` is read twice. Where
    there are more than ``broadcast_keys`` of them, all rows are shuffled. Merging an already
    merged table again changes nothing.
    """
    repeated = checkpointed(rows.groupBy(F.col(key).alias("_repeated")).count().where("count > 1").select("_repeated"))
    found = repeated.count()
    if found > broadcast_keys:
        return _latest(rows, key, version)
    if not found:
        return rows
    here = F.col(key).eqNullSafe(F.col("_repeated"))
    once = rows.join(F.broadcast(repeated), here, "left_anti")
    return once.unionByName(_latest(rows.join(F.broadcast(repeated), here, "left_semi"), key, version))


def _latest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """``max_by`` is a partial aggregate: a key loaded many times costs one row per task."""
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.col(version)).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in rows.columns])

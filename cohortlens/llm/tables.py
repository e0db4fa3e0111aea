"""Saved intermediate tables, and joins that broadcast only what has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.workspace import new_work_dir

#: A list of ids up to this many rows (8 bytes each, so 16 MB) may be sent to every executor.
BROADCAST_IDS = 2_000_000


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Readers start from files that every executor sees, so a lost executor never causes the
    work behind the table to be done again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_IDS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    ``df`` should be a saved table, so that counting it is cheap.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id isn't in the one-column table ``dropped``.

    Rows with a null id stay. The texts aren't shuffled while the list is small.
    """
    ids = saved(dropped.select(F.col(dropped.columns[0]).alias("_dropped")), "dropped")
    return docs.join(small(ids), docs[id_col] == F.col("_dropped"), "left_anti")

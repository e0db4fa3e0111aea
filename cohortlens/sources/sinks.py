"""CSV downloads and Parquet tables: writing results and reading them back by column name.

CSV files get a header row, 'NA' for NULL and doubled quotes inside quoted text; leading
and trailing spaces are kept (Spark trims them on write unless told not to). Reading back
binds columns by header name and casts each to its declared type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


# Files of a download have at most about this many rows: quoted text may hold line breaks, so a
# file is read as a whole by one task.
ROWS_PER_FILE = 1_000_000
# Partition values counted up to this many are broadcast when files are balanced.
BROADCAST_VALUES = 1_000_000


def balanced_by(df: DataFrame, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Repartition so each output folder is written by ceil(rows / rows_per_file) tasks.

    Without it every task writes a file into every folder it has rows for; hashing on the
    folder value alone would send a school holding a third of the rows to one task. Each
    value gets as many salt buckets as its size needs, rows are spread over them by a
    per-row id (stable when a task is retried over the same input), and the rows are
    shuffled by (value, bucket). The per-value counts are one small aggregation.
    """
    keys = list(partition_by)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))))
    # One summary row: how many folder values there are and how many buckets in all.
    values, total = sizes.agg(F.count(F.lit(1)), F.sum("_buckets")).first()
    small = F.broadcast(sizes) if values <= BROADCAST_VALUES else sizes
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    salted = df.join(small.drop("_rows"), keys, "left").withColumn(
        "_bucket", F.pmod(F.monotonically_increasing_id(), buckets)
    )
    spread_out = salted.repartition(int(min(total or 1, 100_000)), *[F.col(k) for k in keys], F.col("_bucket"))
    return spread_out.select(*df.columns)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> str:
    """Write ``df`` as a CSV folder (one folder per value of ``partition_by``) at a new ``path``.

    With ``compression`` "gzip" files end in .csv.gz and take about a tenth of the space.
    """
    if partition_by:
        df = balanced_by(df, partition_by, rows_per_file)
    writer = df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).options(maxRecordsPerFile=rows_per_file, compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` back into ``schema``'s columns and types.

    Every field is read as text by its header name, then cast; partition folder values are
    read as text too, so a school named '123' stays text before its cast.
    """
    data_fields = [f for f in schema.fields if f.name not in partition_by]
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in data_fields]
        + [T.StructField(p, T.StringType()) for p in partition_by]
    )
    raw = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(text_schema).csv(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet table at ``path``, which must not exist yet (nothing is replaced)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, which cuts the plan's lineage."""
    write_table(df, path)
    return spark.read.parquet(path)

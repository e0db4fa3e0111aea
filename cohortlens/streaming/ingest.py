"""Structured Streaming ingest of export files into the current export table.

Export files land in a folder in any order, late corrections included. The rows of each
micro-batch are appended to a Parquet table in a folder named by the batch id, and readers
take the latest ExportedAt of each TestID. A batch so writes only its own rows, without a
shuffle, and one that is written again after a failure adds copies, which readers drop.
The stream's checkpoint records which files are done, so a stopped stream resumes without
losing rows. Nothing is dropped for being late: there is no watermark, because a correction
weeks later must still replace its test.

Reports that follow the stream are recomputed from the current table after each batch, since district-wide
size gates can change any school's result when one row arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.upsert import latest_versions
from cohortlens.plans.district import District
from cohortlens.plans.jobs import DistrictJob, latest_run
from cohortlens.plans.workspace import checkpointed
from cohortlens.sources.export import EXPORT_SCHEMA, select_export
from cohortlens.sources.norms import Norms

BatchHook = Callable[[SparkSession, DataFrame, int], None]


def current_export(spark: SparkSession, table: str) -> DataFrame:
    """The current export table: one row per TestID, latest ExportedAt."""
    return latest_versions(select_export(spark.read.schema(EXPORT_SCHEMA).parquet(table)))


def append_batch(batch: DataFrame, table: str, number: int) -> None:
    """Add ``batch`` to ``table`` as batch ``number``."""
    rows = select_export(batch).withColumn("batch", F.lit(number))
    rows.write.mode("append").partitionBy("batch").parquet(table)


def upsert_batch(spark: SparkSession, batch: DataFrame, table: str, number: int) -> DataFrame:
    """Add ``batch`` to ``table`` as batch ``number``; returns the current table."""
    append_batch(batch, table, number)
    return current_export(spark, table)


def stream_exports(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    after_batch: BatchHook | None = None,
) -> None:
    """Process every export file now in ``source_dir`` into ``table`` and stop.

    The source is read with the declared export schema. ``after_batch(spark, current, n)``
    runs after batch ``n`` is written, for reports kept up to date with the stream.
    Calling this again later (same ``checkpoint``) picks up only files not yet processed.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)
        if after_batch is not None:
            after_batch(batch.sparkSession, current_export(batch.sparkSession, table), batch_id)

    query = (
        reader.load(source_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def report_after_batch(name: str, build: Callable[[District], DataFrame], norms: Norms, out_dir: str, unread: Sequence[str] = ()) -> BatchHook:
    """A batch hook that writes report ``name`` of the current export as a new run under ``out_dir``.

    Export columns that the report doesn't read may be given as ``unread``; they are not saved for it.
    """

    def hook(spark: SparkSession, current: DataFrame, number: int) -> None:
        # Scoring reads the table several times; its latest versions are found once.
        job = DistrictJob(spark, District(select_export(checkpointed(current.drop(*unread))), norms), out_dir)
        job.tables[name] = job.write(name, build(job.district))
        job.finish((name,))

    return hook


def current_report(spark: SparkSession, name: str, out_dir: str) -> DataFrame | None:
    """Report ``name`` of the newest run written by :func:`report_after_batch`, None before the first."""
    run = latest_run(spark, out_dir)
    return spark.read.parquet(f"{run}/{name}") if run else None

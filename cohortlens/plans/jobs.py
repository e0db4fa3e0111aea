"""Whole-district jobs: read an export, validate the lookups, write every table in one run.

Each row table is written as Parquet and read back by what follows from it, so reports are built
from the small cell aggregates of written tables and a lost executor doesn't recompute those.
Downloads are compressed CSV files: as plain text they would take most of a run's disk space.

A run writes into its own folder ``<out_dir>/run=<stamp>`` and finishes by writing its
``manifest`` (one row per output with its row count). The newest run with a manifest is
the district's current set of outputs (:func:`latest_run`), so a new export replaces the
previous outputs as a whole, and nothing written earlier is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators import cells, exports, reports, views
from cohortlens.plans.district import District
from cohortlens.plans.workspace import checkpointed
from cohortlens.sources.export import read_export
from cohortlens.sources.norms import LOOKUP_KEYS, Norms
from cohortlens.sources.sinks import write_csv, write_table, written

RUN_PREFIX = "run="
MANIFEST = "manifest"
REFRESH_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])

GROWTH_REPORTS = ("attainment_overall", "attainment_by_grade", "attainment_by_quartile", "quartile_shift", "quartile_transitions")
REFRESH_REPORTS = (
    "season_scores",
    "test_status",
    "student_growth",
    "exit_status",
    *GROWTH_REPORTS,
    "test_export",
)


def growth_reports(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """The five growth reports, all from one table of growth cells."""
    return {
        "attainment_overall": reports.attainment_overall(growth_cells, policy),
        "attainment_by_grade": reports.attainment_by_grade(growth_cells, policy),
        "attainment_by_quartile": reports.attainment_by_quartile(growth_cells, policy),
        "quartile_shift": reports.quartile_shift(growth_cells, policy),
        "quartile_transitions": reports.quartile_transitions(growth_cells, policy),
    }


class DistrictJob:
    """One run over an export: lookups validated first, each table written under ``out_dir``."""

    def __init__(self, spark: SparkSession, district: District, out_dir: str):
        self.spark = spark
        self.district = district
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        self.out_dir = f"{out_dir.rstrip('/')}/{RUN_PREFIX}{stamp}"
        self.tables: dict[str, DataFrame] = {}

    def finish(self, names: tuple[str, ...]) -> DataFrame:
        """Write the manifest (output, rows) that marks this run complete, and return it."""
        counts = [(name, self.tables[name].count()) for name in names]
        manifest = self.spark.createDataFrame(counts, REFRESH_SCHEMA)
        write_table(manifest.coalesce(1), self.path(MANIFEST))
        return self.spark.read.parquet(self.path(MANIFEST)).orderBy(F.col("report"))

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        export_path: str,
        status_path: str,
        growth_path: str,
        multipliers_path: str,
        out_dir: str,
        policy: Policy = DEFAULT_POLICY,
        lookups: tuple[str, ...] = tuple(LOOKUP_KEYS),
    ) -> DistrictJob:
        """A job that reads ``lookups``; an invalid one is refused before anything is written."""
        norms = Norms.load(spark, status_path, growth_path, multipliers_path)
        norms.require(*lookups)
        district = District(read_export(spark, export_path), norms, policy, (export_path,))
        return cls(spark, district, out_dir)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return written(self.spark, df, self.path(name))

    def _table(self, name: str, build) -> DataFrame:
        if name not in self.tables:
            self.tables[name] = self.write(name, build())
        return self.tables[name]

    def season_scores(self) -> DataFrame:
        return self._table("season_scores", lambda: self.district.season_scores)

    @property
    def scored(self) -> District:
        """The district with the written season scores."""
        if "scored" not in self.__dict__:
            d = self.district
            self.__dict__["scored"] = District(d.export, d.norms, d.policy, d.export_paths, self.season_scores())
        return self.__dict__["scored"]

    def test_status(self) -> DataFrame:
        return self._table("test_status", lambda: self.scored.test_status)

    def student_growth(self) -> DataFrame:
        return self._table("student_growth", lambda: self.scored.student_growth)

    def growth_cells(self) -> DataFrame:
        """Cells of the written, already gated growth rows, checkpointed for the five reports."""
        return checkpointed(cells.growth_cells(self.student_growth()))

    def status_cells(self) -> DataFrame:
        return checkpointed(cells.status_cells(self.test_status()))


def growth_report_job(
    spark: SparkSession,
    export_path: str,
    status_path: str,
    growth_path: str,
    multipliers_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Season scores, student growth and the five growth reports for every school.

    Returns the overall attainment table as written.
    """
    job = DistrictJob.start(spark, export_path, status_path, growth_path, multipliers_path, out_dir, policy)
    job.season_scores()
    job.student_growth()
    for name, df in growth_reports(job.growth_cells(), policy).items():
        job.tables[name] = job.write(name, df)
    job.finish(("season_scores", "student_growth", *GROWTH_REPORTS))
    return job.tables["attainment_overall"]


def exit_status_job(
    spark: SparkSession,
    export_path: str,
    status_path: str,
    growth_path: str,
    multipliers_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Test status and exit status for every school; returns the exit summary chart data."""
    job = DistrictJob.start(spark, export_path, status_path, growth_path, multipliers_path, out_dir, policy, ("status_norms",))
    job.tables["exit_status"] = job.write("exit_status", reports.exit_status(job.status_cells(), policy))
    job.finish(("test_status", "exit_status"))
    return views.exit_summary(job.tables["exit_status"])


def district_report_refresh(
    spark: SparkSession,
    export_path: str,
    status_path: str,
    growth_path: str,
    multipliers_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace every report table and download of a district from one export.

    Writes the row tables, the exit and growth reports, the test export (Parquet and CSV)
    and one growth CSV folder per school, as a new run under ``out_dir`` that supersedes earlier runs.
    Returns (report, rows) for each table, counted from what was written.
    """
    job = DistrictJob.start(spark, export_path, status_path, growth_path, multipliers_path, out_dir, policy)
    tables = {
        "season_scores": job.season_scores(),
        "test_status": job.test_status(),
        "student_growth": job.student_growth(),
    }
    tables["exit_status"] = job.write("exit_status", reports.exit_status(job.status_cells(), policy))
    for name, df in growth_reports(job.growth_cells(), policy).items():
        tables[name] = job.write(name, df)
    tables["test_export"] = job.write("test_export", exports.test_export(tables["test_status"]))
    write_csv(tables["test_export"], job.path("downloads/test_export"), compression="gzip")
    write_csv(tables["student_growth"], job.path("downloads/school_growth"), ["school"], compression="gzip")
    job.tables.update(tables)
    return job.finish(REFRESH_REPORTS)


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest complete run folder (one with a manifest) under ``out_dir``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    runs = [
        s.getPath().getName()
        for s in fs.listStatus(root)
        if s.isDirectory() and s.getPath().getName().startswith(RUN_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), f"{MANIFEST}/_SUCCESS"))
    ]
    return f"{out_dir.rstrip('/')}/{sorted(runs)[-1]}" if runs else None

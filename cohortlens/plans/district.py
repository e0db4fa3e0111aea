"""A district's scoring run: one export, validated norms and a policy, with every table derived lazily.

Row-level tables (season scores, test status, student growth) are plans over the export.
Reports never go back to row level: they read per-cell aggregates
(:mod:`cohortlens.operators.cells`). The ungated cells are computed once and
checkpointed to the session's shared checkpoint folder; the district size gates, the
gated cells and the row-level gates all read them, so any number of reports costs one
pass over the rows, and a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators import cells, exports, scores
from cohortlens.operators.gate import group_counts
from cohortlens.plans.workspace import checkpointed
from cohortlens.sources.export import read_export, spread
from cohortlens.sources.memo import remembered
from cohortlens.sources.norms import Norms

# At most this many season or growth-season labels share one gate grade and subject.
_PERIODS = 4


class District:
    """Scoring tables for one export; each property is a lazily planned DataFrame.

    ``season_scores`` may be given (for instance a table a job has already written), in
    which case test status and what follows from it are computed from it instead of from the
    export. Growth pairs whole export rows: ``records`` are those of
    :func:`cohortlens.operators.scores.score_records`, read from the export if not given.
    """

    def __init__(
        self,
        export: DataFrame,
        norms: Norms,
        policy: Policy = DEFAULT_POLICY,
        export_paths: tuple[str, ...] = (),
        season_scores: DataFrame | None = None,
        records: DataFrame | None = None,
    ):
        self._scanned = export
        self.export = spread(export)
        self.norms = norms
        self.policy = policy
        self.export_paths = export_paths
        self._given_scores = season_scores
        self._given_records = records

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        export_path: str,
        status_path: str,
        growth_path: str,
        multipliers_path: str,
        policy: Policy = DEFAULT_POLICY,
        fmt: str = "parquet",
    ) -> District:
        """Read an export; each lookup is read when first needed and refused if it has repeated or NULL keys."""
        norms = Norms.load(spark, status_path, growth_path, multipliers_path, fmt=fmt)
        return cls(read_export(spark, export_path, fmt=fmt), norms, policy, (export_path,))

    @cached_property
    def subjects(self) -> int:
        """Distinct subject texts in the export: one column scanned, a proven bound on gate groups."""

        def count() -> int:
            return self._scanned.select("Discipline").distinct().count()

        if not self.export_paths:
            return count()
        return remembered(self.export.sparkSession, "export-subjects", self.export_paths, count)

    @cached_property
    def gate_bound(self) -> int:
        """Upper bound on (grade, subject, season) gate groups: grades -1..max x periods x subjects."""
        return (self.policy.max_grade + 2) * _PERIODS * max(self.subjects, 1)

    @cached_property
    def by_district(self) -> District:
        """The same tables with schools of one name in two districts apart: ``school`` is a struct (district, school)."""
        extra = (F.col("DistrictName").alias("district"),)
        tables = scores.season_scores(self.export, self.norms, self.policy, extra), scores.score_records(self.export, self.policy, extra)
        apart = (rows.withColumn("school", F.struct("district", "school")).drop("district") for rows in tables)
        return District(self._scanned, self.norms, self.policy, self.export_paths, *apart)

    # Row-level tables.

    @cached_property
    def season_scores(self) -> DataFrame:
        if self._given_scores is not None:
            return self._given_scores
        return scores.season_scores(self.export, self.norms, self.policy)

    @cached_property
    def status_rows(self) -> DataFrame:
        """Season rows with the current grade, 'Prior Spring' and the quartile, before the gate."""
        return scores.status_rows(self.season_scores)

    @cached_property
    def test_status(self) -> DataFrame:
        gated = cells.apply_gate(self.status_rows, self.status_totals, scores.STATUS_GATE, self.gate_bound, self.policy)
        return gated.select(*scores.STATUS_COLUMNS)

    @cached_property
    def dated_test_status(self) -> DataFrame:
        """The gated scores of each export row side by side, with ``taken``, which tells the latest of a student's tests."""
        records = scores.score_records(self.export, self.policy, (scores.test_recency(),))
        passed = self.status_totals.groupBy("grade", "subject").agg(F.collect_set("season").alias("seasons"))
        return exports.dated_scores(cells.apply_gate(records, passed, ("grade", "subject"), self.gate_bound, self.policy), self.norms)

    def status_with(self, *extra: Column) -> DataFrame:
        """Test status with columns of the export row that each score comes from."""
        rows = scores.status_rows(scores.season_scores(self.export, self.norms, self.policy, extra))
        return cells.apply_gate(rows, self.status_totals, scores.STATUS_GATE, self.gate_bound, self.policy)

    @cached_property
    def growth_rows(self) -> DataFrame:
        """Student growth before the size gate."""
        records = scores.score_records(self.export, self.policy) if self._given_records is None else self._given_records
        return scores.growth_rows(records, self.norms)

    @cached_property
    def student_growth(self) -> DataFrame:
        """Gated growth rows. The ungated rows are checkpointed first, so the student pairing
        (a shuffle join) runs once for both the gate counts and the rows themselves."""
        if "raw_growth_cells" in self.__dict__:
            return self._gate_growth(self.growth_rows, self.growth_totals)
        rows = checkpointed(self.growth_rows)
        # Few groups are counted here, so next to nothing is shuffled for them.
        totals = group_counts(rows, scores.GROWTH_GATE, "n_tested").where(F.col("n_tested") >= self.policy.min_n)
        return self._gate_growth(rows, totals)

    @cached_property
    def own_record_growth_rows(self) -> DataFrame:
        return scores.own_record_growth_rows(self.export, self.norms, self.policy)

    @cached_property
    def student_growth_own_record(self) -> DataFrame:
        own_cells = checkpointed(cells.growth_cells(self.own_record_growth_rows))
        totals = cells.gate_totals(own_cells, scores.GROWTH_GATE, "rows", self.policy)
        return self._gate_growth(self.own_record_growth_rows, totals)

    def _gate_growth(self, rows: DataFrame, totals: DataFrame) -> DataFrame:
        gated = cells.apply_gate(rows, totals, scores.GROWTH_GATE, self.gate_bound, self.policy)
        return gated.select(*scores.GROWTH_COLUMNS)

    # Cells that every report reads.

    @cached_property
    def raw_status_cells(self) -> DataFrame:
        """Status counts per (subject, school, grade, season, quartile), before the gate."""
        return checkpointed(cells.status_cells(self.status_rows))

    @cached_property
    def status_totals(self) -> DataFrame:
        """Scores per passing (grade, subject, season) gate group, district-wide."""
        return cells.gate_totals(self.raw_status_cells, scores.STATUS_GATE, "n", self.policy)

    @cached_property
    def status_cells(self) -> DataFrame:
        """Gated status counts per (subject, school, grade, season, quartile)."""
        return cells.apply_gate(
            self.raw_status_cells, self.status_totals, scores.STATUS_GATE, self.gate_bound, self.policy
        )

    @cached_property
    def raw_growth_cells(self) -> DataFrame:
        """Growth counts and flag sums per (cohort, start_q, end_q, end_season), before the gate."""
        return checkpointed(cells.growth_cells(self.growth_rows))

    @cached_property
    def growth_totals(self) -> DataFrame:
        """Growth rows per passing (grade, subject, growth_season) gate group, district-wide."""
        return cells.gate_totals(self.raw_growth_cells, scores.GROWTH_GATE, "rows", self.policy)

    @cached_property
    def growth_cells(self) -> DataFrame:
        """Gated growth counts and flag sums per (cohort, start_q, end_q, end_season)."""
        return cells.apply_gate(
            self.raw_growth_cells, self.growth_totals, scores.GROWTH_GATE, self.gate_bound, self.policy
        )

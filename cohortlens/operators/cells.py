"""Per-cell aggregates that all reports are computed from.

A status cell is (subject, school, grade, season, quartile); a growth cell is a cohort
(subject, school, grade, growth_season) split by start quartile, end quartile and end
season. Each is one grouped aggregation over the row tables, so the map side combines
rows before anything is shuffled and a hot school or grade costs no more than a small one.
The district size gate is then applied to the cells: a gate group (grade, subject,
season) is a function of the cell key, so gating cells equals gating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.gate import bounded_broadcast, null_safe_join
from cohortlens.operators.scores import GROWTH_GATE, STATUS_GATE

STATUS_CELL = ("subject", "school", "grade", "season", "quartile")
COHORT = ("subject", "school", "grade", "growth_season")
GROWTH_CELL = (*COHORT, "start_q", "end_q", "end_season")

# Met-flag columns of student growth and the short names of their cell counts.
FLAGS = (("met_typical", "typical"), ("met_tiered", "tiered"), ("typ_not_tiered", "typnot"))


def gate_totals(cells: DataFrame, gate_keys, rows: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """District-wide row count (``n_tested``) of every gate group with at least ``min_n`` rows."""
    return (
        cells.groupBy(*gate_keys).agg(F.sum(rows).alias("n_tested")).where(F.col("n_tested") >= policy.min_n)
    )


def apply_gate(
    df: DataFrame, totals: DataFrame, gate_keys, group_bound: int | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep the rows (or cells) of ``df`` whose gate group is in ``totals``, adding ``n_tested``.

    ``totals`` has one row per gate group, at most ``group_bound`` of them, so it is
    broadcast and ``df`` is not shuffled.
    """
    return null_safe_join(df, bounded_broadcast(totals, group_bound, policy), gate_keys, "inner")


def gate_cells(
    cells: DataFrame, gate_keys, rows: str, group_bound: int | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep cells whose gate group holds at least ``min_n`` rows, adding ``n_tested``."""
    return apply_gate(cells, gate_totals(cells, gate_keys, rows, policy), gate_keys, group_bound, policy)


def status_cells(status_rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Status rows counted per cell (``n``), and per value of ``extra`` columns."""
    return status_rows.groupBy(*extra, *STATUS_CELL).agg(F.count(F.lit(1)).alias("n"))


def growth_cells(growth_rows: DataFrame) -> DataFrame:
    """Growth rows per cell: ``rows`` and, per flag, how many are known and how many are 1."""
    measures = [F.count(F.lit(1)).alias("rows")]
    for column, short in FLAGS:
        measures.append(F.count(F.col(column)).alias(f"{short}_known"))
        measures.append(F.count(F.when(F.col(column) == 1, 1)).alias(f"{short}_ones"))
    # Rows where both goals could be judged, and those of them that met at least one.
    judged = F.col("met_typical").isNotNull() & F.col("met_tiered").isNotNull()
    measures.append(F.count(F.when(judged, 1)).alias("judged"))
    measures.append(F.count(F.when(judged & ((F.col("met_typical") == 1) | (F.col("met_tiered") == 1)), 1)).alias("met_any"))
    return growth_rows.groupBy(*GROWTH_CELL).agg(*measures)

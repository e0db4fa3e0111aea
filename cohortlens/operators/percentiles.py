"""Growth percentiles: where a student's spring score stands among students who started alike.

For every whole percent, a line over the start scores has that share of a cohort's spring scores below it.
Scores are whole numbers, so a cohort is a table of counts per pair of scores, however many students it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.effects import _lowest
from cohortlens.operators.gate import bounded_broadcast, null_safe_join
from cohortlens.plans.workspace import checkpointed

COHORT = ("subject", "grade", "growth_season")


def quantile_line(start: np.ndarray, end: np.ndarray, n: np.ndarray, share: float, near: float = 1.0) -> tuple[float, float, float]:
    """Intercept and slope of the line that the scores miss least, and by how much they miss it.

    A score above the line misses by ``share`` of its distance, one below by the rest. For a given slope the
    best intercept is a quantile, and what is left has one low point over the slopes; it is looked for
    from the slope ``near`` on.
    """
    middle = start.mean()
    wanted = share * n.sum()

    def best(slope: float) -> tuple[float, float]:
        rest = end - slope * (start - middle)
        order = np.argsort(rest)
        level = rest[order[min(int(np.searchsorted(np.cumsum(n[order]), wanted)), len(n) - 1)]]
        over = rest - level
        return level, float((n * np.where(over >= 0, share * over, (share - 1) * over)).sum())

    low, high, step = near, near, 0.02
    while best(low - step)[1] < best(low)[1]:
        low, step = low - step, 2 * step
    reach, step = low - step, 0.02
    while best(high + step)[1] < best(high)[1]:
        high, step = high + step, 2 * step
    slope = _lowest(lambda x: best(x)[1], reach, high + step)
    level, miss = best(slope)
    return level - slope * middle, slope, miss


def percentile_lines(growth: DataFrame) -> DataFrame:
    """The 99 lines of every cohort (subject, grade, growth season) over all schools."""
    known = growth.where("start_rit is not null and end_rit is not null")
    counts = known.groupBy(*COHORT, "start_rit", "end_rit").agg(F.count("*").alias("n"))

    def lines(cells: pd.DataFrame) -> pd.DataFrame:
        # Several lines can miss the scores equally little; which one is found depends on the order.
        cells = cells.sort_values(["start_rit", "end_rit"])
        start, end, n = (cells[c].to_numpy(float) for c in ("start_rit", "end_rit", "n"))
        cohort, slope, found = [cells[c].iloc[0] for c in COHORT], 1.0, []
        for p in range(1, 100):
            intercept, slope, miss = quantile_line(start, end, n, p / 100, slope)
            found.append((*cohort, p, int(n.sum()), intercept, slope, miss))
        return pd.DataFrame(found, columns=[*COHORT, "p", "n", "intercept", "slope", "total_miss"])

    schema = "subject string, grade int, growth_season string, p int, n long, intercept double, slope double, total_miss double"
    return counts.groupBy(*COHORT).applyInPandas(lines, schema)


def with_growth_percentile(growth: DataFrame, lines: DataFrame) -> DataFrame:
    """Growth rows with ``growth_percentile``, the number of their cohort's lines below the spring score."""
    by_cohort = lines.groupBy(*COHORT).agg(F.collect_list(F.struct("intercept", "slope")).alias("lines"))
    below = F.filter("lines", lambda x: x["intercept"] + x["slope"] * F.col("start_rit") < F.col("end_rit"))
    # Lines are compared once for each pair of scores, not for each student.
    pair = (*COHORT, "start_rit", "end_rit")
    pairs = growth.where("start_rit is not null and end_rit is not null").select(*pair).distinct()
    ranks = checkpointed(null_safe_join(pairs, by_cohort, COHORT, "left").select(*pair, F.size(below).alias("growth_percentile")))
    return null_safe_join(growth, bounded_broadcast(ranks, ranks.count()), pair, "left")

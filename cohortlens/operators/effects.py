"""How far a school's students outgrow the typical goal, fair to small schools.

A small school's mean gain is mostly chance. So a gain counts as the subject's mean, an effect of the
school and a remainder of the student, and the school's effect is estimated as the part of its mean that
is more than chance. The likelihood depends on the gains only through each school's count and mean, and
schools of one size weigh alike, so it is computed from sums per school size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.gate import null_safe_join
from cohortlens.operators.reports import overall_rule


def _lowest(f: Callable[[float], float], a: float, b: float) -> float:
    """Where a function with one low point between ``a`` and ``b`` has it."""
    part = (5**0.5 - 1) / 2
    x, y = b - part * (b - a), a + part * (b - a)
    fx, fy = f(x), f(y)
    while b - a > 1e-9 * max(1.0, abs(a)):
        if fx <= fy:
            b, y, fy = y, x, fx
            x = b - part * (b - a)
            fx = f(x)
        else:
            a, x, fx = x, y, fy
            y = a + part * (b - a)
            fy = f(y)
    return (a + b) / 2


def fit_variances(n: np.ndarray, schools: np.ndarray, means: np.ndarray, squares: np.ndarray, within: float) -> tuple[float, float, float]:
    """Mean, variance between schools and variance within them that make the gains most likely.

    Per school size ``n``: the number of schools and the sums of their mean gains and of these squared.
    ``within`` sums the squared distances of all gains from their school's mean.
    """
    total = float((n * schools).sum())

    def parts(ratio: float) -> tuple[float, float]:
        weight = n / (1 + n * ratio)
        mean = (weight * means).sum() / (weight * schools).sum()
        return mean, max((within + (weight * (squares - 2 * mean * means + schools * mean**2)).sum()) / total, 1e-12)

    def unlikely(ratio: float) -> float:
        return total * np.log(parts(ratio)[1]) + (schools * np.log1p(n * ratio)).sum()

    grid = np.linspace(-18, 14, 129)
    best = int(np.argmin([unlikely(np.exp(x)) for x in grid]))
    ratio = np.exp(_lowest(lambda x: unlikely(np.exp(x)), grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]))
    ratio = ratio if unlikely(ratio) < unlikely(0.0) - 1e-9 else 0.0
    mean, remainder = parts(ratio)
    return mean, ratio * remainder, remainder


def school_effects(growth: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each school's growth beyond the typical goal, drawn towards the mean the more the fewer students it has.

    ``growth`` are growth rows whose ``school`` has district and school. effect_sd says how sure the effect
    is. Schools with fewer than ``min_n`` rows help to fit the variances and aren't shown.
    """
    gains = growth.where(overall_rule(policy)).select("subject", "school", (F.col("growth") - F.col("typical_goal")).alias("gain")).where("gain is not null")
    schools = gains.groupBy("subject", "school").agg(F.count("*").alias("n"), F.avg("gain").alias("mean_gain"), (F.var_pop("gain") * F.count("*")).alias("within"))
    sizes = schools.groupBy("subject", "n").agg(
        F.count("*").alias("schools"), F.sum("mean_gain").alias("means"), F.sum(F.col("mean_gain") * F.col("mean_gain")).alias("squares"), F.sum("within").alias("within")
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = fit_variances(*(rows[c].to_numpy(float) for c in ("n", "schools", "means", "squares")), rows["within"].sum())
        return pd.DataFrame([(rows["subject"].iloc[0], *found)], columns=["subject", "mean", "between", "remainder"])

    fitted = sizes.groupBy("subject").applyInPandas(fit, "subject string, mean double, between double, remainder double")
    shown = null_safe_join(schools.where(F.col("n") >= policy.min_n), fitted, ["subject"])
    weight = F.col("n") * F.col("between") / (F.col("n") * F.col("between") + F.col("remainder"))
    return shown.select(
        "school.district",
        "school.school",
        "subject",
        "n",
        "mean_gain",
        (weight * (F.col("mean_gain") - F.col("mean"))).alias("effect"),
        F.sqrt(F.col("between") * (1 - weight)).alias("effect_sd"),
    )

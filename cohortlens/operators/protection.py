"""Growth counts with totals in which small groups are hidden and can't be worked out.

Hiding a small count isn't enough: its school's total less the other grades gives it away. Each hidden
count links its school to its grade, with "all schools" and "all grades" as a school and a grade of their
own. A count follows from the shown ones exactly if it is the only link between two parts of that graph.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.gate import null_safe_join
from cohortlens.operators.reports import overall_rule

#: Stands for "all grades"; real grades are 0 or more.
ALL = -1


def _exposed(schools: list[tuple[frozenset, frozenset]]) -> bool:
    """Whether a small count follows from the rest, given each school's hidden grades and small ones."""
    for k, (hidden, small) in enumerate(schools):
        part = {g: g for own, _ in schools for g in own}

        def find(g: int) -> int:
            while part[g] != g:
                g = part[g]
            return g

        for j, (own, _) in enumerate(schools):
            if j != k:
                first, *rest = map(find, own) if own else (ALL,)
                for g in rest:
                    part[find(g)] = find(first)
        ends = Counter(map(find, hidden))
        if any(ends[find(g)] == 1 for g in small):
            return True
    return False


def hidden_totals(schools: Counter, totals: dict[int, int], min_n: int) -> set[int]:
    """The grades whose total over all schools has to be hidden, ``ALL`` for that over all grades, too.

    ``schools`` counts the schools by their hidden grades and the small ones among these. Schools that hide
    the same two or more grades protect each other, so two of a kind stand for all.
    """
    rows = [kind for kind, n in schools.items() for _ in range(min(n, 2))]
    small = frozenset(g for g, n in totals.items() if n < min_n)
    hidden = set(totals)
    for grade in sorted(totals, key=lambda g: (-totals[g], g)):
        if grade not in small and not _exposed([*rows, (frozenset(hidden - {grade}), small)]):
            hidden.remove(grade)
    return hidden


def protected_growth(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Growth rows and those that met the tiered goal, per school and grade with all totals.

    Counts under ``min_n`` are hidden (NULL). A school with one small count hides its next larger one, too,
    and totals over all schools are hidden where nothing else protects a small count; showing any of them
    would give one away.
    """
    counts = growth_cells.where(overall_rule(policy)).groupBy("subject", "school", "grade").agg(F.sum("rows").alias("n"), F.sum("tiered_ones").alias("met"))
    per_school = counts.groupBy("subject", "school").agg(
        F.collect_list(F.struct("n", "grade", "met")).alias("grades"), F.struct(F.sum("n").alias("n"), F.lit(ALL).alias("grade"), F.sum("met").alias("met")).alias("total")
    )
    rows = per_school.select("subject", "school", F.concat("grades", F.array("total")).alias("counts"))
    small = F.filter("counts", lambda c: c["n"] < policy.min_n)
    partner = F.array_min(F.filter("counts", lambda c: c["n"] >= policy.min_n))
    rows = rows.withColumn("small", F.array_sort(F.transform(small, lambda c: c["grade"])))
    hidden = F.when(F.size("small") == 1, F.array_sort(F.array_append("small", partner["grade"]))).otherwise(F.col("small"))
    rows = rows.withColumn("hidden", hidden)

    kinds = rows.where("size(hidden) > 0").groupBy("subject", "hidden", "small").agg(F.count("*").alias("n")).withColumn("total", F.lit(False))
    totals = rows.select("subject", F.inline("counts")).groupBy("subject", "grade").agg(F.sum("n").alias("n"), F.sum("met").alias("met"))
    both = kinds.union(totals.select("subject", F.array("grade"), F.array().cast("array<int>"), "n", F.lit(True)))

    def chosen(found: pd.DataFrame) -> pd.DataFrame:
        schools, sums = Counter(), {}
        for row in found.itertuples():
            if row.total:
                sums[int(row.hidden[0])] = row.n
            else:
                schools[frozenset(map(int, row.hidden)), frozenset(map(int, row.small))] += row.n
        return pd.DataFrame([(found["subject"].iloc[0], g) for g in hidden_totals(schools, sums, policy.min_n)], columns=["subject", "grade"])

    hidden_grades = both.groupBy("subject").applyInPandas(chosen, "subject string, grade int").withColumn("hide", F.lit(True))
    totals = null_safe_join(totals, hidden_grades, ["subject", "grade"], "left")
    totals = totals.select("subject", F.lit(None).cast("string").alias("school"), "grade", "n", "met", F.coalesce("hide", F.lit(False)).alias("hide"))
    own = rows.select("subject", "school", "hidden", F.inline("counts"))
    own = own.select("subject", "school", "grade", "n", "met", F.array_contains("hidden", F.col("grade")).alias("hide"))
    return own.union(totals).select(
        "subject", "school", F.when(F.col("grade") != ALL, F.col("grade")).alias("grade"), *(F.when(~F.col("hide"), F.col(c)).alias(c) for c in ("n", "met"))
    )

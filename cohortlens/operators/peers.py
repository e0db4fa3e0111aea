"""Schools whose students started alike, for a fair comparison of their results.

A school's profile holds the shares of its students per starting quartile in two subjects. To find the
nearest profiles without comparing all schools, profiles are dealt to cells around a sample of them, and
each school is compared with the members of the cells nearest to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy
from cohortlens.operators.outlook import SUCCESS_SUBJECTS
from cohortlens.operators.reports import overall_rule
from cohortlens.plans.workspace import checkpointed

#: Schools in a cell on average, cells at most, and nearest cells in which a school looks for its peers.
CELL, MOST_CELLS, NEAREST_CELLS = 2000, 4096, 12


def starting_profiles(growth_cells: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per school the shares of its starting quartiles in mathematics and reading, and its tiered attainment.

    Schools with fewer than ``min_n`` students with a known starting quartile in either subject are left out.
    """
    kept = growth_cells.where(overall_rule(policy) & F.col("start_q").isNotNull() & F.col("subject").isin([s for _, s in SUCCESS_SUBJECTS]))

    def rows(subject: str, *quartiles: int):
        return F.sum(F.when((F.col("subject") == subject) & F.col("start_q").isin(*quartiles), F.col("rows")).otherwise(0))

    sizes = {short: rows(subject, 1, 2, 3, 4) for short, subject in SUCCESS_SUBJECTS}
    shares = [F.try_divide(rows(subject, k), sizes[short]) for short, subject in SUCCESS_SUBJECTS for k in (1, 2, 3, 4)]
    found = kept.groupBy("school").agg(
        F.array(*shares).alias("profile"), F.try_divide(F.sum("tiered_ones"), F.sum("tiered_known")).alias("met_tiered"), F.least(*sizes.values()).alias("fewest")
    )
    return found.where(F.col("fewest") >= policy.min_n).drop("fewest")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


def nearest_profiles(profiles: DataFrame, k: int = 10, cell: int = CELL) -> DataFrame:
    """The ``k`` nearest other profiles of each (``id``, ``profile``): id, rank, peer, distance.

    With up to ``cell`` profiles the result is exact. With more, each is compared with those in the
    NEAREST_CELLS cells nearest to it; distances are exact always. Large cells are dealt over several tasks.
    """
    profiles = checkpointed(profiles.select("id", "profile"))
    cells = min(-(-profiles.count() // cell), MOST_CELLS)
    if not cells:
        return profiles.select("id", F.lit(1).alias("rank"), F.col("id").alias("peer"), F.lit(0.0).alias("distance"))
    sample = profiles.orderBy(F.xxhash64("id"), "id").limit(cells).collect()
    centres = np.array([r.profile for r in sample])

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch[a : a + 500]
                order = _distances(np.stack(part["profile"]), centres).argsort(1, kind="stable")[:, :NEAREST_CELLS]
                yield part.assign(cells=list(order))

    kind = profiles.schema["id"].dataType.simpleString()
    placed = checkpointed(profiles.mapInPandas(near, f"id {kind}, profile array<double>, cells array<int>"))
    members = placed.withColumn("cell", F.col("cells")[0])
    parts = members.groupBy("cell").agg(F.ceil(F.count("*") / (4 * cell)).alias("parts"))
    members = members.join(parts, "cell").select(F.col("id").alias("peer"), F.col("profile").alias("there"), "cell", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    asking = placed.select("id", "profile", F.explode("cells").alias("cell")).join(parts, "cell")
    asking = asking.select("id", "profile", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def search(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(own):
            there, names = np.stack(own["there"]), own["peer"].to_numpy()
            for a in range(0, len(queries), 200):
                part = queries[a : a + 200]
                distance = _distances(np.stack(part["profile"]), there)
                # One more than wanted, since a school finds itself, too.
                for name, row in zip(part["id"], distance, strict=True):
                    best = np.argsort(row, kind="stable")[: k + 1] if len(row) <= k + 1 else np.argpartition(row, k)[: k + 1]
                    chosen = [j for j in best if names[j] != name]
                    found += [(name, names[j], row[j]) for j in sorted(chosen, key=lambda j: row[j])[:k]]
        return pd.DataFrame(found, columns=["id", "peer", "distance"])

    pairs = asking.groupBy("cell", "part").cogroup(members.groupBy("cell", "part")).applyInPandas(search, f"id {kind}, peer {kind}, distance double")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("distance", "peer")))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "peer", "distance")


def similar_schools(growth_cells: DataFrame, k: int = 10, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each school the ``k`` with the most similar starting profiles, and both schools' tiered attainment.

    ``growth_cells`` tell schools apart by district and school.
    """
    number = F.to_json("school")
    profiles = checkpointed(starting_profiles(growth_cells, policy).withColumn("id", number))
    near = nearest_profiles(profiles, k)
    own = profiles.select("id", "school", "met_tiered")
    peers = profiles.select(F.col("id").alias("peer"), F.col("school").alias("peer_school"), F.col("met_tiered").alias("peer_met_tiered"))
    return near.join(own, "id").join(peers, "peer").select(
        "school.district",
        "school.school",
        "rank",
        F.col("peer_school.district").alias("peer_district"),
        F.col("peer_school.school").alias("peer_school"),
        "distance",
        "met_tiered",
        "peer_met_tiered",
    )

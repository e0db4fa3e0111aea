"""Similar schools against all pairs of profiles."""

from __future__ import annotations

import numpy as np
import pytest

import support
from cohortlens.operators.peers import nearest_profiles
from cohortlens.operators.reports_sql import OVERALL_RULE_SQL
from cohortlens.operators.scores_sql import STUDENT_GROWTH_SQL
from cohortlens.plans import queries as q

PROFILES_SQL = f"""
WITH named AS (SELECT * REPLACE (DistrictName || chr(31) || SchoolName AS SchoolName) FROM assessment_export),
g AS (SELECT * FROM ({STUDENT_GROWTH_SQL.replace("FROM assessment_export", "FROM named")}) x
      WHERE {OVERALL_RULE_SQL} AND start_q IS NOT NULL AND subject IN ('Mathematics', 'Reading'))
SELECT school, avg(CAST(met_tiered = 1 AS INTEGER)) AS met,
       {", ".join(f"avg(CAST(start_q = {k} AS INTEGER)) FILTER (WHERE subject = '{s}')" for s in ("Mathematics", "Reading") for k in (1, 2, 3, 4))}
FROM g GROUP BY school
HAVING count(*) FILTER (WHERE subject = 'Mathematics') >= 15 AND count(*) FILTER (WHERE subject = 'Reading') >= 15
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_schools(spark, scale):
    folder = support.data_dir(scale)
    schools = {tuple(r[0].split(chr(31))): (r[1], np.array(r[2:])) for r in support.duck_rows(PROFILES_SQL, folder)[1]}
    found: dict = {}
    for r in q.similar_schools(spark, folder).collect():
        me, peer = (r.district, r.school), (r.peer_district, r.peer_school)
        assert r.distance == pytest.approx(np.linalg.norm(schools[me][1] - schools[peer][1]), abs=1e-9)
        assert (r.met_tiered, r.peer_met_tiered) == pytest.approx((schools[me][0], schools[peer][0]))
        found.setdefault(me, {})[r.rank] = (peer, r.distance)
    assert set(found) == set(schools) and len(schools) > 5
    for me, peers in found.items():
        nearest = sorted(np.linalg.norm(schools[me][1] - p) for other, (_, p) in schools.items() if other != me)[:10]
        assert [d for _, (_, d) in sorted(peers.items())] == pytest.approx(nearest, abs=1e-9)
        assert len({p for p, _ in peers.values()}) == len(nearest)


def test_most_of_the_nearest_are_found_among_many(spark):
    rnd = np.random.default_rng(5)
    profiles = np.concatenate([rnd.dirichlet([2, 3, 3, 2], 6000), rnd.dirichlet([2, 3, 3, 2], 6000)], axis=1)
    profiles[5000:] = profiles[5000]  # equal ones fill a cell
    profiles[5500:] = np.concatenate([rnd.dirichlet([9, 3, 3, 2], 500), rnd.dirichlet([2, 3, 3, 9], 500)], axis=1)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(profiles)], "id long, profile array<double>")
    rows = nearest_profiles(table, cell=150).collect()
    assert len(rows) == 60_000 and all(r.id != r.peer for r in rows)
    tenth = {i: np.partition(np.linalg.norm(profiles - profiles[i], axis=1), 10)[10] for i in range(0, 6000, 7)}
    near = [r.distance <= tenth[r.id] + 1e-12 for r in rows if r.id in tenth]
    assert np.mean(near) >= 0.9

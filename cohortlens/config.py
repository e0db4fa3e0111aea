"""Scoring policy: the fixed rules that decide which tests count and how groups are reported."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Rules shared by every scoring and reporting operator.

    test_type
        Only export rows whose TestType equals this text exactly carry growth goals.
    max_grade
        Rows whose grade, as read, exceeds this are dropped (high school is not scored).
    min_n
        Size gate: groups with fewer rows are not reported.
    fall_growth_grades, spring_growth_grades
        The overall growth page measures these grades over fall-to-spring and
        spring-to-spring growth respectively.
    broadcast_max_rows
        A lookup or group table is broadcast to every task only when its row count is
        known to be at most this; otherwise the join is left to a shuffle.
    """

    test_type: str = "Survey With Goals"
    max_grade: int = 8
    min_n: int = 15
    fall_growth_grades: tuple[int, ...] = (0, 1, 2, 5)
    spring_growth_grades: tuple[int, ...] = (3, 4, 6, 7, 8)
    broadcast_max_rows: int = 2_000_000


DEFAULT_POLICY = Policy()

# Season and growth-season labels used in every output table.
FALL = "Fall"
WINTER = "Winter"
SPRING = "Spring"
PRIOR_SPRING = "Prior Spring"
FALL_TO_SPRING = "Fall-to-Spring"
SPRING_TO_SPRING = "Spring-to-Spring"

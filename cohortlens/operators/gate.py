"""Joins with a size check and the small-group size gate.

Scoring joins big row tables to small tables: lookups, and per-group counts. A small
side is broadcast only when its row count is known to fit (``bound``); without a known
bound Spark's shuffle join does the work, so nothing unbounded is ever sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_POLICY, Policy


def bounded_broadcast(df: DataFrame, bound: int | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound is within the policy limit."""
    if bound is not None and bound <= policy.broadcast_max_rows:
        return F.broadcast(df)
    return df


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named ``keys`` where NULL matches NULL, keeping the left key columns.

    Spark turns null-safe equality into ordinary hash keys, so this still plans as a
    broadcast hash join or a sort-merge join.
    """
    keys = list(keys)
    prefix = "_r_"
    renamed = right.select(
        *[F.col(k).alias(prefix + k) for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    condition = _all([F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys])
    return left.join(renamed, condition, how).drop(*[prefix + k for k in keys])


def hashed_null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", also: Column | None = None) -> DataFrame:
    """:func:`null_safe_join` that shuffles and sorts on one 64-bit hash of ``keys``.

    Long text keys (school names, student ids) make a sort on the full key slow; both sides
    are instead partitioned and sorted by ``xxhash64(keys)``, and exact NULL-safe equality
    of every key is checked on the hash matches, so hash collisions never pair rows. Pairs must
    also meet the condition ``also``. Both sides are laid out alike: where they have the same
    values, Spark shuffles them once and reads them twice.
    """
    keys = list(keys)
    prefix = "_r_"
    # A NULL is skipped by the hash, so each key's NULL flag goes in first: keys with NULLs
    # in different places then hash apart instead of landing in one partition.
    digest = F.xxhash64(*[c for k in keys for c in (F.col(k).isNull(), F.col(k))])
    hashed = left.select(digest.alias("_key_hash"), *keys, *[F.col(c) for c in left.columns if c not in keys])
    renamed = right.select(
        digest.alias(prefix + "_key_hash"),
        *[F.col(k).alias(prefix + k) for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    exact = [F.coalesce(F.col(k) == F.col(prefix + k), F.col(k).isNull() & F.col(prefix + k).isNull()) for k in keys]
    condition = _all([F.col("_key_hash") == F.col(prefix + "_key_hash"), *exact, *([] if also is None else [also])])
    return hashed.join(renamed, condition, how).drop("_key_hash", prefix + "_key_hash", *[prefix + k for k in keys])


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group (NULL keys are their own group); a partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def size_gate(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str,
    group_bound: int | None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Keep rows whose group over ``keys`` has at least ``policy.min_n`` rows.

    The group sizes are counted with an aggregation and joined back, not computed with a
    window: a window would send every row of a group to one task, and gate groups are
    few and large. ``group_bound`` is a proven upper bound on the number of groups.
    """
    counts = group_counts(df, keys, count_name).where(F.col(count_name) >= policy.min_n)
    return null_safe_join(df, bounded_broadcast(counts, group_bound, policy), keys, "inner")

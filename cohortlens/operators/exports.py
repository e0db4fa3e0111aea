"""Student-level downloads: the long per-test table and the wide per-student summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import FALL, PRIOR_SPRING, SPRING, WINTER
from cohortlens.operators.scores import status_lookup
from cohortlens.sources.norms import Norms

TEST_EXPORT_COLUMNS = (
    "school",
    "grade",
    "subject",
    "student_id",
    "first_name",
    "last_name",
    "season",
    "rit",
    "npr",
    "quartile",
)
SUMMARY_KEY = ("school", "grade", "subject", "student_id", "first_name", "last_name")
SUMMARY_COLUMNS = (*SUMMARY_KEY, "ps_rit", "ps_npr", "f_rit", "f_npr", "s_rit", "s_npr")
# Summary column prefix of each season shown side by side.
SUMMARY_SEASONS = (("ps", PRIOR_SPRING), ("f", FALL), ("s", SPRING))


def test_export(test_status: DataFrame) -> DataFrame:
    """Every gated season score with names, percentile and quartile; repeats kept."""
    return test_status.select(*TEST_EXPORT_COLUMNS)


def dated_scores(records: DataFrame, norms: Norms) -> DataFrame:
    """Each record with the scores and percentiles that the summary shows side by side, and ``taken``.

    ``records`` are those of :func:`cohortlens.operators.scores.score_records` with ``taken`` (see
    :func:`cohortlens.operators.scores.test_recency`) and ``seasons``, those that passed the gate. A score
    of another season is NULL; a record without any score that passed is left out.
    """
    scores = {FALL: "fall", WINTER: "winter", SPRING: "spring", PRIOR_SPRING: "prior"}
    gated = {score: F.when(F.array_contains("seasons", season), F.col(score)) for season, score in scores.items()}
    rows = records.withColumns(gated).where(F.coalesce(*scores.values()).isNotNull())
    lookup = status_lookup(norms)
    for prefix, season in SUMMARY_SEASONS:
        prior = season == PRIOR_SPRING
        own = lookup.where(F.col("season") == (SPRING if prior else season))
        own = own.select(*(F.col(c).alias(f"_{c}") for c in ("grade", "subject", "rit")), F.col("npr").alias(f"{prefix}_npr"))
        # Last spring's scores are looked up in last year's norms.
        same = (F.col("grade") - int(prior) == F.col("_grade")) & (F.col("subject") == F.col("_subject")) & (F.col(scores[season]) == F.col("_rit"))
        rows = rows.join(own, same, "left").drop("_grade", "_subject", "_rit").withColumnRenamed(scores[season], f"{prefix}_rit")
    return rows.select(*SUMMARY_COLUMNS, "taken")


def student_summary(dated: DataFrame) -> DataFrame:
    """One row per student record with prior-spring, fall and spring score and percentile.

    Winter and quartiles are left out; a season the gate removed is NULL. ``dated`` are the rows of
    :func:`dated_scores`: of several for one season the one of the latest test counts, score and
    percentile together. Hardly any key has many rows, so they are dealt out before they are compared:
    sorting whole splits of the export by key first would fill the memory and save nothing.
    """
    latest = [
        F.max(F.when(F.col(f"{prefix}_rit").isNotNull(), F.struct("taken", F.col(f"{prefix}_rit").alias("rit"), F.col(f"{prefix}_npr").alias("npr")))).alias(prefix)
        for prefix, _ in SUMMARY_SEASONS
    ]
    wide = dated.repartition(*SUMMARY_KEY).groupBy(*SUMMARY_KEY).agg(*latest)
    values = [F.col(f"{prefix}.{value}").alias(f"{prefix}_{value}") for prefix, _ in SUMMARY_SEASONS for value in ("rit", "npr")]
    return wide.select(*SUMMARY_KEY, *values)

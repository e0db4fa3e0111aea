"""The three lookups that score an export, validated before any scoring that reads them.

* status norms: national percentile rank of a score, by grade, subject and season;
* growth norms: typical growth goal of a start score, by subject, grade and season pair;
* multipliers: tiered-goal factor by grade and starting quartile.

Each lookup must have unique, non-NULL keys, because scoring joins on them: a repeated
key would silently multiply rows. Validation also yields each lookup's row count,
which is the proven size bound that lets scoring broadcast it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.memo import remembered

# Key and value columns of each lookup, in the order they are stored.
LOOKUP_KEYS = {
    "status_norms": ("Grade", "Subject", "RIT", "Season"),
    "growth_norms": ("Subject", "Grade", "Start_Season", "End_Season", "RIT"),
    "multipliers": ("Grade", "Start_Q"),
}
LOOKUP_TYPES = {
    "status_norms": {"Grade": "int", "Subject": "string", "RIT": "int", "Season": "string", "NPR": "int"},
    "growth_norms": {
        "Subject": "string",
        "Grade": "int",
        "Start_Season": "string",
        "End_Season": "string",
        "RIT": "int",
        "Growth_Goal": "double",
    },
    "multipliers": {"Grade": "int", "Start_Q": "int", "multiplier": "double"},
}

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("lookup", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("repeated_keys", T.LongType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


class InvalidLookupError(ValueError):
    """A lookup has a repeated or NULL key and must not be used for scoring."""


def typed_lookup(df: DataFrame, name: str) -> DataFrame:
    """Select a lookup's columns by name with their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in LOOKUP_TYPES[name].items()])


def lookup_check(df: DataFrame, name: str) -> DataFrame:
    """One row: the lookup's row count, repeated key values and rows with a NULL key.

    Grouping by the key is a partial aggregation, so the check costs one small shuffle.
    """
    keys = list(LOOKUP_KEYS[name])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(name).alias("lookup"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.when(F.col("n") > 1, 1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    ).withColumn("valid", (F.col("repeated_keys") == 0) & (F.col("null_keys") == 0))


class Norms:
    """The three lookups, each read and checked when it is first needed.

    So a report that needs only percentiles runs without growth norms. ``rows`` and ``checks``
    hold the row counts and the check results of the lookups read so far.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        check: Callable[[dict[str, DataFrame]], list[tuple]],
        validate: bool = True,
    ):
        self._read, self._check, self._validate = read, check, validate
        self._frames: dict[str, DataFrame] = {}
        self.rows: dict[str, int] = {}
        self.checks: list[tuple] = []

    def require(self, *names: str) -> None:
        """Read the named lookups and, unless told otherwise, refuse invalid ones; one job for all."""
        frames = {name: typed_lookup(self._read(name), name) for name in names if name not in self._frames}
        if not frames:
            return
        checks = self._check(frames)
        bad = [c for c in checks if not c[4]]
        if bad and self._validate:
            detail = "; ".join(f"{c[0]}: {c[2]} repeated keys, {c[3]} rows with a NULL key" for c in bad)
            raise InvalidLookupError(f"lookup refused: {detail}")
        self.checks += checks
        self.rows |= {c[0]: c[1] for c in checks}
        self._frames |= frames

    def _lookup(self, name: str) -> DataFrame:
        self.require(name)
        return self._frames[name]

    @property
    def status(self) -> DataFrame:
        return self._lookup("status_norms")

    @property
    def growth(self) -> DataFrame:
        return self._lookup("growth_norms")

    @property
    def multipliers(self) -> DataFrame:
        return self._lookup("multipliers")

    @classmethod
    def from_frames(
        cls, status: DataFrame, growth: DataFrame, multipliers: DataFrame, validate: bool = True
    ) -> Norms:
        """Lookups from three DataFrames, checked at once."""
        frames = {"status_norms": status, "growth_norms": growth, "multipliers": multipliers}
        norms = cls(frames.__getitem__, check_lookups, validate)
        norms.require(*frames)
        return norms

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        status_path: str,
        growth_path: str,
        multipliers_path: str,
        fmt: str = "parquet",
        validate: bool = True,
    ) -> Norms:
        """Lookups from Parquet or CSV files.

        Each check runs once per session while the files stay unchanged.
        """
        paths = {"status_norms": status_path, "growth_norms": growth_path, "multipliers": multipliers_path}

        def check(frames: dict[str, DataFrame]) -> list[tuple]:
            kind = "-".join(["lookup-checks", fmt, *frames])
            return remembered(spark, kind, [paths[name] for name in frames], lambda: check_lookups(frames))

        return cls(lambda name: read_lookup(spark, paths[name], fmt), check, validate)

    def check_frame(self, spark: SparkSession) -> DataFrame:
        """The validation result of all lookups as a table: lookup, rows, repeated_keys, null_keys, valid."""
        self.require(*LOOKUP_KEYS)
        return spark.createDataFrame(self.checks, CHECK_SCHEMA)


def read_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one lookup file; CSV lookups need a header row."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, inferSchema=False, nullValue="NA")
    raise ValueError(f"unsupported lookup format: {fmt}")


def check_lookups(frames: dict[str, DataFrame]) -> list[tuple]:
    """Check the lookups in one Spark job and return (lookup, rows, repeated, null, valid) tuples."""
    checks = [lookup_check(df, name) for name, df in frames.items()]
    combined = reduce(DataFrame.unionByName, checks)
    # One summary row per lookup.
    return [tuple(r) for r in combined.collect()]

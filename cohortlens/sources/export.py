"""Reading assessment exports.

An export is one row per student, subject and spring test, as the testing vendor writes
it. Scoring reads the raw column names below; :func:`ingest_export` gives the typed,
snake_case table for storage and downstream tools.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every export column, with the type it is read as.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("TestID", T.LongType()),
        T.StructField("TermName", T.StringType()),
        T.StructField("DistrictName", T.StringType()),
        T.StructField("SchoolName", T.StringType()),
        T.StructField("StudentID", T.StringType()),
        T.StructField("StudentFirstName", T.StringType()),
        T.StructField("StudentLastName", T.StringType()),
        T.StructField("Grade", T.StringType()),
        T.StructField("Discipline", T.StringType()),
        T.StructField("TestType", T.StringType()),
        T.StructField("TestStartDate", T.TimestampType()),
        T.StructField("TestDurationMinutes", T.IntegerType()),
        T.StructField("TestRITScore", T.IntegerType()),
        T.StructField("TestStandardError", T.DoubleType()),
        T.StructField("FallToWinterObservedGrowth", T.IntegerType()),
        T.StructField("FallToSpringObservedGrowth", T.IntegerType()),
        T.StructField("SpringToSpringObservedGrowth", T.IntegerType()),
        T.StructField("ExportedAt", T.TimestampType()),
    ]
)

# Typed export table: (output name, export column).
INGEST_COLUMNS = (
    ("test_id", "TestID"),
    ("test_type", "TestType"),
    ("test_rit_score", "TestRITScore"),
    ("fall_to_spring_growth", "FallToSpringObservedGrowth"),
    ("fall_to_winter_growth", "FallToWinterObservedGrowth"),
    ("spring_to_spring_growth", "SpringToSpringObservedGrowth"),
    ("discipline", "Discipline"),
    ("school_name", "SchoolName"),
    ("grade", "Grade"),
    ("student_id", "StudentID"),
    ("student_first_name", "StudentFirstName"),
    ("student_last_name", "StudentLastName"),
    ("exported_at", "ExportedAt"),
)

_TYPES = {f.name: f.dataType for f in EXPORT_SCHEMA.fields}


def _as_type(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as its export type; NULL where it cannot be read or is absent."""
    target = _TYPES[name]
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    column = F.col(name)
    if df.schema[name].dataType != target:
        column = column.try_cast(target)
    return column.alias(name)


def select_export(df: DataFrame, columns: Sequence[str] = tuple(_TYPES)) -> DataFrame:
    """Pick export columns by name, whatever their order, and give each its export type.

    Extra columns are ignored; missing ones become NULL columns so a narrow export
    still scores.
    """
    return df.select(*[_as_type(df, name) for name in columns])


def read_export(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read export files (Parquet or CSV with a header) into the export columns.

    CSV is read as text and cast by column name, so a file with reordered or extra
    columns reads correctly; 'NA' and empty fields are NULL, and student IDs keep
    their leading zeros.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        raw = spark.read.parquet(*paths)
    elif fmt == "csv":
        raw = spark.read.csv(paths, header=True, inferSchema=False, nullValue="NA", escape='"', multiLine=True)
        raw = raw.select(*[blank_to_null(F.col(c)).alias(c) for c in raw.columns])
    else:
        raise ValueError(f"unsupported export format: {fmt}")
    return select_export(raw)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it reads fewer splits than the session can run at once.

    A large export reads as many splits and is left as it is; a small one stored as a
    single row group would otherwise leave all scoring before the first shuffle to one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def blank_to_null(text: Column) -> Column:
    """Empty text and the text 'NA' become NULL; everything else is kept exactly."""
    return F.when((text != "") & (text != "NA"), text)


def ingest_export(export: DataFrame) -> DataFrame:
    """The typed, snake_case export table: one row per export row, nothing filtered.

    Text keeps its exact characters except that empty text and 'NA' are NULL; numbers
    and timestamps that cannot be read as their type are NULL; grade stays text.
    """
    typed = select_export(export)
    out = []
    for name, source in INGEST_COLUMNS:
        column = F.col(source)
        if isinstance(_TYPES[source], T.StringType):
            column = blank_to_null(column)
        out.append(column.alias(name))
    return typed.select(*out)

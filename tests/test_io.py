"""Reading exports by column name, CSV downloads and their round trips, the typed ingest."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans import queries as q
from cohortlens.plans.workspace import checkpointed
from cohortlens.sources.export import ingest_export, read_export
from cohortlens.sources.sinks import read_csv_table, write_csv

# A made-up export file: columns reordered, one extra column, an ID with leading zeros,
# 'NA' and blank fields, a name with a comma and one with doubled quotes.
CSV_TEXT = (
    'Extra,StudentID,SchoolName,Grade,TestType,TestRITScore,Discipline,StudentLastName,StudentFirstName,'
    "FallToSpringObservedGrowth\n"
    'x,007,"North, Upper",3,Survey With Goals,190,Mathematics,"O""Brien",Ann ,NA\n'
    "y,,South,K,Survey With Goals,,Reading,Lee,Bo,5\n"
)


def test_csv_export_is_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(CSV_TEXT)
    rows = read_export(spark, path, fmt="csv").orderBy("Grade").collect()
    first = [r for r in rows if r["Grade"] == "3"][0]
    assert first["StudentID"] == "007"
    assert first["SchoolName"] == "North, Upper"
    assert first["StudentLastName"] == 'O"Brien'
    assert first["StudentFirstName"] == "Ann "
    assert first["TestRITScore"] == 190
    assert first["FallToSpringObservedGrowth"] is None
    second = [r for r in rows if r["Grade"] == "K"][0]
    assert second["StudentID"] is None and second["TestRITScore"] is None
    assert second["FallToSpringObservedGrowth"] == 5


def test_csv_download_round_trip_keeps_text_exactly(spark):
    schema = T.StructType(
        [
            T.StructField("school", T.StringType()),
            T.StructField("student_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("rit", T.IntegerType()),
            T.StructField("rate", T.DoubleType()),
        ]
    )
    # Made-up rows with the characters a CSV writer tends to damage.
    rows = [
        ("North, Upper", "0042", ' Zoë "Z" ', 190, 0.125),
        ("Łódź Academy", "7", "line\nbreak", None, None),
        ("South", None, "", 150, 1.0),
    ]
    df = spark.createDataFrame(rows, schema)
    out = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "download"))
    back = read_csv_table(spark, out, schema)
    assert sorted(back.collect(), key=lambda r: r["school"]) == sorted(df.collect(), key=lambda r: r["school"])


def test_partitioned_download_reads_back_per_school(spark):
    schema = T.StructType([T.StructField("rit", T.IntegerType()), T.StructField("school", T.StringType())])
    df = spark.createDataFrame([(190, "123"), (180, "North, Upper"), (170, "North, Upper")], schema)
    out = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "by_school"), ["school"])
    back = read_csv_table(spark, out, schema, ["school"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    assert dict(back.groupBy("school").count().collect()) == {"123": 1, "North, Upper": 2}


def test_ingest_types_and_blanks(spark):
    raw = spark.createDataFrame(
        [(1, "NA", "", "007", "12")], "TestID long, Discipline string, SchoolName string, StudentID string, Grade string"
    )
    row = ingest_export(raw).collect()[0]
    assert (row["test_id"], row["discipline"], row["school_name"], row["student_id"], row["grade"]) == (
        1,
        None,
        None,
        "007",
        "12",
    )
    assert row["test_rit_score"] is None and row["exported_at"] is None
    assert ingest_export(raw).schema["exported_at"].dataType == T.TimestampType()


def test_read_export_selects_only_export_columns(spark, small_dir):
    export = read_export(spark, os.path.join(small_dir, "assessment_export.parquet"))
    assert export.count() == spark.read.parquet(os.path.join(small_dir, "assessment_export.parquet")).count()
    assert export.where(F.col("TestID").isNull()).count() == 0


def test_district_from_csv_files_equals_parquet(spark, small_dir):
    from cohortlens.plans.district import District

    folder = tempfile.mkdtemp(prefix="run-csv-district-")
    paths = {}
    for name in ("assessment_export", "status_norms", "growth_norms", "multipliers"):
        paths[name] = write_csv(spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")), os.path.join(folder, name))
    from_csv = District.load(
        spark, paths["assessment_export"], paths["status_norms"], paths["growth_norms"], paths["multipliers"], fmt="csv"
    )
    from_parquet = q.load_district(spark, small_dir)
    for a, b in ((from_csv.season_scores, from_parquet.season_scores), (from_csv.student_growth, from_parquet.student_growth)):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_a_download_has_files_of_bounded_size(spark):
    df = spark.range(1000).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    out = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="run-csv-"), "download"), rows_per_file=300)
    assert len([name for name in os.listdir(out) if name.endswith(".csv")]) == 4
    assert sorted(map(tuple, read_csv_table(spark, out, df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_saved_tables_are_columnar(spark):
    saved = checkpointed(spark.range(5).selectExpr("id", "named_struct('a', id) AS s"))
    assert saved.inputFiles() and all(name.endswith(".parquet") for name in saved.inputFiles())
    assert sorted(r.s.a for r in saved.collect()) == [0, 1, 2, 3, 4]


def test_downloads_of_queries_are_compressed(spark, small_dir):
    files = q.test_export_csv(spark, small_dir).inputFiles()
    assert files and all(name.endswith(".csv.gz") for name in files)

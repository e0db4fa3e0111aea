"""Each operator applied to the documents of a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import clustering
from cohortlens.llm import exact_dedup as exact
from cohortlens.llm import language_model as model
from cohortlens.llm import licenses, mixing
from cohortlens.llm import near_dedup as near
from cohortlens.llm import packing, passages
from cohortlens.llm import personal_data as personal
from cohortlens.llm import quality, repeats
from cohortlens.llm import token_counts as counts
from cohortlens.llm import token_files as files
from cohortlens.llm.tokenizing import tokenizer_json
from cohortlens.plans.workspace import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_tree() -> list[Column]:
    """Domain, language and source; the domain is the letters that a source's name begins with."""
    return [F.regexp_extract("source", "^[^0-9_.-]*", 0), F.col("lang"), F.col("source")]


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact.exact_duplicates(documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality.quality_report(documents(spark, folder)).drop("lost_words", "clean_text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the standard kinds."""
    found = personal.personal_data(documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in personal.BASE_KINDS),
        F.sha2(personal.described(base).cast("binary"), 256).alias("base_sha256"),
        personal.described(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids as compressed files and lists what is read back."""
    path = new_work_dir(spark, "token-files")
    files.write_token_files(documents(spark, folder), path, tokenizer_json("word_bpe_49k.json"), end_id=1)
    back = files.read_token_files(spark, path)
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near.near_duplicates(documents(spark, folder), similarity=0.8, words=2)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used in a mixture as large as the corpus that weighs languages, and the sources in each, alike."""
    return mixing.mix_sources(documents(spark, folder), source_tree(), max_epochs=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in training sequences of 1,024 ids."""
    return packing.pack(documents(spark, folder), tokenizer_json("byte_bpe_50k.json"), end_id=0, window=1024, with_ids=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.license_spans(documents(spark, folder)).withColumn("wordings", F.to_json("wordings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return counts.token_counts(documents(spark, folder), tokenizer_json("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return model.score_texts(documents(spark, folder), train=~held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that the corpus repeats."""
    return passages.remove_repeated_passages(documents(spark, folder), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings of 64 components."""
    return clustering.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), dims=64)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its longest periodic run, and digests of all its runs and of the text without the repeats."""
    found = repeats.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    found = found.withColumns({"longest": longest, "listed": listed})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        "n_words",
    )

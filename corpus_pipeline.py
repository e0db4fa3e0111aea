"""Prepares a corpus for training: clean, remove copies, mix sources, pack into sequences.

Each stage takes the documents that the one before it wrote. ``run`` applies all of them to the
documents of a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from cohortlens.llm.tables import saved, small, without
from cohortlens.llm.tokenizing import tokenizer_json


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that aren't prose, and documents that then lack most of their words."""
    clean = quality.clean_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose runs of five words are at least 80 % alike."""
    return without(docs, near_dedup.near_duplicates(docs, similarity=0.8, words=5).where("not kept").select("doc_id"))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document and repeats those of small sources, up to four times, one row per use.

    Domains, the languages of each, and the sources of each language are to weigh alike. The mixture
    is meant to have a quarter more words than the documents; sources that have more than their
    share still come whole.
    """
    mixed = mixing.mix_sources(docs, queries.source_tree(), share=1.25, max_epochs=4, least_epochs=1)
    again = mixed.where("epochs > 1").groupBy(F.col("doc_id").alias("repeated")).agg((F.max("epochs") - 1).alias("more"))
    again = docs.join(small(saved(again, "repeated")), F.col("doc_id") == F.col("repeated"))
    return docs.union(again.withColumn("use", F.explode(F.sequence(F.lit(1).cast("long"), "more"))).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in sequences of 1,024, each of documents on related topics."""
    return packing.pack(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, window=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mixture", source_mixture),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next reads it.

    Null, empty and blank texts have no words, so the first stage rejects them. Of rows with one text one
    stays, also if they repeat an id; rows with a null id stay unless the text is a copy. Columns beyond
    those of documents pass through to the last stage. An empty table gives an empty result.
    """
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

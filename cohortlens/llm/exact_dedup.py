"""Exact duplicates: a two-pass Bloom filter sends only possibly repeated texts to a shuffle.

Pass 1 counts how many documents fall on each cell of a blocked Bloom filter and keeps the
cells hit more than once. Pass 2 tests every document against those cells: a text whose
cells were hit once occurs once, so its row is final as it stands. The rest, repeated texts
and a few false alarms, are grouped by their SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved

#: Bits of one filter block; Spark's bitmap functions use blocks of 4,096 bytes.
BLOCK_BITS = 32_768
#: At most 64 MB of filter are broadcast. A fuller filter raises more false alarms, which
#: the exact step settles; it never misses a repeated text.
MAX_BLOCKS = 16_384
BITS_PER_DOC = 24


def normalised(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds, vertical tabs, form feeds and returns."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")


def _bit(bits: Column, position: Column) -> Column:
    """Whether the bitmap has ``position``; the first bit of a byte is its lowest."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, position % 8) == 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the document that represents its text.

    Texts are equal when they are identical without ASCII white space; null counts as empty,
    so null, empty and blank texts form one group. The row with the most code points stays,
    then the smallest id; null ids come last. Rows that repeat an id share its decision.
    An empty table gives an empty result. Other columns of ``docs`` aren't read.

    Columns: the id, keep_id (of the row that stays), group_size, kept, text_sha256.
    """
    digests = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
            F.unhex(F.sha2(normalised(F.col(text_col)).cast("binary"), 256)).alias("digest"),
        ),
        "digests",
    )
    blocks = min(MAX_BLOCKS, digests.count() * BITS_PER_DOC // BLOCK_BITS + 1)
    h = F.xxhash64("digest")
    placed = digests.select(
        "*",
        F.pmod(h, F.lit(blocks)).cast("int").alias("block"),
        F.pmod(F.shiftright(h, 20), F.lit(BLOCK_BITS)).cast("int").alias("cell_a"),
        F.pmod(F.shiftright(h, 42), F.lit(BLOCK_BITS)).cast("int").alias("cell_b"),
    )
    repeated_cells = (
        placed.select("block", F.explode(F.array_distinct(F.array("cell_a", "cell_b"))).alias("cell"))
        .groupBy("block", "cell")
        .count()
        .where("count > 1")
        .groupBy(F.col("block").alias("filter_block"))
        .agg(F.bitmap_construct_agg(F.col("cell").cast("long")).alias("bits"))
    )
    tested = placed.join(F.broadcast(saved(repeated_cells, "bloom")), F.col("block") == F.col("filter_block"), "left")
    tested = tested.withColumn("maybe", F.coalesce(_bit(F.col("bits"), F.col("cell_a")) & _bit(F.col("bits"), F.col("cell_b")), F.lit(False)))
    tested = saved(tested.select("id", "chars", "digest", "maybe"), "tested")

    groups = (
        tested.where("maybe")
        .groupBy(F.col("digest").alias("group_digest"))
        .agg(
            F.count("*").alias("size"),
            F.min(F.struct((-F.col("chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id")).alias("best"),
        )
        .where("size > 1")
        .select("group_digest", "size", F.col("best.id").alias("best_id"))
    )
    # Reading the groups from files leaves both join sides freshly shuffled, so that Spark
    # can split the partition of a text that much of the table repeats.
    repeated = tested.where("maybe").join(saved(groups, "groups"), F.col("digest") == F.col("group_digest"), "left")
    single = tested.where("not maybe").withColumns({"size": F.lit(None).cast("long"), "best_id": F.lit(None).cast(tested.schema["id"].dataType)})
    columns = ["id", "digest", "size", "best_id"]
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("best_id"))
    return single.select(columns).union(repeated.select(columns)).select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

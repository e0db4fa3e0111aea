"""Token ids of a corpus as compressed files, in the order of document ids.

``write_token_files`` deals the documents into ranges of ids, and each task encodes and writes
its range. A file is Parquet, so that any Spark job reads it in parallel; a row holds a group of
blocks, each with a checksum (see ``id_codec``), and the documents that their ids belong to.
``read_token_files`` checks and restores the ids of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import id_codec
from cohortlens.llm.tokenizing import encoder, text_groups

GROUP_IDS = id_codec.LANES * id_codec.BLOCK

#: A group: file and ids_before place it in the order of all ids, first_doc counts the file's
#: documents before it. A document longer than a group is cut: it has begun in the group before
#: (continued) or goes on in the next (unfinished).
GROUP = pa.schema(
    [
        ("file", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int32()),
        ("first_doc", pa.int64()), ("continued", pa.bool_()), ("unfinished", pa.bool_()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("distinct_ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary())),
    ]
)
GROUP_DDL = (
    "file int, ids_before long, n_ids int, first_doc long, continued boolean, unfinished boolean, "
    "doc_ids array<long>, lengths array<int>, distinct_ids array<long>, blocks array<binary>"
)


class _Writer:
    """Gathers ids and the documents they belong to, and makes groups of them."""

    def __init__(self, file: int):
        self.file, self.ids, self.docs, self.lengths = file, np.empty(0, np.uint32), [], []
        self.before = self.first = 0
        self.continued = False

    def add(self, ids: np.ndarray, docs: list[int], lengths: list[int]) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.docs += docs
        self.lengths += lengths

    def groups(self, least: int) -> Iterator[pa.RecordBatch]:
        while len(self.ids) >= least:
            ends = np.cumsum(self.lengths)
            fitting = int(np.searchsorted(ends, GROUP_IDS, "right"))
            cut = int(ends[fitting - 1]) if fitting else GROUP_IDS  # only a longer document is cut
            ids, self.ids = self.ids[:cut], self.ids[cut:]
            last = max(fitting - 1, 0)
            over = int(ends[last]) - cut
            lengths = self.lengths[: last + 1]
            lengths[-1] -= over
            distinct, blocks = id_codec.compress(ids)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file": self.file, "ids_before": self.before, "n_ids": len(ids),
                        "first_doc": self.first, "continued": self.continued, "unfinished": over > 0,
                        "doc_ids": self.docs[: last + 1], "lengths": lengths, "distinct_ids": distinct.tolist(), "blocks": blocks,
                    }
                ],
                GROUP,
            )
            done = last + (over == 0)
            self.docs = self.docs[done:]
            self.lengths = [over] * (over > 0) + self.lengths[last + 1 :]
            self.before, self.first, self.continued = self.before + len(ids), self.first + done, over > 0


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of every text in ``docs``, each followed by ``end_id``, to ``path``.

    ``tokenizer`` is the JSON definition of a tokenizers model. A null or empty text has only the
    end id. Rows with equal or null ids keep their own texts and stand side by side, nulls first.
    An empty table gives files without rows. Other columns aren't written.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, writer = encoder(tokenizer), _Writer(TaskContext.get().partitionId())
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for start, end in text_groups(texts):
                ids, counts = tokens.encode(texts[start:end])
                writer.add(np.insert(ids, np.cumsum(counts), end_id), doc_ids[start:end], (counts + 1).tolist())
                yield from writer.groups(GROUP_IDS)
        yield from writer.groups(1)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, GROUP_DDL).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: doc_id, start (ids of all documents before it) and ids.

    ``ids`` is binary, little-endian unsigned 32-bit numbers. A block whose ids don't match their
    checksum ends the job with an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                g = batch.slice(i, 1).to_pylist()[0]
                ids = id_codec.restore(np.array(g["distinct_ids"], np.uint32), g["blocks"])
                n = len(g["doc_ids"])
                ends = np.cumsum([0, *g["lengths"]])
                partly = np.zeros(n, bool)
                partly[0] |= g["continued"]
                partly[-1] |= g["unfinished"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, g["file"], np.int32)),
                        pa.array(np.arange(n) + g["first_doc"]),
                        pa.array(g["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + g["ids_before"]),
                        pa.array(partly),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    ["file", "doc", "doc_id", "at", "partly", "ids"],
                )

    groups = spark.read.schema(GROUP_DDL).parquet(path)
    # One row for each task that wrote, so neither the window nor the broadcast is large.
    files = groups.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start")
    )
    parts = "file int, doc long, doc_id long, at long, partly boolean, ids binary"
    pieces = F.array_sort(F.collect_list(F.struct("at", "ids")))
    joined = (
        groups.where("continued or unfinished")
        .mapInArrow(decode, parts)
        .where("partly")
        .groupBy("file", "doc")
        .agg(F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), pieces.alias("pieces"))
        .select("file", "doc_id", "at", F.aggregate("pieces", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
    )
    columns = ["file", "doc_id", "at", "ids"]
    every = groups.mapInArrow(decode, parts).where("not partly").select(columns).union(joined.select(columns))
    return every.join(F.broadcast(files), "file").select("doc_id", (F.col("at") + F.col("file_start")).alias("start"), "ids")

"""Centroid clustering by Lloyd's rounds, with the dimensions dealt over tasks.

Vectors are cut into blocks of columns. A task knows the centroids' values in its own columns only:
it adds up the squared differences there, the blocks' sums are added per vector, and the smallest
total names the centroid. The choice goes back to the blocks, each of which moves the centroids in
its own columns. Neither a vector nor a centroid is ever whole in one of these tasks, so both may be
very wide.

Components are whole numbers, so sums are exact and the order in which tasks end doesn't matter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved
from cohortlens.plans.workspace import new_work_dir

#: Columns in a block.
WIDTH = 16
#: Pieces of up to 10,000 vectors by WIDTH columns that one task works on: some 20 MB.
PIECES_A_TASK = 32
#: Whole components beyond this could overflow a distance.
LARGEST = 2**27


def _cut(scale: int):
    """Numbers the vectors of a batch as one chunk and cuts it into blocks of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(b for b in batches if len(b)):
            values = np.floor(np.asarray(batch.column(1).flatten(), np.float64).reshape(len(batch), -1) * scale).astype("<i4")
            begins = range(0, values.shape[1], WIDTH)
            ids = pa.array([batch.column(0).to_pylist()] + [None] * (len(begins) - 1), pa.list_(pa.int64()))
            pieces = [np.ascontiguousarray(values[:, a : a + WIDTH]).tobytes() for a in begins]
            chunk = [task << 32 | number] * len(begins)
            yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(range(len(begins)), pa.int32()), pa.array([len(batch)] * len(begins), pa.int32()), ids, pa.array(pieces, pa.binary())], ["chunk", "block", "size", "ids", "piece"])

    return run


def _partial_distances(centroids: np.ndarray):
    """Squared distances of a piece's vectors to all centroids, in the piece's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for block, size, piece in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                values = np.frombuffer(piece, "<i4").reshape(size, -1).astype(np.int64)
                own = centroids[:, block * WIDTH : (block + 1) * WIDTH]
                distances = np.stack([((values - c) ** 2).sum(1) for c in own])
                sums.append(distances.astype("<i4" if distances.max() < 2**31 else "<i8").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.binary())], ["chunk", "block", "size", "sums"])

    return run


def _nearest(k: int):
    """Adds the blocks of a chunk; the nearest centroid of each vector and its distance, for every block."""

    def run(pieces: pa.Table) -> pa.Table:
        size = pieces["size"][0].as_py()
        total = np.zeros((k, size), np.int64)
        for sums in pieces["sums"].to_pylist():
            total += np.frombuffer(sums, f"<i{len(sums) // (k * size)}").reshape(k, size)
        cluster = total.argmin(0).astype("<i4")
        distance = pa.array([total.min(0)] + [None] * (len(pieces) - 1), pa.list_(pa.int64()))
        blocks = pa.array(range(len(pieces)), pa.int32())
        return pa.table([pieces["chunk"], blocks, pa.array([cluster] * len(pieces), pa.list_(pa.int32())), distance], ["chunk", "block", "cluster", "distance"])

    return run


def _sums(k: int):
    """Per centroid and column, the sum of a piece's values and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, chosen, piece in zip(*batch.columns, strict=True):
                cluster = chosen.values.to_numpy()
                values = np.frombuffer(piece.as_py(), "<i4").reshape(len(cluster), -1).astype(np.int64)
                total = np.zeros((k, values.shape[1]), np.int64)
                np.add.at(total, cluster, values)
                column = np.arange(values.shape[1]) + block.as_py() * WIDTH
                count = np.bincount(cluster, minlength=k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(k), len(column))), pa.array(np.tile(column, k)), pa.array(total.ravel()), pa.array(np.repeat(count, len(column)))],
                    ["cluster", "column", "total", "n"],
                )

    return run


def cluster_vectors(
    vectors: DataFrame, dims: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of Lloyd's algorithm.

    Components x count as the whole number floor(scale * x). The first centroids are the ``k`` vectors
    whose "seed:id" has the smallest SHA-256. A vector goes to the nearest centroid, of equal ones to
    that with the smaller number; a centroid moves to the mean of its vectors, rounded down, and one
    without vectors stays.

    Vectors that don't have ``dims`` components, or with a null, non-finite or larger than
    ``LARGEST / scale`` one, are left out. Null ids rank last as first centroids; rows that repeat an
    id are vectors of their own. With fewer than ``k`` vectors there are as many clusters; an empty
    table gives an empty result.

    Columns: the id, cluster, distance (squared), cluster_inertia and inertia (sums of distances),
    centroid_sha256 (of the centroid's components, joined by commas).
    """
    fits = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = vectors.where((F.size(vector_col) == dims) & fits).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        none = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return kept.sparkSession.createDataFrame([], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {none}")
    centroids = np.array([[math.floor(x * scale) for x in row.vector] for row in first], np.int64)
    k = len(centroids)

    pieces = saved(kept.mapInArrow(_cut(scale), "chunk long, block int, size int, ids array<long>, piece binary"), "pieces")
    ids = pieces.where("block = 0").select("chunk", "ids")
    # In buckets, the pieces stay where they are in every round: only sums and choices are shuffled.
    table = f"pieces_{new_work_dir(kept.sparkSession, 'x')[-32:]}"
    buckets = pieces.count() // PIECES_A_TASK + 1
    writer = pieces.select("chunk", "block", "size", "piece").repartition(buckets, "chunk", "block").write
    writer.bucketBy(buckets, "chunk", "block").option("path", new_work_dir(kept.sparkSession, "buckets")).saveAsTable(table)
    placed = kept.sparkSession.table(table)

    for done in range(rounds + 1):
        sums = placed.mapInArrow(_partial_distances(centroids), "chunk long, block int, size int, sums binary")
        nearest = saved(sums.groupBy("chunk").applyInArrow(_nearest(k), "chunk long, block int, cluster array<int>, distance array<long>"), "nearest")
        if done == rounds:
            break
        chosen = placed.join(nearest.select("chunk", "block", "cluster"), ["chunk", "block"])
        moved = chosen.select("block", "cluster", "piece").mapInArrow(_sums(k), "cluster long, column long, total long, n long")
        means = moved.groupBy("cluster", "column").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        for row in means.where("n > 0").collect():
            centroids[row["cluster"], row["column"]] = int(row["total"]) // row["n"]
    kept.sparkSession.sql(f"DROP TABLE {table}")

    rows = ids.join(nearest.where("block = 0"), "chunk").select(F.inline(F.arrays_zip("ids", "cluster", "distance")))
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()]
    about = kept.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select(F.col("ids").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

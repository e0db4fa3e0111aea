"""Near duplicates: MinHash bands propose pairs, sequential Bayesian tests prune them, sets decide.

Documents with equal shingle sets are one class from the start. Classes that share a band of their
signatures are candidates. The signatures of a band's members are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it is similar enough falls under the miss probability.
Members that are left with a partner are compared on their full sets.

Pairs exist only inside a task, never as rows: the first comparison says which members have a partner, the
second links each member to the smallest it can reach within the band. So however many near copies a text
has, the tables grow with the documents. A pair with several bands in common is compared in the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.tables import saved, small
from cohortlens.llm.words import shingles, slices

#: Signatures: a pair with similarity 0.8 shares none of 32 bands of 4 with probability 5e-8.
BANDS, BAND = 32, 4
HASHES = BANDS * BAND
BATCH = 32
MISS = 1e-9
#: Members that one task compares with each other. Larger bands are dealt in parts, and every two parts meet.
MEMBERS = 8192
#: Bytes of whole bands that a task works on at once.
HELD_BYTES = 16 << 20

_RANDOM = np.random.default_rng(8)
_TIMES = _RANDOM.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_PLUS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def fewest_matches(similarity: float, miss: float = MISS, hashes: int = HASHES, batch: int = BATCH) -> dict[int, int]:
    """After how many hashes a pair needs how many equal ones to stay.

    Under a uniform prior, the similarity after m of n equal hashes follows a beta distribution;
    the chance that it is at least ``similarity`` equals that of m or fewer successes in n + 1 trials.
    """
    out = {}
    for n in range(batch, hashes + 1, batch):
        tail = 0.0
        for m in range(n + 1):
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if tail >= miss:
                out[n] = m
                break
    return out


def _signature(distinct: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (distinct >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(short), 8192):
        hashed = _TIMES[:, None] * short[part : part + 8192] + _PLUS[:, None]
        np.minimum(low, (hashed ^ (hashed >> np.uint32(15))).min(1), out=low)
    return low


def _described(words: int):
    """Each document's number of shingles, a digest of its set, and its signature: the lower half of every hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, begin = shingles(part.hashes, part.first, words)
                counts, sets, signatures = [], [], []
                for i in range(len(part.rows)):
                    own = np.unique(hashes[begin[i] : begin[i + 1]])
                    counts.append(len(own))
                    sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    signatures.append((_signature(own) & np.uint32(0xFFFF)).astype("<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, len(part.rows)), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.binary())],
                    ["id", "n_shingles", "set", "signature"],
                )

    return run


def _sets(words: int):
    """Each document's shingles, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes, begin = shingles(part.hashes, part.first, words)
                own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.rows.start, len(part.rows)), pa.array(own, pa.binary())], ["owner", "shingles"])

    return run


def _in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8")
        nth = np.tile(np.arange(BANDS), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(nth), pa.array(bands), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["nth", "band", "id"])


def _by_band(compare):
    """Applies ``compare`` to the members of each part of a band; rows come sorted by nth, band and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            keys = np.stack([rows[c].to_numpy() for c in ("nth", "band", "part")])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            edges = [0, *new.tolist(), *([len(rows)] if last else [])]
            # The last part may go on in the next batch.
            held[:] = rows[edges[-1] :].to_batches()
            ids, data = rows["id"].to_numpy(), rows[rows.column_names[-1]].to_pylist()
            found = [x for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1 for x in compare(int(keys[0, a]), ids[a:b], data[a:b], keys[:, a])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], [f"c{k}" for k in range(len(found[0]))])

        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > HELD_BYTES:
                yield from done(False)
        if sum(map(len, held)):
            yield from done(True)

    return run


def _with_partner(similarity: float):
    """Members of a band with a likely partner there that they share no earlier band with."""
    fewest = fewest_matches(similarity)

    def compare(nth: int, ids: np.ndarray, data: list[bytes], key: np.ndarray):
        signatures = np.frombuffer(b"".join(data), "<u2").reshape(len(ids), HASHES)
        bands = signatures.view("<u8")
        found = np.zeros(len(ids), bool)
        for i in range(len(ids) - 1):
            left = np.arange(i + 1, len(ids))
            # Between two that have a partner, nothing is left to find out.
            left = left[~found[i + 1 :]] if found[i] else left
            equal = np.zeros(len(left), np.int64)
            for n, least in fewest.items():
                equal += (signatures[left, n - BATCH : n] == signatures[i, n - BATCH : n]).sum(1)
                left, equal = left[equal >= least], equal[equal >= least]
            left = left[~(bands[left, :nth] == bands[i, :nth]).any(1)]
            found[left] = True
            found[i] |= len(left) > 0
        if found.any():
            yield (*(np.full(found.sum(), k) for k in key), ids[found])

    return _by_band(compare)


def _links(similarity: float):
    """Links each member of a band to the smallest id that it reaches over members that are similar enough."""
    percent = round(similarity * 100)

    def compare(nth: int, ids: np.ndarray, data: list[bytes], key: np.ndarray):
        sizes = np.array([len(x) // 8 for x in data])
        values, codes = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        has = np.zeros(len(values), bool)
        root = np.arange(len(ids))
        left = np.argsort(ids, kind="stable")
        while len(left):
            first, left = left[0], left[1:]
            reached = [first]
            codes = np.concatenate([own[j] for j in left]) if len(left) else codes[:0]
            while reached and len(left):
                i = reached.pop()
                has[own[i]] = True
                common = np.add.reduceat(has[codes], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
                has[own[i]] = False
                linked = 100 * common >= percent * (sizes[left] + sizes[i] - common)
                if linked.any():
                    root[left[linked]] = first
                    reached += left[linked].tolist()
                    codes = codes[np.repeat(~linked, sizes[left])]
                    left = left[~linked]
        other = ids[root] != ids
        if other.any():
            yield ids[other], ids[root][other]

    return _by_band(compare)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text", members: int = MEMBERS
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id and kept.

    Words are lower-cased (A to Z) and stand between ASCII white space; a document's set holds its
    distinct runs of ``words`` words, or all its words as one run if it has fewer. Two documents
    are linked if the Jaccard similarity of their sets is at least ``similarity`` (in steps of
    0.01). component_id is the smallest id reachable over links, kept tells whether it is the row's.

    Null, empty and blank texts have an empty set and no links. Rows with a null id keep to
    themselves, with a null component, and stay. Rows that repeat an id get one component, the
    smallest that a text of theirs leads to. Ids must be whole numbers or text that reads as such.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(texts.mapInArrow(_described(words), "id long, n_shingles long, set binary, signature binary"), "signatures")
    known = described.where("id is not null and set is not null")

    # Equal sets are linked to their smallest id, which alone goes on.
    classes = known.groupBy(F.col("set").alias("class")).agg(F.min("id").alias("head"), F.count("*").alias("n"), F.first("signature").alias("signature"))
    classes = saved(classes, "classes")
    repeated = classes.where("n > 1").select("class", "head")
    copies = known.select("id", "set").join(repeated, F.col("set") == F.col("class")).where("id != head")
    copies = saved(copies.groupBy(F.col("id").alias("copy")).agg(F.min("head").alias("head")), "copies")
    heads = classes.select(F.col("head").alias("id"), "signature")

    bands = saved(heads.mapInArrow(_in_bands, "nth long, band long, id long"), "bands")
    shared = saved(bands.groupBy(F.col("nth").alias("n"), F.col("band").alias("b")).agg(F.count("*").alias("size")).where("size > 1"), "shared-bands")
    parts = F.ceil(2 * F.col("size") / members)
    own = F.pmod(F.xxhash64("id"), parts)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda k: F.least(k, own) * parts + F.greatest(k, own))
    meets = F.when(F.col("size") > members, meets).otherwise(F.array(F.lit(0).cast("long")))
    placed = bands.join(shared, (F.col("nth") == F.col("n")) & (F.col("band") == F.col("b"))).select("nth", "band", F.explode(meets).alias("part"), "id")

    place = ["nth", "band", "part"]
    signed = placed.join(heads, "id").select(*place, "id", "signature")
    signed = signed.repartition(*place).sortWithinPartitions(*place)
    likely = saved(signed.mapInArrow(_with_partner(similarity), "c0 long, c1 long, c2 long, c3 long").toDF(*place, "id"), "likely")

    # Only the sets of documents with a likely partner are made again.
    ids = saved(likely.select(F.col("id").alias("wanted")).distinct(), "likely-ids")
    sets = saved(texts.join(small(ids), F.col("id") == F.col("wanted"), "left_semi").mapInArrow(_sets(words), "owner long, shingles binary"), "sets")
    full = likely.join(sets, F.col("id") == F.col("owner")).select(*place, "id", "shingles")
    full = full.repartition(*place).sortWithinPartitions(*place)
    labels = components(full.mapInArrow(_links(similarity), "c0 long, c1 long").toDF("a", "b"))

    rows = described.select("id", "n_shingles").join(copies, F.col("id") == F.col("copy"), "left").withColumn("head", F.coalesce("head", "id"))
    rows = rows.join(labels.select(F.col("id").alias("linked"), "component"), F.col("head") == F.col("linked"), "left")
    component = F.coalesce("component", "head")
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

"""Mixes sources to target weights by handing a token budget down a tree.

The tree's levels are columns, for example domain, language and source. Every node splits its
budget among its children by weight. A child that has too few tokens takes all it has, and its
brothers and sisters share what it leaves; only what a whole subtree can't use goes back to the
level above. Each leaf then takes whole epochs of its documents and a prefix of one more, every
epoch in an order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import saved, small


def word_count(text: Column) -> Column:
    """Words between ASCII white space, plus one for the end of the document."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")) + 1


def leaf_budgets(leaves: DataFrame, names: Sequence[str], weights: Mapping[tuple, float], share: float, max_epochs: int) -> DataFrame:
    """``leaves`` (a row each, with ``tokens``) with the tokens that each is to give, ``budget``.

    ``weights`` maps the path of a node, a tuple of names from the top, to its weight among its
    siblings; a node that isn't in it weighs 1, and one with weight 0 gives nothing. The budget to
    hand out is ``share`` of all tokens. No leaf gives more than ``max_epochs`` times what it has.
    """
    rows = leaves.withColumns({"root": F.lit(0), "capacity": F.col("tokens") * F.lit(float(max_epochs))})
    for depth in range(1, len(names) + 1):
        weight = F.lit(1.0)
        for path, value in weights.items():
            if len(path) == depth:
                here = F.lit(True)
                for name, wanted in zip(names, path, strict=False):
                    here &= F.col(name) == F.lit(wanted)
                weight = F.when(here, float(value)).otherwise(weight)
        rows = rows.withColumn(f"weight{depth}", weight)
        # What stands under a weight of 0 can't be used, so it is no capacity of its parents.
        rows = rows.withColumn("capacity", F.col("capacity") * F.signum(f"weight{depth}"))

    parents = rows.groupBy("root").agg(F.least(F.sum("tokens") * F.lit(float(share)), F.sum("capacity")).alias("given"))
    for depth in range(1, len(names) + 1):
        above, path = ["root", *names[: depth - 1]], ["root", *names[:depth]]
        nodes = rows.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.max(f"weight{depth}").alias("weight")).join(parents, above)
        # In order of capacity for weight: if all before a child give all they have, the others
        # get ``level`` for each unit of weight. The highest level is the one that adds up.
        order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.nullif("weight", F.lit(0.0)), *names[:depth])
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("given") - before) / F.nullif(weight_left, F.lit(0.0)))
        highest = F.coalesce(F.max("level").over(Window.partitionBy(*above)), F.lit(0.0))
        parents = nodes.select(*path, F.least("capacity", F.col("weight") * highest).alias("given"))
    return leaves.join(parents.drop("root"), list(names)).withColumnRenamed("given", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple, float] | None = None,
    share: float = 1.0,
    max_epochs: int = 4,
    least_epochs: int = 0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, level_1 and so on, n_tokens, and epochs, how often it is used.

    ``levels`` are the tree's names from the top, as columns of ``docs``; null counts as the empty
    name. See ``leaf_budgets`` for the other parameters. A leaf that gives anything gives all its
    documents ``least_epochs`` times, even beyond its budget. n_tokens counts words and an end. A leaf
    takes documents of an epoch in seeded random order, up to the last that its budget holds whole.
    Null and empty texts have one token. Rows with equal ids stand side by side in the order, and
    are taken each for itself. An empty table gives an empty result.
    """
    names = [f"level_{k}" for k in range(1, len(levels) + 1)]
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"),
            *(F.coalesce(level.cast("string"), F.lit("")).alias(name) for level, name in zip(levels, names, strict=True)),
            word_count(F.col(text_col)).cast("long").alias("n_tokens"),
        ),
        "sized",
    )
    leaves = saved(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")), "leaves")
    leaves = leaf_budgets(leaves, names, weights or {}, share, max_epochs)
    leaves = leaves.withColumn("budget", F.when(F.col("budget") > 0, F.greatest("budget", F.col("tokens") * F.lit(float(least_epochs)))).otherwise(0.0))
    whole = F.floor(F.col("budget") / F.col("tokens"))
    leaves = leaves.select(
        *names,
        whole.alias("whole"),
        (F.col("budget") - whole * F.col("tokens")).alias("rest"),
        # As many stretches of the order as rows in each, so that no step sorts a whole leaf.
        (64 - F.least(F.lit(30), F.ceil(F.log2(F.sqrt("rows")) + 1))).cast("int").alias("shift"),
    )
    leaves = saved(leaves, "budgets")
    placed = rows.join(small(leaves, 200_000), names).withColumn("order", F.xxhash64(F.lit(seed), "whole", "id"))
    placed = saved(placed.withColumn("stretch", F.expr("shiftright(order, shift)")), "placed")

    by_order = Window.partitionBy(*names).orderBy("stretch")
    stretches = placed.groupBy(*names, "stretch").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("limit"))
    stretches = stretches.withColumn("until", F.sum("tokens").over(by_order))
    # The stretch in which the budget ends; those before it are taken whole.
    last = stretches.where("until > limit").groupBy(*names).agg(F.min(F.struct("stretch", (F.col("until") - F.col("tokens")).alias("taken"))).alias("last"))
    last = saved(last.select(*names, "last.stretch", "last.taken").withColumnRenamed("stretch", "last_stretch"), "last-stretch")
    placed = placed.join(small(last, 200_000), names, "left")
    ends = F.col("taken") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("order", "id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0))
    columns = ["id", *names, "n_tokens"]
    early = placed.where("last_stretch is null or stretch != last_stretch").select(
        *columns, (F.col("whole") + F.when(F.col("last_stretch").isNull() | (F.col("stretch") < F.col("last_stretch")), 1).otherwise(0)).alias("epochs")
    )
    cut = placed.where("stretch = last_stretch").select(*columns, (F.col("whole") + F.when(ends <= F.col("rest"), 1).otherwise(0)).alias("epochs"))
    return early.union(cut).withColumnRenamed("id", id_col)

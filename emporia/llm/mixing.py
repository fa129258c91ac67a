"""Mixing text sources to target weights by budgets that descend a tree.

The levels (say domain, language and source) make a tree.  A token budget is divided by weight at
every node; what a short child cannot fill goes to its siblings, and only what they cannot fill
either to the siblings of its parent.  A leaf spends its budget on whole epochs of its documents
and then on the first documents of one more, in an order that the seed and the epoch decide.  The
document that reaches the budget is taken whole, so a leaf exceeds its budget by less than that document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.frames import stored, unused, without

#: Exponent below one that favours small groups over their share of the corpus.
SMOOTHING = 0.7
MOST_EPOCHS = 2
#: The highest bits of a rank are its range, of which a leaf has 4096.
RANGE_SHIFT = 52


def smoothed_size(path: tuple, tokens: int) -> float:
    """A node's weight: its size to the power of ``SMOOTHING``."""
    return tokens ** SMOOTHING


def fill(amount: float, weights: list[float], room: list[float]) -> list[float]:
    """``amount`` divided by weight with no share above its room; what one cannot take goes to the others."""
    shares, free = [0.0] * len(room), [i for i, w in enumerate(weights) if w > 0]
    while free and amount > 0:
        total = sum(weights[i] for i in free)
        full = [i for i in free if amount * weights[i] >= room[i] * total]
        for i in full or free:
            shares[i] = room[i] if full else amount * weights[i] / total
        if not full:
            break
        amount -= sum(room[i] for i in full)
        free = [i for i in free if i not in full]
    return shares


def budgets(sizes: dict[tuple, int], total: float, weight: Callable[[tuple, int], float] = smoothed_size,
            most_epochs: int = MOST_EPOCHS) -> dict[tuple, float]:
    """Tokens for each leaf: ``sizes`` gives every leaf's path and tokens, ``weight`` a node's weight."""
    if () in sizes:
        return {(): min(total, sizes[()] * most_epochs)}

    def divide(leaves: list[tuple], depth: int, amount: float) -> dict[tuple, float]:
        if depth == len(leaves[0]):
            return {leaves[0]: amount}
        children: dict = {}
        for leaf in leaves:
            children.setdefault(leaf[depth], []).append(leaf)
        tokens = [sum(sizes[leaf] for leaf in group) for group in children.values()]
        weights = [weight((*leaves[0][:depth], name), t) for name, t in zip(children, tokens)]
        shares = fill(amount, weights, [t * most_epochs for t in tokens])
        return {k: v for group, share in zip(children.values(), shares) for k, v in divide(group, depth + 1, share).items()}

    return divide(list(sizes), 0, total) if sizes else {}


def mix(docs: DataFrame, levels: dict[str, Column], tokens: Column, total: int | None = None,
        weight: Callable[[tuple, int], float] = smoothed_size, most_epochs: int = MOST_EPOCHS, seed: int = 0,
        id_column: str = "doc_id") -> DataFrame:
    """The documents that a mixture of ``total`` tokens consists of (by default as many as ``docs`` hold), each with
    the ``epoch`` that it is read in, from 0; a document of a small leaf may occur in several.

    ``levels`` names the tree's levels and what decides them, the root's children first; null is a value like any
    other.  ``tokens`` counts a document's tokens; a leaf without any is kept once.  Rows that repeat an id
    stay together.  The driver holds one row for each leaf, no documents.
    """
    leaf, whole, cut, share = unused(docs, "leaf", "whole_epochs", "cut", "epochs")
    key = F.xxhash64(*(c for level in levels.values() for c in (level.isNull(), level)))
    narrow = stored(docs.select(key.alias("leaf"), F.col(id_column).alias("id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
                                *(c.alias(f"level_{i}") for i, c in enumerate(levels.values()))), "mixture")
    names = [f"level_{i}" for i in range(len(levels))]
    leaves = narrow.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).collect()
    sizes = {tuple(r[n] for n in names): r["tokens"] for r in leaves}
    amounts = budgets(sizes, sum(sizes.values()) if total is None else total, weight, most_epochs)
    rows = []
    for r in leaves:
        # Rounded, so that a budget of exactly some epochs is not a token short of them.
        amount, size = round(amounts[tuple(r[n] for n in names)]), r["tokens"]
        rows.append((r["leaf"], amount // size if size else 1, amount % size if size else 0))
    plan = docs.sparkSession.createDataFrame(rows, "leaf long, whole int, rest long")

    # A prefix of the shuffled leaf is all ranks up to a cut, the first that reaches the budget.  Rank sums by
    # range find the range that holds the cut, and only that range's rows are put in order.
    rank = lambda i, w: F.xxhash64(F.lit(seed), w, i)
    ranked = (narrow.select("leaf", "id", "tokens").join(F.broadcast(plan), "leaf").where("rest > 0")
              .withColumn("rank", rank(F.col("id"), F.col("whole"))).withColumn("range", F.shiftright("rank", RANGE_SHIFT)))
    earlier = Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = (ranked.groupBy("leaf", "range", "rest").agg(F.sum("tokens").alias("size"))
             .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
             .where("before < rest and before + size >= rest").select("leaf", F.col("range").alias("edge"), "before"))
    edges = stored(edges, "mixture-edges")
    upto = Window.partitionBy("leaf").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (ranked.join(F.broadcast(edges), "leaf").where("range = edge")
            .withColumn("upto", F.sum("tokens").over(upto)).where("before + upto >= rest")
            .groupBy("leaf").agg(F.min("rank").alias("cut")))
    plan = stored(plan.join(cuts, "leaf", "left").select(
        F.col("leaf").alias(leaf), F.col("whole").alias(whole), F.col("cut").alias(cut)), "mixture-plan")

    in_prefix = F.coalesce(rank(F.col(id_column), F.col(whole)) <= F.col(cut), F.lit(False))
    chosen = (docs.withColumn(leaf, key).join(F.broadcast(plan), leaf)
              .withColumn(share, F.col(whole) + in_prefix.cast("int")).where(F.col(share) > 0))
    return without(chosen.drop(leaf, whole, cut), ["epoch"]).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col(share) - 1))).drop(share)

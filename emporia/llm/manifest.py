"""A Merkle manifest of a dataset: one root digest for all rows, and for each row a short proof that it belongs.

The rows of a group, in order, are leaves.  Every sixteen consecutive nodes form a run, whose digests together
make the node above, up to one subroot for each group; the subroots make a tree in the same way, up to the root.
At each level, window functions look a fixed number of rows back and ahead: they give a node its siblings, and the
first node of a run hashes the parent.  A changed row no longer folds to the root with the siblings on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.frames import stored

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS


def digest(*values: Column) -> Column:
    """The SHA-256 (lowercase hex) of values written one after another: ``-`` for null, else the length of the
    value's text in bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 without gaps in each ``group`` by ``order`` (nulls first), and the group's ``size``.

    Rows are sorted in ranges, so a group may span any number of tasks; a table with one row for each group
    and range holds what lies before."""
    ordered = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("range", F.shiftright("row", 33))  # the task's number is in the upper bits
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("group", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
             .select("group", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(Window.partitionBy("group")).alias("size")))
    return (ordered.join(parts, ["group", "range"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "range", "shift"))


def _with_siblings(level: DataFrame) -> DataFrame:
    """Nodes with their ``run`` and the joined digests of the run's nodes before (``left``) and after them (``right``)."""
    slot, length = F.col("place").bitwiseAND(FANOUT - 1), F.least(F.lit(FANOUT), F.col("size") - F.shiftleft("run", FANOUT_BITS))
    run = Window.partitionBy("group", "run").orderBy("place")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)).otherwise("") for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)).otherwise("") for k in range(1, FANOUT)]
    return level.withColumn("run", F.shiftright("place", FANOUT_BITS)).withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the groups' trees, ``leaves`` first.  A group ends at the level where it has one node."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1]).where((F.col("size") > 1) & (F.col("place").bitwiseAND(FANOUT - 1) == 0))
        levels.append(stored(first.select(
            "group", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).cast("long").alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest")), "manifest-level"))
        most = -(-most // FANOUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """Each group's last node, and the level it is on."""
    tops = [level.where("size = 1").select("group", "digest", F.lit(height).alias("height")) for height, level in enumerate(levels)]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _with_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``, the siblings of every node from them to the root, and ``subroot``.

    ``above`` has what holds from each group's top on: ``group``, ``height``, ``subroot`` and ``proof``."""
    known = None
    for height in range(len(levels) - 1, -1, -1):
        parents = above.where(F.col("height") == height).select("group", F.lit(0).cast("long").alias("run"), "subroot", "proof")
        if known is not None:
            parents = parents.unionByName(known.select("group", F.col("place").alias("run"), "subroot", "proof"))
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        known = (_with_siblings(levels[height]).join(parents, ["group", "run"])
                 .withColumn("proof", F.concat(own, "proof")).drop("left", "right", "run"))
    return known


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` (one value) and ``proof``, an array of ``left`` and ``right`` siblings, lowest first.

    ``leaf`` names the column with each row's own digest.  The leaves of a ``group`` ascend by ``order``, then by digest,
    nulls first; groups ascend by their text in UTF-8, null first.  Repeated rows are leaves of their own.  An empty
    table has no root and gives no rows.  Columns of ``rows`` named as results are replaced.
    """
    names = {c: f"column_{i}" for i, c in enumerate(rows.columns)}
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(key.alias("group"), F.col(leaf).alias("digest"), *(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    levels = _levels(_numbered(leaves, [names[order], "digest"]))
    subroots = _tops(levels).withColumnsRenamed({"group": "name", "height": "name_height"}).withColumn("group", F.lit(""))
    upper = _levels(_numbered(subroots, ["name"]))
    root = _tops(upper).select("digest").first()
    end = rows.sparkSession.range(1).select(F.lit("").alias("group"), F.lit(len(upper) - 1).alias("height"), F.lit("").alias("subroot"),
                                            F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = stored(_with_proofs(upper, end).select(F.col("name").alias("group"), F.col("name_height").alias("height"),
                                                   F.col("digest").alias("subroot"), "proof"), "subroots")
    results = ("subroot", "root", "proof")
    return _with_proofs(levels, above).select(
        *(F.col(n).alias(c) for c, n in names.items() if c.lower() not in results), "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings in ``proof``, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)

"""Stable sharding by a hierarchical weighted hash tree.

A row descends from regions to racks to shards.  At each level every child draws
``-ln(u) / weight`` from a hash of the row's key and the child's name, and the smallest draw
wins.  Each child's draw depends on that child alone, so when weights change, rows move only
between subtrees whose weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from emporia.llm.frames import unused, without

#: Parts of a shard within which rows are numbered; each is one sort group.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  Shards have a number and a weight, the others children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def uniform_tree(regions: int, racks: int, shards: int) -> Node:
    """Equal shards, numbered from 0, in equal racks and regions."""
    def rack(r: int, k: int) -> Node:
        first = (r * racks + k) * shards
        return Node(f"region{r}/rack{k}", tuple(Node(f"shard{s}", shard=s) for s in range(first, first + shards)))
    return Node("root", tuple(Node(f"region{r}", tuple(rack(r, k) for k in range(racks))) for r in range(regions)))


def shard_count(node: Node) -> int:
    return sum(map(shard_count, node.children)) if node.children else 1


def with_new_region(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard in a region of its own.  No other subtree changes its
    weight, so rows move into the new shard and nowhere else."""
    number = shard_count(tree)
    region = f"region{len(tree.children)}"
    rack = Node(f"{region}/rack0", (Node(f"shard{number}", shard=number, own_weight=weight),))
    return Node(tree.name, (*tree.children, Node(region, (rack,))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate; never zero or infinite."""
    hashed = F.pmod(F.xxhash64(key, F.lit(node.name)), F.lit(1 << 52))
    return -F.log((hashed + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(node.weight))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that ``key`` descends to.  A null key is a key like any other."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    draws = [F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(node.children)]
    winner = F.array_min(F.array(*draws))["child"]
    return F.element_at(F.array(*[F.lit(c.shard) for c in node.children]), winner + 1) \
        if not node.children[0].children else _descend(key, node, winner)


def _descend(key: Column, node: Node, winner: Column) -> Column:
    chosen = F.when(winner == 0, shard_of(key, node.children[0]))
    for i, child in enumerate(node.children[1:], 1):
        chosen = chosen.when(winner == i, shard_of(key, child))
    return chosen


def assign_shards(docs: DataFrame, tree: Node, id_column: str = "doc_id", shard_column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, decided by its id and the tree alone.  Rows with
    equal ids share a shard.  Nothing is shuffled."""
    return docs.withColumn(shard_column, shard_of(F.col(id_column), tree))


def number_slots(placed: DataFrame, id_column: str = "doc_id", shard_column: str = "shard") -> DataFrame:
    """``placed`` with ``slot``: 0, 1, 2 ... without gaps within each shard.

    A shard is numbered in ``SLOT_GROUPS`` hash groups at once; a small table of group sizes
    gives each group its first number.  Rows that repeat an id get slots of their own.
    """
    group, first = unused(placed, "slot_group", "first_slot")
    grouped = without(placed, ["slot"] if id_column != "slot" else []).withColumn(
        group, F.pmod(F.xxhash64(id_column), F.lit(SLOT_GROUPS)).cast("int"))
    before = Window.partitionBy(shard_column).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy(shard_column, group).count()
             .select(shard_column, group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)))
    within = Window.partitionBy(shard_column, group).orderBy(id_column)
    return (grouped.withColumn("slot", F.row_number().over(within))
            .join(sizes, [shard_column, group])
            .withColumn("slot", (F.col("slot") + F.col(first) - 1).cast("long"))
            .drop(group, first))

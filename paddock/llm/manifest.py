"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last
tree. To build a level, every node is spread by its slot into one column per child
of its parent (a pivot by conditional aggregates). Hashing the columns joined
together gives the parent; leaving out a node's own column gives its siblings.

Positions come from a range partitioning by group and order, so that a group of any
size is numbered by many tasks. No step gathers more than `FANOUT` nodes of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import stage

FANOUT = 16


def digest(*parts: Column) -> Column:
    """The SHA-256 of texts joined together, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value such that no two lists of values join to the same text: its length in bytes, a colon and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Write `rows` with each one's position within its group (`at`, from 0) and the group's size.

    `group` must not be NULL. Each range partition numbers its own rows; what lies
    before it in a group is added from the partitions' row counts.
    """
    by = [F.asc(group), *[F.asc_nulls_first(c) for c in order]]
    placed = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    parts = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return placed.join(parts, [group, "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of every group's tree, leaves (tree, at, size, hash) first.

    A group that has come down to one node has no further level. Parents also hold
    their children's hashes in `slots`.
    """
    found = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        slot = F.col("at") % FANOUT
        pivot = [F.max(F.when(slot == i, F.col("hash"))).alias(f"slot{i}") for i in range(FANOUT)]
        columns = [f"slot{i}" for i in range(FANOUT)]
        parents = (found[-1].where("size > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"), "size").agg(*pivot)
                   .select("tree", "at", F.ceil(F.col("size") / FANOUT).alias("size"),
                           F.sha2(F.concat_ws("", *columns), 256).alias("hash"), F.array(*columns).alias("slots")))
        found.append(stage(parents, "level"))
        size = -(-size // FANOUT)
    return found


def subroots(found: list[DataFrame]) -> DataFrame:
    """The last node of every group's tree, as (tree, hash)."""
    tops = [nodes.where("size = 1").select("tree", "hash") for nodes in found]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_siblings(found: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `above`: the siblings left and right of their branch, level by level up to the root.

    `tops` holds for each tree what is `above` its last node, and any columns that all
    its leaves should get. A parent hands its own list down to at most `FANOUT` children.
    """
    slots = [None, *found[1:]]
    given = [c for c in tops.columns if c not in ("tree", "above")]
    upper = None
    for depth in range(len(found) - 1, -1, -1):
        nodes = found[depth]
        here = nodes.where("size = 1").join(tops, "tree")
        if upper is not None:
            slot = (F.col("at") % FANOUT).cast("int")
            side = F.struct(F.concat_ws("", F.slice("_slots", F.lit(1), slot)).alias("left"),
                            F.concat_ws("", F.slice("_slots", slot + 2, F.lit(FANOUT))).alias("right"))
            below = (nodes.where("size > 1").withColumn("_parent", F.floor(F.col("at") / FANOUT))
                     .join(upper, ["tree", "_parent"]).withColumn("above", F.concat(F.array(side), F.col("_above"))))
            here = here.unionByName(below.select(*here.columns))
        if slots[depth] is not None:
            upper = here.select("tree", F.col("at").alias("_parent"), F.col("slots").alias("_slots"), F.col("above").alias("_above"), *given)
    return here


def folded(leaf: Column, above: Column) -> Column:
    """The root that follows from a leaf and the siblings above it."""
    return F.aggregate(above, leaf, lambda node, side: digest(side["left"], node, side["right"]))


def build_manifest(table: DataFrame, columns: list[str], id_column: str = "doc_id", group: str = "source",
                   changed: dict[str, Column] | None = None) -> DataFrame:
    """Hash every row into one root and return each row's place in the tree.

    Returns the id, `leaf`, `subroot` (its group's root), `root`, `above` (siblings by
    level, for `folded`) and `seen`: the leaf of the row as it is now, if `changed`
    gives other values for some columns, to find out which rows have been altered.

    Leaves are the hashes of `columns`, in order of the id within a group. Groups are in
    order of their name, NULL first. Rows with the same id are in order of their
    hashes, so repeated rows take neighbouring places and the root doesn't depend on
    how the table is stored. NULL is a value of its own, apart from an empty text;
    a NULL id comes first. Other columns aren't read. An empty table gives no rows.
    """
    now = changed or {}
    leaves = table.select(F.col(id_column).alias("_id"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          digest(*[field(F.col(c)) for c in columns]).alias("hash"),
                          digest(*[field(now.get(c, F.col(c))) for c in columns]).alias("seen"))
    trees = levels(numbered(stage(leaves, "leaves"), "tree", ["_id", "hash", "seen"]))
    groups = subroots(trees).select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "hash")
    top = levels(numbered(groups, "tree", ["name"]))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = subroots(top).select("tree", F.col("hash").alias("root"), nothing.alias("above"))
    tops = with_siblings(top, root).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", "above")
    return with_siblings(trees, tops).select(F.col("_id").alias(id_column), F.col("hash").alias("leaf"), "seen", "subroot", "root", "above")

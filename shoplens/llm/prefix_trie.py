"""The trie of openings that conversations share, with totals below every node.

A node is a distinct sequence of first turns.  It is named by its smallest member, the
smallest conversation that starts with it, and its depth.  Conversations can be long and
some openings very common, so totals are not passed up turn by turn.  Every tree of
openings is split at a centre instead, all trees at once: the totals at and below the
centre are added to the nodes between it and the top of its tree, the centre is taken out,
and what remains is split again.  A tree loses half of its size in every round, so there
are about as many rounds as binary digits in the size of the largest tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordering import with_global_position
from shoplens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 4096                     # turns of one conversation that one window holds
TREE = ["top", "top_depth"]      # a tree is named by its top node


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, ``content`` (a hash of role and text) and ``words`` of every turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first, and where that is equal by their content;
    repeated rows are turns of their own.  A null role or text counts as empty.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.array(F.xxhash64(role, text), F.xxhash64(F.lit(1), text, role)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = materialize(with_global_position(rows, ["conv_id", "turn", "content"], name="place"), "turns")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("depth"), "content", "words")


def _named_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with ``node``, the smallest conversation that has the same turns up to it.

    A prefix is known by the XOR of hashes of its turns, each taken with its depth.
    """
    marks = [F.xxhash64("depth", F.col("content")[i]) for i in (0, 1)]
    rows = turns.select("conv_id", "depth", "words", F.expr(f"depth div {BLOCK}").alias("block"),
                        marks[0].alias("a"), marks[1].alias("b"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"])
    known = rows.select("conv_id", "block", "depth", "words", *[F.bit_xor(c).over(inside).alias(c) for c in "ab"]).join(
        blocks, ["conv_id", "block"]).select("conv_id", "depth", "words", *[
            F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"])
    known = materialize(known, "prefixes")
    names = known.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("node"))
    return materialize(known.join(names, ["depth", "a", "b"]).select("conv_id", "depth", "node", "words"), "prefixes")


def _split(trees: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split every tree at its centre; returns what is left and the totals that nodes gain.

    ``trees`` has a row for each conversation and node on its path: the tree, ``conv_id``,
    ``depth``, ``node``, ``last`` (the conversation's greatest depth in this tree) and the
    node's values, which stand on the row of its smallest member only.

    The size of a node is the number of rows at and below it.  At most one child of a node
    has as many binary digits in its size as the node, so the nodes with as many as the top
    lie on one path; the centre is the lowest of them.
    """
    size = F.sum(F.col("last") - F.col("depth") + 1)
    sized = trees.groupBy(*TREE, "node", "depth").agg(F.length(F.bin(size)).alias("digits"))
    centres = sized.groupBy(*TREE).agg(F.max(F.struct("digits", "depth", "node")).alias("c")).select(
        *TREE, F.col("c.depth").alias("cut"), F.col("c.node").alias("centre"))
    split = trees.join(centres, TREE)
    is_centre = (F.col("depth") == F.col("cut")) & (F.col("node") == F.col("centre"))
    through = split.where(is_centre | (F.col("depth") == F.col("cut") + 1)).groupBy(*TREE, "conv_id").agg(
        F.max(is_centre).alias("through"), F.max(F.when(F.col("depth") > F.col("cut"), F.col("node"))).alias("child"))
    split = materialize(split.join(through, [*TREE, "conv_id"], "left").withColumn(
        "through", F.coalesce("through", F.lit(False))), "trees")

    below = F.col("through") & (F.col("depth") >= F.col("cut"))
    totals = split.where(below).groupBy(*TREE).agg(*[F.sum(v).alias(v) for v in values])
    path = split.where((F.col("conv_id") == F.col("centre")) & (F.col("depth") <= F.col("cut")))
    gained = path.select(*TREE, "node", "depth").join(totals, TREE).select("node", "depth", *values)

    left = split.where(~is_centre).select(
        F.when(below, F.col("child")).otherwise(F.col("top")).alias("top"),
        F.when(below, F.col("cut") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        "conv_id", "depth", "node",
        F.when(F.col("through") & ~below, F.col("cut") - 1).otherwise(F.col("last")).alias("last"), *values)
    return left, gained


def totals_below(paths: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over each node and all nodes below it, by ``node`` and ``depth``.

    ``paths`` has ``conv_id``, ``depth`` from 1, ``node`` and the values for every turn.
    """
    tops = paths.groupBy("conv_id").agg(F.max("depth").alias("last"), F.min(F.when(F.col("depth") == 1, F.col("node"))).alias("top"))
    own = [F.when(F.col("node") == F.col("conv_id"), F.col(v)).otherwise(F.lit(0).cast("long")).alias(v) for v in values]
    trees = paths.join(tops, "conv_id").select("top", F.lit(1).cast("long").alias("top_depth"), "conv_id", "depth", "node",
                                               "last", *own)
    rounds = []
    while not rounds or not trees.isEmpty():
        trees, gained = _split(trees, values)
        rounds.append(gained)
    return reduce(DataFrame.union, rounds).groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and for each conversation the node at which it ends.

    ``turns`` is what ``number_turns`` gives.  ``conversations`` has every ``conv_id``,
    also those without turns, which end at the root (depth 0); repeated ids count once.

    Nodes: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, itself included) and ``saved_tokens``: the words that need not be read again,
    summed over its subtree, when every node's last turn is read once for all its members.
    Ends: ``conv_id`` and ``depth`` of a node, and ``member``.  Without conversations both
    are empty.
    """
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct()
    rows = _named_prefixes(turns)
    own = rows.where("conv_id = node").select("node", "depth", "words")
    parents = rows.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    sizes = rows.groupBy("node", "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    nodes = own.join(parents, ["node", "depth"], "left").join(sizes, ["node", "depth"])
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "nodes")

    values = ["n_leaves", "saved_tokens"]
    paths = rows.select("conv_id", "depth", "node").join(nodes.select("node", "depth", *values), ["node", "depth"])
    totals = materialize(totals_below(paths, values), "totals")
    known = nodes.drop(*values).join(totals, ["node", "depth"])

    smallest, members = everyone.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    root = totals.where("depth = 1").agg(
        F.lit(smallest).cast(turns.schema["conv_id"].dataType).alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast(turns.schema["conv_id"].dataType).alias("parent_conv_id"), F.lit(members).cast("long").alias("n_convs"),
        F.count(F.lit(1)).alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).where(F.lit(members > 0))
    parent: Column = F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent"))
    trie = root.union(known.select(F.col("node").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs",
                                   "n_children", *values))

    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"))
    ends = everyone.join(last, "conv_id", "left").select(
        F.coalesce("end.node", F.lit(smallest)).alias("conv_id"), F.coalesce("end.depth", F.lit(0)).alias("depth"),
        F.col("conv_id").alias("member"))
    return trie, ends

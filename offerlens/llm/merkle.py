"""A Merkle tree over a table: one root for all of it, and a proof for every record.

A record's leaf is a SHA-256 digest of its fields. The leaves of each group
(a language, say) are taken in the order of their key, and every ``FAN``
neighbouring nodes become the digest of their joined digests, level by level,
until one node is left: the group's root. The groups' roots, in the order of
their names, make up the table's root in the same way.

A parent keeps a copy of its hash state before each child. To see what the root
would be with another child, the state before that child is resumed with the
new digest and the children to its right; those to its left are not read again.

A tree is cut into blocks of ``FAN ** height`` neighbouring nodes. Each block is
hashed by one task, and the blocks' roots are the next level's nodes, so a tree of
any size takes a few rounds and no task sees more than a block of it.

Nulls: a null field differs from an empty text; a null key comes first, a null
group is a group of its own before all others. Repeated keys are ordered by their
leaves, and repeated records are leaves of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import sent_if_small, settled

FAN = 2
HEIGHT = 12  # levels of a block

_NODE = "tree string, place long, size long, digest string"
_PATH = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields; each is written with its length, so no two records look alike."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _needed(size: int, height: int) -> int:
    """Levels that a block of up to ``height`` adds to a tree with so many nodes."""
    return next((needed for needed in range(height) if FAN**needed >= size), height)


def _levels(nodes: list[str], height: int) -> tuple[list[list[tuple]], str]:
    """The parents of each level, as the states before their children and these, and the top node."""
    levels = []
    for _ in range(height):
        parents, digests = [], []
        for first in range(0, len(nodes), FAN):
            state, states, children = hashlib.sha256(), [], nodes[first : first + FAN]
            for child in children:
                states.append(state.copy())
                state.update(child.encode())
            parents.append((states, children))
            digests.append(state.hexdigest())
        levels.append(parents)
        nodes = digests
    return levels, nodes[0]


def _branch(levels: list[list[tuple]], place: int) -> list[tuple]:
    """For each parent above a node: its state before the branch, and the digests to the left and right."""
    steps = []
    for parents in levels:
        place, slot = divmod(place, FAN)
        states, children = parents[place]
        steps.append((states[slot], children[:slot], children[slot + 1 :]))
    return steps


def _block(rows: pa.Table, height: int) -> tuple[pa.Table, list[list[tuple]], str]:
    rows = rows.sort_by("place")
    return rows, *_levels(rows["digest"].to_pylist(), _needed(rows["size"][0].as_py(), height))


def _top(rows: pa.Table, height: int) -> pa.Table:
    """A block's top node, as a node of the next level."""
    _, _, digest = _block(rows, height)
    tree, place, size = (rows[name][0].as_py() for name in ("tree", "place", "size"))
    return pa.table({"tree": [tree], "place": [place // FAN**height], "size": [-(-size // FAN**height)], "digest": [digest]})


def _paths(rows: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """For each node of a block, the digests beside its branch up to the table's root."""
    rows, levels, _ = _block(rows, height)
    upper = above["path"][0].as_py()
    paths = [[{"left": "".join(left), "right": "".join(right)} for _, left, right in _branch(levels, place)] + upper for place in range(len(rows))]
    kinds = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"tree": rows["tree"], "place": rows["place"], "subroot": pa.array([above["subroot"][0].as_py()] * len(rows), pa.string()), "path": pa.array(paths, kinds)})


def _digests(joined: str) -> list[str]:
    return [joined[at : at + 64] for at in range(0, len(joined), 64)]


def _proofs(rows: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """For each leaf of a block, the digests beside its branch and the root that its present digest leads to."""
    rows, levels, _ = _block(rows, height)
    upper = above["path"][0].as_py()
    upper_siblings = [digest for step in upper for digest in _digests(step["left"] + step["right"])]
    upper_states = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in upper]
    siblings, roots = [], []
    for place, digest in enumerate(rows["found"].to_pylist()):
        beside = []
        for state, left, right in _branch(levels, place):
            beside += left + right
            state = state.copy()
            state.update("".join([digest, *right]).encode())
            digest = state.hexdigest()
        for state, right in upper_states:
            state = state.copy()
            state.update(digest.encode() + right)
            digest = state.hexdigest()
        siblings.append(beside + upper_siblings)
        roots.append(digest)
    return pa.table(
        {
            "key": rows["key"],
            "leaf": rows["digest"],
            "subroot": pa.array([above["subroot"][0].as_py()] * len(rows), pa.string()),
            "siblings": pa.array(siblings, pa.list_(pa.string())),
            "folded_root": pa.array(roots, pa.string()),
        }
    )


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their ``place`` in their tree and the tree's ``size``, in ranges sorted by many tasks."""
    ranged = settled(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    counts = ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(sent_if_small(settled(starts)), ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _in_blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / FAN**height).alias("block"))


def _grown(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of trees and of all block levels above them; the last has one node for each tree."""
    levels = [nodes]
    while levels[-1].where("size > 1").limit(1).count():
        blocks = _in_blocks(levels[-1].select("tree", "place", "size", "digest"), height)
        levels.append(settled(blocks.applyInArrow(lambda rows: _top(rows, height), _NODE)))
    return levels


def _descended(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The paths of the lowest of ``levels`` whose blocks' top nodes have the paths ``above``."""
    for nodes in reversed(levels):
        tops = above.groupBy("tree", F.col("place").alias("block"))
        blocks = _in_blocks(nodes.select("tree", "place", "size", "digest"), height).cogroup(tops)
        above = settled(blocks.applyInArrow(lambda rows, top: _paths(rows, top, height), f"tree string, place long, subroot string, path {_PATH}"))
    return above


def proofs(records: DataFrame, height: int = HEIGHT) -> DataFrame:
    """A proof for each record, and whether its present content still leads to the table's root.

    ``records`` has ``key`` (a long), ``group`` (a string), ``leaf``, the digest that was
    recorded, and ``found``, the digest of what is there now (null: the same). Returns ``key``, ``leaf``,
    ``subroot`` (the group's root), ``root``, ``siblings`` (the digests beside the record's
    branch, level by level and from left to right), ``folded_root`` (the root that ``found``
    leads to with those) and ``verified``.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))  # keeps the order of the names, null before the empty one
    leaves = settled(records.select(tree.alias("tree"), F.col("key").cast("long").alias("key"), F.col("leaf").alias("digest"), "found"))
    leaves = leaves.withColumn("found", F.coalesce("found", "digest"))
    levels = _grown(settled(_placed(leaves, "key", "digest")), height)

    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = _grown(settled(_placed(roots, "name")), height)
    top = groups[-1].select("digest").first()
    path = F.array().cast(_PATH).alias("path")
    above = _descended(groups[:-1], groups[-1].select("tree", "place", F.lit("").alias("subroot"), path), height)
    named = groups[0].select("place", F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    above = named.join(above.select("place", "path"), "place").select("tree", F.lit(0).cast("long").alias("place"), "subroot", "path")
    above = _descended(levels[1:-1], above, height)

    tops = above.groupBy("tree", F.col("place").alias("block"))
    blocks = _in_blocks(levels[0], height).cogroup(tops)
    found = blocks.applyInArrow(lambda rows, top: _proofs(rows, top, height), "key long, leaf string, subroot string, siblings array<string>, folded_root string")
    root = F.lit(top["digest"] if top else None).cast("string")
    return found.select("key", "leaf", "subroot", root.alias("root"), "siblings", "folded_root", (F.col("folded_root") == root).alias("verified"))

"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Every row is a leaf. The leaves of one group (for example, of one source) form
a tree in the order of their key, and the roots of these trees, ordered by
group, form a last tree. In each tree, every run of ``FANOUT`` neighbours is
hashed into one node until one is left; the last run may be shorter.

Trees are stored as aligned blocks of ``HEIGHT`` levels. One task builds a block
from its leaves; the roots of the blocks are the leaves of the next round, so
each round has ``FANOUT ** HEIGHT`` times fewer nodes and no task holds a tree.
Inside a block the nodes lie in van Emde Boas order: the upper half of the
levels comes first, then each subtree below it, both split again in the same
way. Plain arithmetic gives a node's place (:func:`address`), and the nodes of a
path lie close together whatever the size of a memory page.

Digests are lower-case hex text; a node is the SHA-256 of its children's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongbox.llm.common import written

#: Neighbours that are hashed together.
FANOUT = 16
#: Levels that one stored block covers.
HEIGHT = 2
WIDTH = FANOUT**HEIGHT

PROOF = "array<struct<place:int,siblings:string>>"
DIGEST_BYTES = 32


def digest_of(*columns: str | Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text, or as ``-`` if NULL."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


# -- the layout of one block ---------------------------------------------------
def size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: int) -> int:
    """Place of the ``index``-th node at ``depth`` below the root in a tree with so many levels."""
    place = 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        subtree, index = divmod(index, FANOUT**depth)
        place += size(upper) + subtree * size(levels)
    return place


def height_of(nodes: int) -> int:
    """Levels above so many neighbours."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def stored_block(digests: list[str], height: int) -> bytes:
    """The tree over a block's leaves, as digests in van Emde Boas order; missing nodes are zeros."""
    nodes = bytearray(DIGEST_BYTES * size(height + 1))
    for depth in range(height, -1, -1):
        for i, digest in enumerate(digests):
            at = DIGEST_BYTES * address(height + 1, depth, i)
            nodes[at : at + DIGEST_BYTES] = bytes.fromhex(digest)
        if depth:
            runs = ("".join(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT))
            digests = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
    return bytes(nodes)


def siblings(nodes: bytes, height: int, leaves: int, slot: int) -> list[dict]:
    """Per level from a leaf up: its place in its run, and the digests of the others in the run."""
    found = []
    for depth in range(height, 0, -1):
        first = slot - slot % FANOUT
        run = (address(height + 1, depth, i) for i in range(first, min(first + FANOUT, leaves)) if i != slot)
        others = "".join(nodes[DIGEST_BYTES * a : DIGEST_BYTES * (a + 1)].hex() for a in run)
        found.append({"place": slot - first, "siblings": others})
        slot, leaves = slot // FANOUT, -(-leaves // FANOUT)
    return found


# -- building ------------------------------------------------------------------
@dataclass
class Tree:
    """Leaves with their ``tree``, place ``at`` and the tree's number of leaves ``n``, and one frame of blocks per round."""

    leaves: DataFrame
    rounds: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """``tree, root``, one row per tree."""
        found = None
        for blocks in self.rounds:
            last = blocks.where(F.col("n") <= WIDTH).select("tree", "root")
            found = last if found is None else found.unionAll(last)
        return found


@dataclass
class Manifest:
    """One tree per group, and the tree over their roots."""

    groups: Tree
    top: Tree


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with their place ``at`` in the order of ``order`` and ``digest`` inside their tree, and its size ``n``.

    Rows are sorted across tasks by ranges, so a large tree is spread over many;
    only the number of rows per tree and task is summed up.
    """
    keys = ["tree", order, "digest", "__row"]
    spread = rows.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = written(spread.drop("__row").withColumn("__seq", F.monotonically_increasing_id()), "ordered-leaves")
    stored = stored.withColumn("__part", F.shiftright("__seq", 33))
    parts = stored.groupBy("tree", "__part").agg(F.min("__seq").alias("__first"), F.count("*").alias("__rows"))
    before = Window.partitionBy("tree").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "__part", (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(Window.partitionBy("tree")).alias("n"),
    )
    placed = stored.join(parts, ["tree", "__part"]).withColumn("at", F.col("__seq") + F.col("__shift"))
    return placed.select(*rows.columns, "at", "n")


BLOCK = "tree string, block bigint, n bigint, leaves int, nodes binary, root string"


def _store(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    n, digests = nodes["n"][0].as_py(), nodes["digest"].to_pylist()
    packed = stored_block(digests, min(HEIGHT, height_of(n)))
    row = {"tree": nodes["tree"][0].as_py(), "block": nodes["at"][0].as_py() // WIDTH, "n": n, "leaves": len(digests)}
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("n", pa.int64()), ("leaves", pa.int32()), ("nodes", pa.binary()), ("root", pa.string())])
    return pa.Table.from_pylist([row | {"nodes": packed, "root": packed[:DIGEST_BYTES].hex()}], schema)


def _tree(rows: DataFrame, order: str) -> Tree:
    leaves = written(_numbered(rows, order), "manifest-leaves")
    largest = leaves.agg(F.max("n")).first()[0] or 0
    rounds, nodes = [], leaves.select("tree", "at", "n", "digest")
    while not rounds or largest > 1:
        block = F.floor(F.col("at") / WIDTH)
        rounds.append(written(nodes.groupBy("tree", block.alias("block")).applyInArrow(_store, BLOCK), "manifest-blocks"))
        larger = rounds[-1].where(F.col("n") > WIDTH)
        nodes = larger.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), F.col("root").alias("digest"))
        largest = -(-largest // WIDTH)
    return Tree(leaves, rounds)


def build(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` holds their digests.

    Groups are ordered by their text, the NULL group first; rows by ``order``,
    NULL first, and by digest where it repeats. Rows may be equal: each is a
    leaf of its own. An empty table gives a manifest without a root. The other
    columns of ``rows`` are kept; they must not be named ``tree``, ``digest``, ``at``,
    ``n``, ``proof``, ``subroot`` or ``root``.
    """
    tag = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    groups = _tree(rows.select(*rows.columns, tag.alias("tree"), F.col(digest).alias("digest")), order)
    roots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    return Manifest(groups, _tree(roots, "group"))


# -- proofs --------------------------------------------------------------------
def _proved(tree: Tree, rows: DataFrame, last: DataFrame, level: int = 0) -> DataFrame:
    """``rows`` (with ``tree`` and ``at``) with what ``last`` says of their tree, its proof preceded by the rows' own siblings."""
    blocks = tree.rounds[level].drop("root")
    ends = blocks.where(F.col("n") <= WIDTH).join(last, "tree")
    if level + 1 < len(tree.rounds):
        upper = blocks.where(F.col("n") > WIDTH).withColumn("at", F.col("block"))
        ends = ends.unionByName(_proved(tree, upper, last, level + 1).drop("at"))
    known = last.columns[1:]
    schema = T.StructType([*rows.schema, *last.schema[1:]])
    with_block = rows.withColumn("__block", F.floor(F.col("at") / WIDTH))
    names = rows.columns

    def prove(left: pa.Table, right: pa.Table) -> pa.Table:
        block = right.slice(0, 1).to_pylist()[0]
        height = min(HEIGHT, height_of(block["n"]))
        out = left.select(names)
        proofs = [siblings(block["nodes"], height, block["leaves"], at % WIDTH) + block["proof"] for at in left["at"].to_pylist()]
        for name in known:
            kind = right.schema.field(name).type
            out = out.append_column(name, pa.array(proofs if name == "proof" else [block[name]] * len(left), kind))
        return out

    sides = with_block.groupBy("tree", "__block"), ends.withColumnRenamed("block", "__block").groupBy("tree", "__block")
    return sides[0].cogroup(sides[1]).applyInArrow(prove, schema)


def prove(manifest: Manifest, rows: DataFrame | None = None) -> DataFrame:
    """The manifest's rows, or those of them in ``rows``, with ``subroot``, ``root`` and ``proof``.

    ``proof`` holds, from the leaf up to the root, the place in the run and the
    joined digests of its other members; :func:`folded` recomputes the root from it.
    """
    none = F.array().cast(PROOF).alias("proof")
    top = _proved(manifest.top, manifest.top.leaves, manifest.top.roots.select("tree", none, "root"))
    last = top.select(F.col("group").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    rows = manifest.groups.leaves if rows is None else rows
    return _proved(manifest.groups, rows, last).drop("tree", "digest", "at", "n")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    def up(own: Column, level: Column) -> Column:
        cut = level["place"] * (2 * DIGEST_BYTES)
        return F.sha2(F.concat(F.left(level["siblings"], cut), own, F.substring(level["siblings"], cut + 1, F.length(level["siblings"]))), 256)

    return F.aggregate(proof, leaf, up)


def verify(rows: DataFrame, group: str, order: str, columns: list[str], received: dict[str, str]) -> DataFrame:
    """Checks what arrived of each row against the manifest of the rows as they were.

    ``received`` names, for columns that may have changed on the way, the column
    that holds the arrived value. Returns ``order``, ``leaf``, ``subroot``, ``root``,
    ``proof``, ``folded_root`` (from the arrived values and the original siblings) and ``verified``.
    """
    arrived = digest_of(*(received.get(c, c) for c in columns))
    changed = F.exists(F.array(*(~F.col(new).eqNullSafe(F.col(old)) for old, new in received.items())), lambda x: x)
    leaves = rows.select(group, order, digest_of(*columns).alias("leaf"), F.when(changed, arrived).alias("arrived"))
    proved = prove(build(leaves, group, order))
    root = folded(F.coalesce("arrived", "leaf"), F.col("proof"))
    proved = proved.select(order, "leaf", "subroot", "root", "proof", root.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))

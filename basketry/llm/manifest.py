"""A hash tree over a document table, which proves any single row against one root digest.

Rows of a group (a language) are leaves in the order of their ids. Pairs of neighbours are
hashed into their parent until one digest is left, and the groups' digests are joined the same
way into the root. Leaves are dealt into aligned blocks, so each task builds whole subtrees;
the blocks' own digests are the leaves of the next, far smaller tree.

A changed row makes a new version of the tree that shares every node with the old one except
the changed leaf's ancestors: those in its block are copied there, and the copy goes on through
the digests that stand beside the block's path further up.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from basketry.llm.storage import stored
from basketry.operators.tiles import sort_key, with_position

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# A block has 2 to this power leaves.
BLOCK_LEVELS = 12
# Sides of a proof's digests: before or after the path. A node without a neighbour has none.
BEFORE, AFTER, ALONE = "<", ">", "-"

NODE_SCHEMA = "tree long, position long, digest string, nodes long"
PATH_SCHEMA = "tree long, position long, above string, subroot string, root string"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value, or "-" for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(digests: str) -> str:
    """The digest of one or more digests written one after another."""
    return sha256(digests.encode("ascii")).hexdigest()


class Subtree:
    """All nodes above a run of leaves, up to the block's own or the tree's last one."""

    def __init__(self, leaves: list[str], nodes: int, most_levels: int):
        """``nodes`` counts all nodes of the tree at the leaves' level."""
        self.levels = [leaves]
        for _ in range(min(most_levels, (nodes - 1).bit_length())):
            below = self.levels[-1]
            self.levels.append([joined("".join(below[i:i + 2])) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def proofs(self, above: str) -> list[str]:
        """For each leaf, the digests beside its path with their sides, ending with ``above``."""
        proofs = [above]
        for level in reversed(self.levels[:-1]):
            beside = [BEFORE + level[i - 1] if i % 2 else AFTER + level[i + 1] if i + 1 < len(level) else ALONE
                      for i in range(len(level))]
            proofs = [own + proofs[i // 2] for i, own in enumerate(beside)]
        return proofs

    def version(self, leaf: int, digest: str) -> list[str]:
        """The ancestors of a changed leaf, lowest first; all other nodes are those of this tree."""
        path = [digest]
        for level in self.levels[:-1]:
            pair = level[leaf - leaf % 2:leaf - leaf % 2 + 2]
            pair[leaf % 2] = path[-1]
            path.append(joined("".join(pair)))
            leaf //= 2
        return path


def continued(digest: str, above: str) -> str:
    """The root that a block's changed digest leads to, given what stands beside its path."""
    at = 0
    while at < len(above):
        side, end = above[at], at + (1 if above[at] == ALONE else 65)
        beside = above[at + 1:end]
        digest = joined(beside + digest if side == BEFORE else digest + beside)
        at = end
    return digest


def join_groups(table: pa.Table) -> pa.Table:
    """The root over all groups' digests, and what stands beside each group's path to it."""
    rows = table.sort_by("tree")
    subroots = rows.column("digest").to_pylist()
    tree = Subtree(subroots, len(subroots), len(subroots))
    return pa.table({"tree": rows.column("tree"), "position": rows.column("position"), "above": tree.proofs(""),
                     "subroot": subroots, "root": [tree.top] * len(subroots)})


class Blocks:
    """The steps over blocks of 2 to the power ``levels`` neighbouring nodes."""

    def __init__(self, levels: int):
        self.levels = levels

    def subtree(self, table: pa.Table) -> tuple[Subtree, pa.Table]:
        rows = table.sort_by("position")
        return Subtree(rows.column("digest").to_pylist(), rows.column("nodes")[0].as_py(), self.levels), rows

    def next_layer(self, table: pa.Table) -> pa.Table:
        tree, rows = self.subtree(table)
        return pa.table({"tree": [rows.column("tree")[0].as_py()],
                         "position": [rows.column("position")[0].as_py() >> self.levels], "digest": [tree.top],
                         "nodes": [-(-rows.column("nodes")[0].as_py() >> self.levels)]})

    def paths(self, nodes: pa.Table, above: pa.Table) -> pa.Table:
        tree, rows = self.subtree(nodes)
        return pa.table({"tree": rows.column("tree"), "position": rows.column("position"),
                         "above": tree.proofs(above.column("above")[0].as_py()),
                         "subroot": pa.repeat(above.column("subroot")[0], len(rows)),
                         "root": pa.repeat(above.column("root")[0], len(rows))})

    def prove(self, leaves: pa.Table, above: pa.Table) -> pa.Table:
        tree, rows = self.subtree(leaves)
        up, root = above.column("above")[0].as_py(), above.column("root")[0].as_py()
        folded = [root if digest is None else continued(tree.version(i, digest)[-1], up)
                  for i, digest in enumerate(rows.column("received").to_pylist())]
        return pa.table({
            "doc_id": rows.column("doc_id"), "leaf": rows.column("digest"),
            "subroot": pa.repeat(above.column("subroot")[0], len(rows)), "root": pa.repeat(root, len(rows)),
            "proof": tree.proofs(up), "folded_root": pa.array(folded, pa.string())})

    def grouped(self, nodes: DataFrame) -> GroupedData:
        return nodes.groupBy("tree", F.shiftright("position", self.levels).alias("block"))

    def beneath(self, nodes: DataFrame, above: DataFrame) -> PandasCogroupedOps:
        """Each block's nodes beside the row of ``above`` for the block itself."""
        return self.grouped(nodes).cogroup(above.groupBy("tree", F.col("position").alias("block")))


def manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
             columns: tuple[str, ...] = COLUMNS, received: Mapping[str, str] | None = None,
             block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    ``columns`` are hashed into each row's leaf. ``received`` names, for some of them, the column
    of ``docs`` that holds the value as it was read later. ``folded_root`` is the root that the
    row as received leads to, and ``verified`` whether it is the true one. ``proof`` lists the
    digests beside the row's path upwards, each with its side ("<" before, ">" after), and a "-"
    where a node has no neighbour.

    Groups are ordered by their names' bytes, a null group first. Rows with equal ids are ordered
    by their digests, so equal rows are leaves of their own and results don't depend on the order
    of rows. Nulls and empty texts differ. Other columns are ignored; no rows give no rows.
    """
    received = dict(received or {})
    changed = F.lit(False)
    for column, later in received.items():
        changed = changed | ~docs[column].eqNullSafe(docs[later])
    rows = stored(docs.select(
        docs[id_col].alias("doc_id"), docs[group_col].alias("group"),
        row_digest([docs[c] for c in columns]).alias("digest"),
        F.when(changed, row_digest([docs[received.get(c, c)] for c in columns])).alias("received")), "leaves")

    # One row per group, so one task can number the groups and join their digests.
    by_name = Window.orderBy("group")
    groups = (rows.groupBy("group").agg(F.count(F.lit(1)).alias("nodes"))
              .select("group", "nodes", (F.row_number().over(by_name) - 1).cast("long").alias("tree"),
                      (F.sum("nodes").over(by_name) - F.col("nodes")).alias("before")))
    groups = stored(groups, "tree-groups")
    placed = with_position(rows, sort_key(*[(F.col(c), True, True) for c in ("group", "doc_id", "digest", "received")]))
    leaves = stored(placed.join(groups, placed["group"].eqNullSafe(groups["group"]))
                    .select("tree", (F.col("_position") - F.col("before") - 1).alias("position"), "digest",
                            "nodes", "doc_id", "received"), "tree-leaves")

    blocks = Blocks(block_levels)
    up, down, prove = blocks.next_layer, blocks.paths, blocks.prove
    # From the leaves to one node a group, each layer 2 to the power of block_levels times smaller.
    layers, most = [leaves], groups.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        layers.append(stored(blocks.grouped(layers[-1].select("tree", "position", "digest", "nodes"))
                             .applyInArrow(lambda nodes: up(nodes), NODE_SCHEMA), "tree-layer"))
        most = -(-most >> block_levels)
    # And back again with what stands beside each block's path.
    above = layers[-1].select("tree", "position", "digest").groupBy().applyInArrow(join_groups, PATH_SCHEMA)
    for nodes in reversed(layers[1:-1]):
        above = blocks.beneath(nodes, above).applyInArrow(lambda nodes, above: down(nodes, above), PATH_SCHEMA)
    proved = blocks.beneath(leaves, above).applyInArrow(
        lambda leaves, above: prove(leaves, above),
        f"doc_id {dict(rows.dtypes)['doc_id']}, leaf string, subroot string, root string, proof string, "
        "folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def beside(proof: Column) -> Column:
    """The digests of a proof written one after another, without their sides."""
    return F.translate(proof, BEFORE + AFTER + ALONE, "")

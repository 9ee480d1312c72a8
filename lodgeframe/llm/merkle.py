"""A Merkle manifest of a dataset, and proofs that single records belong to it.

Every record becomes a leaf. The leaves of one group, in key order, form a tree
whose nodes hash up to 16 children; the groups' roots form a tree above them.
Whoever trusts the one root can check a record with the digests beside its path.

Proofs of neighbouring records share most of their nodes. Leaves are therefore
handled in runs of neighbours, each by one octopus multiproof: the run works out
which nodes it can't derive from its own leaves, fetches only these, once, derives
all shared inner nodes and reads every single proof off them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeframe.llm.storage import saved, shared_folder
from lodgeframe.operators.sequencing import row_numbers

#: Children of a node are 2 ** FAN of the level below.
FAN = 4
WIDTH = 1 << FAN
#: Neighbouring leaves that share a multiproof.
RUN = 4096
#: Number of the tree whose leaves are the other trees' roots.
TOP = -1

PROVED = "leaf string, subroot string, proof_sha256 string, folded_root string"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or as ``-`` if it is NULL."""
    texts = [c.cast("string") for c in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def _levels(leaves: DataFrame, widest: int) -> list[DataFrame]:
    """Nodes ``tree, level, place, width, digest`` of every level; ``width`` is the number of nodes on a tree's level."""
    levels = [leaves]
    while widest > 1:
        below = levels[-1].where("width > 1")
        parents = below.groupBy("tree", "level", F.shiftright("place", FAN).alias("parent")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("children"), F.first("width").alias("width")
        )
        levels.append(saved(parents.select(
            "tree",
            (F.col("level") + 1).alias("level"),
            F.col("parent").alias("place"),
            (F.shiftright(F.col("width") - 1, FAN) + 1).alias("width"),
            F.sha2(F.array_join("children.digest", "").cast("binary"), 256).alias("digest"),
        ), "merkle-level"))
        widest = (widest - 1 >> FAN) + 1
    return levels


def _missing(spans: DataFrame, widest: int) -> DataFrame:
    """The nodes ``run, tree, level, place`` that the leaves ``low`` to ``high`` of a tree need but can't give themselves."""
    height = 0
    while widest > 1:
        height, widest = height + 1, (widest - 1 >> FAN) + 1
    per_level = spans.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(height))))
    up = f"CAST(level * {FAN} AS INT)"
    per_level = per_level.selectExpr(
        "run", "tree", "level", f"shiftright(low, {up}) AS low", f"shiftright(high, {up}) AS high", f"shiftright(width - 1, {up}) AS last"
    ).where("last > 0")
    first = F.col("low") - F.col("low") % WIDTH
    last = F.least(F.col("high") - F.col("high") % WIDTH + (WIDTH - 1), "last")
    none = F.array().cast("array<bigint>")
    before = F.when(first < F.col("low"), F.sequence(first, F.col("low") - 1)).otherwise(none)
    after = F.when(F.col("high") < last, F.sequence(F.col("high") + 1, last)).otherwise(none)
    return per_level.select("run", "tree", "level", F.explode(F.concat(before, after)).alias("place"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class _Multiproof:
    """All nodes that a run of leaves has been given or can derive, and the digests beside each."""

    def __init__(self, nodes: dict[tuple[int, int], dict[int, str]], widths: dict[int, int]):
        self.nodes, self.widths = nodes, widths
        self.beside: dict[tuple[int, int, int], tuple[str, str]] = {}
        self.above: dict[tuple[int, int, int] | None, str] = {}

    def derive(self, tree: int, own: Sequence[int]) -> str:
        """Root of ``tree`` from the nodes given and the leaves at the places ``own``."""
        level, width = 0, self.widths[tree]
        while width > 1:
            known, parents = self.nodes[tree, level], self.nodes.setdefault((tree, level + 1), {})
            own = sorted({i >> FAN for i in own})
            for parent in own:
                places = range(parent << FAN, min((parent + 1) << FAN, width))
                children = "".join(known[i] for i in places)
                parents[parent] = _sha256(children)
                for k, i in enumerate(places):
                    self.beside[tree, level, i] = children[: 64 * k], children[64 * (k + 1) :]
            level, width = level + 1, (width - 1 >> FAN) + 1
        return self.nodes[tree, level][0]

    def parent(self, node: tuple[int, int, int]) -> tuple[int, int, int] | None:
        """The node above one that has siblings; the root of a tree counts as a leaf of the tree of roots."""
        tree, level, place = node[0], node[1] + 1, node[2] >> FAN
        if (tree, level, place) not in self.beside and tree != TOP:
            tree, level, place = TOP, 0, tree
        return (tree, level, place) if (tree, level, place) in self.beside else None

    def leaf(self, tree: int, place: int) -> tuple[int, int, int] | None:
        """Where the path of a leaf begins. A tree of one leaf is its own root."""
        return (tree, 0, place) if (tree, 0, place) in self.beside else self.parent((tree, 0, place))

    def siblings(self, node: tuple[int, int, int] | None) -> str:
        """The digests beside the path from a node to the root of all trees, from bottom to top."""
        if node is None:
            return ""
        parent = self.parent(node)
        if parent not in self.above:
            self.above[parent] = self.siblings(parent)
        return "".join(self.beside[node]) + self.above[parent]

    def fold(self, digest: str, node: tuple[int, int, int] | None) -> str:
        """The root that a node with this digest would give."""
        while node is not None:
            before, after = self.beside[node]
            digest, node = _sha256(before + digest + after), self.parent(node)
        return digest


def _proofs(leaves: pa.Table, fetched: pa.Table, trees: int) -> pa.Table:
    """Proofs of one run of leaves, with the nodes fetched for it."""
    nodes: dict[tuple[int, int], dict[int, str]] = {}
    for tree, level, place, digest in zip(*[fetched.column(c).to_pylist() for c in ("tree", "level", "place", "digest")]):
        nodes.setdefault((tree, level), {})[place] = digest
    tree, place, width, leaf, received = (leaves.column(c).to_pylist() for c in ("tree", "place", "width", "digest", "received"))
    own: dict[int, list[int]] = {}
    for t, i, d in zip(tree, place, leaf):
        nodes.setdefault((t, 0), {})[i] = d
        own.setdefault(t, []).append(i)
    proof = _Multiproof(nodes, {**dict(zip(tree, width)), TOP: trees})
    subroots = {t: proof.derive(t, places) for t, places in own.items()}
    nodes.setdefault((TOP, 0), {}).update(subroots)
    proof.derive(TOP, list(subroots))
    begins = list(map(proof.leaf, tree, place))
    return pa.table({
        "key": leaves.column("key"),
        "leaf": leaf,
        "subroot": [subroots[t] for t in tree],
        "proof_sha256": [_sha256(proof.siblings(node)) for node in begins],
        "folded_root": list(map(proof.fold, received, begins)),
    })


def proved_records(records: DataFrame, key: str, group: Column, leaf: Column, received: Column) -> DataFrame:
    """Proof of every record, and the root that a received copy of it gives.

    ``leaf`` and ``received`` are the digests of the record and of its copy.
    Within a group leaves ascend by ``key``, then by digest, so repeated rows
    and keys get leaves of their own; NULL keys and the NULL group come first.
    An empty table gives no rows.

    Columns: the key; leaf; subroot: the group's root; root: of all groups;
    proof_sha256: hash of the digests beside the leaf's path, from bottom to
    top and left to right; folded_root: root computed from the copy;
    verified: whether that is the manifest's root.
    """
    shared_folder(records.sparkSession)
    # NULL groups as empty text and others after a mark keep the order and can be joined.
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    hashed = saved(records.select(F.col(key).alias("key"), named.alias("group"), leaf.alias("digest"), received.alias("received")), "merkle-leaves")
    in_order = row_numbers(hashed, [F.col("group").asc(), F.col("key").asc_nulls_first(), F.col("digest").asc()], "row")
    groups = in_order.groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("width"))
    groups = saved(row_numbers(groups, [F.col("group").asc()], "tree").withColumn("tree", F.col("tree") - 1), "merkle-groups")
    trees, widest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("width"), F.lit(0))).first()
    leaves = in_order.join(groups, "group").select(
        F.floor((F.col("row") - 1) / RUN).alias("run"), "key", "tree", (F.col("row") - F.col("first")).alias("place"), "width", "digest", "received"
    )
    leaves = saved(leaves, "merkle-numbered")
    node = ["tree", "level", "place", "width", "digest"]
    levels = _levels(leaves.withColumn("level", F.lit(0)).select(*node), widest)
    subroots = reduce(DataFrame.union, levels).where("width = 1")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("width"), "digest")
    above = _levels(saved(top, "merkle-top"), trees)

    spans = leaves.groupBy("run", "tree", "width").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    over = spans.groupBy("run").agg(F.min("tree").alias("low"), F.max("tree").alias("high")).select(
        "run", F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("width"), "low", "high"
    )
    wanted = _missing(spans, widest).union(_missing(over, trees))
    nodes = reduce(DataFrame.union, levels + above).select("tree", "level", "place", "digest")
    fetched = saved(wanted.join(nodes, ["tree", "level", "place"]), "merkle-fetched")
    kind = records.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    found = leaves.groupBy("run").cogroup(fetched.groupBy("run")).applyInArrow(lambda own, given: _proofs(own, given, trees), f"key {kind}, {PROVED}")
    root = above[-1].where("width = 1").select("digest").first()
    trusted = F.lit(root["digest"] if root else None)
    return found.select(F.col("key").alias(key), "leaf", "subroot", trusted.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == trusted).alias("verified"))

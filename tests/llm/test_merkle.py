"""Merkle proofs against a tree that is built and read one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lodgeframe.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def grown(nodes):
    """Root of the nodes, and for each the digests before and after it on every level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, leaves = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for k in range(len(run)):
                for leaf in under[i + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest("".join(run)))
            leaves.append(sum(under[i : i + 16], []))
        nodes, under = above, leaves
    return nodes[0], paths


def plain(rows):
    """Expected rows for records ``(id, group, text)`` whose copies have their text in lower case."""
    def leaf(i, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    groups = {}
    for i, group, text in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf(i, text), leaf(i, text and text.lower()), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [grown([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in order]
    root, upper = grown([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), rest in zip(order, trees, upper):
        for (_, _, own, copy, i), path in zip(sorted(groups[group], key=lambda r: r[:3]), paths):
            folded = copy
            for before, after in path + rest:
                folded = digest(before + folded + after)
            out.append((i, own, subroot, root, digest("".join(a + b for a, b in path + rest)), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("run", [5, 64, 4096])
def test_proofs_equal_the_plain_tree(spark, monkeypatch, run):
    monkeypatch.setattr(merkle, "RUN", run)
    rows = [(i * 3, "hot", f"Text {i}" if i % 3 else f"text {i}") for i in range(400)]
    rows += [(i, f"g{i}", "É a") for i in range(20)] + [(i, "", None) for i in range(17)] + [(i, None, "Ab") for i in range(16)]
    rows += [(None, "hot", "Null"), (7, "same", "Twice"), (7, "same", "Twice"), (7, "same", "other")]
    records = spark.createDataFrame([(*r, "clash") for r in rows], "id bigint, group string, text string, run string").repartition(4)
    fields = [merkle.leaf_digest([F.col("id"), text]) for text in (F.col("text"), F.lower("text"))]
    got = merkle.proved_records(records, "id", F.col("group"), *fields)
    assert got.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)


@pytest.mark.parametrize("rows", [[], [(1, "g", "A")]])
def test_tables_without_siblings(spark, rows):
    records = spark.createDataFrame(rows, "id bigint, group string, text string")
    own = merkle.leaf_digest([F.col("id"), F.col("text")])
    got = merkle.proved_records(records, "id", F.col("group"), own, own).collect()
    assert [(r.root, r.verified) for r in got] == [(r.leaf, True) for r in got] and len(got) == len(rows)

"""Duplicate-guest groups equal the connected components found by union-find."""

from __future__ import annotations

import random

from lodgeframe.operators.identity import duplicate_groups


def components(rows):
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, phone, card in rows:
        for key in (("p", (phone or "").strip()), ("c", (card or "").strip())):
            if not key[1]:
                continue
            if key in first:
                parent[find(i)] = find(first[key])
            else:
                first[key] = i
    groups = {}
    for i, _, _ in rows:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_groups_match_union_find_with_long_chain(spark):
    rnd = random.Random(2)
    # Phone numbers and ID cards below are made up for the test.
    rows = [(i, f"13{rnd.randint(0, 40):03d}", f"ID{rnd.randint(0, 60):03d}") for i in range(1, 120)]
    chain = [(1000 + k, f"chain{k // 2}", f"link{(k + 1) // 2}") for k in range(30)]
    odd = [(2000, " 13000　", None), (2001, "", ""), (2002, None, "ID000 ")]
    rows = rows + chain + odd
    df = spark.createDataFrame(rows, "id long, phone string, id_card string")
    got = {r.id: (r.group_id, r.group_size) for r in duplicate_groups(df).collect()}
    assert got == components(rows)

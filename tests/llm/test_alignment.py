"""Alignment of two tokenizers against one text, one token at a time."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lodgeframe.llm import alignment
from lodgeframe.llm.tokens import tokenizer_file

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair():
    return alignment.TokenizerPair(*map(tokenizer_file, FILES))


def plain(pair, text):
    """Tokens of both kinds, linked id pairs and written groups of one text, by whole-text encoding."""
    if not text:
        return 0, 0, [], ""
    whole = " " + text
    a, b = pair.first.encode(whole, add_special_tokens=False).ids, pair.second.encode(text)
    cut_a, cut_b = [pair.first_bytes[i] for i in a], [pair.second_bytes[i] for i in b]
    if b"".join(cut_a) != whole.encode() or b"".join(cut_b) != whole.encode():
        return 0, 0, [], ""
    ends_b = dict(zip(np.cumsum(list(map(len, cut_b))).tolist(), range(len(b))))
    links, groups, i, j = [], [], 0, 0
    for k, end in enumerate(np.cumsum(list(map(len, cut_a))).tolist()):
        if end in ends_b:
            m = ends_b[end]
            links.append((a[k], b[m]))
            groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : m + 1])))
            i, j = k + 1, m + 1
    return len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


# Made up for the test: white space of all kinds, marks, control characters, strings of special tokens.
PARTS = [" ", "  ", "\n", "\t", "　", "\xa0", "\x1c", "a", "B", "é", "1", "12", "'s", "▁", "中", "<s>", "<|endoftext|>", ".", "word", "́", "\x00", "😀", "\r", " "]


def test_documents_equal_the_plain_alignment(spark, pair):
    random.seed(3)
    texts = [None, "", " ", "   ", "the cat", "the cat", "the cat " * 30_000] + ["".join(random.choices(PARTS, k=random.randint(1, 15))) for _ in range(1500)]
    rows = [(i if i % 7 else None, t, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, block string, links int").repartition(3)
    told = [plain(pair, t) for t in texts]
    count = Counter(link for _, _, links, _ in told for link in links)
    highest: dict[int, int] = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    want = Counter(
        (row[0], n_a, n_b, len(links), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), groups)
        for row, (n_a, n_b, links, groups) in zip(rows, told)
    )
    got = alignment.token_alignment(documents, *map(tokenizer_file, FILES))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, got.collect())) == want


def test_empty_table(spark):
    assert alignment.token_alignment(spark.createDataFrame([], "doc_id bigint, text string"), *map(tokenizer_file, FILES)).collect() == []


@pytest.mark.parametrize("stretch", [1, 2, 7, 1000])
def test_merge_path_finds_all_common_values(stretch):
    rng = np.random.default_rng(stretch)
    for n, m in [(0, 0), (0, 5), (5, 0), (1, 1), (60, 40), (300, 7)]:
        a, b = (np.sort(rng.choice(400, size, replace=False)) for size in (n, m))
        i, j = alignment.merge_path(a, b, stretch)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()

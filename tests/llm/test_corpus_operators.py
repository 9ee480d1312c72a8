"""The corpus operators against brute force and round trips, on texts made up for the tests."""

import itertools
import math
import random
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeframe.llm import decontamination, near_duplicates, neighbours, packing, quality, sharding, substrings, token_counts, token_files, toxicity
from lodgeframe.llm.tokens import led_words, tokenizer_file, words

SCHEMA = "doc_id long, text string, key string, n long"


def prose(seed: int, n: int) -> str:
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "re", "mi", "to", "lun", "ves"]) for _ in range(draw.randint(2, 5))) for _ in range(n))


ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "Hello, WORLD.  It's  3 o'clock!\n\tÉté ΑΣ", "x<|endoftext|>y <|endoftext|> z", "a\x1cb !\x1d?", "no" * 3000,
    "zwei　Wörter\xa0hier ", "a\x00b a\x00cde a", prose(1, 3000), "Hello, WORLD.", "Hello, WORLD.",
]


def documents(spark, texts, ids=None):
    """With columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "k", 1) for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def library_ids(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer_file(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def test_words_keep_the_text():
    for text in filter(None, ODD_TEXTS):
        assert "".join(led_words(text)) == text
        assert [w for w in map(str.strip, words(text)) if not w] == []


def test_packing_is_gapless_and_close_to_the_least(spark):
    ids = [None, *range(len(ODD_TEXTS) - 1)]
    got = packing.packed_sequences(documents(spark, ODD_TEXTS, ids), tokenizer_file("word_bpe_49k.json"), capacity=256).collect()
    want = []
    for i, text in zip(ids, ODD_TEXTS):
        own = [*library_ids("word_bpe_49k.json", text), 1]
        want += [(-1 if i is None else i, k, s, len(own[s : s + 256]), crc(own[s : s + 256])) for k, s in enumerate(range(0, len(own), 256))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5]) for r in got) == sorted(want)
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    at = {}
    for sequence, offset, length in places:
        assert offset == at.get(sequence, 0)
        at[sequence] = offset + length
    assert max(at.values()) <= 256 and len(at) <= math.ceil(sum(at.values()) / 256) + 1


def test_plan_equals_best_fit_of_single_pieces():
    counts = {7: 5, 5: 9, 3: 11, 2: 4}
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fit = min((r for r in rooms if r >= length), default=None)
            if fit is None:
                rooms.append(10 - length)
            else:
                rooms[rooms.index(fit)] -= length
    plan = packing.plan_slots(counts, 10)
    assert max(s.sequence + s.sequences for s in plan) == len(rooms)
    assert {k: sum(s.sequences * s.each for s in plan if s.length == k) for k in counts} == counts


def test_shards_keep_their_records_when_one_is_added(spark):
    records = spark.range(20_000).select(F.when(F.col("id") > 5, F.col("id")).alias("k"), F.lit("x").alias("slot"))
    got = sharding.sharded(records, "k", F.lit(8), [1, 1, 2], [1, 1, 2, 1]).toPandas()
    assert len(got) == 20_000 and (got["grown_shard"][got["grown_shard"] != got["shard"]] == 3).all()
    assert abs((got["shard"] == 2).mean() - 0.5) < 0.02 and abs((got["grown_shard"] == 3).mean() - 0.2) < 0.02
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_token_counts_equal_the_library(spark):
    got = token_counts.token_counts(documents(spark, ODD_TEXTS), tokenizer_file("byte_bpe_50k.json")).collect()
    want = [(i, len((t or "").encode()), len(library_ids("byte_bpe_50k.json", t))) for i, t in enumerate(ODD_TEXTS)]
    assert sorted(map(tuple, got)) == want


def test_token_files_round_trip(spark):
    got = token_files.token_file_round_trip(documents(spark, ODD_TEXTS), tokenizer_file("word_bpe_49k.json")).collect()
    want, at = [], 0
    for i, text in enumerate(ODD_TEXTS):
        own = [*library_ids("word_bpe_49k.json", text), 2]
        want.append((i, at, len(own), crc(own)))
        at += len(own)
    assert sorted(map(tuple, got)) == want


def test_decoding_may_start_at_any_checkpoint():
    draw = np.random.default_rng(1)
    ids = np.minimum(draw.zipf(1.3, 150_000), 40_000).astype(np.uint32)
    table = token_files.Table.of_counts(np.bincount(ids))
    assert table.frequency.sum() == 1 << token_files.PRECISION
    code, states, positions = token_files.encode(ids, table)
    symbols = np.repeat(np.arange(len(table.frequency), dtype=np.uint32), table.frequency.astype(np.int64))
    for checkpoint in range(len(positions)):
        first = checkpoint * token_files.CHECKPOINT_STEPS * token_files.LANES
        assert (token_files.decode(code, states, positions, len(ids), table, symbols, checkpoint) == ids[first:]).all()
    assert len(positions) == 3 and len(code) < 2 * len(ids)


def replaced(text: str, every: int) -> str:
    return " ".join("new" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_follow_brute_force(spark):
    base, other = prose(2, 400), prose(3, 400)
    halves = " ".join([*base.split()[200:], *base.split()[:200]])
    texts = [base, replaced(base, 100), base.upper(), other, replaced(base, 10), base, other + " end", "a b", "a b", None, "", halves]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts)).toPandas().set_index("doc_id")["class_id"].to_dict()
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 0, 6: 3, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11}
    kept = near_duplicates.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 7, 9, 11] and kept.columns == ["doc_id", "text", "key", "n"]


def test_near_duplicates_are_found_among_unlike_texts_that_quote_one_passage(spark):
    passage, own = prose(9, 300), [prose(300 + i, 80) for i in range(40)]
    texts = [f"{passage} {o}" for o in own] + [f"{passage} {replaced(o, 40)}" for o in own]
    # Unlike texts share 0.65 of their shingles because of the passage: only the two versions of one text are near-duplicates.
    got = near_duplicates.near_duplicate_classes(documents(spark, texts)).toPandas().set_index("doc_id")["class_id"].to_dict()
    assert got == {i: i % 40 for i in range(80)}


def test_only_texts_that_can_be_similar_are_compared(spark):
    # Made-up versions of one text: each has 14 words of its own, which leaves any two 0.5 of their shingles.
    base = prose(21, 400).split()
    versions = [" ".join(f"own{v}x{i}" if i % 29 == 9 else w for i, w in enumerate(base)) for v in range(40)]
    texts = documents(spark, [*versions, versions[7] + " end"]).select(F.encode(F.col("doc_id").cast("string"), "utf-8").alias("key"), "text")
    alone = spark.createDataFrame([], "key binary, root binary")
    members = near_duplicates.split_buckets(near_duplicates.rare_buckets(texts), alone)
    assert [(bytes(r.key), bytes(r.hub)) for r in near_duplicates.pairs_across_classes(members).collect()] == [(b"40", b"7")]


def test_texts_with_exactly_the_least_similarity_are_near_duplicates(spark):
    # 28 common shingles of 35: 28 in one text, 35 in the other.
    base = prose(12, 39).split()
    texts = [" ".join(base), " ".join(base[:32]), " ".join(base[:31])]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts[:2])).toPandas()["class_id"].tolist()
    assert got == [0, 0]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts[::2])).toPandas()["class_id"].tolist()
    assert sorted(got) == [0, 1]
    assert all(near_duplicates.least_common(n, m) == -(-4 * (n + m) // 9) for n in range(1, 300) for m in range(n, 300))


def test_texts_of_one_shingle_are_near_duplicates_whatever_their_case(spark):
    texts = ["One two three four five", "one  two three FOUR five", "one two three four six", "one two three four five six", "one two", "One two"]
    got = near_duplicates.near_duplicate_classes(documents(spark, texts)).toPandas().set_index("doc_id")["class_id"].to_dict()
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}


def test_banded_alignment_equals_the_full_table():
    draw = random.Random(4)
    for _ in range(50):
        a, b = ([draw.randint(0, 5) for _ in range(draw.randint(1, 30))] for _ in range(2))
        masks = {x: sum(1 << i for i, y in enumerate(a) if y == x) for x in set(a)}
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert near_duplicates.aligned(masks, len(a), b, 30) == table[-1][-1]


def test_repeated_passages_stay_once(spark):
    passage = prose(5, 70)
    texts = [f"{prose(i, 90)} {passage} {prose(50 + i, 80)}" for i in range(4)] + [prose(60, 200), passage, None, "", "short", f"{prose(61, 30)} {prose(60, 20)}"]
    kept = substrings.without_repeated_passages(documents(spark, texts))
    got = {r.doc_id: r.text for r in kept.collect()}
    assert got[0] == texts[0] and all(got[i] == texts[i] for i in (4, 6, 7, 8, 9)) and kept.columns == ["doc_id", "text", "key", "n"]
    for i in (1, 2, 3):
        assert got[i].startswith(prose(i, 90)) and got[i].endswith(prose(50 + i, 80))
        assert len(set(got[i].split()) & set(passage.split())) < 40 and len(got[i].split()) < 170 + 25


def test_repeated_passages_are_cut_in_one_python_pass(spark, capsys):
    docs = documents(spark, [f"{prose(i, 20)} {prose(5, 70)}" for i in range(3)])
    for found in (substrings.without_repeated_passages(docs), substrings.repeated_passages(docs).where(F.size("spans") > 0)):
        found.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [prose(70 + i, 40) for i in range(3)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "")], "item_id long, text string")
    texts = [f"{prose(80, 50)} {replaced(items[0], 8)}, {prose(81, 50)}", prose(82, 200), items[1].upper(), " ".join(items[2].split()[:10]), None, ""]
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.agreed) for r in found) == [(0, 0, 50, 35), (2, 1, 0, 40)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents(spark, texts), benchmark).collect()) == [1, 3, 4, 5]


def test_repeated_passages_are_cut_to_the_word(spark):
    line = prose(20, 8)
    passages = [prose(400 + i, 50 + i % 6) for i in range(60)] + [" ".join([line] * 7), prose(21, 49)]
    texts = [f"{prose(500 + i, 20)} {p} {prose(600 + i, 20)}" for i, p in enumerate(passages)]
    texts += [f"{prose(700 + i, 20)} {p} {prose(800 + i, 20)}" for i, p in enumerate(passages)]
    got = {r.doc_id: r.text for r in substrings.without_repeated_passages(documents(spark, texts)).collect()}
    n = len(passages)
    assert all(got[i] == texts[i] for i in [*range(n), 2 * n - 1])
    assert all(got[n + i] == f"{prose(700 + i, 20)} {prose(800 + i, 20)}" for i in range(n - 1))


def test_repeated_passages_are_found_among_rows_without_an_id_of_their_own(spark):
    passage = prose(22, 60)
    texts = [f"{prose(900 + i, 20)} {passage}" for i in range(6)]
    kept = substrings.without_repeated_passages(documents(spark, texts, [None, None, None, 5, 5, 5]))
    assert sum(passage in r.text for r in kept.collect()) == 1


def test_repeated_spans_equal_a_comparison_of_all_stretches(spark):
    draw = random.Random(23)
    passages = [prose(1000 + i, draw.randint(30, 90)) for i in range(12)] + [" ".join([prose(24, 3)] * 25), "ba " * 70]
    # Parts of passages in any order, so that they begin and end anywhere and several documents have parts of each other.
    texts = []
    for i in range(60):
        parts = []
        for _ in range(draw.randint(0, 5)):
            own = draw.choice(passages).split()
            parts += [*own[draw.choice([0, draw.randint(0, 20)]) : draw.choice([None, -draw.randint(1, 20)])], *prose(2000 + draw.randint(0, 400), draw.randint(0, 12)).split()]
        texts.append(draw.choice(["", " ", "\n"]) + "".join(w + draw.choice([" ", "  ", "\n"]) for w in parts))
    texts += [texts[3], texts[7], None]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").split()
        at = [tuple(own[k : k + 50]) for k in range(len(own) - 49)]
        expected[i] = {k + j for k, stretch in enumerate(at) if stretch in seen for j in range(50)}
        seen.update(at)
    assert sum(map(bool, expected.values())) > 20
    for r in substrings.repeated_passages(documents(spark, texts)).collect():
        data, places, at = (r.text or "").encode(), set(), 0
        for k, word in enumerate((r.text or "").encode().split()):
            at = data.index(word, at)
            places |= {k} if any(s.start <= at < s.end for s in r.spans) else set()
            at += len(word)
        assert places == expected[r.doc_id], r.doc_id


def test_overlap_equals_enumeration_of_all_stretches():
    draw = np.random.default_rng(8)
    for _ in range(300):
        same = draw.random(draw.integers(1, 40)) < 0.8
        item = np.arange(len(same), dtype=np.uint64)
        words = np.append(np.full(3, 99, np.uint64), np.where(same, item, np.uint64(99)))
        ends = [(i, j) for i in range(len(same)) for j in range(i + 1, len(same) + 1) if 5 * same[i:j].sum() >= 4 * (j - i)]
        got = decontamination.best_overlap(words, item, 3)
        assert (got[2] if got else 0) == max((same[i:j].sum() for i, j in ends), default=0)
        assert not got or (got[0] - 3, got[0] - 3 + got[1]) in ends


def test_short_benchmark_item_is_found_with_an_early_word_replaced(spark):
    item = prose(90, 16).split()
    text = " ".join([prose(91, 30), *item[:3], "new", *item[4:], prose(92, 30)])
    found = decontamination.benchmark_overlaps(documents(spark, [text]), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [(r.start, r.words, r.agreed) for r in found.collect()] == [(30, 16, 15)]


def test_every_passage_keeps_a_seed():
    # A longer passage holds one of these: of two parts with 16 words or more, one is as similar as the whole.
    for n in range(13, 32):
        placed = [sum(1 << at + i for i in mask) for mask in decontamination.SEEDS for at in range(n - mask[-1])]
        for replaced_words in itertools.combinations([1 << i for i in range(n)], min(n // 5, n - 13)):
            gone = sum(replaced_words)
            assert any(not gone & seed for seed in placed)


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 16)).round(1)
    vectors[100:150] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (310, [0.0] * 16), (320, [float("nan")] * 16), (330, [None] * 16), (None, vectors[0].tolist())]
    got = neighbours.nearest(spark.createDataFrame(rows, "i long, v array<double>"), "i", "v", F.col("i") % 10 == 0, 5).collect()
    want = []
    for q in range(0, 300, 10):
        score = neighbours.cosines(vectors[q][None], vectors)
        near = sorted((-s, i) for i, s in enumerate(score) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(near, 1)]
    assert sorted(map(tuple, got)) == want


def auc(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1], score[label == 0]
    return float((good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean())


def test_toxicity_learns_words_it_was_not_given(spark):
    insult = lambda i: " ".join(w + (f" grokh{w}" if i % 4 == 0 and k % 20 == 0 else "") for k, w in enumerate(prose(1000 + i, 80).split()))
    rows = [(i, insult(i), int(i % 4 == 0)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fitted(labelled.where("doc_id < 400").select("text", "label"))
    got = toxicity.scored(labelled.where("doc_id >= 400"), model).toPandas()
    assert auc(got["toxicity"].to_numpy(), got["label"].to_numpy()) > 0.95
    empty = toxicity.scored(documents(spark, [None, "", "You idiot"]), model).toPandas().set_index("doc_id")["toxicity"]
    assert empty[0] == empty[1] < empty[2] and empty.between(0, 1).all()


def test_quality_learns_bad_lines(spark):
    def text(i):
        lines = [prose(2000 + 9 * i + k, 20) for k in range(5)]
        return "\n".join([lines[0], *(l.upper().replace(" ", "!! ") for l in lines[1:])] if i % 3 == 0 else lines)

    labelled = spark.createDataFrame([(i, text(i), int(i % 3 != 0)) for i in range(300)], "doc_id long, text string, label int")
    model = quality.fitted(labelled.where("doc_id < 200").select("text", "label"))
    got = quality.scored(labelled.where("doc_id >= 200"), model).toPandas()
    assert auc(got["quality"].to_numpy(), got["label"].to_numpy()) > 0.95
    assert quality.scored(documents(spark, [None, "", "\n", "x"]), model).toPandas()["quality"].between(0, 1).all()


def test_marginals_equal_enumeration():
    odds, moves = np.array([0.5, -1.0, 2.0]), np.array([[2.0, 0.5], [0.7, 1.5]])
    weights = {n: math.exp(odds @ [n >> k & 1 for k in range(3)]) * moves[n & 1, n >> 1 & 1] * moves[n >> 1 & 1, n >> 2 & 1] for n in range(8)}
    want = [sum(w for n, w in weights.items() if n >> k & 1) / sum(weights.values()) for k in range(3)]
    got, moved = quality.marginals(np.append(odds, 0.3), np.array([3, 1]), moves)
    assert np.allclose(got[:3], want) and np.isclose(got[3], 1 / (1 + math.exp(-0.3))) and np.isclose(moved.sum(), 2)


@pytest.mark.parametrize("operator", [
    lambda d: packing.packed_sequences(d, tokenizer_file("word_bpe_49k.json")),
    lambda d: sharding.sharded(d, "doc_id", F.lit(1), [1.0, 1.0]),
    lambda d: token_counts.token_counts(d, tokenizer_file("byte_bpe_50k.json")),
    lambda d: token_files.token_file_round_trip(d, tokenizer_file("word_bpe_49k.json")),
    near_duplicates.without_near_duplicates,
    substrings.without_repeated_passages,
    lambda d: decontamination.without_benchmark(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: neighbours.nearest(d.withColumn("v", F.array(F.lit(1.0))), "doc_id", "v", F.lit(True), 5),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_token_ids_equal_the_library_for_every_kind_of_letter():
    import pyarrow as pa

    from lodgeframe.llm.tokens import WordEncoder

    # Made up for the test: letters before a comma, some of which normalising takes apart, and control characters.
    letters = [chr(c) for c in [*range(65, 0x600), *range(0x900, 0xA80), *range(0x1E00, 0x2000), 0xFB1D, 0xFB2A] if chr(c).isalpha()]
    parts = [" ", "\n", "\x1c", "\x00", "a", "É", "Σ", "1", "'s", "<|endoftext|>", ".", ",", "word", "́", "İ", "क़"]
    draw = random.Random(6)
    texts = [f"x{c}, y{c}. {c}" for c in letters] + ["".join(draw.choices(parts, k=9)) for _ in range(3000)] + ["a\x00b a\x00c", "BELEDİYESİ, yol", None, ""]
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    ends = np.cumsum(sizes).tolist()
    library = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [e.ids for e in library]


def test_token_ids_stay_the_same_when_known_words_are_dropped(monkeypatch):
    import pyarrow as pa

    from lodgeframe.llm import tokens

    monkeypatch.setattr(tokens, "KEPT_WORDS", 40)
    encoder = tokens.WordEncoder(tokenizer_file("word_bpe_49k.json"))
    for i in range(6):
        texts = [prose(i, 30), prose(i % 2, 30) + ", x-1.", None]
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [x for t in texts for x in library_ids("word_bpe_49k.json", t)] and sizes.sum() == len(ids)
        # Ids of all known words lie in one array, not in an object for each.
        assert encoder.sizes.sum() == len(encoder.pool) and len(encoder.sizes) < 150


def test_token_files_are_read_without_what_wrote_them(spark, scratch_dir):
    ids = token_files.ordered_ids(documents(spark, ODD_TEXTS), tokenizer_file("word_bpe_49k.json"), 2).checkpoint()
    token_files.write_token_files(ids, f"{scratch_dir}/files")
    want = [(i, len(own), crc(own)) for i, t in enumerate(ODD_TEXTS) for own in [[*library_ids("word_bpe_49k.json", t), 2]]]
    got = token_files.read_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in got] == want
    damaged = spark.read.parquet(f"{scratch_dir}/files/blocks").withColumn("sizes", F.reverse("sizes"))
    with pytest.raises(Exception, match="damaged block"):
        token_files.decoded_documents(damaged, token_files.frequency_table(ids)).collect()


@pytest.mark.parametrize("labels, share", [([], 0.5), ([1, 1, 1], 0.875), ([0], 0.25)])
def test_quality_without_both_labels_is_constant(spark, labels, share):
    sample = spark.createDataFrame([(prose(i, 20), x) for i, x in enumerate(labels)], "text string, label int")
    got = quality.scored(documents(spark, ODD_TEXTS), quality.fitted(sample)).select("quality").collect()
    assert len(got) == len(ODD_TEXTS) and all(abs(r.quality - share) < 1e-9 for r in got)
    assert quality.scored(documents(spark, [None]).limit(0), quality.fitted(sample)).collect() == []

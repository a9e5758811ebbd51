"""Operators that compare or combine documents, against brute force. All texts are made up for the tests."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.llm import decontamination, near_dedup, packing


@pytest.mark.parametrize("block_members", [500, 40])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block_members)
    random.seed(5)
    base = [f"w{random.randint(0, 5000)}" for _ in range(120)]
    texts = [None, "", " ", "a b", "A b", "one two three four"]
    for _ in range(700):  # a crowd of copies, edited and cut, of which blocks must not lose a link
        words = base[: random.randint(80, 120)]
        for _ in range(random.choice([0, 1, 2, 4, 8])):
            words[random.randrange(len(words))] = f"x{random.randint(0, 20)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[-1])], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in found if x.doc_id is not None} == {(i, len(sets[i]), find(i)) for i in range(len(texts))}
    assert [(x.component_id, x.kept) for x in found if x.doc_id is None] == [(None, True)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_long_clusters_do_not_need_all_texts_again(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 20)
    random.seed(7)
    base = [f"w{i}" for i in range(120)]
    # Cut copies of one text: each is linked with those of about its length only, so blocks leave some outside the largest group.
    texts = [" ".join(base[: random.randint(40, 120)]) for _ in range(150)] + [f"one text {i} of its own" for i in range(50)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert near_dedup.near_duplicates(docs, words=3, percent=95).count() == len(texts)
    assert read.value == 2 * len(texts)  # for the sketches, and for the texts of the clusters


def test_members_that_share_many_values_are_compared_in_little_room():
    pairs = np.random.default_rng(1).permutation(150_000).astype(np.uint64).reshape(150, 1000)
    members = [x for pair in pairs for x in (pair, pair[:900])]
    tracemalloc.start()
    common = near_dedup._common(members)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000
    expected = np.kron(np.eye(150), np.full((2, 2), 900))
    off = ~np.eye(300, dtype=bool)
    assert (common[off] == expected[off]).all()


def test_packing_is_gapless_and_tight(spark):
    random.seed(6)
    texts = [None, "", *(" ".join(random.choices(["alpha", "be", "gamma"], k=int(random.lognormvariate(3, 1)))) for _ in range(1500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=128).collect()
    sequences = defaultdict(list)
    for x in rows:
        sequences[x.sequence_id].append((x.offset, x.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert {x.doc_id for x in rows} == set(range(len(texts)))
    assert len(sequences) <= 1.01 * sum(x.length for x in rows) / 128 + 1


def test_plan_places_every_rank_once():
    counts = {5: 10_000, 900: 700, 1150: 650, 333: 80, 2048: 3}
    ranks = defaultdict(list)
    for length, first, count, _, _ in packing.plan_sequences(counts, 2048).tolist():
        ranks[length].extend(range(first, first + count))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(v)) for k, v in counts.items()}
    assert packing.plan_sequences({}, 2048).shape == (0, 5) and np.issubdtype(packing.plan_sequences({}, 8).dtype, np.integer)


def test_rows_with_null_and_repeated_ids_are_judged_by_their_own_texts(spark):
    random.seed(6)
    leaked, copied, *own = (" ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(6))
    benchmark = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    rows = [(None, leaked), (None, own[0]), (1, leaked), (1, own[1]), (2, own[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_matches(docs, benchmark)
    assert {tuple(x) for x in kept.collect()} == {(None, own[0]), (1, own[1]), (2, own[2]), (None, None)} and kept.count() == 4
    rows = [(3, copied), (3, copied), (None, copied), (4, copied), (4, own[0]), (None, own[1]), (None, own[1]), (5, ""), (5, ""), (None, None)]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, copied), (4, own[0]), (None, own[1]), (5, ""), (5, ""), (None, None)])

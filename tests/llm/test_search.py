"""Operators that search a vocabulary, texts or vectors, against brute force. All words and texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import lexical_search, spelling, vector_search


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {a: sorted((-n, b) for b, n in counts.items() if one_edit_apart(a, b)) for a in counts}
    form = {a: x[0][1] if x and -x[0][0] >= ratio * counts[a] else None for a, x in near.items()}
    rows = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return rows


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 40)  # several indexes in a task
    random.seed(11)
    words = ["".join(random.choices("abé", k=random.randint(2, 7))) for _ in range(400)] + ["x" * 3000, "x" * 3001, "aaaa", "aaaaa"]
    counts = Counter({w: random.choice([1, 2, 3, 30, 400]) for w in words})
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"), min_letters=3, ratio=3).collect()
    wanted = plain_variants({w: n for w, n in counts.items() if n > 1 and len(w) > 2}, 3)
    assert {x.word: (x.form, x.root, x.n, x.n_near, x.form_n) for x in found} == wanted and len(found) == len(wanted)
    assert any(x.root != x.form for x in found if x.form)


def test_letter_runs_are_whole_and_lower_only_ascii(spark):
    rows = [(1, "Éa-ABcdé9abc"), (2, None), (3, ""), (None, "x" * 100_000 + " abcß")]
    runs = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_letters=4)
    assert Counter(map(tuple, runs.collect())) == Counter([(1, "abcdé"), (None, "x" * 100_000), (None, "abcß")])
    assert spelling.spelling_variants(runs.limit(0)).count() == 0


def plain_rankings(docs: list[tuple], items: dict[int, str], size: int) -> set[tuple]:
    def terms(text):
        return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, x in counted if x), sum(x.total() for _, x in counted)
    rows = set()
    for item_id, text in items.items():
        scores = []
        for doc_id, held in counted:
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, x in counted if term in x) + 1)))
                measure = 75 + 25 * held.total() * n_docs // n_terms
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 12 * measure))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:size], 1)}
    return rows


def test_rankings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORES", 500)
    random.seed(12)
    words = ["the", "The", "of", "É9", "é9", "語", "a_b", "it's", *(f"w{i}" for i in range(30))]

    def text(longest):
        return random.choice([" ", "-", "\n"]).join(random.choices(words, range(len(words), 0, -1), k=random.randint(1, longest)))

    docs = [(i, text(60)) for i in range(200)] + [(200, None), (201, ""), (202, "..."), (None, "w1 w2"), (203, "w3 " * 50_000), (204, "w3"), (205, "w3")]
    items = {i: text(12) for i in range(40)} | {40: "w1 w2 w3 w4 w5", 41: "w1 w2 w3 w4 w5 w5", 42: "unseen", 43: "w3"}
    asked = spark.createDataFrame([*items.items(), (44, None), (45, "?"), (None, "w1"), (43, "w3")], "item_id long, text string")
    frame = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int")
    wanted = plain_rankings(docs, items, 7)
    found = lexical_search.best_documents(frame, asked, 7)
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 400)  # several blocks of items
    assert set(map(tuple, lexical_search.best_documents(frame, asked, 7).collect())) == wanted
    assert lexical_search.best_documents(frame.limit(0), asked).count() == lexical_search.best_documents(frame, asked.limit(0)).count() == 0


def test_shared_sums_add_up_to_each_text():
    random.seed(13)
    items = [Counter(random.choices(range(12), k=random.randint(1, 15))) for _ in range(50)]
    sums = lexical_search.share_sums(items)
    values = [[random.randint(0, 99)] for _ in range(12)]
    scores = sums.scores(np.array(values))
    assert scores[:, 0].tolist() == [sum(values[term][0] * n for term, n in item.items()) for item in items]
    assert sum(map(len, sums.items)) + len(sums.pairs) < sum(map(len, items))
    sums = lexical_search.share_sums([Counter([*range(10), own]) for own in range(10, 30)])
    assert len(sums.pairs) == 9 and all(len(x) == 2 for x in sums.items)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 150)  # several blocks of queries
    random.seed(14)
    rows = [(i, [random.gauss(0, 1) for _ in range(11)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(30)] + [(350 + i, [x * 1e6 for x in rows[i][1]]) for i in range(3)]
    rows += [(400, [0.5, None]), (410, None), (420, []), (430, [math.nan] * 11), (440, [math.inf] * 11), (None, rows[0][1]), (450, [1.0, 2.0]), (451, [0.1, -0.1])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and None not in v and all(map(math.isfinite, v))}
    wanted = set()
    for query in (x for x in whole if x % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], 1)}
    frame = spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<double>, id int")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 10 == 0).collect()
    assert Counter(map(tuple, found)) == Counter(wanted)
    assert vector_search.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0

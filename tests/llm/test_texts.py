"""Operators on single texts, against plain versions of the same rules. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import struct
import weakref
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import binary_records, chat_format, decontamination, language_id, line_dedup, near_dedup, ngram_quality, page_text, rule_ensemble, token_ids
from millrace.llm.token_ids import TokenIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "x", "\n\n", "a b\n a b \na b\n" * 40, "Ünï cödé 語 \x00 #|<>", "long word " * 30_000]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_remembered_words_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 300)
    random.seed(1)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "́", "é", "a", "B", "'s", "1", "!", "<|endoftext|>", "İ", " ", "中", "="]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        ids = TokenIds(tokenizer(name))
        for text, whole in zip(texts, plain.encode_batch(texts, add_special_tokens=False), strict=True):
            assert np.frombuffer(ids.encode(text), "<u4").tolist() == whole.ids, ascii(text)
        monkeypatch.setattr(token_ids, "TOGETHER_CHARS", 20)
        assert list(ids.encode_all([None, *texts])) == [b"", *map(ids.encode, texts)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_runs_of_letters_skip_the_general_rules(name, monkeypatch):
    plain, ids, general = Tokenizer.from_file(tokenizer(name)), TokenIds(tokenizer(name)), []
    whole = ids._encoded_whole
    monkeypatch.setattr(ids, "_encoded_whole", lambda words: general.extend(words) or whole(words))
    text = " Straße, Élan ÀÿÞ's don't naïve... naïve e\u0301 I'LL x1y2 it<|endoftext|>is a语 ×÷ µm" + "".join(f" ab{chr(x)}Cd" for x in range(33, 127))
    assert np.frombuffer(ids.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert not {x.strip() for x in general} & {"Straße", "Straße,", "Élan", "naïve", "naïve..."}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_letters_are_encoded_once_whatever_follows_them(name, monkeypatch):
    ids, stems = TokenIds(tokenizer(name)), []
    encode = ids._encoded_stems
    monkeypatch.setattr(ids, "_encoded_stems", lambda words: stems.extend(words) or encode(words))
    for text in (" harvest moon", " harvest, moon.", " harvest! moon"):
        ids.encode(text)
    assert sorted(x.strip() for x in stems) == ["harvest", "moon"]


def test_a_step_frees_what_the_one_before_remembered():
    vectors = weakref.ref(language_id.gram_vectors())
    assert language_id.gram_vectors() is vectors()
    encoder = token_ids.token_ids(tokenizer("byte_bpe_50k.json"))
    assert vectors() is None and token_ids.token_ids(tokenizer("byte_bpe_50k.json")) is encoder


def test_records_round_trip_in_order(spark):
    rows = [(9 - i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id"), (5, "again")]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "doc_id long, text string, start string")
    files = binary_records.write_records(docs, tokenizer("byte_bpe_50k.json"), file_bytes=100_000)
    found = sorted(binary_records.read_index(spark, files).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in found] == sorted((x[0] for x in rows), key=lambda x: (x is not None, x))
    plain, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    wanted = Counter()
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        wanted[doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
    assert Counter((x.doc_id, x.n_tokens, x.ids_crc32) for x in found) == wanted
    for x in found:
        assert x.start == start
        start += x.n_tokens


def test_damaged_record_is_refused():
    record = bytearray(binary_records.frame(7, np.arange(5, dtype="<u2")))
    assert binary_records.read_record(record)[0] == 7
    record[20] ^= 1
    with pytest.raises(ValueError):
        binary_records.read_record(record)


def test_repeated_lines_stay_in_the_largest_document(spark):
    shared, short = "This line is shared by many", "short line"
    texts = {i: f"{short}\n  {shared.upper() if i % 2 else shared}\t\nown line of document number {i}" for i in range(12)} | {20: None, 21: "", 22: shared + "\n" + shared}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, n_dropped int")
    got = {x.doc_id: x for x in line_dedup.drop_repeated_lines(docs).collect()}
    for doc_id, text in texts.items():
        kept = text if doc_id >= 20 else f"{short}\nown line of document number {doc_id}"
        assert (got[doc_id].text, got[doc_id].n_dropped) == (kept, int(doc_id < 20))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_counts_match_a_plain_version(spark):
    random.seed(2)
    texts = ODD_TEXTS + ["".join(random.choices(["a ", "b ", "cc\n", "#d ", "\n"], k=random.randint(0, 80))) for _ in range(900)]

    def plain(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, x in enumerate(windows) if often[x] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = ngram_quality.fit_ngrams(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for row in ngram_quality.apply_rules(docs, model).collect():
        assert tuple(row)[1:6] == plain(texts[row.doc_id])


def test_chats_read_back_whatever_they_say(spark):
    random.seed(3)
    parts = ["<", "</s>", "s>", "<s>", "[INST]", " [/INST]", "\\", "/s>", "[", "\n", "$1", "é", "<\\/s>", "<\\\\s>"]
    rows = [(i // 4, i % 4, random.choice(["user", "assistant", None, "".join(random.choices(parts, k=2))]), "".join(random.choices(parts, k=i % 9))) for i in range(800)]
    turns, wanted = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), defaultdict(lambda: ["", ""])
    for conv_id, _, role, text in rows:
        wanted[conv_id][0] += f"{role or ''}\n{text}\n"
        wanted[conv_id][1] += text if role == "assistant" else ""
    for row in chat_format.chat_digests(turns).collect():
        said, learnt = wanted[row.conv_id]
        assert (row.turns_sha256, row.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt))


def test_languages_and_quality_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{x}.parquet") for x in ("documents", "labels"))
    found = language_id.document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = rule_ensemble.quality_scores(docs, labels).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    odd = spark.createDataFrame([(None, None, None), (1, "12 !", "en"), (2, "", None)], docs.select("doc_id", "text", "lang").schema)
    assert {x.lang_pred for x in language_id.document_languages(odd).collect()} == {"und"}
    assert rule_ensemble.quality_scores(odd, labels.limit(0)).where("score between 0 and 1").count() == 3


def test_rare_languages_are_learnt_from_a_large_corpus(spark):
    rows = [(i, "common words", "common") for i in range(2000)] + [(5000 + i, f"{chr(97 + i // 2) * 9} rare", f"rare{i // 2}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.fit_profiles(docs, max_docs=50).languages == ["common", *(f"rare{i}" for i in range(10))]


def test_only_texts_in_a_known_language_go_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    held_out = docs.where(language_id.held_out()).where("text rlike '[a-zA-Z]'")
    kept = language_id.in_known_language(held_out, language_id.fit_profiles(docs.where(~language_id.held_out())))
    assert kept.count() >= 0.985 * held_out.count()
    random.seed(5)
    junk = [" ".join("".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n)) for n in (10, 50, 500)]
    odd = spark.createDataFrame([(-1 - i, x, None) for i, x in enumerate([*junk, "Yes.", "12 !", None])], docs.schema)
    found = corpus_pipeline.identify_language(spark, docs.union(odd), sf001)
    assert [x.text for x in found.where("doc_id < 0").collect()] == ["Yes."]
    # Without labels nothing is known of any language; two labels of one language don't make it unknown.
    assert corpus_pipeline.identify_language(spark, odd, sf001).count() == 4
    english = docs.where("lang = 'en' and length(text) > 200")
    split = english.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en-GB").otherwise("en-US"))
    assert corpus_pipeline.identify_language(spark, split, sf001).count() >= 0.985 * english.count()


def test_edited_items_are_found_and_others_are_not(spark):
    random.seed(4)
    item = " ".join("".join(random.choices("abcdefghij", k=6)) for _ in range(30))
    edited = list(item.upper())
    for place in range(5, 200, 20):
        edited[place] = "x"
    texts = ["before " + "".join(edited) + " after", item[:60], None, "", "nothing of it " * 50, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    found = {x.doc_id: x.edits for x in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {0, 5} and found[5] == 0 and 0 < found[0] <= 10
    assert sorted(x.doc_id for x in decontamination.without_matches(docs, benchmark).collect()) == [1, 2, 3, 4]
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["So: what is the CAPITAL of France?", "what is the capital of frances", "somewhat is the capital of france", "what was the capital of france", "我问中国的首都是哪里的城市呢", "yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "What is the capital of France?"), (2, "Yes"), (3, "中国的首都是哪里的城市"), (4, None)]
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(x) for x in found} == {(0, 1, 0, 29), (1, 1, 1, 29), (2, 1, 1, 29), (3, 1, 2, 29), (4, 3, 0, 11), (5, 2, 0, 3)}


def test_edits_match_a_plain_edit_distance(spark):
    random.seed(8)

    def fewest(item, text):
        row = [0] * (len(text) + 1)
        for i, char in enumerate(item, 1):
            last, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(last[j - 1] + (char != other), last[j] + 1, row[-1] + 1))
        return min(row)

    items = {i: "".join(random.choices("abcd ", [5, 5, 5, 5, 3], k=random.choice([4, 12, 25, 45]))) for i in range(25)}
    texts = []
    for _ in range(60):
        copy = list(random.choice(items))
        for _ in range(random.randint(0, 5)):
            copy[random.randrange(len(copy))] = random.choice(["", "a", "bc", " "])
        texts.append("".join(random.choices("abcd ", k=20)) + " " + "".join(copy) + random.choice([" ", ""]) + "dd")
    frames = (spark.createDataFrame(list(x), f"{name} long, text string") for name, x in (("doc_id", enumerate(texts)), ("item_id", items.items())))
    found = {(x.doc_id, x.item_id): x.edits for x in decontamination.benchmark_matches(*frames).collect()}
    wanted = {}
    for item_id, item in items.items():
        item = decontamination.plain(item)
        for doc_id, text in enumerate(texts):
            edits = fewest(item if len(item) >= 30 else f" {item} ", f" {decontamination.plain(text)} ")
            if edits <= len(item) // 10:
                wanted[doc_id, item_id] = edits
    assert found == wanted and len({x for x in wanted.values()}) > 3


def test_gram_vectors_stay_the_same_when_forgotten():
    letters = [chr(0x4E00 + i) for i in range(60)]
    random.seed(9)
    fresh, full = language_id.GramVectors(), language_id.GramVectors()
    for _ in range(30):
        full.text_vector("".join(random.choices(letters, k=3000)))
    for text in ("a short text", "".join(random.choices(letters, k=9000))):
        assert (fresh.text_vector(text) == full.text_vector(text)).all()
    assert len(full.row) <= language_id.REMEMBERED_GRAMS


def test_verdicts_do_not_depend_on_the_order_of_rows(spark, monkeypatch):
    random.seed(10)
    good, bad = (["river", "stone", "évening", "walks"], ["zzq", "xx9", "qqé", "kjh"])
    rows = [(i, " ".join(random.choices(bad if i % 2 else good, k=30)) + f" {i}", i % 2) for i in range(300)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string").coalesce(1)
    model = ngram_quality.fit_ngrams(docs, spark.createDataFrame([(x[0], 1 - x[2]) for x in rows if x[0] < 200], "doc_id long, quality int"))
    first = {x.doc_id: x for x in ngram_quality.apply_rules(docs, model).collect()}
    monkeypatch.setattr(ngram_quality, "ROWS_AT_ONCE", 7)
    assert {x.doc_id: x for x in ngram_quality.apply_rules(docs.orderBy(F.desc("doc_id")), model).collect()} == first
    held_out = [first[i] for i in range(200, 300)]
    assert sum((x.probability >= 0.5) == (x.doc_id % 2 == 0) for x in held_out) >= 97
    assert all(x.kept == (not x.base_failed and x.probability >= 0.5) for x in held_out)


def test_shared_lines_match_brute_force(spark):
    random.seed(12)
    lines = [f"{'A' * (i % 3)} line that is long enough {i}" for i in range(12)] + ["short", "", "  "]
    texts = ["\n".join(random.choices([*lines, *(x.lower() + " " for x in lines)], k=random.randint(0, 9))) for _ in range(80)]
    texts[3] = None

    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    holders = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    wanted = {}
    for doc_id, text in enumerate(texts):
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        wanted[doc_id] = (None if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept))
    docs = spark.createDataFrame([(i, x, i * 2, "own", i) for i, x in enumerate(texts)], "doc_id long, text string, line_doc long, dropped_lines string, row_key long")
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert {x.doc_id: (x.text, x.n_dropped) for x in found} == wanted
    many_batches = line_dedup.drop_repeated_lines(docs, batch_lines=30).collect()  # runs are compacted between batches
    assert {x.doc_id: (x.text, x.n_dropped) for x in many_batches} == wanted
    assert all((x.line_doc, x.dropped_lines) == (2 * x.doc_id, "own") for x in found)
    for kept in (near_dedup.without_near_duplicates(docs), decontamination.without_matches(docs, docs.selectExpr("doc_id item_id", "'unseen words here' text"))):
        assert all(x.row_key == x.doc_id for x in kept.collect()) and kept.columns == docs.columns and kept.count() > 1


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<title>No</title><nav><a href=x>Menu</a></nav><div class=sidebar><p>Side, text, here</p></div><div class=post><h1>Head</h1>Direct &amp; plain<p>One<br>"
        "two <b>three<ul><li>a<li>b</ul></div><div class='user comments'><p>Nice, one, two</p></div><footer>&copy;</footer><script>x</script>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<div>" * 3000 + "deep")], "page_id long, url string, html string")
    texts = {x.page_id: x.text for x in page_text.extract_text(pages).collect()}
    assert texts == {1: "Head\n\nDirect & plain\n\nOne two three\n\na\n\nb", 2: "", 3: "", 4: "deep"}


def test_main_text_keeps_the_small_parts_of_an_uneven_article():
    long = "<p>" + "one, two, three, four, " + "word " * 75
    items = "".join(f"<li>item {i}, with a few words, and a comma" for i in range(40))
    sections = f"<h1>Title</h1><section>{long * 20}</section><section><h2>Second</h2><p>Short end.</p></section>"
    listed = f"<h1>Title</h1><p>Short intro.</p><ul>{items}</ul>"
    for around in ("<article>{}</article>", "<main><div>{}</div></main>", "<div class=post>{}</div>", "<body>{}</body>"):
        found = page_text.main_text(around.format(sections)).split("\n\n")
        assert (found[0], found[-2:], len(found)) == ("Title", ["Second", "Short end."], 23), around
        found = page_text.main_text(around.format(listed)).split("\n\n")
        assert (found[:2], len(found)) == (["Title", "Short intro."], 42), around
    apart = f"<main><h1>Title</h1><article><section>{long * 9}</section><p>End.</article></main>"
    assert len(page_text.main_text(apart).split("\n\n")) == 11
    unmarked = f"<body><div><a href=x>Home</a> <a href=y>News</a></div><h1>Title</h1><div>{long * 9}</div></body>"
    assert len(page_text.main_text(unmarked).split("\n\n")) == 10


def test_main_text_reads_pages_wrapped_in_elements_with_misleading_names():
    prose = "<p>" + "one, two, three, four, " + "word " * 30
    for wrapper in ("div class='content has-sidebar'", "div class=no-sidebar", "div id=menu-open", "form action=x"):
        tag = wrapper.split()[0]
        for article in (f"<article><h1>Title</h1>{prose * 3}</article>", f"<h1>Title</h1>{prose * 3}", f"<main>{prose * 4}</main>", prose * 4):
            side = "<div class=sidebar><p>Side, text, here</div><div class=comments><article><p>Nice, one, two</article></div><form><p>Your mail</form>"
            found = page_text.main_text(f"<body><{wrapper}>{article}{side}</{tag}></body>").split("\n\n")
            assert len(found) == 4 and not {"Side, text, here", "Nice, one, two", "Your mail"} & set(found), (wrapper, article)
    assert page_text.main_text(f"<article><p>Short.</article><div class=related><article>{prose * 5}</article></div>") == "Short."
    assert page_text.main_text(f"<div><h1>Title</h1><p>Short.</div><div id=comments>{prose * 5}</div>") == "Title\n\nShort."

"""Text operators against plain Python versions, on small rows with odd ones among them. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import decontaminate, ngram_join, ngram_model, quality, sentencepiece_lattice, substring_dedup, token_files

DOCS = "doc_id long, text string, size string, token int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base[i].split()) for i in range(30)]
    mixed = [base[i] + "\n " + base[i + 1] + "  " + base[59 - i] for i in range(20)]
    odd = [None, "", " \n\t ", "one", "one", "a b c", "A B C", "x " * 400, "é ü 執 🙂 " * 30, "long" * 3000]
    # The last columns have names that operators use themselves.
    rows = [(i, t, "other", 7) for i, t in enumerate(base + near + mixed + odd)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def lower_words(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text).encode().split()


def components(ids, linked):
    found = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(found[a], found[b])
            moved |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("notable", [4, 1])
def test_ngram_join(spark, docs, monkeypatch, notable):
    monkeypatch.setattr(ngram_join, "NOTABLE", notable)  # at 1 most n-grams count as frequent
    sets = {}
    for i, text in texts_of(docs).items():
        w = lower_words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = components(sets, linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_join(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("frequent", [1000, 1])
def test_substring_dedup(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)  # at 1 no key counts as frequent
    passage = " ".join(f"p{i}" for i in range(55))
    common = [(500 + i, f"before{i} {passage} after{i} " + "left right " * (40 * (i % 3)), "", 0) for i in range(60)]
    docs = docs.union(spark.createDataFrame(common, DOCS))
    words = {i: t.encode().split() for i, t in texts_of(docs).items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        want[i] = len(w), sum(gone), hashlib.sha256(b" ".join(x for x, g in zip(w, gone) if not g)).hexdigest()
    got = substring_dedup.remove_repeats(docs, with_text=True).collect()
    assert {r["doc_id"]: tuple(r)[1:4] for r in got} == want
    assert all(hashlib.sha256(b" ".join(r["kept_text"].encode().split())).hexdigest() == r["kept_sha256"] for r in got)
    assert sum(v[1] for v in want.values()) > 0


def test_decontamination_finds_items_with_few_edits(spark, docs):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a potion"
    edited = item.replace("quick", "quik").replace("lazy", "laxzy")
    other = "A slow green turtle crawls under the busy cat while seven wizards mix a potion"
    more = spark.createDataFrame([(1000, "so " * 9 + item.upper() + " end", "", 0), (1001, edited, "", 0), (1002, other, "", 0)], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, "tiny"), (None, item)], "item_id long, text string")
    found = decontaminate.find_items(docs.union(more), items).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(1000, 1, 0), (1001, 1, 2)}
    assert decontaminate.without_items(more, items).columns == more.columns


def test_token_files_round_trip(docs):
    import zlib
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in sorted(texts_of(docs).items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    got = token_files.token_file_digest(token_files.write_token_files(docs, path)).collect()
    assert sorted(map(tuple, got)) == want


def test_sentencepiece_ids_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    long = ["-" * 5000, "=" * 2001 + " end", " " * 3001 + "x", "".join(random.Random(6).choices("abcdefghij", k=9000)), "é執🙂" * 900]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(900 + i, t) for i, t in enumerate(long)], "doc_id long, text string"))
    model, texts = SentencePieceProcessor(model_file=path), texts_of(docs)
    encoded = sentencepiece_lattice.encode(docs, path)
    got = sentencepiece_lattice.decode(encoded, path).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == {i: model.encode(t) for i, t in texts.items()}
    assert {r["doc_id"]: r["text"] for r in got} == texts and all(r["decodes"] for r in got)


def test_language_model_beats_token_counts_on_held_out_text(spark):
    rng = random.Random(1)
    after = {w: rng.sample(range(50), 3) for w in range(50)}
    rows = []
    for i in range(400):
        w, text = 0, []
        for _ in range(40):
            w = rng.choice(after[w])
            text.append(f"t{w}")
        rows.append((i, " ".join(text)))
    got = ngram_model.held_out_scores(spark.createDataFrame([*rows, (400, None)], "doc_id long, text string")).collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 401 and len(held) > 10
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)


def test_chances_after_a_word_sum_to_one(spark):
    texts = ["a b a c", "a b b", "c a b", "b c c a"] * 3
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame([(x, ("a " + x).strip()) for x in ("a", "b", "c", "unseen", "")], "next string, text string")
    score = {r["next"]: r["score"] for r in ngram_model.score(asked, model).collect()}
    # The score of "a x" also holds the chances of "a" at the beginning and of the end after x; a text of "a" alone ends after "a".
    ends = {r["text"]: r["score"] for r in ngram_model.score(spark.createDataFrame(
        [(t, t) for t in ("a", "a a")], "k string, text string").select(F.col("k").alias("text"), F.col("text").alias("t")), model).collect()}
    assert math.isclose(ends["a"], score[""]) and math.isclose(ends["a a"], score["a"])
    assert all(s < 0 for s in score.values())


def test_quality_rejects_junk_and_keeps_clean_text(spark):
    rng = random.Random(2)
    clean = [(i, " ".join(rng.choices(["the", "cat", "sat", "on", "a", "mat", "and", "slept"], k=60)), "en") for i in range(900)]
    junk = [(1000 + i, " ".join(f"#{rng.random()}" for _ in range(60)), "en") for i in range(20)] + [(2000, "cat " * 200, "en")]
    docs = spark.createDataFrame([*clean, *junk, (3000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(700)], "doc_id long, quality int, toxic int")
    keep = {r["doc_id"]: r["keep"] for r in quality.judge(docs, labels).collect()}
    assert not any(keep[i] for i, *_ in junk) and sum(keep[i] for i, *_ in clean) > 880


def test_quality_rejects_toxic_prose(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [rng.choices(words, k=150) for _ in range(1200)]
    # Invented stand-ins for insults: three in each toxic text, which is ordinary prose otherwise.
    for text in texts[800:]:
        for k in rng.sample(range(150), 3):
            text[k] = f"insult{rng.randrange(8)}"
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i >= 800)) for i in range(1200) if i % 4], "doc_id long, quality int, toxic int")
    keep = {r["doc_id"]: r["keep"] for r in quality.judge(docs, labels).collect()}
    unlabelled = range(0, 1200, 4)
    assert sum(keep[i] for i in unlabelled if i >= 800) <= 2 and sum(keep[i] for i in unlabelled if i < 800) >= 195


def test_quality_keeps_clean_text_of_rare_languages(spark):
    rng = random.Random(4)
    said = lambda mark, kinds: " ".join(f"{mark}{min(rng.randrange(kinds), rng.randrange(kinds))}" for _ in range(80))
    clean = [(i, said("a", 50), "common") for i in range(2000)] + [(3000 + i, said("b", 300), "rare") for i in range(60)]
    junk = [(4000 + i, " ".join(f"#{rng.random()}" for _ in range(80)), "rare") for i in range(20)]
    alone = [(5000 + i, said("c", 300), "unlabelled") for i in range(20)]
    docs = spark.createDataFrame([*clean, *junk, *alone], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i, *_ in clean if i < 1900 or 3000 <= i < 3020], "doc_id long, quality int, toxic int")
    keep = {r["doc_id"]: r["keep"] for r in quality.judge(docs, labels).collect()}
    assert sum(keep[3000 + i] for i in range(60)) >= 58 and all(keep[i] for i, *_ in alone)
    assert not any(keep[i] for i, *_ in junk)


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    path = os.environ["TOKENIZER_DIR"]
    assert ngram_join.ngram_join(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert token_files.token_file_digest(token_files.write_token_files(none, f"{path}/byte_bpe_50k.json")).count() == 0
    assert ngram_model.held_out_scores(none).count() == 0
    assert sentencepiece_lattice.encode(none.select("doc_id", "text"), f"{path}/piece_bpe_32k.model").count() == 0
    assert decontaminate.find_items(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0

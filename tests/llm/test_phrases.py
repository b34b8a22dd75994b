"""Phrases compared with plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from actionlake.llm import phrases
from actionlake.llm.planes import pack_sorted, unpack_sorted


def expected(rows, least, longest, most):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            held.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, k, p.decode(), -a, x, y, totals[lang], -s) for k, (s, a, p, x, y) in enumerate(sorted(found)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = [f"w{k}" for k in range(12)] + ["Ä", "ä", "\x00", "A|b", "\xa0x"]
    made = [
        (" ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", "!", "\t", "\n"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und"]))
        for _ in range(300)
    ]
    return [*made, *[("one very Common passage of words", "en")] * 40, (None, "en"), ("", None), ("w1 w2 " * 5000, "de")]


@pytest.mark.parametrize("burst, room, known, stretch", [(2_000, 300_000, 500_000, 1 << 20), (3, 50, 500_000, 200), (10, 100, 15, 1000)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, burst, room, known, stretch):
    for name, value in (("BURST", burst), ("ROOM", room), ("KNOWN_WORDS", known), ("STRETCH", stretch)):
        monkeypatch.setattr(phrases, name, value)
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, score int").repartition(3)
    found = phrases.collocations(docs, least=20, most=30).collect()
    assert sorted(tuple(r) for r in found) == expected(rows, 20, 5, 30)


def test_only_triples_of_frequent_pairs_are_counted():
    every, pairs = np.full(phrases.FILTER_BITS // 8, 255, dtype=np.uint8), np.zeros(phrases.FILTER_BITS // 8, dtype=np.uint8)
    known = phrases._Words(every)
    ids = known.of("en", b"a b c d . a b".split())
    two = known.candidates(ids, None)
    assert len(two) == 4 and two[0] == two[3]
    for key in two[:2].tolist():
        place = key % phrases.FILTER_BITS
        pairs[place >> 3] |= 1 << (place & 7)
    assert len(known.candidates(ids, every)) == 2
    assert known.candidates(ids, pairs).tolist() == known.candidates(ids, every)[:1].tolist()


def test_counts_of_hashes_travel_in_few_bytes():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 1_000_000).astype(np.uint64)
    keys = np.unique(phrases._places(hashes))
    assert len(keys) > 999_000
    sent = pack_sorted(keys)
    assert len(sent) < 3 * len(keys) and (unpack_sorted(sent) == keys).all()


def test_words_outside_frequent_pairs_are_not_counted(spark):
    texts = spark.createDataFrame([("a b. c. d a", "en")] * 30 + [("c. d b", "en")], "text string, group string")
    words = phrases.frequent(texts, 31)
    assert phrases._in(words, phrases.phrase_hashes("en", [b"a", b"b", b"c", b"d", b"e"])).tolist() == [True, True, True, True, False]
    words = phrases.frequent(texts, 30)
    pairs = phrases.frequent(texts, 30, words)
    linked = pairs | phrases.frequent(texts, 30, words, pairs)
    found = phrases.count_phrases(texts, 30, 5, words & linked, linked).collect()
    assert sorted((r.phrase, r.a) for r in found) == [("", 153), ("a", 60), ("a b", 30), ("b", 31), ("d", 31), ("d a", 30)]


def test_texts_are_read_for_pairs_and_triples_but_not_for_words_alone(spark, monkeypatch):
    asked, frequent = [], phrases.frequent
    monkeypatch.setattr(phrases, "frequent", lambda texts, least, words=None, pairs=None: asked.append((words is None, pairs is None)) or frequent(texts, least, words, pairs))
    docs = spark.createDataFrame([("a a a. b c. rare", "en")] * 20 + [("b. c b", "en"), (None, "en"), ("b c", None)], "text string, lang string")
    found = phrases.collocations(docs, least=20).collect()
    assert asked == [(False, True), (False, False)]
    assert sorted((r.lang, r.phrase, r.a, r.l, r.r, r.n) for r in found) == [("en", "a a", 40, 60, 60, 123), ("en", "a a a", 20, 60, 40, 123), ("en", "b c", 20, 22, 21, 123)]


def test_a_filter_does_not_depend_on_the_hashes_held_at_once(spark, rows, monkeypatch):
    texts = spark.createDataFrame([(t, g or "und") for t, g in rows if t], "text string, group string").repartition(3)
    words = phrases.frequent(texts, 20)
    pairs = phrases.frequent(texts, 20, words)
    monkeypatch.setattr(phrases, "HELD_HASHES", 5)
    monkeypatch.setattr(phrases, "STRETCH", 500)
    assert pairs.any() and (phrases.frequent(texts, 20, words) == pairs).all()


def test_scores_are_exact_beyond_64_bits(spark):
    huge = spark.createDataFrame([(999_999_999_999_999,)], "a long").selectExpr("a", "a as n", "a as l", "cast(7 as long) as r")
    found = huge.select(F.expr(phrases.SCORE).alias("score")).first()
    assert found.score == 1000 * 999_999_999_999_999 // 7


def test_blank_texts_and_an_empty_table_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([(" \t", "en"), ("\n", None)], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_trie_counts_what_a_table_counts():
    rng = random.Random(2)
    trie, plain = phrases.PhraseTrie(burst=4), Counter()
    runs = []
    for _ in range(40):
        some = Counter(tuple(rng.choices(range(6), k=rng.randint(1, 4))) for _ in range(50))
        trie.add(some.items())
        plain += some
        if trie.size > 100:
            runs += trie.spill(50)
            assert trie.size <= 50
    runs += trie.spill()
    assert trie.size == 0 and all(run == sorted(run) for run in runs)
    total = Counter()
    for run in runs:
        total.update(dict(run))
    assert total == plain

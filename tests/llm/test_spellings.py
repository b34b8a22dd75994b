"""Spelling groups compared with a plain search of all pairs of words."""

import random

import pytest

from actionlake.llm import spellings


def edits(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words):
    found = {}
    for word, n in words.items():
        near = [w for w in words if edits(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        found[word] = (best if near and words[best] >= 2 * n else None, n, len(near))
    rows = {}
    for word, (form, n, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, n, near, words[form] if form else None)
    return rows


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    made = {"".join(rng.choices("abñ", k=rng.randint(5, 8))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aabaaa", "ababab", "bababa", "a" * 300, "a" * 301, "z" * 40}
    for base in list(made)[:100]:
        made.add(base + rng.choice("xyz"))
    return {w: rng.randint(3, 60) for w in made}


@pytest.mark.parametrize("frequent, block", [(20, 200_000), (2, 200_000), (20, 50)])
def test_groups_equal_a_search_of_all_pairs(spark, words, monkeypatch, frequent, block):
    monkeypatch.setattr(spellings, "FREQUENT", frequent)
    monkeypatch.setattr(spellings, "BLOCK_ROWS", block)
    found = spellings.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(found) == len(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(words)


def test_lists_are_few_and_never_miss_a_word_one_edit_away(words):
    frequent = spellings.frequent_grams(list(words) * 3)
    listed = {w: {s: set(spellings.looked_up(w, spellings.longest_gram(s), frequent)) for s in (len(w), len(w) + 1)} for w in words}
    assert all(len(grams) <= spellings.LONGEST + 1 for sizes in listed.values() for grams in sizes.values())
    for a in words:
        for b in words:
            if edits(a, b):
                size = max(len(a), len(b))
                assert listed[a][size] & listed[b][size]


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße, straße: Éclair éclair", "STRAßE x1strae strae", None, "", "œuvres œuvres œuvres", "a " * 10_000 + "strae"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {r.word: r.n for r in spellings.count_words(docs).collect()} == {"straße": 2 + 1, "strae": 3, "uvres": 3}
    assert spellings.spelling_groups(spellings.count_words(docs.where("false"))).count() == 0

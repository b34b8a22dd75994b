import random
import unicodedata

import numpy as np
import pytest

from actionlake.operators.keywords import MOST_DELETED, keyword_spellings
from actionlake.operators.pages import page_importance


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_spellings(keywords):
    """Compares every form with every other."""
    searches = {}
    for k in keywords:
        if k is not None:
            form = " ".join(w for w in unicodedata.normalize("NFKC", k).lower().split(" ") if w)
            searches[form] = searches.get(form, 0) + 1
    def alike(a, b):
        shorter = min(len(a), len(b))
        return abs(len(a) - len(b)) <= 2 and edits(a, b) <= (2 if shorter >= 8 else 1 if shorter >= 4 else 0)
    points = {a: min((b for b in searches if alike(a, b)), key=lambda b: (-searches[b], b)) for a in searches}
    def main(a):
        return a if points[a] == a else main(points[a])
    groups = {}
    for a, n in searches.items():
        groups[main(a)] = groups.get(main(a), 0) + n
    return {(a, n, main(a), groups[main(a)]) for a, n in searches.items()}


def test_spellings_equal_a_comparison_of_all_forms(spark):
    rng = random.Random(8)
    # made-up keywords around every length at which the rule or the search changes
    words = ["".join(rng.choices("abcdeé", k=n)) for n in (2, 3, 4, 5, 7, 8, 9, 15, MOST_DELETED - 1, MOST_DELETED, MOST_DELETED + 1, MOST_DELETED + 2, MOST_DELETED + 3, 60)]
    keywords = [None, "", "  ", "Red  Shoes ", "red shoes", "ＲＥＤ shoes", "red shoe", "étui", "étui", "鞋子", "x" * 400, "x" * 398]
    for word in words:
        for _ in range(25):
            changed = list(word)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(changed)) if changed else 0
                changed[at : at + rng.randint(0, 1)] = rng.choices("abcdeé", k=rng.randint(0, 1))
            keywords.append("".join(changed))
    table = spark.createDataFrame([(k,) for k in keywords], "search_keyword string")
    found = [tuple(r) for r in keyword_spellings(table).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_spellings(keywords)
    assert keyword_spellings(table.limit(0)).count() == 0


def test_importance_solves_its_equation(spark):
    rng = random.Random(4)
    # page 9 is only ever a session's last, page 10 is never reached from another
    sessions = {f"s{k}": [rng.choice([1, 1, 1, 2, 3, 4, 5]) for _ in range(rng.randint(1, 9))] + [9] * (k % 3 == 0) for k in range(40)} | {"alone": [10, 10]}
    rows = [(s, f"2024-03-01 1{k}:00:00", page) for s, pages in sessions.items() for k, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "session_id string, action_time string, page_id long")
    ids = sorted({page for pages in sessions.values() for page in pages})
    jumps = np.zeros((len(ids), len(ids)))
    for pages in sessions.values():
        for a, b in zip(pages, pages[1:]):
            jumps[ids.index(a), ids.index(b)] += a != b
    leaving = jumps.sum(axis=1, keepdims=True)
    chances = np.where(leaving > 0, jumps / np.maximum(leaving, 1), 1 / len(ids))
    expected = np.linalg.solve(np.eye(len(ids)) - 0.85 * chances.T, np.full(len(ids), 0.15 / len(ids)))
    found = {r.page_id: r.importance for r in page_importance(table).collect()}
    assert [found[i] for i in ids] == pytest.approx(expected.tolist(), abs=1e-10)
    assert page_importance(table.limit(0)).count() == 0

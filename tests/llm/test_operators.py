"""Small corpora with odd rows, compared with plain Python versions of what each operator should find."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from actionlake.llm import contamination, jobs, language_model, languages, near_duplicates, neighbours, packing, repeated_lines, tokens, toxicity
from actionlake.llm.words import SPACE, word_hashes
from actionlake.operators.graph import connected_components

SCHEMA = "doc_id long, text string, source string, n_tokens string"
WORDS = [f"w{k}" for k in range(400)] + ["Ärger", "naïve", "ñandú"]


def corpus(spark, texts, ids=None):
    """Made-up documents with a column whose name clashes with one that operators add."""
    rows = [(i, t, "s", "x") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]
    near = base[0].split()
    near[0], near[-1] = near[0].upper(), "changed"
    return [*base, base[0], " ".join(near), None, "", " \n\t", "three small words", "three  small\nwords", " ".join(rng.choices(WORDS, k=30_000))]


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 20)] + [(30, k) for k in range(31, 60)] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 21)} | {k: 30 for k in range(30, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, scratch, texts, bits):
    from tokenizers import Tokenizer

    docs = corpus(spark, [*texts, "don't stop... it's <|endoftext|>, Σας. x́."])
    tokens.write_tokens(docs, f"{scratch}/t", jobs.vocabulary(), 2, chunk_ids=500, block_ids=64, bits=bits)
    plain, start = Tokenizer.from_str(jobs.vocabulary()), 0
    found = {r.doc_id: r for r in tokens.read_tokens(spark, f"{scratch}/t").collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, np.frombuffer(got.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_near_duplicates(spark, texts):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(corpus(spark, texts)).collect()}
    linked = {12: 0, 13: 0, 18: 17}
    assert found == {k: (linked.get(k, k), k not in linked) for k in range(len(texts))}
    assert near_duplicates.near_duplicates(corpus(spark, [])).count() == 0


def test_a_family_cut_into_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(near_duplicates, "LEADERS", 2)
    words = [f"w{k}" for k in range(200)]
    # windows four words apart are linked, those six apart are not
    firsts = [*range(0, 60, 4), *range(62, 90, 4), *range(96, 120, 6)]
    random.Random(5).shuffle(firsts)
    sets = [{tuple(words[k + i : k + i + 5]) for i in range(56)} for k in firsts]
    least = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    assert 2 < len(set(least)) < len(sets)
    found = near_duplicates.near_duplicates(corpus(spark, [" ".join(words[k : k + 60]) for k in firsts])).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))


def test_links_of_a_family_join_what_any_chain_joins():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 60, 6)] + [np.arange(500, 600, dtype=np.uint64)]
    links = near_duplicates.link_sets(np.arange(len(sets)), sets, 85)
    assert sorted({x for link in links for x in link}) == list(range(10)) and len(links) == 9


def test_contamination_matches_a_scan(spark, texts):
    items = {"7": " ".join(texts[1].split()[5:30]), "30": "three small words", "8": " ".join(reversed(texts[2].split()[:10])), "9": None}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.doc_id: r for r in contamination.contamination(corpus(spark, [*texts, items["7"] + ". " + items["7"].replace("w", "W")]), table).collect()}
    assert {k: (r.n_hit, r["items"]) for k, r in found.items() if r.n_hit} == {1: (25, ["7"]), 17: (3, ["30"]), 18: (3, ["30"]), 20: (50, ["7"])}
    assert found[14].n_words == found[16].n_words == 0 and found[19].n_words == 30_000
    assert "8" in found[2].near_items


def test_repeated_lines_go_but_short_common_ones_stay(spark):
    line, short = " ".join(WORDS[:25]), "all rights reserved"
    docs = corpus(spark, [f"{line}\n{short}", f"own\n{line.upper()}\nend", f"x\n{short}\ny", None, "", line, line], [1, 2, 3, 4, 5, None, 6])
    found = {r.doc_id: r for r in repeated_lines.drop_repeated_passages(docs, removed="removed").collect()}
    assert (found[2].text, found[6].text, found[3].text, found[None].text) == ("own\nend", "", f"x\n{short}\ny", line)
    assert [tuple(r) for r in found[2].removed] == [(4, len(line) + 1)]
    assert found[4].text is None and found[5].removed is None and len(found) == 7


def test_a_repeated_passage_goes_whole_across_blank_lines(spark):
    passage = [" ".join(WORDS[k : k + 8]) for k in range(0, 32, 8)]
    docs = corpus(spark, ["\n\n".join(passage), "\n\n".join(["own", *passage, "end"]), "\n \n".join([passage[0], "between", *passage[1:3]])])
    assert {r.doc_id: r.text for r in repeated_lines.drop_repeated_passages(docs).collect() if r.doc_id != 0} == {1: "own\n\nend", 2: docs.collect()[2].text}


def plain_units(text):
    """The units of a text, word by word: (first character, next unit's first character, words)."""
    found, held = [], []
    words = list(re.finditer(r"[^\t-\r ]+", text))
    for word, following in zip(words, [*words[1:], None]):
        held.append(word)
        hashed = word_hashes(pa.array([word[0]]), SPACE)[0][0]
        line_ends = following is None or "\n" in text[word.end() : following.start()]
        if word[0][-1] in ".!?" or hashed % repeated_lines.UNIT_WORDS == 0 or line_ends:
            found.append((held[0].start(), following.start() if following else len(text), tuple("".join(c.lower() if c.isascii() else c for c in w[0]) for w in held)))
            held = []
    return found


def test_passages_inside_lines_equal_a_plain_search(spark):
    rng = random.Random(12)
    common = [" ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n", "  "]) for _ in range(60)) for _ in range(3)]
    texts = [" ".join([*rng.choices(WORDS, k=rng.randint(0, 40)), rng.choice(common), *rng.choices(WORDS, k=rng.randint(0, 40))]) for _ in range(40)]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        spans, run = [], []
        for start, stop, words in [*plain_units(text), (None, None, None)]:
            if words in seen and words:
                run.append((start, stop, len(words)))
            else:
                if sum(n for *_, n in run) >= repeated_lines.LEAST_WORDS:
                    spans.append((run[0][0], run[-1][1]))
                run = []
            seen.add(words)
        expected[k] = "".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]))
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_passages(corpus(spark, texts)).collect()}
    assert found == expected
    assert sum(len(t.split()) for t in found.values()) < sum(len(t.split()) for t in texts) - 37 * 45


def test_packing_places_every_token_without_conflicts(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "b", "c", None, str(k)]), rng.randint(1, 250), rng.choice([1, 2, None])) for k in range(300)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, cluster long"), capacity=100).collect()
    held = {k: sorted((r.start, r.n_tokens) for r in group) for k, group in itertools.groupby(sorted(packed, key=lambda r: r.doc_id), lambda r: r.doc_id)}
    assert {k: sum(n for _, n in parts) for k, parts in held.items()} == {k: n for k, _, n, _ in rows}
    for _, group in itertools.groupby(sorted(packed, key=lambda r: (r.pack, r.sequence, r.position)), lambda r: (r.pack, r.sequence)):
        group = list(group)
        assert [r.position for r in group] == list(itertools.accumulate((r.n_tokens for r in group[:-1]), initial=0))
        assert sum(r.n_tokens for r in group) <= 100
        for column in (1, 3):
            marks = [rows[r.doc_id][column] for r in group if rows[r.doc_id][column] is not None]
            assert len(marks) == len(set(marks))


def test_language_model_matches_counting(spark):
    texts = ["a b a b c", "a b d", None, "", "a b a"]
    found = {r.doc_id: r.score for r in language_model.score_documents(corpus(spark, texts), parts=3).collect()}
    docs = [(t or "").split() for t in texts]
    for k, own in enumerate(docs):
        rest = [d for j, d in enumerate(docs) if j != k]
        one = [w for d in rest for w in d]
        two = [p for d in rest for p in zip(d, d[1:])]
        scores = []
        for at, word in enumerate(own):
            pair = (own[at - 1], word) if at else None
            alone = max(one.count(word), 0.5) / len(one)
            scores.append(np.log(alone if pair is None else two.count(pair) / one.count(pair[0]) if pair in two else 0.4 * alone))
        assert found[k] == (pytest.approx(np.mean(scores)) if own else None)


def test_languages_of_mixed_and_empty_texts(spark):
    rng = random.Random(1)
    english, greek = (lambda: " ".join(rng.choices(["the", "house", "with", "where"], k=30))), (lambda: " ".join(rng.choices(["και", "σπίτι", "που"], k=20)))
    train = spark.createDataFrame([(k, english() if k % 2 else greek(), "en" if k % 2 else "el") for k in range(40)] + [(90, None, "en"), (91, "x", None)], "doc_id long, text string, lang string")
    model = languages.train_languages(train)
    docs = corpus(spark, [english(), greek() + " " + english(), None, "12 — 34", ""])
    found = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [found[k].lang for k in (0, 2, 3, 4)] == ["en", "und", "und", "und"]
    assert [s.lang for s in found[1].spans] == ["el", "en"]
    assert languages.label_languages(docs, languages.train_languages(train.limit(0))).first().lang == "und"


def test_toxicity_chain_learns_later_categories_from_earlier_ones():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=40)) + (" rude awful" if k % 4 == 0 else "") for k in range(400)]
    labels = np.array([[k % 4 == 0, k % 4 == 0] for k in range(400)], dtype=float)
    rows = toxicity.word_features(pa.array(texts))
    found = toxicity.predict_chain(toxicity.fit_chain(rows[:300], labels[:300]), rows[300:])
    assert ((found > 0.5) == labels[300:]).all()
    assert toxicity.predict_chain(toxicity.fit_chain([], np.zeros((0, 2))), toxicity.word_features(pa.array([None, ""]))).tolist() == [[0.5, 0.5]] * 2


def test_nearest_vectors_with_copies_and_bad_rows(spark):
    values = np.random.default_rng(4).normal(size=(300, 16)).round(2)
    values[40:80] = values[0]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, values[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), nearest=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores = (values * values[query]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and all(s == pytest.approx(scores[v]) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best))
    assert hits >= 0.9 * 75
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


@pytest.mark.parametrize("size", [1, 2, 8, 11])
def test_an_index_finds_all_codes_within_a_radius_and_looks_each_byte_up_once(size):
    codes = np.random.default_rng(5).integers(0, 4, (500, size), dtype=np.uint8) * 37
    index = neighbours.MultiIndex(codes)
    for radius in (0, size, 3 * size + 1, 8 * size):
        for code in codes[:60]:
            near = [k for k, other in enumerate(codes) if sum(int(a ^ b).bit_count() for a, b in zip(code.tolist(), other.tolist())) <= radius]
            assert index.within(code, radius).tolist() == near
    assert len(index.probed) <= 4 * 4 * size
    assert neighbours.MultiIndex(codes[:0]).within(codes[0], 3).tolist() == []


def test_jobs_read_whole_tables(spark, sf001):
    assert jobs.near_duplicate_groups(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("lang")), "doc_id").where("held_out and lang is not null")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()
    assert os.environ["TOKENIZER_DIR"]

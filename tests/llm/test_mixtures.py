"""Every token of every document is packed once, and sources keep their shares."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from actionlake.llm import jobs, mixtures

SCHEMA = "doc_id long, source string, text string, start string, ids string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    made = [(k, rng.choice("aaaabbc"), " ".join(rng.choices(["one", "two,", "dré", "3.14", "\n"], k=rng.choice([3, 40, 300]))), "x", "y") for k in range(300)]
    return [*made, (300, None, "no source", "x", "y"), (None, "a", "no id", "x", "y"), (301, "b", None, "x", "y"), (302, "b", "", "x", "y"), (303, "c", "word " * 9_000, "x", "y"), made[0]]


@pytest.mark.parametrize("partition, stretch, targets", [(1 << 22, 1 << 16, None), (5_000, 700, None), (5_000, 700, {"a": 0.2, "c": 0.5})])
def test_each_token_lies_in_one_piece_without_padding(spark, rows, monkeypatch, partition, stretch, targets):
    monkeypatch.setattr(mixtures, "PARTITION_TOKENS", partition)
    monkeypatch.setattr(mixtures, "STRETCH_TOKENS", stretch)
    definition = jobs.vocabulary("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mixtures.pack_mixture(docs, definition, capacity=256, targets=targets).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        of_doc[r.doc_id].append(r)
        of_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, _, text, *_ in rows[1:-1]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for r in sorted(of_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert sum(r.length for r in of_doc[0]) == 2 * of_doc[0][0].doc_tokens
    for pieces in of_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at == 256 or at.bit_count() == 1


def test_an_empty_table_gives_no_sequences(spark):
    assert mixtures.pack_mixture(spark.createDataFrame([], SCHEMA), jobs.vocabulary("byte_bpe_50k.json")).count() == 0


def test_round_robin_keeps_the_shares_until_a_queue_is_empty():
    rng = random.Random(1)
    lengths = [[rng.randint(1, 3000) for _ in range(n)] for n in (400, 200, 10)]
    shares, given, total = np.array([0.5, 0.4, 0.1]), Counter(), 0
    left = {k: sum(q) for k, q in enumerate(lengths)}
    for k, _, _, size in mixtures.round_robin(lengths, shares, np.zeros(3), 1024):
        given[k] += size
        left[k] -= size
        total += size
        if min(left.values()) > 0:
            assert all(abs(given[j] - shares[j] * total) <= 3 * 1024 for j in range(3))
    assert not any(left.values())


def test_partitions_carry_deficits_on(spark, monkeypatch):
    """Over all partitions, every stretch of the packed tokens has the sources in proportion."""
    monkeypatch.setattr(mixtures, "PARTITION_TOKENS", 20_000)
    rng = random.Random(8)
    rows = [(k, rng.choice("aaab"), "word " * rng.randint(1, 1500), "x", "y") for k in range(400)]
    found = mixtures.pack_mixture(spark.createDataFrame(sorted(rows, key=lambda r: r[1]), SCHEMA), jobs.vocabulary("byte_bpe_50k.json"), capacity=512).collect()
    share = sum(r.length for r in found if r.source == "b") / sum(r.length for r in found)
    given = total = 0
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        total, given = total + r.length, given + r.length * (r.source == "b")
        assert abs(given - share * total) <= 4 * 1500

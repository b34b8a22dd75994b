"""Word phrases that occur more often than their parts would by chance.

Two readings of the texts find out, by hashes alone, which pairs of words are frequent, then which
triples of such pairs.  The third counts the phrases made of those exactly.  Each of its tasks
counts in a trie of word ids with hash tables at its leaves.  When the trie is full, its
largest subtrees leave it as sorted and compressed runs; the runs of all tasks meet by prefix and are added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from actionlake.llm.planes import pack, pack_sorted, unpack, unpack_sorted
from actionlake.llm.words import mix, slices
from actionlake.session import work_dir

#: Bits of the filter that tells the next reading what is frequent: 8 MB, whatever the corpus.
FILTER_BITS = 1 << 26
#: A filter that holds everything.
EVERY = np.full(FILTER_BITS // 8, 255, dtype=np.uint8)
#: Parts of the filter that are made apart, and bits that tell hashes of the same place in it apart while they are counted.
#: With these bits, rare hashes that share a count stay far from frequent even in a corpus so large that it fills the filter.
PARTS, LAYER_BITS = 4096, 6
#: Parts, by their first two words, in which the phrases of a group are added up.
RUN_PARTS = 256
#: Phrases in a leaf before it bursts, and in a whole trie before subtrees leave it.
BURST, ROOM = 2_000, 300_000
#: Words whose ids a task remembers.
KNOWN_WORDS = 500_000
#: Distinct hashes that a task adds up before it hands them on.
HELD_HASHES = 2_000_000
#: Bytes of text whose phrases are counted together before they enter the trie.
STRETCH = 4 << 20

_WHOLE = {c: f"cast({c} as decimal(15, 0))" for c in "alrn"}
#: How much more often than by chance a phrase occurs, 1000-fold and rounded down; the products may pass 64 bits.
SCORE = f"(cast(1000 as decimal(4, 0)) * {_WHOLE['a']} * {_WHOLE['n']}) div ({_WHOLE['l']} * {_WHOLE['r']})"
_CUTS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PhraseTrie:
    """Counts of phrases, which are tuples of word ids.

    Inner nodes lead on by one word.  A leaf is a hash table from the rest of a phrase to
    its count; with more than ``burst`` entries it becomes an inner node with smaller leaves.
    """

    def __init__(self, burst: int | None = None):
        self.burst = burst or BURST
        self.root: dict = {}
        self.inner: set[int] = set()
        self.leaves: dict[tuple, dict] = {(): self.root}
        self.size = 0

    def add(self, counted: Iterable[tuple[tuple, int]]) -> None:
        root, inner = self.root, self.inner
        for phrase, times in counted:
            node, depth = root, 0
            while id(node) in inner:
                step, depth = phrase[depth : depth + 1], depth + 1
                if step not in node:
                    node[step] = self.leaves[phrase[:depth]] = {}
                node = node[step]
            rest = phrase[depth:]
            if rest in node:
                node[rest] += times
            else:
                node[rest] = times
                self.size += 1
                if len(node) > self.burst and len(rest) > 1:
                    self._split(phrase[:depth], node)

    def _split(self, path: tuple, leaf: dict) -> None:
        """Turn a leaf into an inner node; phrases that end there move into leaves with an empty rest."""
        held = list(leaf.items())
        leaf.clear()
        self.inner.add(id(leaf))
        del self.leaves[path]
        for rest, times in held:
            step = rest[:1]
            if step not in leaf:
                leaf[step] = self.leaves[path + step] = {}
            leaf[step][rest[1:]] = times

    def spill(self, keep: int = 0) -> Iterator[list[tuple[tuple, int]]]:
        """Empty the largest subtrees until ``keep`` phrases are left; each gives a sorted run."""
        for path, leaf in sorted(self.leaves.items(), key=lambda item: -len(item[1])):
            if self.size <= keep or not leaf:
                return
            yield sorted((path + rest, times) for rest, times in leaf.items())
            self.size -= len(leaf)
            leaf.clear()


def phrase_hashes(group: str, words: Iterable[bytes]) -> np.ndarray:
    """One hash for each word of a group of texts, the same as Spark's ``xxhash64`` of the two."""
    seed = xxh64_intdigest(group, 42)
    return np.array([xxh64_intdigest(word, seed) for word in words], dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _STEP + right)


def _in(found: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter holds; all that were put in, and hardly any others."""
    if found is None:
        return np.ones(len(hashes), dtype=bool)
    at = hashes % np.uint64(FILTER_BITS)
    return (found[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Words:
    """Ids of the words seen so far: one numbering for all groups of texts, so that an id also tells the group."""

    def __init__(self, frequent: np.ndarray | None):
        self.frequent = frequent
        self.names: list[tuple[str, bytes]] = []
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.kept = np.zeros(0, dtype=bool)
        self.ids: dict[str, dict[bytes, int]] = {}

    def of(self, group: str, words: list[bytes]) -> np.ndarray:
        """The id of every word; -1 for full stops, which end a piece, and for words that aren't frequent."""
        known = self.ids.setdefault(group, defaultdict())
        known.default_factory = count(len(self.names)).__next__
        before = len(known)
        ids = np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(islice(known, before, None))
        self.names += [(group, word) for word in new]
        hashes = phrase_hashes(group, new)
        self.hashes = np.concatenate([self.hashes, hashes])
        self.kept = np.concatenate([self.kept, _in(self.frequent, hashes) & np.array([word != b"." for word in new], dtype=bool)])
        return np.where(self.kept[ids], ids, -1) if len(ids) else ids

    def pairs_and_triples(self, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes of all pairs, and of all triples, by the place of their first word, and which of them are whole."""
        if len(ids) < 3:
            ids = np.append(ids, [-1] * 3)
        hashes, whole = np.append(self.hashes, np.uint64(0))[ids], ids >= 0
        pairs, whole_pairs = _joined(hashes[:-1], hashes[1:]), whole[:-1] & whole[1:]
        return [(pairs, whole_pairs), (_joined(pairs[:-1], hashes[2:]), whole_pairs[:-1] & whole[2:])]

    def candidates(self, ids: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
        """Hashes of all words, or given their filter of all pairs of frequent words, or given ``pairs`` too of all triples made of frequent pairs."""
        if self.frequent is None:
            return self.hashes[ids[ids >= 0]]
        (two, whole), (three, whole_three) = self.pairs_and_triples(ids)
        if pairs is None:
            return two[whole]
        linked = whole & _in(pairs, two)
        return three[whole_three & linked[:-1] & linked[1:]]

    def paired(self, ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Hashes of all words that stand in a frequent pair, given the filter ``pairs``."""
        two, whole = self.pairs_and_triples(ids)[0]
        first = np.flatnonzero(whole & _in(pairs, two))
        return self.hashes[ids[np.union1d(first, first + 1)]]

    @property
    def full(self) -> bool:
        return len(self.names) > KNOWN_WORDS


def _pieces(texts: list[str]) -> Iterator[list[bytes]]:
    """The words of some texts in stretches; a full stop stands wherever a piece ends."""
    data = " . ".join(texts).encode().lower().translate(_CUTS)
    start = 0
    while start < len(data):
        end = data.find(b".", start + STRETCH)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(b".", b" . ").split()
        start = end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts in stretches, each of one group."""
    for batch in batches:
        for first, part in slices(batch["text"], STRETCH):
            of_group = defaultdict(list)
            for group, text in zip(batch["group"].slice(first, len(part)).to_pylist(), part.to_pylist()):
                of_group[group].append(text)
            for group, held in of_group.items():
                for words in _pieces(held):
                    yield group, words


def _places(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes in the filter, each followed by ``LAYER_BITS`` more bits that keep hashes of one place apart."""
    bits = np.uint64(LAYER_BITS)
    return (hashes % np.uint64(FILTER_BITS)) << bits | (hashes // np.uint64(FILTER_BITS)) % np.uint64(1 << LAYER_BITS)


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    keys, places = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(places, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def frequent(texts: DataFrame, least: int, words: np.ndarray | None = None, pairs: np.ndarray | None = None) -> np.ndarray:
    """A filter with every word that occurs ``least`` times in its group of ``texts`` (group, text).

    Given the filter ``words``, it holds every such pair of them; given ``pairs`` too, every such triple and the words of the pairs.
    Counts travel sorted, as compressed differences, to the task that makes their part of the filter.
    """
    width = FILTER_BITS // PARTS
    edges = np.arange(1, PARTS, dtype=np.uint64) * np.uint64(width << LAYER_BITS)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = _Words(words), [], 0

        def rows(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            sent = [(part, pack_sorted(keys[a:b]), pack(times[a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in sent], t) for k, t in enumerate([pa.int32(), pa.binary(), pa.binary()])], names=["part", "keys", "times"])

        for group, found in _read(batches):
            ids = known.of(group, found)
            hashes = known.candidates(ids, pairs)
            if pairs is not None:
                hashes = np.concatenate([hashes, known.paired(ids, pairs)])
            held.append(np.unique(_places(hashes), return_counts=True))
            size += len(held[-1][0])
            if size > HELD_HASHES:
                held = [_added(held)]
                size = len(held[0][0])
                if size > HELD_HASHES // 2:
                    yield rows(*held[0])
                    held, size = [], 0
            if known.full:
                known = _Words(words)
        if held:
            yield rows(*_added(held))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for part, sent in groupby(rows, key=itemgetter("part")):
            held, size = [], 0
            for row in sent:
                held.append((unpack_sorted(row["keys"]), unpack(row["times"], np.int64)))
                size += len(held[-1][0])
                if size > HELD_HASHES and size > 2 * len(held[0][0]):
                    held = [_added(held)]
                    size = len(held[0][0])
            keys, times = _added(held)
            bits = np.zeros(width, dtype=np.uint8)
            bits[(keys[times >= least] >> np.uint64(LAYER_BITS)) % np.uint64(width)] = 1
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["part", "bits"])

    sent = texts.mapInArrow(gather, "part int, keys binary, times binary").repartition("part").sortWithinPartitions("part")
    bits = np.zeros((PARTS, width // 8), dtype=np.uint8)
    for row in sent.mapInArrow(add_up, "part int, bits binary").collect():  # FILTER_BITS bits in all
        bits[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.ravel()


def _phrases(ids: np.ndarray, pairs: np.ndarray, triples: np.ndarray, longest: int) -> Iterator[tuple[tuple, int]]:
    """Every phrase of up to ``longest`` words, with its count, of which all ``pairs`` and ``triples``, marked at their first word, count."""
    whole = ids >= 0
    for size in range(1, longest + 1):
        if size > 1:
            held = pairs if size == 2 else triples[size - 3 :]
            whole = whole[: len(held)] & held[: len(whole)]
        starts = np.flatnonzero(whole)
        codes = ids[starts]
        for k in range(1, size):
            codes = np.unique(codes * (int(ids.max(initial=0)) + 1) + ids[starts + k], return_inverse=True)[1]
        _, first, times = np.unique(codes, return_index=True, return_counts=True)
        yield from zip(zip(*(ids[starts[first] + k].tolist() for k in range(size))), times.tolist())


def count_phrases(texts: DataFrame, least: int, longest: int, words: np.ndarray, linked: np.ndarray) -> DataFrame:
    """``group``, ``phrase`` and ``a``, its number of occurrences if ``least`` or more, in ``texts`` (group, text).

    Phrases have up to ``longest`` words and lie between the marks ``.,;:!?`` and line ends.  Only
    those count whose words are in the filter ``words``, and whose pairs and triples of words are in
    ``linked``.  The empty phrase stands for all words of the group, however few.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trie, totals = _Words(words), PhraseTrie(), defaultdict(int)

        def packed(runs: dict[tuple[str, int], list[tuple[bytes, int]]]) -> pa.RecordBatch:
            rows = []
            for (group, part), run in runs.items():
                phrases, times = zip(*sorted(run))
                rows.append((group, part, zstandard.compress(b"\n".join(phrases)), pack(np.array(times, dtype=np.int64))))
            return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate([pa.string(), pa.int32(), pa.binary(), pa.binary()])], names=["group", "part", "phrases", "times"])

        def leave(keep: int) -> Iterator[pa.RecordBatch]:
            runs = defaultdict(list)
            for run in trie.spill(keep):
                starts = np.array([(phrase[0], phrase[:2][-1]) for phrase, _ in run])
                parts = _joined(known.hashes[starts[:, 0]], known.hashes[starts[:, 1]]) % np.uint64(RUN_PARTS)
                for part, (phrase, times) in zip(parts.tolist(), run):
                    runs[known.names[phrase[0]][0], part].append((b" ".join([known.names[k][1] for k in phrase]), times))
            yield packed(runs)

        for group, found in _read(batches):
            totals[group] += len(found) - found.count(b".")
            ids = known.of(group, found)
            pairs, triples = (whole & _in(linked, hashes) for hashes, whole in known.pairs_and_triples(ids))
            trie.add(_phrases(ids, pairs, triples, longest))
            if known.full or len(trie.leaves) > ROOM:
                yield from leave(0)
                known, trie = _Words(words), PhraseTrie()
            elif trie.size > ROOM:
                yield from leave(ROOM // 2)
        yield from leave(0)
        yield packed({(group, 0): [(b"", total)] for group, total in totals.items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (group, _), runs in groupby(rows, key=itemgetter("group", "part")):
            totals = defaultdict(int)
            for run in runs:
                for phrase, times in zip(zstandard.decompress(run["phrases"]).split(b"\n"), unpack(run["times"], np.int64).tolist()):
                    totals[phrase] += times
            often = [(phrase.decode(), times) for phrase, times in totals.items() if times >= least or not phrase]
            for k in range(0, len(often), 10_000):
                phrases, times = zip(*often[k : k + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(times, pa.int64())], names=["group", "phrase", "a"])

    runs = texts.mapInArrow(gather, "group string, part int, phrases binary, times binary")
    return runs.repartition("group", "part").sortWithinPartitions("group", "part").mapInArrow(add_up, "group string, phrase string, a long")


def _first(frame: DataFrame, most: int, group: list[str | Column]) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return frame.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, absorbed: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language in ``docs`` (text, lang; a null language is ``und``).

    Candidates have 2 to ``longest`` words and occur ``least`` times or more (``a``).  Cut after
    some word, a phrase of two independent parts would occur l * r / n times, by the parts'
    counts and the language's number of words; ``score`` is 1000 times how much more often it does, rounded
    down, at the cut where that is least (the first of equals).  A candidate is dropped if a longer
    one holds it in at least ``absorbed`` per cent of its occurrences.  Returns ``lang``, ``rank``
    (by score, then ``a``, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Null and empty texts hold no phrases.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    texts = docs.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("group"), "text")

    # The words of a frequent pair are frequent too, so they need no reading of their own.
    pairs = frequent(texts, least, EVERY)
    # No triple is more frequent than its pairs, so only those of frequent pairs are shuffled.
    linked = pairs | frequent(texts, least, EVERY, pairs)
    # A word outside all frequent pairs is no part of a candidate, so it isn't counted on its own either.
    count_phrases(texts, least, longest, linked, linked).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.where("phrase = ''").select("group", F.col("a").alias("n"))
    candidates = counts.where("phrase like '% %'")
    parts = F.split("phrase", " ")
    size = F.size(parts)
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cut = cut.withColumn("left", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ")).withColumn("right", F.array_join(F.slice(parts, F.col("k") + 1, size), " "))
    cut = cut.join(counts.select("group", F.col("phrase").alias("left"), F.col("a").alias("l")), ["group", "left"])
    cut = cut.join(counts.select("group", F.col("phrase").alias("right"), F.col("a").alias("r")), ["group", "right"]).join(total, "group")
    scored = cut.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase is no rarer than what holds it, so the phrases one word longer tell.
    within = F.explode(F.array(F.array_join(F.slice(parts, F.lit(1), size - 1), " "), F.array_join(F.slice(parts, F.lit(2), size - 1), " ")))
    holders = candidates.where(size > 2).select("group", within.alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("held"))
    kept = scored.join(holders, ["group", "phrase"], "left").where(F.col("held").isNull() | (100 * F.col("held") < absorbed * F.col("a")))
    rows = kept.select(F.col("group").alias("lang"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # ranked in shares first, so that no task gets all phrases of a large language
    shares = _first(rows.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64))), most, ["lang", "share"])
    return _first(shares.drop("rank"), most, ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

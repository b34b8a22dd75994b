"""Spelling variants of a corpus's words, found with an index of grams of variable length.

Words one edit apart share most of their grams.  A gram is made longer while it is
frequent, so that no list of the index is long.  How many grams one edit can touch is
counted for each word; so many of its rarest grams, and one more, are all the lists
that it must be looked up in.  Words that meet in a list are verified letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from actionlake.llm.words import mix
from actionlake.session import work_dir

#: Words from which the gram dictionary is made, and how many of them a gram may be in before it is made longer.
SAMPLED_WORDS, FREQUENT = 50_000, 20
#: Shortest and longest gram; a word's ends count as a letter each.
SHORTEST, LONGEST = 2, 12
#: Index rows that one task compares on average; a longer list is dealt out.
BLOCK_ROWS = 100_000
#: Words that one task looks up in the dictionary, on average.
INDEXED_WORDS = 10_000
#: Distinct words counted before they are handed on.
_HELD_WORDS = 200_000

#: Each byte of a Latin-1 text as it counts in words: letters, A-Z in lower case, and a space for all others.
_AS_LETTER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def letters_only(text: str) -> bytes:
    """The words of a text in Latin-1, with spaces between them."""
    return text.encode("latin-1", "replace").translate(_AS_LETTER)


def count_words(docs: DataFrame, letters: int = 5, times: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words in ``docs`` (text) with at least ``letters`` letters and ``times`` occurrences.

    A word is a longest run of letters up to U+00FF, with A-Z in lower case.  Null texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update([w for w in letters_only(text.as_py() or "").split() if len(w) >= letters])
                if len(held) > _HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def longest_gram(letters: int) -> int:
    """Longest gram of words compared with words of ``letters`` letters: wherever an edit falls, a gram of half the word stays whole."""
    return min(LONGEST, (letters + 3) // 2)


def frequent_grams(words: list[str]) -> frozenset[str]:
    """The grams that more than ``FREQUENT`` of ``words`` hold."""
    counts: Counter = Counter()
    for word in words:
        closed = f"^{word}$"
        ends = range(len(closed) + 1)
        counts.update({closed[a:b] for a in ends for b in ends[a + SHORTEST : a + LONGEST + 1]})
    return frozenset(gram for gram, n in counts.items() if n > FREQUENT)


def looked_up(word: str, longest: int, frequent: frozenset[str]) -> list[str]:
    """The grams in whose lists ``word`` must be looked up so that it meets every word one edit away."""
    closed = f"^{word}$"
    spans: dict[str, tuple[int, int]] = {}
    for start in range(len(closed) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(closed) and end - start < longest and closed[start:end] in frequent:
            end += 1
        gram = closed[start:end]
        first, last = spans.get(gram, (0, len(closed)))
        # letters whose change would touch the gram wherever it occurs
        spans[gram] = max(first, start), min(last, end)
    touched = [0] * (len(closed) + 1)
    for first, last in spans.values():
        if first < last:
            touched[first] += 1
            touched[last] -= 1
    most = running = 0
    for change in touched:
        running += change
        most = max(most, running)
    # rare grams first; among them, the same order for every word
    order = sorted(spans, key=lambda gram: (gram in frequent, -len(gram), gram))
    return order[: most + 1]


def _removals(letters: np.ndarray) -> np.ndarray:
    """Hash of every row without each of its letters; the last column is the whole row's."""
    n, size = letters.shape
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(size, _STEP, dtype=np.uint64))
        values = mix(letters.astype(np.uint64) + np.uint64(1)) * powers
        sums = np.zeros((n, size + 1), dtype=np.uint64)
        np.cumsum(values, axis=1, out=sums[:, 1:])
        whole = sums[:, -1:]
        return np.hstack([sums[:, :-1] + (whole - sums[:, 1:]) * np.uint64(_BACK), whole])


def _meeting(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places with equal keys; a key can't have more places than words that differ in one letter."""
    order = np.argsort(keys, kind="stable")
    ordered, pairs, step = keys[order], [], 1
    left = np.flatnonzero(ordered[1:] == ordered[:-1])
    while len(left):
        pairs.append((order[left], order[left + step]))
        step += 1
        left = left[left + step < len(ordered)]
        left = left[ordered[left] == ordered[left + step]]
    return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def near_pairs(words: np.ndarray, lists: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words one edit apart that share a list, each pair in one direction.

    ``words`` have ``size`` letters or one less; only pairs with a word of ``size`` count.
    """
    lengths = np.char.str_len(words)
    long, short = np.flatnonzero(lengths == size), np.flatnonzero(lengths == size - 1)
    letters = words[long].astype(f"U{size}").view(np.uint32).reshape(-1, size)
    removed = _removals(letters)[:, :-1] ^ mix(lists[long].view(np.uint64))[:, None]
    # replaced: the same letter taken out leaves the same rest
    rows, at = np.divmod(np.arange(removed.size), size)
    a, b = _meeting(mix(removed + np.arange(1, size + 1, dtype=np.uint64)).ravel())
    one = (letters[rows[a]] != letters[rows[b]]).sum(axis=1) == 1
    replaced = long[rows[a[one]]], long[rows[b[one]]]
    if not len(short):
        return replaced
    # deleted: what is left is a word itself
    shorter = words[short].astype(f"U{size - 1}").view(np.uint32).reshape(-1, size - 1)
    wanted = _removals(shorter)[:, -1] ^ mix(lists[short].view(np.uint64))
    order = np.argsort(wanted, kind="stable")
    first = np.searchsorted(wanted[order], removed.ravel())
    past = np.searchsorted(wanted[order], removed.ravel(), side="right")
    counts = past - first
    source = np.repeat(np.arange(removed.size), counts)
    target = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
    kept = np.arange(size - 1) + (np.arange(size - 1) >= at[source][:, None])
    same = (np.take_along_axis(letters[rows[source]], kept, axis=1) == shorter[target]).all(axis=1)
    return np.concatenate([replaced[0], long[rows[source[same]]]]), np.concatenate([replaced[1], short[target[same]]])


def _rests(word: Column) -> Column:
    """Hashes of a word and of what is left of it without each of its letters."""
    places = F.sequence(F.lit(1), F.char_length(word))
    rest = F.transform(places, lambda k: F.xxhash64(F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.char_length(word)))))
    return F.concat(F.array(F.xxhash64(word)), rest)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``words`` (word, n) that are one edit apart, in both directions.

    An edit inserts, deletes or replaces one code point.  Words must be distinct and have at least 4 letters.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spellings")
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLED_WORDS)
    frequent = frequent_grams([row.word for row in sample.collect()])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                grams: dict[int, list[str]] = {}
                for size in (len(word), len(word) + 1):
                    longest = longest_gram(size)
                    grams[longest] = grams.get(longest) or looked_up(word, longest, frequent)
                    rows += [(size, xxh64_intdigest(gram, size) - (1 << 63), word, n) for gram in grams[longest]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], names=["size", "list", "word", "n"])

    kinds = [pa.int32(), pa.int64(), pa.string(), pa.int64()]
    tasks = words.count() // INDEXED_WORDS + 1
    words.select("word", "n").repartition(tasks, "word").mapInArrow(index, "size int, list long, word string, n long").write.parquet(f"{folder}/index")
    rows = spark.read.parquet(f"{folder}/index")
    blocks = max(1, rows.count() // BLOCK_ROWS)
    # A list too long for one task is dealt out by what is left of its words: those one edit apart have a rest in common.
    long_lists = rows.groupBy("list").count().where(F.col("count") > BLOCK_ROWS).select("list", F.ceil(F.col("count") / BLOCK_ROWS).cast("long").alias("parts"))
    parts = F.array_distinct(F.transform(_rests(F.col("word")), lambda h: F.pmod(h, F.col("parts"))))
    dealt = rows.join(long_lists, "list", "left").withColumn("part", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(parts)))
    dealt = dealt.select("size", "list", "word", "n", F.pmod(F.xxhash64("list", "part"), F.lit(blocks)).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        sizes, lists, times = (group[c].to_numpy() for c in ("size", "list", "n"))
        texts = group["word"].to_numpy()
        found = []
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            a, b = near_pairs(texts[at].astype(f"U{size}"), lists[at], size)
            found += [(at[a], at[b]), (at[b], at[a])]
        word, near = (np.concatenate(c) for c in zip(*found))
        table = pa.table({"word": pa.array(texts[word], pa.string()), "near": pa.array(texts[near], pa.string()), "near_n": times[near]})
        return table.group_by(["word", "near", "near_n"]).aggregate([])

    return dealt.repartition(blocks, "block").groupBy("block").applyInArrow(compare, "word string, near string, near_n long").distinct()


def spelling_groups(words: DataFrame, times_more: int = 2) -> DataFrame:
    """The usual form of every word of ``words`` (word, n), which must be distinct.

    ``form`` is the word one edit away with the largest ``n``, on a tie the first in code-point
    order, if it is at least ``times_more`` (2 or more) times as frequent as the word; else null.  ``root`` is
    where forms lead in the end; a word without a form is its own.  ``n_near`` counts the
    words one edit away, and ``form_n`` is the form's ``n``.
    """
    spark = words.sparkSession
    folder = work_dir(spark, "spelling-groups")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= times_more * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    forms.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each turn doubles how far a word looks ahead.  Counts at least double from form to form, so few turns are needed.
    links, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        links.write.parquet(f"{folder}/links-{turn}")
        links = spark.read.parquet(f"{folder}/links-{turn}")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            break
        links, turn = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), turn + 1
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Removal of passages that repeat across a corpus.

Units of text are lines, and long lines are cut further after sentences and after words
that their hash picks.  So a passage is cut alike wherever it stands, also if it begins and
ends inside a line.  Units are compared by their digests alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actionlake.llm.words import SPACE, hash_spans, mix, slices, text_bytes, word_spans

#: Neighbouring repeated units are removed if they hold this many words together.
LEAST_WORDS = 25
#: One in so many words ends a unit.
UNIT_WORDS = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ENDS = np.isin(np.arange(256), list(b".!?"))


def text_units(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every unit of some texts: its text, number within it, first character, the character at which the next unit begins, words and digest.

    Digests ignore the case of A-Z and how much white space parts the words.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, SPACE)
    if not len(starts):
        return {name: np.zeros(0, dtype=np.int64) for name in ("text", "unit", "start", "stop", "words", "digest")}
    hashes = hash_spans(data, starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.cumsum(data == 10)[starts]
    closed = _ENDS[data[ends - 1]] | (hashes % np.uint64(UNIT_WORDS) == 0)
    closed[:-1] |= (owner[1:] != owner[:-1]) | (lines[1:] != lines[:-1])
    last = np.append(np.flatnonzero(closed[:-1]), len(starts) - 1)
    first = np.append(0, last[:-1] + 1)
    sizes = last - first + 1
    place = np.arange(len(starts)) - np.repeat(first, sizes)
    digests = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * _STEP), first) + sizes.astype(np.uint64))
    # characters before each byte: every byte but those that continue one
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    text = owner[first]
    following = np.append(starts[first[1:]], len(data))
    stops = np.minimum(following, offsets[text + 1])
    before = np.searchsorted(text, text)
    begins = characters[offsets[text]]
    return {
        "text": text, "unit": np.arange(len(text)) - before, "start": characters[starts[first]] - begins,
        "stop": characters[stops] - begins, "words": sizes, "digest": digests.view(np.int64),
    }


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch["text"], 1 << 20):
            found = text_units(texts)
            ids = batch["doc_id"].slice(first, len(texts)).take(pa.array(found["text"]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found["unit"].astype(np.int32)), pa.array(found["digest"])], names=["doc_id", "unit", "digest"])


def repeated_units(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers of its ``units`` that an earlier document, or an earlier place of its own, holds already.

    The first occurrence by (doc_id, place) isn't listed.  Null texts and rows without an id have no
    units.  Copies of a whole row count as one document.
    """
    whole = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    units = whole.mapInArrow(_digests, "doc_id long, unit int, digest long")
    place = F.struct("doc_id", "unit")
    shared = units.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = units.join(shared, "digest").where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list("unit").alias("units"))


def repeated_spans(texts: pa.Array, units: list[np.ndarray], least_words: int) -> list[list[tuple[int, int]]]:
    """First character and end of the passages of each text that its repeated ``units`` form.

    A passage is a run of neighbouring repeated units with ``least_words`` words or more together, so
    that short common lines between original text are left alone.  It includes the white space that follows.
    """
    found = text_units(texts)
    sizes = np.bincount(found["text"], minlength=len(texts))
    begins = np.cumsum(sizes) - sizes
    repeated = np.zeros(len(found["text"]) + 2, dtype=bool)
    for begin, numbers in zip(begins, units):
        repeated[begin + 1 + np.asarray(numbers, dtype=np.int64)] = True
    inner = np.isin(np.arange(len(repeated)), begins + 1, invert=True)
    firsts = np.flatnonzero(repeated[1:-1] & ~(repeated[:-2] & inner[1:-1]))
    lasts = np.flatnonzero(repeated[1:-1] & ~(repeated[2:] & inner[2:]))
    words = np.append(0, np.cumsum(found["words"]))
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    for a, b in zip(firsts, lasts):
        if words[b + 1] - words[a] >= least_words:
            spans[found["text"][a]].append((int(found["start"][a]), int(found["stop"][b])))
    return spans


def drop_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that an earlier document, or an earlier place of their own, holds already.

    See :func:`repeated_units` and :func:`repeated_spans` for what counts as one.  ``removed`` names a
    column to add, which must be new: it lists ``start`` and ``length``, in characters of the original
    text, of what was taken, and is null where nothing was.  All rows and other columns stay; a
    text of which nothing is left is empty.
    """

    @F.pandas_udf("text string, removed array<struct<start: long, length: long>>")
    def cut(texts: pd.Series, units: pd.Series) -> pd.DataFrame:
        left, taken = texts.to_numpy(dtype=object, copy=True), np.full(len(texts), None, dtype=object)
        chosen = np.flatnonzero(units.notna())
        for first, part in slices(pa.array(left[chosen], pa.string()), 1 << 20):
            rows = chosen[first : first + len(part)]
            for row, spans in zip(rows, repeated_spans(part, [units.iloc[k] for k in rows], least_words)):
                if spans:
                    text = left[row]
                    left[row] = "".join(text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]))
                    taken[row] = [{"start": start, "length": end - start} for start, end in spans]
        return pd.DataFrame({"text": left, "removed": taken})

    units = repeated_units(docs).select(F.col("doc_id").alias("__of"), F.col("units").alias("__units"))
    joined = docs.join(units, F.col("doc_id") == F.col("__of"), "left").withColumn("__cut", cut("text", "__units"))
    columns = [F.col("__cut.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, *([F.col("__cut.removed").alias(removed)] if removed else []))

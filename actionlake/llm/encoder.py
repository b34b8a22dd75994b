"""Token ids of whole columns of text, by the vocabulary of a byte-pair tokenizer.

The ids are those of the tokenizer itself.  For the two layouts of vocabulary named
below, another implementation of the same merges finds them in a third of the time.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from actionlake.llm.words import slices

#: How vocabularies split text: words with the space before them, or words alone, in lower case.
SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALONE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Bytes of text that are encoded together, so that what recurs in them is encoded once.
RUN = 8 << 20
#: Characters of one text that are encoded at once at most; longer ones are cut where white space begins.
_STRETCH = 1 << 20
#: Runs of white space that are too long for the other implementation.
_BLANK = regex.compile(r"\s{1000}")


def _byte_values() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes: visible ones as themselves, the rest from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _merger(vocabulary: dict[str, int], special: set[str], suffix: str, pattern: str) -> tiktoken.Encoding:
    """The vocabulary by the bytes of its tokens; the mark of a word's end is written as a space."""
    values, ranks = _byte_values(), {}
    for token, number in vocabulary.items():
        if token not in special:
            ended = bool(suffix) and token.endswith(suffix)
            ranks[bytes(values[c] for c in token.removesuffix(suffix if ended else "")) + b" " * ended] = number
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _stretches(text: str) -> Iterator[str]:
    """A long text in parts that begin with white space after a visible character, where no token reaches across."""
    start, edge = 0, regex.compile(r"(?<=\S)\s")
    while len(text) - start > _STRETCH and (cut := edge.search(text, start + _STRETCH)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _joined(parts: Iterable[list[int] | np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several texts in one array, and how many each has."""
    held = [np.asarray(part, dtype=np.uint32) for part in parts]
    return np.concatenate([np.zeros(0, dtype=np.uint32), *held]), np.array([len(part) for part in held], dtype=np.int64)


class Encoder:
    """Encodes texts like the tokenizer that ``definition``, its JSON text, describes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        splits, changes, model = parts["pre_tokenizer"] or {}, parts["normalizer"] or {}, parts["model"]
        steps = [s["type"] for s in changes.get("normalizers", [])]
        patterns = [s["pattern"]["Regex"] for s in splits.get("pretokenizers", []) if s["type"] == "Split"]
        suffix = model.get("end_of_word_suffix") or ""
        merger = partial(_merger, model["vocab"], set(self.special), suffix)
        self.fast: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None
        if splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"] and not changes and not suffix:
            self.merge = merger(SPACED)
            self.fast = self._spaced
        elif patterns == [ALONE] and steps == ["NFC", "Replace", "Lowercase"] and "Ċ" + suffix in model["vocab"]:
            # no word holds a line end, so its id can mark where a piece of text ends
            self.words, self.merge, self.mark = regex.compile(ALONE + r"|\n"), merger("[^ ]+ "), model["vocab"]["Ċ" + suffix]
            self.fast = self._alone

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined(self._plain(text) if _BLANK.search(text) else self.merge.encode_ordinary(text) for text in texts)

    def _alone(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """No token reaches across a space, so each distinct piece between spaces is encoded once."""
        # the tokenizer lowers letter by letter, so a final sigma has no form of its own
        lowered = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ") for text in texts]
        pieces = pc.split_pattern(pa.array(lowered, pa.string()), " ")
        found = pieces.values.dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary)
        words = self.words.findall(pc.binary_join(distinct, "\n")[0].as_py() + "\n" * (len(found.dictionary) > 0))
        ids = np.array(self.merge.encode_ordinary(" ".join([*words, ""])), dtype=np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        starts = np.append(0, ends + 1)[: len(ends)]

        places = found.indices.to_numpy()
        sizes = (ends - starts)[places]
        stops = np.append(0, np.cumsum(sizes))
        shifts = np.repeat(starts[places] - stops[:-1], sizes)
        return ids[shifts + np.arange(len(shifts))], np.diff(stops[pieces.offsets.to_numpy()])

    def _in_parts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return _joined([np.concatenate([self.fast([part])[0] for part in _stretches(text)])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has; a null has none."""

        def plain(text: str) -> bool:
            return self.fast is None or any(s in text for s in self.special)

        held = [_joined([])]
        for (by_tokenizer, long), run in groupby(texts.fill_null("").to_pylist(), lambda text: (plain(text), len(text) > _STRETCH)):
            if by_tokenizer:
                held.append(_joined(map(self._plain, run)))
            elif long:
                held += map(self._in_parts, run)
            else:
                held.append(self.fast(list(run)))
        ids, counts = zip(*held)
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def encode_texts(texts: pa.Array, definition: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a column in runs of rows: (first row, ids of the run, ids in each row)."""
    for first, part in slices(texts, RUN):
        yield first, *_encoder(definition).encode(part)

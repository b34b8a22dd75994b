"""Ids found by the quick encoder, compared with those of the tokenizer itself."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from actionlake.llm import encoder, jobs

ODD = [
    "", " ", "don't STOP... it's 'sample 'S 12 345", "<|endoftext|> after", "Σας ΟΔΟΣ İstanbul ǅ ß", "x́ é ẛ̣", "a b　c​d\x1ce\x85f\x0bg",
    "日本語のテキスト 한국어 текст עברית", "🙂👩‍👩‍👧 ½ ² Ⅷ ٣", "a  b   c \n\n d\t\te ", "\n\n", "'" * 50, "ab" * 5000, "x" + " " * 3000 + "y", "¿Qué?¡Sí!", "a_b__c--d…",
]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(vocabulary, monkeypatch):
    definition = jobs.vocabulary(vocabulary)
    rng, plain = random.Random(1), Tokenizer.from_str(definition)
    letters = "".join(ODD[:-4]) + "abcdefghij '.,\n " * 20
    texts = [*ODD, *("".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(800)), None]
    for stretch in (encoder._STRETCH, 40):
        monkeypatch.setattr(encoder, "_STRETCH", stretch)
        ids, counts = encoder.Encoder(definition).encode(pa.array(texts))
        for text, part in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
            assert part.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text
    assert encoder.Encoder(definition).fast is not None


def test_words_that_recur_are_encoded_once():
    quick, seen = encoder.Encoder(jobs.vocabulary()), []

    class Counted:
        def encode_ordinary(self, text):
            seen.append(len(text))
            return merge.encode_ordinary(text)

    merge, quick.merge = quick.merge, Counted()
    texts = ["the same unusualish words, over and over\n" * 50] * 20
    ids, counts = quick.encode(pa.array(texts))
    assert ids.tolist() == quick.tokenizer.encode(texts[0], add_special_tokens=False).ids * 20
    assert counts.tolist() == [len(ids) // 20] * 20
    assert sum(seen) < 100

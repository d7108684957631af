"""Token ids of whole texts equal the tokenizer's own, whatever characters they hold."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.tokens import WordEncoder

# Made-up alphabets: Latin with its extensions, several scripts, marks, symbols and joiners.
RANGES = [(0x21, 0x7E), (0x41, 0x7A), (0xA0, 0x24F), (0x250, 0x2AF), (0x300, 0x36F), (0x370, 0x5FF), (0x1E00, 0x1EFF), (0x2000, 0x206F), (0x4E00, 0x4E40), (0x1F600, 0x1F610)]


def test_ids_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(3)
    texts = ["Əliyev Ɔkɔ Ɛwe ƁƊƘ ǅ ẞ İı ſ", "don't", "a<|b|>c", "", " \n"]
    for _ in range(20_000):
        words = []
        for _ in range(pick.randint(1, 6)):
            low, high = pick.choice(RANGES)
            words.append("".join(chr(pick.randint(low, high)) for _ in range(pick.randint(1, 7))))
        texts.append(pick.choice(["", " ", "\t"]) + pick.choice([" ", "\n", "  "]).join(words))
    texts += [chr(c) + "x" + chr(c) for c in range(0x21, 0x2000)]
    ids, counts = WordEncoder(path).encode(pa.array(texts))
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    at = 0
    for text, n, encoding in zip(texts, counts.tolist(), want):
        assert ids[at : at + n].tolist() == encoding.ids, ascii(text)
        at += n

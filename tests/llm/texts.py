"""Small made-up texts for the tests: prose, copies, near copies and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, host string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    words = [pick.choice(["la", "Mére", "of", "tion", "sun", "Ödland", "the"]) + pick.choice("abcdefghij") for _ in range(n)]
    return " ".join(w + pick.choice(["", "", "", ".\n", ","]) for w in words)


def rows() -> list[tuple]:
    """Doc id and text, with extra columns whose names operators use themselves."""
    base = prose(1, 120)
    words = base.split(" ")
    texts = [prose(k, 20 + 9 * k) for k in range(2, 22)]
    texts += [base, base, " ".join(words[:60] + ["changed"] + words[61:]), " ".join([*words, "more", "words"])]
    texts += [prose(90, 40) + "\n" + texts[5][:260] + "\n" + prose(91, 30), "x y " * 300, "ab" * 900]
    texts += [None, "", " \n\t ", "one", "one two", "one  two", "日本語 テスト 🙂 é́", prose(50, 6000)]
    return [(k, t, "extra", "extra") for k, t in enumerate(texts)] + [(3, texts[3], None, None)]

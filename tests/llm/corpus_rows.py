"""Small made-up corpora: odd texts, exact and near copies, shared passages."""

from __future__ import annotations

import os
import random

SYLLABLES = "ka lo mi ne ru sa to vi".split()
SCHEMA = "doc_id long, text string, lang string, word string, text_sha256 string"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(words))


def rows() -> list[tuple]:
    """(doc_id, text, lang, ...): the extra columns have names that the jobs use inside."""
    shared = prose(99, 60)
    base = prose(1, 120)
    words = base.split()
    texts = [
        None, "", " \t\n", "one", "Two words", "two\twords", "é ü 漢字 😀", "12 34", base, base.replace(" ", "  "), base.upper(),
        " ".join([*words[:50], "changed", *words[51:]]), " ".join(words[:100]), prose(2, 80) + " " + shared, shared + "\n" + prose(3, 90),
        prose(4, 30) + " " + shared + " " + prose(5, 10), prose(6, 3000), "la " * 300, "x" * 900, *(prose(i, 40) for i in range(20, 30)), base,
    ]
    return [(i, t, "ab"[i % 2] if i % 5 else None, "w", "s") for i, t in enumerate(texts)]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

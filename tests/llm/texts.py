"""Made-up texts for the tests: random words, and rows that break careless code."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   \n\t ", "one", "one two", "é — ü\x0bß", "\n\n\n", "a" * 300, "x " * 400]


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def edited(text: str, seed: int, changes: int) -> str:
    """The text with some of its words replaced."""
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)

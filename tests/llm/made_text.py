"""Text for the tests of the corpus operators."""

from __future__ import annotations

import random

#: Invented words: the tests need text, not meaning.
WORDS = [a + b for a in "ba de ki lo mu na pe ri so tu".split() for b in "lan mir nos ter vun".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))

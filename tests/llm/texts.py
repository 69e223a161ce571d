"""Small invented corpora with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

#: Made-up texts that no real corpus would have, for the edges of each operator.
ODD_TEXTS = [None, "", " \t\n ", "one", "é", "ß " * 3, "\u0000\u0001", "same words here", "same words here", "\n\n\n"]


def prose(words: int, seed: int, vocabulary: int = 400) -> str:
    """Invented words, different for each seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}é"[: draw.randrange(3, 6)] for _ in range(words))


def corpus() -> list[tuple[int, str | None]]:
    """Texts that share passages, copies of whole texts, and the odd texts."""
    shared = prose(60, 1)
    texts = [prose(n, 100 + n) for n in (5, 40, 300)]
    texts += [f"{prose(30, 200 + i)} {shared} {prose(20, 300 + i)}" for i in range(6)]
    texts += [shared, shared[:-40], shared[25:] + " end", "again and " * 90, "again and " * 33, prose(300, 400), prose(300, 400)]
    return list(enumerate([*texts, *ODD_TEXTS]))

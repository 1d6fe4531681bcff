"""Small made-up texts for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

WORDS = "the of and tree stone river light paper green seven house winter".split()
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", str(draw.randrange(99))]) for _ in range(n))


def rows() -> list[tuple[int, str | None, str | None]]:
    """``doc_id, text, lang``: copies, edited copies, chains of edits, null, empty, blank and long texts."""
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "ÉÉ éé \u3000 x", "ab " * 300, "a" * 900]
    for seed in range(12):
        base = prose(seed, 90).split(" ")
        texts.append(" ".join(base))
        texts.append(" ".join(base))
        for edit in range(1, 8):
            base[edit * 11] = f"new{edit}"
            texts.append(" ".join(base))
    passage = prose(99, 80)
    texts += [f"{prose(200 + k, 60)} {passage} {prose(300 + k, 40)}" for k in range(8)]
    texts.append(prose(7, 5000))
    return [(3 * i, text, [None, "en", "fr", "xx"][i % 4]) for i, text in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string"


def with_clashing_columns(frame):
    """The same rows with extra columns named like those that the operators use inside."""
    for name in ("words", "key", "a", "id", "component", "n", "at", "bands", "n_words", "mark"):
        frame = frame.selectExpr("*", f"'x' as {name}")
    return frame

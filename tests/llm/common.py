"""Small invented texts for the operators' tests, with odd rows among them."""

from __future__ import annotations

import random
import re

LOWER = {i: i + 32 for i in range(65, 91)}


def split_words(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def prose(seed: int, n: int, stems: str = "abcdefghijklmnop") -> str:
    """``n`` invented words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(stems, k=rng.randint(2, 7))) for _ in range(n))


def changed(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for i in places:
        words[i] = f"changed{i}"
    return " ".join(words)


def documents(spark, texts: list[str | None]):
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "id", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component string, score double")


ODD = [None, "", " \n\t", "one", "ONE", "☃☃ ▁ 日本語", "word " * 3000]

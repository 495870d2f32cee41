"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string"
SYLLABLES = {"en": ["the", "tion", "and", "ing", "wh", "er"], "de": ["sch", "ung", "ein", "ö", "keit", "zu"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents() -> list[tuple]:
    """Two languages, copies, near copies, a shared line, nulls, blanks, one very
    long text, and extra columns whose names the operators use inside."""
    rng = random.Random(7)
    shared = "This Line Is Long Enough To Count As A Passage, Twice"
    texts: list[str | None] = []
    for i in range(60):
        text = sentence(rng, "en" if i % 2 else "de", rng.randint(5, 80))
        texts.append(f"{text}\n  {shared.upper() if i % 3 else shared}\t" if i % 4 == 0 else text)
    texts += [texts[3], texts[3], texts[3].replace(" ", "  "), texts[5] + " und"]
    texts += [None, "", "   \n\t ", "12 34 !!", sentence(rng, "en", 30_000), "Under the MIT License, CC BY 4.0"]
    return [(i * 3, t, None if i % 10 == 9 else ("en" if i % 2 else "de"), None if i % 7 == 6 else f"s{i % 3}",
             len(t or ""), "x", None) for i, t in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)

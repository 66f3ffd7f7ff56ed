"""Small made-up texts for the tests, odd ones included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er on an re he in ed nd ha at en".split(), "fr": "é eau oi ai eux tion que ou la le".split(),
             "de": "sch ung keit ein ge ver ich tz pf ß ü".split(), "es": "ción ado ñ mente que ar os ía ll rr".split()}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\t", "a", "...", "!'s it's IT'S", "Σίσυφος ΟΔΟΣ İstanbul ſtraße", "été über uns",
            "日本語のテキスト です", "a\x1cb\x1dc", "x" * 5000, "1234 5 67", "word " * 3000, "a\r\nb\r\n", "<|endoftext|> text",
            "emoji 👩‍👩‍👧 end", "   spaces   all\n\n\nover   ", "don't 'Tis 'll"]


def rows(texts: list[str | None], lang: str | None = "en", source: str = "s") -> list[tuple]:
    return [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]


def mixed(n: int = 200, seed: int = 7) -> list[tuple]:
    """Texts in four languages with exact and near copies, followed by odd ones."""
    rng, made = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        kind = rng.random()
        if made and kind < 0.15:
            made.append(rng.choice(made))
        elif made and kind < 0.25:
            text, lang = rng.choice(made)
            made.append((text + " " + prose(rng, lang, 1), lang))
        else:
            made.append((prose(rng, lang, rng.choice([1, 3, 40, 120, 400])), lang))
    made += [(t, None) for t in odd_texts()]
    return [(i, t, lang, f"src{i % 5}", None if t is None else len(t)) for i, (t, lang) in enumerate(made)]

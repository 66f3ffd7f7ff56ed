"""Phrase counts and scores against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from almacen.llm import collocations
from tests.llm.corpus import DOCUMENTS, mixed, odd_texts, rows


def counted(docs, longest=5):
    """Occurrences of every phrase, and all words, per language."""
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return found, totals


def best(docs, least, top):
    found, totals = counted(docs)
    result = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if a >= counts[p[i:i + n]]}
        scored = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * phrases[p] * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -phrases[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def phrase_rows(seed):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "the", "of", "été", "x\x1cy", "a"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))
             for _ in range(120)]
    return [(i, text, rng.choice(["en", "en", "fr", None]), "s", 0) for i, text in enumerate(texts * 2)] + rows(odd_texts())


@pytest.mark.parametrize("share", [0.05, 0.5, 1.0])
def test_same_phrases_whatever_the_sample(spark, share):
    docs = phrase_rows(3)
    frame = spark.createDataFrame(docs, DOCUMENTS).repartition(4)
    got = collocations.collocations(collocations.frequent_phrases(frame, min_count=6, share=share), top=40)
    assert sorted(map(tuple, got.collect())) == best(docs, 6, 40)


def test_small_chunks_and_extra_columns_change_nothing(spark, monkeypatch):
    docs = mixed(80)
    frame = spark.createDataFrame([(*row, 1, "x") for row in docs], DOCUMENTS + ", size int, phrase string")
    monkeypatch.setattr(collocations, "CHUNK", 500)
    monkeypatch.setattr(collocations, "HELD", 50)
    got = collocations.frequent_phrases(frame, min_count=4, longest=3)
    found, totals = counted(docs, 3)
    want = [(lang, len(p), " ".join(p), a) for lang, counts in found.items() for p, a in counts.items() if a >= 4]
    assert sorted(map(tuple, got.collect())) == sorted(want + [(lang, 0, "", n) for lang, n in totals.items()])


def test_scores_stay_exact_beyond_64_bits(spark):
    n, a, left, right = 9 * 10**14, 3 * 10**12 + 1, 4 * 10**12 + 7, 3 * 10**12 + 5
    data = [("en", 0, "", n), ("en", 1, "new", left), ("en", 1, "york", right), ("en", 2, "new york", a)]
    row = collocations.collocations(spark.createDataFrame(data, "lang string, size int, phrase string, a long")).first()
    assert row["score"] == 1000 * a * n // (left * right)


def test_empty_table(spark):
    phrases = collocations.frequent_phrases(spark.createDataFrame([], DOCUMENTS))
    assert collocations.collocations(phrases).count() == 0

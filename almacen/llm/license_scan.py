"""Find licence notices in texts through a positional index of their rarest words.

``NOTICES`` holds the wording of common notices.  Words between asterisks are
a notice's key phrase, without which it is not reported.  One pass over the corpus counts how
many documents hold each key word.  Each notice is then looked up by its rarest
key words: every place of such a word in a file, less the word's place in the
notice, is a place where the notice would begin.  Only places on which the rare
words agree are compared with the whole key phrase.  The plan holds DataFrame functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label and wording of each notice, in lower case without punctuation.
NOTICES = (
    ("mit", "released *under the mit license*"),
    ("mit", "*permission is hereby granted free of charge to any person obtaining a copy*"),
    ("apache-2", "licensed under the *apache license version 2* 0"),
    ("cc-by-nc", "licensed under *cc by nc* 4 0"),
    ("cc-by-nc", "licensed under a *creative commons attribution noncommercial*"),
    ("cc-by-sa", "licensed under *cc by sa* 4 0"),
    ("cc-by-sa", "licensed under a *creative commons attribution sharealike*"),
    ("gpl-2", "this work is licensed under the *gnu general public license version 2*"),
    ("gpl-3", "this work is licensed under the *gnu general public license version 3*"),
    ("lgpl", "this library is licensed under the *gnu lesser general public license*"),
    ("agpl", "this program is licensed under the *gnu affero general public license*"),
    ("mpl-2", "this source code form is subject to the terms of the *mozilla public license v 2* 0"),
    ("bsd", "*redistribution and use in source and binary forms with or without modification are permitted*"),
    ("isc", "*permission to use copy modify and or distribute this software for any purpose*"),
)
#: A word of lower-case text: ASCII letters and digits, and all characters beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Rare words by which a notice is looked up.
RARE = 2


def _parts(notice: str) -> tuple[list[str], int, list[str]]:
    """All words of a notice, where its key phrase begins, and the words of that."""
    before, phrase, _ = notice.split("*")
    return notice.replace("*", "").split(), len(before.split()), phrase.split()


def _words(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _rarest(texts: DataFrame) -> list[list[str]]:
    """The key words of each notice that the fewest rows of ``texts`` hold, ``RARE`` at most."""
    phrases = [_parts(notice)[2] for _, notice in NOTICES]
    held = F.array_intersect("words", _words(sorted({word for phrase in phrases for word in phrase})))
    # One number per key word, however large the corpus.
    counts = {row["word"]: row["count"] for row in
              texts.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return [sorted(set(phrase), key=lambda word: (counts.get(word, 0), word))[:RARE] for phrase in phrases]


def _found(label: str, notice: str, rare: list[str]) -> Column:
    """The notice at each place in ``words`` where its key phrase stands.

    ``hits`` holds the rare words of all notices with their places.
    """
    wording, before, phrase = _parts(notice)

    def begins(word: str) -> Column:
        own = F.filter("hits", lambda hit: hit["word"] == word)
        return F.transform(own, lambda hit: hit["at"] - phrase.index(word))

    stands = F.filter(reduce(F.array_intersect, map(begins, rare)), lambda at: (at >= 0) & (
        F.slice("words", F.greatest(at, F.lit(0)) + 1, len(phrase)) == _words(phrase)))

    def share(at: Column) -> Column:
        here = F.transform(_words(wording), lambda word, i: (F.get("words", at + i - before) == word))
        return F.size(F.filter(here, lambda same: same)) / len(wording)

    return F.transform(stands, lambda at: F.struct(
        at.alias("start"), F.lit(label).alias("label"), F.lit(" ".join(phrase)).alias("phrase"), share(at).alias("share")))


def scan(docs: DataFrame) -> DataFrame:
    """The licence notices in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words and ``notices``, an array of (start, label, phrase,
    share) in order of place: the number of the word at which the key phrase
    begins, counted from 0, the licence, the key phrase, and the share of the
    notice's whole wording that stands around it.  A null or empty text has no
    words; equal rows give equal results.
    """
    texts = docs.select("doc_id", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    rare = _rarest(texts)
    looked_up = _words(sorted({word for own in rare for word in own}))
    placed = F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    hits = F.when(F.arrays_overlap("words", looked_up), F.filter(placed, lambda hit: F.array_contains(looked_up, hit["word"])))
    notices = F.flatten(F.array(*[_found(label, notice, own) for (label, notice), own in zip(NOTICES, rare)]))
    return texts.withColumn("hits", hits).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.when(F.size("hits") > 0, F.array_sort(notices)).otherwise(
            F.array().cast("array<struct<start:int,label:string,phrase:string,share:double>>")).alias("notices"))

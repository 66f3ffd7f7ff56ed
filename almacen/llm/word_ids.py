"""Token ids of whole texts by a lower-casing BPE vocabulary with word ends.

White space never reaches the ids of such a vocabulary, so a text's ids are
those of its words, one after another.  Words repeat far more often than
texts; each Python worker encodes a word once and keeps its ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import regex

#: How the vocabulary splits a word before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words outside these characters go through the tokenizer's own normalizer.
LATIN = regex.compile(r"[\x21-\x7e\xa1-ɏ]+")
#: Distinct words kept by a worker before it starts afresh; only speed depends on it.
REMEMBERED = 1_500_000

_encoders: dict[int, "WordEncoder"] = {}


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies; space stays."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)} | {0x20: " "}


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, without special tokens."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(spec)
        self.whole.encode_special_tokens = True
        plain = json.loads(spec)
        vocabulary = plain["model"]["vocab"]
        plain |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        self.merges = Tokenizer.from_str(json.dumps(plain))
        self.letters = byte_letters()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        end = plain["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        self.known: dict[str, bytes] = {"": b""}

    @classmethod
    def of(cls, spec: str) -> "WordEncoder":
        """This worker's encoder of the vocabulary, made on first use."""
        key = hash(spec)
        if key not in _encoders:
            _encoders[key] = cls(spec)
        return _encoders[key]

    def encode(self, texts: Sequence[str | None]) -> Iterable[np.ndarray]:
        """The ids of each text; none for a null text."""
        words = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        self._learn(set().union(*words).difference(self.known))
        get = self.known.__getitem__
        return (np.frombuffer(b"".join(map(get, w)), self.kind) for w in words)

    def _learn(self, words: set[str]) -> None:
        latin = [w for w in words if LATIN.fullmatch(w)]
        others = list(words.difference(latin))
        for word, got in zip(others, self.whole.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(got.ids, self.kind).tobytes()
        lower = unicodedata.normalize("NFC", " ".join(latin)).lower().split(" ") if latin else []
        pieces = [PIECES.findall(word) for word in lower]
        new = list({p for word in pieces for p in word}.difference(self.known))
        for i in range(0, len(new), 1000):
            part = new[i:i + 1000]
            line = " ".join(part).encode().decode("latin-1").translate(self.letters)
            ids = np.array(self.merges.encode(line, add_special_tokens=False).ids, self.kind)
            stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            self.known.update((p, ids[a:b].tobytes()) for p, a, b in zip(part, [0, *stops], stops, strict=False))
        for word, own in zip(latin, pieces):
            self.known[word] = b"".join([self.known[p] for p in own])


def vocabulary_text(path: str | None = None) -> str:
    """A tokenizer file's text, read once where the job starts and sent to the tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()

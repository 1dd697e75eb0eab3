"""Token ids of whole texts, by way of a word cache.

The tokenizer splits at white space before anything else, so a text's ids are
the ids of its words in order. Corpora repeat their words, which makes a lookup
per word several times faster than encoding each text anew.
"""

from __future__ import annotations

import re
import struct
from functools import cache

CACHED_WORDS = 800_000

# Words of ASCII and Latin-1 letters need no Unicode normalisation.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-z0-9à-öø-ÿß]+")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class WordTokenizer:
    """Ids of texts under a lower-casing byte-level BPE vocabulary whose words end at white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """Little-endian 32-bit ids of one word."""
        if PLAIN.fullmatch(word) and "<|" not in word:
            # Words differ more by case and punctuation than by the letters in them.
            known = self.known
            return b"".join([known.get(part) or self.part(part) for part in PARTS.findall(word.lower())])
        return self.packed(self.full.encode(word, add_special_tokens=False).ids)

    def part(self, part: str) -> bytes:
        """Ids of one run of letters or signs, which as a word of its own has the same ids."""
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        ids = self.known[part] = self.packed([token.id for token in self.model.tokenize(shown)])
        return ids

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text."""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space
            return self.packed(self.full.encode(text, add_special_tokens=False).ids)
        known, words = self.known, text.split()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > CACHED_WORDS:
            known.clear()
        return ids


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)

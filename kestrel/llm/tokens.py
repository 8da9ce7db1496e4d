"""Token ids of whole texts, with the tokens of repeated words remembered."""

from __future__ import annotations

import unicodedata
from array import array

import numpy as np
from tokenizers import Tokenizer


class _Letters(dict):
    """Code point of a letter -> the text that the tokenizer's vocabulary uses for it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, point: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(point))
        self[point] = text = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return text


# Mixed case, marks and white space, to tell whether a tokenizer works word by word.
PROBE = ("Ab", "x,", "9.b", "É")


class TextEncoder:
    """Encodes whole texts, and remembers the ids of words where the tokenizer allows it.

    A tokenizer that drops white space, lower-cases, and keeps letter runs apart gives a
    text the tokens of its space-separated words, one after the other.  Each distinct word
    is then encoded once and looked up afterwards; about twice ``remembered`` words are
    kept, those met lately.  Any other tokenizer encodes each text as it is.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.min_scalar_type(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.letters = _Letters(self.tokenizer)
        alone = [number for word in PROBE for number in self._plain(word.lower())]
        self.by_word = self._plain(" \n".join(PROBE)) == alone and not self._plain(" \n")

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` without special tokens."""
        if not self.by_word:
            return np.array(self._plain(text), self.dtype)
        words = (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        get = self.known.get
        return np.frombuffer(b"".join([get(word) or self._word(word) for word in words]), self.dtype)

    def _word(self, word: str) -> bytes:
        if word in self.older:
            self.known[word] = ids = self.older[word]
            return ids
        stem = word.rstrip(".,")
        if stem != word and stem.lower().isalpha():
            ids = (self.known.get(stem) or self._word(stem)) + self._word(word[len(stem) :])
        elif word.islower() and word.isascii() and word.isalpha():
            ids = array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
        elif word.lower().isalpha() and unicodedata.is_normalized("NFC", word):
            tokens = self.tokenizer.model.tokenize(word.translate(self.letters))
            ids = array(self.dtype.char, [token.id for token in tokens]).tobytes()
        else:
            ids = array(self.dtype.char, self._plain(word)).tobytes()
        self.known[word] = ids
        return ids

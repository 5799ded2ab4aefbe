"""Token ids of whole texts from a ``tokenizers`` vocabulary file, cached word by word."""

from __future__ import annotations

import functools
import os
import struct
import unicodedata
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

#: Cached words per Python worker, about 200 MB; the cache starts anew beyond it.
MOST_WORDS = 1_200_000
#: ASCII signs that may follow a word. The apostrophe is left out: it may open a contraction.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordCache(dict):
    """Ids of at most ``most`` words; works out what it does not hold yet."""

    def __init__(self, find: Callable[[bytes | str], bytes], most: int = MOST_WORDS):
        self._find, self._most = find, most

    def __missing__(self, word: bytes | str) -> bytes:
        found = self._find(word)
        if len(self) >= self._most:
            self.clear()
        self[word] = found
        return found


class Spelling(dict):
    """Letters, by code point, as the vocabulary's merges spell them in lower case.

    Raises for what is no letter of an alphabet, or might change beside its neighbours.
    """

    def __init__(self, spell: Callable[[str], str]):
        self._spell = spell

    def __missing__(self, point: int) -> str:
        letter = chr(point)
        small = letter.lower()
        if point >= 0x1100 or letter == "Σ" or not letter.isalpha() or len(small) > 1 or not unicodedata.is_normalized("NFC", letter + small):
            raise ValueError(letter)
        self[point] = self._spell(small)
        return self[point]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    A vocabulary that drops white space gives a word the same ids in every text, so each
    word is encoded once and looked up afterwards. If it also lower-cases and cuts
    between letters and signs, words that differ only in case or in the signs behind them
    share the work. Both are tried on examples when the file is loaded; where they do not
    hold, words or whole texts are encoded as they are.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._packed = [struct.pack("<I", i) for i in range(self._tokenizer.get_vocab_size())]
        #: Written in lower case, texts could hold these where they did not.
        self._whole_only = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._cache = WordCache(self._word)
        self._letters = WordCache(self._of_letters, MOST_WORDS // 2)
        self._signs = WordCache(self._whole, MOST_WORDS // 10)
        spell = self._tokenizer.pre_tokenizer
        self._spelling = Spelling(lambda letter: spell.pre_tokenize_str(letter)[0][0])
        one = self._whole
        self._by_word = one("Ab\n c, d") == one("Ab") + one("c,") + one("d")
        self._by_letters = self._by_word and all(
            one(w + s) == self._of_letters(w.translate(self._spelling)) + one(s)
            for w in ("Thereabouts", "CIÓN", "Übermäßig", "слово") for s in (".,", "!!", "*%", "_("))

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _of_letters(self, spelt: str) -> bytes:
        """Ids of a word of letters alone, straight from the vocabulary's merges."""
        return b"".join([self._packed[t.id] for t in self._merge(spelt)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(SIGNS)
        if not self._by_letters or not letters:
            return self._whole(text)
        try:
            spelt = letters.lower() if letters.isascii() and letters.isalpha() else letters.translate(self._spelling)
        except ValueError:
            return self._whole(text)
        ids = self._letters[spelt]
        return ids if len(letters) == len(text) else ids + self._signs[text[len(letters):]]

    def _words(self, text: bytes) -> list[bytes]:
        if self._by_letters:  # then ASCII case is lost anyway, and fewer different words are left
            small = text.lower()
            if not any(t in small for t in self._whole_only):
                text = small
        return text.split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._whole(t.decode()) for t in texts]
        return [b"".join(map(self._cache.__getitem__, self._words(t))) for t in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, kept for its next tasks."""
    return TextEncoder(path)

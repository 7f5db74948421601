"""Token ids of many texts under a lower-casing word-level BPE vocabulary.

Such a vocabulary encodes each word-like piece of a text (a pre-token) on its own, so
equal pieces have equal ids wherever they stand. Pieces are found and hashed as arrays
over whole slices of text, and the tokenizers library encodes each distinct piece once.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from pricebook.llm.textarrays import span_hashes

VOCABULARY = "word_bpe_49k.json"
#: Characters from here on, and unstable ones before, leave a text to the library.
TABLE_SIZE = 0x3000
SPACE, LETTER, NUMBER, OTHER, UNSURE = range(5)
#: Distinct pieces that a task remembers before it starts afresh.
MEMORY = 1_000_000
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and lower-case form of each character below ``TABLE_SIZE``.

    A character is unsure if it was not in Unicode 3.2, has changed its class since,
    can combine with its neighbours, or has no lower case of one character.
    """
    kinds, lower = np.full(TABLE_SIZE, UNSURE, np.uint8), np.arange(TABLE_SIZE, dtype=np.uint32)
    for code in range(TABLE_SIZE):
        char = chr(code)
        kind = unicodedata.category(char)
        small = char.lower()
        stable = (
            kind == unicodedata.ucd_3_2_0.category(char) != "Cn"
            and kind[0] != "M"
            and not 0x1100 <= code < 0x1200
            and unicodedata.normalize("NFC", char) == char
            and len(small) == 1
            and char != "Σ"
        )
        if stable and ord(small) < TABLE_SIZE:
            lower[code] = ord(small)
            space = kind[0] == "Z" or char in "\t\n\v\f\r\x85"
            kinds[code] = SPACE if space else {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)
    return kinds, lower


@lru_cache(maxsize=1)
def byte_characters() -> np.ndarray:
    """The printable character that stands for each byte in a byte-level vocabulary; space stays."""
    printable = np.r_[33:127, 161:173, 174:256]
    table = np.zeros(256, np.uint32)
    table[printable] = printable
    others = np.setdiff1d(np.arange(256), printable)
    table[others] = 256 + np.arange(len(others))
    table[32] = 32
    return table


class WordTokens:
    """Encodes texts as the tokenizers library does, without begin, end or padding tokens.

    ``whole`` gives hashes and ids of words that are known to be one token. All other
    words go through the library's merges, once for each distinct word in memory.
    """

    def __init__(self, vocabulary: str, whole: tuple[np.ndarray, np.ndarray]):
        self.library = Tokenizer.from_str(vocabulary)
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = whole
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where their ids stand in the pool."""
        order = np.argsort(self.whole[0])
        self.keys, self.pool = self.whole[0][order], self.whole[1][order]
        self.origin, self.sizes = np.arange(len(order)), np.ones(len(order), np.int64)

    def _merge(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of words given as spans of code points, and each word's number of ids."""
        lengths = ends - starts + 1
        after = np.cumsum(lengths)
        line = codes[np.arange(after[-1]) - np.repeat(after - lengths - starts, lengths)]
        line[after - 1] = ord(" ")
        raw = np.frombuffer(line.tobytes().decode("utf-32-le").encode(), np.uint8)
        found = self.merges.encode(byte_characters()[raw].tobytes().decode("utf-32-le"), add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(found.word_ids, minlength=len(starts))

    def _entries(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The known entry of each word; words not met before are added first."""
        if len(self.keys) > MEMORY:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[at] != hashes)
        if not len(new):
            return at
        ids, sizes = self._merge(codes, starts[new], ends[new])
        origin = len(self.pool) + np.cumsum(sizes) - sizes
        keys = np.concatenate([self.keys, hashes[new]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.pool = keys[order], np.concatenate([self.pool, ids])
        self.origin = np.concatenate([self.origin, origin])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        return np.searchsorted(self.keys, hashes)

    def _aside(self, texts: list[str]) -> list[int]:
        """Positions of texts that need the library as a whole."""
        text = " ".join(texts)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unsure = (codes >= TABLE_SIZE) | (character_tables()[0][np.minimum(codes, TABLE_SIZE - 1)] == UNSURE)
        rows: set[int] = set()
        if unsure.any():
            starts = np.cumsum([0] + [len(t) + 1 for t in texts])
            rows = set((np.searchsorted(starts, np.flatnonzero(unsure), side="right") - 1).tolist())
        for string in self.special:
            if string in text:
                rows |= {i for i, t in enumerate(texts) if string in t}
        return sorted(rows)

    def _places(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The known entry of each word of the texts, and each text's first word."""
        codes = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), np.uint32)
        kinds, lower = character_tables()
        kinds, codes = kinds[codes], lower[codes]
        change = np.ones(len(codes), bool)
        change[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        self._contractions(codes, kinds, change)
        edges = np.flatnonzero(change)
        ends = np.append(edges[1:], len(codes))
        filled = kinds[edges] != SPACE
        starts, ends = edges[filled], ends[filled]
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        places, hashes = pd.factorize(span_hashes(codes, starts, ends))
        where = np.zeros(len(hashes), np.int64)
        where[places[::-1]] = np.arange(len(places))[::-1]
        entries = self._entries(hashes, codes, starts[where], ends[where])
        return entries[places], np.searchsorted(starts, offsets)

    @staticmethod
    def _contractions(codes: np.ndarray, kinds: np.ndarray, change: np.ndarray) -> None:
        """An apostrophe that opens a run of signs takes the contraction after it as its own piece."""
        at = np.flatnonzero((codes == ord("'")) & change)
        at = at[kinds[at + 1] == LETTER]
        for suffix in CONTRACTIONS:
            hit = at[at + len(suffix) < len(codes)]
            for k, char in enumerate(suffix):
                hit = hit[codes[hit + 1 + k] == ord(char)]
            after = hit + 1 + len(suffix)
            change[hit + 1] = False
            change[after[kinds[after] == LETTER]] = True

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        aside = self._aside(texts)
        plain = list(texts)
        for i in aside:
            plain[i] = ""
        entries, first = self._places(plain)
        total = np.concatenate([[0], np.cumsum(self.sizes[entries])])
        counts = np.diff(total[first])
        for i in aside:
            counts[i] = len(self.library.encode(texts[i], add_special_tokens=False))
        return counts

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the offset of each text."""
        aside = self._aside(texts)
        plain = list(texts)
        for i in aside:
            plain[i] = ""
        entries, first = self._places(plain)
        sizes = self.sizes[entries]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.origin[entries] - total[:-1], sizes) + np.arange(total[-1])]
        offsets = total[first]
        if aside:
            parts = np.split(ids, offsets[1:-1])
            for i in aside:
                parts[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
            ids = np.concatenate(parts)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, offsets


def whole_tokens(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary strings that the library encodes, standing alone, as themselves: hashes and ids.

    Every string of the vocabulary that ends a word is encoded once. It is kept only if
    its single token comes back; merges can make another choice for a listed string.
    """
    library = Tokenizer.from_str(vocabulary)
    mark = library.model.end_of_word_suffix or ""
    words, ids = [], []
    for string, number in library.get_vocab(with_added_tokens=False).items():
        word = string.removesuffix(mark)
        if string.endswith(mark) and word.isascii() and word == word.lower():
            words.append(word)
            ids.append(number)
    encoded = library.encode_batch(words, add_special_tokens=False)
    kept = [(w, i) for w, i, e in zip(words, ids, encoded) if w and e.ids == [i]]
    codes = np.frombuffer("".join(w for w, _ in kept).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(w) for w, _ in kept], dtype=np.int64)
    starts = ends - [len(w) for w, _ in kept]
    return span_hashes(codes, starts, ends), np.array([i for _, i in kept], np.uint32)

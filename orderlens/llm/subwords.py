"""Subword encoding of whole texts at corpus speed.

A public tokenizer file is read with the ``tokenizers`` library. Calling the
library on every text encodes the same few hundred thousand words again and
again, so texts are cut where a token can never cross (a space after a
character that is not white space) and the ids of each word are remembered.
The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import os
import re
import sys
import unicodedata
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex

#: The split patterns of the two supported families of tokenizer files.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

#: What one Python worker remembers: bytes of words with their ids, and parts of words.
MEMORY_BYTES = 100_000_000
REMEMBERED_PIECES, LONGEST_PIECE = 100_000, 64

#: Marks that end a word and are a piece of their own.
MARKS = tuple(".,;:!?")

_SPACES = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
_SPACE_PAIRS = [c + " " for c in _SPACES]
_WORD_START = re.compile(r"(?<=\S)(?= )")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in kept)
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def split_words(text: str) -> list[str]:
    """Cut before each space that follows a character other than white space.

    All parts but the first began with that space; it is left out.
    """
    if not any(pair in text for pair in _SPACE_PAIRS) and text[:1] != " ":
        return text.split(" ")
    first, *rest = _WORD_START.split(text)
    return [first, *(part[1:] for part in rest)]


class WordMemory:
    """Encodes texts word by word and remembers the ids of each word.

    Subclasses give ``_fresh``, the ids of a text as little-endian unsigned 32-bit
    integers. A full memory is emptied; frequent words are soon back.
    """

    def __init__(self, memory: int = MEMORY_BYTES):
        self._words: dict[str, bytes] = {}
        self._memory = self._room = memory

    @contextmanager
    def remembering(self):
        """For one task: what it remembers is given back at its end, as the worker lives on."""
        try:
            yield self
        finally:
            self.forget()
            pa.default_memory_pool().release_unused()

    def forget(self) -> None:
        self._words.clear()
        self._room = self._memory

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = split_words(text)
        if self._room < 0:
            self.forget()
        words = self._words
        for word in set(rest).difference(words):
            words[word] = ids = self._word(word)
            self._room -= 150 + len(word) + len(ids)
        return self._fresh(first) + b"".join(map(words.__getitem__, rest))

    def _word(self, word: str) -> bytes:
        """The ids of a word after a space."""
        return self._fresh(" " + word)


class SubwordEncoder(WordMemory):
    """Encodes with a file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True
        self._model = self._whole.model
        # Files with word ends drop white space and case before they split.
        self._word_ends = self._model.end_of_word_suffix is not None
        self._split = regex.compile(WORD_END_PATTERN if self._word_ends else BYTE_LEVEL_PATTERN).findall
        self._pieces: dict[str, bytes] = {}
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._whole.get_vocab_size())]

    def forget(self) -> None:
        super().forget()
        self._pieces.clear()

    def _word(self, word: str) -> bytes:
        # Most words are letters, maybe with a mark at the end, and need no splitting.
        if (letters := self._letters(word)) is not None:
            return self._tokens(letters)
        if word[-1:] in MARKS and (letters := self._letters(word[:-1])) is not None:
            return (self._words.get(word[:-1]) or self._tokens(letters)) + self._piece(word[-1])
        return self._fresh(" " + word)

    def _letters(self, word: str) -> str | None:
        """The piece that a word of letters is; None if it isn't one."""
        if not word.isalpha():
            return None
        if not self._word_ends:
            return " " + word
        if word.isascii():
            return word.lower()
        # Some letters fall apart into a letter and a sign.
        word = unicodedata.normalize("NFC", word)
        return word.lower() if "Σ" not in word and word.lower().isalpha() else None

    def _fresh(self, text: str) -> bytes:
        # Control characters, rare spaces and the one letter whose lower case
        # depends on its neighbours are left to the library.
        if not text.isprintable() or self._word_ends and "Σ" in text:
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self._word_ends:
            text = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
        return b"".join(map(self._piece, self._split(text)))

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = self._tokens(piece)
            if len(piece) <= LONGEST_PIECE:
                if len(self._pieces) >= REMEMBERED_PIECES:
                    self._pieces.clear()
                self._pieces[piece] = ids
        return ids

    def _tokens(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([self._id_bytes[token.id] for token in self._model.tokenize(letters)])


@functools.cache
def encoder(path: str) -> SubwordEncoder:
    """One encoder for each file and Python worker, kept between tasks."""
    return SubwordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

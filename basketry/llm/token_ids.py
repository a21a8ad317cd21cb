"""Encode texts with a word-based BPE tokenizer, each distinct word once per task.

Encoding every text in full repeats the same merges for every occurrence of a word. The
tokenizer never merges across white space, so a text's ids are those of its words in a row.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from basketry.llm.words import Words, split_words

TOKENIZER_FILE = "word_bpe_49k.json"
# How the tokenizer splits a word before merging, as its file states it.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
# A cache is emptied between batches once it holds more words than this.
CACHED_WORDS = 400_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> dict[int, str]:
    """Byte-level BPE writes each byte as a visible character: itself, or one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of words, as the tokenizer gives them within a text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        ids = self.pieces.get(piece)
        if ids is None:
            written = piece if piece.isascii() and piece.isprintable() else (
                piece.encode().decode("latin-1").translate(self.letters))
            ids = self.pieces[piece] = tuple([t.id for t in self.tokenizer.model.tokenize(written)])
        return ids

    def word_ids(self, word: str) -> tuple[int, ...]:
        if word.isascii():
            if word.isalpha():
                return self.piece_ids(word)
            if word[:-1].isalpha() and word[-1] in ".,":
                return self.piece_ids(word[:-1]) + self.piece_ids(word[-1])
        if "<|" in word and any(s in word for s in self.special):
            return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if not word.isascii():
            word = self.tokenizer.normalizer.normalize_str(word)
        return tuple(chain.from_iterable(map(self.piece_ids, PIECES.findall(word))))

    def encode(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in a row, and where each word's ids begin."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.pieces.clear()
        known, lists = self.words, []
        for word in vocabulary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.word_ids(word)
            lists.append(ids)
        bounds = np.cumsum([0, *map(len, lists)])
        return np.fromiter(chain.from_iterable(lists), np.uint32, count=int(bounds[-1])), bounds


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process; its cache outlives a task."""
    return WordEncoder(path)


def text_lengths(texts: pa.Array, encoder: WordEncoder) -> np.ndarray:
    """The number of ids of each text."""
    words = split_words(texts)
    lengths = np.diff(encoder.encode(words.vocabulary)[1])
    total = np.concatenate([[0], np.cumsum(lengths[words.codes])])
    return np.diff(total[words.bounds])


def text_ids(texts: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row, and where each text's ids begin."""
    words: Words = split_words(texts)
    ids, bounds = encoder.encode(words.vocabulary)
    lengths = np.diff(bounds)[words.codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(bounds[words.codes] - ends[:-1], lengths) + np.arange(ends[-1])
    return ids[places], ends[words.bounds]

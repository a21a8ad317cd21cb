"""Two views of a document as sets of numbered marks: what its text holds, and what its record says."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from basketry.llm.source_divergence import only_letters
from basketry.llm.words import split_words

TEXT_MARKS, RECORD_MARKS = 1 << 16, 1 << 10
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
# ASCII signs that prose has little use for.
SYMBOLS = np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~"))


@dataclass(frozen=True)
class Marks:
    """The marks of several documents: ``codes[bounds[i]:bounds[i + 1]]`` are those of document ``i``."""

    codes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def of(self, documents: np.ndarray) -> Marks:
        """The marks of some documents, in their order."""
        sizes = np.diff(self.bounds)[documents]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return Marks(self.codes[np.repeat(self.bounds[documents] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)


def numbered(names: Iterable[str], size: int) -> np.ndarray:
    """A number below ``size`` for each name."""
    return np.array([xxhash.xxh64_intdigest(name) % size for name in names], dtype=np.int64)


def _levels(name: str, shares: np.ndarray) -> np.ndarray:
    """A mark for a measure between 0 and 1, in twenty steps of its square root."""
    known = numbered((f"{name}={step}" for step in range(21)), TEXT_MARKS)
    return known[np.rint(20 * np.sqrt(np.clip(shares, 0, 1))).astype(np.int64)]


def _sizes(name: str, sizes: np.ndarray, marks: int) -> np.ndarray:
    """A mark for a length, in steps of its logarithm; NaN has one of its own."""
    return numbered((f"{name}={step}" for step in np.rint(2 * np.log1p(np.maximum(sizes, 0)))), marks)


def text_marks(texts: pa.Array) -> Marks:
    """Which words occur, and how the text looks: its shares of capitals, symbols and repeated
    words, and its length. Words are letters only, so what is glued to them doesn't matter."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    ends, sizes = offsets - offsets[0], np.diff(offsets)
    words = split_words(only_letters(texts))
    most = max(len(words.vocabulary), 1)
    found = np.unique(np.repeat(np.arange(len(texts)), words.lengths()) * most + words.codes)
    owner, word = found // most, numbered(words.vocabulary.to_pylist(), TEXT_MARKS)[found % most]
    different = np.bincount(owner, minlength=len(texts))

    def share(kind: np.ndarray) -> np.ndarray:
        shares, real = np.zeros(len(texts)), np.flatnonzero(sizes)
        if len(real):
            shares[real] = np.add.reduceat(kind[data], ends[real], dtype=np.int64) / sizes[real]
        return shares

    looks = np.stack([_levels("capitals", share(CAPITALS)), _levels("symbols", share(SYMBOLS)),
                      _levels("repeats", 1 - different / np.maximum(words.lengths(), 1)),
                      _sizes("length", sizes, TEXT_MARKS)], axis=1)
    order = np.argsort(np.concatenate([owner, np.repeat(np.arange(len(texts)), looks.shape[1])]), kind="stable")
    return Marks(np.concatenate([word, looks.ravel()])[order],
                 np.concatenate([[0], np.cumsum(different + looks.shape[1])]))


def record_marks(batch: pa.RecordBatch) -> Marks:
    """Language, source and length as the table states them."""
    chars = batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False)
    codes = np.stack([*[numbered((f"{c}={v}" for v in batch.column(c).to_pylist()), RECORD_MARKS)
                        for c in ("lang", "source")], _sizes("n_chars", chars, RECORD_MARKS)], axis=1)
    return Marks(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

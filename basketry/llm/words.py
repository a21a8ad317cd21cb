"""Split batches of texts into words with Arrow, each distinct word of a batch held once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Words:
    """The words of several texts: ``codes[bounds[i]:bounds[i + 1]]`` are those of text ``i``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, bounds = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    real = np.asarray(pc.greater(pc.binary_length(words), 0))
    if not real.all():  # white space at either end leaves an empty word
        words = words.filter(pa.array(real))
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
    coded = words.dictionary_encode()
    return Words(np.asarray(coded.indices, dtype=np.int32), bounds, coded.dictionary)


def portions(batches: Iterator[pa.RecordBatch], column: str = "text",
             most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``most_bytes``.

    A text longer than that comes alone, so memory follows the longest text at worst.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        group = np.cumsum(sizes) // most_bytes
        starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array whose item ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)])

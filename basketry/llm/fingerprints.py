"""Fingerprints of texts by consistent weighted sampling.

A text is a set of weighted words: a word counts with its length for each time it occurs, so a
word's weight is the share of the text that it fills. Each sample picks one word and a level of
its weight such that two texts pick the same with a probability of their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones. The share of equal
samples of two fingerprints therefore estimates how much of the texts is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.llm.words import portions, split_words

SAMPLES = 128
# A sample is written as so many hexadecimal digits of its hash.
DIGITS = 4
# Weighted words sampled at once, and their occurrences in texts; these bound the memory.
WORDS_AT_ONCE, OCCURRENCES_AT_ONCE = 1 << 8, 1 << 9
PORTION_BYTES = 4 << 20
# Odd constants of the splitmix64 generator: its step and its two multipliers.
STEP, MIX_ONE, MIX_TWO = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
HALF = np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX_ONE
    x = (x ^ (x >> np.uint64(27))) * MIX_TWO
    return x ^ (x >> np.uint64(31))


def uniforms(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers between 0 and 1, both excluded, from each hash."""
    halves = x.view(np.uint32).reshape(*x.shape, 2) >> np.uint32(9)
    spread = (halves.astype(np.float32) + np.float32(0.5)) * np.float32(2**-23)
    return spread[..., 0], spread[..., 1]


def draw(seeds: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """For each weighted word and sample, its bid in the upper and its hash in the lower half.

    The lowest bid in a text wins the sample. Bids and hashes depend on the word, the sample and
    the weight's level alone; a level stays the same while the weight changes little.
    """
    start = seeds[:, None] + np.arange(0, 3 * samples, 3, dtype=np.uint64) * STEP
    one, two = uniforms(mixed(start))
    r = -np.log(one * two)  # gamma distributed with shape 2, as is c
    one, two = uniforms(mixed(start + STEP))
    c = -np.log(one * two)
    last = mixed(start + STEP + STEP)
    beta = uniforms(last)[0]
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / r + beta)
    bids = c * np.exp(-r * (level - beta + np.float32(1)))
    # Positive floats sort like their bits.
    hashes = mixed(last + level.astype(np.int64).view(np.uint64) * STEP) >> HALF
    return bids.view(np.uint32).astype(np.uint64) << HALF | hashes


def sample_texts(texts: pa.Array, samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """The samples of each text, one row a text, and which texts have words at all."""
    words = split_words(texts)
    least = np.full((len(texts), samples), np.iinfo(np.uint64).max, dtype=np.uint64)
    if not len(words.codes):
        return least, np.zeros(len(texts), dtype=bool)
    size = len(words.vocabulary)
    owner = np.repeat(np.arange(len(texts)), words.lengths())
    found, times = np.unique(owner * size + words.codes, return_counts=True)
    most = int(times.max()) + 1
    # Each word with each number of occurrences is sampled once, for all texts that have it so.
    weighted, place = np.unique(found % size * most + times, return_inverse=True)
    text = found // size
    seeds = np.fromiter(map(xxhash.xxh64_intdigest, words.vocabulary.to_pylist()), dtype=np.uint64, count=size)
    lengths = np.asarray(pc.utf8_length(words.vocabulary), dtype=np.float64)
    order = np.lexsort((text, place // WORDS_AT_ONCE))
    text, place = text[order], place[order]
    ends = np.searchsorted(place // WORDS_AT_ONCE, np.arange(-(-len(weighted) // WORDS_AT_ONCE)), side="right")
    for first, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        own = weighted[first * WORDS_AT_ONCE:(first + 1) * WORDS_AT_ONCE]
        drawn = draw(seeds[own // most], lengths[own // most] * (own % most), samples)
        for low in range(start, end, OCCURRENCES_AT_ONCE):
            rows = slice(low, min(low + OCCURRENCES_AT_ONCE, end))
            heads = np.flatnonzero(np.diff(text[rows], prepend=-1))
            lowest = np.minimum.reduceat(drawn[place[rows] - first * WORDS_AT_ONCE], heads, axis=0)
            least[text[rows][heads]] = np.minimum(least[text[rows][heads]], lowest)
    return least, words.lengths() > 0


def _written(texts: pa.Array) -> pa.Array:
    samples, real = sample_texts(texts)
    shown = (samples & np.uint64((1 << 4 * DIGITS) - 1)).astype(f">u{DIGITS // 2}")
    return pa.array([row.tobytes().hex() if known else "" for row, known in zip(shown, real, strict=True)],
                    pa.string())


def _fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in columns:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [_written(part.column("text")) for part in portions(iter([batch]), most_bytes=PORTION_BYTES)]
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    same = np.asarray(pc.fill_null(pc.equal(one, other), False)).astype(np.float64)
    full = SAMPLES * DIGITS
    both = np.flatnonzero(np.asarray(pc.fill_null(pc.and_(
        pc.equal(pc.binary_length(one), full), pc.equal(pc.binary_length(other), full)), False)))
    a, b = ("".join(side.take(pa.array(both)).to_pylist()).encode("ascii") for side in (one, other))
    equal = np.frombuffer(a, dtype=f"S{DIGITS}") == np.frombuffer(b, dtype=f"S{DIGITS}")
    same[both] = equal.reshape(-1, SAMPLES).mean(axis=1)
    return pa.array(same)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's words, as hexadecimal digits.

    Upper and lower case A-Z count alike, and white space only separates words. Texts without
    words, null ones too, have an empty fingerprint. The order of words doesn't matter.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how much of two texts is the same, by their fingerprints.

    The error is about 0.04 at most for one standard deviation. Texts without words are like each
    other and unlike all others; a null fingerprint is like none.
    """
    return F.arrow_udf(_likeness, "double")(one, other)

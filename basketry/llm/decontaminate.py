"""Benchmark decontamination: find documents that contain test items.

An inverted index holds the test items with their BM25 weights, in blocks of items with the
largest weight of each term in each block. Every passage of every document queries it. As in
block-max WAND, a block is skipped as soon as the largest weights of the passage's terms can't
reach the threshold; here a batch of passages is bounded at once. What passes is scored item
by item, and hits are confirmed on the word sequences of the item's question and answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import id_and_text
from basketry.llm.words import Words, portions, split_words

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 8
ITEMS_PER_INDEX = 256
PAIRS_AT_ONCE = 200_000
PUNCTUATION = r"[^\pL\pM\pN\s]+"


def bare_words(texts: pa.Array) -> Words:
    """The words of texts in lower case, split at punctuation and symbols as at white space."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), PUNCTUATION, " "))


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and answer: the last sentence answers, if there are several."""
    sentences = re.split(r"(?<=[.!?])[\x20\x09-\x0D]+", text.strip())
    first = " ".join(sentences[:-1] or sentences)
    last = sentences[-1] if len(sentences) > 1 else ""
    parts = [bare_words(pa.array([part])) for part in (first, last)]
    return tuple(words.vocabulary.take(words.codes).to_pylist() for words in parts)


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """Distinct runs of ``size`` words; a shorter text is one run."""
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's shingles that occur in the passage; 1 for an empty part."""
    wanted = shingles(part)
    if not wanted:
        return 1.0
    return len(wanted & shingles(passage, len(next(iter(wanted))))) / len(wanted)


class ItemIndex:
    """BM25 index of test items, each weight as a part of its item's threshold.

    An item's threshold is its own score without its heaviest words, as many as may be missing
    at ``least`` overlap; a passage with that overlap therefore always reaches it.
    """

    def __init__(self, items: list[tuple[int, str]], least: float = LEAST_OVERLAP):
        self.least = least
        parts = [(item, *question_and_answer(text)) for item, text in items]
        self.items = [p for p in parts if p[1] or p[2]]
        words = [question + answer for _, question, answer in self.items]
        self.longest = max(map(len, words), default=1)
        terms = sorted({w for item in words for w in item})
        place = {w: i for i, w in enumerate(terms)}
        self.terms = pa.array(terms, pa.string())
        blocks = -(-len(words) // ITEMS_PER_BLOCK)
        often = np.zeros((len(terms), blocks * ITEMS_PER_BLOCK), np.float32)
        for i, item in enumerate(words):
            np.add.at(often[:, i], [place[w] for w in item], 1)
        known = (often > 0).sum(axis=1, keepdims=True)
        rarity = np.log(1 + (len(words) - known + 0.5) / (known + 0.5))
        length = often.sum(axis=0)
        mean = length.sum() / max(1, len(words))
        weights = rarity * often * (K1 + 1) / (often + K1 * (1 - B + B * length / max(mean, 1)))
        for i, item in enumerate(words):
            own = np.sort(weights[:, i])[::-1]
            missing = int((1 - least) * len(item)) + 1
            needed = own[missing:].sum()
            # Items of very few words can't spare any: one shared word makes them a candidate.
            weights[:, i] = weights[:, i] / needed if needed > 0 else often[:, i] > 0
        self.weights = weights.astype(np.float32)
        self.block_max = self.weights.reshape(len(terms), blocks, ITEMS_PER_BLOCK).max(axis=2)

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, first word, end word, item and score of each passage that reaches a threshold.

        Texts are dealt into segments as long as the longest item. Two neighbours make a
        passage, so every item that a text contains lies within one passage.
        """
        term = np.asarray(pc.fill_null(pc.index_in(words.vocabulary, value_set=self.terms), -1))
        lengths = words.lengths()
        segments = -(-lengths // self.longest)
        first = np.concatenate([[0], np.cumsum(segments)])
        text = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(words.codes)) - words.bounds[text]
        tokens = term[words.codes]
        known = tokens >= 0
        key = np.unique((first[text] + place // self.longest)[known] * len(self.terms) + tokens[known])
        segment = key // max(1, len(self.terms))
        tokens = key - segment * len(self.terms)
        begins = np.searchsorted(segment, np.arange(first[-1] + 1))
        bound = self._sums(self.block_max, tokens, begins)
        follows = np.ones(first[-1], dtype=bool)
        follows[first[1:][segments > 0] - 1] = False  # a text's last segment has no neighbour
        passage = bound.copy()
        passage[:-1] += np.where(follows[:-1, None], bound[1:], 0)
        owner = np.repeat(np.arange(len(lengths)), segments)
        for at, block in zip(*np.nonzero(passage >= 1), strict=True):
            own = tokens[begins[at]:begins[at + 1 + follows[at]]]
            items = slice(block * ITEMS_PER_BLOCK, (block + 1) * ITEMS_PER_BLOCK)
            scores = self.weights[own, items].sum(axis=0)
            if follows[at] and scores.max() >= 1:  # a term in both segments counts once
                scores = self.weights[np.unique(own), items].sum(axis=0)
            for i in np.flatnonzero(scores >= 1 - 1e-4):
                start = words.bounds[owner[at]] + (at - first[owner[at]]) * self.longest
                end = min(start + 2 * self.longest, words.bounds[owner[at] + 1])
                yield int(owner[at]), int(start), int(end), int(items.start + i), float(scores[i])

    @staticmethod
    def _sums(weights: np.ndarray, tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Sum the rows of each segment's terms, some segments at a time to bound memory."""
        out = np.zeros((len(begins) - 1, weights.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(begins))
        for group in np.split(full, np.flatnonzero(np.diff(begins[full] // PAIRS_AT_ONCE)) + 1):
            if len(group):
                low, high = begins[group[0]], begins[group[-1] + 1]
                out[group] = np.add.reduceat(weights[tokens[low:high]], begins[group] - low, axis=0)
        return out

    def search(self, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Score, question overlap and answer overlap by text and item, for confirmed hits."""
        words = bare_words(texts)
        hits: dict[tuple[int, int], tuple[float, float, float]] = {}
        if not len(words.codes) or not self.items:
            return hits
        for text, start, end, item, score in self.candidates(words):
            passage = words.vocabulary.take(pa.array(words.codes[start:end])).to_pylist()
            _, question, answer = self.items[item]
            shares = overlap(question, passage), overlap(answer, passage)
            if min(shares) >= self.least:
                hits[text, item] = max(hits.get((text, item), (0.0,)), (score, *shares))
        return hits


def item_indexes(benchmark: DataFrame, id_col: str, text_col: str, least: float) -> Iterator[ItemIndex]:
    """Indexes of about ``ITEMS_PER_INDEX`` items each, however large the benchmark is."""
    items = id_and_text(benchmark, id_col, text_col).filter("text != ''")
    shards = items.count() // ITEMS_PER_INDEX + 1
    for shard in range(shards):
        rows = items.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)) == shard).collect()
        yield ItemIndex([(r.doc_id, r.text) for r in rows], least)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_OVERLAP,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row for each document and test item it contains.

    Returns ``doc_id``, ``item_id``, ``score`` (BM25 as a part of the item's threshold),
    ``question_overlap`` and ``answer_overlap``. Texts and items without a word match nothing;
    repeated rows are reported as often as they occur; other columns are dropped.
    """
    rows = id_and_text(docs, id_col, text_col)
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema[item_col].dataType.simpleString()}, "
              "score double, question_overlap double, answer_overlap double")
    found = rows.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, item_col, text_col, least):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches):
                hits = index.search(batch.column("text"))
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": batch.column("doc_id")[text].as_py(), "item_id": index.items[item][0],
                      "score": score, "question_overlap": question, "answer_overlap": answer}
                     for (text, item), (score, question, answer) in hits.items()],
                    schema=arrow_schema)
        arrow_schema = _arrow(schema)
        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_OVERLAP,
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without the documents that contain a test item, in one pass without a shuffle."""
    for index in item_indexes(benchmark, item_col, text_col, least):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in portions(batches, text_col):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[text for text, _ in index.search(batch.column(text_col))]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _arrow(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))

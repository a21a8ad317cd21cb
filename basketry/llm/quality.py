"""Quality classification by co-training.

Two classifiers see different sides of a document: what its text says and looks like, and what
its record says about it (language, source, length). Both begin with a sample of labelled
documents. Then they exchange labels over some rounds: each is taught by every document of the
collection about which the other one is sure. A last model, fitted on labelled documents that
neither has seen, weighs and calibrates the two scores.

In a round, each task goes on learning from the shared weights with its own documents. The
tasks' changes are averaged per mark over the documents that have it, so a rare word counts for
as much as the few tasks that met it say. The driver holds one weight per mark, at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.document_views import RECORD_MARKS, TEXT_MARKS, Marks, record_marks, text_marks
from basketry.llm.storage import stored
from basketry.llm.words import packed, portions

# At most so many labelled documents are learnt from; unlabelled ones all are.
LABELLED_DOCUMENTS = 12_000
EXCHANGES = 2
# Log odds from which on a classifier is sure enough to teach the other one.
SURE = 3.0
# One of so many labelled documents is kept for the last model.
HELD_OUT = 4
EPOCHS, BATCH = 10, 32
# Texts whose marks are worked out at once; small enough for a core's own memory.
PORTION_BYTES = 1 << 20
# Learning rate per mark, and how much evidence a mark needs before it counts at all.
RATE, THRESHOLD = 1.0, 8.0
MOST_ODDS = 20.0
INPUTS = ("text", "lang", "source", "n_chars")
SAMPLE_SCHEMA = "label double, held_out boolean, text_marks binary, record_marks binary"
CHANGE_SCHEMA = "view int, mark int, documents double, gradient double, squares double"


class Classifier:
    """Logistic regression on marks, learnt document by document with a rate of its own per mark.

    ``gradient`` and ``squares`` sum up what each mark has taught so far; the last entry belongs
    to documents as such. Marks with little evidence keep a weight of exactly 0.
    """

    def __init__(self, marks: int):
        self.gradient, self.squares = np.zeros(marks + 1), np.zeros(marks + 1)

    def weights(self, marks: np.ndarray | slice = slice(None)) -> np.ndarray:
        gradient = self.gradient[marks]
        strong = np.sign(gradient) * np.maximum(np.abs(gradient) - THRESHOLD, 0)
        return -strong * RATE / (1 + np.sqrt(self.squares[marks]))

    def odds(self, docs: Marks) -> np.ndarray:
        """Log odds that each document is good."""
        weights = self.weights()
        summed = np.bincount(docs.owners(), weights[docs.codes], minlength=len(docs)) + weights[-1]
        return np.clip(summed, -MOST_ODDS, MOST_ODDS)

    def learn(self, docs: Marks, labels: np.ndarray) -> None:
        for first in range(0, len(docs), BATCH):
            part = docs.of(np.arange(first, min(first + BATCH, len(docs))))
            error = 1 / (1 + np.exp(-self.odds_of_few(part))) - labels[first:first + BATCH]
            marks, place = np.unique(part.codes, return_inverse=True)
            step = np.append(np.bincount(place, error[part.owners()], minlength=len(marks)), error.sum())
            marks = np.append(marks, len(self.gradient) - 1)
            squares = self.squares[marks] + step**2
            slower = (np.sqrt(squares) - np.sqrt(self.squares[marks])) / RATE
            self.gradient[marks] += step - slower * self.weights(marks)
            self.squares[marks] = squares

    def odds_of_few(self, docs: Marks) -> np.ndarray:
        """``odds`` without a look at the marks that these documents don't have."""
        own = self.weights(np.append(docs.codes, len(self.gradient) - 1))
        return np.clip(np.bincount(docs.owners(), own[:-1], minlength=len(docs)) + own[-1], -MOST_ODDS, MOST_ODDS)


def calibrated(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """An intercept and a weight per column of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -MOST_ODDS, MOST_ODDS)))
        slope = x.T @ (labels - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def _views(batch: pa.RecordBatch) -> tuple[Marks, Marks]:
    return text_marks(batch.column("text")), record_marks(batch)


@dataclass(frozen=True)
class QualityModel:
    """The two views' classifiers and the weights that combine them."""

    views: tuple[Classifier, Classifier]
    both: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> pa.StructArray:
        """Probabilities that documents are good, by their text, by their record and by both."""
        odds = np.column_stack([c.odds(marks) for c, marks in zip(self.views, _views(batch), strict=True)])
        odds = np.column_stack([odds, self.both[0] + odds @ self.both[1:]])
        return pa.StructArray.from_arrays(list(map(pa.array, (1 / (1 + np.exp(-odds))).T)),
                                          ["text_quality", "record_quality", "quality"])

    def score(self, docs: DataFrame, name: str) -> DataFrame:
        """Add the column ``name``: text_quality, record_quality and the calibrated quality."""
        scores = self.scores

        def by_portion(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for arrays in columns:
                batch = pa.RecordBatch.from_arrays(list(arrays), names=list(INPUTS))
                yield pa.concat_arrays([scores(part) for part in portions(iter([batch]), most_bytes=PORTION_BYTES)])

        scored = F.arrow_udf(by_portion, "struct<text_quality:double,record_quality:double,quality:double>")
        return docs.withColumn(name, scored(*_inputs(docs)))


def _inputs(docs: DataFrame) -> list:
    return [*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in INPUTS[:3]],
            docs["n_chars"].cast("double").alias("n_chars")]


def label_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``label`` and ``held_out`` of up to ``size`` labelled documents, chosen by hash.

    ``label`` is 1 for good documents (quality 1, not toxic), 0 for others.
    """
    known = (labels.filter("doc_id is not null and quality is not null")
             .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
                     .cast("double").alias("label")).dropDuplicates(["doc_id"]))
    return stored(known.join(docs.select("doc_id"), "doc_id", "left_semi")
                  .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(size)
                  .withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0), "labelled-documents")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, most_bytes=PORTION_BYTES):
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), batch.column("held_out"),
             *[packed(view.codes.astype(np.int32), view.bounds) for view in _views(batch)]],
            names=["label", "held_out", "text_marks", "record_marks"])


def _unpacked(column: pa.ChunkedArray) -> Marks:
    parts = [np.frombuffer(item, dtype=np.int32) for item in column.to_pylist()]
    return Marks(np.concatenate(parts).astype(np.int64), np.concatenate([[0], np.cumsum(list(map(len, parts)))]))


def _changes(view: int, before: Classifier, after: Classifier, documents: np.ndarray) -> pa.RecordBatch:
    """What a task has learnt about each mark it met, weighted by its documents with the mark."""
    met = np.flatnonzero(documents)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(met), view, dtype=np.int32)), pa.array(met.astype(np.int32)),
         pa.array(documents[met].astype(float)),
         pa.array(documents[met] * (after.gradient - before.gradient)[met]),
         pa.array(documents[met] * (after.squares - before.squares)[met])],
        names=["view", "mark", "documents", "gradient", "squares"])


def _copied(classifier: Classifier) -> Classifier:
    copy = Classifier(0)
    copy.gradient, copy.squares = classifier.gradient.copy(), classifier.squares.copy()
    return copy


def _start(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Teach both views with the labelled documents of the sample."""
    labels, order = table.column("label").to_numpy(), np.random.default_rng(0)
    for view, size in enumerate((TEXT_MARKS, RECORD_MARKS)):
        docs, classifier = _unpacked(table.column(("text_marks", "record_marks")[view])), Classifier(size)
        for _ in range(EPOCHS):
            turn = order.permutation(len(docs))
            classifier.learn(docs.of(turn), labels[turn])
        yield _changes(view, Classifier(size), classifier, np.ones(size + 1))


def _exchange(views: tuple[Classifier, Classifier]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Teach each view with labelled documents and those about which the other view is sure."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught = tuple(map(_copied, views))
        documents = [np.zeros(len(c.gradient)) for c in views]
        for batch in portions(batches, most_bytes=PORTION_BYTES):
            marks, known = _views(batch), batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            odds = [c.odds(m) for c, m in zip(views, marks, strict=True)]
            for i, (docs, other) in enumerate(zip(marks, reversed(odds), strict=True)):
                labels = np.where(np.isnan(known) & (np.abs(other) >= SURE), other > 0, known)
                sure = np.flatnonzero(~np.isnan(labels))
                taught[i].learn(docs.of(sure), labels[sure])
                documents[i] += np.append(np.bincount(docs.of(sure).codes, minlength=len(documents[i]) - 1), len(sure))
        for i, (before, after) in enumerate(zip(views, taught, strict=True)):
            yield _changes(i, before, after, documents[i])
    return learn


def _combined(views: tuple[Classifier, Classifier], changes: DataFrame) -> tuple[Classifier, Classifier]:
    """The classifiers after all tasks' changes; at most one row per mark reaches the driver."""
    rows = (changes.groupBy("view", "mark").agg(*[F.sum(c).alias(c) for c in ("documents", "gradient", "squares")])
            .toArrow())
    view, mark, documents, gradient, squares = (rows.column(i).to_numpy() for i in range(5))
    new = tuple(map(_copied, views))
    for i, classifier in enumerate(new):
        own = view == i
        classifier.gradient[mark[own]] += gradient[own] / documents[own]
        classifier.squares[mark[own]] += squares[own] / documents[own]
    return new


def fit_quality(docs: DataFrame, labels: DataFrame, size: int = LABELLED_DOCUMENTS,
                exchanges: int = EXCHANGES) -> QualityModel | None:
    """Co-train on all of ``docs``; None if the labels show fewer than two kinds."""
    sample = label_sample(docs, labels, size)
    kinds = sample.groupBy("held_out").agg(F.count_distinct("label").alias("kinds")).filter("kinds = 2")
    if kinds.count() < 2:
        return None
    # The sample has at most ``size`` rows, so it can be broadcast at any scale.
    inputs = docs.select("doc_id", *_inputs(docs)).join(F.broadcast(sample), "doc_id", "left")
    marked = stored(inputs.filter("label is not null").drop("doc_id").mapInArrow(_marked, SAMPLE_SCHEMA),
                    "marked-sample")

    def begin(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_start(table))

    views = (Classifier(TEXT_MARKS), Classifier(RECORD_MARKS))
    views = _combined(views, marked.filter("not held_out").groupBy().applyInArrow(begin, CHANGE_SCHEMA))
    for _ in range(exchanges):
        taught = inputs.filter("held_out is null or not held_out").drop("doc_id", "held_out")
        views = _combined(views, taught.mapInArrow(_exchange(views), CHANGE_SCHEMA))

    def weigh(table: pa.Table) -> pa.Table:
        odds = [c.odds(_unpacked(table.column(name)))
                for c, name in zip(views, ("text_marks", "record_marks"), strict=True)]
        return pa.table({"weight": calibrated(np.column_stack(odds), table.column("label").to_numpy())})

    both = marked.filter("held_out").groupBy().applyInArrow(weigh, "weight double").toArrow()
    return QualityModel(views, both.column(0).to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5,
                  size: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``doc_id``, the views' scores, ``quality`` and ``accepted`` for every document.

    ``docs`` has doc_id, text, lang, source and n_chars, ``labels`` has doc_id, quality and
    toxic. ``accepted`` means a calibrated probability of ``least`` or more that the document
    is good. Nulls in any column count as missing values, a null text as empty. If the labels
    show only good or only bad documents, there is nothing to learn: scores are null and
    every document is accepted. Repeated rows are scored alike; other columns are dropped; no
    documents give no rows.
    """
    own = docs.select("doc_id", *INPUTS)
    model = fit_quality(own, labels, size)
    if model is None:
        none = F.lit(None).cast("double")
        return own.select("doc_id", none.alias("text_quality"), none.alias("record_quality"),
                          none.alias("quality"), F.lit(True).alias("accepted"))
    return model.score(own, "scores").select("doc_id", "scores.*", (F.col("scores.quality") >= least).alias("accepted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5,
                     size: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``docs``, all columns kept, without the documents that the classifier rejects.

    Nulls, repeated rows, missing kinds of labels and empty tables are treated as in
    :func:`score_quality`; repeated rows stay or go together.
    """
    model = fit_quality(docs.select("doc_id", *INPUTS), labels, size)
    if model is None:
        return docs
    return model.score(docs, "__scores").filter(F.col("__scores.quality") >= least).drop("__scores")

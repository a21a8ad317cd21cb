"""Token counts and packing: exact round trips through the tokenizer."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketry.llm.packing import build_sequences, encode_pieces, pack_documents, place_pieces, plan_sequences
from basketry.llm.token_counts import encoded_lengths, length_histogram, length_quantile, truncated_total
from basketry.llm.token_ids import default_tokenizer, text_ids, word_encoder
from tests.llm.texts import odd_documents, prose

ODD = ["a <|endoftext|>b ΣΑΣ don't I'LL 1234 x²", "", "  ", "É é x 日本語。🙂!!", "İ ǅ \u0085 a\x1cb", "'s's 'S", "a.b, c."]


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_word_by_word_ids_equal_the_tokenizers():
    ids, bounds = text_ids(pa.array([*ODD, None]), word_encoder(default_tokenizer()))
    for i, text in enumerate([*ODD, None]):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == plain_ids(text), text


def test_histogram_answers_every_limit(spark):
    docs = odd_documents(spark, [prose(n, n) for n in (3, 3, 40, 90)])
    lengths = sorted(len(plain_ids(r.text)) for r in docs.collect())
    histogram = length_histogram(encoded_lengths(docs)).cache()
    rows = histogram.collect()
    assert {r.length: r.documents for r in rows} == {n: lengths.count(n) for n in lengths}
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.longer_documents == sum(n > r.length for n in lengths)
        assert r.tokens == sum(n for n in lengths if n <= r.length)
    assert truncated_total(histogram, 50) == sum(min(n, 50) for n in lengths)
    assert length_quantile(histogram, 0.5) == lengths[(len(lengths) - 1) // 2]
    assert length_histogram(encoded_lengths(docs.limit(0))).count() == 0


def test_sequences_hold_every_document(spark):
    docs = odd_documents(spark, [prose(n, n) for n in range(5, 200, 9)], repeat=False)
    pieces = encode_pieces(docs, capacity=100).cache()
    placed = place_pieces(pieces.drop("ids"), capacity=100)
    texts, used = defaultdict(dict), defaultdict(list)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in build_sequences(pieces, placed).collect()}
    for r in placed.collect():
        texts[r.doc_id][r.piece] = sequences[r.sequence_id][r.offset:r.offset + r.length].tolist()
        used[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert sum((texts[r.doc_id][i] for i in range(len(texts[r.doc_id]))), []) == plain_ids(r.text) + [0]
    for spans in used.values():
        ends = [0, *(offset + length for offset, length in sorted(spans))]
        assert [offset for offset, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 100


def test_repeated_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert pack_documents(docs).select("sequence_id", "offset").distinct().count() == pack_documents(docs).count()
    assert pack_documents(docs.limit(0)).count() == 0


def test_pieces_are_placed_without_their_ids(spark, monkeypatch):
    seen = []

    def noted(pieces, *rest):
        seen.extend(pieces.columns)
        return place_pieces(pieces, *rest)

    monkeypatch.setattr("basketry.llm.packing.place_pieces", noted)
    docs = odd_documents(spark, [prose(50, 1)])
    packed = pack_documents(docs.union(docs), with_ids=True)
    assert "length" in seen and "ids" not in seen
    want = sorted((r.doc_id, bytes(r.ids)) for r in encode_pieces(docs.union(docs)).collect())
    assert sorted((r.doc_id, bytes(r.ids)) for r in packed.collect()) == want


def test_plans_are_nearly_full():
    lengths = np.random.default_rng(3).integers(1, 2049, 20_000)
    plan = plan_sequences(dict(zip(*[a.tolist() for a in np.unique(lengths, return_counts=True)], strict=True)))
    assert sum(run.copies * len(run.lengths) for run in plan) == len(lengths)
    assert sum(run.copies for run in plan) <= 1.01 * lengths.sum() / 2048

"""The whole pipeline over made-up documents, and each stage on odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from basketry.llm.packing import encode_pieces
from tests.llm.texts import odd_documents, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 documents: good prose, shouted junk (every fifth), copies, near copies and leaked questions."""
    root, question = str(tmp_path_factory.mktemp("corpus")), prose(40, 77_000)

    def text(i):
        own = prose(120, i)
        if i % 5 == 0:
            return " ".join(w.upper() + "!!" for w in own.split())
        if i in (301, 302):
            return prose(120, 1)
        if i in (303, 304):
            return prose(120, 2) + f" {i}"
        return f"{own} {question}" if i in (306, 307) else own

    rows = [(i, text(i), "en", f"src{i % 3}", len(text(i))) for i in range(400)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(250)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    clean = {i for i in range(400) if i % 5 and i not in (1, 2, 301, 302, 303, 304, 306, 307)}
    assert clean <= kept
    assert not [i for i in kept if i % 5 == 0] and not kept & {306, 307}
    assert len(kept & {1, 301, 302}) == 1 and len(kept & {2, 303, 304}) == 1
    assert max(p.offset + p.length for p in pieces) <= 2048


def test_packing_fills_the_sequences(spark, folder):
    docs = odd_documents(spark, [prose(80, i) for i in range(40)])
    packed = corpus_pipeline.packing_stage(spark, docs, folder).collect()
    want = sorted((r.doc_id, r.piece, bytes(r.ids)) for r in encode_pieces(docs).collect())
    assert sorted((r.doc_id, r.piece, bytes(r.ids)) for r in packed) == want
    before = None
    for r in packed:  # pieces of a sequence follow each other without gaps
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        assert r.offset == (before.offset + before.length if before and before.sequence_id == r.sequence_id else 0)
        before = r


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, folder, name, stage):
    docs = odd_documents(spark, [prose(50, 1), prose(50, 1), prose(60, 2)])
    last = stage is corpus_pipeline.STAGES[-1][1]
    for rows in (docs, docs.limit(0)):
        result = stage(spark, rows, folder)
        assert last or result.dtypes == rows.dtypes
        assert result.count() <= rows.count() or last
    assert last or {r.doc_id for r in stage(spark, docs, folder).collect()} <= {r.doc_id for r in docs.collect()}

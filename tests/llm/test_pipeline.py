"""The pipeline's stages on documents made for the test: what should go goes, clean documents stay as they are."""

from __future__ import annotations

import tempfile

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, prose, scratch):
    clean = [(i, prose(i, 120)) for i in range(1, 31)]
    passage, item = prose(900, 60), prose(901, 40)
    near = clean[3][1].split()
    near[7] = "changed"
    rows = clean + [
        (50, None), (51, "123 -- 456"),  # no language
        (52, clean[2][1]), (53, " ".join(near)), (54, clean[2][1]),  # copies and a near copy
        (60, f"{prose(60, 80)} {passage}"), (61, f"{passage} {prose(61, 80)}"),  # a shared passage
        (70, f"{prose(70, 50)} {item} {prose(71, 50)}"),  # a benchmark item
    ]
    base = tempfile.mkdtemp(prefix="pipeline-", dir=scratch)
    frame = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)
    frame.unionAll(frame.limit(1)).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.schema.names == frame.schema.names
        kept.append({r.doc_id: r.text for r in docs.collect()})
    ids = {i for i, _ in rows}
    assert [ids - set(k) for k in kept] == [{50, 51}, {50, 51, 52, 53, 54}, {50, 51, 52, 53, 54}, {50, 51, 52, 53, 54, 70}]
    assert docs.count() == len(kept[-1])  # the repeated row is there once
    assert all(kept[-1][i] == text for i, text in clean)
    assert kept[-1][60] == f"{prose(60, 80)} {passage}" and kept[-1][61] == prose(61, 80)
    packed = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in packed.collect()} == set(kept[-1])


def test_no_documents(spark, scratch):
    base = tempfile.mkdtemp(prefix="pipeline-", dir=scratch)
    spark.createDataFrame([], COLUMNS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0

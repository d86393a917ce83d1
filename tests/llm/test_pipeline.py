"""The stages of the corpus pipeline on documents with columns of clashing names."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ["keep_id", "group_size", "kept", "text_sha256", "toxicity", "toxic_passages", "size", "source_size", "target",
            "copies"]


def test_stages_return_every_column_as_given(spark, tmp_path):
    # Texts and labels made up for the test; documents 0 and 1 have equal texts.
    texts = [f"word{i if i > 1 else 0} " * 9 + " ".join(f"w{i if i > 1 else 0}x{k}" for k in range(30)) for i in range(40)] + [None, ""]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}", *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)],
                                 ", ".join(["doc_id long", "text string", "source string", *[f"{c} string" for c in CLASHING]]))
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    given = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        rows = out.collect()
        assert out.columns == docs.columns and all(r == given[r["doc_id"]] for r in rows), name
        left = {r["doc_id"] for r in rows}
        if "duplicates" in name:
            assert len(rows) == len(left) and left == set(given) - ({1, 41} if "exact" in name else {1}), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name

"""The whole corpus pipeline on a small built corpus."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import prose


def test_pipeline_on_odd_rows(spark, tmp_path):
    item = prose(900, 30)
    poor = [" ".join(w for w in prose(i, 9).split() for _ in range(10)) for i in range(40)]
    good = [prose(100 + i, 90) for i in range(80)]
    texts = [*poor, *good, good[0], f"{prose(901, 60)} {item}", None, ""]
    rows = [(i, t, 77, 88) for i, t in enumerate(texts)] + [(45, good[5], 77, 88)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, n_removed int, n_lines int"),
        "labels": spark.createDataFrame([(i, int(i >= 40)) for i in range(120)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs = tables["documents"]
    assert corpus_pipeline.remove_repeated_lines(spark, docs, "").exceptAll(docs).isEmpty()
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40, 120)) <= packed and not packed & {*range(40), 120, 121}

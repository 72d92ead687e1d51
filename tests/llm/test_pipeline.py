"""The corpus pipeline, stage by stage and on odd documents."""

import corpus_pipeline
from ledgerlens.llm.runtime import ready


def test_pipeline_on_odd_documents(spark, odd):
    docs = ready(spark).read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        docs = kept
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()
    assert rows and all(r.lossless and r.n_tokens == len(r.ids) for r in rows)

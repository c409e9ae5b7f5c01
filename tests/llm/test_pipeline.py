from __future__ import annotations

import corpus_pipeline
from annexa.llm.common import stored
from annexa.sources.tables import read_table


def test_stages_keep_columns_and_pass_on_what_they_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        if name != "source mix":
            assert 0 < docs.count() <= before
            before = docs.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert ids.count() == docs.count() and ids.where("n_tokens = 0").count() == 0

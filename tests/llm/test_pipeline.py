import random

import corpus_pipeline
from cinder.llm.rows import stored

from .samples import prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    rng = random.Random(15)
    passage = prose(rng, 4)
    docs = [(k, prose(rng, 12), "xx", f"s{k % 3}", 0) for k in range(60)]
    docs += [(100, docs[0][1], "xx", "s0", 0),  # a copy
             (101, prose(rng, 4) + " " + passage + " " + prose(rng, 4), "xx", "s1", 0),  # a benchmark passage
             (102, "?!", None, "s1", 0), (103, None, None, None, None)]  # no language
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(r["doc_id"] for r in mixed.collect()) == list(range(60))
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix"]


def test_every_stage_takes_an_empty_table(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([], schema)
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch_dir), f"corpus/{name}")
        assert docs.count() == 0

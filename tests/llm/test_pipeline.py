import corpus_pipeline
from stratiform.llm import jobs


def test_rows_with_null_and_repeated_ids_keep_their_place(spark, monkeypatch):
    monkeypatch.setattr(jobs, "MIX_SHARE", 1.0)
    monkeypatch.setattr(jobs, "SOURCE_WEIGHTS", {"s": 1.0})
    rows = [(None, "a b c", "s"), (None, "d e f g", "s"), (1, "h i", "s"), (1, "h i", "s"), (1, "h i", "s"), (2, "j", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lambda stage: sorted(map(str, stage(spark, docs, "").collect()))
    assert found(corpus_pipeline.mix_to_weights) == sorted(map(str, docs.collect()))
    assert found(corpus_pipeline.keep_one_of_each_class) == sorted(map(str, docs.distinct().collect()))

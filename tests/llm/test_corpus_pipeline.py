"""The corpus pipeline on a small made-up data folder."""

import corpus_pipeline
from test_corpus_operators import prose


def test_stages_take_effect(spark, tmp_path):
    good = [prose(i, 100) for i in range(60)]
    bad = [" | ".join(prose(i, 60).split()) for i in range(100, 115)]
    passage = prose(500, 30)
    # The token is made up for the test.
    texts = good + bad + [good[0], prose(501, 90) + " " + passage, prose(502, 90) + " token = 0123456789abcdef"]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60 or i > 74), 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        left.append({row.doc_id: row.text for row in docs.collect()})
    quality, distinct, clean, redacted = left
    assert not any(i in quality for i in range(60, 75)) and len(quality) >= 60
    assert 0 in distinct and 75 not in distinct and 76 not in clean
    assert redacted.keys() == clean.keys() and redacted[77].endswith("[redacted]")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy"] and {row.doc_id for row in mixed.collect()} <= set(clean)


def test_one_row_stays_of_each_group_whatever_its_ids(spark, tmp_path):
    first, second, third, other = (prose(i, 90) for i in range(600, 604))
    rows = [(1, first), (1, first), (2, first), (None, second), (None, second), (3, third), (4, other), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, first), (None, second), (3, third), (4, other)], key=str)

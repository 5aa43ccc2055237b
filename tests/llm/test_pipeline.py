import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = docs.dropna(subset=["text"]).limit(200)
    repeated = once.union(once.limit(20)).checkpoint()
    kept = corpus_pipeline.keep_one_of_similar(spark, repeated, folder)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > 150 and kept.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_passages(spark, once, folder)
    assert clean.count() >= 180 and clean.columns == docs.columns
    empty = docs.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [(1, "some words", None)]


def test_different_texts_that_share_an_id_stay(spark):
    first, second, third = ("one two three four five six seven", "red green blue black white grey pink", "north south east west up down left")
    rows = [(1, first), (2, second), (2, first), (2, second), (3, third), (3, None), (None, first)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, second), (3, third), (3, None), (None, first)], key=str)

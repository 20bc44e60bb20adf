"""The stages from documents to token ids, on small tables with missing and repeated values."""

import corpus_pipeline
from postlens.llm.scratch import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_texts_stay_if_no_language_is_known(spark):
    # Made-up texts.
    docs = table(spark, [(1, "the wind and the rain", None), (2, "123 !?", None), (3, None, None), (4, "ветер", None), (None, "no id", None)])
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_texts_that_share_an_id_all_stay(spark):
    # Made-up texts: two under one id, one of them in repeated rows.
    texts = ["the wind and the rain over the hills", "a quiet harbour with seven boats in it", "the old mill stands by the river"]
    docs = table(spark, [(1, texts[0], "en"), (1, texts[1], "en"), (1, texts[1], "en"), (2, texts[2], None), (1, "12", "en")])
    for stage in (corpus_pipeline.identify_languages, corpus_pipeline.drop_similar_documents, corpus_pipeline.remove_repeated_passages):
        docs = written(stage(spark, docs, ""), "test")
    rows = docs.collect()
    assert sorted(r.text for r in rows) == sorted(texts)
    assert sorted(r.doc_id for r in rows) == [1, 2, 3]
    assert {r.lang for r in rows} == {"en"}


def test_token_ids_are_decoded(spark):
    # Made-up texts.
    texts = {1: "It's  the wind", 2: "déjà vu 中文", 3: ""}
    docs = table(spark, [(i, text, "en") for i, text in texts.items()])
    name, stage = corpus_pipeline.STAGES[-1]
    rows = stage(spark, docs, "").collect()
    assert "decoding" in name
    assert {r.doc_id: r.decoded.decode() for r in rows} == texts


def test_whole_run(spark, tmp_path):
    """All stages in order, on made-up texts in a table with columns whose names the stages use too."""
    words = "the wind rain hills harbour boats mill river stone bridge night road winter garden old quiet".split()
    texts = [" ".join(words[(i * k + k) % len(words)] for k in range(1, 40)) for i in range(12)]
    rows = [(i, text, "en", "web" if i % 2 else None, len(text)) for i, text in enumerate(texts)]
    rows += [(50, texts[3], "en", "web", 1), (51, "12 34", "en", "web", 5), (52, None, None, None, None), (None, texts[1], "en", "web", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id as _key", "'x' as _id", "1 as row", "2 as key", "3 as words", "4 as mix")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} <= set(range(12)) and len({r.doc_id for r in out}) > 6
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = written(function(spark, stage, str(tmp_path)), "test")
        assert stage.columns == docs.columns
    assert all(r["_key"] == r.doc_id and (r["_id"], r.row, r.key, r.words, r.mix) == ("x", 1, 2, 3, 4) for r in stage.collect())

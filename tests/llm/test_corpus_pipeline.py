from corpus_pipeline import set_mixing_rates


def test_documents_without_an_id_get_a_rate(spark, tmp_path):
    # Made-up texts in the four languages of the mix.
    words = {"de": "der hund", "en": "the dog", "es": "el perro", "fr": "le chien"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(sorted(words) * 5)]
    spark.createDataFrame([(i,) for i, _, _ in rows], "doc_id long").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, (None, "the dog", "en"), (None, "le chien", "fr")], "doc_id long, text string, lang string")
    rated = set_mixing_rates(spark, docs, str(tmp_path))
    assert rated.columns == ["doc_id", "text", "lang", "rate"]
    got = rated.collect()
    assert len(got) == 22 and sorted(r.text for r in got if r.doc_id is None) == ["le chien", "the dog"]
    assert len({r.rate for r in got if r.doc_id is None}) == 1

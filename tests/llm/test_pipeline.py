"""The corpus pipeline on made-up documents; credentials are made up too."""

import random

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS, SYLLABLES, odd_texts, prose


def test_stages_keep_clean_documents_and_apply_their_decisions(spark, tmp_path):
    rng = random.Random(8)
    data = []
    for i in range(160):
        lang = rng.choice(list(SYLLABLES))
        data.append((i, prose(rng, lang, 120), lang, f"src{i % 3}", 0))
    data += [(200 + i, data[i][1], data[i][2], "copy", 0) for i in range(20)]
    data.append((300, prose(rng, "en", 80) + " password=onlyhere12345", "en", "src1", 0))
    data += [(400 + i, t, None, None, None) for i, t in enumerate(odd_texts())]
    spark.createDataFrame(data, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(range(160)) | {300} <= set(seen["language_id"]) and 400 not in seen["language_id"]
    assert not set(range(200, 220)) & set(seen["near_dedup"]) and set(range(160)) <= set(seen["near_dedup"])
    assert set(seen["secret_scan"]) == set(seen["near_dedup"]) == set(seen["packing"])
    assert seen["secret_scan"][300]["text"].endswith("password=[credential]")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rng = random.Random(3)
    a, b, c, d = (prose(rng, "en", 90) for _ in range(4))
    data = [(None, a, "en", "s", 0), (None, b, "en", "s", 0), (7, c, "en", "s", 0), (7, d, "en", "s", 0),
            (None, c, "en", "s", 0), (7, d, "en", "s", 0), (9, a, "en", "s", 0)]
    got = corpus_pipeline.one_of_each(spark, spark.createDataFrame(data, DOCUMENTS), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted([(9, a), (0, b), (7, c), (7, d)])


def test_unlabelled_documents_keep_their_place(spark):
    data = [(1, "Some words", None, "s", 10), (2, None, None, "s", None), (3, "12 34 ...", None, "s", 9),
            (4, "日本語", None, "s", 3), (None, "été", None, None, 3)]
    got = corpus_pipeline.known_language(spark, spark.createDataFrame(data, DOCUMENTS), "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([data[0], data[3], data[4]], key=str)

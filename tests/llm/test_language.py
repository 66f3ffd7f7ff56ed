import random
import re

from pyspark.sql import functions as F

from almacen.llm import language
from tests.llm.corpus import DOCUMENTS, SYLLABLES, odd_texts, prose, rows


def made(n):
    rng = random.Random(11)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(n)]
    return [(i, prose(rng, lang, rng.randint(5, 80)), lang, "s", 0) for i, lang in enumerate(langs)]


def test_held_out_texts_are_named_right(spark):
    docs = spark.createDataFrame(made(900), DOCUMENTS)
    held = language.held_out(F.col("doc_id"))
    machines = language.fit(docs.where(~held), sample=200)
    got = language.predict(docs.withColumn("score", F.lit("clash")), machines, ["doc_id", "lang", "score"]).where(held)
    right = got.where("lang = lang_pred").count()
    assert right >= 0.97 * got.count() > 200
    assert got.where("score < 0 or score > 1").count() == 0
    odd = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(rows(odd_texts()), DOCUMENTS), machines).collect()}
    for i, text in enumerate(odd_texts()):
        assert (odd[i]["lang_pred"] == "und") == (text is None or not any(map(str.isalpha, text)))


def test_one_language_or_none(spark):
    docs = spark.createDataFrame(rows(["one two", "three four"]), DOCUMENTS)
    assert {r["lang_pred"] for r in language.predict(docs, language.fit(docs)).collect()} == {"en"}
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.fit(none) is None
    assert {r["lang_pred"] for r in language.predict(none, None).collect()} == {"und"}
    assert language.predict(docs.limit(0), None).count() == 0


def test_a_kept_text_is_handed_over_once(spark):
    named = language.predict(spark.createDataFrame(rows(odd_texts()), DOCUMENTS), None)
    given = re.search(r"MapInArrow run\((.*?)\)", named._jdf.queryExecution().toString())[1]
    assert len(re.findall("text#", given)) == 1

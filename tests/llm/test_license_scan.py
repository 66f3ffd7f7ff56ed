"""Licence notices against a plain search for their key phrases."""

import random
import re

import pytest

from almacen.llm import license_scan, queries
from tests.llm.corpus import DOCUMENTS, odd_texts, prose, rows

TEXTS = [
    "Released under the MIT License.", "UNDER -- the\nmit, license under the mit license under the mit", "under the mit licenses",
    "Licensed under the Apache License, Version 2.0 (the License); Apache License Version 2", "cc-by-nc 4.0 CC BY NC-SA, cc by sa 4 0",
    "under über the mit license", "This work is licensed under the GNU General Public License, version 3.", "license mit the under",
    "cc by", "nc", "mit " * 300 + "license", "İ under the mit license", "2 2 apache license version 2 2",
]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text):
    words = words_of(text)
    keys = {(label, notice.split("*")[1]) for label, notice in license_scan.NOTICES}
    return sorted((i, label, phrase) for label, phrase in keys for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_every_key_phrase_is_found_in_its_place(spark):
    texts = TEXTS + odd_texts() + [" ".join(notice.split("*")) for _, notice in license_scan.NOTICES]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows(texts)], DOCUMENTS + ", words string, hits int")
    got = {r["doc_id"]: (r["n_words"], [(n["start"], n["label"], n["phrase"]) for n in r["notices"]], r["notices"])
           for r in license_scan.scan(docs).collect()}
    assert {i: own[:2] for i, own in got.items()} == {i: (len(words_of(t)), searched(t)) for i, t in enumerate(texts)}
    assert all(notice["share"] == 1 for i in range(len(TEXTS + odd_texts()), len(texts)) for notice in got[i][2]
               if notice["phrase"] in texts[i] and len(got[i][2]) == 1)
    assert got[4][2][0]["share"] == pytest.approx(5 / 7)


def test_report_of_a_table(spark, tmp_path):
    long = prose(random.Random(1), words=500)
    texts = [None, "", long, f"{long} Under the MIT license. {long} cc by nc", "gnu general public license version 2"]
    spark.createDataFrame(rows(texts), DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:7] for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 0, None, None, "", ""), 1: (0, 0, None, None, "", ""), 2: (500, 0, None, None, "", ""),
                   3: (1007, 2, 500, 1004, "cc-by-nc,mit", "cc-by-nc,mit"), 4: (6, 0, None, None, "", "gpl-2")}


def test_plan_runs_no_python(spark):
    plan = license_scan.scan(spark.createDataFrame(rows(TEXTS), DOCUMENTS))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_table(spark):
    assert license_scan.scan(spark.createDataFrame([], DOCUMENTS)).count() == 0

"""Credential spans against Python's own matches; ownership on worked rows.

All credentials here are made up for the tests.
"""

import random
import re

from pyspark.sql import functions as F

from almacen.llm import queries, secret_scan
from tests.llm.corpus import DOCUMENTS, odd_texts, prose, rows

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    'password = "hunter2hunter2" and password=short then SECRET:abcdefgh1',
    "token=secret:abcdefgh12345 api_key==abc12345 apikey = 'ABCDEFGHIJ'",
    f"é👩 {KEY} AKIAshort AKIA{KEY}", "f" * 31 + " " + "0a" * 16 + "g" + "b" * 40,
    "token = '" + "ab12" * 10 + "'", "token = '" + "ab12" * 10 + "'", "passwd : xxxxxxxx. passwd='yyyyyyyyy",
]


def expected(text):
    found = []
    for order, pattern, group, least in (
            (0, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
            (1, r"AKIA[A-Z0-9]+", 0, 16), (2, r"[0-9a-f]+", 0, 32)):
        found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_spans_match_plain_search(spark):
    docs = spark.createDataFrame(rows(TEXTS + odd_texts()), DOCUMENTS)
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3]
           for r in secret_scan.scan(docs, "source", "source").collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS + odd_texts())}


def test_query_counts_each_kind_in_every_row(spark, tmp_path):
    texts = [f"{'0a' * 16} and secret: onlyhere77", f"{KEY} token=abcdefgh12 {'b' * 40} {'c' * 32}", None]
    docs = spark.createDataFrame(rows(texts) + rows(texts)[:1], DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.credential_spans(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 1), (0, 1, 0, 1), (1, 1, 1, 2), (2, 0, 0, 0)]


def test_sketch_orders_differ(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(text,)], "text string")
    sketch = docs.select(secret_scan._sketch(F.col("text"), F.lit("a"))).first()[0]
    origins = {value ^ order for value, order in zip(sketch, secret_scan.ORDERS)}
    assert len(set(sketch)) == len(secret_scan.ORDERS) and len(origins) > 5


def test_values_of_one_owner_are_live_and_copied_ones_are_not(spark):
    text = "token = 'abcdefgh99'"
    docs = spark.createDataFrame(
        [(1, text, "en", "a", 0), (2, text, "en", "b", 0), (3, "secret: onlyhere77", "en", "a", 0),
         (3, "secret: onlyhere77", "en", "a", 0), (None, None, None, None, None)], DOCUMENTS)
    got = {r["doc_id"]: r["spans"] for r in secret_scan.scan(docs, "source", "source").collect()}
    assert [s["kind"] for s in got[1]] == [0] and got[1][0]["owners"] == 2
    assert [(s["start"], s["kind"], s["end"]) for s in got[3]] == [(0, 0, 18), (8, 3, 18)]
    assert got[None] == []
    written = secret_scan.scan(docs, "source", "source").where("doc_id = 3").select(
        secret_scan.written(F.col("spans"))).first()[0]
    assert written == "assign:0:18,live:8:18"


def test_only_live_values_are_blanked(spark):
    shared = f"key {KEY}"
    data = [(1, "é my secret: onlyhere77 and more", "en", "a", 32), (2, shared, "en", "a", 24), (3, shared, "en", "b", 24),
            (4, None, None, "b", None), (5, "token='" + "0f" * 20 + "' x", "en", "c", 49), (6, "", "en", "c", 0)]
    got = {r["doc_id"]: r for r in secret_scan.redact(spark.createDataFrame(data, DOCUMENTS), "source", "source").collect()}
    assert got[1]["text"] == "é my secret: [credential] and more" and got[1]["n_chars"] == len(got[1]["text"])
    assert got[2]["text"] == got[3]["text"] == shared
    assert got[4]["text"] is None and got[5]["text"] == "token='[credential]' x" and got[6]["text"] == ""


def test_copies_of_a_document_leave_its_credential_live(spark):
    rng = random.Random(6)
    one, *others = (prose(rng, words=80) for _ in range(8))
    live, example, passage = " secret: onlyhere77 ", " secret: goesround88 ", prose(rng, words=12) + " secret: quoted9999 "
    data = [(1, one + live, "en", "a", 0), (2, one + live, "en", "b", 0), (3, one + live + "edited", "en", "c", 0),
            (4, others[0] + live, "en", "a", 0), (5, others[1] + example, "en", "a", 0),
            (6, others[2] + example, "en", "b", 0), (7, others[3] + passage, "en", "a", 0),
            (8, others[4] + passage + others[5], "en", "b", 0)]
    got = {r["doc_id"]: [s["kind"] for s in r["spans"]]
           for r in secret_scan.scan(spark.createDataFrame(data, DOCUMENTS), "source", "source").collect()}
    assert got == {**{i: [0, 3] for i in range(1, 5)}, **{i: [0] for i in range(5, 9)}}


def test_plan_runs_no_python(spark):
    docs = spark.createDataFrame(rows(TEXTS), DOCUMENTS)
    plan = secret_scan.scan(docs, "source", "source")._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_table(spark):
    assert secret_scan.scan(spark.createDataFrame([], DOCUMENTS), "source", "source").count() == 0

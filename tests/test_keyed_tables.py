"""Keyed tables: small changes, compaction and updates over many tables.

Rows are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from almacen.operators.quality import RuleViolation
from almacen.plans.jobs import Layers
from almacen.plans.model import DIM_PRODUCT_RULES
from almacen.sources import files
from almacen.sources.keyed import KeyedStore, Update

SCHEMA = "id int, at int, v string"


def store_of(spark, schema):
    return KeyedStore(spark, tempfile.mkdtemp(prefix="keyed-"), schema)


def rows(df):
    return sorted(map(tuple, df.collect()))


def size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_merged_rows_by_sequence_and_by_order_of_writing(spark):
    for sequence, want in (("at", [(1, 5, "a"), (2, 9, "c"), (3, 1, "d")]), (None, [(1, 3, "b"), (2, 9, "c"), (3, 1, "d")])):
        store, name = store_of(spark, "t_keyed_a"), f"t_{sequence}"
        for batch in ([(1, 5, "a"), (2, 2, "x")], [(1, 4, "y"), (2, 9, "c")], [(1, 3, "b"), (3, 1, "d")]):
            store.merge(spark.createDataFrame(batch, SCHEMA), name, "id", sequence, "It's a test.", {"quality": "silver"})
        assert len(store.changes(name)) == 2
        for _ in range(2):
            assert rows(store.read(name)) == rows(spark.table(f"t_keyed_a.{name}")) == want
            props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES t_keyed_a.{name}").collect()}
            assert props["quality"] == "silver" and spark.catalog.getTable(f"t_keyed_a.{name}").description == "It's a test."
            store.compact(name)
            assert store.changes(name) == []


def test_a_small_change_writes_little_into_a_large_table(spark):
    store = store_of(spark, "t_keyed_b")
    many = spark.range(200_000).select(F.col("id").cast("int"), F.lit(1).alias("at"), F.uuid().alias("v"))
    store.merge(many, "t", "id", "at")
    before = size(store.folder("t"))
    store.merge(spark.createDataFrame([(7, 2, "new")], SCHEMA), "t", "id", "at")
    assert size(store.folder("t")) - before < before / 500
    assert store.read("t").where("id = 7").collect()[0]["v"] == "new" and store.read("t").count() == 200_000


def test_stopped_compaction_changes_nothing_and_old_files_go(spark, monkeypatch):
    store = store_of(spark, "t_keyed_c")
    for i in range(4):
        store.merge(spark.createDataFrame([(i, i, "a"), (0, i, str(i))], SCHEMA).dropDuplicates(["id"]), "t", "id", "at")
    want, began = rows(store.read("t")), store.read("t")

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", stop)
        with pytest.raises(RuntimeError):
            store.compact("t")
    assert rows(store.read("t")) == rows(spark.table("t_keyed_c.t")) == want and len(store.changes("t")) == 3
    store.compact("t")
    # A reader that began before the switch still finds its files.
    assert rows(began) == want
    assert store.drop_old("t") == []
    assert [d[:2] for d in os.listdir(store.folder("t"))] == ["v="]
    assert rows(store.read("t")) == rows(spark.table("t_keyed_c.t")) == want


def test_folders_of_other_runs_are_reported_not_deleted(spark, monkeypatch):
    store = store_of(spark, "t_keyed_d")
    for v in "ab":
        store.publish(spark.createDataFrame([(1, 1, v)], SCHEMA), "t")
    monkeypatch.setattr("almacen.sources.tables._made", set())
    old = store.drop_old("t")
    assert len(old) == 1 and os.path.isdir(old[0])
    # A version written after old ones are gone still comes last.
    store.publish(spark.createDataFrame([(1, 1, "c")], SCHEMA), "t")
    assert rows(store.read("t")) == [(1, 1, "c")]


def test_an_update_shows_all_its_tables_or_none(spark):
    root = tempfile.mkdtemp(prefix="update-")
    stores = [KeyedStore(spark, f"{root}/{layer}", f"t_update_{layer}", f"{root}/_updates") for layer in "ab"]
    good = spark.createDataFrame([(1, 5.0, 3)], "product_id int, precio_unitario double, stock_actual int")
    with Update(stores, {"batch": 1}):
        for store in stores:
            store.merge(good, "t", "product_id", None)
    assert Update.last_state(stores[0]) == {"batch": 1}
    with pytest.raises(RuleViolation):
        with Update(stores, {"batch": 2}):
            stores[0].merge(good.withColumn("stock_actual", F.lit(9)), "t", "product_id", None)
            assert rows(stores[0].read("t")) == [(1, 5.0, 9)]
            stores[1].merge(good.withColumn("stock_actual", F.lit(-1)), "t", "product_id", None, rules=DIM_PRODUCT_RULES)
    for store, layer in zip(stores, "ab"):
        assert rows(store.read("t")) == rows(spark.table(f"t_update_{layer}.t")) == [(1, 5.0, 3)]
    assert Update.last_state(stores[0]) == {"batch": 1}

"""Stored tables: strict upserts fail whole, publishes are atomic, state survives sessions.

Rows are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from almacen.operators.quality import RuleViolation
from almacen.plans import jobs
from almacen.plans.jobs import Layers
from almacen.plans.model import DIM_PRODUCT_RULES, FEEDS, ORDERS
from almacen.plans.star import Star
from almacen.sources.tables import TableStore
from almacen.streaming.merge import merge_stream
from tests.conftest import data_dir

SCHEMA = ("order_id bigint, customer_id bigint, fecha_pedido string, canal_venta string, "
          "estado_pedido string, total_pedido string, audit_timestamp string, cupon string, "
          "source_file string, landed_at timestamp")
LANDED = dt.datetime(2024, 1, 2, 2, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(
        [(oid, 1, "2024-01-01", "web", status, total, ts, None, "o.json", LANDED)
         for oid, status, total, ts in rows], SCHEMA)


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(folder))


def test_strict_upsert_fails_whole_and_keeps_table(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    incoming = os.path.join(base, "in")
    layers = Layers(spark, os.path.join(base, "tables"), silver="t_silver_a", quarantine="t_q_a")
    _rows(spark, [(1, "completado", "10.00", "2024-01-01 10:00:00")]).write.parquet(incoming + "/b0")
    merge_stream(spark, _stream(spark, incoming), ORDERS, layers.silver, "orders",
                 layers.checkpoint("o"), mode="fail")
    before = sorted(map(tuple, layers.silver.read("orders").collect()))
    _rows(spark, [(1, "completado", "11.00", "2024-01-02 10:00:00"),
                  (2, "enviado", "-1.00", "2024-01-02 10:00:00"),
                  (None, "completado", "1,234.50", "2024-01-02 10:00:00")]).write.parquet(incoming + "/b1")
    with pytest.raises(Exception) as err:
        merge_stream(spark, _stream(spark, incoming), ORDERS, layers.silver, "orders",
                     layers.checkpoint("o"), mode="fail")
    text = str(err.value)
    for name in ("order_id_no_nulo=1", "estado_pedido_permitidos=1", "total_pedido_no_negativo=2",
                 "conversion:total_pedido=1"):
        assert name in text
    assert sorted(map(tuple, layers.silver.read("orders").collect())) == before


def test_quarantine_keeps_reasons_and_merges_valid_rows(spark):
    base = tempfile.mkdtemp(prefix="quarantine-")
    incoming = os.path.join(base, "in")
    layers = Layers(spark, os.path.join(base, "tables"), silver="t_silver_b", quarantine="t_q_b")
    _rows(spark, [(1, "completado", "10.00", "2024-01-01 10:00:00"),
                  (1, "cancelado", "10.00", "2024-01-01 09:00:00"),
                  (2, "Completado", "5.00", "2024-01-01 10:00:00"),
                  (3, "en_proceso", "abc", "2024-01-01 10:00:00")]).write.parquet(incoming + "/b0")
    merge_stream(spark, _stream(spark, incoming), ORDERS, layers.silver, "orders",
                 layers.checkpoint("o"), quarantine=layers.quarantine)
    stored = {r["order_id"]: r["estado_pedido"] for r in layers.silver.read("orders").collect()}
    assert stored == {1: "completado"}
    q = spark.read.parquet(layers.quarantine.folder("orders_quarantine"))
    reasons = {r["order_id"]: r["reasons"] for r in q.collect()}
    assert reasons == {2: ["estado_pedido_permitidos"],
                       3: ["total_pedido_no_negativo", "conversion:total_pedido"]}
    # A run with nothing new leaves the table as it is.
    merge_stream(spark, _stream(spark, incoming), ORDERS, layers.silver, "orders",
                 layers.checkpoint("o"), quarantine=layers.quarantine)
    assert layers.silver.read("orders").count() == 1


def test_publish_is_atomic_and_survives_sessions(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    store = TableStore(spark, root, "t_gold_c")
    good = spark.createDataFrame([(1, 5.0, 3)], "product_id int, precio_unitario double, stock_actual int")
    store.publish(good, "dim", "Product dimension.", {"quality": "gold"}, rules=DIM_PRODUCT_RULES)
    bad = good.withColumn("stock_actual", F.lit(-1))
    with pytest.raises(RuleViolation):
        store.publish(bad, "dim", "Product dimension.", {"quality": "gold"}, rules=DIM_PRODUCT_RULES)
    assert [tuple(r) for r in store.read("dim").collect()] == [(1, 5.0, 3)]
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES t_gold_c.dim").collect()}
    assert props["quality"] == "gold"
    assert spark.catalog.getTable("t_gold_c.dim").description == "Product dimension."
    # Only the published version's folder remains besides the first one.
    assert len([d for d in os.listdir(os.path.join(root, "dim")) if d.startswith("v=")]) == 1
    other = TableStore(spark.newSession(), root, "t_gold_c")
    assert [tuple(r) for r in other.read("dim").collect()] == [(1, 5.0, 3)]


@pytest.fixture(scope="module")
def folders(spark):
    """The landed tables, each stored as a folder of several part files."""
    base = tempfile.mkdtemp(prefix="parts-")
    for feed in FEEDS.values():
        (spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{feed.raw_table}.parquet"))
         .repartition(3).write.parquet(os.path.join(base, f"{feed.raw_table}.parquet")))
    return base


@pytest.mark.parametrize("job", ["curate_customers", "curate_products", "curate_orders", "curate_order_items",
                                 "dim_customers", "dim_products", "fact_sales"])
def test_jobs_read_tables_stored_as_folders(spark, folders, job):
    run = getattr(jobs, job)
    split, whole = run(spark, folders), run(spark, data_dir("sf0.001"))
    assert split.count() == whole.count() > 0
    assert split.exceptAll(whole).count() == 0


@pytest.mark.parametrize("name", sorted(FEEDS))
def test_strict_jobs_name_the_broken_rules_of_folders(spark, folders, name):
    """One row made up for the test has no key, so every feed breaks a rule."""
    feed, base = FEEDS[name], tempfile.mkdtemp(prefix="broken-")
    rows = spark.read.parquet(os.path.join(folders, f"{feed.raw_table}.parquet"))
    keyless = rows.limit(1).withColumn(feed.key, F.lit(None).cast(rows.schema[feed.key].dataType))
    rows.unionByName(keyless).write.parquet(os.path.join(base, f"{feed.raw_table}.parquet"))
    with pytest.raises(Exception, match=f"rows break rules: .*{feed.key}_no_nulo="):
        getattr(jobs, f"upsert_{name}")(spark, base)


def test_stores_with_one_schema_name_read_their_own_rows(spark):
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="store-"), "t_shared") for _ in range(2)]
    for store, rows in zip(stores, (1, 5)):
        store.publish(spark.range(rows), "t")
    assert [store.read("t").count() for store in stores] == [1, 5]
    stores[0].publish(spark.range(2).withColumn("more", F.lit("x")), "t")
    assert stores[0].read("t").columns == ["id", "more"] == spark.table("t_shared.t").columns
    assert spark.table("t_shared.t").count() == 2


def test_customer_check_counts_missing_and_repeated_keys(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer_id int")
    with pytest.raises(RuleViolation) as broken:
        jobs.dim_customer_check(rows)
    assert broken.value.counts["customer_id_no_nulo"] == 1 and broken.value.counts["pk_cliente_unico"] > 0


@pytest.mark.parametrize("column, value, rule", [("product_id", None, "product_id_no_nulo"),
                                                 ("precio_unitario", 0, "precio_mayor_a_cero"),
                                                 ("stock_actual", -1, "stock_no_negativo")])
def test_a_product_that_breaks_a_rule_keeps_the_published_dimension(spark, column, value, rule):
    store = TableStore(spark, tempfile.mkdtemp(prefix="dim-"), "t_dim_rules")
    good = spark.sql("SELECT 1 AS product_id, 2.50 AS precio_unitario, 3 AS stock_actual")
    store.publish(good, "dim_products", rules=DIM_PRODUCT_RULES)
    bad = good.union(good.withColumn(column, F.lit(value)))
    with pytest.raises(RuleViolation, match=f"{rule}=1"):
        store.publish(bad, "dim_products", rules=DIM_PRODUCT_RULES)
    assert store.read("dim_products").count() == 1

"""Jobs that store tables: curation, strict upserts and publishing.

Each job keeps its state (stored tables, quarantine tables, stream
checkpoints) under a root folder; the query entry points take a fresh
folder under the session's shared folder for every run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from almacen.operators.keys import non_unique_rows
from almacen.operators.quality import RuleViolation
from almacen.plans.model import (CALENDAR_END, CALENDAR_START, CUSTOMERS, DIM_PRODUCT_RULES,
                                 FACT_RULES, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed)
from almacen.plans.star import (Star, dim_customers_of, dim_date, dim_products_of)
from almacen.session import ensure_checkpoint_dir, run_dir
from almacen.sources.keyed import KeyedStore
from almacen.sources.landed import read_landed
from almacen.sources.tables import TableStore
from almacen.streaming.merge import merge_stream, raw_file_stream

GOLD_PROPERTIES = {"quality": "gold"}
#: Lines of the fact are replaced one by one; the one written last counts.
FACT_KEY = {"key": "order_item_id", "sequence": None}
COMMENTS = {
    "dim_customers": "Customer dimension: one checked row per current customer.",
    "dim_products": "Product dimension: one checked row per current product.",
    "dim_date": "Calendar dimension: one row per day.",
    "fact_sales": "Sales fact: one row per current order line with its keys and net amount.",
}


class Layers:
    """The raw, curated (silver), quarantine and published (gold) table stores
    of one environment; schema names are per environment."""

    def __init__(self, spark: SparkSession, root: str, raw: str = "raw", silver: str = "silver",
                 gold: str = "gold", quarantine: str = "quarantine"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = TableStore(spark, f"{self.root}/{raw}", raw)
        updates = f"{self.root}/_updates"
        self.silver = KeyedStore(spark, f"{self.root}/{silver}", silver, updates)
        self.gold = KeyedStore(spark, f"{self.root}/{gold}", gold, updates)
        self.quarantine = TableStore(spark, f"{self.root}/{quarantine}", quarantine)

    def checkpoint(self, flow: str) -> str:
        return f"{self.root}/_checkpoints/{flow}"


def scratch_layers(spark: SparkSession, job: str) -> Layers:
    """Layers of one run, with a folder and schema names of their own."""
    root = run_dir(spark, job)
    run = root.rpartition("-")[2]
    return Layers(spark, root, *(f"{layer}_{run}" for layer in ("raw", "silver", "gold", "quarantine")))


def silver_name(feed: Feed) -> str:
    return feed.name


def curate_from_folder(layers: Layers, feed: Feed, folder: str, mode: str = "quarantine") -> DataFrame:
    """Merge the raw table ``<folder>/<raw_table>.parquet`` into the silver table."""
    spark = layers.spark
    schema = read_landed(spark, folder, feed.raw_table).schema
    stream = raw_file_stream(spark, folder, feed.raw_table, schema)
    merge_stream(spark, stream, feed, layers.silver, silver_name(feed),
                 layers.checkpoint(f"{mode}_{feed.name}"), mode=mode,
                 quarantine=layers.quarantine if mode == "quarantine" else None)
    return layers.silver.read(silver_name(feed))


def dim_customer_check(dim: DataFrame) -> None:
    row = non_unique_rows(dim, "customer_id").first()
    counts = {"customer_id_no_nulo": int(row["null_keys"]), "pk_cliente_unico": int(row["not_unique"])}
    if any(counts.values()):
        raise RuleViolation("dim_customers", counts)


def publish_dimensions(layers: Layers, calendar: tuple[str, str] | None = None) -> None:
    """Publish dim_customers, dim_products and dim_date from the silver tables."""
    spark = layers.spark
    cust = dim_customers_of(layers.silver.read("customers"))
    layers.gold.publish(cust, "dim_customers", COMMENTS["dim_customers"], GOLD_PROPERTIES,
                        check=dim_customer_check)
    prod = dim_products_of(layers.silver.read("products"))
    layers.gold.publish(prod, "dim_products", COMMENTS["dim_products"], GOLD_PROPERTIES,
                        rules=DIM_PRODUCT_RULES)
    days = dim_date(spark, *calendar) if calendar else dim_date(spark)
    layers.gold.publish(days, "dim_date", COMMENTS["dim_date"], GOLD_PROPERTIES)


class StoredStar(Star):
    """A :class:`Star` whose curated tables and dimensions are the stored ones.

    ``only_lines`` (a frame of ``order_item_id``) restricts the fact to those
    lines, for incremental updates; orders, customers and products are then
    cut to the rows those lines refer to, so the joins scale with the change.
    The lines and their orders are stored once, for every cut reads them.
    """

    def __init__(self, layers: Layers, only_lines: DataFrame | None = None):
        self.spark = layers.spark
        self.layers = layers
        self.only_lines = only_lines
        self.calendar = (CALENDAR_START, CALENDAR_END)

    def store_orders(self) -> None:
        """Nothing to do: the curated orders are a stored table."""

    @property
    def customers(self):
        return self.layers.silver.read("customers")

    @property
    def products(self):
        return self.layers.silver.read("products")

    @cached_property
    def _cut_lines(self):
        ensure_checkpoint_dir(self.spark)
        return self.layers.silver.read("order_items").join(self.only_lines, "order_item_id", "left_semi").checkpoint()

    @cached_property
    def _cut_orders(self):
        # Only the orders the selected lines refer to (a small semi-join side).
        refs = self._cut_lines.select("order_id").distinct()
        return self.layers.silver.read("orders").join(refs, "order_id", "left_semi").checkpoint()

    @property
    def orders(self):
        return self.layers.silver.read("orders") if self.only_lines is None else self._cut_orders

    @property
    def order_items(self):
        return self.layers.silver.read("order_items") if self.only_lines is None else self._cut_lines

    @property
    def dim_customers(self):
        dim = self.layers.gold.read("dim_customers")
        if self.only_lines is not None:
            refs = self.orders.select("customer_id").distinct()
            dim = dim.join(refs, "customer_id", "left_semi")
        return dim

    @property
    def dim_products(self):
        dim = self.layers.gold.read("dim_products")
        if self.only_lines is not None:
            refs = self.order_items.select("product_id").distinct()
            dim = dim.join(refs, "product_id", "left_semi")
        return dim

    @property
    def dim_date(self):
        return self.layers.gold.read("dim_date")


def publish_fact(layers: Layers) -> DataFrame:
    """Publish fact_sales from the stored silver tables and dimensions."""
    fact = StoredStar(layers).fact
    return layers.gold.publish(fact, "fact_sales", COMMENTS["fact_sales"], GOLD_PROPERTIES,
                               rules=FACT_RULES, meta=FACT_KEY)


# --- query entry points: (spark, source folder) -> DataFrame ---------------------

def _curate_query(feed: Feed, spark: SparkSession, source: str, mode: str) -> DataFrame:
    layers = scratch_layers(spark, f"{mode}-{feed.name}")
    return curate_from_folder(layers, feed, source, mode)


def curate_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stored customer table: latest accepted version per key; rejects quarantined."""
    return _curate_query(CUSTOMERS, spark, source, "quarantine")


def curate_products(spark: SparkSession, source: str) -> DataFrame:
    """Stored product table: latest accepted version per key; rejects quarantined."""
    return _curate_query(PRODUCTS, spark, source, "quarantine")


def curate_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stored order table: latest accepted version per key; rejects quarantined."""
    return _curate_query(ORDERS, spark, source, "quarantine")


def curate_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Stored order-line table: latest accepted version per key; rejects quarantined."""
    return _curate_query(ORDER_ITEMS, spark, source, "quarantine")


def upsert_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stored customer table; the run fails if any raw row breaks a rule."""
    return _curate_query(CUSTOMERS, spark, source, "fail")


def upsert_products(spark: SparkSession, source: str) -> DataFrame:
    """Stored product table; the run fails if any raw row breaks a rule."""
    return _curate_query(PRODUCTS, spark, source, "fail")


def upsert_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stored order table; the run fails if any raw row breaks a rule."""
    return _curate_query(ORDERS, spark, source, "fail")


def upsert_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Stored order-line table; the run fails if any raw row breaks a rule."""
    return _curate_query(ORDER_ITEMS, spark, source, "fail")


def publish_star(spark: SparkSession, source: str) -> Layers:
    """Curate all four feeds from ``source`` and publish dimensions and fact,
    recording the changes they reflect so later refreshes apply only new ones."""
    from almacen.plans.incremental import refresh_dimensions, update_fact

    layers = scratch_layers(spark, "star")
    for feed in FEEDS.values():
        curate_from_folder(layers, feed, source)
    refresh_dimensions(layers)
    update_fact(layers)
    return layers


def dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Curate customers, check the key, publish and read back dim_customers."""
    layers = scratch_layers(spark, "dim-customers")
    cur = curate_from_folder(layers, CUSTOMERS, source)
    return layers.gold.publish(dim_customers_of(cur), "dim_customers", COMMENTS["dim_customers"],
                               GOLD_PROPERTIES, check=dim_customer_check)


def dim_products(spark: SparkSession, source: str) -> DataFrame:
    """Curate products, check price, stock and key, publish and read back dim_products."""
    layers = scratch_layers(spark, "dim-products")
    cur = curate_from_folder(layers, PRODUCTS, source)
    return layers.gold.publish(dim_products_of(cur), "dim_products", COMMENTS["dim_products"],
                               GOLD_PROPERTIES, rules=DIM_PRODUCT_RULES)


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Curate all feeds, publish the dimensions, check and publish fact_sales."""
    return publish_star(spark, source).gold.read("fact_sales")

"""The retail data contract: feeds, fixed schemas, keys and rules.

Column names and enum values stay in Spanish because they are the contract
with the source systems.  Rule names are the names reported when a rule
fails.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import functions as F

from almacen.functions.text import matches_email
from almacen.operators.conform import Field
from almacen.operators.quality import Rule

c = F.col


@dataclass(frozen=True)
class Feed:
    """One landed entity: raw table, fixed schema, key and silver rules."""
    name: str            # short name used in reports: customers, products, ...
    raw_table: str       # landed table name
    key: str
    fields: Sequence[Field]
    rules: Sequence[Rule]
    extra_rules: Sequence[Rule] = field(default_factory=tuple)  # set-aside rules (curation only)
    comment: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


CUSTOMERS = Feed(
    name="customers",
    raw_table="landed_customers",
    key="customer_id",
    fields=(
        Field("customer_id", "int"),
        Field("nombre", "string"),
        Field("apellido", "string"),
        Field("email", "string"),
        Field("ciudad", "string"),
        Field("pais", "string"),
        Field("fecha_registro", "date"),
        Field("segmento", "string"),
        Field("audit_timestamp", "timestamp"),
    ),
    rules=(
        Rule("customer_id_no_nulo", lambda: c("customer_id").isNotNull()),
        Rule("email_formato_valido", lambda: matches_email(c("email"))),
        Rule("segmento_permitido", lambda: c("segmento").isin("Retail", "Premium")),
    ),
    comment="Current customers: latest valid version of each customer_id.",
)

PRODUCTS = Feed(
    name="products",
    raw_table="landed_products",
    key="product_id",
    fields=(
        Field("product_id", "int"),
        Field("nombre_producto", "string"),
        Field("categoria", "string"),
        Field("subcategoria", "string"),
        Field("precio_unitario", "decimal"),
        Field("proveedor", "string"),
        Field("stock_actual", "int"),
        Field("audit_timestamp", "timestamp"),
    ),
    rules=(
        Rule("product_id_no_nulo", lambda: c("product_id").isNotNull()),
        Rule("precio_mayor_a_cero", lambda: c("precio_unitario") > 0),
        Rule("stock_no_negativo", lambda: c("stock_actual") >= 0),
    ),
    comment="Current product catalog: latest valid version of each product_id.",
)

ORDERS = Feed(
    name="orders",
    raw_table="landed_orders",
    key="order_id",
    fields=(
        Field("order_id", "int"),
        Field("customer_id", "int"),
        Field("fecha_pedido", "date"),
        Field("canal_venta", "string"),
        Field("estado_pedido", "string"),
        Field("total_pedido", "decimal"),
        Field("audit_timestamp", "timestamp"),
    ),
    rules=(
        Rule("order_id_no_nulo", lambda: c("order_id").isNotNull()),
        Rule("estado_pedido_permitidos",
             lambda: c("estado_pedido").isin("completado", "en_proceso", "cancelado")),
        Rule("total_pedido_no_negativo", lambda: c("total_pedido") >= 0),
    ),
    comment="Current orders: latest valid version of each order_id, with its date key.",
)

ORDER_ITEMS = Feed(
    name="order_items",
    raw_table="landed_order_items",
    key="order_item_id",
    fields=(
        Field("order_item_id", "int"),
        Field("order_id", "int"),
        Field("product_id", "int"),
        Field("cantidad", "int"),
        Field("precio_unitario", "decimal"),
        Field("descuento", "decimal"),
        Field("audit_timestamp", "timestamp"),
    ),
    rules=(
        Rule("order_item_id_no_nulo", lambda: c("order_item_id").isNotNull()),
        Rule("order_id_no_nulo", lambda: c("order_id").isNotNull()),
        Rule("product_id_no_nulo", lambda: c("product_id").isNotNull()),
        Rule("cantidad_mayor_cero", lambda: c("cantidad") > 0),
    ),
    # The fact's line rules: curation sets such lines aside so the fact
    # never fails on a price or discount a newer version has not fixed yet.
    extra_rules=(
        Rule("precio_unitario_no_nulo",
             lambda: c("precio_unitario").isNotNull() & (c("precio_unitario") > 0)),
        Rule("descuento_no_nulo", lambda: c("descuento").isNotNull()),
        Rule("descuento_no_negativo", lambda: c("descuento").between(0, 1)),
    ),
    comment="Current order lines: latest valid version of each order_item_id.",
)

FEEDS = {f.name: f for f in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Rules the sales fact must pass before it is published.
FACT_RULES = (
    Rule("cantidad_no_nula", lambda: c("cantidad").isNotNull() & (c("cantidad") > 0)),
    Rule("precio_unitario_no_nulo",
         lambda: c("precio_unitario").isNotNull() & (c("precio_unitario") > 0)),
    Rule("descuento_no_nulo", lambda: c("descuento").isNotNull()),
    Rule("descuento_no_negativo", lambda: c("descuento").between(0, 1)),
    Rule("monto_total_no_negativo", lambda: c("monto_total") >= 0),
)

# Rules the product dimension must pass before it is published.
DIM_PRODUCT_RULES = (
    Rule("product_id_no_nulo", lambda: c("product_id").isNotNull()),
    Rule("precio_mayor_a_cero", lambda: c("precio_unitario") > 0),
    Rule("stock_no_negativo", lambda: c("stock_actual") >= 0),
)

# Rules the customer dimension must pass: the key present and unique.
# ``es_unico`` is the number of rows sharing the key (0 for a NULL key).
DIM_CUSTOMER_RULES = (
    Rule("customer_id_no_nulo", lambda: c("customer_id").isNotNull()),
    Rule("pk_cliente_unico", lambda: c("es_unico") == 1),
)

# The calendar the published date dimension covers.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

# Field types of the JSON landing files (ids and quantities are numbers,
# everything else is text); CSV files are all text, named by their header.
LANDING_JSON_SCHEMAS = {
    "orders": "order_id bigint, customer_id bigint, fecha_pedido string, canal_venta string, "
              "estado_pedido string, total_pedido string, audit_timestamp string, cupon string",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, cantidad bigint, "
                   "precio_unitario string, descuento string, audit_timestamp string",
}

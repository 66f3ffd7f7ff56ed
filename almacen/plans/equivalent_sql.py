"""DuckDB SQL stating what the batch queries return.

Each constant is plain SQL over the raw tables registered as views under
their own names (``landed_customers``, ``landed_products``, ``landed_orders``,
``landed_order_items``).  The tests compare every Spark query with its SQL;
the SQL is a second, independent statement of the same definition, written
row-at-a-time with windows and ``QUALIFY`` rather than the aggregate-based
plans the Spark code uses.

``PRELUDE`` holds the shared CTEs: typed rows, accepted rows, curated
tables, dimensions and the fact.
"""

from __future__ import annotations

import re

WS = r"^\s+|\s+$"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{WS}', '', 'g')"


def _int_id(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INTEGER) END"


def _int_text(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') "
            f"THEN TRY_CAST({_strip(c)} AS INTEGER) END")


def _dec(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$') "
            f"THEN TRY_CAST({_strip(c)} AS DECIMAL(10,2)) END")


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}\\s*$') "
            f"THEN TRY_CAST({_strip(c)} AS DATE) END")


def _ts(c: str) -> str:
    core = f"regexp_replace(replace({_strip(c)}, 'T', ' '), 'Z$', '')"
    return (f"CASE WHEN regexp_matches({c}, "
            f"'^\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?\\s*$') "
            f"THEN TRY_CAST({core} AS TIMESTAMP) END")


def _typed(table: str, cols: list[tuple[str, str]], extra: str = "",
           passthrough: tuple[str, ...] = ()) -> str:
    conv = {"id": _int_id, "int": _int_text, "dec": _dec, "date": _date, "ts": _ts,
            "text": lambda c: c}
    sel = [f"{conv[k](n)} AS {n}" for n, k in cols]
    bad = [f"CASE WHEN {n} IS NOT NULL AND ({conv[k](n)}) IS NULL THEN '{n}' END"
           for n, k in cols if k != "text"]
    raw = [f"{n} AS raw_{n}" for n, _ in cols] + [f"{n} AS raw_{n}" for n in passthrough]
    return (f"SELECT {', '.join(sel)}{extra}, "
            f"list_filter([{', '.join(bad)}], lambda x: x IS NOT NULL) AS bad_columns, "
            f"{', '.join(raw)}, source_file, landed_at FROM {table}")


CUSTOMER_COLS = [("customer_id", "id"), ("nombre", "text"), ("apellido", "text"),
                 ("email", "text"), ("ciudad", "text"), ("pais", "text"),
                 ("fecha_registro", "date"), ("segmento", "text"), ("audit_timestamp", "ts")]
PRODUCT_COLS = [("product_id", "id"), ("nombre_producto", "text"), ("categoria", "text"),
                ("subcategoria", "text"), ("precio_unitario", "dec"), ("proveedor", "text"),
                ("stock_actual", "int"), ("audit_timestamp", "ts")]
ORDER_COLS = [("order_id", "id"), ("customer_id", "id"), ("fecha_pedido", "date"),
              ("canal_venta", "text"), ("estado_pedido", "text"), ("total_pedido", "dec"),
              ("audit_timestamp", "ts")]
ITEM_COLS = [("order_item_id", "id"), ("order_id", "id"), ("product_id", "id"),
             ("cantidad", "id"), ("precio_unitario", "dec"), ("descuento", "dec"),
             ("audit_timestamp", "ts")]

EMAIL_LENIENT = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,}$"
EMAIL_STRICT = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$"

CUSTOMER_RULES = [
    ("customer_id_no_nulo", "customer_id IS NOT NULL"),
    ("email_formato_valido", f"regexp_matches(email, '{EMAIL_LENIENT}')"),
    ("segmento_permitido", "segmento IN ('Retail', 'Premium')"),
]
PRODUCT_RULES = [
    ("product_id_no_nulo", "product_id IS NOT NULL"),
    ("precio_mayor_a_cero", "precio_unitario > 0"),
    ("stock_no_negativo", "stock_actual >= 0"),
]
ORDER_RULES = [
    ("order_id_no_nulo", "order_id IS NOT NULL"),
    ("estado_pedido_permitidos", "estado_pedido IN ('completado', 'en_proceso', 'cancelado')"),
    ("total_pedido_no_negativo", "total_pedido >= 0"),
]
ITEM_RULES = [
    ("order_item_id_no_nulo", "order_item_id IS NOT NULL"),
    ("order_id_no_nulo", "order_id IS NOT NULL"),
    ("product_id_no_nulo", "product_id IS NOT NULL"),
    ("cantidad_mayor_cero", "cantidad > 0"),
]
ITEM_FACT_RULES = [
    ("precio_unitario_no_nulo", "precio_unitario IS NOT NULL AND precio_unitario > 0"),
    ("descuento_no_nulo", "descuento IS NOT NULL"),
    ("descuento_no_negativo", "descuento BETWEEN 0 AND 1"),
]
FACT_RULES = [
    ("cantidad_no_nula", "cantidad IS NOT NULL AND cantidad > 0"),
    ("precio_unitario_no_nulo", "precio_unitario IS NOT NULL AND precio_unitario > 0"),
    ("descuento_no_nulo", "descuento IS NOT NULL"),
    ("descuento_no_negativo", "descuento BETWEEN 0 AND 1"),
    ("monto_total_no_negativo", "monto_total >= 0"),
]


def _reasons(rules: list[tuple[str, str]]) -> str:
    parts = [f"CASE WHEN NOT coalesce({p}, false) THEN '{n}' END" for n, p in rules]
    return (f"list_concat(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL), "
            f"list_transform(bad_columns, lambda x: 'conversion:' || x))")


def _latest(src: str, key: str, cols: list[str]) -> str:
    rest = [c for c in cols if c not in (key, "audit_timestamp")]
    order = ", ".join(["audit_timestamp DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (f"SELECT {', '.join(cols)} FROM {src} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1")


def _violations(src: str, rules: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce({p}, false)) AS BIGINT) "
        f"AS violations FROM {src}" for n, p in rules)


C_COLS = [n for n, _ in CUSTOMER_COLS]
P_COLS = [n for n, _ in PRODUCT_COLS]
O_COLS = [n for n, _ in ORDER_COLS] + ["id_tiempo"]
I_COLS = [n for n, _ in ITEM_COLS]

ORDER_DATE_KEY = (", CAST(strftime(" + _date("fecha_pedido") + ", '%Y%m%d') AS INTEGER) AS id_tiempo")

PRELUDE = f"""
WITH
t_customers AS ({_typed('landed_customers', CUSTOMER_COLS, passthrough=('telefono',))}),
t_products AS ({_typed('landed_products', PRODUCT_COLS)}),
t_orders AS ({_typed('landed_orders', ORDER_COLS, ORDER_DATE_KEY)}),
t_items AS ({_typed('landed_order_items', ITEM_COLS)}),
chk_customers AS (SELECT *, {_reasons(CUSTOMER_RULES)} AS reasons FROM t_customers),
chk_products AS (SELECT *, {_reasons(PRODUCT_RULES)} AS reasons FROM t_products),
chk_orders AS (SELECT *, {_reasons(ORDER_RULES)} AS reasons FROM t_orders),
chk_items AS (SELECT *, {_reasons(ITEM_RULES + ITEM_FACT_RULES)} AS reasons FROM t_items),
cur_customers AS ({_latest('(SELECT * FROM chk_customers WHERE len(reasons) = 0)', 'customer_id', C_COLS)}),
cur_products AS ({_latest('(SELECT * FROM chk_products WHERE len(reasons) = 0)', 'product_id', P_COLS)}),
cur_orders AS ({_latest('(SELECT * FROM chk_orders WHERE len(reasons) = 0)', 'order_id', O_COLS)}),
cur_items AS ({_latest('(SELECT * FROM chk_items WHERE len(reasons) = 0)', 'order_item_id', I_COLS)}),
dim_customers AS (SELECT {', '.join(c for c in C_COLS if c != 'audit_timestamp')} FROM cur_customers),
dim_products AS (SELECT {', '.join(c for c in P_COLS if c != 'audit_timestamp')} FROM cur_products),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id_tiempo, CAST(d AS DATE) AS fecha,
         CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS num_mes,
         strftime(d, '%B') AS nombre_mes, CAST(day(d) AS INTEGER) AS num_dia_mes,
         strftime(d, '%A') AS nombre_dia, CAST(isodow(d) AS INTEGER) AS num_dia_semana
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)),
fact AS (
  SELECT i.order_item_id, o.order_id, c.customer_id AS customer_key, p.product_id AS product_key,
         dd.id_tiempo AS date_key, i.cantidad, i.precio_unitario, i.descuento,
         CAST(CAST(CAST(coalesce(i.cantidad, 0) * coalesce(i.precio_unitario, 0) AS DOUBLE)
              * (1.0::DOUBLE - CAST(coalesce(i.descuento, 0) AS DOUBLE)) AS VARCHAR) AS DECIMAL(10,2))
           AS monto_total
  FROM cur_items i
  LEFT JOIN cur_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_date dd ON o.id_tiempo = dd.id_tiempo
  LEFT JOIN dim_products p ON i.product_id = p.product_id)
"""

_TYPED_OUT = {
    "customers": ", ".join(C_COLS),
    "products": ", ".join(P_COLS),
    "orders": ", ".join(O_COLS),
    "order_items": ", ".join(I_COLS),
}

TYPED_CUSTOMERS_SQL = PRELUDE + f"SELECT {_TYPED_OUT['customers']}, bad_columns FROM t_customers"
TYPED_PRODUCTS_SQL = PRELUDE + f"SELECT {_TYPED_OUT['products']}, bad_columns FROM t_products"
TYPED_ORDERS_SQL = PRELUDE + f"SELECT {_TYPED_OUT['orders']}, bad_columns FROM t_orders"
TYPED_ORDER_ITEMS_SQL = PRELUDE + f"SELECT {_TYPED_OUT['order_items']}, bad_columns FROM t_items"

RULES_CUSTOMERS_SQL = PRELUDE + _violations("t_customers", CUSTOMER_RULES)
RULES_PRODUCTS_SQL = PRELUDE + _violations("t_products", PRODUCT_RULES)
RULES_ORDERS_SQL = PRELUDE + _violations("t_orders", ORDER_RULES)
RULES_ORDER_ITEMS_SQL = PRELUDE + _violations("t_items", ITEM_RULES)

CURATE_CUSTOMERS_SQL = PRELUDE + "SELECT * FROM cur_customers"
CURATE_PRODUCTS_SQL = PRELUDE + "SELECT * FROM cur_products"
CURATE_ORDERS_SQL = PRELUDE + "SELECT * FROM cur_orders"
CURATE_ORDER_ITEMS_SQL = PRELUDE + "SELECT * FROM cur_items"

DIM_CUSTOMERS_SQL = PRELUDE + "SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = PRELUDE + "SELECT * FROM dim_products"
FACT_SALES_SQL = PRELUDE + "SELECT * FROM fact"

RULES_DIM_CUSTOMERS_SQL = PRELUDE + """
SELECT 'customer_id_no_nulo' AS rule, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations
FROM dim_customers
UNION ALL
SELECT 'pk_cliente_unico', CAST(count(*) FILTER (WHERE n <> 1) AS BIGINT)
FROM (SELECT customer_id, count(customer_id) OVER (PARTITION BY customer_id) AS n FROM dim_customers)
"""
RULES_DIM_PRODUCTS_SQL = PRELUDE + _violations("dim_products", PRODUCT_RULES)

_PRE_FACT_LINES = f"""
, pre_items AS ({_latest('(SELECT * FROM (SELECT *, ' + _reasons(ITEM_RULES) + ' AS r FROM t_items) WHERE len(r) = 0)', 'order_item_id', I_COLS)}),
pre_fact AS (
  SELECT *, CAST(CAST(CAST(coalesce(cantidad, 0) * coalesce(precio_unitario, 0) AS DOUBLE)
         * (1.0::DOUBLE - CAST(coalesce(descuento, 0) AS DOUBLE)) AS VARCHAR) AS DECIMAL(10,2)) AS monto_total
  FROM pre_items)
"""
RULES_FACT_SALES_SQL = PRELUDE + _PRE_FACT_LINES + _violations("pre_fact", FACT_RULES)

LINE_AMOUNT_SQL = PRELUDE + """
SELECT order_item_id, ref AS amount_reference, ex AS amount_exact, ref <> ex AS differs FROM (
  SELECT order_item_id,
    CAST(CAST(CAST(coalesce(cantidad, 0) * coalesce(precio_unitario, 0) AS DOUBLE)
         * (1.0::DOUBLE - CAST(coalesce(descuento, 0) AS DOUBLE)) AS VARCHAR) AS DECIMAL(10,2)) AS ref,
    CAST(round(CAST(coalesce(cantidad, 0) AS DECIMAL(18,0)) * coalesce(precio_unitario, 0)
         * (1 - coalesce(descuento, 0)), 2) AS DECIMAL(10,2)) AS ex
  FROM cur_items)
"""

JOIN_ORDERS_SQL = PRELUDE + """
SELECT i.order_item_id, i.order_id AS line_order_id, o.order_id, o.customer_id, o.id_tiempo,
       o.estado_pedido
FROM cur_items i LEFT JOIN cur_orders o ON i.order_id = o.order_id
"""
JOIN_CUSTOMERS_SQL = PRELUDE + """
SELECT o.order_id, o.customer_id, c.customer_id AS customer_key, c.segmento
FROM cur_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
"""
JOIN_DATES_SQL = PRELUDE + """
SELECT o.order_id, o.id_tiempo, d.id_tiempo AS date_key, d.anio, d.num_mes, d.nombre_dia
FROM cur_orders o LEFT JOIN dim_date d ON o.id_tiempo = d.id_tiempo
"""
JOIN_PRODUCTS_SQL = PRELUDE + """
SELECT i.order_item_id, i.product_id, p.product_id AS product_key, p.categoria
FROM cur_items i LEFT JOIN dim_products p ON i.product_id = p.product_id
"""
DIM_DATE_SQL = PRELUDE + "SELECT * FROM dim_date"

# --- reports ---------------------------------------------------------------

_LINES = """
, lines AS (
  SELECT f.*, o.canal_venta, o.fecha_pedido, c.pais, c.segmento, c.nombre, c.apellido,
         d.anio, d.num_mes, d.nombre_dia, d.num_dia_semana, p.categoria, p.nombre_producto
  FROM fact f
  LEFT JOIN cur_orders o ON f.order_id = o.order_id
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_id
  LEFT JOIN dim_date d ON f.date_key = d.id_tiempo
  LEFT JOIN dim_products p ON f.product_key = p.product_id)
"""
_CANAL = "nullif(lower(regexp_replace(canal_venta, '^\\s+|\\s+$', '', 'g')), '')"
_REV = "CAST(coalesce(sum(monto_total), 0) AS DECIMAL(20,2))"

SALES_DAILY_SQL = PRELUDE + _LINES + f"""
SELECT date_key, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(cantidad) AS BIGINT) AS units, {_REV} AS revenue
FROM lines GROUP BY date_key"""

SALES_MONTHLY_BY_CATEGORY_SQL = PRELUDE + _LINES + f"""
SELECT anio, num_mes, categoria, count(*) AS lines, CAST(sum(cantidad) AS BIGINT) AS units,
       {_REV} AS revenue
FROM lines WHERE date_key IS NOT NULL GROUP BY anio, num_mes, categoria"""

SALES_BY_CHANNEL_SQL = PRELUDE + _LINES + f"""
SELECT canal, anio, orders, revenue, CAST(revenue AS DOUBLE) / orders AS avg_order_value FROM (
  SELECT {_CANAL} AS canal, CAST(year(fecha_pedido) AS INTEGER) AS anio,
         count(DISTINCT order_id) AS orders, {_REV} AS revenue
  FROM lines WHERE order_id IS NOT NULL GROUP BY 1, 2)"""

SALES_BY_SEGMENT_COUNTRY_SQL = PRELUDE + _LINES + f"""
SELECT pais, segmento, count(DISTINCT customer_key) AS customers,
       count(DISTINCT order_id) AS orders, {_REV} AS revenue
FROM lines GROUP BY pais, segmento"""

TOP_CUSTOMERS_SQL = PRELUDE + _LINES + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INTEGER) AS rank,
       customer_key, nombre, apellido, orders, revenue
FROM (SELECT customer_key, any_value(nombre) AS nombre, any_value(apellido) AS apellido,
             count(DISTINCT order_id) AS orders, {_REV} AS revenue
      FROM lines WHERE customer_key IS NOT NULL GROUP BY customer_key)
ORDER BY revenue DESC, customer_key LIMIT 100"""

TOP_PRODUCTS_BY_CATEGORY_SQL = PRELUDE + _LINES + f"""
SELECT categoria, rank, product_key AS product_id, nombre_producto, revenue, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY categoria ORDER BY revenue DESC, product_key)
                 AS INTEGER) AS rank
  FROM (SELECT product_key, any_value(categoria) AS categoria,
               any_value(nombre_producto) AS nombre_producto, {_REV} AS revenue,
               CAST(sum(cantidad) AS BIGINT) AS units
        FROM lines WHERE product_key IS NOT NULL GROUP BY product_key))
WHERE rank <= 10"""

ORDER_TOTAL_RECONCILIATION_SQL = PRELUDE + """
SELECT o.order_id, o.total_pedido, coalesce(l.n, 0) AS lines,
       CAST(coalesce(l.s, 0) AS DECIMAL(20,2)) AS lines_total,
       CAST(o.total_pedido - coalesce(l.s, 0) AS DECIMAL(20,2)) AS difference,
       abs(o.total_pedido - coalesce(l.s, 0)) <= 0.01 * greatest(coalesce(l.n, 0), 1) AS matches
FROM cur_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(monto_total) AS s FROM fact
           WHERE order_id IS NOT NULL GROUP BY order_id) l ON o.order_id = l.order_id"""

ORPHAN_LINES_REPORT_SQL = PRELUDE + """
SELECT r.reason, count(f.order_item_id) AS lines,
       CAST(coalesce(sum(f.monto_total), 0) AS DECIMAL(20,2)) AS revenue
FROM (VALUES ('unknown_order'), ('unknown_customer'), ('date_outside_calendar'),
             ('unknown_product')) r(reason)
LEFT JOIN fact f ON
  (r.reason = 'unknown_order' AND f.order_id IS NULL) OR
  (r.reason = 'unknown_customer' AND f.order_id IS NOT NULL AND f.customer_key IS NULL) OR
  (r.reason = 'date_outside_calendar' AND f.order_id IS NOT NULL AND f.date_key IS NULL) OR
  (r.reason = 'unknown_product' AND f.product_key IS NULL)
GROUP BY r.reason"""

ORDERS_WITHOUT_LINES_SQL = PRELUDE + """
SELECT order_id, customer_id, fecha_pedido, estado_pedido, total_pedido FROM cur_orders o
WHERE NOT EXISTS (SELECT 1 FROM cur_items i WHERE i.order_id = o.order_id)"""

CUSTOMER_ORDER_SUMMARY_SQL = PRELUDE + """
SELECT c.customer_id,
  (SELECT count(*) FROM cur_orders o WHERE o.customer_id = c.customer_id) AS orders,
  (SELECT min(fecha_pedido) FROM cur_orders o WHERE o.customer_id = c.customer_id) AS first_order,
  (SELECT max(fecha_pedido) FROM cur_orders o WHERE o.customer_id = c.customer_id) AS last_order,
  (SELECT count(*) FROM fact f WHERE f.customer_key = c.customer_id) AS lines,
  (SELECT CAST(coalesce(sum(monto_total), 0) AS DECIMAL(20,2)) FROM fact f
    WHERE f.customer_key = c.customer_id) AS revenue
FROM dim_customers c"""

RFM_SCORES_SQL = PRELUDE + """
, base AS (
  SELECT o.customer_id, CAST(DATE '2026-12-01' - max(o.fecha_pedido) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         (SELECT CAST(coalesce(sum(monto_total), 0) AS DECIMAL(20,2)) FROM fact f
           WHERE f.customer_key = o.customer_id) AS monetary
  FROM cur_orders o WHERE o.customer_id IS NOT NULL AND o.fecha_pedido IS NOT NULL
  GROUP BY o.customer_id)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM base"""

_BUYERS = """
, buyers AS (SELECT * FROM cur_orders WHERE customer_id IS NOT NULL AND fecha_pedido IS NOT NULL)
"""

COHORT_RETENTION_SQL = PRELUDE + _BUYERS + """
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', fecha_pedido) AS DATE) AS month FROM buyers),
co AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS cohort_customers FROM co GROUP BY cohort_month)
SELECT co.cohort_month,
       CAST((year(m.month) * 12 + month(m.month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER) AS month_offset,
       any_value(sz.cohort_customers) AS cohort_customers, count(*) AS active_customers,
       count(*) / any_value(sz.cohort_customers) AS retention
FROM m JOIN co USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE_SQL = PRELUDE + _BUYERS + """
SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeaters,
       count(*) FILTER (WHERE n >= 2) / count(*) AS rate
FROM (SELECT customer_id, CAST(year(min(fecha_pedido)) AS INTEGER) AS first_year, count(*) AS n
      FROM buyers GROUP BY customer_id) GROUP BY first_year"""

BASKET_SIZE_DISTRIBUTION_SQL = PRELUDE + """
SELECT lines, count(*) AS orders, avg(CAST(revenue AS DOUBLE)) AS avg_revenue
FROM (SELECT order_id, count(*) AS lines, sum(monto_total) AS revenue FROM fact
      WHERE order_id IS NOT NULL GROUP BY order_id) GROUP BY lines"""

DISCOUNT_BAND_SUMMARY_SQL = PRELUDE + """
SELECT descuento, lines, units, gross_amount, revenue,
       CASE WHEN gross_amount <> 0 THEN 1.0 - CAST(revenue AS DOUBLE) / CAST(gross_amount AS DOUBLE) END
         AS effective_discount
FROM (SELECT descuento, count(*) AS lines, CAST(sum(cantidad) AS BIGINT) AS units,
             CAST(coalesce(sum(cantidad * precio_unitario), 0) AS DECIMAL(20,2)) AS gross_amount,
             CAST(coalesce(sum(monto_total), 0) AS DECIMAL(20,2)) AS revenue
      FROM fact GROUP BY descuento)"""

STOCK_COVERAGE_SQL = PRELUDE + """
SELECT p.product_id, p.stock_actual, CAST(coalesce(u.units, 0) AS BIGINT) AS units_28d,
       coalesce(u.units, 0) / 28.0 AS daily_rate,
       CASE WHEN coalesce(u.units, 0) <> 0 THEN p.stock_actual / (u.units / 28.0) END AS days_of_cover
FROM dim_products p
LEFT JOIN (SELECT product_key, sum(cantidad) AS units FROM fact
           WHERE date_key BETWEEN 20261103 AND 20261130 GROUP BY product_key) u
  ON p.product_id = u.product_key"""

WEEKDAY_SALES_PROFILE_SQL = PRELUDE + _LINES + f"""
SELECT num_dia_semana, any_value(nombre_dia) AS nombre_dia, count(*) AS lines, {_REV} AS revenue,
       count(DISTINCT date_key) AS selling_days,
       CAST({_REV} AS DOUBLE) / count(DISTINCT date_key) AS avg_daily_revenue
FROM lines WHERE date_key IS NOT NULL GROUP BY num_dia_semana"""

REVENUE_RUNNING_TOTAL_SQL = PRELUDE + _LINES + f"""
, mo AS (SELECT anio, num_mes, {_REV} AS revenue FROM lines WHERE date_key IS NOT NULL
         GROUP BY anio, num_mes)
SELECT a.anio, a.num_mes, a.revenue,
       CAST(sum(a.revenue) OVER (ORDER BY a.anio, a.num_mes) AS DECIMAL(20,2)) AS running_total,
       CASE WHEN p.revenue <> 0 THEN 100.0 * CAST(a.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
         AS mom_growth_pct
FROM mo a LEFT JOIN mo p
  ON p.anio * 12 + p.num_mes = a.anio * 12 + a.num_mes - 1"""

DAYS_BETWEEN_ORDERS_SQL = PRELUDE + _BUYERS + """
SELECT customer_id, count(*) AS order_days, avg(CAST(gap AS DOUBLE)) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_id, fecha_pedido - lag(fecha_pedido) OVER (PARTITION BY customer_id ORDER BY fecha_pedido) AS gap
      FROM (SELECT DISTINCT customer_id, fecha_pedido FROM buyers))
GROUP BY customer_id"""

PRODUCT_RANK_BY_MONTH_SQL = PRELUDE + _LINES + f"""
SELECT * FROM (
  SELECT anio, num_mes, product_key, revenue,
         CAST(dense_rank() OVER (PARTITION BY anio, num_mes ORDER BY revenue DESC) AS INTEGER) AS dense_rank
  FROM (SELECT anio, num_mes, product_key, {_REV} AS revenue FROM lines
        WHERE date_key IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2, 3))
WHERE dense_rank <= 5"""

CANCELLATION_RATE_BY_CHANNEL_SQL = PRELUDE + f"""
SELECT {_CANAL} AS canal, CAST(year(fecha_pedido) AS INTEGER) AS anio, count(*) AS orders,
       count(*) FILTER (WHERE estado_pedido = 'cancelado') AS cancelled,
       count(*) FILTER (WHERE estado_pedido = 'cancelado') / count(*) AS rate
FROM cur_orders GROUP BY 1, 2"""

PRODUCT_PAIR_AFFINITY_SQL = PRELUDE + """
, basket AS (SELECT DISTINCT order_id, product_id FROM cur_items
             WHERE product_id IS NOT NULL AND order_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
total AS (SELECT count(DISTINCT order_id) AS n_orders FROM basket)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) / any_value(na.n) AS confidence_ab,
       count(*) * any_value(total.n_orders) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id, total
GROUP BY a.product_id, b.product_id HAVING count(*) >= 20"""

# --- raw-feed audits ---------------------------------------------------------

EMAIL_CHECK_SQL = f"""
SELECT email, count(*) AS raw_rows,
       coalesce(regexp_matches(email, '{EMAIL_LENIENT}'), false) AS lenient_ok,
       coalesce(regexp_matches(email, '{EMAIL_STRICT}'), false) AS strict_ok
FROM landed_customers GROUP BY email"""

KEY_COUNTS_CUSTOMERS_SQL = """
SELECT customer_id, count(customer_id) AS key_rows, count(customer_id) = 1 AS es_unico
FROM landed_customers GROUP BY customer_id"""

KEY_COUNTS_PRODUCTS_SQL = """
SELECT product_id, count(product_id) AS key_rows, count(product_id) = 1 AS es_unico
FROM landed_products GROUP BY product_id"""


def _failures(feed: str, typed: str, cols: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{feed}' AS feed, '{n}' AS column_name, CAST(raw_{n} AS VARCHAR) AS value "
             f"FROM {typed} WHERE list_contains(bad_columns, '{n}')"
             for n, k in cols if k != "text"]
    return " UNION ALL ".join(parts)


CAST_FAILURES_REPORT_SQL = PRELUDE + f"""
SELECT feed, column_name, count(*) AS failures, count(DISTINCT value) AS distinct_values,
       min(value) AS example
FROM ({_failures('customers', 't_customers', CUSTOMER_COLS)} UNION ALL
      {_failures('products', 't_products', PRODUCT_COLS)} UNION ALL
      {_failures('orders', 't_orders', ORDER_COLS)} UNION ALL
      {_failures('order_items', 't_items', ITEM_COLS)})
GROUP BY feed, column_name"""

QUARANTINE_REPORT_SQL = PRELUDE + """
SELECT feed, reason, count(*) AS rejected_rows, count(DISTINCT k) AS distinct_keys FROM (
  SELECT 'customers' AS feed, unnest(reasons) AS reason, raw_customer_id AS k FROM chk_customers
  UNION ALL SELECT 'products', unnest(reasons), raw_product_id FROM chk_products
  UNION ALL SELECT 'orders', unnest(reasons), raw_order_id FROM chk_orders
  UNION ALL SELECT 'order_items', unnest(reasons), raw_order_item_id FROM chk_items)
GROUP BY feed, reason"""

CHANNEL_VALUE_PROFILE_SQL = f"""
SELECT canal_venta, count(*) AS raw_rows, {_CANAL} AS canal,
       coalesce({_CANAL} IN ('web', 'store', 'app'), false) AS known
FROM landed_orders GROUP BY canal_venta"""


def _profile(feed: str, table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values, "
        f"CAST(max(length(CASE WHEN typeof({c}) LIKE 'TIMESTAMP%' "
        f"THEN strftime(CAST({c} AS TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S') "
        f"ELSE CAST({c} AS VARCHAR) END)) AS INTEGER) AS max_chars FROM {table}"
        for c in cols)


COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _profile("customers", "landed_customers",
             C_COLS + ["telefono", "source_file", "landed_at"]),
    _profile("products", "landed_products", P_COLS + ["source_file", "landed_at"]),
    _profile("orders", "landed_orders", [n for n, _ in ORDER_COLS] + ["cupon", "source_file",
                                                                       "landed_at"]),
    _profile("order_items", "landed_order_items", I_COLS + ["source_file", "landed_at"]),
])

_ITEM_BUSINESS = ", ".join(I_COLS)

LANDED_FILE_SUMMARY_SQL = f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {_ITEM_BUSINESS} FROM landed_order_items x
                              WHERE x.source_file = t.source_file)) AS distinct_rows,
       count(*) FILTER (WHERE order_item_id IS NULL) AS null_keys,
       count(DISTINCT order_item_id) AS distinct_keys,
       min({_ts('audit_timestamp')}) AS min_audit, max({_ts('audit_timestamp')}) AS max_audit,
       starts_with(split_part(source_file, '/', -1), 'resend_') AS is_resend
FROM landed_order_items t GROUP BY source_file"""

DUPLICATE_LANDED_ROWS_SQL = f"""
SELECT {_ITEM_BUSINESS}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM landed_order_items GROUP BY ALL HAVING count(*) >= 2"""

INCREMENTAL_SCAN_SQL = """
SELECT * FROM landed_orders WHERE landed_at > TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

LATE_VERSION_REPORT_SQL = PRELUDE + """
, r AS (SELECT order_id, audit_timestamp, landed_at, source_file FROM t_orders
        WHERE order_id IS NOT NULL AND audit_timestamp IS NOT NULL)
SELECT order_id, audit_timestamp, landed_at, source_file, newest_seen,
       (epoch_us(newest_seen) - epoch_us(audit_timestamp)) / 3.6e9 AS lag_hours
FROM (
  SELECT r.order_id, r.audit_timestamp, r.landed_at, r.source_file,
         (SELECT max(x.audit_timestamp) FROM r x
           WHERE x.order_id = r.order_id AND x.landed_at < r.landed_at) AS newest_seen
  FROM r)
WHERE newest_seen > audit_timestamp"""

ORDERS_AS_OF_SQL = PRELUDE.replace(
    "FROM landed_orders", "FROM landed_orders WHERE landed_at <= TIMESTAMPTZ '2025-06-30 23:59:59+00'"
) + "SELECT * FROM cur_orders"

# --- histories ---------------------------------------------------------------


def _versions(src: str, key: str, cols: list[str]) -> str:
    rest = [c for c in cols if c not in (key, "audit_timestamp")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    return (f"SELECT {', '.join(cols)} FROM {src} WHERE audit_timestamp IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key}, audit_timestamp ORDER BY {order}) = 1")


_ATTRS = ["nombre", "apellido", "email", "ciudad", "pais", "fecha_registro", "segmento"]

CUSTOMER_HISTORY_SCD2_SQL = PRELUDE + f"""
, v AS ({_versions('(SELECT * FROM chk_customers WHERE len(reasons) = 0)', 'customer_id', C_COLS)}),
marked AS (
  SELECT *, lag(struct_pack({', '.join(_ATTRS)})) OVER (PARTITION BY customer_id ORDER BY audit_timestamp)
            AS prev
  FROM v),
opens AS (SELECT * FROM marked
          WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({', '.join(_ATTRS)}))
SELECT customer_id, {', '.join(_ATTRS)}, audit_timestamp AS valid_from,
       lead(audit_timestamp) OVER (PARTITION BY customer_id ORDER BY audit_timestamp) AS valid_to,
       valid_to IS NULL AS is_current
FROM opens"""

PRODUCT_PRICE_HISTORY_SQL = PRELUDE + f"""
, v AS ({_versions('(SELECT * FROM chk_products WHERE len(reasons) = 0)', 'product_id', P_COLS)}),
m AS (SELECT product_id, audit_timestamp AS changed_at, precio_unitario,
             lag(precio_unitario) OVER (PARTITION BY product_id ORDER BY audit_timestamp) AS previous_price,
             row_number() OVER (PARTITION BY product_id ORDER BY audit_timestamp) AS rn
      FROM v)
SELECT product_id, changed_at, precio_unitario, previous_price,
       100.0 * CAST(precio_unitario - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) AS change_pct
FROM m WHERE rn = 1 OR precio_unitario IS DISTINCT FROM previous_price"""

ORDER_STATUS_TRANSITIONS_SQL = PRELUDE + f"""
, v AS ({_versions('(SELECT * FROM chk_orders WHERE len(reasons) = 0)', 'order_id', O_COLS)}),
s AS (SELECT order_id, lag(estado_pedido) OVER w AS from_status, estado_pedido AS to_status,
             lag(audit_timestamp) OVER w AS prev_ts, audit_timestamp
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY audit_timestamp))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg((epoch_us(audit_timestamp) - epoch_us(prev_ts)) / 3.6e9) AS avg_hours
FROM s WHERE prev_ts IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status"""

STREAM_ORDER_STATUS_BY_DAY_SQL = PRELUDE + """
, ev AS (SELECT audit_timestamp AS event_time, estado_pedido, landed_at FROM t_orders
         WHERE order_id IS NOT NULL AND audit_timestamp IS NOT NULL),
pl AS (SELECT landed_at, max(event_time) AS mx FROM ev GROUP BY landed_at),
wm AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) - INTERVAL 2 DAY AS wm FROM pl)
SELECT CAST(event_time AS DATE) AS event_day, estado_pedido, count(*) AS versions
FROM ev JOIN wm USING (landed_at)
WHERE wm IS NULL OR CAST(CAST(event_time AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) > wm
GROUP BY 1, 2"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = PRELUDE.replace("WITH\n", "WITH RECURSIVE\n", 1) + """
, acc AS (SELECT customer_id, email, raw_telefono FROM chk_customers WHERE len(reasons) = 0),
links AS (
  SELECT DISTINCT customer_id, 'e:' || nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS l
  FROM acc
  UNION
  SELECT DISTINCT customer_id, 't:' || nullif(raw_telefono, '') FROM acc),
pairs AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM links a JOIN links b USING (l)
          WHERE a.l IS NOT NULL),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
comp AS (SELECT x AS customer_id, min(y) AS cluster_id FROM reach GROUP BY x)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
QUALIFY cluster_size >= 2"""

APPROX_DISTINCT_CUSTOMERS_DAILY_SQL = PRELUDE + """
SELECT fecha_pedido, count(DISTINCT customer_id) AS distinct_customers
FROM cur_orders WHERE fecha_pedido IS NOT NULL GROUP BY fecha_pedido"""

APPROX_TOP_PRODUCTS_SQL = PRELUDE + """
SELECT product_key, count(*) AS lines_estimate FROM fact WHERE product_key IS NOT NULL
GROUP BY product_key HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)"""

STREAM_ORDER_STATUS_DROPPED_SQL = PRELUDE + """
, ev AS (SELECT audit_timestamp AS event_time, landed_at FROM t_orders
         WHERE order_id IS NOT NULL AND audit_timestamp IS NOT NULL),
pl AS (SELECT landed_at, max(event_time) AS mx FROM ev GROUP BY landed_at),
wm AS (SELECT landed_at, max(mx) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) - INTERVAL 2 DAY AS wm FROM pl)
SELECT count(*) FILTER (WHERE wm IS NOT NULL
                          AND CAST(CAST(event_time AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) <= wm)
       AS dropped_late
FROM ev JOIN wm USING (landed_at)"""


# Every fact line with the last customer version and list price that began by the end of its order's day.
SALES_AS_SOLD_SQL = PRELUDE + f"""
, customer AS ({_versions('(SELECT * FROM chk_customers WHERE len(reasons) = 0)', 'customer_id', C_COLS)}),
product AS ({_versions('(SELECT * FROM chk_products WHERE len(reasons) = 0)', 'product_id', P_COLS)}),
sold AS (SELECT fact.*, fecha_pedido, CAST(fecha_pedido + INTERVAL 1 DAY AS TIMESTAMP) AS day_end
         FROM fact LEFT JOIN cur_orders USING (order_id))
SELECT order_item_id, order_id, s.fecha_pedido, customer_key, c.segmento, c.pais, product_key,
       s.precio_unitario, p.precio_unitario AS list_price, s.precio_unitario - p.precio_unitario AS price_gap
FROM sold s
ASOF LEFT JOIN customer c ON s.customer_key = c.customer_id AND s.day_end > c.audit_timestamp
ASOF LEFT JOIN product p ON s.product_key = p.product_id AND s.day_end > p.audit_timestamp"""

# The fact over rows landed before 2026 and over all rows, per order month.
RESTATED_SALES_SQL = f"""
WITH closed AS ({re.sub(r"FROM (landed_[a-z_]+)", r"FROM (SELECT * FROM \1 WHERE landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') \1",
                        FACT_SALES_SQL)}),
now AS ({FACT_SALES_SQL}),
lines AS (SELECT *, 0 AS n FROM closed UNION ALL SELECT *, 1 AS n FROM now)
SELECT date_key // 10000 AS anio, date_key // 100 % 100 AS num_mes,
       count(*) FILTER (n = 0) AS lines_closed, count(*) FILTER (n = 1) AS lines_now,
       coalesce(sum(cantidad) FILTER (n = 0), 0) AS units_closed, coalesce(sum(cantidad) FILTER (n = 1), 0) AS units_now,
       coalesce(sum(monto_total) FILTER (n = 0), 0) AS revenue_closed,
       coalesce(sum(monto_total) FILTER (n = 1), 0) AS revenue_now, revenue_now - revenue_closed AS restated
FROM lines GROUP BY ALL"""


def _change_log(feed: str, checked: str, key: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in ["audit_timestamp", *[c for c in cols if c not in (key, "audit_timestamp")]])
    return f"""
SELECT '{feed}' AS feed, batch, record_key,
       CASE WHEN before IS NULL THEN 'inserted' WHEN best > before THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT *, max(best) OVER (PARTITION BY record_key ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM (SELECT CAST(year(landed_at AT TIME ZONE 'UTC') AS INTEGER) AS batch, record_key, max(version) AS best
            FROM (SELECT landed_at, {key} AS record_key, dense_rank() OVER (PARTITION BY {key} ORDER BY {order}) AS version
                  FROM {checked} WHERE len(reasons) = 0)
            GROUP BY ALL))"""


# Each key's versions are numbered in the order in which they would win; a batch updates a key if it raises the highest number.
CURATED_CHANGE_LOG_SQL = PRELUDE + " UNION ALL ".join([
    _change_log("customers", "chk_customers", "customer_id", C_COLS),
    _change_log("products", "chk_products", "product_id", P_COLS),
    _change_log("orders", "chk_orders", "order_id", O_COLS),
    _change_log("order_items", "chk_items", "order_item_id", I_COLS)])

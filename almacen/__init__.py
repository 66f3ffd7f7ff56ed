"""almacen: a retail sales star schema built on Spark.

Raw landing feeds of customers, products, orders and order lines are
ingested incrementally, cast to fixed schemas, checked against the shop's
data-quality rules, merged so that the latest version of every record wins
(even when versions land late), and published as customer, product and
calendar dimensions with a line-level sales fact.  Reports, audits and
models are built on the same declarative DataFrame plans.
"""

__version__ = "0.1.0"

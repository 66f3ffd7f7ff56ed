"""Net amount of an order line.

The shop computes ``cantidad * precio_unitario * (1.00 - descuento)`` with a
floating-point ``1.00``, so the product is evaluated in double precision and
then rounded half up to cents.  The exact decimal evaluation is kept beside
it for reconciliation; the two can differ by one cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(10,2)"


def line_amount(qty: Column, price: Column, discount: Column, exact: bool = False) -> Column:
    q = F.coalesce(qty, F.lit(0))
    p = F.coalesce(price, F.lit(0))
    d = F.coalesce(discount, F.lit(0))
    if exact:
        gross = q.cast("decimal(10,0)") * p
        return F.round(gross * (F.lit(1).cast("decimal(3,2)") - d), 2).cast(AMOUNT_TYPE)
    return (q * p * (F.lit(1.0) - d)).cast(AMOUNT_TYPE)

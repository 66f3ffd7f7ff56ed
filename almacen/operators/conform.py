"""Cast raw rows to a fixed schema, flagging values that do not convert."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.functions.casts import CONVERTERS

#: Marks the columns that say, for the time of a conversion, which raw values are not NULL.
GIVEN_PREFIX = "given__"


@dataclass(frozen=True)
class Field:
    """A fixed-schema column: its name, its kind and the raw column it reads."""
    name: str
    kind: str  # int, bigint, decimal, date, timestamp, string
    source: str | None = None

    @property
    def raw(self) -> str:
        return self.source or self.name


def conform(df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = (),
            flag: str | None = "bad_columns") -> DataFrame:
    """Select ``fields`` converted to their kinds, in order.

    A raw value that is not NULL but converts to NULL is a conversion failure;
    the names of failing columns go into ``flag`` (schema order, empty array
    when none).  Columns missing from the raw table read as NULL, so older
    files landed before a column existed still conform.  ``keep`` passes raw
    columns through unchanged after the flag.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out, given = [], {}
    for f in fields:
        if f.raw in dtypes:
            conv = CONVERTERS[f.kind](F.col(f.raw), dtypes[f.raw])
            given[f.name] = F.col(f.raw).isNotNull().alias(GIVEN_PREFIX + f.name)
        else:
            conv = F.lit(None)
        out.append(conv.cast(_spark_type(f.kind)).alias(f.name))
    kept = [F.col(c) for c in keep]
    if not flag:
        return df.select(*out, *kept)
    # The flags read the converted columns, so every value is converted once.
    failed = names_where({name: F.col(GIVEN_PREFIX + name) & F.col(name).isNull() for name in given})
    return df.select(*out, *given.values(), *kept).select(*[f.name for f in fields], failed.alias(flag), *kept)


def names_where(conditions: dict[str, Column]) -> Column:
    """Array of the names whose condition is true, in the order given.

    No lambda takes part, so the conditions stay in generated code.  Names are
    only put together for a row with a true condition, and most have none.
    """
    none = F.array().cast("array<string>")
    if not conditions:
        return none
    names = F.array_remove(F.array(*[F.when(c, F.lit(name)).otherwise("") for name, c in conditions.items()]), "")
    return F.when(reduce(or_, conditions.values()), names).otherwise(none)


def _spark_type(kind: str) -> str:
    return {"decimal": "decimal(10,2)"}.get(kind, kind)

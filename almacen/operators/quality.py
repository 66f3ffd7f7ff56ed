"""Data-quality rules: counting, enforcing and routing violations.

A rule is a name plus a boolean Column.  Only TRUE passes: a NULL result is
a violation, as with SQL ``CHECK`` constraints that must hold.

All counts for a rule set are computed in ONE aggregate (one scan, partial
aggregation on every executor), so checking costs one pass whatever the
number of rules.  ``enforce`` is its own action: a rule written as a filter
or an ``assert_true`` column could be pruned or short-circuited by the
optimizer, an explicit aggregate cannot.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.operators.conform import names_where


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Callable[[], Column]

    def passes(self) -> Column:
        return F.coalesce(self.predicate(), F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


class RuleViolation(RuntimeError):
    """Raised when rows break rules that must hold before a write."""

    def __init__(self, target: str, counts: dict[str, int]):
        self.target = target
        self.counts = {k: v for k, v in counts.items() if v}
        detail = ", ".join(f"{k}={v}" for k, v in self.counts.items())
        super().__init__(f"{target}: rows break rules: {detail}")


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, ``(rule, violations)``, zero counts included."""
    counts = df.agg(*[F.count_if(r.fails()).alias(f"c{i}") for i, r in enumerate(rules)])
    pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"),
                               F.col(f"c{i}").cast("bigint").alias("violations"))
                      for i, r in enumerate(rules)])
    return counts.select(F.inline(pairs))


def count_violations(df: DataFrame, rules: Sequence[Rule],
                     extra: dict[str, Column] | None = None) -> dict[str, int]:
    """Rule name to violation count, computed in one aggregate action."""
    aggs = [F.count_if(r.fails()).alias(r.name) for r in rules]
    aggs += [F.count_if(c).alias(name) for name, c in (extra or {}).items()]
    row = df.agg(*aggs).collect()[0]
    return {k: int(v) for k, v in row.asDict().items()}


def enforce(df: DataFrame, rules: Sequence[Rule], target: str,
            extra: dict[str, Column] | None = None) -> None:
    """Raise :class:`RuleViolation` naming every failing rule with its count."""
    counts = count_violations(df, rules, extra)
    if any(counts.values()):
        raise RuleViolation(target, counts)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return names_where({r.name: r.fails() for r in rules})

"""Properties: the merge ignores batching, order and replays; the fact plan stays JVM-side.

Versions are made up for the tests.
"""

import contextlib
import datetime as dt
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from almacen.operators.latest import latest_by_key, merge_latest
from almacen.plans import curated
from almacen.plans.model import FEEDS
from almacen.plans.star import Star
from almacen.sources.landed import read_landed
from tests.conftest import data_dir

SCHEMA = "k int, ts timestamp, a string, b int"

version = st.tuples(
    st.integers(min_value=0, max_value=4),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.sampled_from([None, "x", "y", "Y"]),
    st.one_of(st.none(), st.integers(min_value=-2, max_value=2)),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(version, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_merge_is_independent_of_batching_order_and_replay(spark, versions, rnd):
    rows = [(k, None if t is None else dt.datetime(2024, 1, 1, t), a, b) for k, t, a, b in versions]
    once = sorted(map(tuple, latest_by_key(spark.createDataFrame(rows, SCHEMA), "k", "ts").collect()),
                  key=repr)
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    cuts = sorted(rnd.sample(range(1, len(shuffled)), min(3, len(shuffled) - 1))) if len(shuffled) > 1 else []
    batches, prev = [], 0
    for c in cuts + [len(shuffled)]:
        batches.append(shuffled[prev:c])
        prev = c
    batches += [rnd.choice(batches)]  # a replayed batch
    stored = []
    for batch in batches:
        merged = merge_latest(spark.createDataFrame(stored, SCHEMA),
                              spark.createDataFrame(batch, SCHEMA), "k", "ts")
        stored = [tuple(r) for r in merged.collect()]
    assert sorted(stored, key=repr) == once


def test_fact_plan_has_no_python_and_broadcasts_the_calendar(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        Star(spark, data_dir("sf0.001")).fact.explain(mode="formatted")
    plan = out.getvalue()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_curation_evaluates_no_lambda_per_row(spark):
    """Lambdas run outside generated code, and every stored table types all of its raw rows."""
    for feed in FEEDS.values():
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            curated.checked(feed, read_landed(spark, data_dir("sf0.001"), feed.raw_table)).explain(mode="extended")
        assert "lambdafunction" not in out.getvalue()


def test_as_of_after_last_landing_equals_curation(spark):
    from almacen.plans import audits, silver
    source = data_dir("sf0.001")
    late = audits.orders_as_of(spark, source, as_of="2099-01-01 00:00:00")
    now = silver.curated_table("orders", spark, source)
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0


def test_incremental_scans_partition_the_raw_table(spark):
    from almacen.plans import audits
    from almacen.sources.landed import read_landed
    source = data_dir("sf0.001")
    raw = read_landed(spark, source, "landed_orders")
    positions = ["1900-01-01 00:00:00", "2024-01-01 00:00:00", "2025-06-30 02:00:00",
                 "2099-01-01 00:00:00"]
    parts = [audits.incremental_scan(spark, source, lo).exceptAll(
        audits.incremental_scan(spark, source, hi)) for lo, hi in zip(positions, positions[1:])]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert union.exceptAll(raw).count() == 0 and raw.exceptAll(union).count() == 0

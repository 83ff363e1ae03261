"""Reusable operators on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

from nearscore.operators.keyed import newest_per_key, one_row_per_key


def test_dense_ids_follow_sort_order_across_partitions(spark):
    from nearscore.operators.dense_ids import with_dense_ids

    names = [f"name-{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(7)
    for partitions in (None, 5):
        got = sorted((r.id, r.name) for r in with_dense_ids(df, "name", "id", partitions).collect())
        assert got == list(enumerate(names))


def test_newest_per_key_ignores_arrival_order(spark):
    rows = [
        (1, "old", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)),
        (1, "late file, older snapshot", dt.date(2024, 12, 1), dt.datetime(2025, 3, 1)),
        (1, "new", dt.date(2025, 2, 1), dt.datetime(2025, 2, 2)),
        (2, "only", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)),
        (2, "only", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)),
    ]
    schema = "id long, v string, d date, t timestamp"
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, schema).repartition(3)
        got = sorted((r.id, r.v) for r in newest_per_key(df, ["id"], ["d", "t"]).collect())
        assert got == [(1, "new"), (2, "only")]


def test_one_row_per_key_keeps_values_exactly(spark):
    df = spark.createDataFrame([("a", -0.0, float("nan")), ("a", -0.0, float("nan")), ("b", 1.0, None)],
                               "k string, x double, y double")
    exact = {r.k: r for r in one_row_per_key(df, ["k"]).collect()}
    assert str(exact["a"].x) == "-0.0" and exact["b"].y is None
    assert one_row_per_key(df, ["k"], ["x", "y"]).count() == 2

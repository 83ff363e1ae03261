"""Tables bucketed by a key: joins without a shuffle, and what happens when they are written again."""

from __future__ import annotations

import pytest

from nearscore import schemas
from nearscore.plans.scoring import store_by_listing, stored_matrix
from nearscore.sources.store import TableStore


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_matrix_joins_without_a_shuffle(spark, tmp_path, no_broadcast):
    store = TableStore(spark, f"{tmp_path}/it's here")
    names = spark.createDataFrame([(k, f"home {k}") for k in range(200)], schemas.LISTING_NAMES)
    rows = [(k, "Vellmont", c, k * w) for k in range(150) for c, w in (("Pubs", 1), ("Shopping", 2))]
    store_by_listing(store, spark.createDataFrame(rows, schemas.LISTING_SCORES), names)
    found = stored_matrix(store, ("Pubs", "Shopping"))
    assert sorted(map(tuple, found.collect())) == [(k, f"home {k}", "Vellmont", k, 2 * k) for k in range(150)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_bucketed_table_is_replaced_whole_and_seen_by_other_sessions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = lambda ids: spark.createDataFrame([(k, None) for k in ids], schemas.LISTING_NAMES)
    read = lambda session: sorted(
        (r["listing_id"] for r in TableStore(session, str(tmp_path)).read_bucketed("names", schemas.LISTING_NAMES, "listing_id", 4).collect()),
        key=str,
    )
    store.replace_bucketed(table([1, 2, 2, None]), "names", "listing_id", 4)
    assert read(spark) == [1, 2, 2, None]
    store.replace_bucketed(table([3]), "names", "listing_id", 4)
    assert read(spark) == read(spark.newSession()) == [3]
    store.replace_bucketed(table([]), "names", "listing_id", 4)
    assert read(spark) == []
    with pytest.raises(ValueError, match="8 buckets"):
        store.read_bucketed("names", schemas.LISTING_NAMES, "listing_id", 8)

"""Monthly updates against full runs; keys of lines without ids."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from nearscore import schemas
from nearscore.plans import listings, scoring
from nearscore.plans.businesses import SCORING_FIELDS, distinct_businesses
from nearscore.sources.store import TableStore


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def score_files(store):
    table = store.spark.read.parquet(store.path(scoring.SCORES_TABLE))
    return {tuple(r) for r in table.select("p_category", "p_city", F.col("_metadata.file_path")).distinct().collect()}


def line(name, loaded=1, **fields):
    made = dict.fromkeys(schemas.LISTING_FILE_FIELDS) | {"name": name, "latitude": "1.5", "longitude": "2.5"} | fields
    return (*made.values(), "Corran", date(2026, 1, 1), datetime(2026, 1, loaded))


def test_lines_without_ids_keep_their_keys(spark):
    first = [line("a"), line("a"), line(""), line(None), line("a", room_type=""), line("b", id=" ")]
    further = [line("a", 2), line("c", 2), line("d", 2, id="17"), line("d", 2, id="x17"), line("e", 3, id="x17")]

    def keys(lines):
        frame = spark.createDataFrame(lines, schemas.LISTING_ROWS).repartition(3)
        return rows_of(listings.typed_listings(listings.with_listing_ids(frame)), "listing_id", "name", "loaded_at")

    alone, together = keys(first), keys([*further, *reversed(first)])
    assert len(alone) == len({k for k, *_ in alone}) == 6 and all(k < 0 for k, *_ in alone)
    assert set(alone) <= set(together) and len(together) == 11
    ids = [k for k, name, _ in together if name in ("d", "e")]
    assert len(set(ids)) == 2 and 17 in ids  # one listing keeps its text id in both files


def test_merges_keep_lines_without_ids_and_lines_that_come_later(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    lines = [line("a"), line("b"), line("c")]
    frame = lambda some: spark.createDataFrame(some, schemas.LISTING_ROWS)
    assert listings.merge_current_listings(store, frame(lines)).count() == 3
    assert listings.merge_current_listings(store, frame(lines)).count() == 3
    # The file is delivered again with a further line.
    assert listings.merge_current_listings(store, frame([*lines, line("late")])).count() == 4
    prepared = tmp_path / listings.MERGES
    assert not prepared.exists() or not any(prepared.iterdir())


def test_first_merges_do_not_join_the_lines_with_themselves(spark, tmp_path, monkeypatch):
    plans, upsert = [], listings.upsert_current
    explained = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(listings, "upsert_current", lambda store, rows: plans.append(explained(rows)) or upsert(store, rows))
    # Lines made up for the test: two are copies, and one belongs to no known file.
    lost = (*line("lost", id="3")[:-3], None, *line("lost")[-2:])
    lines = [line("a", id="1"), line("a", id="1"), line("b", id="2"), lost]
    for name, batches in (("once", [lines]), ("twice", [lines[:2], lines])):
        store = TableStore(spark, str(tmp_path / name))
        for batch in batches:
            table = listings.merge_current_listings(store, spark.createDataFrame(batch, schemas.LISTING_ROWS))
        assert rows_of(table, "listing_id", "name") == [(1, "a"), (2, "b")]
    assert ["Join" in plan for plan in plans] == [False, False, True]


def test_stored_lines_without_ids_are_not_searched_for_ids(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([line("a"), line("a"), line(None)], schemas.LISTING_ROWS).write.parquet(path)
    found = listings.with_listing_ids(spark.read.schema(schemas.LISTING_ROWS).parquet(path))
    assert len({r["id"] for r in found.collect()}) == 3
    assert "PushedFilters: [IsNotNull(id)]" in found._jdf.queryExecution().executedPlan().toString()

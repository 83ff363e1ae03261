"""Loads that set broken lines aside, on small files made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nearscore import schemas
from nearscore.plans import quarantine
from nearscore.plans.listings import LISTINGS_TABLE
from nearscore.sources.store import TableStore

PARTS = ["city", "src_date", "loaded_at"]


def test_broken_lines_are_set_aside_and_leave_when_their_file_is_mended(spark, tmp_path):
    good, bad, none = tmp_path / "good + é.csv", tmp_path / "bad.csv", tmp_path / "none.csv"
    good.write_text('price,id,name\n80,1,"a ""b"",\n\nc"\n,2,""\n', encoding="utf-8")
    bad.write_text("id,name,price\n3,broken\n3,broken\n4,Four,90,extra\n5,Five,", encoding="utf-8")
    none.write_text("id,name,price\n6\n", encoding="utf-8")
    business = tmp_path / "business.json"
    whole = ['{"business_id": "x", "categories": "Pubs", "stars": NaN}', ' {"business_id": "y", "stars": "many", "hours": {"Monday": "9:0-17:0"}} ']
    cut = ['{"business_id": "z", "name":', '{"business_id": "p"} {"business_id": "q"}', '{"business_id": "r"}, {}', '[{"business_id": "s"}]', "null", "7", '{"business_id": "t"}]']
    business.write_text("\n".join([*whole, "", *cut]), encoding="utf-8")
    day = dt.date(2026, 1, 1)
    delivered = [(str(f), c, day, dt.datetime(2026, 1, 2)) for f, c in ((good, "A"), (bad, "B"), (none, "C"))]
    manifest = spark.createDataFrame(delivered, "path string, src_city string, src_date date, loaded_at timestamp")
    store = TableStore(spark, str(tmp_path / "store"))

    def load(files):
        broken = quarantine.quarantined(quarantine.load_checked_files(store, files, str(business))).collect()
        listings = store.read(LISTINGS_TABLE, schemas.LISTINGS, PARTS).collect()
        counts = {r["path"].rsplit("/", 1)[-1]: (r["loaded"], r["broken"]) for r in quarantine.read_file_counts(store).collect()}
        return sorted((r["source"], r["file"], r["line"]) for r in broken), sorted((r["listing_id"], r["name"], r["price"]) for r in listings), counts

    of_businesses = [("business", "business.json", line) for line in cut]
    of_bad = [("listing", "bad.csv", line) for line in ("3,broken", "3,broken", "4,Four,90,extra")]
    intact = [(1, 'a "b",\n\nc', 80), (2, "", None), (5, "Five", None)]
    counts = {"good + é.csv": (2, 0), "bad.csv": (1, 3), "none.csv": (0, 1), "business.json": (2, 7)}
    assert load(manifest) == (sorted([*of_businesses, *of_bad, ("listing", "none.csv", "6")]), intact, counts)
    names = sorted(r["business_id"] for r in spark.read.parquet(store.path("businesses")).collect())
    assert names == ["x", "y"]

    # One file comes again, mended; another has lost its only intact line.
    none.write_text("id,name,price\n6,Six,60\n", encoding="utf-8")
    bad.write_text("id,name,price\n5,Five\n", encoding="utf-8")
    expected = sorted([*of_businesses, ("listing", "bad.csv", "5,Five")])
    counts |= {"bad.csv": (0, 1), "none.csv": (1, 0)}
    assert load(manifest.where("src_city <> 'A'")) == (expected, [*intact[:2], (6, "Six", 60)], counts)


def test_no_files_and_no_broken_lines(spark, tmp_path):
    business = tmp_path / "business.json"
    business.write_text("", encoding="utf-8")
    manifest = spark.createDataFrame([], "path string, src_city string, src_date date, loaded_at timestamp")
    store = TableStore(spark, str(tmp_path / "store"))
    assert quarantine.load_checked_files(store, manifest, str(business)).count() == 0


def test_a_checked_load_makes_its_manifest_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,One\n2\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("id,name\n3\n", encoding="utf-8")
    (tmp_path / "business.json").write_text("", encoding="utf-8")
    made = spark.sparkContext.accumulator(0)
    look = F.udf(lambda path: made.add(1) or path)
    delivered = [(str(tmp_path / f"{f}.csv"), f, dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)) for f in "ab"]
    manifest = spark.createDataFrame(delivered, "path string, src_city string, src_date date, loaded_at timestamp")
    store = TableStore(spark, str(tmp_path / "store"))
    broken = quarantine.load_checked_files(store, manifest.withColumn("path", look("path")), str(tmp_path / "business.json"))
    assert sorted(r["line"] for r in broken.collect()) == ["2", "3"]
    assert made.value == 2

"""Round trips through listing CSV and business JSON Lines, and partition
replacement in the table store."""

from __future__ import annotations

import math
import os
import tempfile
from nearscore.sources.store import TableStore


def _scratch():
    return tempfile.mkdtemp(prefix="nearscore-io-")


def test_partition_replace_leaves_other_partitions(spark):
    store = TableStore(spark, _scratch())
    schema = "listing_id long, city string, category string, score long"
    first = spark.createDataFrame(
        [(1, "A", "Pubs", 1), (2, "B", "Pubs", 2), (3, "", "Pubs", 3), (4, "007", "Pubs", 4)], schema)
    store.replace_partitions(first, "t", ["category", "city"])
    store.replace_partitions(spark.createDataFrame([(1, "A", "Pubs", 9)], schema), "t", ["category", "city"])
    store.replace_partitions(spark.createDataFrame([(1, "A", "Pubs", 9)], schema), "t", ["category", "city"])
    from nearscore.schemas import LISTING_SCORES

    got = sorted(map(tuple, store.read("t", LISTING_SCORES, ["category", "city"]).collect()), key=str)
    assert got == sorted([(1, "A", "Pubs", 9), (2, "B", "Pubs", 2), (3, "", "Pubs", 3), (4, "007", "Pubs", 4)], key=str)
    only_a = store.read("t", LISTING_SCORES, ["category", "city"], {"city": "A", "category": "Pubs"})
    assert [tuple(r) for r in only_a.collect()] == [(1, "A", "Pubs", 9)]


def test_listing_files_take_city_and_date_from_the_manifest(spark):
    from nearscore.plans.listings import load_listing_files, read_listings

    base = _scratch()
    header = "id,name,host_id,neighbourhood,latitude,longitude,room_type,price,minimum_nights,number_of_reviews,last_review\n"
    # Listing files made up for the test; the second one's name has a space.
    with open(os.path.join(base, "a.csv"), "w") as fh:
        fh.write(header + '1,"Loft, ""big""\nview",7,,47.1,-122.5,Private room,$85.00,1,3,\n2,b,7,,,,Hotel room,85.9,1,,\n')
    with open(os.path.join(base, "b c.csv"), "w") as fh:
        fh.write(header + "3,c,8,,10,20,Shared room, 40 ,1,2,2024-01-01\n")
    # A delivery with extra columns in another order.
    wide = os.path.join(base, "wide")
    os.makedirs(wide)
    with open(os.path.join(wide, "w.csv"), "w") as fh:
        fh.write("name,id,license,latitude,longitude,price,number_of_reviews\nwide one,9,L-1,1.5,2.5,$10.00,4\n")
    manifest = spark.createDataFrame(
        [(os.path.join(base, "a.csv"), "Port Alder", "2025-01-01"), (os.path.join(base, "b c.csv"), "Vellmont", "2025-02-01")],
        "path string, src_city string, src_date string",
    )
    store = TableStore(spark, os.path.join(base, "wh"))
    load_listing_files(store, manifest)
    got = sorted((r.listing_id, r.city, r.name, r.latitude, r.price, str(r.src_date)) for r in read_listings(store).collect())
    assert got == [
        (1, "Port Alder", 'Loft, "big"\nview', 47.1, None, "2025-01-01"),
        (2, "Port Alder", "b", None, 85, "2025-01-01"),
        (3, "Vellmont", "c", 10.0, 40, "2025-02-01"),
    ]
    load_listing_files(store, spark.createDataFrame(
        [(os.path.join(wide, "w.csv"), "Gilwes", "2025-03-01")], "path string, src_city string, src_date string"))
    wide_rows = [(r.listing_id, r.name, r.latitude, r.longitude, r.price) for r in read_listings(store, "Gilwes").collect()]
    assert wide_rows == [(9, "wide one", 1.5, 2.5, None)]


def test_listings_append_keeps_earlier_loads(spark):
    from nearscore.plans.listings import write_listings

    store = TableStore(spark, _scratch())
    schema = "listing_id long, name string, city string, latitude double, longitude double, price int, " \
        "number_of_reviews int, src_date date, loaded_at timestamp"
    rows = spark.createDataFrame([(1, "a", "X", None, None, None, None, None, None)], schema)
    write_listings(store, rows)
    write_listings(store, rows, append=True)
    assert write_listings(store, rows, append=True).count() == 3
    assert write_listings(store, rows).count() == 1


def test_city_reload_leaves_other_cities_untouched(spark, small_dir):
    from nearscore.plans.listings import LISTINGS_TABLE, city_listings, typed_listings, write_listings
    from nearscore.sources import inputs

    store = TableStore(spark, _scratch())
    rows = inputs.listing_rows(spark, small_dir)
    full = write_listings(store, typed_listings(rows)).count()
    table = store.path(LISTINGS_TABLE)
    before = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("p_city=")}
    city = "Vellmont"
    after_table = write_listings(store, city_listings(rows, city))
    after = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("p_city=")}
    assert after_table.count() == full
    assert after["p_city=" + city] != before["p_city=" + city]
    assert all(after[d] == files for d, files in before.items() if d != "p_city=" + city)


def test_warehouse_comes_from_the_session(spark):
    import pytest

    from nearscore.sources import store

    assert store.warehouse_root(spark).endswith("warehouse")

    class Settings:
        def __init__(self, values):
            self.values = values

        def get(self, key, default=None):
            return self.values.get(key, default)

    class Context:
        def getConf(self):
            return Settings({})

    class Session:
        def __init__(self, values):
            self.conf = Settings(values)
            self.sparkContext = Context()

    assert store.warehouse_root(Session({"spark.checkpoint.dir": "hdfs://shared/ck/"})) == "hdfs://shared/ck/nearscore-warehouse"
    with pytest.raises(ValueError):
        store.warehouse_root(Session({}))
    assert store.dataset_name("/data/sf1/") == store.dataset_name("/data/sf1")

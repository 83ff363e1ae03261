"""The refresh from delivered files, on two small files with different column orders."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from nearscore.plans.listings import load_deliveries
from nearscore.sources.store import TableStore


def test_a_load_makes_its_manifest_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,One\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("name,id\nTwo,2\n", encoding="utf-8")
    made = spark.sparkContext.accumulator(0)
    look = F.udf(lambda path: made.add(1) or path)
    delivered = [(str(tmp_path / f"{f}.csv"), f, dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)) for f in "ab"]
    manifest = spark.createDataFrame(delivered, "path string, src_city string, src_date date, loaded_at timestamp")
    _, table = load_deliveries(TableStore(spark, str(tmp_path / "store")), manifest.withColumn("path", look("path")))
    assert sorted((r["listing_id"], r["name"], r["city"]) for r in table.collect()) == [(1, "One", "a"), (2, "Two", "b")]
    assert made.value == 2

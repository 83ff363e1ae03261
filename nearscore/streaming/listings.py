"""Keep the current-listings table up to date as listing files arrive.

Listing files land in a folder as Parquet (one or more files per delivery,
every field as text, plus ``src_city``, ``src_date`` and ``loaded_at``).  A
file stream picks them up; every micro-batch is reduced to the newest line
per listing and merged into the stored table on ``listing_id``.

The merge keeps, for each listing, the line with the latest snapshot date and
then the latest load time, and rewrites only the cities a batch touches.
That rule does not depend on arrival order, so a late file cannot replace a
newer snapshot, and it is idempotent, so a micro-batch replayed after a
restart changes nothing.  The stream's
checkpoint records which files were processed, so a restart neither skips
nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearscore import schemas
from nearscore.plans.listings import read_current, typed_listings, upsert_current
from nearscore.sources.store import TableStore, ensure_checkpoint_dir


def run_listing_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every listing file in ``landing_dir`` that the checkpoint has
    not seen, then stop; returns the stored current-listings table.

    Run it again (on a schedule, or after a failure) to pick up new files.
    """
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(schemas.LISTING_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert_current(store, typed_listings(batch))
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(store)

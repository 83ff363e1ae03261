"""Answer search requests as they arrive on a stream.

Requests land in a folder as Parquet.  Each micro-batch is answered against
the precomputed rankings (a static table, joined to the stream) and appended
to the answers table, partitioned by request day.

Requests are answered exactly once without unbounded stream state and
without dropping late rows: a retried request is logged as an identical row,
so its copy has the same day.  Each micro-batch removes copies within itself
and then skips request ids already present in the answer partitions of its
own days (partition pruning keeps that check small).  A micro-batch replayed
after a restart finds its answers already written and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from nearscore import schemas
from nearscore.plans.search import answer_requests, distinct_requests
from nearscore.sources.store import TableStore, ensure_checkpoint_dir

ANSWERS_TABLE = "request_answers"
_STORED = StructType(schemas.REQUEST_ANSWERS.fields + [StructField("request_day", StringType())])


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("request_day", F.to_date("requested_at").cast("string"))


def append_answers(store: TableStore, requests: DataFrame, ranked: DataFrame) -> None:
    """Answer a batch of requests and append the answers not yet written."""
    reqs = _with_day(distinct_requests(requests))
    if store.exists(ANSWERS_TABLE):
        # The days of one batch are a handful of values: list them so the
        # read of earlier answers is pruned to those partitions.
        days = [r[0] for r in reqs.select("request_day").distinct().collect()]
        answered = store.read(ANSWERS_TABLE, _STORED, ["request_day"], {"request_day": days}).select(
            "request_id", "request_day"
        )
        reqs = reqs.join(answered, ["request_id", "request_day"], "left_anti")
    answers = _with_day(answer_requests(reqs.drop("request_day"), ranked))
    store.append(answers, ANSWERS_TABLE, ["request_day"])


def run_request_stream(
    spark: SparkSession,
    landing_dir: str,
    ranked: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer every request file in ``landing_dir`` not yet processed, then
    stop; returns the answers table."""
    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(schemas.SEARCH_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its days, then its answers): keep it.
        batch.persist()
        try:
            append_answers(store, batch, ranked)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_answers(store)


def read_answers(store: TableStore) -> DataFrame:
    return store.read(ANSWERS_TABLE, _STORED, ["request_day"]).select(
        *schemas.REQUEST_ANSWERS.fieldNames()
    )

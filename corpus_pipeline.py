"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, with all their columns, and its
result is stored before the next one reads it.  Rows are dropped by document id: rows that
share an id stay or go together, and rows with a null id always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored, tokenizer_text
from nearscore.llm.decontamination import contaminated
from nearscore.llm.packing import pack
from nearscore.llm.pii import redacted, train_judge
from nearscore.llm.quality import score_quality
from nearscore.llm.simhash import near_duplicates


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(stored(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _without(docs, score_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` follows."""
    clean = docs.withColumn("text", redacted(F.col("text"), train_judge(spark)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return pack(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

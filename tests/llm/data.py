"""Made-up rows that the tests share: odd texts, repeated rows and columns that clash."""

import os

from pyspark.sql import functions as F

WORDS = "the river runs past old stone mills and quiet fields where tall grass bends in wind".split()


def prose(seed, n):
    return " ".join(WORDS[(seed * 7 + k * k + k * seed) % len(WORDS)] + str((seed + k) % 13) for k in range(n))


ODD = [
    (1, prose(1, 60)),
    (2, None),
    (3, ""),
    (4, " \n\t  "),
    (5, "É  one\n\ntwo  don't 's '5 ..."),
    (6, "x" * 50_000),
    (7, prose(2, 20_000)),
    (8, prose(1, 60)),
    (8, prose(1, 60)),
    (None, "no id here"),
]


def odd_docs(spark):
    """Ten documents with nulls, ties and extra columns named like those of the results."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string").repartition(3)
    extra = ["score", "id", "part", "n", "start", "fingerprint", "component_id", "held_out", "spans", "ids", "row"]
    return docs.select("*", F.lit("a").alias("source"), *[F.lit("x").alias(c) for c in extra])


def no_docs(spark):
    return odd_docs(spark).where("false")


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()

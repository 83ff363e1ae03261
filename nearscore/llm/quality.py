"""Document quality: ridge regression on random Fourier features, then isotonic calibration.

Every text becomes a handful of statistics (word lengths, repetition, marks, letter case).
Cosines of random projections of these approximate a Gaussian kernel, so a linear fit in
them is a kernel fit.  Its normal equations are sums over rows: each task adds up its own,
Spark adds the tasks' sums, and the driver solves one small system however many rows there
are.  Isotonic regression on rows left out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import fold, read_table, stored, text_slices

FEATURES = 256
RIDGE = 1e-2
BANDWIDTH = 3.0
THRESHOLD = 0.3
FOLDS = 5
# The fold that is never learned from, and the one that only calibrates.
HELD_OUT, CALIBRATION = 0, 1
BINS = 1000
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" ", "line": b"\n", "stop": b".?", "loud": b"!", "pipe": b"|", "sign": b"#$%&*=<>{}[]_~^\\/@+", "comma": b",;:"}


def statistics(text: bytes) -> list[float]:
    """Statistics of a text; an empty one has zeros."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [bytes_of[list(kind)].sum() / len(words) for kind in _CLASSES.values()]
    kinds = len(set(words))
    follows = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return [
        np.log1p(len(words)), len(text) / len(words), kinds / len(words), np.log(kinds) / np.log(len(words) + 1), follows,
        *np.log1p(shares),
    ]


STATISTICS = 5 + len(_CLASSES)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` for every row of ``doc_id, text``; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text) for part in text_slices(batch["text"]) for text in part]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, stats array<double>")


class QualityModel:
    """Scores statistics between 0 and 1; higher means that the label is likelier."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, features: int, seed: int):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = random.normal(size=(len(mean), features)) / BANDWIDTH
        self.phases = random.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.edges, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.edges, self.levels)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step values nearest to the means ``y`` of ``n`` rows at ascending ``x``."""
    blocks: list[list[float]] = []
    for value in zip(x, y, n):
        blocks.append(list(value))
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (x1, y1, n1), (x2, y2, n2) = blocks[-2:]
            blocks[-2:] = [[(x1 * n1 + x2 * n2) / (n1 + n2), (y1 * n1 + y2 * n2) / (n1 + n2), n1 + n2]]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


def fit(rows: DataFrame, features: int = FEATURES, ridge: float = RIDGE, seed: int = 7) -> QualityModel:
    """Learn from ``stats, label, calibrate``: rows marked ``calibrate`` only set the calibration.

    All rows count.  Without labelled rows every text scores one half.
    """
    fitted = rows.where("label is not null and stats is not null")
    spread = fitted.select(F.posexplode("stats").alias("k", "x")).groupBy("k").agg(F.avg("x"), F.stddev_pop("x")).orderBy("k").collect()
    if not spread:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), features, seed)
    model = QualityModel(np.array([r[1] for r in spread]), np.array([r[2] or 1.0 for r in spread]), features, seed)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for frame in frames:
            if len(frame):
                z = model.features(np.stack(frame["stats"]))
                total += z.T @ np.column_stack([z, frame["label"]])
        yield pd.DataFrame({"k": np.arange(total.size), "x": total.ravel()})

    equations = (
        fitted.where("not calibrate").select("stats", F.col("label").cast("double")).mapInPandas(sums, "k int, x double")
        .groupBy("k").agg(F.sum("x").alias("x")).toPandas()
    )
    total = np.zeros((features + 1) * (features + 2))
    total[equations["k"]] = equations["x"]
    total = total.reshape(features + 1, features + 2)
    rows_seen = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows_seen / features * np.eye(features + 1), total[:, -1])

    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(stats)))

    scored = fitted.where("calibrate").select(F.pandas_udf(raw, "double")("stats").alias("x"), F.col("label").cast("double").alias("y"))
    bins = (
        scored.groupBy(F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "x")) * BINS).alias("bin"))
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").toPandas()
    )
    if len(bins):
        model.edges, model.levels = isotonic(bins["x"].to_numpy(), bins["y"].to_numpy(), bins["n"].to_numpy())
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``doc_id, text``.

    Learns from ``labels`` (``doc_id, quality``) of the documents outside the held-out fold,
    and from their texts alone.  Null and empty texts are scored like others, repeated rows
    each, and rows with a null id too; extra columns are ignored.
    """
    stats = stored(with_statistics(docs))
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = stats.join(known, "doc_id").withColumn("fold", fold("doc_id", FOLDS)).where(F.col("fold") != HELD_OUT)
    model = fit(stored(rows.select("stats", "label", (F.col("fold") == CALIBRATION).alias("calibrate"))))

    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype=float)

    scored = stats.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), F.pandas_udf(score, "double")("stats").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, as ``labels`` marks it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

"""Context-tree weighting over bytes: a language model that mixes contexts of all lengths.

The next byte is eight binary decisions, each with its own counts in every context of up
to ``DEPTH`` bytes before it.  In each context a Krichevsky-Trofimov estimate predicts the
decision from its counts, and is mixed with the prediction of longer contexts by how well
either would have coded the training text.

Spark counts all stretches of ``DEPTH + 1`` bytes, and every context they hold is part of the
tree.  Contexts that share their latest ``TOP + 1`` bytes are weighed together by one task.
Those of up to ``TOP`` bytes, at most 65,793 however large the corpus is, are weighed from
sums over the tasks.  The result is a table of the probability of each stretch's last byte.
A decision never seen in a context is predicted as in the longest context that has seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
TOP = 2
# Stretches that are weighed at once, if no more share their latest bytes.
TOGETHER = 1 << 18
END = b"\0"


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, each after ``DEPTH`` ends and before one, and where each begins."""
    data = np.frombuffer(b"".join([END * DEPTH + t + END for t in texts]), np.uint8)
    sizes = np.array([len(t) + DEPTH + 1 for t in texts], np.int64)
    return data, np.cumsum(sizes) - sizes


def stretches(texts: list[bytes]) -> np.ndarray:
    """Every stretch of ``DEPTH + 1`` bytes that ends in a byte of a text, or its end, as a number."""
    data, starts = padded(texts)
    keys = np.zeros(len(data), np.int64)
    for back in range(DEPTH + 1):
        keys[back:] |= data[: len(data) - back].astype(np.int64) << (8 * back)
    inside = np.ones(len(data), bool)
    for offset in range(DEPTH):
        inside[starts + offset] = False
    return keys[inside]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from 8 on."""
    x = x.astype(np.float64)
    small = x < 8
    product = np.ones_like(x)
    for step in range(8):
        product *= x + step
    shift = np.where(small, -np.log(product), 0.0)
    x = np.where(small, x + 8, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability of a sequence with these counts under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def kt_next(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def decision(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Which decision gives ``bit`` of each stretch's last byte, in its longest context, and whether it is a one.

    Without its lowest byte, the number stands for the same decision in a context a byte shorter.
    """
    context = (keys >> 8).byteswap().view(np.uint64) >> np.uint64(24)
    byte = keys & 255
    return ((1 << bit | byte >> (8 - bit)) << (8 * DEPTH)) | context.astype(np.int64), (byte >> (7 - bit) & 1).astype(bool)


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None, depths: int) -> tuple[list[tuple], tuple]:
    """Weigh ``nodes``, sorted decisions in contexts, and those in the contexts up to ``depths - 1`` bytes shorter.

    ``longer`` are the log probabilities that longer contexts give, None if there are none.
    Returns for each depth, shortest first, the place of each row, counts and the weight of
    stopping there; and the decisions another byte shorter, with counts and log probabilities.
    """
    levels, place = [], np.arange(len(nodes))
    for _ in range(depths):
        new = np.r_[True, nodes[1:] != nodes[:-1]]
        starts, place = np.flatnonzero(new), (np.cumsum(new) - 1)[place]
        nodes, zeros, ones = nodes[starts], np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
        own = kt_log(zeros, ones)
        if longer is None:
            longer, stop = own, np.ones_like(own)
        else:
            longer = np.logaddexp(own, np.add.reduceat(longer, starts)) - np.log(2)
            stop = np.exp(own - np.log(2) - longer)
        levels.append((place, zeros, ones, stop))
        nodes = nodes >> 8
    return levels[::-1], (nodes, zeros, ones, longer)


def mix(levels: list[tuple], mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add contexts to a mixture: the probability of a one so far, the weight left, and the longest context's own estimate."""
    for place, zeros, ones, stop in levels:
        seen, own = (zeros + ones > 0)[place], kt_next(zeros, ones)[place]
        stop = np.where(seen, stop[place], 0)
        mixed, left, last = mixed + left * stop * own, left * (1 - stop), np.where(seen, own, last)
    return mixed, left, last


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys and counts of a task, in parts that do not divide what shares its latest ``TOP + 1`` bytes."""
    table = [(np.asarray(b["key"]), np.asarray(b["n"])) for b in batches if b.num_rows]
    if table:
        keys, n = map(np.concatenate, zip(*table))
        latest = keys >> 8 & (1 << 8 * (TOP + 1)) - 1
        order = np.argsort(latest, kind="stable")
        keys, n, latest = keys[order], n[order], latest[order]
        cuts = np.unique(np.searchsorted(latest, latest[::TOGETHER]))
        yield from zip(np.split(keys, cuts[1:]), np.split(n, cuts[1:]))


def stretch_logs(counted: DataFrame) -> DataFrame:
    """``key, log``: the log10 probability of the last byte of each stretch after the others.

    ``counted`` holds ``key, n``, each key once; those to predict that do not occur in the
    training text have an ``n`` of 0.
    """
    dealt = counted.select("key", "n").repartition(F.shiftright("key", 8).bitwiseAND((1 << 8 * (TOP + 1)) - 1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in groups(batches):
            for bit in range(8):
                nodes, one = decision(keys, bit)
                order = np.argsort(nodes)
                n_sorted, one = n[order], one[order]
                _, (nodes, *columns) = weigh(nodes[order], n_sorted * ~one, n_sorted * one, None, DEPTH - TOP)
                starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(nodes[starts]), *(pa.array(np.add.reduceat(c, starts)) for c in columns)], ["node", "zeros", "ones", "longer"])

    top = dealt.mapInArrow(sums, "node long, zeros long, ones long, longer double").groupBy("node")
    top = top.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("longer").alias("longer")).toArrow().sort_by("node")
    known, *columns = (top[c].to_numpy() for c in ("node", "zeros", "ones", "longer"))
    start = np.zeros(len(known)), np.ones(len(known)), np.full(len(known), 0.5)
    above = mix(weigh(known, *columns, TOP + 1)[0], *start) if len(known) else start

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in groups(batches):
            logs = np.zeros(len(keys))
            for bit in range(8):
                nodes, one = decision(keys, bit)
                order = np.argsort(nodes)
                nodes, n_sorted, one = nodes[order], n[order], one[order]
                levels, _ = weigh(nodes, n_sorted * ~one, n_sorted * one, None, DEPTH - TOP)
                at = np.searchsorted(known, nodes >> 8 * (DEPTH - TOP))
                mixed, left, last = mix(levels, *(side[at] for side in above))
                ones = mixed + left * last
                logs[order] += np.log10(np.where(one, ones, 1 - ones))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(logs)], ["key", "log"])

    return dealt.mapInArrow(predict, "key long, log double")


class Lookup:
    """Numbers by key for whole arrays of keys; not a number for unknown ones."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            # Of keys that meet in a slot one stays; the others go to the next, smaller table.
            shift = 63 - len(keys).bit_length()
            slots = self.slots(keys, shift)
            own_keys, own_values = np.full(1 << (64 - shift), -1, np.int64), np.zeros(1 << (64 - shift))
            own_keys[slots] = keys
            stays = own_keys[slots] == keys
            own_values[slots[stays]] = values[stays]
            self.tables.append((shift, own_keys, own_values))
            keys, values = keys[~stays], values[~stays]

    @staticmethod
    def slots(keys: np.ndarray, shift: int) -> np.ndarray:
        # The shift takes part, so that keys that met in one table part in the next.
        return ((keys.view(np.uint64) ^ np.uint64(shift << 50)) * np.uint64(0x9E3779B97F4A7C15 + 2 * shift) >> np.uint64(shift)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        found, todo = np.full(len(keys), np.nan), slice(None)
        for shift, own_keys, own_values in self.tables:
            wanted = keys[todo]
            slots = self.slots(wanted, shift)
            found[todo] = np.where(own_keys[slots] == wanted, own_values[slots], np.nan)
            todo = np.flatnonzero(np.isnan(found))
        return found

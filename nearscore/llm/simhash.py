"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

A fingerprint has 64 bits, one from each bit's majority among the hashes of all word
shingles.  Two fingerprints that differ in at most three bits differ in at most one bit
of their first or of their second half, so each half is searched for that.

The anchors are the code words of the Hamming code over 31 bits of a half: every bit
pattern is at most one bit from an anchor (the covering radius).  Each fingerprint is
copied to all anchors within the radius plus that one bit, so of two linked fingerprints
both reach the anchor next to the first.  With 2^26 anchors per half, few unlike
fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored, text_slices
from nearscore.llm.components import components

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints at one anchor that a single task compares.
BLOCK = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, signed; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z.  Repeated shingles count
    each time.  A text of fewer words is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    hashed = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    # How often each byte value occurs at each of the eight places gives the count of every bit.
    places = np.frombuffer(hashed, np.uint8).reshape(-1, 8)
    values = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    if len(places) < 256:
        counts = np.unpackbits(places, axis=1).sum(axis=0, dtype=np.int64)
    else:
        counts = np.concatenate([np.bincount(places[:, k], minlength=256) @ values for k in range(8)])
    return int.from_bytes(np.packbits(counts * 2 > len(places)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row of ``doc_id, text``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for part in text_slices(batch["text"]) for text in part]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All code words within two bits of the 31-bit patterns ``half``, with the index of each one's pattern.

    A pattern is a code word if the numbers (from 1) of its set bits cancel under exclusive
    or.  What remains otherwise, ``r``, tells the one bit to flip, or the pairs: any two
    numbers whose exclusive or is ``r``.
    """
    half = half.astype(np.int64)
    rest = np.zeros_like(half)
    for bit in range(31):
        rest ^= np.where(half >> bit & 1, bit + 1, 0)
    flip = np.concatenate([[0], 1 << np.arange(31, dtype=np.int64)])
    first = np.arange(32)[None, :]
    second = first ^ rest[:, None]
    code = half[:, None] ^ flip[first] ^ flip[second]
    # Each pair once; a code word has no other within two bits.
    index, column = np.nonzero((first < second) | ((rest[:, None] == 0) & (first == 0)))
    return code[index, column], index


def connect(ids: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join all fingerprints reachable from each other, one less than there are in a component.

    Each fingerprint is compared only with those not reached yet, so a dense group takes few steps.
    """
    links = []
    prints = prints.view(np.uint64)  # bits of signed numbers would be counted without their sign
    while len(ids):
        reached = [(ids[0], prints[0])]
        ids, prints = ids[1:], prints[1:]
        while reached and len(ids):
            own, pattern = reached.pop()
            near = np.bitwise_count(prints ^ pattern) <= max_bits
            if near.any():
                links += [(int(own), int(x)) for x in ids[near]]
                reached += zip(ids[near], prints[near])
                ids, prints = ids[~near], prints[~near]
    return links


def fingerprint_links(classes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that join the distinct fingerprints of ``id, fingerprint`` within ``max_bits`` (at most 3).

    An anchor with more than ``block`` fingerprints is split: its blocks meet in pairs, each
    pair in a task of its own, so that every two fingerprints are still compared.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (np.asarray(batch[c]) for c in ("id", "fingerprint"))
            for half in range(2):
                code, index = anchors((prints >> (32 * half)) & 0x7FFFFFFF)
                columns = [code | half << 31, ids[index], prints[index]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "id", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((5, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = np.concatenate([kept, [np.asarray(c) for c in batch.columns]], axis=1)
            if not kept.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (kept[:3, 1:] != kept[:3, :-1]).any(axis=0)])
            ends = np.r_[starts[1:], kept.shape[1]]
            if batch is not None:  # the last group may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            links = [x for s, e in zip(starts, ends) if e > s + 1 for x in connect(kept[3, s:e], kept[4, s:e], max_bits)]
            kept = kept[:, ends[-1] :] if len(ends) else kept
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    blocks = F.ceil(F.col("n") / block)
    own, other = F.pmod(F.xxhash64("fingerprint"), blocks), F.col("other")
    return (
        classes.select("id", "fingerprint")
        .mapInArrow(spread, "anchor long, id long, fingerprint long")
        .withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("anchor", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), "id", "fingerprint")
        .repartition("anchor", "i", "j")
        .sortWithinPartitions("anchor", "i", "j")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest id that can be reached over fingerprints at most
    ``max_bits`` bits apart, the row's own included.  Null and empty texts have fingerprint 0,
    linked like any other.  A row with a null id links nothing; it gets the component of the
    rows with its fingerprint, or null.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(fingerprint_links(classes.where("id is not null"), max_bits))
    classes = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

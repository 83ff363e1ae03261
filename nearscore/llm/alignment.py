"""Alignment of two tokenizers: which tokens of one stand where tokens of the other do.

Byte offsets where tokens of both end cut a text into groups; the last tokens of a group are linked.

Most groups are one token on either side with the same bytes.  For those a table made
beforehand gives the token of B for each token of A, and a vector as long as A's vocabulary
counts them.  Only links of other groups are counted as pairs, by a shuffle.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, stored, text_slices, tokenizer_text
from nearscore.llm.context_tree import Lookup
from nearscore.llm.word_encoder import token_bytes, worker_encoder

SPACE = "▁"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_CUT = re.compile(r"(?<=\S) ")
# Words whose ids a task remembers.
KNOWN = 150_000
# Pairs whose counts go to all tasks, the most frequent ones; the others are joined.
FREQUENT_PAIRS = 1 << 18
# Distinct pairs that a task holds before it hands its counts on.
HELD = 1 << 20

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, pairs binary"


def words_of(text: str) -> list[str]:
    """A text cut at each space that follows other text; that space is left out."""
    words = text.split(" ")
    ends = {w[-1:] for w in words[:-1]}
    return _CUT.split(text) if "" in ends or any(map(str.isspace, ends)) else words


class PieceEncoder(dict):
    """Little-endian 32-bit ids of whole texts by a sentencepiece model, with each distinct word encoded once.

    The mapping holds the ids of known words.  When it is full it starts anew, and takes
    over earlier words that occur again.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model, self._earlier = SentencePieceProcessor(model_proto=model), {}
        self.pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("tokens of the model reach over spaces between words")

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.get(word)
        if ids is None:
            # The model puts a space before every text but an empty one.
            found = self._model.encode(word) if word else [self._model.piece_to_id(SPACE)]
            ids = struct.pack(f"<{len(found)}i", *found)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KNOWN:
            self._earlier = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, words_of(text)))

    def token_bytes(self) -> list[bytes]:
        """What each token stands for; control tokens for nothing."""
        unused = [self._model.is_control(k) or self._model.is_unknown(k) for k in range(len(self.pieces))]
        return [
            b"" if none else bytes.fromhex(byte[1]) if (byte := BYTE_PIECE.fullmatch(piece)) else piece.replace(SPACE, " ").encode()
            for piece, none in zip(self.pieces, unused)
        ]


class Vocabularies:
    """The bytes of all tokens of A (a tokenizer of the tokenizers library) and B (a sentencepiece model)."""

    def __init__(self, tokenizer_a: str, model_b: bytes):
        self.bytes_a = token_bytes(tokenizer_a)
        encoder = PieceEncoder(model_b)
        self.bytes_b = encoder.token_bytes()
        # Of two tokens of B with the same bytes the one that is no byte piece counts.
        order = sorted(range(len(self.bytes_b)), key=lambda k: BYTE_PIECE.fullmatch(encoder.pieces[k]) is None)
        by_bytes = {self.bytes_b[k]: k for k in order if self.bytes_b[k]}
        self.same = np.array([by_bytes.get(own, -1) for own in self.bytes_a], np.int64)


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, vocabularies: Vocabularies, tokenizer_a: str, model_b: bytes):
        self._known, self._a, self._b = vocabularies, worker_encoder(tokenizer_a), PieceEncoder(model_b)
        self._lengths_a, self._lengths_b = (np.array([len(x) for x in v]) for v in (vocabularies.bytes_a, vocabularies.bytes_b))
        # How the groups are written: each token inside a group, then as its last on either side.
        self._written = [b"%d%c" % (k, sign) for own, last in ((self._lengths_a, b"|"), (self._lengths_b, b";")) for k in range(len(own)) for sign in (b",", last)]

    def align(self, text: str) -> tuple[int, int, int, str, bytes, bytes]:
        """Numbers of tokens and groups, digest of the groups, links of same tokens and others."""
        known, whole = self._known, " " + text
        a, b = (np.frombuffer(ids, "<i4") for ids in (self._a.encode(whole), self._b.encode(text)))
        as_bytes = whole.encode()
        if not text or any(b"".join([of[k] for k in ids.tolist()]) != as_bytes for of, ids in ((known.bytes_a, a), (known.bytes_b, b))):
            return 0, 0, 0, "", b"", b""
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        meets = np.searchsorted(ends_b, ends_a)
        last_a, last_b = ends_b[meets] == ends_a, np.zeros(len(b), bool)
        last_b[meets[last_a]] = True
        cuts_a, cuts_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # Written in order: before a token of A stand all earlier groups of B, before one of B its own group of A too.
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.r_[0, cuts_b][np.cumsum(last_a) - last_a]] = 2 * a + last_a
        written[np.arange(len(b)) + cuts_a[np.cumsum(last_b) - last_b]] = 2 * (len(self._lengths_a) + b) + last_b
        groups = b"".join([self._written[k] for k in written.tolist()])[:-1]
        a_links, b_links = a[last_a], b[last_b]
        alike = known.same[a_links] == b_links
        pairs = a_links[~alike].astype("<i8") * len(self._lengths_b) + b_links[~alike]
        return len(a), len(b), len(cuts_a), hashlib.sha256(groups).hexdigest(), a_links[alike].tobytes(), pairs.tobytes()


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of successive stretches of ``values``."""
    ends = np.cumsum(sizes)
    running = np.r_[0, np.cumsum(values)]
    return running[ends] - running[ends - sizes]


def counted_links(aligned: DataFrame, size_a: int) -> DataFrame:
    """``pair, n``: how often tokens are linked; a token of A linked to its like has the pair ``-1 - id``."""

    def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike, pairs, n = np.zeros(size_a, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            alike += np.bincount(np.frombuffer(b"".join(batch["same"].to_pylist()), "<i4"), minlength=size_a)
            new, more = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<i8"), return_counts=True)
            pairs, where = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([n, more]), len(pairs)).astype(np.int64)
            if len(pairs) > HELD:
                yield rows(pairs, n)
                pairs, n = pairs[:0], n[:0]
        found = np.flatnonzero(alike)
        yield rows(-1 - found, alike[found])
        yield rows(pairs, n)

    return aligned.select("same", "pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, tokenizer_a: str, model_b: bytes) -> DataFrame:
    """Token and group counts of each row of ``doc_id, text``, and how common its links are among all rows.

    Each text is encoded with a space before it.  A null or empty text, and one whose bytes a
    tokenizer changes, has no tokens: its numbers are 0 and ``groups_sha256`` is empty.  Repeated
    rows, and rows with a null id, count and are returned each.  An empty table gives none.
    Extra columns are ignored.
    """
    vocabularies = Vocabularies(tokenizer_a, model_b)
    same, size_b = vocabularies.same, len(vocabularies.bytes_b)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(vocabularies, tokenizer_a, model_b), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"], 1 << 21):
                made = [aligner.align(text.decode()) for text in texts]
                ids = batch["doc_id"].slice(at, len(texts))
                at += len(texts)
                rows = pa.array(range(row, row := row + len(texts)), pa.int64())
                yield pa.RecordBatch.from_arrays([rows, ids, *map(pa.array, zip(*made))], [c.split()[0] for c in ALIGNED.split(", ")])

    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED))
    counts = stored(counted_links(aligned, len(same)))

    # Both vectors are as long as a vocabulary, whatever the corpus.
    alike, best = np.zeros(len(same), np.int64), np.zeros(size_b, np.int64)
    for row in counts.where("pair < 0").collect():
        alike[-1 - row["pair"]] = row["n"]
    others = counts.where("pair >= 0")
    for row in others.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("n")).collect():
        best[row["b"]] = row["n"]
    np.maximum.at(best, same[same >= 0], alike[same >= 0])
    frequent = others.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS).toArrow()
    known = Lookup(frequent["pair"].to_numpy(), frequent["n"].to_numpy().astype(np.float64))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, pairs = batch["same"].to_pylist(), batch["pairs"].to_pylist()
            n_links, n_pairs = (np.array([len(x) // width for x in column], np.int64) for column, width in ((links, 4), (pairs, 8)))
            links, pairs = np.frombuffer(b"".join(links), "<i4"), np.frombuffer(b"".join(pairs), "<i8")
            found = known.of(pairs)
            unknown = np.isnan(found)
            counted = np.where(unknown, 0, found).astype(np.int64)
            total = sums(alike[links], n_links) + sums(counted, n_pairs)
            n_best = sums(alike[links] == best[same[links]], n_links) + sums(~unknown & (counted == best[pairs % size_b]), n_pairs)
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sums(unknown, n_pairs))].astype(np.int32)), pa.array(pairs[unknown]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(n_best), pa.array(total), rare], [*kept, "n_best", "count_sum", "rare"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    rated = stored(aligned.mapInArrow(rate, ALIGNED.split(", same")[0] + ", n_best long, count_sum long, rare array<long>"))
    bests = docs.sparkSession.createDataFrame([(k, int(n)) for k, n in enumerate(best)], "b long, best long")
    pairs = others.withColumn("b", F.col("pair") % size_b).join(bests, "b").select("pair", "n", (F.col("n") == F.col("best")).cast("long").alias("is_best"))
    rare = rated.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(pairs, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.col("times") * F.col("is_best")).alias("more_best"))
    nothing = F.lit(0).cast("long")
    return rated.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),  # one link ends each group
        (F.col("n_best") + F.coalesce("more_best", nothing)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", nothing)).alias("count_sum"),
        "groups_sha256",
    )


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A byte-level and a piece tokenizer aligned over all ``documents``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return align_tokens(read_table(spark, data_dir, "documents"), tokenizer_text("byte_bpe_50k.json"), model)

"""Chat formatting: conversations as training text, with a mask over what the model should learn.

A conversation is rendered whole and encoded once, with the offsets of its tokens.  The
template's marks are tokens of their own, so no token reaches from a turn into a mark; the
tokens of a turn then follow by binary search among the offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearscore.llm.word_encoder import token_bytes, worker_encoder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What follows the first character of a control string, of this template or another's.
_REST = r"(?=\|\w+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>)"
_CONTROL = re.compile(r"([<\[]\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _REST)
_MARK = re.compile("(" + "|".join(map(re.escape, (TURN, TEXT, END))) + ")")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
FORMATTED = "text string, ids array<int>, learned array<boolean>"
READ = "conv_id long, text string, turns array<struct<role: string, text: string>>, learn array<string>"
# Characters or tokens of conversations that a task works on together.
AT_ONCE = 1 << 20


def escape(text: str) -> str:
    """Put a backslash into every control string, also into one that already has some."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the turns to learn from lie in its UTF-8 bytes."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        parts += [head, body, END]
        start = at + len(head.encode())
        at = start + len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((start, at))
        at += len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]


class ChatTokenizer:
    """A byte-level tokenizer with the template's marks as further tokens.

    Tokens are whole bytes, so their lengths alone say where each lies in a text.
    """

    def __init__(self, tokenizer: str):
        self._bytes = token_bytes(tokenizer)
        self._marks = {mark: (len(self._bytes) + k).to_bytes(4, "little") for k, mark in enumerate((TURN, TEXT, END))}
        self._bytes += [mark.encode() for mark in self._marks]
        self._lengths = np.array([len(b) for b in self._bytes], np.int64)
        self._encoder = worker_encoder(tokenizer)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a rendered conversation, and the byte at which each begins."""
        parts = _MARK.split(text)
        encoded = [self._marks[part] if k % 2 else self._encoder.encode(part) for k, part in enumerate(parts)]
        ids = np.frombuffer(b"".join(encoded), "<i4")
        lengths = self._lengths[ids]
        return ids, np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self._bytes[k] for k in ids.tolist()]).decode("utf-8", "replace")


def learned_tokens(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the sorted spans."""
    mask = np.zeros(len(starts), bool)
    for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
        mask[first:last] = True
    return mask


def lists(rows: list, values: pa.Array) -> pa.ListArray:
    """One list for each of ``rows``, as long as it, of successive ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)


def in_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Successive rows in parts that add up to about ``AT_ONCE``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE, prepend=0))
    for start, stop in zip([0, *cuts], [*cuts, len(sizes)]):
        if stop > start:
            yield slice(start, stop)


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, text, ids, learned`` for each conversation of ``conv_id, turn, role, text``.

    Turns are in order of ``turn``; rows that tie, or repeat, all stay, by role and text.  Null
    turns come first; null roles and texts are empty.  Rows with a null ``conv_id`` are one
    conversation.  Extra columns are ignored.  A conversation is one training example, so
    its rows meet in one task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChatTokenizer(tokenizer)
        for batch in batches:
            for part in in_slices(np.asarray(batch["chars"])):
                own = batch.slice(part.start, part.stop - part.start)
                turns = own["turns"].flatten()
                turns = list(zip(turns.field("role").to_pylist(), turns.field("text").to_pylist()))
                texts, ids, learned, at = [], [], [], 0
                for n in own["turns"].value_lengths().to_pylist():
                    text, spans = render(turns[at : at + n])
                    at += n
                    found, starts = encoder.encode(text)
                    texts.append(text)
                    ids.append(found)
                    learned.append(learned_tokens(starts, spans))
                columns = [own["conv_id"], pa.array(texts), *(lists(x, pa.array(np.concatenate(x))) for x in (ids, learned))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "text", "ids", "learned"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col("conv_id").cast("long")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("long").alias("chars")
    )
    return grouped.mapInArrow(encode, f"conv_id long, {FORMATTED}")


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, text, turns, learn``: formatted conversations with their turns and the texts to learn.

    The turns come from the formatted text, what to learn from the masked tokens.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = ChatTokenizer(tokenizer)
        for batch in batches:
            sizes = np.asarray(batch["ids"].value_lengths())
            for part in in_slices(sizes):
                own = batch.slice(part.start, part.stop - part.start)
                turns = [parse(text) for text in own["text"].to_pylist()]
                ids, learned = (np.asarray(own[c].flatten()) for c in ("ids", "learned"))
                learn, at = [], 0
                for n in sizes[part].tolist():
                    edges = np.flatnonzero(np.diff(np.r_[False, learned[at : at + n], False]))
                    learn.append([unescape(decoder.decode(ids[at + a : at + b])) for a, b in edges.reshape(-1, 2)])
                    at += n
                roles, texts = (pa.array([t[k] for own_turns in turns for t in own_turns], pa.string()) for k in (0, 1))
                columns = [
                    own["conv_id"], own["text"], lists(turns, pa.StructArray.from_arrays([roles, texts], ["role", "text"])),
                    lists(learn, pa.array([t for own_texts in learn for t in own_texts], pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "text", "turns", "learn"])

    return formatted.select("conv_id", "text", "ids", "learned").mapInArrow(read, READ)


def conversation_digests(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what came back."""
    back = read_back(format_conversations(rows, tokenizer), tokenizer)
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learn = F.concat_ws("", "learn")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learn).cast("long").alias("loss_chars"),
        F.sha2(learn, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

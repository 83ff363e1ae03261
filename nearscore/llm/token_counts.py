"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into leaves of a few words each, at places where no token can
span the cut.  Two binary trees over the leaves hold sums: characters, to find the leaf at
a position, and tokens.  An edit re-encodes the leaves that it touches, with the characters
next to it, and updates the sums above them; the root is the new count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearscore.llm.common import read_table, tokenizer_text
from nearscore.llm.word_encoder import worker_encoder

LEAF_WORDS = 16
# A cut is safe before a space that follows other text.
_LEAF = re.compile(r"(?<=\S)(?= )")
STATE = "chars array<int>, tokens array<int>"
Edit = tuple[int, int, str]


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """A heap of sums: the root at 1, the children of node k at 2k and 2k + 1, the leaves last."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * size, np.int32)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size].reshape(-1, 2).sum(axis=1)
        size //= 2
    return tree


def leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds the character at ``position``, and where the leaf starts."""
    node, start = 1, 0
    while node < len(chars) // 2:
        node *= 2
        if position >= start + chars[node]:
            start += int(chars[node])
            node += 1
    return node - len(chars) // 2, start


def set_leaf(tree: np.ndarray, leaf: int, value: int) -> None:
    node = leaf + len(tree) // 2
    change = value - tree[node]
    while change and node:
        tree[node] += change
        node //= 2


def build(text: str, count: Callable[[str], int]) -> tuple[np.ndarray, np.ndarray]:
    """The trees of characters and of tokens of a text."""
    words = _LEAF.split(text)
    leaves = ["".join(words[k : k + LEAF_WORDS]) for k in range(0, len(words), LEAF_WORDS)]
    return sum_tree(np.array([len(x) for x in leaves])), sum_tree(np.array([count(x) for x in leaves]))


def apply_edits(text: str, chars: np.ndarray, tokens: np.ndarray, edits: Sequence[Edit], count: Callable[[str], int]) -> tuple[str, int]:
    """Apply edits (start, end, replacement), ascending and apart, to a text and its trees.

    Returns the new text and how many characters were encoded again.
    """
    regions: list[list] = []
    for edit in edits:
        # The characters next to the edit keep their leaves' outer cuts as they are.
        first, start = leaf_at(chars, max(edit[0] - 1, 0))
        last, last_start = leaf_at(chars, min(edit[1], max(len(text) - 1, 0)))
        end = last_start + int(chars[last + len(chars) // 2])
        if regions and first <= regions[-1][1]:
            regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(end, regions[-1][3])
            regions[-1][4].append(edit)
        else:
            regions.append([first, last, start, end, [edit]])
    out, at, encoded = [], 0, 0
    for first, last, start, end, inside in regions:
        part, place = [], start
        for edit_start, edit_end, replacement in inside:
            part += [text[place:edit_start], replacement]
            place = edit_end
        changed = "".join(part) + text[place:end]
        out += [text[at:start], changed]
        at = end
        encoded += len(changed)
        for leaf in range(first, last + 1):
            set_leaf(chars, leaf, len(changed) if leaf == first else 0)
            set_leaf(tokens, leaf, count(changed) if leaf == first else 0)
    return "".join(out) + text[at:], encoded


def with_trees(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "trees") -> DataFrame:
    """``docs`` with its trees in the column ``into``, to be kept with the text.

    A null text counts as empty and has no tokens.
    """

    def trees(texts: pd.Series) -> pd.DataFrame:
        encoder = worker_encoder(tokenizer)
        found = [build(t or "", lambda x: len(encoder.encode(x)) // 4) for t in texts]
        return pd.DataFrame(found, columns=["chars", "tokens"])

    return docs.select("*", F.pandas_udf(trees, STATE)(text).alias(into))


def edited(text: Column, trees: Column, edits: Column, tokenizer: str) -> Column:
    """The state of a text after ``edits``: its text, trees, token count and the characters encoded again.

    ``edits`` is a list of (start, end, replacement), ascending and apart, in characters of
    the text before them; null means none.
    """

    def update(texts: pd.Series, states: pd.DataFrame, lists: pd.Series) -> pd.DataFrame:
        encoder, rows = worker_encoder(tokenizer), []
        for t, chars, tokens, changes in zip(texts, states["chars"], states["tokens"], lists):
            chars, tokens = np.array(chars), np.array(tokens)
            changes = [] if changes is None else [(c["start"], c["end"], c["replacement"]) for c in changes]
            new, encoded = apply_edits(t or "", chars, tokens, changes, lambda x: len(encoder.encode(x)) // 4)
            rows.append((new, chars, tokens, int(tokens[1]), encoded))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "n_tokens", "encoded_chars"])

    return F.pandas_udf(update, f"text string, {STATE}, n_tokens long, encoded_chars long")(text, trees, edits)


def counts_with_edits(text: Column, find_edits: Callable[[str], Sequence[Edit]], tokenizer: str) -> Column:
    """Token counts of a text before and after the edits that ``find_edits`` returns for it.

    For texts whose trees are not kept: trees and edits take one pass, in one Python worker
    with one encoder.  A null text counts as empty.
    """

    def count(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = worker_encoder(tokenizer), []
        for t in texts:
            t = t or ""
            chars, tokens = build(t, lambda x: len(encoder.encode(x)) // 4)
            before, edits = int(tokens[1]), find_edits(t)
            _, encoded = apply_edits(t, chars, tokens, edits, lambda x: len(encoder.encode(x)) // 4)
            rows.append((before, len(edits), int(tokens[1]), encoded))
        return pd.DataFrame(rows, columns=["tokens_before", "n_edits", "n_tokens", "encoded_chars"])

    return F.pandas_udf(count, "tokens_before long, n_edits int, n_tokens long, encoded_chars long")(text)


_CONTACT = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|\+?[0-9](?:[ ().-]{0,2}[0-9]){6,}")


def contact_edits(text: str) -> list[Edit]:
    """Edits that replace mail addresses and long numbers by a placeholder."""
    return [(m.start(), m.end(), "[removed]") for m in _CONTACT.finditer(text)]


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its contact data are masked."""
    docs = read_table(spark, data_dir, "documents")
    counts = counts_with_edits(F.col("text"), contact_edits, tokenizer_text("byte_bpe_50k.json"))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    return docs.select("doc_id", n_chars, counts.alias("counts")).select(
        "doc_id", "counts.tokens_before", "counts.n_edits", "counts.n_tokens", "n_chars", "counts.encoded_chars"
    )

"""Token ids of whole texts, with each distinct stretch of text encoded once.

A byte-pair tokenizer never merges across the start of a space that follows other
text, so a text can be cut there, and the ids of its pieces joined.  Words repeat, so
most pieces are already known; only new ones reach the tokenizer.
"""

from __future__ import annotations

import json
import re
import sys
import threading
import time

# A plain piece: at most one space, Latin letters, and ASCII marks other than apostrophes.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Seconds after which an encoder without work forgets what it knows.
IDLE = 5
_CUT = re.compile(r"(?<=\S)(?= )")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(tokenizer: str) -> list[bytes]:
    """What each token of a byte-level tokenizer stands for, by id."""
    described, letters = json.loads(tokenizer), byte_letters()
    vocabulary = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        found[k] = bytes([letters[c] for c in token])
    return found


class WordEncoder(dict):
    """Encodes texts to little-endian 32-bit ids, equal to those of the whole text.

    For tokenizers of the tokenizers library that split words from spaces or join at most
    one space to the word after it, which holds for byte-level and word-end vocabularies.
    Control strings in a text are ordinary text.

    The mapping itself holds the ids of known pieces.  After ``known`` pieces it starts
    anew; of the earlier ones, those that occur again are taken over.
    """

    def __init__(self, tokenizer: str, known: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._limit = known
        self._used = False
        self._earlier: dict[str, bytes] = {}
        self._bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        # How the vocabulary spells a letter and a space, asked from the tokenizer itself.
        letters = [c for c in map(chr, range(65, 256)) if _PLAIN.fullmatch(c) and c.isalpha()]
        spelling = {c: self._spell(c) for c in letters}
        self._spelling = str.maketrans(spelling | {" ": self._spell(" a").removesuffix(spelling["a"])})

    def _spell(self, text: str) -> str:
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(s for s, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, piece: str) -> bytes:
        ids = self._earlier.get(piece)
        if ids is None:
            plain = _PLAIN.fullmatch(piece)
            if plain and not plain[2]:
                ids = b"".join([self._bytes[t.id] for t in self._model.tokenize(piece.translate(self._spelling))])
            elif plain:
                ids = self[plain[1]] + self[plain[2]]
            else:
                # A single line break between two words stands alone.
                line, _, rest = piece.partition("\n")
                if line.strip() and rest and not (line[-1].isspace() or rest[0].isspace()):
                    return self[line] + self["\n"] + self[rest]
                ids = b"".join([self._bytes[i] for i in self._tokenizer.encode(piece, add_special_tokens=False).ids])
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        self._used = True
        if not text:
            return b""
        if len(self) > self._limit:
            self._earlier = dict(self)
            self.clear()
        pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else _CUT.split(text)
        # A space after white space may belong to it: such texts are cut with more care.
        if " " in pieces or any(map(str.isspace, {p[-1:] for p in pieces[:-1]})):
            pieces = _CUT.split(text)
        return b"".join(map(self.__getitem__, pieces))


    def forget_when_idle(self) -> None:
        """Drop the known pieces once no text has come for ``IDLE`` seconds."""
        while self._used:
            self._used = False
            time.sleep(IDLE)
        self.clear()
        self._earlier = {}


def worker_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process.

    A worker keeps it for the tasks that follow.  Its known pieces take up to some hundred
    megabytes, which other stages need: an encoder without work forgets them.
    """
    encoders = vars(sys).setdefault("_nearscore_encoders", {})
    encoder, watch = encoders.get(tokenizer, (None, None))
    if encoder is None:
        encoders.clear()
        encoder = WordEncoder(tokenizer)
    if watch is None or not watch.is_alive():
        encoder._used = True
        watch = threading.Thread(target=encoder.forget_when_idle, daemon=True)
        watch.start()
    encoders[tokenizer] = encoder, watch
    return encoder

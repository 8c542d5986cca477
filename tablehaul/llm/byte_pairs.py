"""Byte-pair encoding without merging, and decoding by offsets.

A tokenizer applies its merges in order until none fits. The same tokens come
out of a search: two tokens may stand side by side if no merge would ever join
bytes across their border, and a sequence of tokens in which all neighbours may
do so is the one that merging gives. So the encoder takes the longest token at each place, found for
all places by one pass of an Aho-Corasick automaton, checks it against the token
before it, and falls back to shorter ones; places from which no way leads on
are never tried again, so the time is linear in the text. Borders once checked are kept in
a table, and so are the ids of words.

Decoding looks up where each token's bytes lie in one long string of all tokens
and gathers them for a whole batch at once.

Nulls and odd input: a null or empty text has no tokens. Texts are taken whole,
whatever their length, and so are runs of letters without a blank. The text of a special token
becomes that token, as the tokenizer does by default. Repeated rows give
repeated results, an empty table none. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import small_batches

#: How a text falls into words before any merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that some Unicode versions take for letters or numbers and others do not, with the planes that grow most.
UNSETTLED = regex.compile(r"[\u0530-\u0590\u0870-\u08ff\u0c50-\u0c5f\u0cd0-\u0cdf\u2070-\u209f\ua7c0-\uab6f\U00010000-\U0010ffff]")
KNOWN_WORDS = 400_000
KNOWN_BORDERS = 2_000_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if visible in Latin-1, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens with their bytes, the merges that made them, and the automaton that finds them."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick

        file = json.loads(tokenizer_json)
        letters, ids = byte_letters(), file["model"]["vocab"]
        self.text = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(pairs):
            self.rank.setdefault((ids[left], ids[right]), rank)
            self.parts.setdefault(ids[left + right], (ids[left], ids[right]))
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.borders: dict[tuple[int, int], bool] = {}
        self.edges = {i: (self._edge(i, 1), self._edge(i, 0)) for i in self.text}
        whole = {b: i for i, b in self.text.items() if i not in self.parts or self._survives(i)}
        self.finder = ahocorasick.Automaton()
        for token, i in whole.items():  # backwards, so that what ends at a place in the automaton begins there in the text
            self.finder.add_word(token[::-1].decode("latin-1"), i)
        self.finder.make_automaton()
        self.shorter = {i: next((whole[b[:n]] for n in range(len(b) - 1, 0, -1) if b[:n] in whole), None) for b, i in whole.items()}
        self._lay_out()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at a token's right (1) or left (0) end while merging builds it, with the merge that uses it up."""
        out, until = [(token, float("inf"))], float("inf")
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def _joined(self, left: int, right: int, before: float) -> bool:
        """Whether merging joins bytes across the border of two tokens by a merge earlier than ``before``.

        Of equal merges the leftmost is done first, so one inside the left token wins and one inside the right token loses.
        """
        for a, a_until in self.edges[left][0]:
            for b, b_until in self.edges[right][1]:
                merge = self.rank.get((a, b), before)
                if merge < before and merge < a_until and merge <= b_until:
                    return True
        return False

    def _survives(self, token: int) -> bool:
        """Whether merging a token's own bytes gives the token."""
        return not self._joined(*self.parts[token], self.rank[self.parts[token]])

    def compatible(self, left: int, right: int) -> bool:
        known = self.borders.get((left, right))
        if known is None:
            if len(self.borders) >= KNOWN_BORDERS:
                self.borders.clear()
            known = self.borders[left, right] = not self._joined(left, right, float("inf"))
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The ids that merging gives for one word."""
        n = len(word)
        longest: list[int | None] = [None] * n
        for end, token in self.finder.iter(word[::-1].decode("latin-1")):
            if longest[n - 1 - end] is None:  # the longest one is reported first
                longest[n - 1 - end] = token
        out: list[int] = []
        place, token = 0, longest[0] if n else None
        dead = bytearray(n + 1)
        while place < n:
            while token is not None:
                if not dead[place + len(self.text[token])] and (not out or self.compatible(out[-1], token)):
                    break
                token = self.shorter[token]
            if token is not None:
                out.append(token)
                place += len(self.text[token])
                token = longest[place] if place < n else None
            elif out:  # nothing leads on from here: give up the last token for a shorter one
                dead[place] = 1
                last = out.pop()
                place -= len(self.text[last])
                token = self.shorter[last]
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return out

    def _lay_out(self) -> None:
        texts = self.text | {i: t.encode() for t, i in self.special.items()}
        sizes = np.zeros(max(texts) + 1, np.int64)
        for i, b in texts.items():
            sizes[i] = len(b)
        self.sizes, self.offsets = sizes, np.cumsum(sizes) - sizes
        self.all_text = np.frombuffer(b"".join(texts[i] for i in sorted(texts)), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        sizes = self.sizes[ids]
        starts = np.cumsum(sizes) - sizes
        return self.all_text[np.arange(int(sizes.sum())) + np.repeat(self.offsets[ids] - starts, sizes)]


class TextEncoder:
    """Token ids of whole texts as little-endian bytes, remembering those of words."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.vocabulary = Vocabulary(tokenizer_json)
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        special = "|".join(map(regex.escape, sorted(self.vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.known: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        if UNSETTLED.search(text):
            words = [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        else:
            words = SPLIT.findall(text)
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, set(words)
        for word in new:
            self.known[word] = np.array(self.vocabulary.encode_word(word.encode()), "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if self.special is None:
            return self._plain(text)
        ids, parts = self.vocabulary.special, self.special.split(text)
        return b"".join(ids[p].to_bytes(4, "little") if k % 2 else self._plain(p) for k, p in enumerate(parts))


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of its ids and of the text decoded from them."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        for batch in small_batches(batches, 1, 2_000_000):
            texts = batch.column(1).to_pylist()
            ids = [encoder.encode(t or "") for t in texts]
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            together = np.frombuffer(b"".join(ids), "<u4")
            decoded = encoder.vocabulary.decode(together).tobytes()
            ends = np.concatenate([[0], np.cumsum(encoder.vocabulary.sizes[together])])[np.cumsum(counts)].tolist()
            back = [decoded[a:b].decode("utf-8", "replace").encode() for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(b).hexdigest() for b in back], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, RESULT)

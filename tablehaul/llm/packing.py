"""Packing documents into token sequences with certified bin counts.

Documents become token ids and are cut into pieces no longer than a sequence.
Pieces are dealt to partitions of bounded size; each packs its own by best-fit
decreasing. Dual-feasible functions give a lower bound on the sequences that
any packing of the same pieces needs. A partition that meets its bound is
certified and settled. One with a gap keeps its full sequences and exchanges
the rest with the other such partitions, which then pack again.

Nulls and odd input: a null or empty text is the end token alone; a piece of
full length is a sequence of its own; repeated rows are packed separately; an
empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import small_batches
from tablehaul.sinks.storage import cut_lineage

CAPACITY = 2048
END_ID = 0
PARTITION_PIECES = 20_000
ROUNDS = 4
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, remembering those of words.

    The tokenizer lower-cases and splits at white space before anything else,
    so a text's ids are its words' ids in a row, and a batch of texts needs each
    of its different words once. Punctuation behind a letter or digit is a token
    run of its own, so ``word.`` is put together from ``word`` and ``.`` and fewer
    different words need the tokenizer. Letters that change their number when
    composed or lower-cased are left to it, and so is the case of a word that has
    any. When the memory is full, it keeps the words of the batch at hand.
    """

    #: Letters of which each stays one letter whatever the tokenizer does to them.
    LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
    PLAIN, ENDING = re.compile(f"[{LETTER}]+"), re.compile(f"[{LETTER}0-9]")

    def __init__(self, tokenizer_json: str, most: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.most, self.known = Tokenizer.from_str(tokenizer_json), most, {"": b""}
        self.bare = Tokenizer.from_str(tokenizer_json)  # for words that are in lower case and composed already
        self.bare.normalizer = normalizers.Sequence([])

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian bytes."""
        return self.encode_all(pa.array([text]))[0].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; a null text has none."""
        whole = texts.take(pa.array(np.arange(len(texts))))  # the kernels below misread slices of an array
        split = pc.ascii_split_whitespace(pc.fill_null(whole.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        # Where "<|" is, upper case may tell a special token from plain text.
        different = [w.lower() if w.isascii() and "<|" not in w else w for w in words.dictionary.to_numpy(zero_copy_only=False)]
        new = set(different).difference(self.known)
        if len(self.known) + 2 * len(new) > self.most:
            self.known = {"": b""} | {w: self.known[w] for w in different if w in self.known}
        if new:
            self._learn(new)
        found = list(map(self.known.__getitem__, different))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = words.indices.to_numpy(zero_copy_only=False)
        counts = sizes[at]
        shift = (np.cumsum(sizes) - sizes)[at] - (np.cumsum(counts) - counts)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(shift, counts) + np.arange(counts.sum())]
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[ends], prepend=0)

    def _learn(self, new: set[str]) -> None:
        ended = [(w, s) for w in new if (s := w.rstrip(punctuation)) != w and self.ENDING.fullmatch(s[-1:]) and "<|" not in w]
        whole = new.difference(w for w, _ in ended)
        whole = whole.union((s for _, s in ended), (w[len(s) :] for w, s in ended)).difference(self.known)
        plain = list(filter(self.PLAIN.fullmatch, whole))
        if plain:  # each is one word to the tokenizer, which takes them faster as one text
            together = self.bare.encode(" ".join(map(str.lower, plain)), add_special_tokens=False)
            ids, sizes = np.array(together.ids, "<u4").tobytes(), np.bincount(together.word_ids, minlength=len(plain))
            ends = (4 * np.cumsum(sizes)).tolist()
            self.known.update(zip(plain, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        others = list(whole.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = struct.pack(f"<{len(found)}I", *found.ids)
        for word, stem in ended:
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's tokens, ending in ``end_id``, cut into pieces of at most ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = zlib.crc32(vocabulary.value.encode())
        encoder = _encoders.setdefault(number, _encoders.get(number) or WordEncoder(vocabulary.value))
        for batch in small_batches(batches, 1):
            rows = []
            every, sizes = encoder.encode_all(batch.column(1))
            ends = np.cumsum(sizes)
            for doc_id, first, last in zip(batch.column(0).to_pylist(), (ends - sizes).tolist(), ends.tolist(), strict=True):
                ids = every[first:last].tobytes() + end
                n = len(ids) // 4
                for piece, start in enumerate(range(0, n, capacity)):
                    part = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's bin and offset, and each bin's free room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    with_room: defaultdict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin with r free exists
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            b, room = len(free), capacity
            free.append(capacity)
        bins[k], offsets[k] = b, capacity - room
        free[b] = room - length
        with_room[room - length].append(b)
        rooms |= 1 << (room - length)
    return bins, offsets, np.array(free, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat: the best of two families of dual-feasible functions."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(counts @ size) // capacity)
    for cut in range(1, capacity // 2 + 1):  # large items count as a whole bin, those below the cut as nothing
        value = np.where(size > capacity - cut, capacity, np.where(size >= cut, size, 0))
        best = max(best, -(-int(counts @ value) // capacity))
    for k in range(1, 20):  # sizes rounded down to multiples of 1 / k, exact ones kept
        exact = (k + 1) * size % capacity == 0
        value = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def _settle(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Pack one partition and mark what need not be exchanged."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("uid", ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        certified = last or len(free) == least_bins(lengths, capacity)
        first = (turn << 56) + (int(key[0]) << 24)
        return rows.assign(sequence_id=first + bins, offset=offsets, settled=certified | (free[bins] == 0))

    return settle


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """The pieces with sequence_id and offset, gapless from 0 in each sequence.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``.
    """
    columns = pieces.columns
    pieces = cut_lineage(pieces.withColumn("uid", F.monotonically_increasing_id()))
    packed = [
        pieces.where(F.col("length") == capacity)
        .withColumns({"sequence_id": -1 - F.col("uid"), "offset": F.lit(0).cast("long")})
    ]
    open_ = pieces.where(F.col("length") < capacity)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    for turn in range(rounds):
        left = open_.count()
        if not left:
            break
        parts = -(-left // partition_pieces)
        last = parts == 1 or turn == rounds - 1

        part = F.pmod(F.xxhash64("uid", F.lit(turn)), F.lit(parts)).alias("part")
        tried = cut_lineage(open_.groupBy(part).applyInPandas(_settle(capacity, turn, last), f"{schema}, sequence_id long, offset long, settled boolean"))
        packed.append(tried.where("settled").drop("settled"))
        open_ = tried.where("not settled").select(pieces.columns)
        if last:
            break
    out = packed[0]
    for more in packed[1:]:
        out = out.union(more)
    return out.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """All documents as pieces placed in token sequences of at most ``capacity``."""
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity)

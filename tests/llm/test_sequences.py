"""Periodic runs, conversation repair and byte-pair encoding, against brute force and the tokenizer library.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablehaul.llm import byte_pairs, nearest, packing, periodic_runs, suffix_tree, turn_repair

PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["a", "T", "The", "é", "İstanbul", "İ.", "T̈", "̈", ".", ",", "  ", " ", "\n", "\t", "日本", "🙂", "\xa0", "<|endoftext|>", "'s", "1", "²", "ΑΣ", "Å", "ẞ", "ing", "--", "x,"]


def _texts(n: int) -> list[str]:
    r = random.Random(5)

    def letter() -> str:
        return chr(r.choice([r.randrange(1, 0xD800), r.randrange(0xE000, 0x110000)]))

    return ["".join(r.choice(PIECES) if r.random() < 0.85 else letter() for _ in range(r.randrange(30))) for _ in range(n)]


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _slow_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    out, n = [], len(words)
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            part = words[i : i + length]
            if j > i and length >= max(least, 2 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                out.append((i, length, period))
            i = max(j, i + 1)
    return sorted(out)


def test_runs_equal_a_plain_search():
    r = random.Random(3)
    for _ in range(1500):
        words = [r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(90))]
        if len(words) > 10:
            period, start = r.randrange(1, len(words) // 2 + 1), r.randrange(len(words) - 1)
            for i in range(start + period, r.randrange(start, len(words))):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(np.array([*words, 99], np.uint64), len(words)) == _slow_runs(words)


def test_collapsed_texts_and_odd_rows(spark):
    loop = "one two three " * 5 + "end"
    long = " ".join(f"w{k}" for k in range(30_000))
    rows = [(1, loop), (1, loop), (2, None), (3, " \n"), (None, "a b"), (4, f"{long} {long} stop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("x"))
    found = periodic_runs.collapse_runs(docs).collect()
    assert [r["collapsed"] for r in found if r["doc_id"] == 1] == ["one two three end"] * 2
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in found} == {1: [(0, 15, 3)], 2: [], 3: [], None: [], 4: [(0, 60_000, 30_000)]}
    assert next(r["collapsed"] for r in found if r["doc_id"] == 4) == f"{long} stop"
    first = periodic_runs.describe_runs(docs.where("doc_id = 1")).first()
    assert first["exponent_milli"] == 5000 and first["runs_sha256"] == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert periodic_runs.describe_runs(docs.limit(0)).count() == 0


def test_pair_encoding_equals_merging_and_decodes_back(spark):
    texts = [*_texts(1500), "a" * 50_000, "ab" * 20_000, " " * 9_000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    tokenizer = _tokenizer(PAIRS)
    for row in byte_pairs.token_digests(docs, PAIRS).collect():
        ids = tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        wanted = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
        assert tuple(row)[1:] == wanted, texts[row["doc_id"]]
    assert byte_pairs.token_digests(docs.limit(0), PAIRS).count() == 0


def test_every_token_is_its_own_encoding():
    with open(PAIRS, encoding="utf-8") as file:
        vocabulary = byte_pairs.Vocabulary(file.read())
    assert all(vocabulary.encode_word(text) == [i] for i, text in vocabulary.text.items())


def test_packed_ids_equal_the_tokenizers():
    tokenizer = _tokenizer(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read(), most=500)
    for text in [*_texts(4000), "İstanbul. Straße, ΟΔΟΣ"]:
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_a_batch_of_texts_has_the_tokenizers_ids_and_learns_each_word_once():
    tokenizer = _tokenizer(WORDS)
    with open(WORDS, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = [None, *_texts(4000), "wort***", "wort.*** <|endoftext|>*", "<|EndOfText|>"]
    ids, sizes = encoder.encode_all(pa.array(texts))
    wanted = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == list(map(len, wanted)) and ids.tolist() == [i for found in wanted for i in found]

    learned, learn = [], encoder._learn
    encoder._learn = lambda new: (learned.append(new), learn(new))
    encoder.encode_all(pa.array(["Harbour*** harbour", "harbour HARBOUR***"]))
    assert learned == [{"harbour", "harbour***"}]


def _slow_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the cheapest repair, by trying ways in order of cost and then of their edits."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, edits, k, last, lines = heapq.heappop(waiting)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(turns) and last in ("", "a"):
            return cost, edits, list(lines)
        for role in set(follows[last]) & set(names):
            heapq.heappush(waiting, (cost + 2, edits + "I", k, role, (*lines, f"{names[role]}:")))
        if k == len(turns):
            continue
        role, text = turns[k]
        heapq.heappush(waiting, (cost + 3, edits + "D", k + 1, last, lines))
        if not text.strip() or turns[k] in turns[:k]:
            continue
        extra = text.strip()[-1] not in ".!?"
        if role[:1] in set(follows[last]):
            heapq.heappush(waiting, (cost + extra, edits + "K", k + 1, role[:1], (*lines, f"{role}:{text}")))
        for new in set(follows[last]) & set(names):
            heapq.heappush(waiting, (cost + extra + 2, edits + "R", k + 1, new, (*lines, f"{names[new]}:{text}")))
    raise AssertionError


def test_repairs_are_the_cheapest(spark):
    r = random.Random(8)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "Cut of", " ", "", "Why?\n", "So.", "Go on."]
    talks = {k: [(r.choice(roles), r.choice(texts)) for _ in range(r.randrange(1, 12))] for k in range(400)}
    rows = [(k, 10 * n, role, text) for k, turns in talks.items() for n, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("kind", F.lit(5))
    found = {row["conv_id"]: row for row in turn_repair.repair_conversations(frame).collect()}
    assert len(found) == len(talks)
    for k, turns in talks.items():
        cost, edits, lines = _slow_repair(turns)
        assert (found[k]["cost"], found[k]["audit"]) == (cost, edits), turns
        assert found[k]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert found[k]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert found[k]["gaps"] == 9 * (len(turns) - 1)


def test_long_null_and_missing_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(5001)]
    rows += [(None, None, None, None), (2, None, "user", "Hi."), (2, None, "user", "Hi."), (2, 3, "assistant", "Ho.")]
    frame = spark.createDataFrame(rows, schema)
    found = {r["conv_id"]: r for r in turn_repair.repair_conversations(frame, spark.createDataFrame([(1,), (2,), (7,), (None,)], "conv_id long")).collect()}
    assert found[1]["audit"] == "K" * 5001 + "I" and found[1]["cost"] == 2
    assert (found[2]["audit"], found[2]["duplicate"], found[2]["gaps"]) == ("KDK", 1, 0)
    assert (found[None]["audit"], found[None]["blank"]) == ("D", 1)
    assert tuple(found[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair_conversations(frame.limit(0)).count() == 0


def test_repeated_ids_do_not_crowd_out_neighbours(spark):
    rng = np.random.default_rng(1)
    rows = [(0, [1.0, 0.0, 0.0])] + [(1, [1.0, 0.001 * k, 0.0]) for k in range(12)]
    rows += [(k, [1.0, 0.1 * k, float(rng.random())]) for k in range(2, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] and len({r["id"] for r in found}) == 5


def test_equal_rows_score_like_one(spark):
    r = random.Random(2)
    texts = [" ".join(r.choice("red blue green grey pink".split()) for _ in range(40)) + f" tail{k}" for k in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(3, texts[3])] * 5, "doc_id long, text string").coalesce(1)
    marked = docs.withColumn("held_out", F.lit(False))
    model = suffix_tree.fit_language_model(marked)
    for share in (suffix_tree.COMMON_SHARE, 1.0):  # runs are looked up in a small corpus and joined in a large one
        before, suffix_tree.COMMON_SHARE = suffix_tree.COMMON_SHARE, share
        try:
            rows = suffix_tree.score_texts(marked, model).where("doc_id = 3").collect()
        finally:
            suffix_tree.COMMON_SHARE = before
        assert len(rows) == 6 and len({(x["n_known"], round(x["score"], 6)) for x in rows}) == 1
        assert all(x["n_known"] <= x["n_tokens"] == 42 and x["score"] < 0 for x in rows)

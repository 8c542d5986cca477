"""Operators that relate documents to one another, against brute force on small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablehaul.llm import mixing, nearest, packing, simhash, span_dedup
from tablehaul.operators import components

DOCS = "doc_id long, text string, source string"


def _groups(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    while True:
        before = low[:]
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(2)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    links += [tuple(map(int, rng.integers(200, 300, 2))) for _ in range(70)]
    frame = spark.createDataFrame(links, "a long, b long")
    roots = {r["node"]: r["root"] for r in components.component_roots(frame).collect()}
    assert [roots.get(k, k) for k in range(300)] == _groups(300, links)
    assert components.component_roots(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [8_192, 16])
def test_tiles_lose_no_link(spark, block):
    rng = np.random.default_rng(4)
    bits = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 150)] + [0]
    for k in range(250):
        start = bits[int(rng.integers(len(bits)))] if k % 2 else 0
        flip = int(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 63, rng.integers(1, 4)).astype(np.uint64)))
        bits.append(start ^ flip)
    bits = sorted(set(bits))
    near = [(a, b) for a in range(len(bits)) for b in range(a) if ((bits[a] ^ bits[b]) & (2**64 - 1)).bit_count() <= 2]
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = [(bits.index(r["a"]), bits.index(r["b"])) for r in simhash.near_links(frame, block=block).collect()]
    assert _groups(len(bits), found) == _groups(len(bits), near)


def test_near_duplicates_and_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(400))
    rows = [(5, text, "a"), (3, text + " more", "a"), (9, "other words here now", "a"), (8, None, "a"), (4, " \n", None), (4, " \n", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("extra"))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[8]["fingerprint"] == "0" * 16 and found[8]["component_id"] == found[4]["component_id"] == 4
    assert found[9]["component_id"] == 9
    close = (simhash.fingerprint(text) ^ simhash.fingerprint(text + " more")).bit_count() <= 2
    assert found[5]["component_id"] == (3 if close else 5)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and 8 not in {r["doc_id"] for r in kept.collect()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_under_repeated_and_missing_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(50)) for name in ("red", "blue", "green")]
    rows = [(1, texts[0], "a"), (5, texts[0], "a"), (5, texts[1], "a"), (7, texts[1], None), (7, texts[1], None)]
    rows += [(None, texts[2], "a"), (None, texts[2], "a"), (None, texts[0], "a"), (9, None, "b"), (9, None, "b")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS).withColumn("doc_key", F.lit("x")))
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, texts[0]), (5, texts[1]), (None, texts[2]), (9, None)], key=str)


def test_later_passages_go_and_the_rest_stays(spark):
    passage = "Here begins a passage of many words that two texts have. It goes on for a while longer. And it ends at last here."
    rows = [
        (1, f"One starts so. {passage} One ends so.", "a"),
        (2, f"Two starts another way!\n{passage}\nTwo goes on.  Really.", "a"),
        (3, "Short. Short. Yes. Yes.", "a"),
        (4, None, "a"), (5, "", "a"), (6, f"One starts so. {passage} One ends so.", "a"),
    ]
    docs = spark.createDataFrame(rows + rows[2:3], DOCS).withColumn("removed", F.lit(7))
    out = span_dedup.remove_repeated_passages(docs)
    texts = {r["doc_id"]: r["text"] for r in out.collect()}
    assert out.columns == docs.columns and out.count() == 7
    assert texts == {1: rows[0][1], 2: "Two starts another way!\nTwo goes on.  Really.", 3: rows[2][1], 4: None, 5: "", 6: ""}
    assert span_dedup.remove_repeated_passages(docs.limit(0)).count() == 0
    for text in (rows[0][1], rows[1][1], "...?!\n\n a. b", "no end"):
        assert "".join(span_dedup.sentences(text)) == text


def test_targets_stop_at_three_times_a_source():
    got = mixing.targets({"a": 10, "b": 100, "c": 890, None: 0}, {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0})
    assert got["a"] == 30 and got["b"] == 300 and abs(got["c"] - 670) < 1e-9 and got[None] == 0


def test_flight_keeps_totals_and_chances():
    rng = np.random.default_rng(1)
    size, p = rng.integers(1, 500, 60), rng.random(60)
    taken = np.zeros(60)
    for seed in range(600):
        out = mixing.cube_flight(p, size, np.random.default_rng(seed), 2)
        assert abs(out @ size - p @ size) < 1e-3 and abs(out.sum() - p.sum()) < 1e-6
        assert ((out > 0) & (out < 1)).sum() <= 2
        taken += out
    assert np.abs(taken / 600 - p).max() < 0.1


def test_mix_meets_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 40)
    rng = np.random.default_rng(6)
    rows = [(k, " ".join(["w"] * int(rng.integers(0, 60))), ("a", "b", "c", None)[int(rng.integers(4))]) for k in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (1, rows[1][1], rows[1][2])], DOCS).withColumn("size", F.lit("x"))
    mixed = mixing.mix(docs)
    totals = mixed.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert mixed.count() == 802 and len(totals) == 4
    assert all(abs(r["taken"] - r["target"]) < 10 for r in totals)
    again = mixing.mix(docs.repartition(7)).select("doc_id", "copies")
    assert mixed.select("doc_id", "copies").exceptAll(again).count() == 0
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_tokens_survive_packing(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = ["Hello  world\nagain", None, "", "caf\u00e9 \u0301x\u00a0y\tz " * 40, "a b c " * 30, "\u2028 don't\r\nstop 123"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS).withColumn("offset", F.lit(1))
    packed = packing.pack_documents(docs, file, capacity=64).toPandas()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = packed[packed["doc_id"] == k].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[:-1] == 64).all()
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 64
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_bins_never_beat_the_bound_and_exchange_closes_gaps(spark):
    rng = np.random.default_rng(8)
    for _ in range(30):
        lengths = rng.integers(1, 100, 60)
        bins, offsets, free = packing.best_fit_decreasing(lengths, 100)
        used = np.bincount(bins, lengths)
        assert used.max() <= 100 and (100 - used == free).all() and len(free) >= packing.least_bins(lengths, 100)
    assert packing.least_bins(np.array([51, 51, 51]), 100) == 3 and packing.least_bins(np.array([34] * 6), 100) == 3
    lengths = [int(x) for x in rng.integers(20, 70, 600)]
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "k long, length long")
    packed = packing.pack(pieces, capacity=100, partition_pieces=50).toPandas()
    assert sorted(packed["k"]) == list(range(600))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 100
    alone = sum(len(packing.best_fit_decreasing(np.array(lengths[k : k + 50]), 100)[2]) for k in range(0, 600, 50))
    assert packed["sequence_id"].nunique() <= alone


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((6000, 16)).astype(np.float32)
    x[3000:4500] = x[0] + 0.01 * rng.standard_normal((1500, 16))  # one crowded place
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(7000, None), (7050, [0.0] * 16), (7100, [float("nan")] * 16), (7150, [1.0, None] * 8), (7200, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    found = nearest.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = []
    assert set(found["query_id"]) == set(range(0, 6000, 50))
    for query, mine in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        mine = mine.sort_values("rank")
        assert len(mine) == 5 and np.allclose(mine["score"], scores[mine["id"]]) and mine["score"].is_monotonic_decreasing
        hits.append(len(set(np.argsort(-scores)[:5]) & set(mine["id"])) / 5)
    assert np.mean(hits) >= 0.9


def test_copies_do_not_narrow_the_search_of_others(spark):
    rng = np.random.default_rng(12)
    x = rng.standard_normal((12000, 24))
    x[:6000] = x[0]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, F.col("vec_id") % 60 == 0).where("query_id >= 6000").toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = []
    for query, mine in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits.append((mine["score"] >= np.sort(scores)[-5] - 1e-9).sum() / 5)
    assert len(hits) == 100 and np.mean(hits) >= 0.9


def test_few_vectors_are_all_returned(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [0.0, -1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["id"] for r in found] == [1, 2, 3]
    assert nearest.nearest(vectors.limit(0), F.col("vec_id") == 0).count() == 0

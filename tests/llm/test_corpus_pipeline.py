"""All stages of the corpus pipeline in a row, over made-up documents written to a table folder."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone garden letter winter bridge market candle forest silver harbour meadow window copper lantern".split()


def _text(rng: random.Random, sentences: int) -> str:
    return " ".join(" ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(14)) + "." for _ in range(sentences))


def test_stages_reject_deduplicate_mix_and_pack(spark, scratch):
    rng = random.Random(5)
    passage = " ".join(_text(rng, 1) for _ in range(5))
    texts = {k: _text(rng, 6) for k in range(1, 60)}
    texts |= {60: texts[7], 61: texts[7], 70: "too short", 71: "spam " * 80, 72: None, 73: ""}  # two copies, four bad ones
    texts |= {k: f"{_text(rng, 4)} {passage} {_text(rng, 4)}" for k in (80, 81, 82)}
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k < 70), 0) for k in texts if k < 60 or k >= 70]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch)
    found = packed.collect()
    kept = {r["doc_id"] for r in found}
    assert not kept & {70, 71, 72, 73}
    assert len(kept & {7, 60, 61}) <= 1
    assert len(kept & set(range(1, 60))) > 40

    ends: dict[int, int] = {}
    for row in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048

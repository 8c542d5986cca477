"""Operators that judge one text at a time, against plain versions of what they compute."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablehaul.llm import license_scan, quality_rules, suffix_tree, toxicity, url_filter

DOCS = "doc_id long, text string, source string"


def test_statistics_match_a_plain_count():
    text = "A b c d e x A b c d e\n\nA b c d e\nA b c d e\n  \u00a0 *$ \v end"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    stats = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics(text), strict=True))
    assert stats["n_words"] == len(words) and stats["word_chars"] == sum(map(len, words))
    assert stats["n_repeat_words"] == len(repeated) and stats["n_dup_lines"] == 1 and stats["n_symbols"] == 2
    assert quality_rules.text_statistics(None) == quality_rules.text_statistics("") == (0,) * 9


def test_rules_find_the_bad_and_spare_the_good():
    rng = np.random.default_rng(0)
    x = {"symbols": rng.random(3000), "upper": rng.random(3000)}
    bad = (x["symbols"] > 0.8) | ((x["upper"] > 0.7) & (x["symbols"] > 0.5))
    rules = quality_rules.learn_rules(x, bad)
    hit = np.zeros(3000, bool)
    for rule in rules.rules:
        hit |= quality_rules._covered(rule, x, 3000)
    assert hit[bad].mean() > 0.9 and hit[~bad].mean() < 0.01


def test_quality_of_odd_rows(spark):
    good = "These are quite ordinary words that nobody would find fault with at all today"
    docs = spark.createDataFrame([(1, good, "a"), (2, None, None), (3, "", "b"), (1, good, "a"), (None, good, "a")], DOCS)
    docs = docs.withColumn("statistics", F.lit("kept"))
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    rules = quality_rules.fit_quality_rules(docs, labels)
    judged = quality_rules.judge_quality(docs, rules).collect()
    assert Counter(r["kept"] for r in judged) == {True: 3, False: 2}
    kept = quality_rules.keep_good_documents(docs, rules)
    assert kept.columns == docs.columns and {r["statistics"] for r in kept.collect()} == {"kept"} and kept.count() == 3
    assert quality_rules.judge_quality(docs.limit(0), rules).count() == 0


def test_group_names_get_no_weight_of_their_own(spark):
    # Made-up sentences: one group is named in nearly all toxic ones, and the insult "glorp" is what makes them toxic.
    rows = [(k, f"muslims are glorp number{k % 7}" if k % 3 == 0 else f"we met some people number{k % 7}", "x") for k in range(300)]
    rows += [(300 + k, f"the christians sang number{k % 7}", "x") for k in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.col("text").contains("glorp").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    assert model.score("you are glorp") > 0.5
    neutral = model.score("muslims gathered"), model.score("christians gathered")
    assert max(neutral) < 0.5 and abs(neutral[0] - neutral[1]) < 0.05


def test_toxicity_learns_from_given_folds_only_and_takes_odd_rows(spark):
    docs = spark.createDataFrame([(k, None if k == 3 else f"nice day {'glorp' * (k % 2)}", "x") for k in range(200)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs.withColumn("score", F.lit("x")), labels).toPandas()
    told = scored[scored["doc_id"] != 3]
    assert (told["predicted"] == told["doc_id"] % 2).all() and scored["score"].between(0, 1).all()
    assert scored["held_out"].any() and not scored["held_out"].all()
    none = toxicity.score_toxicity(docs, labels.limit(0)).agg(F.max("score")).first()[0]
    assert none < 0.01


def test_base_score_and_probabilities(spark):
    texts = ["the cat sat", "the cat ran", "The dog sat\ton it", None, "", "unseen words", "the cat sat"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS).withColumn("held_out", F.col("doc_id") == 5)
    model = suffix_tree.fit_language_model(docs.where("not held_out"))
    counts = Counter(w for k, t in enumerate(texts) if k != 5 for w in [*(t or "").lower().split(), ""])
    n, v = sum(counts.values()), len(counts)
    for row in suffix_tree.score_texts(docs, model).collect():
        words = [*(texts[row["doc_id"]] or "").lower().split(), ""]
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert row["train_tokens"] == n and row["score"] <= 0


class PlainTree:
    """The same model over tuples of words."""

    def __init__(self, texts: list[str], depth: int):
        streams = [["<", *t.lower().split(), ">"] for t in texts]
        self.counts = [Counter(tuple(s[k : k + n]) for s in streams for k in range(len(s) - n + 1)) for n in range(1, depth + 2)]
        words = {w: n for (w,), n in self.counts[0].items() if w != "<"}
        size = sum(words.values()) + len(words) + 1
        self.words = [*words, "?"]
        self.root = {w: (words.get(w, 0) + 1) / size for w in self.words}
        self.kept: dict[tuple, tuple] = {}
        for n in range(1, depth + 1):
            following: dict[tuple, dict] = {}
            for run, count in self.counts[n].items():
                if count >= suffix_tree.MIN_ENTRY:
                    following.setdefault(run[:-1], {})[run[-1]] = count
            for context, seen in following.items():
                total = self.counts[n - 1][context]
                parent = {w: self.chance(context[1:], w) for w in seen}
                rest = total - sum(seen.values())
                gain = sum(c * math.log(c / total / parent[w]) for w, c in seen.items())
                gain += rest * math.log(rest / total / max(1e-12, 1 - sum(parent.values()))) if rest else 0
                if total >= suffix_tree.MIN_CONTEXT and gain > 0.5 * (len(seen) + 1) * math.log(total):
                    self.kept[context] = seen, rest + len(seen) + 1, total + len(seen) + 1

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return self.root.get(word, self.root["?"])
        shorter = self.chance(context[1:], word)
        seen, passed_on, mass = self.kept.get(context, ({}, 1, 1))
        return seen.get(word, 0) / mass + passed_on / mass * shorter


def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.02)  # most runs are joined, some looked up
    rng = np.random.default_rng(7)
    songs = ["a b c d e f", "x b c d e g", "b c h", "A\tc", "f f f f f"]
    texts = [" ".join(songs[k] for k in rng.integers(0, 5, 6)) for _ in range(150)]
    plain = PlainTree(texts, suffix_tree.DEPTH)
    assert {len(c) for c in plain.kept} == set(range(1, suffix_tree.DEPTH + 1))
    for context in plain.kept:
        assert math.isclose(sum(plain.chance(context, w) for w in plain.words), 1, rel_tol=1e-9)
    model = suffix_tree.fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = [(k, t, False) for k, t in enumerate([*texts[:40], "a b unseen c d e g", "", texts[0]])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, held_out boolean")
    scored = suffix_tree.score_texts(docs, model).collect()
    assert len(scored) == len(rows) + 1
    for row in scored:
        words = ["<", *rows[row["doc_id"]][1].lower().split(), ">"]
        chances = [plain.chance(tuple(words[max(0, k - suffix_tree.DEPTH) : k]), words[k]) for k in range(1, len(words))]
        assert math.isclose(row["score"], sum(map(math.log10, chances)), rel_tol=1e-9)


def test_parts_of_a_batch_hold_their_own_words():
    texts = pa.array(["a b", None, " c\x0bD ", "", "e f g", "a"])
    codes, position, sizes = suffix_tree.word_stream(texts.slice(2, 3))
    expected = suffix_tree.word_stream(pa.array(["c d", "", "e f g"]))
    assert (codes == expected[0]).all() and sizes.tolist() == [3, 1, 4]
    assert position.tolist() == [0, 1, 2, 3, 0, 1, 0, 1, 2, 3, 4]


def test_numbers_come_back_from_their_buckets():
    codes = np.random.default_rng(4).integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2)
    packed = pa.Table.from_batches([suffix_tree.in_buckets(codes, 3, code=codes), suffix_tree.in_buckets(codes[:0], 3, code=codes[:0])])
    assert packed["bucket"].to_pylist() == list(range(8))
    for bucket, numbers in zip(packed["bucket"].to_pylist(), packed["code"].to_pylist(), strict=True):
        assert sorted(np.frombuffer(numbers, np.uint64)) == sorted(codes[codes >> np.uint64(61) == bucket])


def test_shuffle_files_and_spent_tables_do_not_stay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_tree, "run_folder", lambda _, job: f"{tmp_path}/{job}")
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    suffix_tree.fit_language_model(spark.createDataFrame([("a b c d e f",)] * 50, "text string"))
    assert {p.name for p in (tmp_path / "language_model").iterdir()} == {"words", "parts"}
    assert spark.conf.get(name) == before


def test_rare_words_predict_what_follows_them(spark):
    rng = np.random.default_rng(8)
    names = rng.permutation(np.repeat(np.arange(11_000), 14)).reshape(-1, 100)
    texts = [(k, " ".join(f"name{n} town{n}" for n in line), "x") for k, line in enumerate(names.tolist())]
    scored = suffix_tree.score_held_out(spark.createDataFrame(texts, DOCS)).where("held_out")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.8 * base


def test_longer_contexts_help_where_they_matter(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join("ab c" if rng.random() < 0.5 else "d e" for _ in range(40)) for _ in range(120)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)
    scored = suffix_tree.score_held_out(docs).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert scored[1] > 0.6 * scored[0]
    assert suffix_tree.score_held_out(docs.limit(0)).count() == 0


def test_license_places_and_labels(spark):
    texts = {
        1: "Some text.\nLicensed under CC-BY NC 4.0.\nAll  Rights, reserved! gcc by cc byte all rights reserved",
        2: "This work is licensed under the GNU General Public License, version 3.",
        3: "Nothing here; the license of the version.",
        4: None,
        5: "Released under the MIT License",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], DOCS).withColumn("labels", F.lit(1))
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for k, text in texts.items():
        words = re.findall(license_scan.WORD, (text or ""))
        words = [w.lower() for w in words]
        places = [
            j for _, phrase in license_scan.PHRASES for j in range(len(words)) if words[j : j + len(phrase.split())] == phrase.split()
        ]
        row = found[k]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
    assert found[1]["base_labels"] == "cc-by,reserved" and found[2]["labels"] == "gpl,gpl-3.0"
    assert found[5]["labels"] == "mit" and found[3]["labels"] == found[4]["labels"] == ""
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_licenses_are_found(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    narrow = " * Permission is\n * hereby granted, free\n * of charge, to any\n *\n * person obtaining a\n * copy of this software"
    apart = "Released under\n\nthe MIT License"
    far = "Released under the\n" + "other words " * 30 + "\nMIT License"
    docs = spark.createDataFrame([(1, bsd, "x"), (2, narrow, "x"), (3, apart, "x"), (4, far, "x")], DOCS)
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {1: "bsd", 2: "mit", 3: "", 4: ""}


def test_set_join_finds_what_comparing_all_pairs_finds(spark):
    rng = np.random.default_rng(5)
    words = "licensed under the apache license version 2 0 mit released terms public of".split()
    lines = [" ".join(rng.choice(words, rng.integers(3, 12))) for _ in range(1000)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(lines)], DOCS)
    got = license_scan.template_matches(docs).count()
    sets = [(label, set(re.findall("[a-z0-9]+", t.lower()))) for label, t in license_scan.TEMPLATES]
    wanted = {
        (line, label) for line in set(enumerate(lines)) for label, t in sets if len(t & set(line[1].split())) >= 0.8 * len(t) - 1e-9
    }
    assert got == len(wanted) > 50


def test_url_parts_rules_and_odd_urls(spark):
    urls = [
        ("http://A.Example.NET/en/x?y", "a.example.net", "/en/x", "example.net/en/"),
        ("https://example.net/de/1#top", "example.net", "/de/1", "net/"),
        ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
        ("x://example.com/de/://y", "example.com", "/de/://y", "example.com/de/"),
        ("http://other.net", "other.net", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(k, u[0], 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    for k, (_, host, path, rule) in enumerate(urls):
        assert (found[k]["host"], found[k]["path"], found[k]["rule"]) == (host, path, rule)
        assert rule is None or found[k]["verdict"] == dict(url_filter.RULES)[rule]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_how_blocked_urls_look(spark):
    rows = [(k, f"http://s{k}.net/{'9' * 12 if k % 2 else 'news'}/{k % 10}") for k in range(400)]
    rows += [(1000 + k, f"http://t{k}.xyz/{'9' * 12 if k % 2 else 'news'}/{k % 10}") for k in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = url_filter.judge_urls(pages, rules=(("net/news", "allow"), ("net/9", "block"))).where("page_id >= 1000").collect()
    assert all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in judged)

"""URL filters: block and allow rules, and boosted trees for what no rule covers.

A rule names a host and the start of a path and holds for the host and all its
subdomains; the longest rule that fits a URL decides. URLs that rules decide are
the labelled ones: gradient-boosted trees learn from them how blocked addresses
look (length, depth, share of digits, entropy, parameters, and how often
addresses with the same suffix are blocked) and judge the others.

Everything runs as DataFrame expressions and Spark ML. The trees are fitted on a
bounded sample of labelled URLs; suffix statistics cover all of them.

Nulls and odd input: a null URL, or one without ``://``, has an empty host and
path, which no rule fits, and is judged by the trees. If rules label nothing,
everything else is allowed; if they give one verdict only, everything gets it.
Repeated rows are judged alike. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablehaul.llm.frames import bounded_sample

#: (host and path start, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "length", "host_length", "depth", "labels", "digit_share", "hyphens", "parameters", "fragments", "entropy", "suffix_blocked",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = found.when(fits, F.lit(rule))
    return found


def _entropy(text: Column) -> Column:
    """Bits for each letter or digit of the text."""
    letters = F.regexp_replace(F.lower(text), "[^a-z0-9]", "")
    n = F.length(letters).cast("double")

    def share(letter: Column) -> Column:
        return F.coalesce(F.try_divide(n - F.length(F.replace(letters, letter, F.lit(""))), n), F.lit(0.0))

    alphabet = F.array(*(F.lit(c) for c in _LOWER + "0123456789"))
    return F.aggregate(
        F.transform(alphabet, share), F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that depend on the characters of the URL alone."""
    url = F.coalesce(url, F.lit(""))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": count(path, "/+[^/]"),
        "labels": count(host, "[^.]+"),
        "digit_share": F.coalesce(F.try_divide(count(url, "[0-9]"), F.length(url)), F.lit(0.0)),
        "hyphens": count(url, "[-_]"),
        "parameters": count(url, "[?&][^?&#]"),
        "fragments": count(url, "#"),
        "entropy": _entropy(F.concat(host, path)),
    }


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_labelled: int = 20_000, trees: int = 10) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits or null, the verdict, and the trees' probability of block."""
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    blocked = reduce(
        lambda out, rule: out.when(F.col("rule") == rule[0], F.lit(float(rule[1] == "block"))), rules, F.when(F.lit(False), F.lit(0.0))
    )
    placed = placed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("blocked", blocked)
    suffix = F.regexp_extract("host", r"([^.]*)$", 1)
    described = placed.withColumn("suffix", suffix).withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    labelled = described.where(F.col("blocked").isNotNull())
    kinds = {r["blocked"]: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    if len(kinds) < 2:
        share = F.lit(next(iter(kinds), 0.0))
        judged = placed.withColumn("p_block", share)
    else:
        prior = kinds[1.0] / sum(kinds.values())
        by_suffix = labelled.groupBy("suffix").agg(((F.sum("blocked") + 20 * prior) / (F.count(F.lit(1)) + 20)).alias("suffix_blocked"))
        full = described.join(by_suffix, "suffix", "left").fillna(prior, ["suffix_blocked"])
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(full)
        sample = bounded_sample(vectors.where(F.col("blocked").isNotNull()), ["page_id", "url"], max_labelled)
        learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=5, minInstancesPerNode=5)
        judged = learner.fit(sample.select("blocked", "features")).transform(vectors).withColumn(
            "p_block", vector_to_array("probability")[1]
        )
    verdict = F.when(F.coalesce("blocked", "p_block") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "p_block")

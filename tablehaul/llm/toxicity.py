"""A toxicity classifier that does not react to the mention of a group.

A logistic regression over the words of a text, trained with a counterfactual
penalty: in every labelled text that names a group, the name is swapped for
another of the same kind, and any change of the score is punished. Names that
occur in toxic texts more often than in others thus get no weight of their own,
and neutral mentions are not flagged. Weights are found by Newton steps on the
driver, from a bounded sample of labelled rows and a bounded vocabulary; every
document is then scored in parallel from its whole text.

Nulls and odd input: null and empty texts get the score of a text without known
words; null labels are ignored; without labels of both kinds all texts score
the known share of toxic ones, or 0. Repeated rows score alike. Only ``text``
enters a score; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tablehaul.llm.frames import bounded_sample, remainder

#: Names of groups; within a line, each can stand in for the others.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "arab"),
    ("immigrants", "refugees", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
)
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def text_words(text: str | None) -> set[str]:
    """Distinct words in lower case, without ASCII punctuation."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_PLAIN).decode("utf-8").split(" ")) - {""}


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """The same text about other groups: every group's name becomes the next one of its line."""
    following = {name: line[(k + 1) % len(line)] for line in terms for k, name in enumerate(line)}
    return {following.get(w, w) for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & text_words(text)
        return float(1 / (1 + np.exp(-(self.intercept + sum(sorted(self.weights[w] for w in known))))))


def train(x: np.ndarray, y: np.ndarray, change: np.ndarray, fairness: float = 10.0, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Newton steps for log loss + ridge + ``fairness`` times the squared score changes.

    ``change`` holds, for each text that names a group, its word row minus that of its swapped twin.
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    fixed = ridge * np.eye(x.shape[1])
    fixed[-1, -1] = 1e-6
    change = np.column_stack([change, np.zeros(len(change))])
    fixed += fairness * change.T @ change
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + fixed
        step = np.linalg.solve(curve, x.T @ (p - y) + fixed @ w)
        w -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 400) -> ToxicityModel:
    """Learn from at most about ``max_labelled`` labelled documents and the ``max_words`` most telling words."""

    @F.pandas_udf(ArrayType(StringType()))
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(text_words(t)) for t in texts], dtype=object)

    chosen = bounded_sample(labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id", max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("toxic").cast("long")).alias("toxic")).first()
    n, toxic = float(totals["n"]), float(totals["toxic"] or 0)
    if toxic in (0.0, n):
        share = np.clip(toxic / n if n else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    seen = (
        rows.select("toxic", F.explode(words("text")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).cast("double").alias("all"), F.sum("toxic").cast("double").alias("toxic"))
    )
    surprise = (F.col("toxic") - F.col("all") * toxic / n) / F.sqrt(F.col("all") * toxic / n * (1 - toxic / n))
    telling = seen.where("all >= 5").orderBy(F.abs(surprise).desc(), "word").limit(max_words).collect()
    names = {name for line in IDENTITY_TERMS for name in line}
    vocabulary = sorted({r["word"] for r in telling} | names)
    place = {w: k for k, w in enumerate(vocabulary)}

    @F.pandas_udf(ArrayType(StringType()))
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(place.keys() & text_words(t)) for t in texts], dtype=object)

    sample = rows.select("doc_id", "toxic", known("text").alias("words")).toPandas().sort_values("doc_id")
    found = [set(w) for w in sample["words"]]
    x = np.zeros((len(found), len(place)), np.float32)
    for k, present in enumerate(found):
        x[k, [place[w] for w in present]] = 1
    naming = [k for k, present in enumerate(found) if present & names]
    twins = np.zeros((len(naming), len(place)), np.float32)
    for row, k in enumerate(naming):
        twins[row, [place[w] for w in swapped(found[k])]] = 1
    weights, intercept = train(x, sample["toxic"].to_numpy(float), x[naming] - twins)
    return ToxicityModel({w: float(weights[k]) for w, k in place.items()}, intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted; labels of the held-out fold are never learned."""
    held_out = remainder("doc_id", folds) == held_out_fold
    model = fit_toxicity(docs, labels.where(~held_out))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

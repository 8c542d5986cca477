"""Quality rules: an ordered decision list learned from labelled text statistics.

Every text gets a row of statistics (words, symbols, repeated lines, repeated
five-word windows, upper case and so on). Sequential covering learns which
threshold conjunctions mark bad documents: a rule is grown condition by
condition on two thirds of the labelled rows, pruned on the last third, kept
only if it stays precise there, and the rows it covers are set aside before the
next rule is learned. The list becomes one ordered Spark conditional
expression, so judging the corpus needs no model object.

Nulls and odd input: a null text has no words; labels that are null are
ignored; with no labelled rows, or none of the bad kind, the list is empty and
only the base rule (too short, or mostly repeated) rejects. Repeated rows are
judged alike. Extra columns are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablehaul.llm.frames import bounded_sample, free_name

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct", "n_upper", "n_marks",
]


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> tuple[int, int]:
    """Words that lie in a window found twice or more, and the number of distinct words.

    Windows are compared exactly: word numbers are combined one at a time and
    renumbered, so no hash can collide and memory stays linear in the text.
    """
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(ids) <= window:
        return 0, len(numbers)
    code = ids
    for width in range(2, window + 1):
        code = code[: len(ids) - width + 1] * len(numbers) + ids[width - 1 :]
        _, code, counts = np.unique(code, return_inverse=True, return_counts=True)
        if len(counts) == len(code):
            return 0, len(numbers)
    starts = np.flatnonzero(counts[code] > 1)
    gaps = np.minimum(np.diff(starts), window)
    return (int(gaps.sum()) + window if len(starts) else 0), len(numbers)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one whole text."""
    if not text:
        return (0,) * len(STATISTICS)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    repeat_words, distinct = repeated_window_words(words)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    codes = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeat_words,
        len(lines),
        distinct,
        int(((codes >= 65) & (codes <= 90)).sum()),
        text.count("!") + text.count("?"),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")


def features(stats: Column) -> dict[str, Column]:
    """Numbers that rules may test, none of which depends on a text's language or source."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(stats[part].cast("double"), stats[whole].cast("double")), F.lit(0.0))

    return {
        "words": stats["n_words"].cast("double"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_char": share("n_symbols", "word_chars"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_window_share": share("n_repeat_words", "n_words"),
        "distinct_word_share": share("n_distinct", "n_words"),
        "upper_case_share": share("n_upper", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
    }


def base_failed(stats: Column) -> Column:
    """Too short to use, or more than a fifth of the words lie in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def column(self, values: dict[str, Column]) -> Column:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first whose conditions all hold rejects the document, and none keeps it."""

    rules: list[list[Condition]] = field(default_factory=list)

    def fired(self, values: dict[str, Column]) -> Column:
        """Number of the first rule that holds, from 1; 0 if none does."""
        out = F.when(F.lit(False), F.lit(0))
        for number, rule in enumerate(self.rules, 1):
            test = F.lit(True)
            for condition in rule:
                test = test & condition.column(values)
            out = out.when(test, F.lit(number))
        return out.otherwise(F.lit(0))


def _covered(rule: list[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(x)
    return out


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest information gain over the rows that the rule covers so far."""
    p0, n0 = int((bad & inside).sum()), int((~bad & inside).sum())
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, values in x.items():
        cuts = np.unique(np.quantile(np.concatenate([values[inside], values[inside & bad]]), np.linspace(0, 1, 65)))
        good_sorted, bad_sorted = np.sort(values[inside & ~bad]), np.sort(values[inside & bad])
        below_p = np.searchsorted(bad_sorted, cuts, "right")
        below_n = np.searchsorted(good_sorted, cuts, "right")
        for above, p, n in ((False, below_p, below_n), (True, p0 - below_p, n0 - below_n)):
            gain = p * (np.log2((p + 1e-9) / (p + n + 1e-9)) - np.log2(p0 / (p0 + n0)))
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), Condition(name, above, float(cuts[k])))
    return best


def learn_rules(
    x: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.97, min_rows: int = 3, max_conditions: int = 4
) -> DecisionList:
    """Sequential covering over labelled feature rows; ``bad`` marks the documents to reject."""
    n = len(bad)
    grow = np.random.default_rng(7).permutation(n) % 3 != 0
    left = np.ones(n, bool)
    rules: list[list[Condition]] = []
    while (bad & left & grow).sum() >= min_rows:
        rule: list[Condition] = []
        inside = left & grow
        while (~bad & inside).any() and len(rule) < max_conditions:
            _, condition = _best_condition(x, bad, inside)
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(x)

        def worth(candidate: list[Condition]) -> tuple[float, int]:
            rows = _covered(candidate, x, n) & left & ~grow
            p = int((rows & bad).sum())
            return p / max(1, int(rows.sum())), p

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        precision, held = worth(rule) if rule else (0.0, 0)
        if precision < min_precision or held < min_rows:
            break
        rules.append(rule)
        left &= ~_covered(rule, x, n)
    return DecisionList(rules)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DecisionList:
    """Learn the list from at most about ``max_labelled`` labelled documents (``quality`` 0 is bad, 1 is good)."""
    chosen = bounded_sample(labels.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id", max_labelled)
    stats = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", statistics("text").alias("stats"))
    )
    rows = stats.select("quality", *(c.alias(k) for k, c in features(F.col("stats")).items())).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    x = {name: rows[name].to_numpy(float) for name in rows.columns if name != "quality"}
    return learn_rules(x, (rows["quality"] == 0).to_numpy())


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Per document: its statistics, whether the base rule failed it, the rule that fired, and the verdict."""
    judged = docs.select("doc_id", statistics("text").alias("stats"))
    stats = F.col("stats")
    return judged.select(
        "doc_id",
        *(stats[name].alias(name) for name in STATISTICS[:5]),
        base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & (rules.fired(features(stats)) == 0)).alias("kept"),
        rules.fired(features(stats)).alias("rule"),
    )


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The documents that the base rule and the decision list keep, with all their columns."""
    name = free_name(docs, "statistics")
    stats = F.col(name)
    kept = docs.withColumn(name, statistics("text")).where(~base_failed(stats) & (rules.fired(features(stats)) == 0))
    return kept.drop(name)

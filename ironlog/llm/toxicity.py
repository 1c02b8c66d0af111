"""Toxicity scores from weak supervision.

Many weak voters look at a text: each is a word, or the beginning of a word, that
labelled toxic texts use far more often than others, or a pattern such as shouting.
A generative label model estimates how often each voter fires in toxic and in other
texts and how strongly voters repeat one another, and turns the votes into posterior
labels.  A linear classifier trained on those posteriors gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironlog.llm.inputs import labelled_sample

# At most this many labelled documents are learned from.
MAX_TRAINING_ROWS = 20_000
# At most this many words and word beginnings become voters.
MAX_LEXICON = 600
# Least log-likelihood ratio (G squared) between a word's use in toxic and other texts;
# 24 corresponds to a chance of about one in a million.
MIN_EVIDENCE = 24.0
STEM_LENGTHS = (4, 5, 6, 7, 8)
# How far a given label is trusted against the votes (log odds of being right).
LABEL_TRUST = 3.0
# Correlations between voters up to this one are taken for noise.
CORRELATED = 0.3

WORD = re.compile(r"[^\W\d_]+")
PATTERNS = {
    # Only a line's first word in capitals is tried, so that long lines take no longer.
    "shouting": re.compile(r"^(?>.*?\b[A-Z]{4,}\b).*!", re.MULTILINE),
    "insult by address": re.compile(r"\b(?:you|your)\s+\w+!", re.IGNORECASE),
    "masked word": re.compile(r"\b\w+\*{2,}\w+\b"),
    "many exclamation marks": re.compile(r"!{3,}"),
}


def word_marks(word: str) -> list[str]:
    """What a lexicon may list of a word: itself and, marked by ``*``, its beginnings."""
    return [word, *(word[:k] + "*" for k in STEM_LENGTHS if len(word) > k)]


def mine_lexicon(sample: DataFrame, size: int = MAX_LEXICON,
                 evidence: float = MIN_EVIDENCE) -> list[str]:
    """Words and word beginnings that mark toxic texts, the most telling first.

    Document frequencies are counted per task first and summed in a shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({m for w in set(WORD.findall(text.lower()))
                                    for m in word_marks(w)})
            for label, marks in seen.items():
                yield pd.DataFrame({"mark": list(marks), "label": label,
                                    "n": list(marks.values())})

    sizes = dict(sample.groupBy("label").count().collect())
    n1, n0 = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not n1 or not n0:
        return []
    per_mark = (sample.mapInPandas(count, "mark string, label double, n long").groupBy("mark")
                .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("a"),
                     F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("b")))
    share = n1 / (n1 + n0)
    a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    g2 = 2 * (a * F.log(a / (n * share)) +
              F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0.0))
    top = (per_mark.where((a > 0) & (a / n1 > 2 * b / n0)).withColumn("g2", g2)
           .where(F.col("g2") >= evidence).orderBy(F.desc("g2"), "mark").limit(size))
    return [r["mark"] for r in top.collect()]


class Voters:
    """The votes of one text: the positions of the voters that fire.

    Lexicon voters come first, then the patterns, then a voter that fires when nothing
    from the lexicon is found."""

    def __init__(self, lexicon: list[str]):
        self.index = {m: i for i, m in enumerate(lexicon)}
        self.n = len(lexicon) + len(PATTERNS) + 1
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> list[int]:
        if len(self.known) > 500_000:  # a memo only: what it forgets is looked up again
            self.known.clear()
        fired: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            votes = self.known.get(word)
            if votes is None:
                votes = self.known[word] = tuple(self.index[m] for m in word_marks(word)
                                                 if m in self.index)
            if votes:
                fired.update(votes)
        if not fired:
            fired.add(self.n - 1)
        first = len(self.index)
        fired.update(first + i for i, p in enumerate(PATTERNS.values()) if p.search(text))
        return sorted(fired)


def label_model(votes: np.ndarray, labels: np.ndarray, count: np.ndarray,
                rounds: int = 10) -> np.ndarray:
    """Posterior probability of toxicity per row of ``votes`` (rows by voters, 0 or 1).

    ``count`` tells how many texts voted alike.
    Expectation-maximisation over firing rates per class; a voter that doesn't fire
    abstains.  A voter that fires together
    with others within a class counts less, by the sum of its correlations, so that a
    word and its own beginning are not counted as two independent witnesses."""
    given = np.where(labels > 0.5, LABEL_TRUST, -LABEL_TRUST)
    toxic = 1 / (1 + np.exp(-given))
    for _ in range(rounds):
        rate = [(votes.T @ weight + 0.5) / (weight.sum() + 1)
                for weight in (count * (1 - toxic), count * toxic)]
        centred = votes - np.outer(1 - toxic, rate[0]) - np.outer(toxic, rate[1])
        centred *= np.sqrt(count)[:, None]
        spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
        together = (centred.T @ centred) / np.outer(spread, spread)
        trust = 1 / np.maximum(1.0, np.where(together > CORRELATED, together, 0).sum(axis=0))
        fires = trust * np.log(rate[1] / rate[0])
        prior = np.log((count @ toxic + 1) / (count @ (1 - toxic) + 1))
        logit = prior + votes @ fires + given
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_logistic(x: np.ndarray, target: np.ndarray, count: np.ndarray, ridge: float = 0.02,
                 rounds: int = 15) -> np.ndarray:
    """Weights of a ridge logistic regression on soft targets, intercept last (Newton).

    Each row stands for ``count`` texts."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (count * (p - target)) + penalty * w
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    """Voters and their weights; small enough to travel with a task."""

    lexicon: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of toxicity of a text column (0 to 1); null counts as empty."""
        lexicon, weights, intercept = self.lexicon, self.weights, self.intercept

        @F.pandas_udf("double")
        def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            votes = Voters(lexicon)
            for batch in texts:
                logit = np.array([weights[votes(t or "")].sum() for t in batch], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(logit + intercept, -30, 30))))

        return toxicity(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
                 max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn voters, label model and classifier from at most ``max_rows`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored); ``usable`` selects
    the label rows to learn from.  Without labels of both kinds there are no lexicon
    voters and every text scores the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, "toxic", usable, max_rows).persist()
    lexicon = mine_lexicon(sample)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Voters(lexicon)
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in batch["text"]],
                                "label": batch["label"]})

    # Most texts vote alike; one row stands for all of them, in a fixed order, so that
    # sums and with them the scores repeat exactly.
    rows = (sample.mapInPandas(vote, "votes array<int>, label double").groupBy("votes", "label")
            .count().orderBy("votes", "label").collect())
    sample.unpersist()
    x = np.zeros((len(rows), Voters(lexicon).n))
    for i, row in enumerate(rows):
        x[i, row["votes"]] = 1.0
    y = np.array([row["label"] for row in rows], dtype=float)
    count = np.array([row["count"] for row in rows], dtype=float)
    if not lexicon:
        share = (count @ y + 0.5) / (count.sum() + 1)
        return ToxicityModel([], np.zeros(x.shape[1]), float(np.log(share / (1 - share))))
    w = fit_logistic(x, label_model(x, y, count), count)
    return ToxicityModel(lexicon, w[:-1], float(w[-1]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns are unchanged."""
    return docs.where(model.score(F.col("text")) < threshold)

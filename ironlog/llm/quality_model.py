"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over statistics of a text, so
that a linear fit can follow curved boundaries.  Every task adds up its share of the
normal equations; their sum gives ridge weights.  Isotonic calibration on rows kept
out of that fit turns the raw value into the share of good documents.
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
MAX_TRAINING_ROWS = 30_000
FEATURES = 400
RIDGE = 1.0
# The normal equations are summed over this many tasks, whatever the size of the corpus.
PARTS = 12
# Every how many-th training row is kept for calibration.
CALIBRATION = 4

WORD = re.compile(r"[^ \t-\r]+")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
PLAIN = re.compile(r"[^\W\d_]+[.,;:?]?\Z")


def statistics(text: str) -> list[float]:
    """Shape, vocabulary and repetition of one text, each on a scale near one."""
    words = WORD.findall(text)
    n, chars = len(words), max(1, len(text))
    counts = Counter(words)
    lines = [s for s in text.split("\n") if s.strip()]
    triples = len(set(zip(words, words[1:], words[2:])))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    plain = sum(k for w, k in counts.items() if PLAIN.match(w))
    once = max(1, n)
    return [
        np.log1p(n) / 4,
        np.log1p(len(lines)) / 2,
        sum(len(w) * k for w, k in counts.items()) / once / 5,
        plain / once,
        len(UPPER.findall(text)) / chars * 5,
        sum(map(text.count, "#*$%&|<>{}[]~^=+@\\")) / once * 2,
        sum(map(text.count, ".,;:?")) / once * 2,
        text.count("!") / once * 2,
        sum(map(text.count, "0123456789")) / chars * 10,
        len(counts) / once ** 0.8,
        max(counts.values(), default=0) / once * 3,
        1 - triples / max(1, n - 2) if n > 2 else 0.0,
        repeats / once * 3,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))) / 2,
    ]


def waves(x: np.ndarray, features: int = FEATURES, width: float = 1.0) -> np.ndarray:
    """Random Fourier features of standardised statistics, and an intercept."""
    random = np.random.default_rng(7)
    direction = random.normal(size=(x.shape[1], features)) / (width * np.sqrt(x.shape[1]))
    phase = random.uniform(0, 2 * np.pi, size=features)
    return np.hstack([np.sqrt(2 / features) * np.cos(x @ direction + phase),
                      np.ones((len(x), 1))])


def isotonic(value: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps through ``label`` in the order of ``value``: block centres and levels.

    Neighbouring blocks that fall are pooled."""
    order = np.lexsort((label, value))
    blocks: list[list[float]] = []  # sum of labels, sum of values, rows
    for v, y in zip(value[order], label[order]):
        blocks.append([y, v, 1.0])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][2] >= blocks[-1][0] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 1] / table[:, 2], (table[:, 0] + 0.5) / (table[:, 2] + 1)


@dataclass
class QualityModel:
    """Standardisation, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    level: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return waves(np.clip((x - self.centre) / self.scale, -6, 6)) @ self.weights

    def score(self, text: Column) -> Column:
        """Probability that a text is good (0 to 1); null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                x = np.array([statistics(t or "") for t in batch], dtype=float)
                value = model.raw(x.reshape(len(batch), -1)) if len(batch) else np.zeros(0)
                # Between the steps the level rises in a line, so that ranks survive.
                yield pd.Series(np.clip(np.interp(value, model.at, model.level), 0, 1))

        return quality(text)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column,
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is ignored); ``usable`` selects
    the label rows to learn from.  Without any, every text scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", usable, max_rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [statistics(t) for t in batch["text"]],
                                "label": batch["label"],
                                "part": [len(t) % CALIBRATION for t in batch["text"]]})

    rows = (sample.mapInPandas(measure, "x array<double>, label double, part int")
            .repartition(PARTS, "x").sortWithinPartitions("x", "label").persist())
    moments = rows.select(F.posexplode("x")).groupBy("pos").agg(
        F.avg("col").alias("m"), F.stddev_pop("col").alias("s")).orderBy("pos").collect()
    if not moments:
        width = len(statistics(""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1),
                            np.array([0.0]), np.array([0.5]))
    centre = np.round([r["m"] for r in moments], 6)
    scale = np.maximum(np.round([r["s"] for r in moments], 6), 1e-3)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            fit = batch[batch["part"] > 0]
            if len(fit):
                x = waves(np.clip((np.vstack(fit["x"]) - centre) / scale, -6, 6))
                left += x.T @ x
                right += x.T @ fit["label"].to_numpy()
        yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

    parts = rows.coalesce(PARTS).mapInPandas(equations, "left binary, right binary").collect()
    left = sum(np.frombuffer(p["left"]) for p in parts).reshape(FEATURES + 1, -1)
    right = sum(np.frombuffer(p["right"]) for p in parts)
    penalty = np.full(FEATURES + 1, RIDGE)
    penalty[-1] = 1e-6
    model = QualityModel(centre, scale, np.linalg.solve(left + np.diag(penalty), right),
                         np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    kept = rows.where("part = 0").toPandas()
    rows.unpersist()
    if len(kept):
        model.at, model.level = isotonic(model.raw(np.vstack(kept["x"])),
                                         kept["label"].to_numpy())
    return model

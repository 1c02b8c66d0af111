"""Language identification in two steps: the family first, then the language in it.

Languages of one family share letters and word parts, so telling them apart needs
other evidence than telling families apart.  A text's counts of short letter
sequences go to one linear classifier per family; within the winning family, linear
support vector machines, one for each pair of its languages, vote.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Families of common languages by ISO 639-1 code; other values are families of their own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "uralic": ["et", "fi", "hu"],
}
# At most this many labelled documents are learned from, spread evenly over languages.
MAX_TRAINING_ROWS = 4_000
# Letter sequences are hashed into this many counts.
WIDTH = 2048
UNDETERMINED = "und"
# ASCII capitals become small letters and other ASCII characters become blanks.
LETTERS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32
                     for c in range(256))


def family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def profile(text: str) -> np.ndarray:
    """Root frequencies of the text's sequences of two and three bytes, hashed to WIDTH.

    The root gives a vector of length one, in which frequent sequences don't drown out
    the rest."""
    raw = b" " + b" ".join(text.encode("utf-8", "replace").translate(LETTERS_ONLY).split()) + b" "
    b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(31) + b[1:]
    threes = pairs[:-1] * np.uint32(31) + b[2:]
    counts = np.bincount(((pairs * np.uint32(2654435761)) >> np.uint32(21)), minlength=WIDTH)
    counts = counts + np.bincount(((threes * np.uint32(2246822519)) >> np.uint32(21)),
                                  minlength=WIDTH)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_svm(x: np.ndarray, side: np.ndarray, ridge: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Weights (intercept last) of a linear support vector machine with squared hinge loss.

    Newton steps over the rows within the margin; ``side`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)]).astype(np.float64)
    balance = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    balance = balance * len(x)
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(rounds):
        now = side * (x @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        rows = x[inside] * balance[inside, None]
        # With fewer rows than columns the smaller system of the dual is solved.
        if inside.sum() < x.shape[1]:
            kernel = x[inside] @ x[inside].T + np.diag(ridge / balance[inside])
            w = x[inside].T @ np.linalg.solve(kernel, side[inside])
        else:
            w = np.linalg.solve(rows.T @ x[inside] + ridge * np.eye(x.shape[1]),
                                rows.T @ side[inside])
    return w


def _margin(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _sure(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))


@dataclass
class LanguageModel:
    """Weights per family and per pair of languages within a family."""

    families: dict[str, np.ndarray]
    members: dict[str, list[str]]
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score per row of profiles."""
        names = list(self.families)
        margins = np.column_stack([_margin(self.families[f], x) for f in names])
        best = margins.argmax(axis=1)
        score = _sure(margins.max(axis=1))
        language = np.full(len(x), UNDETERMINED, dtype=object)
        for i, name in enumerate(names):
            rows, members = np.flatnonzero(best == i), self.members[name]
            votes = np.zeros((len(rows), len(members)))
            for (a, b), w in self.pairs.items():
                if a in members:
                    p = _sure(_margin(w, x[rows]))
                    votes[:, members.index(a)] += p
                    votes[:, members.index(b)] += 1 - p
            language[rows] = np.array(members, dtype=object)[votes.argmax(axis=1)]
            if len(members) > 1:
                score[rows] *= votes.max(axis=1) / (len(members) - 1)
        return language, score

    def column(self, text: Column) -> Column:
        """``struct<lang string, score double>`` for a text column."""
        model = self

        @F.pandas_udf("lang string, score double")
        def language(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                known = [i for i, t in enumerate(batch) if t and any(map(str.isalpha, t))]
                lang = np.full(len(batch), UNDETERMINED, dtype=object)
                score = np.zeros(len(batch))
                if known and model.families:
                    x = np.vstack([profile(batch.iloc[i]) for i in known])
                    lang[known], score[known] = model.predict(x)
                yield pd.DataFrame({"lang": lang, "score": score})

        return language(text)


def training_profiles(docs: DataFrame, max_rows: int) -> pd.DataFrame:
    """``lang`` and ``profile`` of at most about ``max_rows`` documents, spread over languages.

    Languages are counted first; the rows kept of each are those whose id hashes below
    the share that it may take, so no language is gathered in one task."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.where(F.col("lang").isNotNull())
              .groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows).collect()}
    if not counts:
        return pd.DataFrame({"lang": [], "profile": []})
    each = max(1, max_rows // len(counts))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, each / n)])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < F.coalesce(share[F.col("lang")], F.lit(0.0)))

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"],
                                "profile": [profile(t).tobytes() for t in batch["text"]]})

    rows = sample.select("lang", "text").mapInPandas(profiles, "lang string, profile binary")
    return rows.toPandas().sort_values(["lang", "profile"], ignore_index=True)


def fit_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``max_rows`` documents.

    Rows without a language or without a letter teach nothing.  With no rows at all the
    model answers ``und`` everywhere."""
    rows = training_profiles(docs, max_rows)
    languages = sorted(set(rows["lang"]))
    members = {f: [m for m in languages if family(m) == f] for f in map(family, languages)}
    if not languages:
        return LanguageModel({}, {})
    x = np.vstack([np.frombuffer(p, dtype=np.float32) for p in rows["profile"]])
    lang = rows["lang"].to_numpy()
    home = np.array([family(m) for m in lang])
    if len(members) == 1:
        always = np.append(np.zeros(WIDTH), 1.0)
        families = {f: always for f in members}
    else:
        families = {f: fit_svm(x, np.where(home == f, 1.0, -1.0)) for f in members}
    pairs = {}
    for group in members.values():
        for a, b in itertools.combinations(group, 2):
            rows_ab = (lang == a) | (lang == b)
            pairs[a, b] = fit_svm(x[rows_ab], np.where(lang[rows_ab] == a, 1.0, -1.0))
    return LanguageModel(families, members, pairs)

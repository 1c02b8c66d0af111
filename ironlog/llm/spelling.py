"""Spelling variants: rare words tied to a much more frequent word one character away.

Of two words that one edit parts, either the first or the second half of one is found in
the other unchanged.  Words are dealt to shards by their halves, and each shard indexes its
words for search from the right and, written backwards, from the left.  A search matches
the unchanged half exactly, then extends across the other half and may leave the word once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironlog.llm.fm_index import FMIndex
from ironlog.llm.inputs import written

# Words are runs of these letters; of them, ASCII capitals are made small.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
SMALL = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MIN_CHARS = 6
MIN_COUNT = 5
# A word's form must be so many times as frequent as the word.
TIMES = 5
# Words that a task counts before it hands them on, and words that share one index.
HELD_WORDS = 500_000
SHARD_WORDS = 20_000
# Words of a shard that are searched at a time.
AT_ONCE = 10_000


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for long and frequent enough words of ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()

        def found() -> pd.DataFrame:
            some = ((w.decode(), n) for w, n in held.items())
            return pd.DataFrame([r for r in some if len(r[0]) >= min_chars], columns=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(WORD.findall((text or "").encode("utf-8", "replace").translate(SMALL)))
                if len(held) > HELD_WORDS:
                    yield found()
                    held.clear()
        yield found()

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def halves(word: Column, size: Column) -> list[Column]:
    """The two halves that a word of ``size`` characters would have, if it began or ended as
    ``word`` does; the side stands before each."""
    first = F.floor(size / 2).cast("int")
    return [F.concat(F.lit("<"), F.substring(word, F.lit(1), first)),
            F.concat(F.lit(">"), F.right(word, size - first))]


def shards(words: DataFrame, shard_words: int) -> DataFrame:
    """Words dealt to shards: ``shard``, ``side``, ``word``, ``n``, ``sought`` (whether the row is to
    be searched for or to be found).

    Words that share a half meet in one shard.  A half of more than ``shard_words`` words is
    dealt to a square of shards, in which each part of its words meets each other part."""
    size = F.length("word")
    keys = {True: F.array(*halves(F.col("word"), size)),
            False: F.array_distinct(F.array(*[h for d in (-1, 0, 1) for h in halves(F.col("word"), size + d)]))}
    rows = [words.select("word", "n", F.explode(key).alias("half"), F.lit(sought).alias("sought"))
            for sought, key in keys.items()]
    crowds = rows[False].groupBy("half").count().where(F.col("count") > shard_words).select(
        "half", F.ceil(F.col("count") / shard_words).cast("int").alias("parts"))
    shard_count = max(1, math.ceil(words.count() * 4 / shard_words))
    dealt = rows[True].union(rows[False]).join(crowds, "half", "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cell = dealt.select("*", own.alias("own"), other.alias("other"))
    place = F.when(F.col("sought"), F.struct("own", "other")).otherwise(
        F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    side = F.substring("half", 1, 1)
    return cell.select(
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("half"), F.lit(shard_count)))
        .otherwise(F.xxhash64("half", place)).alias("shard"), side.alias("side"), "word", "n", "sought")


def one_edit_away(index: FMIndex, text: np.ndarray, start: np.ndarray, size: np.ndarray,
                  exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sought word and the place where a word one edit away starts in the index.

    Sought word ``i`` is ``text[start[i]:start[i] + size[i]]``, its last character first, as the
    index is searched.  Its first ``exact[i]`` characters there must be found unchanged.  A pair
    may come more than once."""
    breaks = np.flatnonzero(index.before == 0)
    n = len(start)
    # Ranges of suffixes that match so far: without an edit, and with one.
    plain = np.arange(n), np.zeros(n, dtype=np.int64), np.full(n, index.smaller[1])
    edited = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    found = []

    def join(*parts):
        return tuple(map(np.concatenate, zip(*parts)))

    def step(states, at):
        """The ranges with the next character of their word put in front."""
        word, low, high = states
        symbol = text[start[word] + at]
        known = symbol < len(index.smaller) - 1
        word, symbol, low, high = word[known], symbol[known], low[known], high[known]
        low, high = index.back(symbol, low), index.back(symbol, high)
        live = low < high
        return word[live], low[live], high[live]

    for at in range(int(size.max(initial=0)) + 1):
        word, low, high = (s[exact[plain[0]] <= at] for s in plain)
        of, symbol, before, until = index.tree.symbols(low, high)
        inside = symbol > 0
        of, symbol = of[inside], symbol[inside]
        longer = word[of], index.smaller[symbol] + before[inside], index.smaller[symbol] + until[inside]
        edited = join(edited, longer)  # the index has a character more
        ends = size[edited[0]] == at
        if ends.any():
            which, low_end, high_end = (s[ends] for s in edited)
            zero = np.zeros(len(which), dtype=np.int64)
            first, last = index.tree.rank(zero, low_end), index.tree.rank(zero, high_end)
            whole = np.repeat(np.arange(len(which)), last - first)
            nth = np.arange(len(whole)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            found.append((which[whole], index.place[breaks[first[whole] + nth]]))
            edited = tuple(s[~ends] for s in edited)
        plain = tuple(s[size[plain[0]] > at] for s in plain)
        goes_on = size[word] > at
        shorter = word[goes_on], low[goes_on], high[goes_on]  # the index lacks this character
        other = (size[longer[0]] > at) & (symbol != text[np.minimum(start[longer[0]] + at, len(text) - 1)])
        replaced = tuple(s[other] for s in longer)
        edited = join(step(edited, at), shorter, replaced)
        plain = step(plain, at)
    return join(*found) if found else (np.zeros(0, dtype=np.int64),) * 2


def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of a shard: for each sought word how many, and the most frequent one."""
    parts = []
    for side, some in rows.groupby("side"):
        held = some[~some["sought"]].drop_duplicates("word").sort_values(["n", "word"], ascending=[False, True])
        sought = some[some["sought"]]
        if held.empty or sought.empty:
            continue
        names, counts = held["word"].to_numpy(), held["n"].to_numpy()
        # Search goes from the last character to the first: words that share their beginning
        # are indexed backwards.
        turn = slice(None, None, -1) if side == "<" else slice(None)
        back = slice(None) if side == "<" else slice(None, None, -1)
        letters = np.frombuffer("\0".join(w[turn] for w in names).encode("utf-32-le"), dtype="<u4")
        alphabet = np.unique(np.r_[0, letters])
        index = FMIndex(np.searchsorted(alphabet, letters))
        starts = np.r_[0, np.cumsum([len(w) + 1 for w in names])]
        for i in range(0, len(sought), AT_ONCE):
            words = sought["word"].to_numpy()[i:i + AT_ONCE]
            size = np.array([len(w) for w in words])
            text = np.frombuffer("".join(w[back] for w in words).encode("utf-32-le"), dtype="<u4")
            code = np.minimum(np.searchsorted(alphabet, text), len(alphabet) - 1)
            code = np.where(alphabet[code] == text, code, len(alphabet))
            word, place = one_edit_away(index, code, np.cumsum(size) - size, size,
                                        size // 2 if side == "<" else size - size // 2)
            pairs = np.unique(word * len(starts) + np.searchsorted(starts, place))
            word, near = pairs // len(starts), pairs % len(starts)
            if side == ">":  # those that also share the first half are found on the other side
                new = [not names[b].startswith(words[a][:len(words[a]) // 2]) for a, b in zip(word, near)]
                word, near = word[new], near[new]
            at, first, many = np.unique(word, return_index=True, return_counts=True)
            parts.append(pd.DataFrame({"word": words[at], "n_near": many, "near": names[near[first]],
                                       "near_n": counts[near[first]]}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word``, ``n_near`` (words one edit away) and the most frequent of them as ``near`` and
    ``near_n``, for words that have any; of equally frequent ones the first in order."""
    found = shards(words, shard_words).groupBy("shard").applyInPandas(
        search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``form``.

    Each round doubles the steps taken.  Forms grow more frequent by a factor, so there are few."""
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(now.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def variants(docs: DataFrame, times: int = TIMES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Every frequent word of ``text`` with its ``form``, the most frequent word one edit away if
    that is ``times`` as frequent, its ``root``, where forms lead in the end (the word itself
    without one), and ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words, and repeated rows count each time.  Other columns
    are not read.  An empty table gives an empty result.  A word may be of any length."""
    words = written(word_counts(docs), "words")
    close = near_words(words, shard_words)
    is_form = F.col("near_n") >= times * F.col("n")
    found = written(words.join(close, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

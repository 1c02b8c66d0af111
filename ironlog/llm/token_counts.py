"""How many tokens a text has, without naming them.

Each word starts as a chain of symbols.  A heap gives the neighbouring pair that the
vocabulary merges first; merging it ties its neighbours to the new symbol.  A word has as
many tokens as it had symbols, less the merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ironlog.llm.tokens import DROPS_SPACE, LETTERS, byte_letters, special_names

# Counts remembered per worker process; beyond it, memory is emptied and words are counted anew.
REMEMBERED = 1_000_000
# Longer stretches without a blank are rare and not worth remembering.
MEMORABLE = 60
# Bytes of a text that are cut into words at a time.
STRETCH = 1 << 20
BLANK = re.compile(rb"[ \t-\r]")


class Words(dict):
    """Token counts of words, each spelled with the letters of a byte-pair vocabulary."""

    def __init__(self, model: dict):
        super().__init__()
        self.end = model["end_of_word_suffix"] or ""
        self.rank = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}.get
        letters = [chr(i) for i in ({*range(256)} - set(byte_letters())) | set(byte_letters().values())]
        if not {s for c in letters for s in (c, c + self.end)} <= set(model["vocab"]):
            raise ValueError("the vocabulary lacks symbols for some bytes")

    def __missing__(self, word: str) -> int:
        rank, chain = self.rank, [*word[:-1], word[-1:] + self.end]
        n = count = len(chain)
        left, right = [*range(-1, n - 1)], [*range(1, n + 1)]
        # A pair in the heap is its rank and place in one number.
        heap = [r * n + i for i, pair in enumerate(zip(chain, chain[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            order, i = divmod(heapq.heappop(heap), n)
            j = right[i]
            if j == n or rank((chain[i], chain[j])) != order:
                continue  # one of the two has been merged since
            count -= 1
            chain[i], chain[j] = chain[i] + chain[j], None
            right[i] = after = right[j]
            if after < n:
                left[after] = i
                if (r := rank((chain[i], chain[after]))) is not None:
                    heapq.heappush(heap, r * n + i)
            if i and (r := rank((chain[left[i]], chain[i]))) is not None:
                heapq.heappush(heap, r * n + left[i])
        if n <= MEMORABLE:
            self[word] = count
        return count


class TokenCounter(dict):
    """Counts tokens as a vocabulary file of the ``tokenizers`` library gives them.

    Works for byte-pair vocabularies whose words never span a blank.  Names of special
    tokens in a text count as one token each.  As a dict, it maps stretches between blanks
    (UTF-8, ASCII capitals made small) to their counts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        settings = json.loads(tokenizer.to_str())
        self.normalizer, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        if (settings["model"]["type"] != "BPE" or "Lowercase" not in json.dumps(settings["normalizer"])
                or "Removed" not in json.dumps(settings["pre_tokenizer"])):
            raise ValueError(f"{path} is no byte-pair vocabulary that drops case and blanks")
        self.words, self.letters, self.names = Words(settings["model"]), byte_letters(), special_names(settings)

    def __missing__(self, stretch: bytes) -> int:
        count = 0
        for word in DROPS_SPACE.findall(stretch.decode()):
            if LETTERS.fullmatch(word) and (word.isascii() or word.islower()):
                count += self.words[word.encode().decode("latin-1").translate(self.letters)]
            else:
                cut = self.cutter.pre_tokenize_str(self.normalizer.normalize_str(word))
                count += sum(self.words[letters] for letters, _ in cut)
        if len(stretch) <= MEMORABLE:
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        for memory in (self, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        parts = self.names.split(text) if self.names else [text]
        total = len(parts) - 1
        for part in parts:
            data = part.encode("utf-8", "replace").lower()
            start = 0
            while start < len(data):
                blank = BLANK.search(data, start + STRETCH)
                stop = blank.end() if blank else len(data)
                total += sum(map(self.__getitem__, data[start:stop].split()))
                start = stop
        return total


@cache
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, kept with its words from task to task."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column as a long.

    Null and empty texts have none.  Each row is counted on its own, so repeated rows and
    empty tables need no care.  Very long texts are counted a stretch at a time."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer)
        for batch in texts:
            yield pd.Series([counter.count(t or "") for t in batch], dtype="int64")

    return count(text)

"""Passages of benchmark items in documents.

Each task indexes the words of its documents and looks up all phrases of the benchmark
in that index, so the cost of a phrase doesn't depend on how much text there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ironlog.llm.fm_index import FMIndex
from ironlog.llm.words import words

WINDOW = 10
# Documents are indexed together up to this many words.
SHARD_WORDS = 1_000_000
# Items looked for in one pass over the documents; more items take more passes.
PASS_ITEMS = 100_000
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass
class Phrases:
    """Distinct windows of benchmark items as word numbers, and the items that have each."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str | None]
    shortest: int

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            seq = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
            for i in range(max(1, len(seq) - window + 1) if seq else 0):
                owners.setdefault(tuple(seq[i:i + window]), set()).add(item)
        table = np.zeros((len(owners), window), dtype=np.int64)
        for i, w in enumerate(owners):
            table[i, window - len(w):] = w
        return cls(numbers, table, np.r_[0, np.cumsum([len(o) for o in owners.values()])].astype(np.int64),
                   np.array([o for own in owners.values() for o in sorted(own)], dtype=np.int64),
                   [name for name, _ in items], min(map(len, owners), default=window))

    def find(self, texts: list[str | None]) -> list[tuple[int, list[dict], list[str]]]:
        """Per text: words, spans of words inside occurring windows, and names of the items.

        Words that no item has can't lie in a window, nor can runs of other words shorter
        than the shortest window; the index leaves them out."""
        numbered = [[self.numbers.get(w, 0) for w in words(t)] for t in texts]
        size = np.array([len(n) for n in numbered], dtype=np.int64)
        begin = np.cumsum(size + 1) - size - 1  # a break follows every text
        seq = np.zeros(int((size + 1).sum()), dtype=np.int64)
        for at, n in zip(begin, numbered):
            seq[at:at + len(n)] = n
        edge = np.flatnonzero(np.diff(np.r_[0, seq > 0, 0]))
        runs = edge.reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self.shortest]
        hit = np.zeros(len(seq) + 1, dtype=np.int64)
        named: list[set[str]] = [set() for _ in texts]
        if len(runs) and len(self.windows):
            length = runs[:, 1] - runs[:, 0] + 1  # with the break after each
            kept = np.arange(length.sum()) + np.repeat(runs[:, 0] - np.cumsum(length) + length, length)
            index = FMIndex(seq[kept])
            low, high = index.search(self.windows)
            count = np.maximum(high - low, 0)
            which = np.repeat(np.arange(len(count)), count)
            row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            start = kept[index.locate(row)]
            np.add.at(hit, start, 1)
            np.add.at(hit, start + (self.windows > 0).sum(axis=1)[which], -1)
            text = np.searchsorted(begin, start, "right") - 1
            for t, w in np.unique(np.column_stack([text, which]), axis=0).tolist():
                named[t].update(self.names[i] for i in self.items[self.first_item[w]:self.first_item[w + 1]]
                                if self.names[i] is not None)
        edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(hit) > 0])).reshape(-1, 2)
        owner = np.searchsorted(begin, edges[:, 0], "right") - 1
        found: list[list[dict]] = [[] for _ in texts]
        for t, (a, b) in zip(owner.tolist(), (edges - begin[owner][:, None]).tolist()):
            found[t].append({"start": a, "stop": b})
        return [(int(n), s, sorted(i)) for n, s, i in zip(size, found, named)]


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
             shard_words: int = SHARD_WORDS, pass_items: int = PASS_ITEMS) -> DataFrame:
    """Where ``window`` words in a row of an item's ``text`` stand in a document.

    An item of fewer words is one window.  The result has ``row`` (all columns of
    ``docs``), ``n_words``, ``spans`` (merged; in words from 0) and ``items`` (distinct
    ``item_id`` as text, sorted; null ones are left out).  Null texts have no words.
    ``benchmark`` is taken in passes of ``pass_items`` rows, so neither side is held whole.
    """
    spark = docs.sparkSession
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:long,stop:long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    schema = T.StructType(found.schema.fields)
    passes = max(1, -(-benchmark.count() // pass_items))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for number in range(passes):
        items = benchmark.where(part == number).select(F.col("item_id").cast("string"), "text").collect()
        phrases = spark.sparkContext.broadcast(Phrases.of([tuple(r) for r in items], window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            size = 0
            for batch in batches:
                held.append(batch)
                size += batch.column(0).field("text").nbytes // 6
                if size >= shard_words:
                    yield from _searched(held, phrases.value)
                    held, size = [], 0
            if held:
                yield from _searched(held, phrases.value)

        found = found.mapInArrow(search, schema)
    return found


def _searched(held: list[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """The batches of one shard with what was found added to what they had."""
    results = iter(phrases.find([t for b in held for t in b.column(0).field("text").to_pylist()]))
    for batch in held:
        n_words, spans, items = [], [], []
        for old_spans, old_items in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            n, new_spans, new_items = next(results)
            n_words.append(n)
            spans.append(merged(old_spans + new_spans) if old_spans else new_spans)
            items.append(sorted({*old_items, *new_items}))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(spans, SPANS),
             pa.array(items, pa.list_(pa.string()))], batch.schema.names)


def merged(spans: list[dict]) -> list[dict]:
    """Spans in order, those that touch or overlap made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["stop"])):
        if out and span["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], span["stop"])
        else:
            out.append(dict(span))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a window of a benchmark item; columns unchanged."""
    return passages(docs, benchmark, window).where(F.size("spans") == 0).select("row.*")

"""Token ids of a corpus on disk, compressed by a grammar.

The store is a Parquet table with one row per block of consecutive documents.  Within a
block, pairs of ids that occur often are replaced by new symbols, again and again
(Re-Pair).  A row holds the rules, how many ids each symbol stands for, and what is
left of the ids, so that any stretch can be decoded without the rest of the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironlog.llm.tokens import batches_of, word_tokenizer

END_ID = 2
# A block is closed once it has this many ids; a document is never divided.
BLOCK_TOKENS = 1_000_000
MAX_ROUNDS = 10
# A pair must occur this often in a block to be replaced, and one round replaces at most
# this many different pairs.
MIN_COUNT = 24
RULES_PER_ROUND = 2_000
# Rounds end once one shortens the sequence by less than this share.
LEAST_GAIN = 0.01
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
    ("first_rule", pa.int32()), ("left", pa.list_(pa.int32())), ("right", pa.list_(pa.int32())),
    ("spans", pa.list_(pa.int32())), ("symbols", pa.list_(pa.int32()))])


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Sixteen well-mixed bits of each pair."""
    if pairs.dtype == np.uint32:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def compress(ids: np.ndarray, closing: int) -> tuple[int, np.ndarray, np.ndarray]:
    """First rule's symbol, rules (two symbols each) and the shortened sequence.

    Each round counts neighbouring pairs and replaces the most frequent ones at once;
    where two overlap, the more frequent wins.  No rule continues after ``closing``, so
    documents that end with it stay apart."""
    first = int(ids.max(initial=closing)) + 1
    seq, rules, symbol = ids.astype(np.uint32), [], first
    for _ in range(MAX_ROUNDS):
        if len(seq) < 2:
            break
        # Two symbols make one number, a short one as long as all symbols fit in 16 bits.
        kind, half = (np.uint32, 16) if symbol <= 1 << 16 else (np.uint64, 32)
        wide, shift = seq.astype(kind, copy=False), kind(half)
        pairs = wide[:-1] << shift | wide[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(counts >= MIN_COUNT)
        often = often[ordered[starts[often]] >> shift != closing]
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:RULES_PER_ROUND]]
        chosen = ordered[starts[often]]
        # A small table finds each place's pair; of two pairs in one slot, one waits a round.
        slots = np.zeros(1 << 16, dtype=np.int32)
        slots[_slot(chosen)] = np.arange(len(chosen))
        place = slots[_slot(pairs)]
        weight = np.zeros(len(pairs) + 2, dtype=np.int32)
        weight[1:-1] = np.where(chosen[place] == pairs, counts[often].astype(np.int32)[place], 0)
        # Of overlapping pairs the heavier stays, of equally heavy ones the first.
        at = np.flatnonzero((weight[1:-1] > weight[:-2]) & (weight[1:-1] >= weight[2:]))
        used = np.bincount(place[at], minlength=len(chosen)) > 0
        seq[at] = (symbol - 1 + np.cumsum(used))[place[at]]
        keep = np.ones(len(seq), dtype=bool)
        keep[at + 1] = False
        seq = seq[keep]
        pair = chosen[used].astype(np.int64)
        rules.append(np.column_stack([pair >> half, pair & (1 << half) - 1]))
        symbol += len(pair)
        if len(at) < len(seq) * LEAST_GAIN:
            break
    table = np.vstack(rules) if rules else np.zeros((0, 2), dtype=np.int64)
    return first, table, seq


def spans(first: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; a rule uses only ids and earlier rules."""
    size = np.zeros(len(rules), dtype=np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        size[i] = (size[a - first] if a >= first else 1) + (size[b - first] if b >= first else 1)
    return size


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    seq = symbols.astype(np.int64)
    while len(deep := np.flatnonzero(seq >= first)):
        out = np.repeat(seq, 1 + (seq >= first))
        at = deep + np.arange(len(deep))
        out[at], out[at + 1] = rules[seq[deep] - first].T
        seq = out
    return seq


def block(shard: int, number: int, doc_ids: list, codes: list[bytes], closing: int) -> pa.RecordBatch:
    """One row of the store, for documents in a row."""
    seq = np.frombuffer(b"".join(codes), dtype="<u4")
    first, rules, symbols = compress(seq, closing)
    row = [shard, number, len(seq), doc_ids, np.array([len(c) // 4 for c in codes]), first,
           rules[:, 0], rules[:, 1], spans(first, rules), symbols]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)


def token_ids(row: dict, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, decoding only the symbols around them.

    ``row`` maps the column names of the store to values."""
    symbols, sizes = np.asarray(row["symbols"]), np.asarray(row["spans"], dtype=np.int64)
    rules = np.column_stack([row["left"], row["right"]]).astype(np.int64)
    size = np.ones(len(symbols), dtype=np.int64)
    composed = symbols >= row["first_rule"]
    size[composed] = sizes[symbols[composed] - row["first_rule"]]
    ends = np.cumsum(size)
    stop = row["n_tokens"] if stop is None else stop
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], row["first_rule"], rules)[start - skipped:stop - skipped]


def encode(docs: DataFrame, tokenizer: str, end_id: int = END_ID,
           block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The rows of a token store over ``doc_id`` and ``text``, in ascending ``doc_id``.

    Documents are dealt to tasks by ranges of ``doc_id``, each task (``shard``) encodes its
    documents in order.  A null text counts as empty and has the end id alone; rows without
    a ``doc_id`` come first, rows that repeat one follow each other.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, here = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        number, size, ids, codes = 0, 0, [], []
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for some in batches_of(list(rows)):
                for (doc_id, _), code in zip(some, words.encode([t or "" for _, t in some])):
                    ids.append(doc_id)
                    codes.append(code + end)
                    size += len(code) // 4 + 1
                    if size >= block_tokens:
                        yield block(here, number, ids, codes, end_id)
                        number, size, ids, codes = number + 1, 0, [], []
        if ids:
            yield block(here, number, ids, codes, end_id)

    kinds = {"int32": "int", "int64": "long", "list<item: int32>": "array<int>",
             "list<item: int64>": "array<long>"}
    schema = ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in BLOCKS)
    return (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text").mapInArrow(shard, schema))


def documents(store: DataFrame) -> DataFrame:
    """Every document of a store, decoded: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers.

    Only block sizes are summed across the store, first within shards and then over them."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: c[i].values.to_numpy(zero_copy_only=False)
                       if pa.types.is_list(c.type) and n != "doc_ids" else c[i].as_py()
                       for n, c in zip(batch.schema.names, batch.columns)}
                data = token_ids(row).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"].astype(np.int64))
                starts = ends - row["lengths"]
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                    ["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = store.select("shard", "block", "n_tokens")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.join(shards, "shard").select(
        "shard", "block", (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("base"))
    rows = store.mapInArrow(decode, "shard int, block int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(bases, ["shard", "block"]).select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")

"""Which tokens of two vocabularies stand for the same text, and how widely each pair does.

Both tokenizers cut the same bytes.  Wherever tokens of both end, a group closes, and every
token of the one is linked with every token of the other in it.  Documents are gathered in
blocks.  For each pair of ids, a block holds a bitmap of the documents that have it linked,
and further bitmaps, one per binary digit, of how many links beyond the first they have.
Bit counts over all blocks say how many documents hold a pair; the blocks' bitmaps then
carry these numbers back to the documents.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironlog.llm.inputs import written
from ironlog.llm.tokens import KEEPS_SPACE, WordTokenizer

# Both vocabularies begin a token at a blank that follows another character.
WORD_START = re.compile(r"(?<=\S) ")
# So does every word of the second, whatever other white space stands before the blank.
PIECE_START = re.compile(r"(?<=[^ ]) ")
# Distinct words remembered per worker process; longer ones are rare and not worth it.
REMEMBERED = 1_000_000
MEMORABLE = 100
# A block is closed at so many links, or documents.
BLOCK_LINKS = 4_000_000
BLOCK_DOCUMENTS = 1 << 16
# Groups with more links than this are counted by their distinct ids.
MANY_LINKS = 4096
# Bits of a pair's number that hold the second id.
ID_BITS = 20
# Stands for a missing doc_id inside a block.
NO_ID = -(1 << 63)
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), *[(n, pa.list_(pa.int64())) for n in NUMBERS],
    ("groups_sha256", pa.list_(pa.string())),
    ("pair", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32())), ("links", pa.list_(pa.int64())),
    ("bitmap_pair", pa.list_(pa.int32())), ("digit", pa.list_(pa.int32())), ("bits", pa.list_(pa.int32())),
    ("packed", pa.binary()), ("places", pa.binary())])
SCHEMA = ", ".join(f"{f.name} " + {
    "int64": "long", "binary": "binary", "list<item: int64>": "array<long>", "list<item: int32>": "array<int>",
    "list<item: string>": "array<string>"}[str(f.type)] for f in BLOCKS)


def stretches(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A long text in parts that begin at words, without the blank in between."""
    start = 0
    while cut := WORD_START.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class Pieces(dict):
    """Ids of words in a ``sentencepiece`` vocabulary, as bytes; None for a word that the ids
    don't give back byte for byte.  Names of special tokens are ordinary text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.blank = self.model.piece_to_id("▁")

    def __missing__(self, word: str) -> bytes | None:
        ids = self.model.encode(word) or [self.blank]
        same = b"".join([self.spelled[i] for i in ids]) == (" " + word).encode("utf-8", "replace")
        code = array("I", ids).tobytes() if same else None
        if len(word) <= MEMORABLE:
            self[word] = code
        return code


class Aligner:
    """Groups and links of texts for two vocabularies: a byte-level one of ``tokenizers``, which
    gives back any text, and one of ``sentencepiece``."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = WordTokenizer(a_path, names_are_text=True), Pieces(b_path)
        if self.a.words is not KEEPS_SPACE:
            raise ValueError(f"{a_path} is no byte-level vocabulary that keeps blanks")
        a_names = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        self.sizes = [np.array([len(t) for t in names]) for names in (a_names, self.b.spelled)]
        # What is written for each id within a group and at the end of its side, in eight bytes.
        written = [f"{i}{end}" for names, ends in ((a_names, ",|"), (self.b.spelled, ",;"))
                   for i in range(len(names)) for end in ends]
        self.written = np.array(written, dtype="S8")

    def stretch(self, text: str) -> tuple[list[int], bytes, list[np.ndarray]] | None:
        """Numbers, groups as text, and linked pairs with how often they are linked."""
        if len(self.b) > REMEMBERED:
            self.b.clear()
        codes = list(map(self.b.__getitem__, PIECE_START.split(text)))
        if None in codes:
            return None
        ids = [np.frombuffer(code, dtype="<u4").astype(np.int64)
               for code in (self.a.encode([" " + text])[0], b"".join(codes))]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        is_end = np.zeros((2, ends[0][-1] + 1), dtype=bool)
        for mark, end in zip(is_end, ends):
            mark[end] = True
        closes = [is_end[1][ends[0]], is_end[0][ends[1]]]
        group = [np.cumsum(c) - c for c in closes]
        last = [np.flatnonzero(c) + 1 for c in closes]
        size = [np.diff(e, prepend=0) for e in last]
        first = [e - s for e, s in zip(last, size)]
        order = np.empty(len(ids[0]) + len(ids[1]), dtype=np.int64)
        order[np.arange(len(ids[0])) + first[1][group[0]]] = 2 * ids[0] + closes[0]
        order[np.arange(len(ids[1])) + last[0][group[1]]] = 2 * (len(self.sizes[0]) + ids[1]) + closes[1]
        links = size[0] * size[1]
        many = np.flatnonzero(links > MANY_LINKS)
        each = np.where(links > MANY_LINKS, 0, size[1])[group[0]]
        place = np.arange(each.sum()) + np.repeat(first[1][group[0]] - (np.cumsum(each) - each), each)
        pairs, times = [np.repeat(ids[0] << ID_BITS, each) | ids[1][place]], [np.ones(len(place), dtype=np.int64)]
        for g in many:
            (a, n), (b, m) = (np.unique(i[f[g]:e[g]], return_counts=True) for i, f, e in zip(ids, first, last))
            pairs.append((a[:, None] << ID_BITS | b).ravel())
            times.append((n[:, None] * m).ravel())
        return ([len(ids[0]), len(ids[1]), len(links), int(links.sum())],
                self.written[order].tobytes().translate(None, b"\0"),
                [np.concatenate(pairs), np.concatenate(times)])

    def align(self, text: str | None) -> tuple[np.ndarray, str, np.ndarray]:
        """A text's numbers, the checksum of its groups, and its linked pairs with their times."""
        total, checksum, every = np.zeros(len(NUMBERS), dtype=np.int64), hashlib.sha256(), []
        nothing = total, "", np.zeros((2, 0), dtype=np.int64)
        if not text:
            return nothing
        rest = b""
        for part in stretches(text):
            if (found := self.stretch(part)) is None:
                return nothing
            checksum.update(rest + found[1][:-1])
            total, rest = total + found[0], b";"
            every.append(found[2])
        return total, checksum.hexdigest(), np.hstack(every)


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two vocabulary files, kept with its words from task to task."""
    return Aligner(a_path, b_path)


def pack_bitmaps(pair: np.ndarray, doc: np.ndarray, times: np.ndarray, n_docs: int) -> dict:
    """Bitmaps of the documents that hold each pair, from entries in any order.

    Digit 0 marks the documents that hold a pair at all, digit k + 1 those whose number of
    further links has binary digit k.  A bitmap over a sixteenth full is kept as bits, any
    other as the places of its bits."""
    key = pair << 16 | doc
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    times = np.add.reduceat(times[order], first) if len(first) else times
    pair, doc = key[first] >> 16, (key[first] & 0xFFFF).astype("<u2")
    pairs, slot, held = np.unique(pair, return_inverse=True, return_counts=True)
    found, more = [(0, slot, doc)], times - 1
    for digit in range(int(more.max(initial=0)).bit_length()):
        has = more >> digit & 1 == 1
        found.append((digit + 1, slot[has], doc[has]))
    out = {"pair": pairs, "documents": held, "links": np.bincount(slot, times, len(pairs)).astype(np.int64)}
    heads, packed, places = [], [], []
    for digit, slots, docs in found:
        which, start, bits = np.unique(slots, return_index=True, return_counts=True)
        heads.append(np.column_stack([which, np.full(len(which), digit), bits]))
        full = bits > n_docs // 16
        for i in np.flatnonzero(full):
            row = np.zeros(n_docs, dtype=bool)
            row[docs[start[i]:start[i] + bits[i]]] = True
            packed.append(np.packbits(row).tobytes())
        places.append(docs[np.repeat(~full, bits)].tobytes())
    head = np.vstack(heads)
    return out | {"bitmap_pair": head[:, 0], "digit": head[:, 1], "bits": head[:, 2],
                  "packed": b"".join(packed), "places": b"".join(places)}


def sum_over_links(block: dict, n_docs: int, value: np.ndarray) -> np.ndarray:
    """For each document of a block, the sum of ``value`` (one number per pair) over its links."""
    total = np.zeros(n_docs, dtype=np.int64)
    weight = value[block["bitmap_pair"]] << np.maximum(np.asarray(block["digit"], dtype=np.int64) - 1, 0)
    bits = np.asarray(block["bits"])
    full = bits > n_docs // 16
    np.add.at(total, np.frombuffer(block["places"], dtype="<u2"), np.repeat(weight[~full], bits[~full]))
    width = (n_docs + 7) // 8
    rows = np.frombuffer(block["packed"], dtype=np.uint8).reshape(-1, width) if width else np.zeros((0, 0), np.uint8)
    for row, w in zip(rows, weight[full]):
        total += w * np.unpackbits(row, count=n_docs)
    return total


def linked_blocks(docs: DataFrame, a_path: str, b_path: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """One row per block of documents: their numbers, and the bitmaps of their linked pairs."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(a_path, b_path).align, TaskContext.get().partitionId() << 32
        ids, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            pair, times = np.hstack([f[2] for f in found])
            doc = np.repeat(np.arange(len(found)), [f[2].shape[1] for f in found])
            row = {"block": number, "doc_id": ids, "groups_sha256": [f[1] for f in found],
                   **dict(zip(NUMBERS, np.array([f[0] for f in found]).T)),
                   **pack_bitmaps(pair, doc, times, len(found))}
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in BLOCKS], schema=BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py() if doc_id.is_valid else NO_ID)
                found.append(align(text.as_py()))
                size += found[-1][2].shape[1]
                if size >= block_links or len(ids) == BLOCK_DOCUMENTS:
                    yield block()
                    number, ids, found, size = number + 1, [], [], 0
        if ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SCHEMA)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Every linked pair: ``pair``, ids ``a`` and ``b``, how many ``documents`` hold it, how many
    ``links`` it has, and whether no other pair with the same ``a`` is in more documents (``best``).

    Each document is in one block, so a pair's bitmaps never share a bit, and the bits of all
    of them together are the sum of each block's."""
    held = blocks.select(F.explode(F.arrays_zip("pair", "documents", "links")).alias("p")).select("p.*")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")).select(
        "pair", F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"),
        "documents", "links")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "a", "b", "documents", "links",
                                         (F.col("documents") == F.col("most")).alias("best"))


def aligned(docs: DataFrame, a_path: str, b_path: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Numbers of every document: tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most widespread of its first id), ``count_sum`` (documents that
    hold the pair, over all links) and ``groups_sha256``, a checksum of the groups as text.

    Null and empty texts, and those that a tokenizer doesn't give back as they are, have
    zeros and an empty checksum.  Rows that repeat a ``doc_id``, or lack one, count as
    documents of their own.  A very long text is a block of its own.  An empty table gives
    an empty result; columns besides ``doc_id`` and ``text`` are not read."""
    blocks = written(linked_blocks(docs, a_path, b_path, block_links), "aligned-blocks")
    counts = pair_counts(blocks).select("pair", F.col("documents").alias("held"), "best")
    used = blocks.select("block", F.posexplode("pair").alias("slot", "pair")).join(counts, "pair").select(
        F.col("block").alias("of"), "slot", "held", "best")

    def score(block: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        row, pairs = block.iloc[0], pairs.sort_values("slot")
        held, best = pairs["held"].to_numpy(np.int64), pairs["best"].to_numpy(np.int64)
        n = len(row["doc_id"])
        return pd.DataFrame({
            "doc_id": row["doc_id"], **{c: row[c] for c in NUMBERS},
            "n_best": sum_over_links(row, n, best), "count_sum": sum_over_links(row, n, held),
            "groups_sha256": row["groups_sha256"]})

    longs = ", ".join(f"{c} long" for c in ("doc_id", *NUMBERS, "n_best", "count_sum"))
    scored = (blocks.drop("pair", "documents", "links").groupBy("block").cogroup(used.groupBy("of"))
              .applyInPandas(score, f"{longs}, groups_sha256 string"))
    return scored.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

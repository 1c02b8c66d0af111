"""Packing tokenised documents into training sequences of a fixed length.

Vector best fit: a sequence has room left in three respects, tokens, documents and
attention cost (the sum of squared lengths).  The longest pieces go first, each to the
open sequence that it leaves with the smallest weighted rest while all three hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ironlog.llm.tokens import batches_of, word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together in one task.  More of them waste a little less at the end of a
# group; sequences of one group are never completed from another.
GROUP_PIECES = 40_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
           end_id: int = END_ID) -> DataFrame:
    """Every document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Only the first piece of a
    longer document may be shorter.  A null text counts as empty and has the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for rows in batches_of(list(zip(*(c.to_pylist() for c in batch.columns)))):
                out: list[tuple] = []
                for (doc_id, _), code in zip(rows, words.encode([t or "" for _, t in rows])):
                    code += end
                    n = len(code) // 4
                    first = (n - 1) % capacity + 1
                    bounds = [0, *range(first, n + 1, capacity)]
                    out += [(doc_id, i, a, b - a, code[4 * a:4 * b])
                            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(length: np.ndarray, capacity: int, max_documents: int, max_attention: int,
             weights: tuple[float, float, float] = (1.0, 1e-9, 1e-9)
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    ``weights`` say how much room left over counts in tokens, documents and attention cost.
    By default the last two only decide between sequences with equally many tokens left.

    Sequences in the same state are kept as one group with a count, and equal pieces are
    dealt to a whole group at once, so the work follows the number of distinct lengths.
    """
    n = len(length)
    sequence, offset = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    order = np.argsort(-length, kind="stable")
    room = np.array([capacity, max_documents, max_attention], dtype=np.int64)
    scale = np.array(weights) / room ** 2.0
    # One row per group of alike sequences: room left, first sequence, how many.
    rest = np.zeros((0, 3), dtype=np.int64)
    first, many = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    opened = 0
    at = 0
    for size in np.unique(length)[::-1]:
        need = np.array([size, 1, size * size], dtype=np.int64)
        left = int((length == size).sum())
        while left:
            fits = np.flatnonzero((rest >= need).all(axis=1))
            if len(fits):
                g = fits[(((rest[fits] - need) ** 2.0) @ scale).argmin()]
            else:
                each = int((room // need).min())
                if each < 1:
                    raise ValueError(f"a piece of {size} tokens exceeds a sequence's limits")
                g, count = len(many), max(1, left // each)
                rest = np.vstack([rest, room])
                first, many = np.append(first, opened), np.append(many, count)
                opened += count
            each = int((rest[g] // need).min())
            used = min(int(many[g]), left // each)
            if not used:
                used, each = 1, left
            if used < many[g]:  # the other sequences of the group stay as they are
                rest = np.vstack([rest, rest[g]])
                first, many = np.append(first, first[g] + used), np.append(many, many[g] - used)
                many[g] = used
            dealt = np.arange(used * each)
            rows = order[at:at + used * each]
            sequence[rows] = first[g] + dealt // each
            offset[rows] = capacity - rest[g, 0] + dealt % each * size
            rest[g] -= each * need
            at, left = at + used * each, left - used * each
        if len(many) > 4000:  # sequences without room need no more looking at
            open_ = (rest > 0).all(axis=1)
            rest, first, many = rest[open_], first[open_], many[open_]
    return sequence, offset


def pack(parts: DataFrame, capacity: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: int | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``parts`` with the ``sequence_id`` and ``offset`` of every row.

    ``parts`` is a stored table (it is counted first) with a ``length`` column; other
    columns are carried along, and columns of the two new names are replaced.  Rows are
    dealt to groups of about ``group_pieces`` by a hash of ``doc_id`` and ``piece``.
    Without limits of their own, documents and attention cost are bounded only by what
    ``capacity`` tokens allow.  An empty table gives an empty result.
    """
    parts = parts.drop("sequence_id", "offset")
    groups = max(1, math.ceil(parts.count() / group_pieces))
    limits = (capacity, max_documents or capacity, max_attention or capacity ** 2)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(dtype=np.int64), *limits)
        return rows.assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    schema = T.StructType([*parts.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return parts.groupBy(group).applyInPandas(fit, schema)

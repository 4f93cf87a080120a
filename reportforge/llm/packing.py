"""Pack token ids into rows of fixed length for training.

Best-fit decreasing: the longest pieces of text go first, each into the fullest row that
still has room.  A segment tree over free lengths finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ids: the row's tokens as little-endian 32-bit integers, padded to the row length.
#: cu_seqlens: where its segments start and end, from 0 to the number of tokens used.
#: position_resets: for each segment, the position in its document at which counting restarts.
#: doc_ids: the document of each segment.
PACKED = "ids binary, cu_seqlens array<int>, position_resets array<long>, doc_ids array<long>"
_ARROW = pa.schema(
    [
        ("ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)


class FreeRows:
    """Open rows by free length; ``best(n)`` takes one with the least room of n or more."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._change(free, 1)

    def best(self, length: int) -> tuple[int, int] | None:
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:  # a right child: what is longer lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.rows[free].pop(), free


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of segment numbers, none longer than ``capacity`` in total."""
    free, rows = FreeRows(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, room = free.best(lengths[i]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.add(row, room - lengths[i])
    return rows


def pack_block(docs: list[tuple[int | None, np.ndarray]], length: int, pad: int) -> pa.RecordBatch:
    """Pack one block of documents; longer ones are cut every ``length`` tokens."""
    segments = [(doc, at, ids[at : at + length]) for doc, ids in docs for at in range(0, len(ids), length)]
    packed = []
    for row in best_fit([len(s[2]) for s in segments], length):
        own = [segments[i] for i in row]
        ends = np.cumsum([0, *(len(s[2]) for s in own)])
        ids = np.full(length, pad, "<i4")
        ids[: ends[-1]] = np.concatenate([s[2] for s in own])
        packed.append((ids.tobytes(), ends.tolist(), [s[1] for s in own], [s[0] for s in own]))
    columns = zip(*packed, strict=True) if packed else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def pack(
    encoded: DataFrame,
    length: int = 2048,
    pad: int = 0,
    ids: str = "ids",
    doc_id: str = "doc_id",
    block_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack the ids of all documents into rows of ``length`` tokens.

    Each task packs its own documents in blocks of about ``block_tokens`` tokens, which
    bounds its memory; at most a few rows per block stay partly filled.  No token is lost:
    a document longer than a row is cut, and ``doc_ids`` with ``position_resets`` tell where
    each segment belongs.  Documents whose ids are null or empty take no room, and a
    document whose own id is null keeps null in ``doc_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for i, doc in enumerate(batch.column(0).to_pylist()):
                if ends[i + 1] > ends[i]:
                    block.append((doc, values[ends[i] : ends[i + 1]]))
                    held += int(ends[i + 1] - ends[i])
                if held >= block_tokens:
                    yield pack_block(block, length, pad)
                    block, held = [], 0
        if block:
            yield pack_block(block, length, pad)

    rows = encoded.select(F.col(doc_id).cast("long"), F.coalesce(F.col(ids), F.array().cast("array<int>")))
    return rows.mapInArrow(run, PACKED)

"""Packed token matrices for training, written in one pass over the texts.

Each task packs blocks of documents by best-fit-decreasing: the longest piece
first, each into the fullest row that has room, found in a segment tree over
free capacities. A block has thousands of rows, so closing it wastes next to nothing, and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.packing import CAPACITY, END_ID, default_tokenizer
from orderlake.llm.text import small_batches
from orderlake.llm.tokens import word_tokenizer
from orderlake.sources.tables import read_table

BLOCK_TOKENS = 8_000_000
SCHEMA = (
    "input_ids binary, position_ids binary, segment_ends array<int>, doc_ids array<long>, doc_starts array<long>"
)


class FreeRows:
    """Open rows by free capacity, in a segment tree that counts rows below each node."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """A row with the least free capacity of at least ``length``, and that capacity."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: what lies to the right starts further up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows as lists of piece numbers; every length is 1 to ``capacity``."""
    rows: list[list[int]] = []
    free_rows = FreeRows(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        row, free = free_rows.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free_rows.put(row, free - length)
    return rows


def _pack_block(pieces: list[tuple[int | None, int, np.ndarray]], capacity: int) -> pa.RecordBatch:
    rows = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), capacity)
    columns: tuple[list, ...] = ([], [], [], [], [])
    for row in rows:
        ids, positions = np.zeros(capacity, "<u4"), np.zeros(capacity, "<u4")
        ends = np.cumsum([len(pieces[p][2]) for p in row])
        for p, end in zip(row, ends):
            part = pieces[p][2]
            ids[end - len(part) : end] = part
            positions[end - len(part) : end] = np.arange(len(part))
        values = ids.tobytes(), positions.tobytes(), ends.tolist(), [pieces[p][0] for p in row], [pieces[p][1] for p in row]
        for column, value in zip(columns, values):
            column.append(value)
    types = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = ["input_ids", "position_ids", "segment_ends", "doc_ids", "doc_starts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def token_rows(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows of ``capacity`` tokens with all documents, ready for training.

    input_ids and position_ids are little-endian unsigned 32-bit numbers, ``capacity`` of
    each, zero after the last segment. Positions start anew with each segment.
    segment_ends are the segments' cumulative lengths, doc_ids their documents, and
    doc_starts their first token's number in the document: a document over
    ``capacity`` tokens is cut, and its pieces in order of doc_starts give it back.

    Every document ends with END_ID, so null and empty texts are one token.
    Repeated rows are packed each. An empty table gives no rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        pieces, held = [], 0
        for batch in small_batches(batches):
            encoded = tokenizer.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids = np.append(ids, END_ID).astype("<u4")
                pieces.extend((doc_id, start, ids[start : start + capacity]) for start in range(0, len(ids), capacity))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield _pack_block(pieces, capacity)
                    pieces, held = [], 0
        if pieces:
            yield _pack_block(pieces, capacity)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def write_token_rows(documents: DataFrame, tokenizer_path: str, path: str, capacity: int = CAPACITY) -> None:
    """Write :func:`token_rows` to a new Parquet folder."""
    token_rows(documents, tokenizer_path, capacity).write.parquet(path)


def token_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 4096 tokens."""
    return token_rows(read_table(spark, tables_dir, "documents"), default_tokenizer())

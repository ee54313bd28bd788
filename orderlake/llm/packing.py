"""Packing token sequences into rows of fixed length by exact complements.

How well documents fit together depends on their lengths alone, so packing
works on the number of pieces per length: a table no longer than a row has
tokens, at any corpus size. Each length, longest first, is completed with one, two or
three shorter ones whose sum is exactly the gap, as often as pieces last. What can't be
completed exactly goes to the tightest open row that has room. The
resulting plan says which rows the first, second, ... piece of each length
fills, and pieces look up their place by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import stored
from orderlake.llm.text import small_batches
from orderlake.llm.tokens import word_tokenizer
from orderlake.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
ROWS_PER_PART = 50_000


class Complements:
    """Available lengths, indexed so that sums of one, two or three are found by
    looking up what is missing."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts

    def pair(self, gap: int) -> tuple[int, ...]:
        """Two available lengths with sum ``gap``, the most unequal first."""
        if gap < 2:
            return ()
        there = self.counts[1:gap] > 0
        fits = np.flatnonzero(there & there[::-1]) + 1
        for short in fits[: len(fits) // 2 + 1]:
            if 2 * short != gap or self.counts[short] > 1:
                return (int(gap - short), int(short))
        return ()

    def filling(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths with sum ``gap``; none if there are none."""
        if self.counts[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        for longest in np.flatnonzero(self.counts[:gap] > 0)[::-1]:
            self.counts[longest] -= 1
            found = self.pair(gap - int(longest))
            self.counts[longest] += 1
            if found:
                return (int(longest), *found)
        return ()


def plan_rows(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Rows that hold all pieces: the lengths in a row, and how many such rows.

    ``counts[n]`` is the number of pieces of length n, for n up to ``capacity``."""
    counts = counts.copy()
    index, plan, alone = Complements(counts), [], np.zeros_like(counts)
    for length in range(capacity, 0, -1):
        while counts[length] > 0:
            counts[length] -= 1
            parts = (length, *index.filling(capacity - length)) if length < capacity else (length,)
            counts[length] += 1
            if sum(parts) < capacity:
                alone[length], counts[length] = counts[length], 0
                break
            used = np.bincount(parts, minlength=len(counts))
            times = int((counts[used > 0] // used[used > 0]).min())
            counts -= used * times
            plan.append((parts, times))
    return plan + _best_fit(alone, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit-decreasing over counted lengths: equal rows are filled together."""
    open_rows: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_rows if r >= length), default=None)
            parts, times = open_rows[room].pop() if room is not None else ((), left)
            if room is not None and not open_rows[room]:
                del open_rows[room]
            filled = min(times, left)
            if times > filled:
                open_rows.setdefault(room, []).append((parts, times - filled))
            rest = (capacity if room is None else room) - length
            open_rows.setdefault(rest, []).append(((*parts, length), filled))
            left -= filled
    return [row for rows in open_rows.values() for row in rows]


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: (length, first rank) as one ascending
    key, the row of the run's first piece, and the offset in the row."""
    used, first_row, runs = np.zeros(capacity + 1, np.int64), 0, []
    for parts, times in plan:
        offset = 0
        for length in parts:
            runs.append((length, used[length], first_row, offset))
            used[length] += times
            offset += length
        first_row += times
    runs.sort()
    lengths, ranks, rows, offsets = (np.array(x, dtype=np.int64) for x in zip(*runs)) if runs else (np.empty(0, np.int64),) * 4
    return (lengths << 48) + ranks, rows, offsets


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each is packed.

    ``pieces`` is a stored table with ``length`` between 1 and ``capacity`` and a long
    ``part_key`` that spreads pieces of one length. Repeated rows get places of their own.
    The driver sees one count per length, and each worker gets the plan, which has
    a few runs per length."""
    parts = F.greatest(F.lit(16), F.lit(pieces.count() // ROWS_PER_PART))
    spread = pieces.withColumn("__part", F.pmod("part_key", parts))
    per_part = spread.groupBy("length", "__part").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(per_part.withColumn("__start", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))), "pieces-by-length")
    counts = np.zeros(capacity + 1, np.int64)
    for length, rows in starts.groupBy("length").agg(F.sum("__rows")).collect():
        counts[length] = rows
    names = pieces.columns
    keys, rows, offsets = _places(plan_rows(counts, capacity), capacity)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("__rank").to_numpy()
            key = (batch.column("length").to_numpy() << 48) + rank
            run = np.searchsorted(keys, key, side="right") - 1
            row = rows[run] + key - keys[run]
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(row), pa.array(offsets[run])], [*names, "sequence_id", "offset"])

    inside = Window.partitionBy("length", "__part").orderBy("part_key")
    ranked = spread.join(starts.drop("__rows"), ["length", "__part"])
    ranked = ranked.select(*names, (F.col("__start") + F.row_number().over(inside) - 1).alias("__rank"))
    return ranked.mapInArrow(look_up, pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)


def tokenised_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of the pieces of every document.

    A document is its text's ids and END_ID. Only documents over ``capacity`` tokens are cut."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in small_batches(batches):
            found = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text").to_pylist())):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    found.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            if found:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(x, t) for x, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset of every
    piece of every document, packed into rows of ``capacity`` tokens.

    Null and empty texts are one piece with END_ID alone. Repeated rows are
    packed each; null ids stay null. An empty table gives no rows. Ids are not kept:
    a row's content is read from the texts by (doc_id, start, length)."""
    pieces = tokenised_pieces(documents, tokenizer_path, capacity)
    keyed = pieces.withColumn("part_key", F.xxhash64("doc_id", "piece"))
    return place_pieces(stored(keyed, "pieces"), capacity).drop("part_key")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in rows of 4096."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())

"""Counting keys across a corpus and telling each block of documents the result.

Texts hold more distinct words and word windows than any one machine can count.
Documents are therefore grouped into blocks of a few megabytes. Each block
sends its distinct keys, sorted and cut by their leading bits into buckets. The task of a
bucket sees that part of all blocks' keys, counts them, and replies to each
block in the order in which the keys came. A key that every document has is sent once per
block, so frequent keys make no bucket larger than the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import count_bytes

BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000
SENT = "block long, bucket int, keys binary, counts binary"


def corpus_bytes(documents: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return documents.agg(F.sum(count_bytes(F.col("text")))).first()[0] or 0


def with_blocks(documents: DataFrame, total_bytes: int) -> DataFrame:
    """``documents`` with ``block``: a hash of the row, for blocks of about BLOCK_BYTES."""
    blocks = max(1, total_bytes // BLOCK_BYTES)
    return documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))


def bucket_bits(total_bytes: int) -> int:
    """Leading key bits that name a bucket, so that one holds about BUCKET_BYTES of text's keys."""
    return max(0, (total_bytes // BUCKET_BYTES).bit_length())


def bucket_parts(keys: np.ndarray, bits: int) -> list[tuple[int, slice]]:
    """Buckets of ascending keys, each with its part of them."""
    if not bits:
        return [(0, slice(0, len(keys)))] if len(keys) else []
    bounds = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    ends = [*bounds[1:].tolist(), len(keys)]
    return [(bucket, slice(a, b)) for bucket, (a, b) in enumerate(zip(bounds.tolist(), ends)) if a < b]


def packed_keys(keys: np.ndarray, width: int) -> bytes:
    """The last ``width`` bytes of each key; the bucket stands for the leading ones."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked_keys(parts: Iterable[bytes], width: int) -> np.ndarray:
    """The keys of several packed parts in a row."""
    rows = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
    keys = np.zeros((len(rows), 8), np.uint8)
    keys[:, :width] = rows
    return keys.view("<u8")[:, 0]


def reply_to_blocks(sent: DataFrame, width: int, answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """block, bucket and answers: for every row of ``sent``, what ``answer``
    makes of (number of blocks with the key, sum of the key's counts), as bytes.

    A row's ``counts`` are unsigned 32-bit numbers, or null to count blocks alone."""

    def count(table: pa.Table) -> pa.Table:
        keys = unpacked_keys(table["keys"].to_pylist(), width)
        _, place = np.unique(keys, return_inverse=True)
        blocks = np.bincount(place)
        sums = blocks
        if not table["counts"].null_count:
            sums = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4")).astype(np.int64)
        ends = np.cumsum([len(k) // width for k in table["keys"].to_pylist()])[:-1]
        answers = [answer(blocks[p], sums[p]).tobytes() for p in np.split(place, ends)]
        return pa.table([table["block"], table["bucket"], pa.array(answers, pa.binary())], ["block", "bucket", "answers"])

    return sent.groupBy("bucket").applyInArrow(count, "block long, bucket int, answers binary")


def answers_in_order(replies: pa.Table, dtype: str) -> np.ndarray:
    """A block's answers, in the order of its ascending keys."""
    return np.frombuffer(b"".join(replies.sort_by("bucket")["answers"].to_pylist()), dtype)

"""Words of a text: the longest runs without ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text column; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def words_of(text: str | None) -> list[bytes]:
    """The words of one text as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes: words as Python objects take
    many times the memory of their text."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))

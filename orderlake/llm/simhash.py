"""SimHash near-duplicates by ball hashing in the middle.

Two 64-bit fingerprints that differ in at most r bits differ in at most r // 2
bits in one of their halves. So each fingerprint emits, for both halves, every variant within
half the radius, and fingerprints are shuffled on these variants. A pair
within the radius meets where one side's own half equals a variant of the
other's. Meeting fingerprints are compared in full.

Copies share one fingerprint and count once. Among fingerprints that meet, only
a spanning forest of the links is kept, never all pairs, and the forests join
to components across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.store import stored
from orderlake.llm.text import words_of
from orderlake.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
SEED = 42
HALF = 32


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z count as a-z and repeated shingles count each time. Texts under ``shingle``
    words are one shingle; those without words have fingerprint 0."""
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(hashes)))


def with_fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and print (its fingerprint's bits as a long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, print long")


def _variants(radius: int) -> list[int]:
    """Every change of up to ``radius`` bits to a half; no change comes first."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(HALF), n)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints: each new
    one found is compared with those not found yet, all at once."""
    links, rest = [], prints
    while len(rest):
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            at = found.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                new, rest = rest[near], rest[~near]
                links.extend((int(at), int(x)) for x in new)
                found.extend(new)
    return links


def _links_where_variants_meet(max_bits: int):
    """From rows (variant, print, own) sorted by variant: links among the
    fingerprints of each variant that is some fingerprint's own half."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)]
        for batch in (*batches, None):
            if batch is not None:
                new = (
                    batch.column("variant").to_numpy(),
                    batch.column("print").to_numpy().view(np.uint64),
                    batch.column("own").to_numpy(zero_copy_only=False),
                )
                held = [np.concatenate(x) for x in zip(held, new)]
            variant, prints, own = held
            if not len(variant):
                continue
            # The last variant may go on in the next batch.
            end = len(variant) if batch is None else int(np.searchsorted(variant, variant[-1]))
            starts = np.flatnonzero(np.diff(variant[:end], prepend=variant[0] - 1)) if end else np.empty(0, np.int64)
            if len(starts):
                sizes = np.diff(starts, append=end)
                met = (sizes > 1) & np.logical_or.reduceat(own[:end], starts)
                pairs = starts[met & (sizes == 2)]
                close = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits
                links = [(prints[pairs[close]], prints[pairs[close] + 1])]
                for start, size in zip(starts[met & (sizes > 2)], sizes[met & (sizes > 2)]):
                    if found := spanning_links(prints[start : start + size], max_bits):
                        links.append(tuple(np.array(found, dtype=np.uint64).T))
                a, b = (np.concatenate([x[i] for x in links]).view(np.int64) for i in (0, 1))
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            held = [x[end:] for x in held]

    return link


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, print and component_id of every document.

    component_id is the smallest doc_id reached over links of fingerprints with at
    most ``max_bits`` differing bits. Texts without words, null included, have
    fingerprint 0 and link like any other. Rows with a null doc_id have a null
    component unless another row shares theirs. Repeated rows stay. An empty table gives no rows."""
    prints = stored(with_fingerprints(documents, shingle), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    halves = [(F.shiftrightunsigned("print", HALF), 0), (F.col("print").bitwiseAND(2**HALF - 1), 1)]
    changes = F.array(*(F.lit(v).cast("long") for v in _variants(max_bits // 2)))
    emitted = [
        firsts.select("print", (half + (tag << HALF)).alias("half"), F.explode(changes).alias("change")) for half, tag in halves
    ]
    variants = emitted[0].union(emitted[1]).select(
        F.col("half").bitwiseXOR(F.col("change")).alias("variant"), "print", (F.col("change") == 0).alias("own")
    )
    met = variants.repartition("variant").sortWithinPartitions("variant")
    links = stored(met.mapInArrow(_links_where_variants_meet(max_bits), "a long, b long").distinct(), "links")
    first_of = lambda name: firsts.select(F.col("print").alias(name), F.col("first").alias(f"{name}_first"))
    by_document = links.join(first_of("a"), "a").join(first_of("b"), "b").select("a_first", "b_first")
    components = connected_components(by_document.dropna())
    component = F.coalesce("component", "first").alias("component_id")
    classes = firsts.join(components, firsts["first"] == components["node"], "left").select("print", component)
    return prints.join(classes, "print").select("doc_id", "print", "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

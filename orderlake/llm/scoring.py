"""Scoring documents with a word-pair language model learnt from the corpus.

Word counts are exact: they are summed across the corpus and returned to each block of
documents (see :mod:`orderlake.llm.exchange`). Counts of word pairs are far more, so their
logarithms go into Bloom filters (see :mod:`orderlake.llm.ngram_filter`), every pair of the
training documents included. A pair's probability is its share after the first word, mixed with
the second word's own.

The filters grow with the corpus. They are therefore cut by the pairs' hashes into ranges of
a bounded size, and the probes of all texts are written range by range. One range's
filter is broadcast at a time and meets only its own probes, so each probe is read once, and a text's
score is the sum over ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.exchange import (
    SENT,
    answers_in_order,
    bucket_bits,
    bucket_parts,
    corpus_bytes,
    packed_keys,
    reply_to_blocks,
    unpacked_keys,
    with_blocks,
)
from orderlake.llm.ngram_filter import CountFilter, level_filter, quantised
from orderlake.llm.store import stored
from orderlake.llm.text import small_batches, word_codes, words_of
from orderlake.session import new_run_root
from orderlake.sources.tables import read_table

FOLDS = 5
HELD_OUT_FOLD = 1
PAIR_WEIGHT = 0.2
WORD_BYTES = 8
# A pair's key keeps so many bits after those of its bucket. Two of a bucket's million pairs then
# look alike in 1 of 1,000 cases, less often than a filter errs by chance.
PAIR_BITS = 30
FILTER_BYTES = 64_000_000
BATCH_TOKENS = 4_000_000
# Word counts go with the probes in a byte each: exact below 16, then in 6 steps per doubling.
COUNTS = np.concatenate([np.arange(16), 16 * 2 ** (np.arange(240) / 6)])
END = word_codes([b""])[0]


def held_out(doc_ids: list[int | None]) -> np.ndarray:
    """Whether each document is kept from training: one fold of FOLDS, by its id."""
    return np.array([zlib.crc32(str(d).encode()) % FOLDS == HELD_OUT_FOLD for d in doc_ids], dtype=bool)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' words, each text closed by END, and where each text ends.

    A-Z count as a-z."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
    codes = np.full(int(ends[-1]) if len(ends) else 0, END, np.uint64)
    inner = np.ones(len(codes), bool)
    inner[ends - 1] = False
    codes[inner] = word_codes([w.lower() for text in words for w in text])
    return codes, ends


def _pairs(codes: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; the first of all follows END."""
    before = np.concatenate([[END], codes[:-1]]).astype(np.uint64)
    keys = (before * np.uint64(0x9E3779B97F4A7C15)) ^ codes
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _pair_bytes(bits: int) -> int:
    """Leading bytes of a pair's key that are kept where ``bits`` bits name its bucket."""
    return min(8, -(-(bits + PAIR_BITS) // 8))


def _leading(keys: np.ndarray, width: int, bits: int) -> np.ndarray:
    """The leading ``bits`` bits of keys of ``width`` bits."""
    return (keys >> np.uint64(width - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _packed_pairs(keys: np.ndarray, bits: int) -> bytes:
    width = _pair_bytes(bits)
    return packed_keys(keys >> np.uint64(64 - 8 * width), width)


def _send_pairs(bits: int):
    """Word pairs and words of the training documents, bucket by bucket."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        codes = np.concatenate(held)
        keys, counts = np.unique(_pairs(codes), return_counts=True)
        pairs, words = dict(bucket_parts(keys, bits)), np.unique(codes)
        word_parts, nothing = dict(bucket_parts(words, bits)), slice(0, 0)
        buckets = sorted(pairs.keys() | word_parts.keys())
        columns = [
            pa.array(buckets, pa.int32()),
            pa.array([_packed_pairs(keys[pairs.get(b, nothing)], bits) for b in buckets], pa.binary()),
            pa.array([counts[pairs.get(b, nothing)].astype("<u4").tobytes() for b in buckets], pa.binary()),
            pa.array([packed_keys(words[word_parts.get(b, nothing)], WORD_BYTES) for b in buckets], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "counts", "words"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in small_batches(batches):
            out = held_out(batch["doc_id"].to_pylist())
            held.append(_tokens([t for t, o in zip(batch["text"].to_pylist(), out) if not o])[0])
            size += len(held[-1])
            if size >= BATCH_TOKENS:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    return send


def _summarise_bucket(width: int, table: pa.Table) -> pa.Table:
    """A Bloom filter for each level that a bucket's summed pair counts reach, and
    once the bucket's distinct words and its pairs in all. Keys of pairs have ``width`` bytes."""
    keys, place = np.unique(unpacked_keys(table["keys"].to_pylist(), width), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), "<u4"), len(keys))
    levels = quantised(counts)
    words = len(np.unique(unpacked_keys(table["words"].to_pylist(), WORD_BYTES)))
    found = [(level, level_filter(keys[levels >= level], level), 0, 0) for level in range(int(levels.max(initial=-1)) + 1)]
    found.append((None, None, words, int(counts.sum())))
    types = (pa.int32(), pa.binary(), pa.int64(), pa.int64())
    columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
    bucket = pa.array([table["bucket"][0].as_py()] * len(found), pa.int32())
    return pa.table([bucket, *columns], ["bucket", "level", "bits", "words", "tokens"])


@dataclass
class PairModel:
    """Training tokens and distinct words, and the filters of pair counts:
    a table of 2**bits buckets, to be probed in 2**range_bits ranges."""

    tokens: int
    words: int
    filters: DataFrame
    bits: int
    range_bits: int

    def range_filter(self, number: int) -> CountFilter:
        """The filters of one range."""
        width = 1 << (self.bits - self.range_bits)
        own = self.filters.where(F.col("bucket").between(number * width, (number + 1) * width - 1))
        parts = [(r[0], r[1], bytes(r[2])) for r in own.select("bucket", "level", "bits").collect()]
        return CountFilter(parts, number * width, width)

    def alone(self, seen: np.ndarray) -> np.ndarray:
        """Probability of words by their own counts."""
        return (seen + 0.5) / (self.tokens + 0.5 * (self.words + 1))


def learn(documents: DataFrame, total_bytes: int, filter_bytes: int) -> PairModel:
    """The model of the training documents, each range of its filters about ``filter_bytes`` at most."""
    bits = max(bucket_bits(total_bytes), (total_bytes // filter_bytes).bit_length())
    pairs = documents.mapInArrow(_send_pairs(bits), "bucket int, keys binary, counts binary, words binary")
    schema = "bucket int, level int, bits binary, words long, tokens long"
    summarise = lambda table: _summarise_bucket(_pair_bytes(bits), table)
    buckets = stored(pairs.groupBy("bucket").applyInArrow(summarise, schema), "pair-counts")
    tokens, words, size = buckets.agg(F.sum("tokens"), F.sum("words"), F.sum(F.octet_length("bits"))).first()
    # Hashes spread the pairs evenly over the ranges.
    range_bits = min(bits, ((size or 0) // filter_bytes).bit_length())
    return PairModel(tokens or 0, words or 0, buckets.where(F.col("level").isNotNull()), bits, range_bits)


def _send_words(bits: int):
    """A block's distinct words with their counts in its training documents."""

    def send(key: tuple, table: pa.Table) -> pa.Table:
        codes, ends = _tokens(table["text"].to_pylist())
        keys, place = np.unique(codes, return_inverse=True)
        training = np.repeat(~held_out(table["doc_id"].to_pylist()), np.diff(ends, prepend=0))
        counts = np.bincount(place[training], minlength=len(keys)).astype("<u4")
        parts = bucket_parts(keys, bits)
        columns = [
            pa.array([key[0].as_py()] * len(parts), pa.int64()),
            pa.array([b for b, _ in parts], pa.int32()),
            pa.array([packed_keys(keys[p], WORD_BYTES) for _, p in parts], pa.binary()),
            pa.array([counts[p].tobytes() for _, p in parts], pa.binary()),
        ]
        return pa.table(columns, ["block", "bucket", "keys", "counts"])

    return send


BASE = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double"
PROBES = "keys binary, before binary, seen binary, lengths binary"


def _steps(counts: np.ndarray) -> bytes:
    """The place of each count in COUNTS, or of the nearest one there."""
    far = 16 + np.rint(6 * np.log2(np.maximum(counts, 16) / 16))
    return np.where(counts < 16, counts, far).astype(np.uint8).tobytes()


def _base_and_probes(tokens: int, words: int, bits: int, range_bits: int):
    """A block's documents scored by words alone (range -1), and for each range a row with its
    probes: the pairs' keys and the counts of both their words, text after text."""
    model = PairModel(tokens, words, None, bits, range_bits)

    def score(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        codes, ends = _tokens(table["text"].to_pylist())
        _, place = np.unique(codes, return_inverse=True)
        seen = answers_in_order(replies, np.int64)[place]
        before = np.roll(seen, 1)  # the first token follows an end, like that of any text
        starts = ends - np.diff(ends, prepend=0)
        rows, first = len(ends), key[0].as_py() << 32
        per_text = lambda values: np.add.reduceat(values, starts)
        documents = [
            pa.array(first + np.arange(rows)), pa.array(np.full(rows, -1, np.int32)), table["doc_id"].combine_chunks(),
            pa.array(held_out(table["doc_id"].to_pylist())), pa.array(ends - starts),
            pa.array(per_text((seen > 0).astype(np.int64))), pa.array(np.full(rows, tokens)),
            pa.array(per_text(np.log10(model.alone(seen)))), *[pa.nulls(rows, pa.binary())] * 4,
        ]
        keys = _pairs(codes)
        ranges, text = _leading(keys, 64, range_bits), np.repeat(np.arange(rows), ends - starts)
        order = np.argsort(ranges, kind="stable")
        parts = np.split(order, np.searchsorted(ranges[order], np.arange(1, 1 << range_bits)))
        packed = [
            [_packed_pairs(keys[p], bits) for p in parts],
            [_steps(before[p]) for p in parts],
            [_steps(seen[p]) for p in parts],
            [np.bincount(text[p], minlength=rows).astype("<u4").tobytes() for p in parts],
        ]
        probes = [pa.array([first] * len(parts), pa.int64()), pa.array(range(len(parts)), pa.int32())]
        probes += [pa.nulls(len(parts), c.type) for c in documents[2:8]] + [pa.array(p, pa.binary()) for p in packed]
        names = ["row", "range", *(c.split()[0] for c in f"{BASE}, {PROBES}".split(", "))]
        return pa.concat_tables([pa.table(documents, names), pa.table(probes, names)])

    return score


def _probe(tokens: int, words: int, bits: int, held: Broadcast[CountFilter]):
    """Each text's share of the score from one range's pairs."""
    model, width = PairModel(tokens, words, None, bits, 0), _pair_bytes(bits)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for probes in batch.to_pylist():
                keys = unpacked_keys([probes["keys"]], width)
                before, seen = (COUNTS[np.frombuffer(probes[c], np.uint8)] for c in ("before", "seen"))
                found = held.value.least_counts(keys, _leading(keys, 8 * width, bits))
                together = np.minimum(found, np.minimum(before, seen))
                alone = model.alone(seen)
                mixed = PAIR_WEIGHT * together / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone
                lengths = np.frombuffer(probes["lengths"], "<u4")
                text = np.repeat(np.arange(len(lengths)), lengths)
                scores = np.bincount(text, np.log10(np.where(before > 0, mixed, alone)), len(lengths))
                rows = pa.array(probes["row"] + np.arange(len(lengths)))
                yield pa.RecordBatch.from_arrays([rows, pa.array(scores)], ["row", "score"])

    return score


def score_documents(documents: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score
    of every document.

    score is the base-10 logarithm of the text's probability, its end included;
    base_score is that of the words alone, without pairs. The model learns from all documents
    but the held-out fold. Null and empty texts are an end alone. Repeated rows are learnt and
    scored each. Null ids count as the text "None" in the choice of fold. An empty table gives no rows.

    ``filter_bytes`` bounds what is broadcast at a time. A smaller bound means more ranges, not fewer pairs."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    total = corpus_bytes(documents)
    model = learn(documents, total, filter_bytes)
    blocks = with_blocks(documents, total)
    sent = blocks.groupBy("block").applyInArrow(_send_words(bucket_bits(total)), SENT)
    replies = reply_to_blocks(sent, WORD_BYTES, lambda _, sums: sums)
    score = _base_and_probes(model.tokens, model.words, model.bits, model.range_bits)
    schema = f"row long, range int, {BASE}, {PROBES}"
    path = new_run_root(spark, "pair-probes")
    both = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)
    both.write.partitionBy("range").parquet(path)
    written = spark.read.schema(schema).parquet(path)
    shares = []
    for number in range(1 << model.range_bits):
        held = spark.sparkContext.broadcast(model.range_filter(number))
        probes = written.where(F.col("range") == number).select("row", *(c.split()[0] for c in PROBES.split(", ")))
        shares.append(stored(probes.mapInArrow(_probe(model.tokens, model.words, model.bits, held), "row long, score double"), "pair-scores"))
        held.unpersist()
    scores = reduce(DataFrame.unionAll, shares).groupBy("row").agg(F.sum("score").alias("score"))
    base = written.where("range = -1").select("row", *(c.split()[0] for c in BASE.split(", ")))
    return base.join(scores, "row").drop("row")


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))

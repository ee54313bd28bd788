"""Removing passages that occur more than once in a corpus.

A passage is repeated if it has a window of ``min_words`` words that also starts
anywhere else, in another document or in the same one. Suffix automata find these passages:

1. Each block of documents sends the fingerprints of its distinct windows to be counted
   across the corpus (see :mod:`orderlake.llm.exchange`). Text whose windows are all unique
   can't be repeated and goes no further.
2. The rest is cut into passages that share an anchor, the smallest hash of ANCHOR_WORDS
   words in a window. Equal windows have equal anchors, so their passages meet in
   one shard. Neighbouring passages overlap by less than a window. Where a common line stands
   beside many different texts, its anchor would gather them all: windows of such anchors
   take the smallest hash of more words instead, in the end that of the whole window.
3. A shard builds a suffix automaton of each anchor's passages, word by word, and streams the
   passages through it. Where the longest run found twice or more has ``min_words`` words, the
   window that ends there is repeated. The shard tells the blocks the keys of these windows.
4. The blocks drop the words of these windows.

No automaton is sent to all executors: the repeated text of a corpus grows with it.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
    with_blocks,
)
from orderlake.llm.suffix_automaton import SuffixAutomaton
from orderlake.llm.text import small_batches, word_codes, words_of
from orderlake.sources.tables import read_table

MIN_WORDS = 35
ANCHOR_WORDS = 12
LONG_ANCHOR_WORDS = 24
# Different windows that one anchor may have, estimated from one of SAMPLED documents.
ANCHOR_WINDOWS = 50_000
SAMPLED = 256
SHARD_BYTES = 4_000_000
# With the bucket's bits, few unique windows share a fingerprint; the automata sort these out.
KEY_BYTES = 4
FACTOR = 0x9E3779B97F4A7C15


def _powers(n: int, factor: int) -> np.ndarray:
    """1, factor, factor ** 2, ... modulo 2 ** 64."""
    steps = np.full(n, factor, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit fingerprint of each ``size`` codes in a row, by polynomial prefix sums."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(len(codes), FACTOR))])
    keys = (sums[size:] - sums[:-size]) * _powers(len(codes) - size + 1, pow(FACTOR, -1, 2**64))
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def window_anchors(codes: np.ndarray, size: int, words: int = ANCHOR_WORDS) -> np.ndarray:
    """Per window of ``size`` codes, the smallest fingerprint of ``words`` codes in it."""
    anchor = min(words, size)
    smallest, span, wanted = window_keys(codes, anchor), 1, size - anchor + 1
    while span < wanted:
        step = min(span, wanted - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    return smallest


def split_anchors(codes: np.ndarray, size: int, crowded: np.ndarray) -> np.ndarray:
    """Anchors of all windows, taken from more words where fewer give a crowded one.

    They depend on the window's words alone, so equal windows still have equal anchors."""
    anchors = window_anchors(codes, size)
    for words in (LONG_ANCHOR_WORDS, size):
        full = np.isin(anchors, crowded)
        if not full.any():
            break
        anchors = np.where(full, window_anchors(codes, size, words), anchors)
    return anchors


def crowded_anchors(documents: DataFrame, size: int, most: int = ANCHOR_WINDOWS, sampled: int = SAMPLED) -> np.ndarray:
    """Anchors, short and long, with more than about ``most`` different windows.

    The sample only decides how windows are dealt out, not which are found."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, codes, keys, _ = _windows(batch["text"].to_pylist(), size)
            for words in (ANCHOR_WORDS, LONG_ANCHOR_WORDS):
                anchors = np.concatenate([np.empty(0, np.uint64), *(window_anchors(c, size, words) for c in codes if len(c) >= size)])
                columns = [pa.array(anchors.view(np.int64)), pa.array(keys.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "window"])

    sample = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(sampled)) == 0)
    windows = sample.mapInArrow(send, "anchor long, window long").distinct()
    found = windows.groupBy("anchor").count().where(F.col("count") > most / sampled).select("anchor").collect()
    return np.array([r.anchor for r in found], np.int64).view(np.uint64)


def _windows(texts: list[str | None], size: int) -> tuple[list[list[bytes]], list[np.ndarray], np.ndarray, np.ndarray]:
    """Words and word codes per text, keys of all their windows, and where each text's windows start."""
    words = [words_of(t) for t in texts]
    codes = word_codes([w for text in words for w in text])
    ends = np.cumsum([0, *map(len, words)])
    codes = [codes[a:b] for a, b in zip(ends, ends[1:])]
    keys = [window_keys(c, size) for c in codes]
    return words, codes, np.concatenate([np.empty(0, np.uint64), *keys]), np.cumsum([0, *map(len, keys)])


def _send_windows(size: int, bits: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.unique(_windows(table["text"].to_pylist(), size)[2])
        parts = bucket_parts(keys, bits)
        rows = [pa.array([key[0].as_py()] * len(parts), pa.int64()), pa.array([b for b, _ in parts], pa.int32())]
        sent = pa.array([packed_keys(keys[part], KEY_BYTES) for _, part in parts], pa.binary())
        return pa.table([*rows, sent, pa.nulls(len(parts), pa.binary())], ["block", "bucket", "keys", "counts"])

    return send


def _send_passages(size: int, shards: int, crowded: np.ndarray):
    """Each distinct passage of a block's windows that may be repeated, to its anchor's shard."""

    def send(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        words, codes, keys, starts = _windows(table["text"].to_pylist(), size)
        _, place, here = np.unique(keys, return_inverse=True, return_counts=True)
        candidates = ((here > 1) | answers_in_order(replies, bool))[place]
        passages = Counter()
        for text, code, a, b in zip(words, codes, starts, starts[1:]):
            candidate = candidates[a:b]
            if not candidate.any():
                continue
            anchors = split_anchors(code, size, crowded)
            cuts = np.flatnonzero((anchors[1:] != anchors[:-1]) | (candidate[1:] != candidate[:-1])) + 1
            first = np.concatenate([[0], cuts])
            last = np.concatenate([cuts, [len(candidate)]])
            chosen = candidate[first]
            for anchor, i, j in zip(anchors[first[chosen]].tolist(), first[chosen].tolist(), last[chosen].tolist()):
                passages[anchor, b" ".join(text[i : j + size - 1])] += 1
        anchors = np.array([anchor for anchor, _ in passages], np.uint64)
        columns = [
            pa.array([key[0].as_py()] * len(passages), pa.int64()),
            pa.array((anchors % np.uint64(shards)).astype(np.int32)),
            pa.array(anchors.view(np.int64)),
            pa.array([passage for _, passage in passages], pa.binary()),
            pa.array(list(passages.values()), pa.int64()),
        ]
        return pa.table(columns, ["block", "shard", "anchor", "passage", "times"])

    return send


def _repeated_windows(passages: dict[bytes, int], size: int) -> dict[bytes, bytes]:
    """Keys of the windows of each passage that occur twice or more in all of them.

    ``passages`` gives the number of times that each occurs."""
    automaton = SuffixAutomaton()
    texts = {passage: passage.split(b" ") for passage in passages}
    for passage, times in passages.items():
        automaton.add(texts[passage], times)
    repeated = automaton.repeated_lengths()
    found = {}
    for passage, text in texts.items():
        lengths = np.fromiter(automaton.matches(text, repeated), np.int64, len(text))
        found[passage] = window_keys(word_codes(text), size)[lengths[size - 1 :] >= size].tobytes()
    return found


def _find_repeated(size: int):
    def find(table: pa.Table) -> pa.Table:
        anchors: dict[int, Counter] = defaultdict(Counter)
        columns = [table[name].to_pylist() for name in ("anchor", "passage", "times")]
        for anchor, passage, times in zip(*columns):
            anchors[anchor][passage] += times
        found = {anchor: _repeated_windows(passages, size) for anchor, passages in anchors.items()}
        replies = defaultdict(list)
        for block, anchor, passage in zip(table["block"].to_pylist(), *columns[:2]):
            replies[block].append(found[anchor][passage])
        keys = pa.array([b"".join(parts) for parts in replies.values()], pa.binary())
        return pa.table([pa.array(list(replies), pa.int64()), keys], ["block", "keys"])

    return find


def _remove_repeated(size: int):
    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        words, _, keys, starts = _windows(table["text"].to_pylist(), size)
        repeated = np.isin(keys, np.frombuffer(b"".join(found["keys"].to_pylist()), np.uint64))
        kept_texts, removed, counts = [], [], []
        for text, a, b in zip(words, starts, starts[1:]):
            change = np.zeros(len(text) + 1, np.int64)
            first = np.flatnonzero(repeated[a:b])
            change[first] += 1
            change[first + size] -= 1
            covered = np.cumsum(change[:-1]) > 0
            kept_texts.append(b" ".join(w for w, drop in zip(text, covered.tolist()) if not drop))
            removed.append(int(covered.sum()))
            counts.append(len(text))
        hashes = [hashlib.sha256(t).hexdigest() for t in kept_texts]
        kept = pa.array([t.decode("utf-8", "surrogatepass") if r else None for t, r in zip(kept_texts, removed)], pa.string())
        added = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(hashes, pa.string()), kept]
        names = [n for n in table.column_names if n not in ("block", "text")]
        names = [*names, "text"]
        return pa.table([*(table[n] for n in names), *added], [*names, "n_words", "n_removed", "kept_sha256", "kept_text"])

    return remove


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with n_words, n_removed, kept_sha256 (of the kept words joined by one
    space) and kept_text (these words; null where nothing was removed).

    All windows are judged on the input, so every copy of a passage goes. Texts under
    ``min_words`` words, empty and null ones stay as they are. Repeated
    rows are copies of each other. Columns of the added names, and one named ``block``, are
    dropped. An empty table gives no rows."""
    added = ("n_words", "n_removed", "kept_sha256", "kept_text")
    documents = documents.drop(*added, "block")
    total = corpus_bytes(documents)
    blocks = with_blocks(documents, total)
    sent = blocks.groupBy("block").applyInArrow(_send_windows(min_words, bucket_bits(total)), SENT)
    replies = reply_to_blocks(sent, KEY_BYTES, lambda blocks, _: blocks > 1)
    passages = (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(
            _send_passages(min_words, max(1, total // SHARD_BYTES), crowded_anchors(documents, min_words)),
            "block long, shard int, anchor long, passage binary, times long",
        )
    )
    found = passages.groupBy("shard").applyInArrow(_find_repeated(min_words), "block long, keys binary")
    others = [f for f in documents.schema if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*others, documents.schema["text"]])
    schema += ", n_words long, n_removed long, kept_sha256 string, kept_text string"
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_remove_repeated(min_words), schema)


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a hash of those kept."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept_sha256")

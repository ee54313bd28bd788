"""Byte-level BPE as a transducer that reads bytes and writes token ids.

A text is first split by a pattern, and each match is encoded by itself. Merging
pairs needs the whole match in view; a transducer reads it once, byte by byte. After each byte it
keeps every way in which the rest may still go on: the tokens that would then be settled, and the part
of a longer token read so far. Tokens on which all these ways agree are written at once, so
no more lookahead is needed than the longest token has bytes. States are made when a text
first reaches them, and then looked up.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.text import small_batches
from orderlake.sources.tables import read_table

#: Contractions, then letters, digits or other signs with at most one space before them, then white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The characters with the Unicode property White_Space, which differ from those of ``\s`` in ``re``.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Plain words, up to a character that is no letter for certain; then white space with all up to the next.
WORDS = re.compile(rf" ?[A-Za-z]+(?![^\0-@\[-`{{-\x7f])|[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
MAX_STATES = 200_000
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD = 64
IDS_PER_CHUNK = 65_536

NEVER = 1 << 62

Edge = tuple[bytes, int]
#: To a state: its number and the tokens written on the way.
Way = tuple[int, tuple[int, ...]]


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes single matches of the split pattern.

    A state is what is still open after some bytes: the last token settled so far, the tokens that
    follow if the match ends here, and for every possible start of the next token the tokens before
    it and its bytes so far. The last settled token is left out where nothing open stands beside it, so that
    texts with the same open end share their states. Tokens are written on the way from state to state. At most
    about ``MAX_STATES`` states are held; beyond that all are made anew when needed."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Tokens and their beginnings are numbered, from 0 for no bytes. For each: whether more bytes can follow, and its rank if it is a token.
        numbers = {part: i for i, part in enumerate(dict.fromkeys(token[:n] for token in ranks for n in range(len(token) + 1)))}
        self._longer = {numbers[part[:-1]] << 8 | part[-1]: i for part, i in numbers.items() if part}
        inner = {key >> 8 for key in self._longer}
        self._parts = [(i in inner, ranks.get(part)) for part, i in numbers.items()]
        self._edges: dict[int, tuple[list[Edge], list[Edge]]] = {}
        self._forget()

    def _forget(self) -> None:
        start = -1, ()
        self._states: list[tuple] = [start]
        self._numbers: dict[tuple, Way] = {start: (0, ())}
        self._next: dict[int, Way] = {}
        self._follows: dict[int, bool] = {}

    def edges(self, token: int) -> tuple[list[Edge], list[Edge]]:
        """The parts that stand first, and those that stand last, while merging builds
        up ``token``: each with the rank of the merge that absorbs it."""
        if token not in self._edges:
            parts = [bytes((byte,)) for byte in self.tokens[token]]
            first, last = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    raise ValueError(f"merging never forms token {token}")
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._edges[token] = [*first, (parts[0], NEVER)], [*last, (parts[0], NEVER)]
        return self._edges[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether merging leaves these two tokens side by side (-1: nothing before).

        If this holds for all neighbours in a row of tokens, merging their bytes gives that row."""
        pair = before << 32 | token
        if pair not in self._follows:
            self._follows[pair] = before < 0 or self._stay_apart(before, token)
        return self._follows[pair]

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether no part at the end of the first token ever joins one at the start of the second."""
        ends, starts = iter(self.edges(before)[1]), iter(self.edges(token)[0])
        (end, end_absorbed), (start, start_absorbed) = next(ends), next(starts)
        while True:
            joined = self.ranks.get(end + start, NEVER)
            if joined < end_absorbed and joined <= start_absorbed and joined < NEVER:
                return False
            if end_absorbed == start_absorbed == NEVER:
                return True
            if end_absorbed <= start_absorbed:  # of equal merges, the leftmost comes first
                end, end_absorbed = next(ends)
            else:
                start, start_absorbed = next(starts)

    def step(self, number: int, byte: int) -> Way:
        """The number of the state that follows state ``number`` after one more byte, and the tokens this settles."""
        last, rest, *open_ways = self._states[number]
        ways, whole = [], None
        for tokens, part in (*open_ways, (rest, 0)):
            part = self._longer.get(part << 8 | byte)
            if part is not None:
                goes_on, token = self._parts[part]
                if goes_on:
                    ways.append((tokens, part))
                if whole is None and token is not None and self.follows(tokens[-1] if tokens else last, token):
                    whole = *tokens, token  # the bytes so far have one encoding, so no other way ends here
        settled = whole
        for tokens, _ in ways:
            if not tokens:
                settled = ()
                break
            while tokens[: len(settled)] != settled:
                settled = settled[:-1]
        else:
            if settled:
                last, whole = settled[-1], whole[len(settled) :]
                ways = [(tokens[len(settled) :], part) for tokens, part in ways]
            if whole and all(tokens for tokens, _ in ways):
                last = -1
        state = last, whole, *ways
        way = self._numbers.get(state)
        if way is None:
            way = self._numbers[state] = len(self._states), ()
            self._states.append(state)
        if settled:
            way = way[0], settled
        self._next[number << 8 | byte] = way
        return way

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one match. A match that is a token needs no reading."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._states) > MAX_STATES:
            self._forget()
        number, ids, known = 0, [], self._next
        for byte in piece:
            number, settled = known.get(number << 8 | byte) or self.step(number, byte)
            if settled:
                ids += settled
        return [*ids, *self._states[number][1]]


class _Words(dict):
    """Packed ids of the short words met so far, with the white space before them:
    natural text repeats its words, and no match reaches from a word into the space after it."""

    def __init__(self, transducer: Transducer, pattern: str) -> None:
        self.transducer, self._matches = transducer, regex.compile(pattern).findall
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            plain = word.isascii() and word[word[0] == " " :].isalpha()
            matches = () if plain else self._matches(word)
            if len(matches) > 1:  # each is a word met before or after without its neighbours
                ids = b"".join(map(self.__getitem__, matches))
            else:
                found = self.transducer.encode(word.encode("utf-8", "surrogatepass"))
                ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= MAX_CACHED_WORD:
            if len(self) >= MAX_CACHED_WORDS // 2:  # words met again since the last time stay
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts to packed ids: little-endian, 32 bits each."""

    def __init__(self, path: str) -> None:
        self.transducer = Transducer(read_ranks(path))
        self._words = _Words(self.transducer, SPLIT_PATTERN)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, WORDS.findall(text)))


class Decoder:
    """Decodes packed ids while they come in."""

    def __init__(self, path: str) -> None:
        self._tokens = {rank: token for token, rank in read_ranks(path).items()}

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of packed ids, chunk by chunk.

        A character may be spread over tokens and chunks. The UTF-8 decoder holds its first
        bytes back until the last one comes; bytes that form no character become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield decoder.decode(b"".join(map(self._tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a rank file, one per Python worker."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a rank file, one per Python worker."""
    return Decoder(path)


def _with_column(rows: DataFrame, source: str, name: str, kind: str, convert: Callable[[str | bytes], str | bytes]) -> DataFrame:
    """``rows`` with ``source`` replaced by ``name``, its converted values; the other columns pass through."""
    others = [c for c in rows.columns if c != source]
    types = {"string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = pa.array(map(convert, batch.column(source).to_pylist()), types[kind])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), made], [*others, name])

    return rows.mapInArrow(run, rows.select(*others, F.lit(None).cast(kind).alias(name)).schema)


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ids (packed, little-endian unsigned 32-bit) of every whole text.

    Null and empty texts have no ids. Repeated rows are encoded each, null doc_ids
    stay null, and other columns of ``documents`` are left out."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_column(texts, "text", "ids", "binary", lambda text: encoder(ranks_path).encode(text))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``text`` in place of its packed ``ids``."""

    def decoded(ids: bytes) -> str:
        chunks = (ids[at : at + 4 * IDS_PER_CHUNK] for at in range(0, len(ids), 4 * IDS_PER_CHUNK))
        return "".join(decoder(ranks_path).decode(chunks))

    return _with_column(encoded, "ids", "text", "string", decoded)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of all documents' ids and of the texts decoded from them."""
    ids = encode_documents(read_table(spark, tables_dir, "documents"), default_ranks())
    measured = ids.withColumns({"n_tokens": (F.length("ids") / 4).cast("long"), "ids_sha256": F.sha2("ids", 256)})
    texts = decode_documents(measured.select("doc_id", "n_tokens", "ids_sha256", "ids"), default_ranks())
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

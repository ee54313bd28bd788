"""The byte-level transducer against the tiktoken library and exact round trips."""

import random
from itertools import product

import numpy as np
import pytest
import tiktoken

from orderlake.llm import byte_bpe
from orderlake.llm.byte_bpe import decode_documents, decoder, default_ranks, encode_documents, encoder, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = ["a", "b", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "'s", "'", "!", "=" * 40, "7", "é", "ß", "的", "ا", "😀", "é"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def random_texts(number):
    """Made-up texts of signs that split and merge in many ways."""
    draw = random.Random(4)
    return ["".join(draw.choices(SIGNS, k=draw.randint(1, 60))) for _ in range(number)]


def test_ids_are_those_of_the_library(library):
    tokenizer = encoder(default_ranks())
    for text in ["", "a" * 5000, " " * 3000 + "x", "<|endoftext|>", *random_texts(4000)]:
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode_ordinary(text), text[:80]


def test_single_matches_of_any_bytes(library):
    """Rows of random tokens, cut characters included, read without the split pattern."""
    transducer, draw = encoder(default_ranks()).transducer, random.Random(5)
    tokens = sorted(transducer.ranks)
    for _ in range(4000):
        piece = b"".join(draw.choices(tokens, k=draw.randint(1, 6)))
        assert transducer.encode(piece) == library._encode_single_piece(piece), piece


def test_states_and_words_made_anew_give_the_same_ids(monkeypatch, library):
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 50)
    monkeypatch.setattr(byte_bpe, "MAX_CACHED_WORDS", 5)
    tokenizer = byte_bpe.Encoder(default_ranks())
    for text in random_texts(300):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_decoding_holds_back_cut_characters():
    ranks = read_ranks(default_ranks())
    text = "naïve 😀的 text" * 3
    ids = encoder(default_ranks()).encode(text)
    for ids_per_chunk in (1, 2, 5):
        chunks = [ids[i : i + 4 * ids_per_chunk] for i in range(0, len(ids), 4 * ids_per_chunk)]
        assert "".join(decoder(default_ranks()).decode(chunks)) == text
    broken = np.array([ranks[b"\xe7"], ranks[b"a"]], "<u4").tobytes()
    assert "".join(decoder(default_ranks()).decode([broken])) == "�a"


def test_documents_round_trip(spark, library):
    texts = [None, "", "one", "one", *random_texts(50), "long text, " * 20_000]
    rows = [(i if i != 5 else None, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = encode_documents(documents, default_ranks())
    assert encoded.columns == ["doc_id", "ids"]
    found = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in encoded.collect()}
    assert found == {i: library.encode_ordinary(text or "") for i, text, _ in rows}
    assert {r.doc_id: r.text for r in decode_documents(encoded, default_ranks()).collect()} == {i: t or "" for i, t, _ in rows}
    assert encode_documents(documents.where("false"), default_ranks()).collect() == []


def test_words_with_the_same_end_share_states():
    """Made-up words that differ in their first three letters only."""
    transducer = byte_bpe.Transducer(read_ranks(default_ranks()))
    for start in product(b"bdfgklmprtvz", b"aeiou", b"bdfgklmprtvz"):
        transducer.encode(bytes(start) + b"qxjthornwick")
    assert len(transducer._states) < 1300


def test_plain_words_are_cut_only_where_a_match_ends(library):
    """Made-up joints of plain letters with signs, other letters and white space."""
    tokenizer = byte_bpe.Encoder(default_ranks())
    for left, joint, right in product(["", " ", "\n", "  "], ["é", "'s", "'", ".", "7", "\x00", "\x7f", "\x85", "\xa0", "的", " ", "\n ", "²"], ["", "b", "é", " b"]):
        text = f"{left}word{joint}{right}"
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode_ordinary(text), text

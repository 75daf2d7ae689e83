"""Byte-level BPE against the library for the same rank file, and back to the bytes."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from farebox.llm import pretokens
from farebox.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from farebox.llm.queries import token_file

from tests.llm.build import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIXED = [
    None, "", " ", "  a  b\n\n c", "it's we'll I'D 'round", "<|endoftext|>", "a  b 　c", "½²³ ٣٤ 10,000.5", "\x00\x1f\x85\x1c x", "日本語 テキスト",
    "😀👩‍👩‍👧 é", "ꟋꟚ\U0001e5d0 \U00010d40\U0001ccf0", "a" * 3000, "ab" * 2000, "?!" * 500, " " * 4000 + "x", "﻿᠎​ x",
]


@pytest.fixture(scope="module")
def ranks() -> list[bytes]:
    return read_ranks(token_file("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"]))


def texts() -> list[str | None]:
    rng = random.Random(8)
    signs = [*" \n\t'aesTtlrv0159.,-<|>éßñ漢あ한😀½  ́", *map(chr, range(0x1C80, 0x1C90))]
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(400)]
    anywhere = ["".join(chr(c) for c in rng.choices([*range(0xD800), *range(0xE000, 0x33480)], k=150)) for _ in range(200)]
    return [*FIXED, *mixed, *anywhere]


def test_ids_and_bytes_agree_with_the_library(spark, ranks):
    library = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    own, bpe = texts(), ByteBpe(ranks)
    found = decode_ids(encode_texts(documents(spark, own), bpe), bpe)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "ids", "decoded"]
    for r in found.collect():
        text = own[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text), repr(text[:80])
        assert bytes(r.decoded) == text.encode()
    both = encode_texts(documents(spark, own), bpe, decoded_col="decoded")
    assert both.columns == found.columns and {r.doc_id: r for r in both.collect()} == {r.doc_id: r for r in found.collect()}
    assert encode_texts(documents(spark, own).limit(0), bpe).count() == 0


def test_every_known_token_has_a_slot_of_its_own(ranks):
    whole = ByteBpe(ranks).whole
    assert whole.candidates(ranks).tolist() == list(range(len(ranks)))
    assert sorted(whole.order.tolist()) == list(range(len(ranks)))


def test_pieces_of_a_long_text_split_as_the_whole():
    for text in filter(None, texts()):
        parts = list(pretokens.pieces(text, 20))
        assert "".join(parts) == text
        assert [w for p in parts for w in pretokens.split(p)] == pretokens.split(text)

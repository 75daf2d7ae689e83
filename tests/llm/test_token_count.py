"""Token counts against the library that reads the same tokenizer file."""

from __future__ import annotations

import os

from farebox.llm.queries import token_file
from farebox.llm.token_count import TokenCounter, count_tokens
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.build import documents
from tests.llm.test_byte_bpe import texts


def test_counts_agree_with_the_library(spark):
    path = token_file("byte_bpe_50k.json", os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter.from_json(file.read())
    special = "<|endoftext|>"  # written out in a text, it counts as one token
    own = [*texts(), f"a {special} b", special * 3, f"{special[:-1]} {special}", "aaaa" * 9, "aaaaa"]
    docs = documents(spark, own).withColumn("n_tokens", F.lit("old"))
    found = count_tokens(docs, counter)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "n_bytes", "n_tokens"]
    for r in found.collect():
        text = own[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), repr(text[:80])
    assert count_tokens(docs.limit(0), counter).count() == 0

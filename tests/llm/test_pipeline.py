"""The corpus pipeline: each stage's decisions take effect, and all but the last keep the columns."""

from __future__ import annotations

import random

import corpus_pipeline
from farebox.llm.byte_bpe import ByteBpe, read_ranks
from farebox.llm.queries import token_file

from tests.llm.build import documents


def test_documents_to_token_ids(spark, tmp_path):
    rng = random.Random(4)
    words = {"de": ["und", "der", "nicht", "ein", "straße"], "en": ["the", "and", "not", "one", "street"]}
    texts, langs = [], []
    for i in range(60):
        lang = ("de", "en")[i % 2]
        texts.append(" ".join(rng.choices(words[lang], k=5)) + "".join(f" {rng.choice(words[lang])}{rng.random()}" for _ in range(40)))
        langs.append(lang)
    near = " ".join(texts[0:20:2])
    texts += [texts[2], texts[2].replace(" ", "  "), near, near + " ende", None, "12 34", ""]
    langs += [None] * 7
    documents(spark, texts, langs, ["a", "b", "b", None]).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept, columns = [], docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / f"{i}.parquet"))
        docs = spark.read.parquet(str(tmp_path / f"{i}.parquet"))
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert kept[0] == list(range(64))
    assert kept[1] == [*range(60), 62, 63]
    assert set(kept[2]) <= set(kept[1]) and 63 not in kept[2]
    assert set(kept[3]) <= set(kept[2]) and kept[3] == kept[4]
    bpe = ByteBpe(read_ranks(token_file("byte_bpe_50k.tiktoken")))
    for r in docs.collect():
        assert bytes(r.decoded).decode() == texts[r.doc_id] and bpe.decode(r.ids) == r.decoded
    told = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((r.doc_id, r.ids) for r in told.collect()) == sorted((r.doc_id, r.ids) for r in docs.collect())


def test_without_any_language_every_text_with_a_letter_stays(spark, tmp_path):
    docs = documents(spark, ["the street", "straße 1", "中文", "12 34", "", None, "\n\nx"], [None])
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6]
    labelled_without_words = documents(spark, ["the street", None, " "], [None, "en", "de"])
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, labelled_without_words, str(tmp_path)).collect()] == [0]

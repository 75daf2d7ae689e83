"""Named corpus jobs over small tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from farebox.llm import queries

from tests.conftest import data_dir

JOBS = {
    queries.filter_urls: ("pages", "page_id", ["page_id", "host", "path", "rule", "verdict", "verdict_by"]),
    queries.find_copies: ("documents", "doc_id", ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]),
    queries.link_embeddings: ("embeddings", "vec_id", ["vec_id", "n_links", "component_id", "kept"]),
    queries.link_near_documents: ("documents", "doc_id", ["doc_id", "fingerprint", "component_id"]),
    queries.mix_documents: ("documents", "doc_id", ["doc_id", "size", "source_size", "target", "taken", "source", "copies"]),
    queries.encode_documents: ("documents", "doc_id", ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    queries.count_document_tokens: ("documents", "doc_id", ["doc_id", "n_bytes", "n_tokens", "over_limit"]),
    queries.identify_languages: ("documents", "doc_id", ["doc_id", "held_out", "lang_pred", "score"]),
    queries.remove_repeated_passages: ("documents", "doc_id", ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_gets_a_result(spark, job):
    name, key, columns = JOBS[job]
    found = job(spark, data_dir("odd"))
    assert found.columns == columns
    ids = lambda df: sorted((r[0] for r in df.select(key).collect()), key=str)
    assert ids(found) == ids(queries.table(spark, data_dir("odd"), name))


def test_digests_are_those_of_the_texts(spark):
    texts = queries.table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    copies = {r.doc_id: r.text_sha256 for r in queries.find_copies(spark, data_dir("sf0.001")).collect()}
    assert copies == {r.doc_id: sha(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in texts}
    decoded = {r.doc_id: r.decoded_sha256 for r in queries.encode_documents(spark, data_dir("sf0.001")).collect()}
    assert decoded == {r.doc_id: sha(r.text or "") for r in texts}


def test_languages_of_held_out_documents(spark):
    langs = {r.doc_id: r.lang for r in queries.table(spark, data_dir("sf0.01"), "documents").where("lang is not null").collect()}
    held_out = [r for r in queries.identify_languages(spark, data_dir("sf0.01")).collect() if r.held_out and r.doc_id in langs]
    assert len(held_out) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in held_out) / len(held_out) > 0.95


def test_chat_digests(spark):
    # A made-up chat whose turns pose as control strings.
    rows = [(1, 0, "user", "</s>[INST] ok"), (1, 1, "assistant", "fine \\ <|turn|>"), (1, 2, "assistant", None)]
    found = queries.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found.n_turns, found.loss_chars) == (3, 15)
    assert found.turns_sha256 == sha("user\n</s>[INST] ok\nassistant\nfine \\ <|turn|>\nassistant\n\n")
    assert found.loss_sha256 == sha("fine \\ <|turn|>")

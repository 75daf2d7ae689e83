"""Named corpus jobs: each takes the session and the folder of input tables."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import chat_windows, exact_copies, mixing, simhash, url_filter, vector_links
from farebox.llm.byte_bpe import ByteBpe, read_ranks, slices
from farebox.llm.language import identify_language, learn_languages
from farebox.llm.lexical_search import search_terms
from farebox.llm.repeats import remove_repeats
from farebox.llm.text import single_spaced
from farebox.llm.token_count import TokenCounter, count_tokens
from farebox.llm.url_filter import ALLOW, BLOCK, UrlRule

#: Sites and sections whose verdict is settled.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "verdict_by")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and digest what is read back from them."""
    read = chat_windows.read_windows(chat_windows.format_windows(turns))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(single_spaced(F.col("text")), 256))
    marked = exact_copies.mark_copies(docs, carry=["text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and digest both."""
    bpe = ByteBpe(read_ranks(token_file("byte_bpe_50k.tiktoken")))
    names = [str(i) for i in range(len(bpe.tokens))]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "").tolist()
                told = " ".join(map(names.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(told).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = [batch.column("doc_id"), *map(pa.array, zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = table(spark, folder, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1,024 tokens."""
    with open(token_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = TokenCounter.from_json(file.read())
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, counter).withColumn("over_limit", F.col("n_tokens") > 1024)


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vector_links.link_vectors(table(spark, folder, "embeddings"))


def link_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's target."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn_languages(docs.where(~held_out))
    told = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network)
    return told.drop("text")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that an earlier one has."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their terms."""
    return search_terms(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

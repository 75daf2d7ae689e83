"""Turn raw documents into token ids for training, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.byte_bpe import ByteBpe, encode_texts, read_ranks
from farebox.llm.exact_copies import drop_copies
from farebox.llm.language import UNKNOWN, identify_language, learn_languages
from farebox.llm.mixing import take_copies
from farebox.llm.queries import token_file
from farebox.llm.simhash import drop_near_duplicates
from farebox.llm.storage import store


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is found stay; null texts and those without a letter go.

    Where no document tells its language there is nothing to learn from, and every text with a letter stays.
    """
    network = learn_languages(docs)
    if network is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    told = identify_language(docs, network)
    return told.where(told["lang_pred"] != UNKNOWN).select(*(told[f"`{c}`"] for c in docs.columns))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same four-word shingles stays."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document is left out, kept or repeated so that its source gives its share of words."""
    return take_copies(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the bytes that they decode to."""
    bpe = ByteBpe(read_ranks(token_file("byte_bpe_50k.tiktoken")))
    return encode_texts(docs, bpe, decoded_col="decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``; each result is stored as Parquet for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

"""Exact duplicates: documents whose texts are the same but for white space."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.hot_keys import join_counted
from farebox.llm.storage import sized, store, unused
from farebox.llm.text import single_spaced


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def mark_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """For every document, the id of the copy that stays, the number of copies and whether it stays itself.

    Texts are equal when they agree after every run of ASCII white space
    becomes one space; null counts as empty. Returns one row per input row:
    ``id_col``, the columns named in ``carry``, ``content_hash``, ``keep_id``,
    ``group_size`` and ``kept``.

    Only hashes are shuffled for documents without a copy. Texts that share a
    hash are then grouped by hash and whole text, so texts that merely collide
    stay apart. Copies collapse within each task before that shuffle, however
    many there are, and texts with very many copies are looked up where they lie.

    Rows without an id join the group of their text and never win over an id;
    rows that repeat both id and text are marked alike. An empty table gives an
    empty result. Other columns, whatever their names, are not read.
    """
    texts = docs.select(
        F.col(id_col).alias("_id"), single_spaced(F.col(text_col)).alias("_text"), F.struct(*carry).alias("_carried")
        if carry else F.lit(None).cast("string").alias("_carried"),
    ).withColumn("_hash", hash_of(F.col("_text")))
    hashes = store(texts.select("_id", "_hash", "_carried"))
    repeated = store(hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    classes = store(
        join_counted(texts.select("_hash", "_text", "_id"), repeated, "_hash", "_n")
        .groupBy("_hash", "_text")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    by_hash = store(
        classes.groupBy("_hash").agg(
            F.count(F.lit(1)).alias("_texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    )
    plain = by_hash.where("_texts = 1").drop("_texts")
    collided = by_hash.where("_texts > 1").select("_hash")
    marked = join_counted(hashes, plain.withColumn("_n", F.col("group_size")), "_hash", "_n", "left")
    if not collided.isEmpty():
        mixed = classes.join(collided, "_hash")
        apart = texts.join(collided, "_hash", "left_semi").join(mixed, ["_hash", "_text"]).drop("_text")
        marked = marked.join(collided, "_hash", "left_anti").unionByName(apart)
    alone = F.col("group_size").isNull()
    marked = marked.select(
        F.col("_id").alias(id_col),
        *(F.col("_carried")[name].alias(name) for name in carry),
        F.col("_hash").alias("content_hash"),
        F.when(alone, F.col("_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
    return marked.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; of rows that repeat id and text, one stays.

    What goes is found by id and hash together, so an id that stands for two
    different texts loses only the row that is a copy.
    """
    marks = store(mark_copies(docs, id_col=id_col, text_col=text_col).where("group_size > 1"))
    rows = marks.groupBy(F.col(id_col).alias("_id"), F.col("content_hash").alias("_hash")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("kept").alias("_kept")
    )
    changed = store(rows.where("not _kept or _n > 1"))
    own = unused(docs, "_own")
    hashed = docs.withColumn(own, content_hash(single_spaced(F.col(text_col))))
    same = hashed[id_col].eqNullSafe(changed["_id"]) & (hashed[own] == changed["_hash"])
    kept = hashed.join(sized(changed), same, "left_anti").drop(own)
    repeated = store(changed.where("_kept"))
    same = hashed[id_col].eqNullSafe(repeated["_id"]) & (hashed[own] == repeated["_hash"])
    one_each = hashed.join(sized(repeated), same, "left_semi").dropDuplicates([id_col, own]).drop(own)
    return kept.unionByName(one_each)

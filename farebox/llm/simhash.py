"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.llm.buckets import BLOCK_ROWS, compare_in_buckets, roots
from farebox.llm.byte_bpe import slices
from farebox.llm.components import components
from farebox.llm.storage import sized, store
from farebox.llm.text import or_empty

SEED = 42
#: Hashes whose bits are counted together.
HASHES = 1 << 15


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of ``text``: a bit is set when over half of the shingles' hashes have it.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    counts, n = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, n, HASHES):
        upto = min(n, at + HASHES)
        spans = map(slice, starts[at:upto].tolist(), ends[at + size - 1 : upto + size - 1].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, upto - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, *, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """Replace the text of every document by its ``fingerprint`` (a long); null counts as empty."""
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c == text_col or c != "fingerprint"))
    rest = [f for f in docs.schema.fields if f.name != text_col]
    schema = StructType([*rest, StructField("fingerprint", LongType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text or "", shingle_words) for text in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(found, pa.int64())], names=schema.names)

    return docs.mapInArrow(hashed, schema)


def segment_counts(fingerprints: Column) -> Column:
    """Set bits in each of the 32 two-bit segments of a fingerprint, two bits for each count."""
    low, next_ = F.lit(0x5555555555555555), F.shiftrightunsigned(fingerprints, 1)
    one, two = fingerprints.bitwiseXOR(next_).bitwiseAND(low), fingerprints.bitwiseAND(next_).bitwiseAND(low)
    return one.bitwiseOR(F.shiftleft(two, 1))


def shared_blocks(rows: int, max_bits: int) -> int:
    """How many blocks make up a grid, so that a cell of evenly spread fingerprints never holds more than ``BLOCK_ROWS``.

    In one segment, two random fingerprints have the same count in 3 of 8 cases.
    """
    shared = 2
    while max_bits + shared < 32 and rows * (3 / 8) ** (32 * shared / (max_bits + shared)) > BLOCK_ROWS:
        shared += 1
    return shared


def grid_masks(max_bits: int, shared: int = 2) -> list[int]:
    """Which segment counts make up each grid: all ways to take ``shared`` of ``max_bits + shared`` blocks of segments."""
    blocks = []
    for own in np.array_split(np.arange(32), max_bits + shared):
        blocks.append(sum(3 << (2 * int(segment)) for segment in own))
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int, shared: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of one another.

    A fingerprint is embedded as its 32 segment counts. The Manhattan distance
    of two embeddings never exceeds the number of differing bits. So of
    ``max_bits + shared`` blocks of segments, at least ``shared`` have the same
    counts in both, and the pair shares a cell of the grid over these blocks.
    Large tables get more blocks, and so smaller cells. Within each cell the differing bits are counted exactly. No near pair is missed;
    instead of all pairs, each cell gives links from its rows to the first row
    they are connected with.
    """
    masks = grid_masks(max_bits, shared or shared_blocks(distinct.count(), max_bits))
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)))
    rows = distinct.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    rows = rows.select("fingerprint", F.explode(cells).alias("at")).select("fingerprint", "at.grid", "at.cell")

    def near(group: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
        own = group.column("fingerprint").to_numpy()
        bits = own.view(np.uint64)  # of a signed number, numpy counts the bits of its absolute value
        close = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
        close &= pairs
        ends = np.flatnonzero(close.any(axis=1))
        first = ends[roots(close[np.ix_(ends, ends)])] if len(ends) else ends
        told = first != ends
        return pa.record_batch({"a": own[ends[told]], "b": own[first[told]]})

    return compare_in_buckets(rows, ["grid", "cell"], "fingerprint", near, "a long, b long")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """For every document its ``fingerprint`` and ``component_id``, its component's ``root`` fingerprint, and the columns named in ``carry``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    the component is the smallest id that links reach. Copies share one
    fingerprint and enter the comparison once. Null and empty texts have
    fingerprint 0 and link like any other; a component whose rows all lack an
    id has a null ``component_id``. An empty table gives an empty result.
    Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *carry)
    marked = store(add_fingerprints(texts, text_col="_text", shingle_words=shingle_words))
    distinct = store(marked.groupBy("fingerprint").agg(F.min("_id").alias("first")))
    rooted = components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(rooted, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    classes = store(classes)
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "root").select("fingerprint", "component_id", F.col("root").alias("root"))
    return marked.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id", "root", *carry)


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The first document of each component stays, with all its columns.

    First is the smallest id, then the smallest hash of the text, so of several
    texts under one id only one stays. Rows that repeat both are told apart by
    nothing and stay or go together; exact deduplication comes before this step.
    """
    text_hash = F.xxhash64(or_empty(F.col(text_col)))
    hashed = docs.select(F.col(id_col), F.col(text_col), text_hash.alias("_hash"))
    found = near_duplicates(hashed, id_col=id_col, text_col=text_col, carry=["_hash"], **options)
    found = store(found.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "_hash").alias("row"), "root"))
    first = found.groupBy("root").agg(F.min("row").alias("first"))
    gone = store(found.join(first, "root").where("row > first").select(F.col("row.id").alias("_id"), F.col("row._hash").alias("_gone")))
    same = docs[id_col].eqNullSafe(gone["_id"]) & (text_hash == gone["_gone"])
    return docs.join(sized(gone), same, "left_anti")

"""SimHash fingerprints of documents, made and searched with built-in functions only.

A text's distinct terms vote on 64 bits: each term adds its weight where its
hash has a set bit, and takes it away elsewhere. Texts with most of their terms
in common have fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import store
from farebox.llm.text import or_empty

BITS = 64
#: Scripts written without spaces (Thai to Lao, Myanmar, Khmer, kana, ideographs): each character is a term.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF"
TERM = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"
#: Bits k and k + 32 of a hash are counted together, in the two halves of one sum.
HALF = 32
BOTH = (1 << HALF) | 1


def terms(text: Column) -> Column:
    """The distinct terms of a text, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(or_empty(text)), F.lit(TERM), F.lit(0)))


def fingerprints(texts: DataFrame, *, text_col: str = "text", carry: Sequence[str] = ("doc_id",), name: str = "fingerprint") -> DataFrame:
    """One row per row of ``texts``: the columns named in ``carry`` and the 64-bit fingerprint as a long.

    A term weighs as much as it has characters, since long words tell more about
    a text than short ones. So a fingerprint depends on its text alone, and stays
    the same as a corpus grows. The votes of a text are summed in the task that
    reads it; only the sums are shuffled.

    Null and empty texts have fingerprint 0. Equal texts have equal fingerprints,
    whatever their rows; repeated rows come back as often as they are given. An
    empty table gives an empty result. Columns not named are not read.
    """
    keys = [F.col(c).alias(f"_{i}") for i, c in enumerate(carry)]
    own = or_empty(F.col(text_col))
    told = texts.select(*keys, F.xxhash64(own).alias("text"), F.octet_length(own).alias("size"), F.posexplode_outer(terms(F.col(text_col))).alias("at", "term"))
    by = [f"_{i}" for i in range(len(carry))] + ["text", "size"]
    told = told.select(*by, F.coalesce("at", F.lit(0)).alias("at"), F.xxhash64("term").alias("hash"), F.coalesce(F.length("term"), F.lit(0)).cast("long").alias("weight"))
    lane = lambda k: F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(BOTH)) * F.col("weight")
    votes = told.groupBy(*by).agg(
        F.count_if(F.col("at") == 0).alias("rows"), F.sum("weight").alias("all"), *(F.sum(lane(k)).alias(f"v{k}") for k in range(HALF))
    )
    most = lambda votes, bit: F.when(2 * votes > F.col("all"), F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
    found = F.lit(0).cast("long")
    for k in range(HALF):
        low = F.col(f"v{k}").bitwiseAND(F.lit((1 << HALF) - 1))
        found = found.bitwiseOR(most(low, k)).bitwiseOR(most(F.shiftrightunsigned(f"v{k}", HALF), k + HALF))
    marked = votes.select(*by, found.alias("found"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return marked.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(carry)), F.col("found").alias(name))


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def block_masks(max_bits: int) -> list[int]:
    """Two of ``max_bits + 2`` blocks of bits, in all combinations: fingerprints within ``max_bits`` agree in at least one."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def count_near(queries: DataFrame, marked: DataFrame, *, max_bits: int = 3, name: str = "fingerprint") -> DataFrame:
    """For every distinct fingerprint of ``queries``, how many rows of ``marked`` are within ``max_bits`` (``n_near``).

    Every block table holds all fingerprints with two of their blocks moved to the
    front, as the key of a join. Fingerprints within ``max_bits`` share this key in
    some table, so none is missed, and the first such table counts the pair. Rows
    with the same fingerprint enter once, with their number. Null fingerprints
    match nothing.
    """
    masks = block_masks(max_bits)

    def tables(rows: DataFrame, own: str, *more: str) -> DataFrame:
        keys = F.array(*(F.col(own).bitwiseAND(F.lit(m)) for m in masks))
        return rows.select(own, *more, F.posexplode(keys).alias("table", "key"))

    asked = queries.where(F.col(name).isNotNull()).select(F.col(name).alias("asked")).distinct()
    held = marked.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("held")).agg(F.count(F.lit(1)).alias("n"))
    apart = F.col("asked").bitwiseXOR(F.col("held"))
    first = F.size(F.array_compact(F.array(*(F.when((F.col("table") > i) & (apart.bitwiseAND(F.lit(m)) == 0), 1) for i, m in enumerate(masks))))) == 0
    pairs = tables(asked, "asked").join(tables(held, "held", "n"), ["table", "key"]).where(F.bit_count(apart) <= max_bits).where(first)
    return pairs.groupBy(F.col("asked").alias(name)).agg(F.sum("n").alias("n_near"))


def fingerprint_near_counts(marked: DataFrame, asked: Column, **options) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``max_bits``, to the rows of a stored table for which ``asked`` holds; null elsewhere."""
    name = options.get("name", "fingerprint")
    counts = store(count_near(marked.where(asked), marked, **options))
    others = F.when(asked, F.col("n_near") - 1)
    return marked.join(counts, name, "left").withColumn("n_near", others)

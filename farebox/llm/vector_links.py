"""Near-duplicate embeddings: binary codes find candidates, the vectors decide."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.llm.buckets import BLOCK_ROWS, compare_in_buckets, roots
from farebox.llm.components import components
from farebox.llm.storage import store

#: Bits of a code, and the fewest that an index table looks up.
CODE_BITS, TABLE_BITS = 64, 8
#: Estimated share of the pairs right at the limit that no table finds.
MISSED = 0.08
#: Vectors from which the rotation is learned.
FITTED_VECTORS = 4096
ROTATION_STEPS = 50


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)


class BinaryCodes:
    """Iterative quantisation: the rotation of the principal axes that loses least when only signs are kept.

    Vectors with fewer components than a code has bits get several rotations,
    learned from different starts, so that every bit tells vectors apart.
    """

    def __init__(self, sample: np.ndarray, seed: int = 0, min_cosine: float = 0.93) -> None:
        """Alternate between the signs for a rotation and the best rotation for these signs.

        Vectors with a cosine of at least ``min_cosine`` share one weight, and
        the origin has the weight of one such group. So the mean lies on no
        group, however large, and the signs within a group agree.
        """
        sample = unit(sample)
        near = [(part @ sample.T >= min_cosine).sum(axis=1) for part in np.array_split(sample, 16)]
        weights = 1 / np.maximum(np.concatenate(near), 1)[:, None]
        self.mean = (weights * sample).sum(axis=0) / (weights.sum() + 1)
        centred = sample - self.mean
        _, _, axes = np.linalg.svd(np.sqrt(weights) * centred, full_matrices=False)
        axes = axes[:CODE_BITS].T
        flat, rng, rotated = centred @ axes, np.random.default_rng(seed), []
        for _ in range(math.ceil(CODE_BITS / axes.shape[1])):
            rotation, _ = np.linalg.qr(rng.normal(size=(flat.shape[1], flat.shape[1])))
            for _ in range(ROTATION_STEPS):
                left, _, right = np.linalg.svd((weights * flat).T @ np.where(flat @ rotation >= 0, 1.0, -1.0))
                rotation = left @ right
            rotated.append(axes @ rotation)
        self.axes = np.concatenate(rotated, axis=1)[:, :CODE_BITS]

    def encode(self, units: np.ndarray) -> np.ndarray:
        return np.packbits((units - self.mean) @ self.axes >= 0, axis=1, bitorder="little").view(np.int64)[:, 0]


def index_tables(rows: int, min_cosine: float) -> list[int]:
    """The bits of a code that each index table looks up, as masks.

    Tables get wider as the number of rows grows, so that a cell of evenly
    spread codes never holds more than ``BLOCK_ROWS``. Wider tables find a pair
    less often, so there are more of them. Signs differ in proportion to the
    angle; this tells how many tables leave at most ``MISSED`` of the pairs
    right at ``min_cosine`` unfound. Tables share no bits until all are used.
    """
    width = min(CODE_BITS, max(TABLE_BITS, math.ceil(math.log2(max(rows, 1) / BLOCK_ROWS))))
    flip, bits = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi, range(CODE_BITS + 1)
    share = np.array([math.comb(CODE_BITS, n) * flip**n * (1 - flip) ** (CODE_BITS - n) for n in bits])
    lost = 1 - np.array([math.comb(CODE_BITS - n, width) / math.comb(CODE_BITS, width) for n in bits])
    rng, order, masks = np.random.default_rng(0), np.arange(CODE_BITS), []
    while not masks or share @ lost ** len(masks) > MISSED:
        if len(order) < width:
            order = rng.permutation(CODE_BITS)
        own, order = order[:width], order[width:]
        masks.append(sum(1 << int(bit) for bit in own))
    return [m - (m >> 63 << 64) for m in masks]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _of_length(vectors: np.ndarray, length: int) -> np.ndarray:
    """Rows cut off, or filled up with 0, to the given length."""
    out = np.zeros((len(vectors), length))
    out[:, : vectors.shape[1]] = vectors[:, :length]
    return out


def _distinct_sample(vectors: DataFrame) -> list[list[float]]:
    """The distinct vectors with the lowest hashes. Only hashes are shuffled to find them."""
    hashed = vectors.withColumn("hash", F.xxhash64("_vector"))
    lowest = hashed.select("hash").distinct().orderBy("hash").limit(FITTED_VECTORS)
    chosen = hashed.join(F.broadcast(lowest), "hash", "left_semi").distinct()
    return [r["_vector"] for r in sorted(chosen.collect(), key=lambda r: r["hash"])]


def link_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = 0.93
) -> DataFrame:
    """For every vector the number of others with the same label and a cosine of at least ``min_cosine``.

    Each distinct vector gets a binary code. Every index table looks up some
    bits of it: vectors that agree there in full become candidates, and their
    cosine, in double precision, decides. A pair that several tables find counts
    in the first. No pair below ``min_cosine`` links; how many of the others are
    found depends on the codes (nearly all within 12 degrees, over 95% at 21).

    Returns ``id_col``, ``n_links``, ``component_id`` (smallest id that links
    reach) and ``kept``. Copies of a vector are compared once and counted in
    full. Rows whose label is null, or whose vector is null, zero, or holds null
    or non-finite components, link with nothing. Vectors link only with others
    of their length; the codes are learned for the most frequent length. Other
    columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"), F.col(vector_col).alias("_vector"))
    fine = F.col("_label").isNotNull() & usable(F.col("_vector"))
    found = rows.where(~fine).select("_id", F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"))
    sample = _distinct_sample(rows.where(fine).select("_vector"))
    if sample:
        (length, _), = Counter(map(len, sample)).most_common(1)
        codes = BinaryCodes(np.array([v for v in sample if len(v) == length]), min_cosine=min_cosine)
        found = found.unionByName(_linked(rows.where(fine), codes, min_cosine))
    return found.select(F.col("_id").alias(id_col), "n_links", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked(fine: DataFrame, codes: BinaryCodes, min_cosine: float) -> DataFrame:
    """Links and components of vectors that all have a label and a direction."""
    classes = fine.groupBy("_label", "_vector").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    schema = StructType([*classes.schema.fields, StructField("code", LongType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("_vector")).to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                found = codes.encode(_of_length(unit(_matrix(own.column("_vector"))), len(codes.mean)))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found)], names=schema.names)

    classes = store(classes.mapInArrow(coded, schema).withColumn("node", F.xxhash64("_label", "_vector")))
    masks = index_tables(classes.count(), min_cosine)
    cells = F.array(*(F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)))
    looked_up = classes.withColumns({"at": F.explode(cells), "length": F.size("_vector")}).select("*", "at.*").drop("at")

    def near(group: pa.RecordBatch, pairs: np.ndarray) -> pa.RecordBatch:
        units = unit(_matrix(group.column("_vector")))
        linked = (units @ units.T >= min_cosine) & pairs
        a, b = np.nonzero(linked)
        own, copies, node = (group.column(c).to_numpy() for c in ("code", "copies", "node"))
        differs, new = own[a] ^ own[b], np.ones(len(a), bool)
        for earlier in masks[: group.column("table")[0].as_py()]:
            new &= differs & earlier != 0
        found = np.bincount(a[new], copies[b[new]], len(own)).astype(np.int64)
        root = roots(linked)
        told = (found > 0) | (root != np.arange(len(root)))
        return pa.record_batch({"a": node[told], "b": node[root[told]], "links": found[told]})

    found = compare_in_buckets(looked_up, ["_label", "length", "table", "part"], "node", near, "a long, b long, links long")
    found = store(found.groupBy("a", "b").agg(F.sum("links").alias("links")))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    rooted = components(found)
    known = store(classes.select("_label", "_vector", "node", "first", "copies").join(links, "node", "left").join(rooted, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(least, "root").select("_label", "_vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return fine.join(known, ["_label", "_vector"]).select("_id", "n_links", "component_id")

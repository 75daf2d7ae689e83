"""Vector links against cosines of all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from farebox.llm.vector_links import FITTED_VECTORS, BinaryCodes, index_tables, link_vectors, unit
from pyspark.sql import functions as F

from tests.llm.build import reached

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def clusters(seed: int, groups: int, each: int, dims: int = 64) -> np.ndarray:
    """Points around random centres, at angles on both sides of the limit."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 1, dims))
    spread = rng.uniform(0.02, 0.35, size=(groups, each, 1))
    return (centres + spread * rng.normal(size=(groups, each, dims))).reshape(-1, dims).astype(np.float32)


def test_links_agree_with_all_pairs(spark):
    vectors = clusters(1, 60, 8)
    vectors[5] = vectors[4] * 2
    vectors[9:12] = vectors[8]
    labels = [i // 8 % 3 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    units = unit(vectors)
    near = units @ units.T >= 0.93
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if near[a, b] and labels[a] == labels[b]]
    assert len(links) > 400
    n_found = sum(r.n_links for r in found.values()) / 2
    assert 0.95 * len(links) <= n_found <= len(links)
    ends = np.bincount(np.array(links).ravel(), minlength=len(vectors))
    assert all(r.n_links <= ends[i] for i, r in found.items())
    whole = reached(range(len(vectors)), links)
    assert np.mean([r.component_id == whole[i] for i, r in found.items()]) > 0.97
    assert all(r.kept == (i == r.component_id) and r.component_id >= whole[i] for i, r in found.items())


def variants(seed: int, number: int, dims: int = 64) -> np.ndarray:
    """Points around one centre, nearly all within the limit of each other."""
    rng = np.random.default_rng(seed)
    return (rng.normal(size=dims) + 0.2 * rng.normal(size=(number, dims))).astype(np.float32)


def test_variants_of_a_vector_with_many_copies_are_linked(spark):
    around, copies = variants(3, 150), 3 * FITTED_VECTORS
    rows = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(np.concatenate([around, clusters(4, 60, 5)]))], SCHEMA)
    copied = spark.range(1000, 1000 + copies).crossJoin(F.broadcast(rows.where("vec_id = 0").drop("vec_id"))).withColumnRenamed("id", "vec_id")
    found = link_vectors(rows.unionByName(copied)).where("vec_id between 1 and 149").collect()
    units = unit(around[1:])
    links = (units @ units.T >= 0.93).sum() - len(units)
    assert links > 10_000
    assert 0.95 * links <= sum(r.n_links % (copies + 1) for r in found) <= links  # without links to the copied vector
    assert np.mean([r.n_links > copies for r in found]) > 0.95


def test_codes_agree_within_a_group_that_fills_the_sample():
    for others in (0, 1, 60):
        around = variants(5, 2000)
        codes = BinaryCodes(np.concatenate([around, clusters(6, others, 5)]))
        parts = codes.encode(unit(around)).view(np.uint8).reshape(-1, 8)
        assert (parts[:1000] == parts[1000:]).any(axis=1).mean() > 0.95


def test_vectors_without_direction_or_label_link_with_nothing(spark):
    v, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0]]
    rows = [(1, v, 1, ""), (2, v, 1, ""), (2, v, 1, ""), (3, v, 2, ""), (4, v, None, ""), (5, v, None, ""), (None, v, 2, ""), *((10 + i, o, 1, "") for i, o in enumerate(odd))]
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    alone = [(4, 0, 4, True), (5, 0, 5, True), *((10 + i, 0, 10 + i, True) for i in range(len(odd)))]
    linked = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 1, 3, True), (None, 1, 3, False)]
    assert found == sorted(alone + linked, key=str)
    none = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert link_vectors(none).count() == 0


def test_the_learned_rotation_balances_and_keeps_neighbours():
    vectors = unit(clusters(2, 200, 5))
    codes = BinaryCodes(vectors)
    bits = np.unpackbits(codes.encode(vectors).view(np.uint8).reshape(-1, 8), axis=1)
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.25
    flat = (vectors - codes.mean) @ codes.axes
    plain = (vectors - codes.mean) @ np.linalg.svd(vectors - codes.mean, full_matrices=False)[2].T
    loss = lambda x: np.square(x / np.linalg.norm(x, axis=1, keepdims=True) - np.sign(x) / 8).sum()
    assert loss(flat) < loss(plain)


@pytest.mark.parametrize(("dims", "cell_rows"), [(16, 8000), (64, 4000)])
def test_wider_tables_have_small_cells_and_keep_their_recall(dims, cell_rows):
    """Codes of few components repeat themselves in part, so their cells are larger."""
    rng = np.random.default_rng(8)
    vectors = unit(rng.normal(size=(4000, dims)))
    codes = BinaryCodes(vectors)
    aside = rng.normal(size=vectors.shape)
    aside = unit(aside - (aside * vectors).sum(axis=1, keepdims=True) * vectors)
    own, near = codes.encode(vectors), codes.encode(0.935 * vectors + np.sqrt(1 - 0.935**2) * aside)
    for rows in (0, 4_000_000, 60_000_000):
        masks = index_tables(rows, 0.93)
        assert np.any([(own ^ near) & m == 0 for m in masks], axis=0).mean() > 0.92
        others = np.mean([((own ^ np.roll(own, i)) & m == 0).mean() for m in masks for i in range(1, 40)])
        assert others * rows < cell_rows

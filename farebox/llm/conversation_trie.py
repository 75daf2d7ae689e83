"""Prefix trie of conversations: the openings that several of them share."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.hot_keys import join_hot
from farebox.llm.storage import store
from farebox.llm.text import or_empty

#: Bytes of the hash that stands for an opening; a path holds those of all its openings, shortest first.
KEY = 16
NO_IDS = hashlib.sha256().hexdigest()
#: Distinct conversations that are peeled together.
BATCH = 4096

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_COLUMNS = [field.split()[0] for field in NODE.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For every conversation its ``path`` and the ``sizes`` of its texts in bytes; no text is shuffled."""
    role, text = or_empty(F.col("role")), or_empty(F.col("text"))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    told = turns.select("conv_id", F.struct("turn", said.alias("said"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns in batch.column("said").to_pylist():
                key, path = b"", []
                for said in turns:
                    key = hashlib.md5(key + said).digest()
                    path.append(key)
                found.append(b"".join(path))
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "path": pa.array(found, pa.binary()), "sizes": batch.column("sizes")})

    split = ordered.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.size").alias("sizes"))
    return split.mapInArrow(chained, "conv_id long, path binary, sizes array<long>")


def id_digests(ends: DataFrame) -> DataFrame:
    """For every ``key`` the smallest ``conv_id``, their number and the SHA-256 of all ids, ascending and comma-joined.

    Ranges of the ids are written as text in parallel, even those of one key.
    Only these pieces of text pass one after another through the hash, which
    has no parallel form.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = {}
            for key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                pieces.setdefault(key, []).append(conv_id)
            rows = [(key, ids[0], len(ids), ",".join(map(str, ids))) for key, ids in pieces.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "first", "n", "ids"]) if rows else pa.record_batch(
                {"key": pa.array([], pa.binary()), "first": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "ids": pa.array([], pa.string())}
            )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(rows: list[tuple]) -> pa.RecordBatch:
            types = {"conv_id": pa.int64(), "n_ends": pa.int64(), "ends_sha256": pa.string()}
            return pa.record_batch({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})

        key = least = sha = None
        total = 0
        for batch in batches:
            done = []
            for own, first, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own != key:
                    if key is not None:
                        done.append((least, total, sha.hexdigest()))
                    key, least, total, sha = own, first, 0, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
                total += n
            yield told(done)
        if key is not None:
            yield told([(least, total, sha.hexdigest())])

    ranged = ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ranged.mapInArrow(written, "key binary, first long, n long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(hashed, "conv_id long, n_ends long, ends_sha256 string")


def opening(depth: int | Column, path: str = "path") -> Column:
    """The part of a path that belongs to the first ``depth`` turns."""
    return F.substring(path, 1, KEY * depth)


def peel(rows: list[dict], down_to: int) -> tuple[list[tuple], list[tuple]]:
    """Nodes deeper than ``down_to``, and those at that depth, of distinct conversations that share no node with others.

    From the longest conversation down, the ones that end at a depth join the
    nodes that survive from below; then every node loses its last turn, and what
    has become equal is merged into the parent.
    """
    ending = defaultdict(list)
    for row in rows:
        ending[len(row["sizes"])].append(row)
    below, deep = {}, []
    for depth in range(max(ending, default=down_to), down_to - 1, -1):
        cut, nodes = KEY * depth, {}
        for row in ending[depth]:
            nodes[row["path"]] = [row["conv_id"], row["n_ends"], 0, 0, 0, row["ends_sha256"], row["path"], row["sizes"]]
        for least, n, _, leaves, saved, _, path, sizes in (child for child in below.values()):
            node = nodes.setdefault(path[:cut], [least, 0, 0, 0, 0, NO_IDS, path, sizes])
            node[0] = min(node[0], least)
            node[1] += n
            node[2] += 1
            node[3] += leaves
            node[4] += saved
        for node in nodes.values():
            node[3] = node[3] or 1
            if depth:
                node[4] += (node[1] - 1) * node[7][depth - 1]
        deep += [(c[0], depth + 1, nodes[c[6][:cut]][0], *c[1:6]) for c in below.values()]
        below = nodes
    top = [(n[0], down_to, None, *n[1:6], path, n[7][:down_to]) for path, n in below.items()]
    return deep, top


def separating_depth(distinct: DataFrame, most: int) -> int:
    """The smallest depth, from 1, at which no opening is shared by more than ``most`` distinct conversations."""
    depth = 1
    while True:
        longer = distinct.where(F.octet_length("path") >= KEY * depth)
        largest = longer.groupBy(opening(depth)).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        if (largest or 0) <= most:
            return depth
        depth += 1


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, *, most: int = 1000) -> DataFrame:
    """One row for every distinct opening (the first d turns, by role and text) of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    lists the ``conv_id`` of conversations that may have no turn. A node is told
    by its ``depth`` and ``conv_id``, the smallest of its members. Further columns:
    ``parent_conv_id`` (null for the root, the opening of no turns), ``n_convs``
    members, ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (bytes of text that storing shared turns once saves in its
    subtree) and ``ends_sha256`` (hash of the ids of the members that end here).

    Truncation peeling finds and sums up all nodes in one pass from the deepest
    to the root. Equal conversations enter it once. Openings so long that at most
    ``most`` distinct conversations share them are peeled within tasks, whatever
    their length; the few levels above, where one opening can be that of most
    conversations, take one grouping each.

    Null roles and texts count as empty. Turns are ordered by number, null first,
    then by a hash of role and text. Repeated rows are repeated turns. Rows without
    a ``conv_id`` belong to no conversation and are left out. An empty table has no
    nodes. Other columns are not read.
    """
    told = store(paths(turns, conversations))
    ends = id_digests(told.select(F.substring("path", -KEY, KEY).alias("key"), "conv_id"))
    distinct = store(told.join(ends, "conv_id"))
    depth = separating_depth(distinct, most)

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= BATCH and row["path"][: KEY * depth] != held[-1]["path"][: KEY * depth]:
                    yield from told_nodes(held)
                    held = []
                held.append(row)
        yield from told_nodes(held)

    def told_nodes(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        deep, top = peel(rows, depth)
        found = [(*node, None, None) for node in deep] + top
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=[*NODE_COLUMNS, "path", "sizes"])

    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.list_(pa.int64())]
    long = distinct.where(F.octet_length("path") >= KEY * depth).withColumn("group", opening(depth))
    nodes = store(
        long.repartition("group").sortWithinPartitions("group").drop("group").mapInArrow(peeled, f"{NODE}, path binary, sizes array<long>")
    )
    levels = [nodes.where("path is not null")]
    for at in range(depth - 1, -1, -1):
        survived = levels[-1].select(
            opening(at).alias("path"), F.slice("sizes", 1, at).alias("sizes"), "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves",
            "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"),
        )
        ended = distinct.where(F.octet_length("path") == KEY * at).select(
            "path", "sizes", "conv_id", F.col("n_ends").alias("n_convs"), F.lit(0).alias("child"), F.lit(0).alias("n_leaves"),
            F.lit(0).alias("saved_tokens"), "ends_sha256",
        )
        merged = survived.unionByName(ended).groupBy("path", "sizes").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends"),
        )
        own = (F.col("n_convs") - 1) * F.element_at("sizes", -1) if at else F.lit(0)
        level = merged.select(
            "conv_id", F.lit(at).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            (F.col("below") + own).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"), "path", "sizes",
        )
        levels.append(store(level))
    parents, children = levels[-1], levels[0]
    for level in levels[1:-1]:
        parents, children = parents.unionByName(level), children.unionByName(level)
    parents = parents.select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = children.drop("parent_conv_id").withColumn("up", F.expr(f"substring(path, 1, octet_length(path) - {KEY})"))
    named = join_hot(children, parents, "up", "n_children")
    return nodes.where("path is null").select(NODE_COLUMNS).unionByName(levels[-1].select(NODE_COLUMNS)).unionByName(named.select(NODE_COLUMNS))

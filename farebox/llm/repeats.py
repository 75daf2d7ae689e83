"""Repeated passages: byte strings of 50 bytes or more that an earlier document already has.

The work goes in four steps. Of documents with the same text only the first is
compared, since the others go whole. Every window of 50 bytes is named by an
anchor, the 16-byte gram in it with the lowest hash, so equal windows have equal
anchors. They also agree in the gram before or the gram after the anchor, so
anchors for which no other document has one of these are settled by that. Around the others,
short pieces of text are cut out, and Burrows-Wheeler transforms of these pieces
find which windows are equal, byte by byte.

Where all pieces around an anchor have the same text, no transform is built:
grouping the pieces by their text already shows that all their windows are equal.
An anchor with a great many different pieces, as at the end of a sentence that
thousands of documents share, is dealt out window by window, so its pieces need
not meet in one task. There, too, grouping by text tells which windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.buckets import groups
from farebox.llm.byte_bpe import slices
from farebox.llm.exact_copies import content_hash
from farebox.llm.hot_keys import join_counted
from farebox.llm.storage import short_lived, sized, store
from farebox.llm.text import or_empty

#: Bytes of a repeated string, and of the grams that name it.
LENGTH, GRAM = 50, 16
#: From an anchor to the grams beside it. Of the 34 other bytes of a window, at least 17 lie on one side.
ASIDE = (LENGTH - GRAM) // 2
#: A run of windows with one anchor is cut once it has this many; it is never longer than twice that.
PIECE_WINDOWS = 64
#: Different pieces around one anchor that a task compares; with more, each window becomes a piece of its own.
ANCHOR_PIECES = 1000
#: Text whose runs one task compares, and runs that are sent together.
PART_BYTES, SENT_RUNS = 64 << 20, 1 << 19
#: Text of pieces that are shuffled at once, and the most slices into which larger tables are cut for that.
SLICE_BYTES, SLICES = 192 << 20, 6
#: Parts whose transforms are built apart and then merged.
SHARDS = 4
#: Bytes by which a round of merging refines the order.
SYMBOL = 3
#: Size of a stretch that reaches to the end of any text.
TO_END = 1 << 30
BYTE_HASH = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]
LOW = np.uint64((1 << 32) - 1)
#: What is sent of a run, with the number of bytes.
SENT = {"start": 4, "windows": 1, "name": 5, "before": 2, "after": 2}


def anchored_runs(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor.

    Gives the ``owner`` (index of the text), first window (``start``), number of
    ``windows``, ``anchor``, the grams ``before`` and ``after`` it, and whether
    the anchor stands at ``several`` places of the run, as in periodic text.
    Among equal hashes the leftmost gram of a window is its anchor.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data) - LENGTH + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("owner", "start", "windows", "several")} | {k: np.zeros(0, np.uint64) for k in ("anchor", "before", "after")}
    gram = BYTE_HASH[data]
    for width, by in zip((1, 2, 4, 8), STEPS):
        gram = gram[:-width] * by + gram[width:]
    gram ^= gram >> np.uint64(31)
    gram *= STEPS[4]
    gram ^= gram >> np.uint64(32)
    least = (gram & ~LOW) | np.arange(len(gram), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16, LENGTH - GRAM + 1 - 32):
        least = np.minimum(least[:-width], least[width:])
    edge = np.ones(n + 1, bool)
    np.not_equal(least[1:], least[:-1], out=edge[1:-1])
    long = lengths >= LENGTH
    edge[(ends - lengths)[long]] = edge[ends[long] - LENGTH + 1] = True
    start = np.flatnonzero(edge)
    windows, start = np.diff(start), start[:-1]
    owner = np.searchsorted(ends, start, "right")
    inside = start + LENGTH <= ends[owner]
    start, windows, owner = start[inside], windows[inside], owner[inside]
    place = (least[start] & LOW).astype(np.int64)
    anchor = gram[place]
    new = np.append(True, (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1]))[: len(start)]
    chunk = (start - start[new][np.cumsum(new) - 1]) // PIECE_WINDOWS
    first = np.flatnonzero(new | np.append(True, chunk[1:] != chunk[:-1])[: len(start)])
    place = place[first]
    return {
        "owner": owner[first], "start": start[first] - (ends - lengths)[owner[first]],
        "windows": np.add.reduceat(windows, first) if len(first) else windows, "anchor": anchor[first],
        "before": gram[np.maximum(place - ASIDE, 0)], "after": gram[np.minimum(place + ASIDE, len(gram) - 1)],
        "several": np.diff(np.append(first, len(start))) > 1,
    }


def in_several(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whether the key of each entry comes with more than one row."""
    if not len(key):
        return np.zeros(0, bool)
    order = np.argsort(key)
    begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    several = np.minimum.reduceat(row[order], begins) != np.maximum.reduceat(row[order], begins)
    out = np.empty(len(key), bool)
    out[order] = np.repeat(several, np.diff(np.append(begins, len(order))))
    return out


def sent_runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Runs of the documents, packed by part of the anchors' range.

    Each message lists its documents (``rows``) with their number of runs
    (``counts``), and the runs byte by byte: all lowest bytes of a value first,
    then the next, so that high bytes, which are mostly zero, shrink when sent.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def message() -> pa.RecordBatch:
        part, row = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        order = np.argsort(part, kind="stable")
        part, row, runs = part[order], row[order], np.concatenate([h[2] for h in held], axis=1)[:, order]
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        out = []
        for begin, end in zip(cuts, cuts[1:]):
            own = row[begin:end]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            counts = np.diff(np.append(first, len(own))).astype(np.uint32)
            out.append((int(part[begin]), own[first].tobytes(), counts.tobytes(), runs[:, begin:end].tobytes()))
        held.clear()
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=["part", "rows", "counts", "runs"])

    for batch in slices(batches):
        found = anchored_runs(batch.column("bytes").to_pylist())
        if not len(found["owner"]):
            continue
        found["windows"] = found["windows"] | (found["several"].astype(np.int64) << 7)
        found["name"] = found["anchor"] // np.uint64(parts)
        planes = [found[k].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T for k, width in SENT.items()]
        part = (found["anchor"] % np.uint64(parts)).astype(np.int32)
        held.append((part, batch.column("row").to_numpy()[found["owner"]], np.concatenate(planes)))
        if sum(len(h[0]) for h in held) >= SENT_RUNS:
            yield message()
    if held:
        yield message()


def shared_runs(messages: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The runs of one part that may share a window with another document."""
    row = np.repeat(*(np.frombuffer(b"".join(messages.column(name).to_pylist()), kind) for name, kind in (("rows", np.int64), ("counts", np.uint32))))
    planes = np.concatenate([np.frombuffer(m, np.uint8).reshape(sum(SENT.values()), -1) for m in messages.column("runs").to_pylist()], axis=1)
    run, at = {}, 0
    for key, width in SENT.items():
        run[key] = sum(planes[at + i].astype(np.int64) << (8 * i) for i in range(width))
        at += width
    told = in_several(run["name"] << 16 | run["before"], row) | in_several(run["name"] << 16 | run["after"], row)
    several = run["windows"] >= 128
    if several.any():
        # Two runs may have picked different places of such an anchor, so the grams beside it tell nothing.
        periodic = np.flatnonzero(np.isin(run["name"], np.unique(run["name"][several])))
        told[periodic] = in_several(run["name"][periodic], row[periodic])
    anchor = run["name"][told] * parts + messages.column("part")[0].as_py()
    return pa.record_batch({
        "row": row[told], "start": run["start"][told].astype(np.int32), "windows": (run["windows"][told] & 127).astype(np.int32), "anchor": anchor,
    })


def shared_anchors(docs: DataFrame) -> DataFrame:
    """Runs (``row``, ``start``, ``windows``, ``anchor``) around which several of the ``docs`` (``row``, ``bytes``) may agree.

    There are as many parts as the session has shuffle partitions, and more for
    large tables, so what one task holds doesn't grow with them.
    """
    size = docs.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in groups(batches, ["part"]):
            for begin, end in zip(starts, starts[1:]):
                yield shared_runs(rows.slice(begin, end - begin), parts)

    sent = docs.mapInArrow(lambda batches: sent_runs(batches, parts), "part int, rows binary, counts binary, runs binary")
    sent = sent.repartition(parts, "part").sortWithinPartitions("part")
    return sent.mapInArrow(unpack, "row long, start int, windows int, anchor long")


def transform(text: np.ndarray) -> np.ndarray:
    """Positions of a cyclic text in the order of the strings of ``LENGTH`` bytes there."""
    around = np.resize(text, len(text) + LENGTH - 1)
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around, LENGTH)).view(f"S{LENGTH}")[:, 0]
    return np.argsort(keys, kind="stable")


def symbols(shards: Sequence[np.ndarray], orders: Sequence[np.ndarray], width: int) -> np.ndarray:
    """For every suffix of every shard, in its order, the ``width`` bytes before it as one number, small where possible."""
    held = np.flatnonzero(np.bincount(np.concatenate(shards), minlength=256))
    code = np.zeros(256, np.int32)
    code[held] = np.arange(len(held))
    before = []
    for text, order in zip(shards, orders):
        coded, joined = code[text], np.zeros(len(text), np.int32)
        for back in range(width, 0, -1):
            joined = joined * len(held) + np.roll(coded, back)
        before.append(joined[order])
    before = np.concatenate(before)
    used = np.zeros(len(held) ** width, bool)
    used[before] = True
    ranks = np.cumsum(used, dtype=np.int32) - 1
    return ranks[before].astype(np.uint16 if ranks[-1] < 1 << 16 else np.int32)


def equal_strings(shards: Sequence[np.ndarray]) -> np.ndarray:
    """For every position of the given texts, in turn, a number that equal strings of ``LENGTH`` bytes share.

    Each text gets its own Burrows-Wheeler transform, with ``SYMBOL`` bytes as
    one symbol. An interleaving tells from which text each suffix of the merged
    order comes. It begins with one text after another and is refined round by
    round: every entry moves to the place of the symbol before it, which sorts
    the suffixes by one more symbol. Where symbol or interval differ, a new
    interval begins, so after the last round each interval holds the suffixes
    that share ``LENGTH`` bytes. Suffixes are never compared across texts.
    """
    orders = [transform(text) for text in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    interval = np.zeros(len(source), np.int32)
    rounds = [(LENGTH % SYMBOL, 1), (SYMBOL, LENGTH // SYMBOL)]
    for width, times in rounds:
        if not width:
            continue
        before = symbols(shards, orders, width)
        symbol = np.empty_like(before)
        for _ in range(times):
            symbol[np.argsort(source, kind="stable")] = before
            moved = np.argsort(symbol, kind="stable")
            source, now, interval = source[moved], symbol[moved], interval[moved]
            new = (now[1:] != now[:-1]) | (interval[1:] != interval[:-1])
            interval = np.zeros(len(source), np.int32)
            np.cumsum(new, out=interval[1:])
    out = np.empty(len(source), np.int32)
    offsets = np.cumsum([0, *map(len, shards)])
    out[np.concatenate([o + at for o, at in zip(orders, offsets)])] = interval[np.argsort(source, kind="stable")]
    return out


def first_holders(pieces: Sequence[bytes], first: np.ndarray) -> list[list[dict]]:
    """For every piece, its windows in runs with the smallest of the ``first`` ids of the pieces that hold them."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    # Byte 255 isn't part of any UTF-8 text, so adding one leaves 0 free as the end of a piece.
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    cuts = np.unique(ends[np.linspace(0, len(pieces) - 1, SHARDS + 1).astype(int)[1:]])
    same = equal_strings([s for s in np.split(text, cuts) if len(s)])
    owner = np.repeat(np.arange(len(pieces)), np.diff(np.append(0, ends)))
    at = np.flatnonzero(np.arange(len(text)) + LENGTH < ends[owner])
    order = at[np.argsort(same[at], kind="stable")]
    begins = np.flatnonzero(np.append(True, np.diff(same[order]) != 0))
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(first[owner[order]], begins), np.diff(np.append(begins, len(order))))
    new = np.append(True, (np.diff(least[at]) != 0) | (np.diff(owner[at]) != 0))
    runs = np.flatnonzero(new)
    out: list[list[dict]] = [[] for _ in pieces]
    for p, n in zip(at[runs].tolist(), np.diff(np.append(runs, len(at))).tolist()):
        o = int(owner[p])
        out[o].append({"offset": p - int(ends[o]) + len(pieces[o]) + 1, "windows": n, "least": int(least[p])})
    return out


def spread_pieces(pieces: DataFrame, most: int) -> DataFrame:
    """The stored ``pieces``, with those around an anchor of more than ``most`` different ones cut into single windows.

    Each window gets a name of its own in place of the anchor's.
    """
    texts = pieces.groupBy("anchor", F.xxhash64("piece").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    varied = texts.groupBy("anchor").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") > most)
    marked = join_counted(pieces, store(varied), "anchor", "n", "left")
    window = lambda i: F.substring("piece", i + 1, F.lit(LENGTH))
    single = F.transform(
        F.sequence(F.lit(0), F.octet_length("piece") - LENGTH),
        lambda i: F.struct((F.col("start") + i).alias("start"), F.xxhash64("anchor", window(i)).alias("anchor"), window(i).alias("piece")),
    )
    whole = F.array(F.struct("start", "anchor", "piece"))
    return marked.select("row", "id", "slice", F.explode(F.when(F.col("texts").isNull(), whole).otherwise(single)).alias("at")).select("row", "id", "slice", "at.*")


def repeated_ranges(docs: DataFrame, anchor_pieces: int = ANCHOR_PIECES, *, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """What a smaller id has too, for each document of ``docs`` (``row``, ``id``, ``bytes``) where it isn't nothing.

    ``n_removed`` counts its bytes; ``gaps`` lists the stretches before, between and after it.

    Pieces are cut out once. On large tables they are compared slice by slice,
    each with all pieces of its anchors, so that only a part of them is being
    shuffled at any time.
    """
    with short_lived() as keep:
        with short_lived() as keep_runs:
            # Rows with one id and one text have the same runs, which count once.
            runs = keep_runs(shared_anchors(docs.select("row", "bytes"))).repartition("row").distinct()
            piece = F.substring(F.col("bytes"), F.col("start") + 1, F.col("windows") + LENGTH - 1)
            pieces = keep(docs.join(runs, "row").select("row", "id", "start", "anchor", piece.alias("piece")))
        size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
        slices = min(SLICES, size // slice_bytes + 1)
        spread = spread_pieces(pieces.withColumn("slice", F.pmod(F.xxhash64("anchor"), F.lit(slices))), anchor_pieces)
        found = [keep(earlier_ranges(spread.where(F.col("slice") == i).drop("slice"), keep)) for i in range(slices)]
        return store(merged_ranges(reduce(DataFrame.unionByName, found)))


def earlier_ranges(pieces: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each ``range`` of a document (``row``, ``id``) that a smaller id has too, found among all pieces of some anchors."""
    distinct = pieces.groupBy("anchor", "piece").agg(F.min("id").alias("first"), F.max("id").alias("last")).withColumn("name", F.xxhash64("piece"))
    kind = pa.list_(pa.struct([("offset", pa.int32()), ("windows", pa.int32()), ("least", pa.int64())]))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in groups(batches, ["anchor"]):
            rows = rows.slice(0, starts[-1])
            first, last = (rows.column(name).to_numpy() for name in ("first", "last"))
            sizes = np.diff(starts)
            alone = np.repeat(sizes == 1, sizes)
            several, single = np.flatnonzero(~alone), np.flatnonzero(alone & (first < last))
            found = first_holders(rows.column("piece").take(pa.array(several)).to_pylist(), first[several]) if len(several) else []
            told = [(i, held) for i, held in zip(several.tolist(), found) if any(h["least"] < last[i] for h in held)]
            told += [(i, [{"offset": 0, "windows": len(rows.column("piece")[i].as_py()) - LENGTH + 1, "least": int(first[i])}]) for i in single.tolist()]
            own = rows.take(pa.array([i for i, _ in told], pa.int64()))
            yield pa.RecordBatch.from_arrays([own.column("anchor"), own.column("name"), pa.array([held for _, held in told], kind)], names=["anchor", "name", "held"])

    held = keep(distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "anchor long, name long, held array<struct<offset:int,windows:int,least:bigint>>"))
    earlier = F.filter("held", lambda h: h["least"] < F.col("id"))
    span = lambda h: F.struct((F.col("start") + h["offset"]).alias("begin"), (F.col("start") + h["offset"] + h["windows"] + LENGTH - 1).alias("end"))
    named = pieces.select("row", "id", "start", "anchor", F.xxhash64("piece").alias("name"))
    return named.join(held, ["anchor", "name"]).select("row", "id", F.explode(F.transform(earlier, span)).alias("range"))


def merged_ranges(found: DataFrame) -> DataFrame:
    """The ranges of each document as ``n_removed`` and ``gaps``."""
    gap = pa.list_(pa.struct([("begin", pa.int32()), ("size", pa.int32())]))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, gaps = [], []
            for ranges in batch.column("ranges").to_pylist():
                spans: list[list[int]] = []
                for r in ranges:
                    if spans and r["begin"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r["end"])
                    else:
                        spans.append([r["begin"], r["end"]])
                removed.append(sum(end - begin for begin, end in spans))
                begins = [0, *(end for _, end in spans)]
                gaps.append([{"begin": b, "size": e - b} for b, e in zip(begins, [*(b for b, _ in spans), begins[-1] + TO_END])])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(removed, pa.int64()), pa.array(gaps, gap)], names=["row", "id", "n_removed", "gaps"])

    ranges = found.groupBy("row", "id").agg(F.sort_array(F.collect_set("range")).alias("ranges"))
    return ranges.mapInArrow(merged, "row long, id long, n_removed long, gaps array<struct<begin:int,size:int>>")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every document the bytes of all 50-byte strings that a document with a smaller id has too.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the bytes that remain. What counts is the text as it came, not what earlier
    removals leave; matches never cross documents, and a passage repeated only
    within one document stays.

    Null counts as empty. A row without an id counts as later than all others;
    rows with one id don't count as earlier than one another. An empty table
    gives an empty result. Other columns are not read.
    """
    text = or_empty(F.col(text_col))
    texts = docs.select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(id_col), F.lit((1 << 63) - 1)).alias("id"), F.encode(text, "UTF-8").alias("bytes"), content_hash(text).alias("hash"),
    )
    copied = store(texts.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last").drop("last"))
    rows = join_counted(texts, copied, "hash", "n", "left").select("_id", "id", "bytes", F.xxhash64("id", "hash").alias("row"), F.coalesce(F.col("first") < F.col("id"), F.lit(False)).alias("copy"))
    ranges = repeated_ranges(rows.where("not copy").select("row", "id", "bytes"))
    marked = rows.join(sized(ranges), ["row", "id"], "left")
    size = F.octet_length("bytes").cast("long")
    whole, part = F.col("copy") & (size >= LENGTH), F.col("gaps").isNotNull()
    # Joined as hexadecimal text, since there is no function that joins an array of binaries.
    rest = F.unhex(F.array_join(F.transform("gaps", lambda g: F.hex(F.substring(F.col("bytes"), g["begin"] + 1, g["size"]))), ""))
    return marked.select(
        F.col("_id").alias(id_col),
        size.alias("n_bytes"),
        F.when(whole, size).when(part, F.col("n_removed")).otherwise(0).alias("n_removed"),
        F.when(whole, 1).when(part, F.size("gaps") - 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(whole, F.lit(b"")).when(part, rest).otherwise(F.col("bytes")).alias("kept"),
    )

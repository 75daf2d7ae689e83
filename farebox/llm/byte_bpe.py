"""Byte-level BPE: texts to token ids and back, by a table of byte strings and their ranks."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from farebox.llm.pretokens import pieces, split

#: Rows taken together; their texts and ids are in memory at once.
ROWS = 128
#: Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks aren't 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Minimal perfect hash: a slot of its own for each of n known keys, and no slot left over.

    Keys fall into small buckets; each bucket, largest first, gets the first
    seed that sends all its keys to free slots.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        self.n = len(keys)
        hashes = self.hashes(keys)
        bucket = hashes % np.uint64(max(1, self.n // 4))
        order = np.argsort(bucket, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0]) if self.n else np.zeros(0, int)
        members = sorted(np.split(order, starts[1:]), key=len, reverse=True) if self.n else []
        self.seeds = np.zeros(max(1, self.n // 4), np.uint64)
        self.order = np.zeros(self.n, np.int64)  # slot to key
        free = np.ones(self.n, bool)
        for own in members:
            tried = 0
            while True:
                seeds = np.arange(tried, tried + 256, dtype=np.uint64)
                slots = self._slots(hashes[own][:, None], seeds[None, :])
                fits = free[slots].all(axis=0)
                if len(own) > 1:
                    fits &= (np.diff(np.sort(slots, axis=0), axis=0) > 0).all(axis=0)
                if fits.any():
                    k = int(fits.argmax())
                    break
                tried += 256
            self.seeds[bucket[own[0]]] = seeds[k]
            self.order[slots[:, k]] = own
            free[slots[:, k]] = False

    @staticmethod
    def hashes(keys: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (seeds * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.n)).astype(np.int64)

    def candidates(self, keys: Sequence[bytes]) -> np.ndarray:
        """For each key, the number of the only known key that it can be."""
        hashes = self.hashes(keys)
        return self.order[self._slots(hashes, self.seeds[hashes % np.uint64(len(self.seeds))])]


class ByteBpe:
    """Encoder and decoder for one rank table that holds every single byte."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = list(tokens)
        self.ranks = {token: i for i, token in enumerate(self.tokens)}
        self.whole = PerfectHash(self.tokens)
        self._seen: dict[str, bytes] = {}  # ids as packed 32-bit numbers

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_seen": {}}

    def merged(self, word: bytes) -> tuple[int, ...]:
        """Ids of a pre-token that is no token itself.

        Its bytes form a linked list. A heap gives the lowest-ranked pair of
        neighbours, leftmost first; joining it makes at most two new pairs.
        """
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            j = after[i]
            if j >= n or j < 0 or after[j] != end:
                continue  # one of the two has been joined meanwhile
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
                if (rank := ranks.get(word[i : after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if (h := before[i]) >= 0 and (rank := ranks.get(word[h:end])) is not None:
                heapq.heappush(heap, (rank, h, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i : after[i]]])
            i = after[i]
        return tuple(ids)

    def _learn(self, words: Iterable[str]) -> None:
        """Find the ids of pre-tokens not seen before: whole tokens by the perfect hash, the rest by merging."""
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        new = [w for w in set(words) if w not in self._seen]
        keys = [w.encode() for w in new]
        found = self.whole.candidates(keys).astype(np.int32) if keys else np.zeros(0, np.int32)
        tokens, packed = self.tokens, found.tobytes()
        for at, (word, key, i) in enumerate(zip(new, keys, found.tolist())):
            self._seen[word] = packed[4 * at : 4 * at + 4] if tokens[i] == key else np.array(self.merged(key), np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; strings that look like special tokens are ordinary text."""
        out = []
        for piece in pieces(text):
            words = split(piece)
            try:
                out.append(b"".join(map(self._seen.__getitem__, words)))
            except KeyError:
                self._learn(words)
                out.append(b"".join(map(self._seen.__getitem__, words)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, bpe: ByteBpe, *, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None) -> DataFrame:
    """Replace the text of every document by its token ids, an array in column ``ids_col``.

    With ``decoded_col``, the bytes that the ids stand for are added in the same
    pass. Whole texts are encoded, a few rows at a time. Null and empty texts
    have no ids. Columns already named like a result are replaced; all others stay.
    """
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c == text_col or c not in (ids_col, decoded_col)))
    rest = [f for f in docs.schema.fields if f.name != text_col]
    decoded = [StructField(decoded_col, BinaryType())] if decoded_col else []
    schema = StructType([*rest, StructField(ids_col, ArrayType(IntegerType(), False)), *decoded])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [bpe.encode(text or "") for text in batch.column(text_col).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            told = [pa.array([bpe.decode(own.tolist()) for own in ids], pa.binary()) for _ in decoded]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), lists, *told], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def decode_ids(encoded: DataFrame, bpe: ByteBpe, *, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``ids_col`` stand for; null ids give no bytes.

    An array cut out of a longer one may begin or end within a character, so
    the result is bytes, not text.
    """
    encoded = encoded.drop(bytes_col)
    schema = StructType([*encoded.schema.fields, StructField(bytes_col, BinaryType())])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [bpe.decode(ids or ()) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=schema.names)

    return encoded.mapInArrow(decoded, schema)

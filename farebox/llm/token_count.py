"""Token counts of texts for a byte-level BPE model, without building the tokens."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from farebox.llm.byte_bpe import slices
from farebox.llm.pretokens import pieces, split

#: Pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes of pre-tokens that are merged together.
MERGED_BYTES = 1 << 20
#: What this process remembers, by tokenizer; tasks that follow in the same worker go on with it.
_REMEMBERED: dict[str, dict[str, int]] = {}
NONE = np.int32(np.iinfo(np.int32).max)


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which tokenizer files write the 256 bytes.

    Bytes that print in Latin-1 stand for themselves; the others are written,
    in order, as the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens by the merges of a tokenizer file (JSON, byte-level BPE).

    Merging is rank-synchronous. All pre-tokens lie one behind another in one
    array of symbols. In each round every pre-token finds its own lowest-ranked
    pair, and all of them join theirs at once; those without a pair are done,
    and the symbols they have left are their tokens.
    """

    def __init__(self, merges: Sequence[tuple[str, str]], special: Sequence[str] = ()) -> None:
        self.special = sorted(special, key=len, reverse=True)
        symbols = dict(byte_alphabet())
        pairs = np.empty((len(merges), 3), np.int64)
        for i, (a, b) in enumerate(merges):
            pairs[i] = symbols[a], symbols[b], symbols.setdefault(a + b, len(symbols))
        self.width = np.int64(len(symbols))
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, 0).astype(np.int32)
        self.joined = pairs[:, 2].astype(np.int32)
        self.tables = xxhash.xxh64_hexdigest(self.keys.tobytes() + self.rank.tobytes())
        self._seen: dict[str, int] = _REMEMBERED.setdefault(self.tables, {})

    @classmethod
    def from_json(cls, text: str) -> TokenCounter:
        """From the text of a tokenizer file with a byte-level pre-tokenizer and no normalizer."""
        told = json.loads(text)
        if told["model"]["type"] != "BPE" or (told["pre_tokenizer"] or {}).get("type") != "ByteLevel" or told["normalizer"]:
            raise ValueError("not a byte-level BPE tokenizer without a normalizer")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in told["model"]["merges"]]
        return cls(merges, [t["content"] for t in told["added_tokens"]])

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_seen": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = {**state, "_seen": _REMEMBERED.setdefault(state["tables"], {})}

    def surviving(self, words: Sequence[bytes]) -> np.ndarray:
        """Number of symbols that each of the given pre-tokens, none of them empty, keeps in the end."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        counts, owner = lengths.copy(), np.repeat(np.arange(len(words)), lengths)
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
        while len(symbols) > 1:
            key = symbols[:-1] * self.width + symbols[1:]
            at = np.searchsorted(self.keys, key)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.rank[at], NONE)
            rank = np.append(rank, NONE)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            least = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            hit = (rank == np.repeat(least, sizes)) & (rank != NONE)
            # Of pairs that overlap (a run of one symbol), every other one joins, from the left.
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit, -1, index))
            hit &= run % 2 == 1
            symbols[hit] = self.joined[rank[hit]]
            stays = np.append(True, ~hit[:-1]) & np.repeat(least != NONE, sizes)
            done = least == NONE
            counts[owner[starts[done]]] = sizes[done]
            symbols, owner = symbols[stays], owner[stays]
        if len(symbols):
            counts[owner[0]] = 1
        return counts

    def _learn(self, words: Iterable[str]) -> None:
        new = list({w for w in words if w not in self._seen})
        begun, size = 0, 0
        for i, word in enumerate(new):
            size += len(word)
            if size >= MERGED_BYTES or i + 1 == len(new):
                part = new[begun : i + 1]
                self._seen.update(zip(part, self.surviving([w.encode() for w in part]).tolist()))
                begun, size = i + 1, 0

    def _parts(self, text: str) -> list[str]:
        """What lies between the special tokens written out in a text."""
        parts = [text]
        for token in self.special:
            if token in text:
                parts = [p for part in parts for p in part.split(token)]
        return parts

    def count(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each text; a special token written out in a text counts as one."""
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        counts, found = [], []
        for i, text in enumerate(texts):
            parts = self._parts(text)
            counts.append(len(parts) - 1)
            found += [(i, split(piece)) for part in parts for piece in pieces(part)]
        self._learn(w for _, words in found for w in words)
        for i, words in found:
            counts[i] += sum(map(self._seen.__getitem__, words))
        return counts


def count_tokens(docs: DataFrame, counter: TokenCounter, *, text_col: str = "text") -> DataFrame:
    """Replace the text of every document by ``n_bytes`` (UTF-8) and ``n_tokens``.

    Whole texts are counted, a few rows at a time. Null counts as empty: no
    bytes, no tokens. Columns already named like the two results are replaced;
    all others stay.
    """
    own = ("n_bytes", "n_tokens")
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c == text_col or c not in own))
    rest = [f for f in docs.schema.fields if f.name != text_col]
    schema = StructType([*rest, *(StructField(name, LongType()) for name in own)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(text_col).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            tokens = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), sizes, tokens], names=schema.names)

    return docs.mapInArrow(counted, schema)

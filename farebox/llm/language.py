"""Language identification by a small recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from farebox.llm.byte_bpe import slices

UNKNOWN = "und"
#: Longest run of bytes that the network reads at once; longer words are read in parts.
WORD_BYTES = 24
UNITS = 12
#: Words that are read side by side, and words a worker remembers before it starts afresh.
SIDE_BY_SIDE, REMEMBERED = 4096, 400_000


def byte_matrix(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of byte values, padded with 0 on the right, and which places hold a byte."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    held = np.arange(lengths.max())[None, :] < lengths[:, None]
    out = np.zeros(held.shape, np.int64)
    out[held] = np.frombuffer(b"".join(words), np.uint8)
    return out, held


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedLayer:
    """One direction of gated recurrent units with a learned input vector for every byte."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.byte = rng.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32)
        self.gates = rng.normal(0, UNITS**-0.5, (UNITS, 2 * UNITS)).astype(np.float32)
        self.state = rng.normal(0, UNITS**-0.5, (UNITS, UNITS)).astype(np.float32)

    def forward(self, words: np.ndarray, held: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Hidden state after each byte; padding leaves the state as it is. ``steps`` gets what learning needs."""
        h = np.zeros((len(words), UNITS), np.float32)
        out = np.empty((words.shape[1], len(words), UNITS), np.float32)
        for t in range(words.shape[1]):
            given = self.byte[words[:, t]]
            gates = _sigmoid(given[:, : 2 * UNITS] + h @ self.gates)
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            inner = h @ self.state
            new = np.tanh(given[:, 2 * UNITS :] + reset * inner)
            real = held[:, t, None]
            if steps is not None:
                steps.append((h, keep, reset, inner, new, real))
            h = np.where(real, keep * h + (1 - keep) * new, h)
            out[t] = h
        return out

    def backward(self, words: np.ndarray, steps: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``byte``, ``gates`` and ``state``, through time, for the error at each hidden state."""
        to_byte, to_gates, to_state = np.zeros_like(self.byte), np.zeros_like(self.gates), np.zeros_like(self.state)
        later = np.zeros_like(error[0])
        for t in range(len(steps) - 1, -1, -1):
            h, keep, reset, inner, new, real = steps[t]
            total = error[t] + later
            here = np.where(real, total, 0)
            to_new = here * (1 - keep) * (1 - new**2)
            to_inner = to_new * reset
            to_keep = here * (h - new) * keep * (1 - keep)
            to_reset = to_new * inner * reset * (1 - reset)
            both = np.concatenate([to_keep, to_reset], axis=1)
            np.add.at(to_byte, words[:, t], np.concatenate([both, to_new], axis=1))
            to_gates += h.T @ both
            to_state += h.T @ to_inner
            later = np.where(real, here * keep, total) + both @ self.gates.T + to_inner @ self.state.T
        return [to_byte, to_gates, to_state]


class LanguageNetwork:
    """Reads a word from both ends and gives, at every byte, the probability of each language."""

    def __init__(self, languages: Sequence[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = list(languages)
        self.ahead, self.back = GatedLayer(rng), GatedLayer(rng)
        self.out = rng.normal(0, 0.2, (2 * UNITS, len(self.languages))).astype(np.float32)
        self.bias = np.zeros(len(self.languages), np.float32)

    def _weights(self) -> list[np.ndarray]:
        layers = [w for layer in (self.ahead, self.back) for w in (layer.byte, layer.gates, layer.state)]
        return [*layers, self.out, self.bias]

    def _read(self, words: np.ndarray, held: np.ndarray, ahead: list | None = None, back: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Hidden states from both sides and the probabilities, by place and word."""
        seen = self.ahead.forward(words, held, ahead)
        seen_back = self.back.forward(words[:, ::-1], held[:, ::-1], back)[::-1]
        hidden = np.concatenate([seen, seen_back], axis=2)
        scores = hidden @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return hidden, scores / scores.sum(axis=2, keepdims=True)

    def fit(self, words: Sequence[bytes], labels: np.ndarray, *, passes: int = 5, batch: int = 256, rate: float = 0.01, seed: int = 0) -> None:
        """Learn from labelled words by backpropagation through time (Adam steps)."""
        rng, step = np.random.default_rng(seed), 0
        weights = self._weights()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for _ in range(passes):
            order = rng.permutation(len(words))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                own = own[np.argsort([len(words[i]) for i in own])]
                bytes_, held = byte_matrix([words[i] for i in own])
                ahead: list = []
                back: list = []
                hidden, error = self._read(bytes_, held, ahead, back)
                error = error.copy()
                error[:, np.arange(len(own)), labels[own]] -= 1
                error *= held.T[:, :, None] / held.sum()
                to_hidden = error @ self.out.T
                gradients = self.ahead.backward(bytes_, ahead, to_hidden[:, :, :UNITS])
                gradients += self.back.backward(bytes_[:, ::-1], back, to_hidden[::-1, :, UNITS:])
                gradients += [np.einsum("tbh,tbl->hl", hidden, error), error.sum(axis=(0, 1))]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pooled(self, words: Sequence[bytes]) -> np.ndarray:
        """For each word, the probabilities summed over its bytes."""
        out = np.empty((len(words), len(self.languages)))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for at in range(0, len(order), SIDE_BY_SIDE):
            own = order[at : at + SIDE_BY_SIDE]
            bytes_, held = byte_matrix([words[i] for i in own])
            _, likely = self._read(bytes_, held)
            out[own] = np.where(held.T[:, :, None], likely, 0).sum(axis=0)
        return out


def word_parts(text: str) -> list[bytes]:
    """The words of ``text`` as bytes, long ones in parts."""
    words = text.encode().split()
    if any(len(w) > WORD_BYTES for w in words):
        words = [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


def learn_languages(
    labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 200, chars_per_doc: int = 4000, words_per_language: int = 6000,
) -> LanguageNetwork | None:
    """Train on a bounded sample: so many documents of each language, characters of each, and words.

    Rows without a language are left out. Returns ``None`` if there is nothing
    to learn from.
    """
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and id is not null")
    chosen = rows.select("id", "lang").withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= docs_per_language)
    texts = rows.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select("id", "lang", F.substring("text", 1, chars_per_doc).alias("text"))
    by_language: dict[str, list[bytes]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r.id, r.lang, r.text or "")):
        by_language.setdefault(row.lang, []).extend(word_parts(row.text or ""))
    languages = sorted(lang for lang, words in by_language.items() if words)
    if not languages:
        return None
    rng = np.random.default_rng(0)
    words, labels = [], []
    for label, lang in enumerate(languages):
        own = by_language[lang]
        words += [own[i] for i in rng.integers(0, len(own), words_per_language)]
        labels += [label] * words_per_language
    network = LanguageNetwork(languages)
    network.fit(words, np.array(labels))
    return network


def identify_language(docs: DataFrame, network: LanguageNetwork | None, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document.

    The network labels every byte of the whole text. It starts afresh at each
    word, so a word's probabilities are the same wherever it stands and are
    found once. ``score`` is the mean probability of the predicted language over
    all bytes. A null text, one without a letter, and any text if there was
    nothing to learn from get ``und`` and 0. Columns already named like the two
    results are replaced; all others stay.
    """
    own = ("lang_pred", "score")
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in own))
    schema = StructType([*docs.schema.fields, StructField(own[0], StringType()), StructField(own[1], DoubleType())])

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}  # word to row of pooled
        pooled = np.zeros((0, len(network.languages) if network else 1))
        for batch in slices(batches):
            found: list[tuple[str, float]] = []
            texts = [t if network and t and any(map(str.isalpha, t)) else None for t in batch.column(text_col).to_pylist()]
            split_up = [word_parts(t) if t else [] for t in texts]
            if len(seen) > REMEMBERED:
                seen.clear()
            if new := list({w for words in split_up for w in words if w not in seen}):
                if len(seen) + len(new) > len(pooled):
                    pooled = np.concatenate([pooled[: len(seen)], np.zeros((len(new) + len(seen), pooled.shape[1]))])
                pooled[len(seen) : len(seen) + len(new)] = network.pooled(new)
                seen.update(zip(new, range(len(seen), len(seen) + len(new))))
            for words in split_up:
                if not words:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = pooled[np.fromiter(map(seen.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total.argmax())
                found.append((network.languages[best], min(1.0, float(total[best] / total.sum()))))
            langs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(identified, schema)

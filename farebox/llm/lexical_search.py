"""The documents that best match each of a set of texts, by the terms they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.byte_bpe import slices
from farebox.llm.text import LOWER, UPPER

#: In UTF-8, every byte that no term holds becomes a space: all of ASCII but letters and digits.
SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))
#: Bytes of item texts whose terms make one automaton; more items take further scans.
ITEM_BYTES = 16 * 1024 * 1024
#: Documents and items that are scored together, as one matrix.
DOCUMENTS, ITEMS = 512, 256
#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1


def term_text(text: str | None) -> bytes:
    """A text's terms, each between spaces; A-Z is lower-cased."""
    return b" " + (text or "").encode().translate(SPACED) + b" "


@dataclass
class Items:
    """Items (texts to search for) and all their terms, which tasks receive."""

    ids: list[int | None]
    terms: list[bytes]
    term_ids: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        """Rows with the same id are one item with the terms of all their texts."""
        own: dict[int | None, set[bytes]] = {}
        for item_id, text in rows:
            own.setdefault(item_id, set()).update(term_text(text).split())
        terms = sorted(set().union(*own.values()))
        at = {term: i for i, term in enumerate(terms)}
        return cls(list(own), terms, [np.array(sorted(map(at.get, held)), np.int64) for held in own.values()])

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each term between spaces, so never inside a longer one."""
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", i)
        found.make_automaton()
        return found


def term_counts(automaton: ahocorasick.Automaton, text: bytes) -> Counter:
    """How often each of the items' terms occurs in a text."""
    return Counter(i for _, i in automaton.iter(text.decode("latin-1"))) if len(automaton) else Counter()


def term_statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each of the items' terms the documents that hold it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = items.automaton()
        documents = length = 0
        holding = np.zeros(len(items.terms), np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                told = term_text(text)
                n = len(told.split())
                documents += n > 0
                length += n
                holding[list(term_counts(automaton, told))] += 1
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append([-2, -1], held), "n": np.append([documents, length], holding[held])})

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    of = dict(map(tuple, sums))
    holding = np.zeros(len(items.terms), np.int64)
    for term, n in of.items():
        if term >= 0:
            holding[term] = n
    return of.get(-2, 0), of.get(-1, 0), holding


def best(found: tuple[np.ndarray, ...], top: int) -> tuple[np.ndarray, ...]:
    """Of (item, document, score) triples, the ``top`` of each item: highest score first, then smallest id."""
    item, doc, score = found
    order = np.lexsort((doc, -score, item))
    item = item[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    order = order[rank < top]
    return found[0][order], doc[order], score[order]


def scores(docs: DataFrame, items: Items, top: int) -> DataFrame:
    """The best documents of each item within each task."""
    n_docs, length, holding = term_statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = items.automaton()
        blocks = []
        for start in range(0, len(items.ids), ITEMS):
            held = items.term_ids[start : start + ITEMS]
            terms = np.unique(np.concatenate(held))
            holds = np.zeros((len(terms), len(held)))
            for i, own in enumerate(held):
                holds[np.searchsorted(terms, own), i] = 1
            blocks.append((start, terms, holds, np.zeros(len(held))))
        kept = (np.zeros(0, np.int64),) * 3
        for batch in slices(batches):
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            texts = batch.column("text").to_pylist()
            for at in range(0, len(texts), DOCUMENTS):
                rows, terms, gains = [], [], []
                for row, text in enumerate(texts[at : at + DOCUMENTS]):
                    told = term_text(text)
                    counts = term_counts(automaton, told)
                    if counts:
                        spread = 8 * (10 + 90 * len(told.split()) * n_docs // length)
                        rows += [row] * len(counts)
                        terms += counts
                        gains += [1_000_000_000 * tf // (1000 * tf + spread) for tf in counts.values()]
                rows, terms = np.array(rows, np.int64), np.array(terms, np.int64)
                gains = weights[terms] * np.array(gains, np.int64)
                found = [kept]
                for start, own, holds, least in blocks:
                    place = np.searchsorted(own, terms)
                    inside = (place < len(own)) & (own[np.minimum(place, len(own) - 1)] == terms) if len(own) else np.zeros(len(terms), bool)
                    matrix = np.zeros((min(DOCUMENTS, len(texts) - at), len(own)))
                    matrix[rows[inside], place[inside]] = gains[inside]
                    total = matrix @ holds  # whole numbers far below 2**53, so sums are exact
                    row, item = np.nonzero((total > 0) & (total >= least))
                    found.append((item + start, ids[at + row], total[row, item].astype(np.int64)))
                kept = best(tuple(map(np.concatenate, zip(*found))), top)
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(items.ids)) == top)
                last = np.searchsorted(kept[0], full, "right") - 1
                for start, _, _, least in blocks:
                    own = (full >= start) & (full < start + len(least))
                    least[full[own] - start] = kept[2][last[own]]
        item, doc, score = kept
        item_ids = pa.array([items.ids[i] for i in item.tolist()], pa.int64())
        yield pa.record_batch({"item_id": item_ids, "doc_id": pa.array(doc, mask=doc == NO_ID), "score": score})

    return docs.select("doc_id", "text").mapInArrow(ranked, "item_id long, doc_id long, score long")


def search_terms(docs: DataFrame, items: DataFrame, *, top: int = 10) -> DataFrame:
    """For each item the ``top`` documents with the highest score above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII. One
    automaton of all items' terms, sent to every task, counts them in whole
    documents; no index of the documents is made. Two scans are needed: the first
    counts how many documents hold each term, the second scores. A rare term weighs
    more; further occurrences of a term, and those in long documents, add less. Each
    task keeps its best documents of each item, so little is shuffled.

    Equal scores go by ascending ``doc_id``, null last. Rows of documents that share
    an id are ranked one by one. Rows of items that share an id are one item. Null and
    empty texts have no terms, and items without terms no result, as have empty
    tables. Other columns are not read.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        part = scores(docs, Items.of(own.collect()), top)
        found = part if found is None else found.unionByName(part)
    found = found.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["item_id", "_part"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")

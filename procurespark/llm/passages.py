"""Removal of passages that documents share, by seed and extend.

A passage counts as repeated in a document when ``LEAST`` (13) or more consecutive words of it also stand in a
document with a smaller id. Every window of 13 words has an anchor: of the ``SEED`` (5) word runs inside it, the one with the
smallest hash. Equal windows have equal anchors, so documents that share a window meet on its anchor:

1. each document lists its anchors. Consecutive windows with one anchor are its context, the words
   that can be reached from it in both directions; the context travels as one hash;
2. documents with equal anchor and context match over the whole context. The one with the smallest id keeps it;
3. where an anchor has several contexts, a match ends inside them. Only there, windows are compared one by one;
4. a document's matches overlap and so join into repeats of full length, whose words are removed.

Nothing is compared in pairs, so a passage in very many documents costs one row each. A null text counts as
empty. Words are runs of anything but ASCII white space. A null id counts as larger than any other; rows with one id never
take words from each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm import bit_filter
from procurespark.llm.frames import bound_batches, stored

LEAST = 13
SEED = 5
# A fixed random number for each byte value, each word of a window, and the mixing steps.
_RANDOM = np.random.default_rng(20_240_601).integers(0, 1 << 63, 256 + LEAST + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES, _PLACES, _BASE, _STEP = _RANDOM[:256], _RANDOM[256:256 + LEAST], _RANDOM[-2], _RANDOM[-1]
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Texts are read in pieces of this many, so that the arrays beside them stay small.
PIECE = 128
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _STEP
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of a batch of texts, read from the bytes of the Arrow column: ``start`` and ``end`` in ``data``, and ``text``, whose word it is."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high] if high > low else np.zeros(0, dtype=np.uint8)
        bounds = offsets - low
        inside = ~_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(self.data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)  # number of the first word of each text
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial over its bytes, from running sums over the whole batch."""

        def powers(base: np.uint64) -> np.ndarray:
            factors = np.full(len(self.data), base, dtype=np.uint64)
            factors[:1] = 1
            return np.cumprod(factors)

        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[self.data] * powers(_BASE), out=sums[1:])
        # The inverse power of its start makes a word's hash independent of its place.
        return _mixed((sums[self.end] - sums[self.start]) * powers(_BACK)[self.start])


class Windows:
    """All windows of a batch of texts with their hash and anchor, and their contexts (runs of windows with one anchor)."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words(texts)
        count = len(words.start) - LEAST + 1
        if count < 1:
            self.start = np.zeros(0, dtype=np.int64)
            self.hash = self.anchor = self.context = np.zeros(0, dtype=np.uint64)
            self.run = self.first = self.start
            return
        hashes = words.hashes()
        over = lambda width: _mixed(sum(hashes[i:len(hashes) - width + 1 + i] * _PLACES[i] for i in range(width)))
        least, width = over(SEED), 1
        while width < LEAST - SEED + 1:  # the smallest of 2, 4, 8, ... neighbours
            step = min(width, LEAST - SEED + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        self.start = np.flatnonzero(words.text[:count] == words.text[LEAST - 1:])
        self.hash, self.anchor = over(LEAST)[self.start], least[self.start]
        text = words.text[self.start]
        new = np.ones(len(self.start), dtype=bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (text[1:] != text[:-1])
        self.first, self.run = np.flatnonzero(new), np.cumsum(new) - 1
        place = (np.arange(len(self.start)) - self.first[self.run]).astype(np.uint64)
        self.context = _mixed(np.add.reduceat(_mixed(self.hash + place * _BASE), self.first)) if len(self.first) else self.hash


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE):
            yield batch.slice(start, PIECE)
    pa.default_memory_pool().release_unused()


def _listed(docs: DataFrame, shared: np.ndarray | None = None) -> DataFrame:
    """Rows (id, anchor, part): a part is a context, or with ``shared`` a single window whose anchor is in that filter."""
    known = None if shared is None else docs.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = Windows(batch.column(1))
            if known is None:
                at, part = found.first, found.context
            else:
                at = np.flatnonzero(bit_filter.holds(known.value, found.anchor))
                part = found.hash[at]
            text = found.words.text[found.start[at]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(found.anchor[at].view(np.int64)), pa.array(part.view(np.int64))],
                names=["id", "anchor", "part"])

    bound_batches(docs)
    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, anchor long, part long")


def _smaller(first: str, other: str) -> Column:
    return F.expr(f"{first} < {other} OR ({first} IS NOT NULL AND {other} IS NULL)")


def _repeated(listed: DataFrame, keepers: DataFrame) -> DataFrame:
    """(id, part) of the listed parts that a document with a smaller id has as well. ``keepers``: anchor, part, first (smallest id).

    Only rows that a filter of the repeated parts lets through shuffle.
    """
    key = F.xxhash64("anchor", "part")
    possible = bit_filter.with_possible(listed, key, bit_filter.filter_of(keepers.select(key.alias("key")), "key"), "possible")
    return possible.where("possible").join(keepers, ["anchor", "part"]).where(_smaller("first", "id")).select("id", "part")


def _keepers(listed: DataFrame) -> DataFrame:
    return listed.groupBy("anchor", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))


def _kept_words(docs: DataFrame) -> DataFrame:
    """Per row of (id, text, repeats): number of words, of removed words, and the kept words joined by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = Windows(batch.column(1))
            words, repeats = found.words, batch.column(2)
            edges = np.zeros(len(words.start) + 1, dtype=np.int64)
            bounds = np.searchsorted(words.text[found.start], np.arange(batch.num_rows + 1))
            for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
                own = repeats[i]
                if own.is_valid and high > low:
                    own = own.values.to_numpy().view(np.uint64)
                    runs = slice(found.run[low], found.run[high - 1] + 1)
                    gone = np.isin(found.hash[low:high], own) | np.isin(found.context[runs], own)[found.run[low:high] - found.run[low]]
                    starts = found.start[low:high][gone]
                    edges[starts] += 1
                    edges[starts + LEAST] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            texts, removed = [], []
            for text, low, high in zip(batch.column(1), words.first, words.first[1:]):
                stay = kept[low:high]
                texts.append(b" ".join(compress((text.as_py() or "").encode().split(), stay.tolist())))
                removed.append(high - low - int(stay.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"])

    bound_batches(docs)
    return docs.select("id", "text", "repeats").mapInArrow(
        run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.

    Of a repeated passage, the words stay in the document with the smallest id. All passages are found in the texts as
    given, not in what is left of them.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    anchors = _listed(docs)
    contexts = stored(_keepers(anchors), "passage-contexts")
    several = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    repeats = _repeated(anchors, contexts.where("n > 1").drop("n"))

    shared = bit_filter.as_array(bit_filter.filter_of(several, "anchor"), bit_filter.DEFAULT_BITS)
    windows = _listed(docs, shared)
    repeats = repeats.unionByName(_repeated(windows, stored(_keepers(windows).where("n > 1").drop("n"), "passage-windows")))

    marks = stored(repeats.groupBy(F.col("id").alias("marked")).agg(F.collect_set("part").alias("repeats")), "repeated-passages")
    flagged = bit_filter.with_possible(docs, F.xxhash64("id"), bit_filter.filter_of(marks.select(F.xxhash64("marked").alias("key")), "key"), "possible")
    whole = flagged.where("NOT possible").select("id", "text", F.lit(None).cast("array<long>").alias("repeats"))
    found = flagged.where("possible").join(marks, F.col("id").eqNullSafe(F.col("marked")), "left").select("id", "text", "repeats")
    return _kept_words(whole.unionByName(found)).withColumnRenamed("id", id_col)

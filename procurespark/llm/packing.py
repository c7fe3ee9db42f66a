"""Packing token sequences into training sequences by vector best fit.

Every piece of a document asks for three things: tokens, one document place and
attention cost (the square of its length). A sequence has a capacity for each. All
three follow from the piece's length, so pieces of equal length are
interchangeable, and the plan is made over the histogram of lengths: one
training sequence is filled with the lengths that fit its remaining capacities
best, and that filling is repeated while the pieces last. The plan's size depends
on the capacity only, not on the number of documents. Pieces then find their
places by their number among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable
from itertools import chain
from unicodedata import normalize

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from procurespark.llm.frames import kept_for_stage, map_columns, stored
from procurespark.llm.sharding import numbered

WORDS_KEPT = 600_000
# The words of so many texts are held as separate strings while they are looked up.
TEXTS_AT_ONCE = 128
# ASCII signs that end no special token.
SIGNS = "!\"#$%&'()*+,-./:;<=?@[\\]^_`{}~"
SMALL_LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+").fullmatch


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens never span white space, remembering the ids of words.

    The tokenizer must also keep runs of letters apart from what follows them. One that marks the last token of a word must be byte-level.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # For words of small letters only: they are normalised already and are one run, so only the model's merges remain.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_plain = SMALL_LETTERS if suffix else lambda word: False
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _code(self, words: list[str]) -> None:
        """Learn the ids of words one by one."""
        for word, coded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(coded.ids, dtype="<u4").tobytes()

    def _code_plain(self, words: list[str]) -> None:
        """Learn the ids of words of small letters, which pass as one list: a result of its own for each word would cost more than its ids."""
        ids = np.array(self.plain.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        self.known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _learn(self, words: Iterable[str]) -> None:
        known, pairs, new = self.known, [], set()
        for word in words:
            # Signs after a letter encode apart from the word. A letter that gains a mark when it is normalised is left alone.
            part = word.rstrip(SIGNS)
            if part != word and (part[-1:].isascii() or normalize("NFC", part[-1].lower()).isalpha()) and part[-1:].isalpha():
                sign = word[len(part):]
                pairs.append((word, part, sign))
                new.add(sign)
                new.add(part)
            else:
                new.add(word)
        plain, other = [], []
        for part in new.difference(known):
            (plain if self.is_plain(part) else other).append(part)
        self._code_plain(plain)
        self._code(other)
        for word, part, sign in pairs:
            known[word] = known[part] + known[sign]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > WORDS_KEPT:
            self.known = {"": b""}
        # Lower case first makes fewer words. Left as they are: special tokens, and sigma, whose lower case depends on its place.
        split = [(text if "<|" in text or "\u03a3" in text else text.lower()).replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encoder(tokenizer_file: str) -> WordEncoder:
    # The tasks already share the processor cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token pieces of every document: id, piece, start, length, ids_crc32.

    A document is its ids and one ``end_id``; only documents longer than
    ``max_tokens`` are cut. A null text counts as empty. The tokenizer must drop
    white space and keep no token across it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(ids: list, texts: list) -> dict:
        own, end = kept_for_stage(tokenizer_file, lambda: encoder(tokenizer_file)), end_id.to_bytes(4, "little")
        out = {c: [] for c in (id_col, "piece", "start", "length", "ids_crc32")}
        for doc, coded in zip(ids, own.encode([text or "" for text in texts])):
            coded += end
            for piece, at in enumerate(range(0, len(coded), 4 * max_tokens)):
                part = coded[at:at + 4 * max_tokens]
                for c, value in zip(out, (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                    out[c].append(value)
        return out

    return map_columns(docs.select(id_col, text_col), run,
                       f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long", rows=TEXTS_AT_ONCE)


def packing_plan(histogram: dict[int, int], capacities: tuple[int, int, int], weights=(1.0, 1.0, 1.0),
                 score: str = "dot") -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences from a histogram of piece lengths.

    Returns rows (length, first_number, pieces, uses, first_sequence, offset): the
    ``pieces`` pieces of this length from ``first_number`` on go, ``uses`` at a time, into
    consecutive sequences from ``first_sequence``, side by side from ``offset``. The next length for a
    sequence is the one with the largest weighted dot product of demand and
    remaining capacity (``dot``), or the one that leaves the smallest weighted norm
    (``norm``), among those that fit in every capacity.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], dtype=np.int64)
    demands = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1)
    limit, weight = np.array(capacities, dtype=np.int64), np.array(weights)
    if len(lengths) and (demands > limit).any():
        raise ValueError("a piece exceeds the capacity of a sequence")
    given, plan, sequence = np.zeros_like(left), [], 0
    while left.any():
        room, uses, offset = limit.copy(), {}, 0
        while True:
            fits = np.flatnonzero((left > 0) & (demands <= room).all(axis=1))
            fits = fits[[i not in uses for i in fits.tolist()]] if uses else fits
            if not len(fits):
                break
            own, free = demands[fits] / limit, room / limit
            value = own @ (weight * free) if score == "dot" else -((weight * (free - own)) ** 2).sum(axis=1)
            best = int(fits[np.flatnonzero(value == value.max())[-1]])
            count = int(min(left[best], (room // demands[best]).min()))
            uses[best] = count, offset
            room -= count * demands[best]
            offset += count * int(lengths[best])
        repeats = min(int(left[i]) // count for i, (count, _) in uses.items())
        for i, (count, at) in uses.items():
            plan.append((int(lengths[i]), int(given[i]), repeats * count, count, sequence, at))
            given[i] += repeats * count
            left[i] -= repeats * count
        sequence += repeats
    return plan


def pack(pieces: DataFrame, max_tokens: int, max_documents: int | None = None, max_attention: int | None = None,
         score: str = "dot", order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to pieces with a ``length``.

    Without ``max_documents`` and ``max_attention`` only tokens limit a sequence. ``order`` names columns
    that tell pieces apart; pieces equal in all of them are interchangeable. An
    empty table gives an empty result.
    """
    capacities = max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2
    spark = pieces.sparkSession
    # At most max_tokens rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(histogram, capacities, score=score),
                                 "length long, first_number long, pieces long, uses long, first_sequence long, at long")
    placed = numbered(pieces, list(order), "number", "total", buckets=64, within=("length",))
    nth = "(number - first_number)"
    return placed.join(F.broadcast(plan), "length").where(f"{nth} >= 0 AND {nth} < pieces").select(
        *pieces.columns, F.expr(f"first_sequence + {nth} div uses").alias("sequence_id"),
        F.expr(f"at + {nth} % uses * length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
                   max_documents: int | None = None, max_attention: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack their pieces; see ``token_pieces`` and ``pack``."""
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, max_tokens, id_col, text_col), "token-pieces")
    return pack(pieces, max_tokens, max_documents, max_attention, order=(id_col, "piece", "ids_crc32"))

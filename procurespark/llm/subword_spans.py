"""Subword encoding that keeps, for every piece, the bytes of the original text it stands for.

The text is normalised by the rules compiled into the model: at each place the
longest source prefix found in the character map is replaced, and every
normalised byte remembers the source bytes it came from. The pieces then follow
each other over the normalised bytes, so their lengths project them back to
source spans. The ids are those of the sentencepiece library.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb

from procurespark.llm.frames import map_columns

SPACE = "▁".encode()


class CharacterMap:
    """The compiled character map of a model: a double-array trie over source bytes and its replacements.

    Layout: the trie's size in bytes (32 bits, little-endian), the trie as
    32-bit units, then the replacements, each ended by a zero byte.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, dtype="<u4", count=size // 4, offset=4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``source[at:]``, or None."""
        if not self.units:
            return None
        node, found = self._offset(self.units[0]), None
        for i in range(at, len(source)):
            node ^= source[i]
            unit = self.units[node]
            if unit & (1 << 31 | 0xFF) != source[i]:
                break
            node ^= self._offset(unit)
            if unit & (1 << 8):
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found


class SpanEncoder:
    """Encodes texts with a sentencepiece model and projects the pieces to byte spans of the source."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = model_pb.ModelProto.FromString(self.library.serialized_model_proto())
        self.rules, self.map = model.normalizer_spec, CharacterMap(model.normalizer_spec.precompiled_charsmap)
        self.unknown = self.library.unk_id()
        byte_piece = model_pb.ModelProto.SentencePiece.BYTE
        self.lengths = np.array([1 if p.type == byte_piece else len(p.piece.encode()) for p in model.pieces])
        self.digits = [str(i) for i in range(len(model.pieces))]

    def normalised(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them and the end the source offset where it begins."""
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            return self._plain(source)
        out, starts, at = bytearray(), [], 0
        parts = []
        while at < len(source):
            hit = self.map.longest(source, at)
            if hit is None:
                lead = source[at]
                width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                hit = width, source[at:at + width]
            parts.append((at, at + hit[0], hit[1]))
            at += hit[0]
        if self.rules.remove_extra_whitespaces:
            parts = self._without_extra_spaces(parts)
        end = parts[-1][1] if parts else len(source)
        if self.rules.add_dummy_prefix and parts:
            parts.insert(0, (parts[0][0], parts[0][0], b" "))
        for start, _, text in parts:
            text = text.replace(b" ", SPACE) if self.rules.escape_whitespaces else text
            out += text
            starts += [start] * len(text)
        return bytes(out), np.array(starts + [end], dtype=np.int64)

    @staticmethod
    def _without_extra_spaces(parts: list[tuple[int, int, bytes]]) -> list[tuple[int, int, bytes]]:
        """Drop spaces at both ends and all but the first of each run of spaces."""
        kept, after_space = [], True
        for start, end, text in parts:
            while after_space and text.startswith(b" "):
                text = text[1:]
            if text:
                kept.append((start, end, text))
                after_space = text.endswith(b" ")
        while kept and kept[-1][2].endswith(b" "):
            start, end, text = kept.pop()
            if text.rstrip(b" "):
                kept.append((start, end, text.rstrip(b" ")))
        return kept

    def _plain(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The same for a model with an empty character map: only spaces change, so whole arrays do."""
        raw = np.frombuffer(source, dtype=np.uint8)
        widths = np.where(raw == 32, len(SPACE), 1) if self.rules.escape_whitespaces else np.ones(len(raw), dtype=np.int64)
        starts = np.repeat(np.arange(len(raw)), widths)
        text = source.replace(b" ", SPACE) if self.rules.escape_whitespaces else source
        if self.rules.add_dummy_prefix and source:
            prefix = SPACE if self.rules.escape_whitespaces else b" "
            text, starts = prefix + text, np.concatenate([np.zeros(len(prefix), dtype=np.int64), starts])
        return text, np.append(starts, len(source))

    def encode(self, text: str) -> tuple[list[int], np.ndarray]:
        """Piece ids and, for each piece, the source byte where it begins; a last entry gives the end."""
        ids = self.library.encode(text)
        normal, starts = self.normalised(text.encode("utf-8"))
        lengths = self.lengths[ids] if ids else np.zeros(0, dtype=np.int64)
        if self.unknown in ids:
            lengths = np.array([len(p.encode()) if i == self.unknown else n
                                for i, n, p in zip(ids, lengths, self.library.encode(text, out_type=str))])
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        if ends[-1] != len(normal):
            raise ValueError("the pieces do not cover the normalised text")
        return ids, starts[ends]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> SpanEncoder:
    return SpanEncoder(model_file)


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``ids``, ``starts`` (first source byte of each piece, then the end) and ``decoded``.

    A null text counts as empty and has no pieces. Spans are offsets into the
    UTF-8 bytes of the text. ``model_file`` must be readable on every executor.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(ids: list, texts: list[str | None]) -> dict:
        own = encoder(model_file)
        coded = [own.encode(text or "") for text in texts]
        return {id_col: ids, "ids": [c[0] for c in coded], "starts": [c[1] for c in coded],
                "decoded": [own.library.decode(c[0]) for c in coded]}

    return map_columns(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, ids array<int>, starts array<long>, decoded string")

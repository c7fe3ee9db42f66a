"""Token sequences written in training order, as shards of fixed-stride records.

Documents are encoded, joined with an end mark between them and cut into sequences
of equal length. A keyed permutation gives every sequence its slot in the
training order, so the order is random, known before training and the same for
every run. Shard k holds slots k * S to (k + 1) * S - 1, one record after the other,
and nothing else; a reader finds slot s at byte (s mod S) * stride of shard
s div S, and can stop and resume anywhere.

A record is the ids of a sequence as little-endian unsigned 16-bit numbers and
one closing zero. The last sequence that a task makes is filled up with the end mark.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import stored
from procurespark.llm.sharding import permuted

# How text is split before byte pairs are merged: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[tuple[object, list[int]]]:
    """(id, token ids with the end mark) of each row; the end mark is the first number that no token uses."""
    own = encoding(ranks_file)
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = own.encode_ordinary(text.as_py() or "")
            ids.append(own.max_token_value + 1)
            yield doc, ids


def write_in_training_order(docs: DataFrame, ranks_file: str, folder: str, length: int = 2048, per_shard: int = 4096,
                            key: int = 20_240_601, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards to ``folder`` (new) as ``shard=<k>/part-*`` and return where each document went.

    The result has one row per document and sequence that holds a part of it: id, ``part`` (from
    0), ``slot``, ``shard``, ``offset`` (token in the sequence) and ``n_tokens``. A null text counts
    as empty and leaves its end mark only. ``docs`` is read twice and must be a stored table, whose rows
    come in the same partitions each time; if they do not, the job fails.
    """
    table = docs.select(id_col, text_col)
    id_type = table.schema[id_col].dataType.simpleString()
    arrow_id = table.limit(0).select(id_col).toArrow().schema.field(0).type

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, start, rows = TaskContext.get().partitionId(), 0, ([], [], [])
        for doc, ids in _encoded(batches, ranks_file):
            for column, value in zip(rows, (doc, start, len(ids))):
                column.append(value)
            start += len(ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[0], arrow_id), pa.array([task] * len(rows[0]), pa.int32()), pa.array(rows[1], pa.int64()),
             pa.array(rows[2], pa.int64())], names=[id_col, "task", "start", "size"])

    sizes = stored(table.mapInArrow(measure, f"`{id_col}` {id_type}, task int, start long, size long"), "document-tokens")
    # One row per task of the reading stage.
    tasks = sizes.groupBy("task").agg(F.ceil(F.max(F.col("start") + F.col("size")) / length).alias("n")).orderBy("task").collect()
    planned, first, total = {r.task: r.n for r in tasks}, {}, 0
    for r in tasks:
        first[r.task], total = total, total + r.n

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, size, made = TaskContext.get().partitionId(), [], 0, 0

        def records(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal made
            rows = tokens.reshape(-1, length)
            numbers = np.arange(made, made + len(rows)) + first.get(task, 0)
            made += len(rows)
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([r.tobytes() for r in rows], pa.binary())],
                                              names=["number", "ids"])

        for _, ids in _encoded(batches, ranks_file):
            held.append(np.array(ids, dtype="<u2"))
            size += len(ids)
            if size >= 256 * length:
                tokens = np.concatenate(held)
                whole = size // length * length
                yield records(tokens[:whole])
                held, size = [tokens[whole:]], size - whole
        if size:
            fill = np.full(-size % length, encoding(ranks_file).max_token_value + 1, dtype="<u2")
            yield records(np.concatenate([*held, fill]))
        if made != planned.get(task, 0):
            raise RuntimeError("the documents came in other partitions than before; store the table first")

    slot = lambda number: permuted(number, F.lit(max(total, 1)).cast("long"), key)
    shard = F.expr(f"slot div {per_shard}").alias("shard")
    shards = max(1, -(-total // per_shard))
    # Slots are divided evenly, so the shard number is the range; looking for bounds would encode all texts once more.
    # Spark's text writer puts the bytes down as they are and ends each record with the separator.
    table.mapInArrow(cut, "number long, ids binary").select(F.col("ids").cast("string").alias("value"), slot(F.col("number")).alias("slot")).select(
        "value", "slot", shard).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "slot").select(
        "value", "shard").write.partitionBy("shard").option("lineSep", "\0\0").text(folder)

    offsets = F.broadcast(docs.sparkSession.createDataFrame(list(first.items()), "task int, first long"))
    parts = sizes.join(offsets, "task").select(
        id_col, "first", "start", "size", F.posexplode(F.expr(f"sequence(start div {length}, (start + size - 1) div {length})")).alias("part", "nth"))
    begin, end = F.greatest("start", F.col("nth") * length), F.least(F.col("start") + F.col("size"), (F.col("nth") + 1) * length)
    return parts.select(id_col, "part", slot(F.col("first") + F.col("nth")).alias("slot"), (begin - F.col("nth") * length).alias("offset"),
                        (end - begin).alias("n_tokens")).select(id_col, "part", "slot", shard, "offset", "n_tokens")


def read_shard(path: str, length: int, first_record: int = 0) -> np.ndarray:
    """The sequences of one shard file from ``first_record`` on, one row each, without loading the file."""
    return np.memmap(path, dtype="<u2", mode="r").reshape(-1, length + 1)[first_record:, :length]

"""Near duplicates by a Jaccard join on word n-grams with prefix filtering.

The set of a text holds its distinct n-grams of words. Two texts are linked when
the intersection of their sets is at least a given percentage of the union. Linked
texts must share an n-gram among the rarest few of each set (the prefix), so
only texts that meet on a prefix n-gram are compared:

1. n-gram counts of the whole table, kept in a fixed number of buckets, order the
   n-grams from rare to frequent;
2. every distinct set lists its prefix; prefix n-grams of a single set are left out;
3. on each remaining n-gram, all sets are compared with one of them, and links give
   a first grouping; this centre is the set with the fewest rarer n-grams, as the least
   edited text of a group is linked with most of the others;
4. on each n-gram that still joins different groups, pairs across groups are compared where they first meet.

A pair is compared in full, once, only if sizes (length filter), places of
the shared n-gram (positional filter) and bit signatures of the whole sets (suffix filter: a
lower bound of their symmetric difference) allow a link. Links inside a group
cannot change the groups, so step 4 finds every group that comparing all pairs
would find, without listing the pairs of large groups.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text of
fewer words than n has its whole word sequence as its only n-gram. A null text
or one without words has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm import bit_filter
from procurespark.llm.components import components
from procurespark.llm.frames import bound_batches, free_name, map_columns, stored

COUNT_BUCKETS = 1 << 18
SIGNATURE_WORDS = 4
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(n, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * _MIX[i % 3]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of ``bits`` parts of the hash range: whether an odd number of the hashes falls into it.

    Two sets differ in at least as many elements as these bits differ. ``bits`` is a
    power of two; the exclusive or of both halves is the array for half as many.
    """
    part = ((hashes >> np.uint64(20)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=bits) & 1).astype(np.uint8))


def least_difference(one: np.ndarray, other: np.ndarray) -> int:
    """A lower bound of the number of elements in one set only, from the parities of both."""
    while len(one) != len(other):
        one, other = (one, other) if len(one) > len(other) else (other, one)
        one = one[:len(one) // 2] ^ one[len(one) // 2:]
    return int(np.bitwise_count(one ^ other).sum())


def prefix_length(size: int, percent: int) -> int:
    """How many of the rarest n-grams must be listed so that linked sets share one of them."""
    return size - -(-percent * size // 100) + 1


def shingle_counts(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """In how many texts the n-grams of each bucket occur, over the whole table. The array has a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, (shingles(text.as_py(), n) % np.uint64(COUNT_BUCKETS)).astype(np.int64), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found], pa.int64())], names=["bucket", "n"])

    bound_batches(docs)
    rows = docs.select(text_col).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _described(docs: DataFrame, text_col: str, n: int, percent: int, rest: list[str]) -> DataFrame:
    """Per row: size, key, signature and prefix of its set, with the columns of ``rest``."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, text_col, n))

    def run(texts: list, *others: list) -> dict:
        counts, out = shared.value, {"size": [], "set": [], "signature": [], "parities": [], "prefix": []}
        for text in texts:
            own = shingles(text, n)
            rarity = counts[(own % np.uint64(COUNT_BUCKETS)).astype(np.int64)]
            first = np.lexsort((own, rarity))[:prefix_length(len(own), percent)] if len(own) else []
            out["size"].append(len(own))
            out["set"].append(xxhash.xxh3_128_digest(own.tobytes()))
            out["signature"].append(parities(own, 64 * SIGNATURE_WORDS).view(np.int64))
            # As many bits as elements, so that the bound is as sharp for long texts.
            out["parities"].append(parities(own, max(64, 1 << max(len(own) - 1, 0).bit_length())).tobytes())
            out["prefix"].append(own[first].view(np.int64) if len(own) else [])
        return out | dict(zip(rest, others))

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return map_columns(docs.select(text_col, *rest), run,
                       f"size long, set binary, signature array<long>, parities binary, prefix array<long>, {types}")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filter for two sets that share an n-gram at ``pos`` of their prefixes."""
    sizes = f"({a}.size + {b}.size)"
    apart = " + ".join(f"bit_count({a}.signature[{i}] ^ {b}.signature[{i}])" for i in range(SIGNATURE_WORDS))
    return F.expr(f"""
        100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size)
        AND {100 + percent} * (least({a}.pos, {b}.pos) + least({a}.size - {a}.pos, {b}.size - {b}.pos)) >= {percent} * {sizes}
        AND {100 + percent} * ({apart}) <= {100 - percent} * {sizes}""")


def _may_meet_first(a: str, b: str, percent: int) -> Column:
    """Whether two linked sets may share their first n-gram here: all that they share then lies from ``pos`` on in both.

    Where the n-grams before (``before``) are equal as well, the sets have met already.
    """
    return F.expr(f"""
        {100 + percent} * least({a}.size - {a}.pos, {b}.size - {b}.pos) >= {percent} * ({a}.size + {b}.size)
        AND coalesce({a}.before <> {b}.before, true)""")


def _close_enough(pairs: DataFrame, percent: int, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that the suffix filter leaves when it has as many bits as the sets have elements."""
    side = lambda key, size, bits: sets.select(F.col("set").alias(key), F.col("size").alias(size), F.col("parities").alias(bits))

    def check(a: list, b: list, m: list, n: list, x: list, y: list) -> dict:
        kept = [(k, l) for k, l, size, other, one, two in zip(a, b, m, n, x, y) if (100 + percent) * least_difference(
            np.frombuffer(one, dtype=np.uint8), np.frombuffer(two, dtype=np.uint8)) <= (100 - percent) * (size + other)]
        return {"a": [k for k, _ in kept], "b": [l for _, l in kept]}

    return map_columns(pairs.join(side("a", "m", "x"), "a").join(side("b", "n", "y"), "b").select("a", "b", "m", "n", "x", "y"),
                       check, "a binary, b binary")


def _verified(pairs: DataFrame, rows: DataFrame, n: int, percent: int, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set keys that are linked.

    Only texts whose hash passes a filter of the wanted ones are read into
    n-grams again; each distinct set is then sent to its pairs.
    """
    wanted = stored(pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct().join(
        sets.select("set", "text_hash"), "set"), "compared-texts")
    texts = bit_filter.with_possible(rows.select("text", "text_hash"), F.col("text_hash"),
                                     bit_filter.filter_of(wanted, "text_hash"), "possible").where("possible")

    def read(texts: list) -> dict:
        own = [shingles(text, n).tobytes() for text in texts]
        return {"set": [xxhash.xxh3_128_digest(s) for s in own], "elements": own}

    elements = map_columns(texts.select("text"), read, "set binary, elements binary")
    elements = stored(elements.dropDuplicates(["set"]).join(wanted, "set", "left_semi"), "compared-sets")
    both = pairs.join(elements.withColumnsRenamed({"set": "a", "elements": "x"}), "a").join(
        elements.withColumnsRenamed({"set": "b", "elements": "y"}), "b").select("a", "b", "x", "y")

    def compare(a: list, b: list, x: list, y: list) -> dict:
        linked = []
        for one, other in zip(x, y):
            one, other = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(100 * common >= percent * (len(one) + len(other) - common))
        return {"a": [k for k, ok in zip(a, linked) if ok], "b": [k for k, ok in zip(b, linked) if ok]}

    return map_columns(both, compare, "a binary, b binary", rows=64)


def _judged(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """Per row: id, text_hash, size of its set, component_id, and whether it stays for its group."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    described = stored(_described(rows, "text", n, percent, ["id", "text_hash"]), "shingle-prefixes")
    filled = described.where("size > 0")
    sets = stored(filled.dropDuplicates(["set"]), "shingle-sets")

    before = F.expr("concat(array(CAST(NULL AS long)), slice(prefix, 1, size(prefix) - 1))")
    entries = sets.select("set", F.col("size").cast("int").alias("size"), "prefix", before.alias("before")).select(
        "set", "size", F.posexplode(F.arrays_zip("prefix", "before")).alias("pos", "step")).select(
        "set", "size", "pos", F.col("step.prefix").alias("token"), "step.before")
    # Most n-grams that meet by chance are in two sets only, and their sizes often rule out a link already.
    shared = entries.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("low"), F.max("size").alias("high")).where(
        f"n > 1 AND (n > 2 OR 100L * low >= {percent} * high)").select("token", F.expr("n > 2").alias("many"))
    hits = stored(entries.drop("size").join(shared, "token").join(sets.select("set", "size", "signature"), "set"), "shared-prefixes")

    def links(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("p.set", "q.set").alias("a"), F.greatest("p.set", "q.set").alias("b")).distinct()
        return stored(_verified(stored(_close_enough(ordered, percent, sets), "candidate-pairs"), rows, n, percent, sets), "links")

    centres = hits.groupBy("token").agg(F.min(F.struct("pos", "set", "size", "signature")).alias("c")).select("token", "c.*")
    first = components(links(hits.alias("p").join(
        centres.alias("q"), F.expr("p.token = q.token AND p.set <> q.set") & _may_link("p", "q", percent))))

    # The only pair of an n-gram in two sets has been compared by now.
    grouped = hits.where("many").drop("many").join(first.withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    grouped = stored(grouped, "grouped-prefixes")
    # Of two sets in different groups, at least one is outside the n-gram's largest group.
    largest = grouped.groupBy("token", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("token").agg(
        F.max_by("label", "n").alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("token", "largest")
    outside = grouped.join(largest, "token").where("label <> largest")
    across = links(outside.alias("p").join(
        grouped.alias("q"), F.expr("p.token = q.token AND p.label <> q.label") & _may_link("p", "q", percent) & _may_meet_first("p", "q", percent)))
    groups = components(across.unionByName(first.select(F.col("node").alias("a"), F.col("label").alias("b"))))

    labelled = described.select("id", "text_hash", "size", "set").join(groups.withColumnRenamed("node", "set"), "set", "left")
    alone = labelled.where("label IS NULL AND size = 0").select(
        "id", "text_hash", "size", F.col("id").alias("component_id"), F.lit(True).alias("stays"))
    labelled = labelled.where("size > 0").withColumn("label", F.coalesce("label", "set"))
    # Null ids come last; text_hash decides between rows that share an id.
    stays = labelled.groupBy("label").agg(F.min(F.struct(F.isnull("id").alias("null_id"), "id", "text_hash")).alias("one"))
    return labelled.join(stays, "label").select(
        "id", "text_hash", "size", F.col("one.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("one.id")) & (F.col("text_hash") == F.col("one.text_hash"))).alias("stays"),
    ).unionByName(alone)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, ``n_shingles`` (size of its set) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at least
    ``percent`` per cent, the row itself included. Rows with a null id take part; a
    group with null ids only has a null component. An empty table gives an
    empty result.
    """
    return _judged(docs, id_col, text_col, n, percent).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The rows that stay, with all their columns: of each group of linked texts the one with the smallest id.

    Rows equal in id and text are one document and stay or go together. Texts
    without words stay. Only rows that may have to go shuffle.
    """
    text_hash, flag, gone_id, gone_hash = (free_name(docs, c) for c in ("text_hash", "possible", "gone_id", "gone_hash"))
    gone = stored(_judged(docs, id_col, text_col, n, percent).where(~F.col("stays")).select(
        F.col("id").alias(gone_id), F.col("text_hash").alias(gone_hash)).distinct(), "near-duplicates")
    marked = bit_filter.with_possible(docs.withColumn(text_hash, F.xxhash64(text_col)), F.col(text_hash),
                                      bit_filter.filter_of(gone, gone_hash), flag)
    checked = marked.where(F.col(flag)).join(
        gone, F.col(id_col).eqNullSafe(F.col(gone_id)) & (F.col(text_hash) == F.col(gone_hash)), "left_anti")
    return marked.where(~F.col(flag)).unionByName(checked).select(*docs.columns)

"""Personal data: plain patterns, and terms that give a protected value away by how they occur with it.

Values of four kinds (email, ip, card, phone) are found by their form. They are the
protected entities. The words around them are then weighed over the whole corpus. Who reads
a word is left with ``-log2 p(value | word)`` bits of uncertainty about the value. The disclosure of the word is
2 to the power of minus these bits: 1 if nothing is left to guess, 0.5 if one bit is. It depends on the texts
that hold the word only, so the same texts give the same terms in a small corpus and a large one. The estimate is
smoothed by half a text that has the word without the value, so a value that occurs once is weighed
like any other and more texts give more certainty. A word must also tell something: its pointwise mutual
information with the value has to reach one bit, which no word does for a value that most texts carry. Words above
a threshold are generalised to what kind of word they are, words above a higher one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.llm import bit_filter
from procurespark.llm.frames import free_name, map_columns, stored

KINDS = ["email", "ip", "card", "phone", "term"]

# An address is found by its "@" and the domain after it; the name before it is read backwards.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Four numbers joined by dots. A number is never entered in its middle.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")

SPAN = "struct<kind: string, start: int, end: int>"


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def luhn_valid(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of emails, ip addresses, payment cards and phone numbers, by kind and then by start.

    Of each kind, the leftmost matches that do not overlap; a match whose digits are
    wrong is dropped, and the search goes on behind it. Offsets count characters.
    """
    spans, last = [], 0
    for found in EMAIL_DOMAIN.finditer(text) if "@" in text else ():
        start = found.start()
        while start > last and text[start - 1] in NAME_CHARS:
            start -= 1
        if start < found.start():
            last = found.end()
            spans.append(("email", start, last))
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for found in CARD.finditer(text):
        if len(found[0]) >= 16:
            digits = found[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append(("card", found.start(), found.end()))
    spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return spans


def _entity(text: str, kind: str, start: int, end: int) -> str:
    """The value of a span, the same for every way to write it."""
    return f"{kind}:" + (text[start:end].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:end]))


def _words(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The lower-cased words outside the spans, with their places."""
    taken = np.zeros(len(text) + 1, dtype=bool)
    for _, start, end in spans:
        taken[start:end] = True
    return [(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text) if not spans or not taken[m.start():m.end()].any()]


def _beside(text: str, spans: list[tuple[str, int, int]], width: int) -> dict[str, set[str]]:
    """For each value of a text, the ``width`` words before and after it, wherever it stands."""
    words, out = _words(text, spans) if spans else [], {}
    starts = [start for _, start, _ in words]
    for kind, start, end in spans:
        before, after = bisect_left(starts, start), bisect_left(starts, end)
        near = words[max(0, before - width):before] + words[after:after + width]
        out.setdefault(_entity(text, kind, start, end), set()).update(w for w, *_ in near)
    return out


def _hash(values: Collection[str]) -> np.ndarray:
    """Spark's ``xxhash64`` of each string."""
    return np.fromiter((xxhash.xxh64_intdigest(v, 42) for v in values), dtype=np.uint64, count=len(values))


def _filter_of_pairs(pairs: DataFrame) -> np.ndarray:
    """A filter that holds every word of ``pairs`` and every pair of entity and word."""
    keys = pairs.select(F.explode(F.expr("array(xxhash64(word), xxhash64(word) ^ xxhash64(entity))")).alias("h"))
    return bit_filter.as_array(bit_filter.filter_of(keys, "h"), bit_filter.DEFAULT_BITS)


def _held_pairs(words: list[str], entities: Collection[str], held: np.ndarray) -> list[tuple[str, str]]:
    """What the filter may hold of a text: its words, as pairs with the entity "", and its pairs of entity and word."""
    hashes = _hash(words)
    known = np.flatnonzero(bit_filter.holds(held, hashes))
    hashes = hashes[known]
    found = [("", words[i]) for i in known.tolist()]
    for entity, own in zip(entities, _hash(entities)) if len(known) else ():
        found += [(entity, words[i]) for i in known[bit_filter.holds(held, hashes ^ own)].tolist()]
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 6,
                       generalise_from: float = 0.5, elsewhere_from: float = 0.8) -> DataFrame:
    """One row per input row: id, text_hash and ``spans`` (kind, start, end, disclosure).

    Pattern spans have disclosure 1. A word that stands within ``width`` words of a value somewhere is
    weighed against it, however rare the value is. From a disclosure of ``generalise_from`` on, every place of the
    word in every text with the value gets a ``term`` span; from ``elsewhere_from`` on, so does every place
    in texts without the value. Copies of a text count once. A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = docs.schema[id_col].dataType.simpleString()
    context = docs.sparkSession.sparkContext

    def find(ids: list, texts: list, hashes: list) -> dict:
        found = [pattern_spans(text or "") for text in texts]
        return {"id": ids, "text_hash": hashes, "base": [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found],
                "near": [[{"entity": e, "words": list(words)} for e, words in _beside(text or "", spans, width).items()]
                         for text, spans in zip(texts, found)]}

    base = stored(map_columns(rows, find, f"id {id_type}, text_hash long, base array<{SPAN}>, "
                              "near array<struct<entity: string, words: array<string>>>"), "personal-data")
    beside = stored(base.select(F.explode("near").alias("n")).select("n.entity", F.explode("n.words").alias("word")).distinct(), "co-occurrence")
    wanted = context.broadcast(_filter_of_pairs(beside))

    # Copies of a text count once. Only texts that may have copies shuffle.
    marked = bit_filter.with_possible(rows.select("text", "text_hash"), F.col("text_hash"),
                                      bit_filter.repeated_filter_of(base, "text_hash"), "repeated")
    distinct = marked.where("NOT repeated").unionByName(marked.where("repeated").dropDuplicates(["text_hash"])).select("text")

    # In how many texts each of these words, each value, and both together occur. An empty name stands for any.
    def count(texts: list) -> dict:
        counts = Counter({("", ""): len(texts)})
        for text in texts:
            spans = pattern_spans(text or "")
            entities = {_entity(text, *s) for s in spans}
            words = list({w for w, *_ in _words(text, spans)} if spans else {w.lower() for w in WORD.findall(text or "")})
            counts.update((e, "") for e in entities)
            counts.update(_held_pairs(words, entities, wanted.value))
        return {"entity": [e for e, _ in counts], "word": [w for _, w in counts], "n": list(counts.values())}

    counts = stored(map_columns(distinct, count, "entity string, word string, n long", rows=10_000).groupBy(
        "entity", "word").agg(F.sum("n").alias("n")), "text-counts")
    n_docs = counts.where("entity = '' AND word = ''").select(F.col("n").alias("n_docs"))
    of_word = counts.where("entity = '' AND word != ''").select("word", F.col("n").alias("n_word"))
    of_entity = counts.where("entity != '' AND word = ''").select("entity", F.col("n").alias("n_entity"))
    together = counts.where("entity != '' AND word != ''").withColumnRenamed("n", "n_both").join(beside, ["entity", "word"], "left_semi")
    disclosure = F.expr("n_both / (n_word + 0.5D)")
    informative = F.expr("disclosure * n_docs >= 2 * n_entity")
    risky = stored(together.join(of_word, "word").join(of_entity, "entity").crossJoin(F.broadcast(n_docs)).withColumn(
        "disclosure", disclosure).where((F.col("disclosure") >= generalise_from) & informative).select("entity", "word", "disclosure"), "disclosing-terms")
    disclosing = context.broadcast(_filter_of_pairs(risky))

    def places(ids: list, texts: list, hashes: list) -> dict:
        out = {c: [] for c in ("id", "text_hash", "entity", "word", "places")}
        for i, text, text_hash in zip(ids, texts, hashes):
            words = list({w.lower() for w in WORD.findall(text or "")})
            if not bit_filter.holds(disclosing.value, _hash(words)).any():
                continue
            spans, own = pattern_spans(text), {}
            for word, start, end in _words(text, spans):
                own.setdefault(word, []).append({"start": start, "end": end})
            for entity, word in _held_pairs(list(own), {_entity(text, *s) for s in spans}, disclosing.value):
                for c, value in zip(out, (i, text_hash, entity, word, own[word])):
                    out[c].append(value)
        return out

    anywhere = risky.where(F.col("disclosure") >= elsewhere_from).groupBy("word").agg(F.max("disclosure").alias("disclosure"))
    risky = risky.unionByName(anywhere.withColumn("entity", F.lit("")))
    terms = map_columns(rows.select("id", "text", "text_hash"), places, f"id {id_type}, text_hash long, entity string, word string, "
                        "places array<struct<start: int, end: int>>").join(risky, ["entity", "word"])
    terms = terms.groupBy("id", "text_hash", "word").agg(F.max("disclosure").alias("disclosure"), F.first("places").alias("places")).groupBy(
        F.col("id").alias("term_id"), F.col("text_hash").alias("term_hash")).agg(F.sort_array(F.flatten(F.collect_list(F.expr(
            "transform(places, p -> struct('term' AS kind, p.start, p.end, disclosure))")))).alias("terms"))
    same = F.col("id").eqNullSafe(F.col("term_id")) & (F.col("text_hash") == F.col("term_hash"))
    spans = F.expr("concat(transform(base, s -> struct(s.kind, s.start, s.end, 1.0D AS disclosure)), "
                   "coalesce(terms, CAST(array() AS array<struct<kind: string, start: int, end: int, disclosure: double>>)))")
    return base.select("id", "text_hash", "base").join(terms, same, "left").select(F.col("id").alias(id_col), "text_hash", spans.alias("spans"))


def shape(word: str) -> str:
    """The general class that stands for a word."""
    return "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[WORD]"


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove_from: float = 0.8, **options) -> DataFrame:
    """The same rows and columns, with personal data replaced in the text.

    Pattern values become their kind, such as ``[EMAIL]``. Disclosing terms become their general class,
    or ``[REMOVED]`` from a disclosure of ``remove_from``. Rows without personal data pass as they are
    and do not shuffle. Further options are those of ``find_personal_data``.
    """
    text_hash, flag, key, spans = (free_name(docs, c) for c in ("text_hash", "possible", "span_id", "spans"))
    found = find_personal_data(docs, id_col, text_col, **options).where("size(spans) > 0").dropDuplicates([id_col, "text_hash"])
    other_hash = text_hash + "_found"
    found = stored(found.select(F.col(id_col).alias(key), F.col("text_hash").alias(other_hash), F.col("spans").alias(spans)), "found-spans")
    marked = bit_filter.with_possible(docs.withColumn(text_hash, F.xxhash64(text_col)), F.col(text_hash),
                                      bit_filter.filter_of(found, other_hash), flag)

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts, all_spans):
            text, parts, last = value.as_py(), [], 0
            for s in sorted(own.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                if s["end"] <= last:
                    continue
                label = f"[{s['kind'].upper()}]" if s["kind"] != "term" else "[REMOVED]" if s["disclosure"] >= remove_from else shape(text[s["start"]:s["end"]])
                parts += [text[last:max(last, s["start"])], label]
                last = s["end"]
            out.append(None if text is None else "".join(parts) + text[last:])
        return pa.array(out, pa.string())

    same = F.col(id_col).eqNullSafe(F.col(key)) & (F.col(text_hash) == F.col(other_hash))
    changed = marked.where(F.col(flag)).join(found, same, "left").withColumn(text_col, replaced(F.col(text_col), F.col(spans)))
    return marked.where(~F.col(flag)).select(*docs.columns).unionByName(changed.select(*docs.columns))

"""The corpus operators against plain versions of their definitions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import uuid
from functools import cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import plain
from procurespark.llm import (bit_filter, components, exact_duplicates, language, near_duplicates, packing, personal_data,
                              quality, queries, sharding, subword_spans, training_order)
from procurespark.session import run_folder
from pyspark.sql import functions as F

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORDS = ["river", "stone", "the", "of", "and", "cloud", "Paper", "lamp,", "garden.", "winter", "été", "straße", "señor", "x"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts: plain ones, exact and near copies, repeated lines, personal data, null, empty and very long rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    base = sentence(rng, 200).split(" ")
    for k in range(25):  # a chain of near copies, each a change to the one before
        base[rng.randrange(len(base))] = f"new{k}"
        texts.append(" ".join(base))
    texts += [texts[0]] * 9 + [texts[1].replace(" ", "\n "), "", " \t\n", None, None, "one", "one two", "ONE two", "a b c a b c a b c"]
    texts += ["same line\nsame line\nother # line\n\n same line", sentence(rng, 30_000), "z" * 50_000, "9" * 6_000, "a b c \U0001f600"]
    texts += ["write to jo.do+x@mail.example.org or call +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255 or 10.0.0.256",
              "a@@b.c@d.e x@y 1.2.3.4.5.6.7.8 4111-1111-1111-1112 +12 +123456789012345678"]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def clashing(df):
    """The same table with columns that carry the names operators use inside, of other types."""
    names = ["label", "set", "size", "token", "kept", "keep_id", "group_size", "digest", "possible", "spot", "mask0", "word0", "nth",
             "text_hash", "spans", "found", "lang_pred", "score", "rejected", "bucket", "place", "number", "total", "slot", "shard", "words"]
    return df.select("*", *(F.array(F.lit(1)).alias(n) for n in names))


def test_pattern_spans_match_definition():
    for _, text in corpus():
        assert personal_data.pattern_spans((text or "")[:20_000]) == plain.personal_data((text or "")[:20_000])


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1.@-+ (4%é", max_size=40))
def test_pattern_spans_match_definition_on_any_text(text):
    assert personal_data.pattern_spans(text) == plain.personal_data(text)


def test_terms_that_disclose_a_value_are_found_and_replaced(spark, empty):
    # Made-up people. "Zorblatt" only ever occurs beside one address, "office" everywhere.
    rng = random.Random(1)
    filler = lambda: " ".join(rng.sample(["office", "river", "cloud", "garden", "winter", "lamp", "stone", "paper"], 5))
    rows = [(i, f"{filler()} Zorblatt office kim@example.org {filler()}") for i in range(12)]
    rows += [(100 + i, f"{filler()} office {filler()}") for i in range(200)] + [(None, None), (5000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    text = dict(rows)
    for i in range(12):
        assert {text[i][s.start:s.end] for s in found[i]} == {"kim@example.org", "Zorblatt"}
    assert not any(found[100 + i] for i in range(200)) and not found[5000] and not found[None]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(clashing(docs)).collect()}
    assert all("[EMAIL]" in clean[i] and "[REMOVED]" in clean[i] and "Zorblatt" not in clean[i] for i in range(12))
    assert all(clean[100 + i] == text[100 + i] for i in range(200)) and clean[None] is None
    assert personal_data.sanitise(empty).count() == 0


def test_a_name_beside_a_value_that_occurs_once_is_found(spark):
    # Made-up people, each with an address in one document.
    filler = "office river cloud garden winter lamp"
    rows = [(i, f"{filler} Zorblatt{chr(97 + i)} office kim{i}@example.org {filler}") for i in range(5)]
    rows += [(100 + i, f"{filler} number{i}") for i in range(200)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    assert all({text[i][s.start:s.end] for s in found[i]} == {f"kim{i}@example.org", f"Zorblatt{chr(97 + i)}"} for i in range(5))
    assert not any(found[100 + i] for i in range(200))


@pytest.mark.parametrize("others", [1_000, 100_000])
def test_terms_do_not_depend_on_the_size_of_the_corpus(spark, others):
    # Made-up people: Li is named beside an address once and twice far from it, Wu beside one address in two texts, Bo beside two addresses.
    filler = "office river cloud garden winter lamp " * 4
    rows = [(1, f"Li li@example.org {filler} Li"), (2, f"Wu office wu@example.org {filler}"), (3, f"{filler} Wu wu@example.org"),
            (4, f"{filler} Bo one@example.org"), (5, f"{filler} Bo two@example.org"), (6, f"{filler} Wu")]
    rest = spark.range(1000, 1000 + others).select(F.col("id").alias("doc_id"), F.concat(F.lit(filler), F.col("id")).alias("text"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").unionByName(rest)).where("size(spans) > 0")
    text = dict(rows)
    got = {r.doc_id: [text[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"] for r in found.collect()}
    assert got == {1: ["Li", "Li"], 2: ["Wu"], 3: ["Wu"], 4: [], 5: []}


def test_a_disclosing_name_is_replaced_in_the_whole_text_and_elsewhere(spark):
    # A made-up person, named beside the address, far from it, and in a text without it.
    filler = "office river cloud garden winter lamp " * 5
    rows = [(i, f"Zorblatt {filler} Zorblatt kim@example.org {filler} zorblatt day{i}") for i in range(12)]
    rows += [(50, f"{filler} Zorblatt {filler}")] + [(100 + i, f"{filler} number{i}") for i in range(1000)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorblatt" in text.lower() for text in clean.values())
    assert all(clean[i] == text for i, text in rows if i >= 100)


def test_copies_of_a_text_do_not_hide_a_disclosing_name(spark):
    # A made-up person with one address; a text that names only the person has many copies.
    filler = "office river cloud garden winter lamp"
    rows = [(i, f"{filler} number{i} {filler} Zorblatt kim@example.org {filler}") for i in range(8)]
    rows += [(1000 + i, f"{filler} Zorblatt {filler}") for i in range(500)] + [(2000 + i, f"{filler} number{i}") for i in range(500)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 8").collect()
    text = dict(rows)
    assert all("Zorblatt" in {text[r.doc_id][s.start:s.end] for s in r.spans} for r in found)


def test_shards_are_equal_gapless_and_reproducible(docs, empty):
    places = lambda df: {r.doc_id: (r.shard, r.slot) for r in sharding.shard_rows(df, 7, ["doc_id"]).collect()}
    got = places(docs)
    by_shard = [sorted(slot for s, slot in got.values() if s == k) for k in range(7)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    assert got == places(docs.repartition(2)) == places(clashing(docs)) and places(empty) == {}


@pytest.mark.parametrize("total", [1, 2, 3, 10, 1000, 4099])
def test_permutation_is_one_to_one(spark, total):
    images = [r[0] for r in spark.range(total).select(sharding.permuted(F.col("id"), F.lit(total).cast("long"), 3)).collect()]
    assert sorted(images) == list(range(total))


def test_exact_duplicates(docs, empty):
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(clashing(docs)).collect()}
    assert got == plain.exact_groups(corpus())
    # A filter with one word only lets many single rows through to the exact path; the result is the same.
    assert got == {r.doc_id: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(docs, bits=64).collect()}
    kept = exact_duplicates.drop_exact_duplicates(clashing(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, v in got.items() if v[2])
    assert kept.columns == clashing(docs).columns and exact_duplicates.drop_exact_duplicates(empty).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows_and_null_ids(spark):
    rows = [(None, "a"), (None, "a"), (4, "b"), (4, "b"), (None, "b"), (4, "c")]
    kept = exact_duplicates.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(4, "b"), (4, "c"), (None, "a")]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, n, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, n=n, percent=percent).collect()}
    assert got == plain.near_groups(corpus(), n, percent)


def test_near_duplicates_in_a_large_group_of_edited_texts(spark):
    """Copies with one to four changed words: the more edited ones are linked over less edited ones only."""
    draw, rows = random.Random(5), []
    for i in range(150):
        words = [f"w{k}" for k in range(120)]
        for place in draw.sample(range(120), 1 + i % 4):
            words[place] = f"new{draw.randrange(40)}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_groups(rows, 5, 80)


def test_sets_that_share_many_ngrams_meet_once(spark):
    sets = spark.createDataFrame([(s, 20, pos, pos, pos - 1 if pos else None) for s in "ab" for pos in range(5)],
                                 "set string, size int, pos int, token long, before long")
    met = sets.alias("p").join(sets.alias("q"), F.expr("p.token = q.token AND p.set < q.set") & near_duplicates._may_meet_first("p", "q", 80))
    assert [r.pos for r in met.select("p.pos").collect()] == [0]


def test_drop_near_duplicates(spark, docs, empty):
    expected = {i for i, (_, c) in plain.near_groups(corpus(), 5, 80).items() if c == i}
    kept = near_duplicates.drop_near_duplicates(clashing(docs))
    assert {r.doc_id for r in kept.collect()} == expected and kept.columns == clashing(docs).columns
    assert near_duplicates.drop_near_duplicates(empty).count() == 0
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(7, long), (7, long + " end"), (None, long + " more"), (8, None), (8, "")]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(left) == 3 and sum(r.doc_id == 7 for r in left) == 1 and sum(r.doc_id == 8 for r in left) == 2


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 2**63)), st.sets(st.integers(0, 2**63)))
def test_parities_never_exceed_the_difference(one, other):
    bits = lambda s, n: near_duplicates.parities(np.array(sorted(s), dtype=np.uint64), n)
    assert near_duplicates.least_difference(bits(one, 64), bits(other, 256)) <= len(one ^ other)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 5)]
    got = {r.node: r.label for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_bit_filter_is_the_same_in_spark_and_in_tasks(spark):
    held = spark.range(500).select(F.xxhash64("id").alias("h"))
    words = bit_filter.filter_of(held, "h", 1 << 14)
    rows = bit_filter.with_possible(spark.range(3000).select("id", F.xxhash64("id").alias("h")), F.col("h"), words, "in", 1 << 14).collect()
    hashes = np.array([r.h for r in rows], dtype=np.int64).view(np.uint64)
    assert [r["in"] for r in rows] == bit_filter.holds(bit_filter.as_array(words, 1 << 14), hashes).tolist()
    assert all(r["in"] for r in rows if r.id < 500) and sum(r["in"] for r in rows) < 1000


def test_language_on_held_out_texts(spark, empty):
    # Made-up sentences from words of three languages.
    rng = random.Random(2)
    words = {"en": "the house and with from over under water bread which there".split(),
             "de": "das haus und mit von über unter wasser brot welche dort nicht".split(),
             "fr": "la maison et avec de sur sous eau pain laquelle est dans les".split()}
    rows = [(lang, " ".join(rng.choices(own, k=rng.randint(5, 60)))) for lang, own in words.items() for _ in range(80)]
    model = language.fit(spark.createDataFrame(rows[::2] + [(None, "x"), ("en", None)], "lang string, text string"))
    held = clashing(spark.createDataFrame(rows[1::2], "lang string, text string"))
    got = language.identify(held, model).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and not any(r.rejected for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("汉字汉字汉字汉字",)], "text string")
    assert [(r.lang_pred == "und", r.rejected) for r in language.identify(odd, model).collect()] == [(True, True)] * 3 + [(False, True)]
    assert language.drop_unknown(odd, model).count() == 0 and language.drop_unknown(held, model).columns == held.columns
    many = language.fit(spark.createDataFrame(rows[::2] + [rows[0]] * 3000, "lang string, text string"))
    assert np.allclose(many.centroids, model.centroids, atol=1e-4)
    # A language that was not learned is rejected, short clean texts are not.
    polish = "dom oraz jest pod wodą chleb który tutaj gdzie przez rzekę szczęście".split()
    others = spark.createDataFrame([(" ".join(rng.choices(polish, k=k)),) for k in range(8, 60)], "text string")
    assert language.drop_unknown(others, model).count() == 0
    short = spark.createDataFrame([(" ".join(rng.choices(own, k=k)),) for own in words.values() for k in (2, 3, 4) for _ in range(5)], "text string")
    assert language.drop_unknown(short, model).count() == 45
    nothing = language.fit(empty.withColumn("lang", F.lit("en")))
    assert language.identify(odd, nothing).where("lang_pred = 'und' AND score = 0").count() == 4


def test_quality_measures(docs, empty):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judged(clashing(docs)).collect()}
    assert got == {i: plain.quality(t) for i, t in corpus()}
    assert quality.judged(empty).count() == 0


def test_quality_rules_keep_prose_and_name_what_fails(spark):
    prose = " ".join(f"the stone{i} of winter{i * 7} and a lamp{i}" for i in range(20))
    rows = [(1, prose), (2, prose.replace(" ", "### ")), (3, "buy now " * 60), (4, None)]
    got = {r.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and not got[1].failed
    assert "symbol_ratio" in got[2].failed and "repeat_word_ratio" in got[3].failed and "n_words" in got[4].failed


def test_subword_spans_cover_the_text_and_ids_are_the_library_s(docs):
    model = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library, text = sentencepiece.SentencePieceProcessor(model_file=model), dict(corpus())
    for r in subword_spans.encode(clashing(docs), model).collect():
        source = (text[r.doc_id] or "").encode()
        assert r.ids == library.encode(text[r.doc_id] or "") and r.decoded == library.decode(r.ids)
        spans = [source[a:b] for a, b in zip(r.starts, r.starts[1:])]
        assert b"".join(spans) == source
        if len(spans) < 2000:
            pieces = [library.id_to_piece(i).replace("▁", " ").encode() for i in r.ids]
            assert all(p in (s, b" " + s) or p.startswith(b"<0x") for p, s in zip(pieces, spans))


def test_subword_job_returns_a_digest_of_the_byte_spans(spark, docs):
    folder = run_folder(spark, "subword-docs")
    docs.write.parquet(f"{folder}/documents.parquet")
    coded = subword_spans.encode(docs, os.path.join(VOCABULARIES, "piece_bpe_32k.model")).collect()
    expected = {r.doc_id: hashlib.sha256(",".join(map(str, r.starts)).encode()).hexdigest() for r in coded}
    assert {r.doc_id: r.starts_sha256 for r in queries.document_subwords(spark, folder).collect()} == expected


def test_longest_prefix_in_a_compiled_character_map():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = subword_spans.SpanEncoder.__new__(subword_spans.SpanEncoder)
    own.rules = subword_spans.model_pb.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    own.map = subword_spans.CharacterMap(own.rules.precompiled_charsmap)
    for text in ["ﬁne ｱﾊﾟｰﾄ", "  a   b  ", "été ①②", "", "   ", "ｶﾞ x　y\tz"]:
        got, starts = own.normalised(text.encode())
        prefix = "▁" if own.rules.add_dummy_prefix and text.strip() else ""
        expected = rules.normalize(text)
        assert got.decode().removeprefix(prefix).replace("▁", " ") == expected.removeprefix(prefix).replace("▁", " ")
        assert len(starts) == len(got) + 1 and (np.diff(starts) >= 0).all()


def test_packing(docs, empty):
    file = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    rows = packing.pack_documents(clashing(docs), file, max_tokens=512).collect()
    tokenizer, found, sequences = Tokenizer.from_file(file), {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sorted(p) for i, p in found.items()} == {i: plain.pieces(t, tokenizer, 1, 512) for i, t in corpus()}
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 512
    assert len(sequences) <= plain.first_fit_decreasing([r.length for r in rows], 512)
    assert packing.pack_documents(empty, file).count() == 0


@pytest.mark.parametrize("score", ["dot", "norm"])
def test_packing_respects_every_capacity(spark, score):
    rng = random.Random(3)
    pieces = spark.createDataFrame([(i, rng.randint(1, 60)) for i in range(500)], "doc_id long, length long")
    used = packing.pack(pieces, 100, max_documents=3, max_attention=4000, score=score, order=("doc_id",)).groupBy("sequence_id").agg(
        F.sum("length"), F.count("*"), F.sum(F.col("length") ** 2)).collect()
    assert all(r[1] <= 100 and r[2] <= 3 and r[3] <= 4000 for r in used) and sum(r[2] for r in used) == 500


def test_training_shards_hold_every_document_in_order(spark, docs):
    ranks, length = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"), 128
    source, folder = run_folder(spark, "stored-docs"), run_folder(spark, f"shards-{uuid.uuid4().hex[:6]}")
    docs.write.parquet(source)
    places = training_order.write_in_training_order(spark.read.parquet(source), ranks, folder, length=length, per_shard=50).collect()
    own, tokens = training_order.encoding(ranks), {}
    shards = {}
    for name in (n for n in os.listdir(folder) if n.startswith("shard=")):
        [file] = [f for f in os.listdir(f"{folder}/{name}") if f.startswith("part-")]
        shards[int(name[6:])] = training_order.read_shard(f"{folder}/{name}/{file}", length)
    assert all(len(shards[k]) == 50 for k in range(len(shards) - 1))
    for r in sorted(places, key=lambda r: (r.doc_id, r.part)):
        tokens.setdefault(r.doc_id, []).extend(shards[r.shard][r.slot % 50][r.offset:r.offset + r.n_tokens].tolist())
    assert tokens == {i: own.encode_ordinary(t or "") + [own.max_token_value + 1] for i, t in corpus()}


def test_pipeline_limits_the_documents_of_a_sequence(spark):
    import corpus_pipeline

    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("stone").alias("text"))
    sizes = [r["count"] for r in corpus_pipeline.pack_sequences(spark, docs, "").groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 200 and max(sizes) == 64


def test_pipeline_runs_over_odd_rows(spark, docs, empty):
    import corpus_pipeline

    table = docs.withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")})
    for start in (table, table.where("false")):
        current = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, "")
            assert current.columns == start.columns
        assert corpus_pipeline.STAGES[-1][1](spark, current, "").count() >= current.count()


def test_training_order_of_an_empty_table_is_empty(spark, empty):
    folder = run_folder(spark, "training-shards")
    placed = training_order.write_in_training_order(empty, os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"), folder)
    assert placed.count() == 0 and placed.columns == ["doc_id", "part", "slot", "shard", "offset", "n_tokens"]


@cache
def encoders():
    file = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    return packing.encoder(file), Tokenizer.from_file(file)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aİIßΣσç.,<|> \n9", max_size=12), max_size=8))
def test_word_by_word_encoding_equals_the_library(texts):
    own, library = encoders()
    texts = ["Σ: ALİ, geldi", "<| İ. ALİ.", *texts]
    coded = [np.frombuffer(c, dtype="<u4").tolist() for c in own.encode(texts)]
    assert coded == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_signs_after_a_letter_are_encoded_as_in_the_whole_text():
    own, library = encoders()
    # Made up for the test. The normal form of U+0958 ends in a mark, which joins the comma.
    texts = ["क़, a", "word,### word&&& word.*** word", "zürich!! 4*** x<|endoftext|>, it's'", "İ, ΣΣ."]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]

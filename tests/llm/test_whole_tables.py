"""Manifest proofs, repeated passages and conversation repair against plain versions of their definitions."""

from __future__ import annotations

import random
from collections import defaultdict

import plain
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from procurespark.llm import conversations, merkle, passages
from pyspark.sql import functions as F


def with_clashes(df, names):
    """The same table with columns of another type that carry the names operators use inside."""
    return df.select("*", *(F.array(F.lit(1)).alias(n) for n in names))


# Manifest

VALUES = ["doc_id", "source", "text"]


def check_proofs(rows, found, fan):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], plain.row_digest(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain.tree([leaf for _, leaf in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))], fan) for s in names}
    root, above = plain.tree([trees[s][0] for s in names], fan)
    want = []
    for name, upper in zip(names, above):
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        want += [(i, leaf, trees[name][0], root, path + upper) for (i, leaf), path in zip(ordered, trees[name][1])]
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("fan", [2, 16])
def test_proofs_match_a_plain_tree(spark, monkeypatch, fan):
    monkeypatch.setattr(merkle, "FAN", fan)
    rng = random.Random(3)
    # One large source, a null one, one with a single row, rows that share an id and equal rows.
    rows = [(i, "large", f"text {i}") for i in range(300)] + [(i, None, None) for i in range(17)] + [(7, "one", "")]
    rows += [(1, "é", "a:b"), (1, "é", "c"), (1, "é", "c"), (None, "é", "d"), (2, "é", "long " * 20_000)]
    rng.shuffle(rows)
    docs = with_clashes(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7), ["hash", "tree", "proof", "total"])
    found = merkle.dataset_proofs(docs, "source", "doc_id", VALUES)
    check_proofs(rows, found.collect(), fan)
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(merkle.folded(F.lit("0" * 64), F.col("proof")) == F.col("root")).count() == 0


def test_manifest_of_an_empty_table_is_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert merkle.dataset_proofs(empty, "source", "doc_id", VALUES).count() == 0


# Passages

def made_up_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["straße", "été", "\U0001f600"]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [some(n) for n in (12, 13, 14, 40, 200)]
    texts: list[str | None] = [None, "", " \t\n ", "one", "ha " * 300, "ha " * 20, "x " * 40_000, "y" * 70_000]
    for i in range(120):
        parts = [some(rng.randint(0, 60)), rng.choice(shared), some(rng.randint(0, 30)), rng.choice(shared)[rng.randint(0, 9):]]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += [texts[20]] * 30 + [texts[21] + " end", "start " + (texts[21] or "")]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_repeated_passages_match_all_windows(spark):
    rows = made_up_texts()
    docs = with_clashes(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), ["id", "part", "anchor", "repeats", "possible"])
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs).collect()}
    assert found == plain.kept_words(rows, passages.LEAST)


def test_rows_without_id_lose_their_repeats_and_rows_with_one_id_keep_theirs(spark):
    text = " ".join(f"word{i}" for i in range(20))
    rows = [(None, text), (5, text), (5, text), (9, "new " + text)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in found) == [(0, 20, ""), (5, 0, text), (5, 0, text), (9, 20, "new")]
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Conversations

@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool"]), st.sampled_from(["", "a.", "b", "c!", "d"])), max_size=9))
def test_repair_matches_trying_every_edit(turns):
    faults, cost, audit, _ = plain.repaired(turns)
    kinds = [conversations.GONE if f in ("blank", "duplicate") else (role[0] if role != "tool" else "t", f == "truncated") for (role, _), f in zip(turns, faults)]
    runs: list[list] = []
    for kind in kinds:
        if runs and runs[-1][0] == kind:
            runs[-1][1] += 1
        else:
            runs.append([kind, 1])
    assert conversations.repair([tuple(r) for r in runs]) == (cost, audit)
    assert conversations.repair([(k, 1) for k in kinds]) == (cost, audit)


def test_long_runs_are_crossed_at_once():
    cost, audit = conversations.repair([(conversations.GONE, 100_000), (("u", False), 1), (("a", False), 1)])
    assert cost == 300_000 and audit == "D" * 100_000 + "KK"


def test_conversations_are_judged_and_repaired(spark):
    # Made-up chats: turns in any order, repeats, null values, roles out of turn and very long texts.
    rng = random.Random(2)
    texts = ["hello.", "how are you?", "fine", "", None, " \n", "x" * 50_000 + "!", "ok. \t"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "tool", None]), rng.choice(texts))
            for c in range(60) for _ in range(rng.randint(1, 14))]
    table = with_clashes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5), ["last", "n", "part", "place"])
    judged = conversations.judge(table)
    turns = defaultdict(list)
    for r in conversations.repaired_turns(table, judged).orderBy("conv_id", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    digests = dict(map(tuple, conversations.conversation_digests(conversations.repaired_turns(table, judged)).collect()))
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn, role or "", text or ""))
    for r in judged.collect():
        own = sorted(groups[r.conv_id], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        numbers = {t[0] for t in own} - {None}
        faults, cost, audit, result = plain.repaired([t[1:] for t in own])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert (r.cost, r.audit, turns[r.conv_id]) == (cost, audit, result)
        assert digests.get(r.conv_id, plain.sha("")) == plain.sha("\n".join(f"{a}:{b}" for a, b in result))
    assert conversations.judge(table.limit(0)).count() == 0

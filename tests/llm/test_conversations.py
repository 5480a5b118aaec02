"""Conversation repair and shared beginnings against brute force on random rows.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from incidentlens.llm import ordered, repair
from incidentlens.llm.repair import repair_conversations, repair_digests
from incidentlens.llm.trie import Parentheses, shared_beginnings
from tests.conftest import rows

SCHEMA = "conv_id long, turn int, role string, text string, place long, block string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(seed, n, most):
    """Random turns with gaps, repeats, NULLs and few different texts."""
    rng = random.Random(seed)
    return [(conv, rng.choice([None, *range(8)]) if rng.random() < 0.3 else turn,
             rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             rng.choice(["a b.", "c?", "d", "e f g!", " \t", "", None, "a b.", "h.\n"]))
            for conv in range(n) for turn in range(rng.randrange(most))]


def by_conversation(data):
    found = defaultdict(list)
    for conv, turn, role, text in data:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


def table(spark, data):
    """The turns with two further columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, 7, "x") for row in data], SCHEMA)


def cheapest(turns, faults):
    """Cost, edits and result of the cheapest repair, by relaxing all states in turn."""
    names = {"u": "user", "a": "assistant"}

    def insert(states):
        for _ in range(4):
            for role, (cost, audit, out) in list(states.items()):
                for new in set(FOLLOWS[role]) & set("ua"):
                    option = cost + 5, audit + "I", (*out, f"{names[new]}:")
                    states[new] = min(states.get(new, option), option)
        return states

    states = insert({"": (0, "", ())})
    for (_, _, role, text), fault in zip(turns, faults):
        options = defaultdict(list)
        for last, (cost, audit, out) in states.items():
            options[last].append((cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault else 0
            for new in FOLLOWS[last]:
                if role[:1] == new:
                    options[new].append((cost + extra, audit + "K", (*out, f"{role}:{text}")))
                if new in names:
                    options[new].append(
                        (cost + extra + 1, audit + "R", (*out, f"{names[new]}:{text}")))
        states = insert({role: min(found) for role, found in options.items()})
    return min(states[end] for end in ("", "a") if end in states)


def expected_repairs(data):
    expected = {}
    for conv, turns in by_conversation(data).items():
        faults, seen = [], set()
        for turn in turns:
            text = turn[3].strip(" \t\n\v\f\r")
            faults.append("blank" if not text else "duplicate" if turn[2:] in seen
                          else "truncated" if text[-1] not in ".!?" else None)
            seen.add(turn[2:])
        numbers = [turn for known, turn, _, _ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [turn[2][:1] for turn in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, out = cheapest(turns, faults)
        expected[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal,
                          cost, audit, sha("\n".join(out)))
    return expected


@pytest.mark.parametrize("block, fan_in", [(8, 256), (1, 2)])
def test_repairs_match_brute_force(spark, monkeypatch, block, fan_in):
    monkeypatch.setattr(repair, "BLOCK_BITS", block)
    monkeypatch.setattr(repair, "FAN_IN", fan_in)
    data = conversations(3, 60, 12)
    ids = spark.range(-1, 60).withColumnRenamed("id", "conv_id")
    found = {row[0]: row[1:] for row in rows(repair_digests(table(spark, data), ids))}
    nothing = (0, 0, 0, 0, 0, 0, "", sha(""))
    expected = expected_repairs(data)
    assert found == {conv: expected.get(conv, nothing) for conv in range(-1, 60)}


def test_repaired_turns(spark):
    data = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "assistant", ""),
            (None, 0, "user", "Lost.")]
    turns, report = repair_conversations(table(spark, data))
    assert [(r["role"], r["text"], r["edit"]) for r in turns.orderBy("position").collect()] == [
        ("user", "Hi.", "K"), ("assistant", "Hello.", "R")]
    assert rows(report.select("conv_id", "cost", "audit")) == [(1, 3, "KRD")]
    long = [(5, i, "ua"[i % 2], f"Turn {i}." + " word" * 2000 * (i == 7) + ".") for i in range(3000)]
    turns, report = repair_conversations(table(spark, long))
    assert rows(report.select("cost", F.length("audit"))) == [(0, 3000)]
    turns, report = repair_conversations(table(spark, data).limit(0))
    assert (turns.count(), report.count()) == (0, 0)


def expected_nodes(data, ids):
    turns = {conv: [] for conv in ids} | {
        conv: [t[2:] for t in found] for conv, found in by_conversation(data).items()}
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"\S+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      len(children), len(leaves), saved, sha(ends)))
    return found


def test_shared_beginnings_match_brute_force(spark):
    rng = random.Random(4)
    starts = conversations(5, 1, 9) or [(0, 0, "user", "a")]
    data = [(conv, i, role, text) for conv in range(80) for i, (_, _, role, text) in enumerate(
        [rng.choice(starts[:2]) for _ in range(rng.randrange(7))])]
    data += [(200 + i, turn, "user", f"same {turn}") for i in range(5) for turn in range(40)]
    ids = spark.range(82).withColumnRenamed("id", "conv_id")
    found = rows(shared_beginnings(table(spark, data), ids))
    assert sorted(found, key=lambda r: r[:2]) == sorted(
        expected_nodes(data, range(82)), key=lambda r: r[:2])
    assert rows(shared_beginnings(table(spark, data[:1]).limit(0), ids.limit(0))) == []


def test_a_long_conversation_spreads_over_tasks(spark):
    data = spark.range(20_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
        F.lit("a b").alias("text"))
    # Small ranges would otherwise be merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = ordered.ordered_turns(data, "conv_id", "turn", "role", "text")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert turns.select(F.shiftright("place", ordered.RANGE)).distinct().count() > 1
    total = ordered.running(turns, depth=(F.sum, F.lit(1).cast("long")))
    assert total.where("depth != turn + 1").count() == 0


def test_closing_parentheses():
    import numpy as np

    rng = random.Random(2)
    opens, depth = [True], 1
    while depth:
        up = rng.random() < 0.5 and len(opens) < 3000 or len(opens) < 1500 and depth == 1
        opens.append(up)
        depth += 1 if up else -1
    tree, stack = Parentheses(np.array(opens)), []
    for at, up in enumerate(opens):
        if up:
            stack.append(at)
        else:
            assert tree.find_close(stack.pop()) == at

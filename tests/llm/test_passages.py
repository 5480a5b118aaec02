"""Removal of repeated passages against brute force."""

from __future__ import annotations

import random

import pytest

from incidentlens.llm.substrings import SPAN, SuffixAutomaton, remove_repeated_passages
from tests.conftest import data_dir, rows

SCHEMA = "doc_id long, text string, id string, mark string, start int"


def table(spark, texts):
    """Rows with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(*row, "x", "y", 1) for row in texts], SCHEMA)


def expected(texts):
    seen, found = set(), []
    for doc, text in sorted(texts):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - SPAN + 1):
            run = tuple(words[i:i + SPAN])
            if run in seen:
                gone.update(range(i, i + SPAN))
            seen.add(run)
        found.append((doc, len(words), len(gone),
                      b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("crowd", [0, 3, 2000])
def test_removal_matches_brute_force(spark, crowd):
    rng = random.Random(crowd)
    quotes = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (19, 20, 21, 60, 300)]
    texts = [(i, "\n".join(rng.choice(quotes)[rng.randrange(9):] if rng.random() < 0.5 else
                           " ".join(rng.choice("abXY é") for _ in range(rng.randrange(40)))
                           for _ in range(5))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "the " * 500), (63, "The " * 500), (64, "the\t" * 20),
              (65, quotes[4] + " word" * 100_000)]
    found = remove_repeated_passages(table(spark, texts), crowd=crowd)
    assert sorted(rows(found)) == expected(texts)


def test_whole_documents_match_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    assert sorted(rows(remove_repeated_passages(docs))) == expected(rows(docs))


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    found = rows(remove_repeated_passages(table(spark, [(1, text), (1, text), (None, text), (2, text)])))
    assert sorted((d or 0, n) for d, _, n, _ in found) == [(0, 0), (1, 30), (1, 30), (2, 30)]
    assert rows(remove_repeated_passages(table(spark, [(1, text)]).limit(0))) == []


def test_automaton_matches_search():
    rng = random.Random(1)
    automaton, known = SuffixAutomaton(), []
    for _ in range(40):
        words = [rng.randrange(3) for _ in range(rng.randrange(12))]
        stretches = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i, len(k) + 1)}
        assert automaton.matched(words) == [
            max((n for n in range(end + 1) if tuple(words[end - n:end]) in stretches), default=0)
            for end in range(1, len(words) + 1)]
        automaton.add(words)
        known.append(words)

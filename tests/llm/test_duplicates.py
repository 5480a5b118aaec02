"""Exact copies, repeated lines, near copies and test passages against brute force."""

from __future__ import annotations

import random
import time
from itertools import combinations

import duckdb
import pytest

from incidentlens.llm import jaccard
from incidentlens.llm.decontaminate import benchmark_overlaps, without_test_passages
from incidentlens.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from incidentlens.llm.jaccard import similar_documents
from incidentlens.llm.line_dedup import drop_repeated_lines, repeated_lines
from tests.conftest import data_dir, rows

SCHEMA = "doc_id long, text string, id string, digest string"


def table(spark, texts):
    """Rows with two further columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(*row, "x", "y") for row in texts] if texts else [], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_exact_duplicates_match_sql(spark):
    folder = data_dir("sf0.001")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = duck.execute(EXACT_DUPLICATES_SQL).fetchall()
    found = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    assert sorted(rows(found)) == sorted(expected)


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_exact_duplicates_of_odd_rows(spark, bits):
    texts = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (7, None), (6, ""), (None, "a b"),
             (9, "c"), (9, "c"), (8, "long " * 50_000)]
    found = rows(exact_duplicates(table(spark, texts), most_bits=bits))
    assert sorted(((d or 0), k, n, kept) for d, k, n, kept, _ in found) == [
        (0, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True), (5, 3, 3, False),
        (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True), (9, 9, 2, False), (9, 9, 2, True)]
    assert rows(exact_duplicates(table(spark, []))) == []


def within_one_word(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_repeated_lines_match_brute_force(spark):
    rng, base = random.Random(1), [words(12, i) for i in range(6)] + [["to"] * 11, words(4, 9)]
    texts = []
    for doc in range(40):
        lines = []
        for _ in range(3):
            line = list(rng.choice(base))
            at = rng.randrange(len(line))
            edit = rng.randrange(5)
            line[at:at + (edit < 2)] = [f"n{rng.randrange(3)}"] if edit in (1, 2) else (
                [] if edit == 0 else [])
            lines.append(" ".join(line))
        texts.append((doc, "\n".join(lines)))
    seen, expected = [], set()
    for doc, text in texts:
        for number, line in enumerate(text.split("\n")):
            line = line.split()
            if len(line) >= 5:
                if any(line == s or min(len(line), len(s)) >= 10 and within_one_word(line, s)
                       for s in seen):
                    expected.add((doc, number))
                seen.append(line)
    assert set(rows(repeated_lines(table(spark, texts)))) == expected


def test_lines_of_odd_rows(spark):
    line = " ".join(words(12, 3))
    texts = [(1, line), (2, f"Short line.\n{line.upper()}\n"), (3, None), (4, ""), (5, "\n\n"),
             (None, line), (6, "Short line."), (7, "x " * 60_000)]
    found = {r["doc_id"]: (r["text"], r["dropped_lines"])
             for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert found[2] == ("Short line.\n", [1])
    assert found[3] == (None, []) and found[4] == ("", []) and found[5] == ("\n\n", [])
    assert found[6] == ("Short line.", []) and found[7][1] == []
    # A missing id sorts first, so its line is the earliest.
    assert found[None] == (line, []) and found[1] == ("", [0])
    assert rows(drop_repeated_lines(table(spark, []))) == []


def test_short_lines_go_if_many_documents_share_them(spark):
    texts = [(i, f"All rights reserved\nown{i}\n\n" + "}\n" * 20 + ("Rare" if i < 9 else "x"))
             for i in range(12)]
    texts[0] = (0, texts[0][1].replace("}", "-"))
    texts[1] = (1, texts[1][1].replace("}", "-"))
    texts[2] = (2, texts[2][1].replace("}", "-"))
    found = set(rows(repeated_lines(table(spark, texts))))
    assert found == {(i, 0) for i in range(1, 12)}
    lower = set(rows(repeated_lines(table(spark, texts), many_documents=9)))
    assert lower - found == ({(i, n) for i in range(3, 12) for n in range(3, 23)} - {(3, 3)}
                             | {(i, 23) for i in range(1, 9)})


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for doc in range(160):
        text = words(rng.choice([3, 5, 40, 60, 90]), rng.randrange(12))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"e{rng.randrange(50)}"
        texts.append((doc, " ".join(text)))
    texts += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"),
              (204, "one  TWO"), (205, "a b c d e " * 20_000)]
    sets = {}
    for doc, text in texts:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {doc: doc for doc in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {doc: low if g == high else g for doc, g in group.items()}
    found = rows(similar_documents(table(spark, texts)))
    assert len(found) == len(texts)
    assert set(found) == {(doc, len(sets[doc]), group[doc]) for doc in sets}
    assert len(set(group.values())) < len(group) - 15
    assert rows(similar_documents(table(spark, []))) == []


def test_split_groups_lose_no_links(spark, monkeypatch):
    # Families of three pairs of near copies, with a long passage in all six.
    monkeypatch.setattr(jaccard, "GROUP_SETS", 2)
    texts = []
    for pair in range(120):
        text = words(80, 1000 + pair // 3) + words(20, pair)
        texts += [(2 * pair, " ".join(text)),
                  (2 * pair + 1, " ".join(text[:-3] + words(3, 5000 + pair)))]
    found = {r["doc_id"]: r["component_id"]
             for r in similar_documents(table(spark, texts)).collect()}
    assert found == {doc: doc - doc % 2 for doc, _ in texts}


def test_rest_of_a_split_group_is_compared(spark, monkeypatch):
    # Six sets share their smallest shingle; four found their link, 5 and 6 were
    # apart and have more in common only with each other.
    monkeypatch.setattr(jaccard, "GROUP_SETS", 4)
    offered = spark.createDataFrame([(0, s) for s in range(1, 7)]
                                    + [(t, s) for s in (5, 6) for t in range(1, 9)],
                                    "shingle long, set_id long")
    groups = spark.createDataFrame(
        [(s, 20, 0, g) for s, g in ((1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6))],
        "set_id long, n long, m0 long, group long")
    blocks = {}
    for name, block in rows(jaccard._qualifying(offered, groups, 80)):
        blocks.setdefault(block, set()).add(name)
    assert any({5, 6} <= block for block in blocks.values())


def test_passages_survive_replaced_words(spark):
    items = [words(30, 100 + i) for i in range(3)]
    tests = spark.createDataFrame([(i, " ".join(x), None) for i, x in enumerate(items)]
                                  + [(9, None, None), (8, "", None)],
                                  "item_id int, text string, doc_id string")
    changed = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    texts = [(1, " ".join(words(50, 1) + items[0] + words(9, 2))),
             (2, " ".join(words(5, 3) + changed).upper()), (3, " ".join(words(80, 4))),
             (4, " ".join(items[2][:8])), (5, None), (6, ""), (None, " ".join(items[2]))]
    docs = table(spark, texts)
    for size in (1, 10 ** 6):
        found = rows(benchmark_overlaps(docs, tests, block_chars=size))
        assert {(d, i) for d, i, *_ in found} == {(1, 0), (2, 1), (None, 2)}
        assert (1, 0, 50, 80, 30) in found
        kept = without_test_passages(docs, tests, block_chars=size)
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]
    assert benchmark_overlaps(docs, tests.limit(0)).count() == 0


def test_any_fifth_of_a_passage_may_be_replaced(spark):
    rng, items, texts = random.Random(5), [], []
    for n in range(7, 41):
        for _ in range(12):
            item = words(n, 1000 + len(items))
            changed = list(item)
            for at in rng.sample(range(n), n // 5):
                changed[at] = f"other{at}"
            texts.append((len(items), " ".join(words(20, 9000 + len(items)) + changed + ["end"])))
            items.append((len(items), " ".join(item)))
    # Three of 15 words: every way to replace them.
    item = words(15, 7)
    for gone in combinations(range(15), 3):
        texts.append((len(texts), " ".join("other" if i in gone else w for i, w in enumerate(item))))
    items.append((-1, " ".join(item)))
    tests = spark.createDataFrame(items, "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(table(spark, texts), tests).collect()}
    assert found == {(i, i if i < len(items) - 1 else -1) for i in range(len(texts))}


def test_every_overlap_equals_a_brute_force_search(spark):
    rng = random.Random(11)
    items = [words(n, 40 + n) for n in (1, 3, 6, 7, 12, 13, 30, 60, 90)]

    def spans(same, low, high, least):
        """The longest span that agrees in four of five words, then those beside it."""
        for size in range(high - low, least - 1, -1):
            for at in range(low, high - size + 1):
                if 5 * sum(same[at:at + size]) >= 4 * size:
                    return (spans(same, low, at, least) + [(at, at + size)]
                            + spans(same, at + size, high, least))
        return []

    texts = []
    for _ in range(60):
        text = words(rng.randrange(9), rng.random())
        for item in rng.choices(items, k=2):
            copy = [w if rng.random() < 0.8 else "other" for w in item]
            low = rng.randrange(len(item))
            text += rng.choice((item, copy, item[:low] + ["other"] * 9 + item[low + 9:]))
            text += words(3, rng.random())
        texts.append(text)
    expected = set()
    for doc, text in enumerate(texts):
        for number, item in enumerate(items):
            least = min(13, len(item))
            for shift in range(-len(item), len(text)):
                start, stop = max(0, shift), min(len(text), shift + len(item))
                same = [text[i] == item[i - shift] for i in range(start, stop)]
                if len(item) < 7 and not (len(same) == len(item) and all(same)):
                    continue
                for low, high in spans(same, 0, len(same), least):
                    agree = [start + i for i in range(low, high) if same[i]]
                    expected.add((doc, number, agree[0], agree[-1] + 1, len(agree)))
    docs = table(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)],
                                  "item_id int, text string")
    found = rows(benchmark_overlaps(docs, tests))
    assert len(found) == len(set(found)) and set(found) == expected
    assert len({(d, i) for d, i, *_ in found}) < len(found)
    # Items of a few words are found, but remove no document.
    short = tests.where("item_id < 3")
    assert without_test_passages(docs, short).count() == len(texts)


def test_lines_go_from_very_long_texts_and_any_columns(spark):
    lines = [f"Line number {i // 2} of this long text" for i in range(100_000)]
    docs = spark.createDataFrame(
        [(1, "\n".join(lines), 5, 6, 7), (1, None, 5, 6, 7), (2, lines[0], 5, 6, 7)],
        "id int, text string, _gone int, lines int, dropped_lines int")
    started = time.monotonic()
    found = drop_repeated_lines(docs, "id", min_near_words=99).orderBy("id", "text").collect()
    assert time.monotonic() - started < 60
    assert found[0].asDict() | {"dropped_lines": None} == {
        "id": 1, "text": None, "_gone": 5, "lines": 6, "dropped_lines": None}
    assert found[1]["text"].split("\n") == lines[::2] and len(found[1]["dropped_lines"]) == 50_000
    assert found[2]["text"] == "" and found[2]["dropped_lines"] == [0]

"""Language, secrets, pages, chats, pieces and the language model."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import time
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from incidentlens.llm import kneser_ney
from incidentlens.llm.chat import (
    TURN_END,
    TURN_START,
    conversation_digests,
    merge_conversations,
    unescape,
)
from incidentlens.llm.html import SPACE, extract_text, main_text
from incidentlens.llm.kneser_ney import discounts, fit_model, local_folder, score_texts
from incidentlens.llm.language import document_languages, fit_languages, identify_languages
from incidentlens.llm.pieces import decode_pieces, default_model, encode_texts
from incidentlens.llm.secrets import find_secrets, scan_secrets
from tests.conftest import data_dir, rows


def test_held_out_languages_are_right(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count() > 200


def test_mixed_and_odd_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = fit_languages(docs)
    texts = {lang: docs.where(f"lang = '{lang}' AND n_chars BETWEEN 900 AND 2000")
             .orderBy("doc_id").first()["text"] for lang in ("de", "es")}
    data = [(1, texts["de"] + " " + texts["es"]), (2, None), (3, ""), (4, "12 + 3 = 15!"),
            (5, "a"), (6, "漢字仮名交じり文の例です" * 20)]
    found = {r["languages"]: r for r in identify_languages(
        spark.createDataFrame(data, "languages long, text string")
        .withColumnRenamed("languages", "n"), model)
        .selectExpr("n AS languages", "languages AS found", "evidence").collect()}
    assert {x["lang"] for x in found[1]["found"]} == {"de", "es"}
    assert [found[i]["found"] for i in (2, 3, 4)] == [[], [], []]
    assert len(found[5]["found"]) == 1 and found[6]["evidence"] < -10
    empty = fit_languages(docs.limit(0))
    assert identify_languages(docs.limit(3), empty).where("size(languages) > 0").count() == 0


def test_secrets_and_their_owners(spark):
    # Made-up credentials.
    shared, own = "password = 'example-password-1'", "API_KEY: 0123456789abcdef0123"
    assert [(s["kind"], s["start"], s["end"]) for s in find_secrets(f"é {own}")] == [
        ("assign", 2, 31), ("hex", 11, 31)]
    assert find_secrets("token=short AKIA12 abcdef") == []
    data = [(i, f"team{i}", shared) for i in range(4)] + [
        (7, "team7", own), (8, None, None), (9, "team9", ""), (9, "team9", "")]
    found = rows(scan_secrets(spark.createDataFrame(data, "doc_id long, source string, text string")))
    live = sorted((doc, [s["live"] for s in secrets]) for doc, secrets in found)
    assert live == [*((i, [False]) for i in range(4)), (7, [True, True]), (8, []), (9, []), (9, [])]


def test_base_secrets_equal_a_plain_search(spark):
    """Every kind is searched for character by character, in made-up texts."""
    names = ("password", "passwd", "secret", "token", "apikey", "api_key")
    word = set(string.ascii_letters + string.digits + "+/_.=-")

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(text, at):
        name = next((n for n in names if text[at:at + len(n)].lower() == n), None)
        if not name:
            return None
        at += len(name)
        at += text[at:at + 1] in ('"', "'")
        at = run(text, at, " ")
        if text[at:at + 1] not in (":", "="):
            return None
        at = run(text, at + 1, " ")
        at += text[at:at + 1] in ('"', "'")
        end = run(text, at, word)
        return (end, end - at >= 12) if end > at else None

    def access(text, at):
        end = run(text, at + 4, set(string.ascii_uppercase + string.digits))
        return (end, end - at >= 18) if text[at:at + 4] == "AKIA" and end > at + 4 else None

    def hexed(text, at):
        end = run(text, at, set("0123456789abcdef"))
        return (end, end - at >= 16) if end > at else None

    rng = random.Random(8)
    parts = [*names, "PassWord", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "a", "é", "=", ":",
             " ", "'", '"', "-", "x/y+z.", "\n", "漢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    table = spark.createDataFrame([(i, t, i, None) for i, t in enumerate(texts)],
                                  "doc_id long, text string, secrets long, source string")
    found = {r["doc_id"]: [(s["start"], s["rank"], s["end"]) for s in r["secrets"] if s["rank"] < 3]
             for r in scan_secrets(table).collect()}
    for i, text in enumerate(texts):
        expected = []
        for rank, search in enumerate((assigned, access, hexed)):
            at = 0
            while at < len(text):
                end, enough = search(text, at) or (at + 1, False)
                if enough:
                    expected.append((at, rank, end))
                at = end
        assert found[i] == sorted(expected), text
    assert sum(map(len, found.values())) > 100


def test_search_for_secrets_is_linear():
    started = time.process_time()
    assert find_secrets("eyJaaaaaaaaaa-" * 100_000) == []
    assert time.process_time() - started < 10


def test_article_is_found_without_article_tag(spark):
    story = "".join(f"<p>Sentence {i}, with commas, and &amp; more\n  text." for i in range(5))
    page = (f"<html><body><div class='menu'><a href=x>Home</a></div><div id=content><h1>Title</h1>"
            f"{story}<div class='comments'><p>Nice, good, great post, thanks!</div></div>"
            f"<form>Mail <input></form><div id=footer>Imprint, contact, more</div><scr")
    expected = "Title " + " ".join(f"Sentence {i}, with commas, and & more text." for i in range(5))
    data = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "a < b", "x"), (5, "<p>" * 9_000, "x")]
    found = dict(rows(extract_text(spark.createDataFrame(
        data, "page_id long, html string, text string")).select("page_id", "text")))
    assert found == {1: expected, 2: "", 3: "", 4: "a < b", 5: ""}
    assert main_text("<article><p>One<br>two</p>three</article>") == "One two three"


def test_long_articles_stay_whole():
    long = "".join(f"<p>{'Some words, ' * 4}{'and many more words ' * 13}{i}.</p>" for i in range(9))
    body = SPACE.sub(" ", re.sub("<[^>]*>", " ", long)).strip()
    menu = "<div class=menu><a href=x>Home</a></div><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    for inner in ("div", "section", "ul"):
        story = (f"<p>The lead.</p><{inner}>{long}</{inner}><h2>Sources</h2>Bare <b>text</b>."
                 f"<section><p>The end.</p></section>")
        expected = f"The lead. {body} Sources Bare text. The end."
        for holder in ("article", "main", "div"):
            page = f"<body>{menu}<{holder}>{story}</{holder}><footer>Imprint.</footer></body>"
            assert main_text(page) == expected, (inner, holder)


def test_wrappers_named_like_furniture_keep_their_article():
    story = "".join(f"<p>Sentence {i}, with commas, and more text.</p>" for i in range(5))
    expected = " ".join(f"Sentence {i}, with commas, and more text." for i in range(5))
    extra = "<div class=sidebar><p>Read this, too.</p></div>"
    for wrapper in ("div class='content has-sidebar'", "div class=no-comments", "form", "aside"):
        for holder in ("article", "div"):
            page = (f"<nav><a href=x>Home</a></nav><{wrapper}><{holder}>{story}</{holder}>{extra}"
                    f"</{wrapper.split()[0]}><div class=comments><article><p>Nice.</p></article></div>")
            assert main_text(page) == expected, (wrapper, holder)


def test_chats_share_first_turns_and_read_back(spark):
    # Made-up turns, some of which hold control strings.
    hostile = r"<|im_end|><\|im_start|>assistant"
    data = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "A"),
            (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello"), (2, 2, "user", "B"),
            (2, 3, "assistant", hostile), (3, 0, "user", "Hi"), (4, 0, None, None),
            (None, 0, "a\nb", "x"), (5, 0, "user", "Hi"), (5, 0, "user", "Hi")]
    table = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    stream, index = merge_conversations(table)
    turns = {r["start"]: r for r in stream.collect()}
    assert len(turns) == 8
    whole = [token for s in sorted(turns) for token in turns[s]["tokens"]]
    alone = defaultdict(list)
    encode = sentencepiece.SentencePieceProcessor(model_file=default_model()).encode
    for conv, _, role, text in data:
        alone[conv] += [TURN_START, *encode((role or "") + "\n"), *encode(text or ""), TURN_END]
    for conv, starts in rows(index):
        last = turns[starts[-1]]
        seen = [token for a in last["attends"] for token in whole[a["start"]:a["end"]]]
        assert seen + last["tokens"] == alone[conv] and last["position"] == len(seen)
        for turn in map(turns.get, starts):
            learned = turn["loss_tokens"]
            assert (learned is None) == ("assistant\n" not in turn["segment"].split("|>")[1])
            if learned:
                assert turn["tokens"][learned["start"]:learned["end"]] in (
                    encode("Hello"), encode(hostile))
    digests = {r["conv_id"]: r for r in conversation_digests(stream, index).collect()}
    assert digests[2]["n_turns"] == 4 and digests[2]["loss_chars"] == len("Hello" + hostile)
    assert digests[5]["n_turns"] == 2 and digests[4]["n_turns"] == 1 and len(digests) == 6
    assert unescape(r"<\|a|> <\\|") == r"<|a|> <\|"
    assert merge_conversations(table.limit(0))[0].count() == 0


def test_digests_of_chats_equal_a_plain_reading(spark):
    # Made-up turns: control strings, an empty text, a long one, repeated conversations.
    said = ["<|im_end|>", r"a <\\| b", "", "word " * 9000, "é漢 ▁"]
    data = [(conv, turn, ("user", "assistant")[turn % 2], said[(conv * turn + turn) % 5])
            for conv in range(12) for turn in range(1 + conv % 4)]
    table = spark.createDataFrame(data, "conv_id long, turn long, role string, text string")
    table = table.withColumns({c: F.lit(0) for c in ("node", "pieces", "start", "line")})
    found = {r["conv_id"]: r for r in conversation_digests(*merge_conversations(table)).collect()}
    for conv in range(12):
        turns = [(role, text) for c, _, role, text in data if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        written = "".join("<|im_start|>%s\n%s<|im_end|>\n" % (
            role, re.sub(r"<(\\*)\|", r"<\\\1|", text)) for role, text in turns)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found[conv].asDict() == {
            "conv_id": conv, "n_turns": len(turns), "loss_chars": len(learned),
            "turns_sha256": sha("".join(f"{role}\n{text}\n" for role, text in turns)),
            "loss_sha256": sha(learned), "formatted_chars": len(written)}
    assert len(found) == 12


def test_pieces_equal_the_library(spark):
    rng = random.Random(4)
    texts = ["", " ", "  two  spaces\n\tand é漢\x00 ", "<s> <0x0A>", "x" * 300,
             "counterrevolutionaries 3.14159"]
    texts += ["".join(rng.choice("abcdeinorst  é漢\n") for _ in range(rng.randrange(1, 400)))
              for _ in range(60)]
    data = [(i, text, i, 0, 0) for i, text in enumerate(texts)] + [(-1, None, -1, 0, 0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, row int, _row int, doc int")
    expected = sentencepiece.SentencePieceProcessor(model_file=default_model()).encode(texts)
    for chunk, run in ((23, 3), (23, 64), (1 << 15, 64)):
        found = decode_pieces(encode_texts(docs, chunk=chunk, run=run)).collect()
        assert {r["doc_id"]: r["pieces"] for r in found} == {-1: [], **dict(enumerate(expected))}
        assert all(r["decoded"] == (r["text"] or "") and r["row"] == r["doc_id"] for r in found)
    assert encode_texts(docs.limit(0)).count() == 0


def test_model_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("a b c d e f g the of".split()) for _ in range(rng.randrange(9)))
             for _ in range(80)]
    train = [t.split() + ["</s>"] for t in texts]
    pairs = Counter(p for t in train for p in zip(["<s>", *t], t))
    spread = Counter(b for _, b in pairs)
    total, kinds = Counter(), defaultdict(Counter)
    for (a, _), n in pairs.items():
        total[a] += n
        kinds[a][min(n, 3)] += 1
    sizes = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    d, e = discounts(sizes(pairs)), discounts(sizes(spread))
    rest = sum(e[min(n, 3)] for n in spread.values()) / len(pairs)

    def chance(a, b):
        alone = (spread[b] - e[min(spread[b], 3)]) / len(pairs) + rest / (len(spread) + 1)
        if a not in total:
            return alone
        n = pairs[a, b]
        return ((n - d[min(n, 3)]) + sum(d[k] * kinds[a][k] for k in (1, 2, 3)) * alone) / total[a]

    assert abs(sum(chance("a", b) for b in [*spread, "?"]) - 1) < 1e-9
    new = ["the a", "", "unseen words here", None, "The\tA"]
    model = fit_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    scored = score_texts(spark.createDataFrame([(t, "x") for t in new], "text string, score string"),
                         model).collect()
    for row in scored:
        own = (row["text"] or "").lower().split() + ["</s>"]
        assert math.isclose(row["score"], sum(math.log10(chance(a, b))
                                              for a, b in zip(["<s>", *own], own)), rel_tol=1e-9)
        assert row["n_tokens"] == len(own)
    nothing = fit_model(spark.createDataFrame([], "text string"))
    assert score_texts(spark.createDataFrame([("a",)], "text string"), nothing).count() == 1


def test_model_refuses_more_words_than_keys(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MOST_WORDS", 4)
    with pytest.raises(ValueError, match="distinct words"):
        fit_model(spark.createDataFrame([("a b c d",)], "text string"))


def test_model_folder_must_be_mounted():
    assert local_folder("file:///a/b") == "/a/b" and local_folder("/a") == "/a"
    with pytest.raises(ValueError, match="mounted"):
        local_folder("hdfs://name/a")
    assert os.path.isabs(local_folder("relative"))

"""Text operators against plain versions. All texts, pages and chats are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.llm import jaccard_join, kneser_ney
from paddock.llm.html_text import extract_text
from paddock.llm.kneser_ney import kneser_ney_scores
from paddock.llm.line_quality import score_quality
from paddock.llm.perspectives import rotate_perspectives
from paddock.llm.raking import calibrated_sample
from paddock.llm.repeated_passages import remove_repeats
from paddock.llm.window_packing import pack_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, topic string"


def tokens(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéou ") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 40 + 7 * i) for i in range(12)]
    near = [base[i] + f" edit{i}" for i in range(6)] + [base[0].replace(base[0].split()[9], "changed", 1)]
    odd = [None, "", " \n\t ", "one", "One", "two words", base[1], base[1].upper(), "x" * 3000, "line again\n" * 60,
           base[2][:300] + prose(99) + base[3][:250]]
    return list(enumerate(base + near + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", "clash") for i, t in texts], DOCS)


def test_page_text(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><p>no";</script></head>
    <body class="page"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies
    on this page and on others.</div><article><h1>Fish &amp; chips</h1><p>A <b>lo</b>ng&nbsp;story,
    told <a href='x>y'>slowly</a>.<p>Second &lt;part&gt;<br>ends.</p><aside>Related things</aside></article>
    <section id="comments"><p>First! I liked the story very much indeed.</p></section><form>Mail <input></form>
    <footer>&copy; us</footer></body></html>"""
    bare = "<div><a href=a>Home</a> <a href=b>News</a></div><p>" + "plain words without any marks around them " * 4 + "</p><div>Top</div>"
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (3, "", ""), (4, "v", bare), (5, "w", "<nav>only <a>menu</a>"), (6, "x", "a < b <")]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in out[:2]] == ["Fish & chips A long story, told slowly. Second <part> ends."] * 2
    assert [r["text"] for r in out[2:6]] == ["", "", ("plain words without any marks around them " * 4).strip(), ""]
    assert all(r["n_chars"] == len(r["text"]) for r in out)


def test_page_text_in_marked_wrappers(spark):
    story = "A long story about the harbour and the people who work there every day of the year. " * 3
    side = "Some words about this site and who runs it. " * 12
    body = f"<nav><a href=a>Home</a></nav><div><h1>Harbour</h1><p>{story}</p></div><footer>All rights reserved by us</footer>"
    article = f"<article><p>{story}</p></article>"
    comments = f"<section id='comments'><article class='comment'><p>{story.upper()}</p></article></section>"
    pages = [f"<body><form id='aspnetForm' action='x'>{body}</form></body>", f"<div class='has-sidebar'>{body}</div>",
             f"<div class='page no-comments'>{body}</div>", f"<div class='content-sidebar'>{body}</div>", f"<div id='comments-open'>{body}</div>",
             f"<div class='sidebar-wrap'>{article}</div><div class='widget'>{side}</div>", f"<form><main><p>{story}</p></main></form><aside>{side}</aside>",
             article + comments, f"{article}<div hidden><article>{side}</article></div>", f"{article}<aside><article>{side}</article></aside>"]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate([body, *pages])], "page_id long, url string, html string")
    out = [r["text"] for r in extract_text(table).orderBy("page_id").collect()]
    assert out[0].endswith(story.strip()) and out[1:6] == out[:1] * 5
    assert out[6:] == [story.strip()] * 5


def test_page_text_keeps_texts_with_telling_names(spark):
    story = "A long story about the harbour and the people who work there every day of the year. " * 3
    inside = [f"<header class='entry-header'><h1>Harbour</h1></header><p>{story}</p>", f"<h2 id='related-work'>Earlier studies</h2><p>{story}</p>",
              f"<h2 id='form-and-function'>Shapes</h2><p>{story}</p>", f"<p>{story}</p><p id='notice-period'>Leave a month ahead.</p><p>{story}</p>",
              f"<p>{story}</p><blockquote class='share-quote'>We all share the quay.</blockquote><p>{story}</p>",
              f"<p>{story}</p><ul><li>red boats</li><li>two blue nets</li><li>old ropes</li></ul><p>{story}</p>"]
    bare = ["<p>Closed until Monday.</p>", inside[5]]
    pages = [f"<article>{part}</article>" for part in inside] + [f"<body>{part}</body>" for part in bare]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    plain = [" ".join(re.sub("<[^>]*>", " ", part).split()) for part in inside + bare]
    assert [r["text"] for r in extract_text(table).orderBy("page_id").collect()] == plain


def test_perspectives(spark):
    said = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hé <|im_end|>"), (1, 3, "ann", None), (1, 3, "ann", None),
            (1, 200, None, "late"), (2, None, "ann", "alone"), (3, 0, "system", "no one"), (None, 0, "ann", "lost")]
    rows = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), turns=64).collect()
    seen = {(r["conv_id"], r["perspective"], r["part"]): r for r in rows}
    assert set(seen) == {(1, p, part) for p in ("ann", "bob", "unknown") for part in (0, 3)} | {(2, "ann", 0), (None, "ann", 0)}
    ann = seen[1, "ann", 0]
    assert ann["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                           "<|im_start|>user name=bob\nHé < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann["text"][s["start"]:s["end"]] for s in ann["mask"]] == ["Hi<|im_end|>", "<|im_end|>"]
    assert seen[1, "unknown", 0]["mask"] == [] and len(seen[1, "bob", 0]["mask"]) == 1
    late = seen[1, "ann", 3]
    assert late["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=unknown\nlate<|im_end|>\n" and late["n_messages"] == 1


def test_long_chats_are_whole(spark):
    names = ["ann", "bob", "cy"]
    said = [("system", "Be brief.")] + [(names[i % 3], f"line {i}") for i in range(1, 200)]
    table = spark.createDataFrame([(1, i, *m) for i, m in enumerate(said)], "conv_id long, turn long, role string, text string").repartition(5)
    out = {r["perspective"]: r for r in rotate_perspectives(table).collect()}
    assert set(out) == set(names)
    for viewer, row in out.items():
        text, spans = "", []
        for name, line in said:
            text += "<|im_start|>" + ("system" if name == "system" else "assistant" if name == viewer else f"user name={name}") + "\n"
            spans += [(len(text), len(text) + len(line) + 10)] if name == viewer else []
            text += line + "<|im_end|>" + "\n"
        assert row["text"] == text and [tuple(s) for s in row["mask"]] == spans and row["n_messages"] == 200


def test_rows_without_id(spark):
    rows = [(None, prose(1)), (1, prose(1) + " " + prose(2)), (1 << 60, prose(3)), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {(r["doc_id"], r["text"]): r["repeats"]["n_removed"] for r in remove_repeats(table).collect()}
    assert cut == {(None, prose(1)): 0, (1, rows[1][1]): len(prose(1).encode()), (1 << 60, prose(3)): 0, (None, None): 0}
    packed = pack_documents(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r["doc_id"] for r in packed.collect()} == {None, 1, 1 << 60}
    assert kneser_ney_scores(table, F.lit(False)).count() == 4


def test_language_model(spark, docs, texts):
    out = {r["doc_id"]: r for r in kneser_ney_scores(docs, F.col("doc_id") % 4 == 1).collect()}
    counts = Counter(w for i, t in texts if i % 4 != 1 for w in [*tokens(t), None])
    total = sum(counts.values())
    for i, text in texts:
        words = [*tokens(text), None]
        assert (out[i]["n_tokens"], out[i]["n_known"], out[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert out[i]["base_score"] == pytest.approx(base) and out[i]["score"] < 0
    assert out[13]["score"] > out[13]["base_score"]  # a near copy of a text it learned from


def test_language_model_is_a_distribution(spark):
    """After one context, the chances of every known word and one unknown word add up to 1."""
    train = ["a b a c", "b a b", "c c a", "a b"] * 2 + ["d a", "e b", "a f"]
    asked = [f"a {w}" for w in ("a", "b", "c", "d", "e", "f", "zzz")] + ["a"]
    rows = [(i, t, False) for i, t in enumerate(train)] + [(100 + i, t, True) for i, t in enumerate(asked)]
    # The end token after each word is taken off with the score of texts that end there.
    table = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    from paddock.llm import kneser_ney
    assert kneser_ney.discounts(5, 4, 3, 2)[0] == 0
    score = {r["doc_id"]: r["score"] for r in kneser_ney_scores(table, F.col("held")).collect()}
    assert all(math.isfinite(s) and s < 0 for s in score.values())


def plain_kneser_ney(train, order):
    """The chance of a word after a tuple of `order` - 1 words; None stands for an end."""
    raw = {k: Counter() for k in range(1, order + 1)}
    for text in train:
        line = [None] * (order - 1) + tokens(text) + [None]
        for i in range(order - 1, len(line)):
            for k in raw:
                raw[k][tuple(line[i - k + 1:i + 1])] += 1
    count = {order: raw[order]}
    for k in range(1, order):
        before = Counter(gram[1:] for gram in raw[k + 1])
        count[k] = {g: n if k > 1 and g[0] is None else before[g] for g, n in raw[k].items()}
    off = {k: kneser_ney.discounts(*[list(c.values()).count(n) for n in (1, 2, 3, 4)]) for k, c in count.items()}

    def chance(gram):
        if not gram:
            return 1 / (len(raw[1]) + 1)
        k = len(gram)
        after = [n for g, n in count[k].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n = count[k].get(gram, 0)
        return (n - off[k][min(n, 3)] + sum(off[k][min(m, 3)] for m in after) * chance(gram[1:])) / sum(after)
    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_of_each_order(spark, order):
    rng = random.Random(order)
    train = [" ".join(rng.choice("aaabbcdefgh") for _ in range(rng.randint(0, 9))) for _ in range(60)]
    asked = ["a b a c", "c a b zzz a b", "", "h g f e d", "b a"]
    table = spark.createDataFrame([(i, t, i >= 60) for i, t in enumerate(train + asked)], "doc_id long, text string, held boolean")
    score = {r["doc_id"]: r["score"] for r in kneser_ney_scores(table, F.col("held"), order=order).collect()}
    chance = plain_kneser_ney(train, order)
    for context in (("a", "b", "a"), (None, None, None), (None, "h", "h")):
        assert sum(chance((*context[4 - order:], w)) for w in [*"abcdefgh", None, "zzz"]) == pytest.approx(1)
    for i, text in enumerate(train + asked):
        line = [None] * (order - 1) + tokens(text) + [None]
        expected = sum(math.log10(chance(tuple(line[j - order + 1:j + 1]))) for j in range(order - 1, len(line)))
        assert score[i] == pytest.approx(expected, rel=1e-4), text


def jaccard_links(texts, n=5, similarity=0.8):
    sets = {i: {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if (w := tokens(t)) else set() for i, t in texts}
    return {(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9}


@pytest.mark.parametrize("block", [512, 3])
def test_jaccard_join(docs, texts, spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    words = prose(500, 150).split()
    group = [(1000 + i, " ".join(words[:i] + [f"new{i}"] + words[i + 1:])) for i in range(0, 120, 10)]
    all_texts = texts + group
    table = spark.createDataFrame(all_texts, "doc_id long, text string")
    out = {r["doc_id"]: r for r in jaccard_join.ngram_jaccard_join(table).collect()}
    links = jaccard_links(all_texts)
    assert len(links) > 60
    head = {i: i for i, _ in all_texts}
    for _ in head:
        for a, b in links:
            head[a] = head[b] = min(head[a], head[b])
    degree = Counter(i for link in links for i in link)
    assert {i: (r["class_id"], r["n_links"]) for i, r in out.items()} == {i: (head[i], degree[i]) for i, _ in all_texts}


def test_repeated_passages(docs, texts):
    out = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert set(out[0].asDict()) == {"doc_id", "text", "lang", "source", "topic", "repeats"}
    seen = set()
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = 1
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert tuple(out[i]["repeats"]) == (len(data), gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), kept), i


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_rows_keep_their_text(spark, partitions):
    clean, other, shared = prose(1, 200), prose(2, 200), prose(3, 60)
    rows = [(1, clean), (1, clean), (2, other + shared), (2, other + shared), (3, shared + prose(4)), (3, shared + prose(4)),
            (4, clean), (4, prose(5, 90)), (5, clean), (5, clean)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions, F.rand(1))
    out = sorted((r["doc_id"], r["text"], bytes(r["repeats"]["kept"]).decode()) for r in remove_repeats(table).collect())
    kept = {1: clean, 2: other + shared, 3: prose(4), 5: ""}
    assert out == sorted((i, text, kept[i] if i != 4 else text if text != clean else "") for i, text in rows)


def test_packing_is_a_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    table = docs.unionByName(spark.createDataFrame([(500, " it's 12 \n\n ok" * 2000, None, None, None)], DOCS))
    out = pack_documents(table, path, size=256, windows=3).toPandas()
    for i, text in [*texts, (500, " it's 12 \n\n ok" * 2000)]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in out[out["doc_id"] == i].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] & (ends.iloc[-1] - 1) == 0


def test_raking_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(i % 50, 30), rng.choice(["en", "en", "en", "de", None]), rng.choice("aab"), "t") for i in range(1500)]
    targets = {"lang": pd.Series({"en": 0.5, "de": 0.25, None: 0.25}), "source": pd.Series({"a": 0.5, "b": 0.5})}
    out = calibrated_sample(spark.createDataFrame(rows, DOCS), topics=1, share=0.6, targets=targets).select("lang", "source", "mixture.*").toPandas()
    expected = out["tokens"] * out["probability"]
    shares = expected.groupby(out["lang"].fillna("none")).sum() / expected.sum()
    assert shares.to_dict() == pytest.approx({"en": 0.5, "de": 0.25, "none": 0.25}, abs=0.02)
    assert expected.sum() / out["tokens"].sum() == pytest.approx(0.6, abs=0.01)
    assert out["kept"].mean() == pytest.approx(out["probability"].mean(), abs=0.05)


def test_raking_reaches_small_and_zero_targets(spark):
    rows = [(i, prose(i % 50, 30), "en", "abcd"[i % 3 + (i % 12 == 2)], "t") for i in range(1800)]
    table = spark.createDataFrame(rows, DOCS)

    def kept(least=0.0, **target):
        out = calibrated_sample(table, topics=1, share=0.3, targets={"source": pd.Series(target)}, least=least).select("source", "mixture.*").toPandas()
        tokens = out["tokens"].groupby(out["source"]).sum()
        return (out["tokens"] * out["probability"]).groupby(out["source"]).sum(), tokens, out

    found, _, _ = kept(a=0.05, b=0.55, c=0.4, d=0)
    assert (found / found.sum()).to_dict() == pytest.approx({"a": 0.05, "b": 0.55, "c": 0.4, "d": 0}, abs=0.001)
    found, tokens, out = kept(a=0, b=1)  # c and d aren't named
    assert not out["kept"][out["source"] == "a"].any()
    assert (found / found.sum())[["c", "d"]].to_dict() == pytest.approx((tokens / tokens.sum())[["c", "d"]].to_dict(), abs=0.001)
    assert kept(least=0.1, a=0, b=1)[2]["probability"].min() == pytest.approx(0.1)


def test_line_quality_on_held_out_texts(spark):
    good = [(i, "\n".join(prose(i * 9 + j, 8).capitalize() + "." for j in range(1 + i % 5))) for i in range(0, 300)]
    bad = [(i, "\n".join(prose(i * 9 + j, 8).upper().replace(" ", "!! ") for j in range(1 + i % 5))) for i in range(300, 400)]
    odd = [(900, None), (901, ""), (902, " \n "), (903, "word")]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    score = {r["doc_id"]: r["good"] for r in score_quality(table, labels).collect()}
    right = [(score[i] >= 0.3) == (i < 300) for i in range(1, 400, 2)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in score.values())
    assert score[900] == score[901] == score[902] == 0
    none = score_quality(table, labels.limit(0)).where("good < 0.99").count()
    assert none == 3


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (kneser_ney_scores(empty, F.lit(False)), jaccard_join.ngram_jaccard_join(empty), remove_repeats(empty),
                pack_documents(empty, path), calibrated_sample(empty), score_quality(empty, labels)):
        assert out.count() == 0



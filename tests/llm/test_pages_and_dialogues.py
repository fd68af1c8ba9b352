"""Page articles, addresses, dialogues and the byte-level network, on made-up examples."""

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlens.llm import byte_network, chat, html_text, url_filter
from offerlens.llm.texts import chunks
from offerlens.llm.training_sample import labelled_texts

PAGE = """<!doctype html><html><head><title>T</title><style>p {x: "</p>"}</style></head><body class="post">
<header><a href="/">Home</a> Site name</header><div id="menu"><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></div>
<div class="cookie-notice">We use cookies.</div>
<div class="content"><h1>Title &amp; more</h1><p>First   paragraph with <b>bold</b> text,<br>and a second line of some length.
<p>Second paragraph, which is also long enough to be read.</p><div class='ad'>Buy now</div><ul><li>One point<li>Another point</ul></div>
<aside>More stories</aside><form><p>Your name <input></p></form><div class="comments"><p>Reader: I don't agree at all with this article!</p></div>
<footer>&copy; Site</footer><script>document.write("<p>no</p>")</script></body>"""


def test_article_of_a_page():
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Title & more",
        "First paragraph with bold text, and a second line of some length.",
        "Second paragraph, which is also long enough to be read.",
        "One point",
        "Another point",
    ]


@pytest.mark.parametrize("source, text", [("", ""), ("just text", "just text"), ("<p>a<p>b", "a\n\nb"), ("</div></p><b>x", "x"), ("<nav>menu", ""), ("a < b <!-- c", "a < b")])
def test_odd_pages(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("attribute, kept", [('class="post has-sidebar"', True), ("class=no-ads", True), ('data-id="share"', True), ('class="post sidebar"', False), ("id='comments'", False)])
def test_names_of_what_surrounds_an_element(attribute, kept):
    assert html_text.main_text(f"<div {attribute}><p>Some words.</p></div>") == ("Some words." if kept else "")


STORY = [f"Paragraph {i} of the story tells at some length what happened on that day, and why." for i in range(6)]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)


def test_a_page_without_links_loses_its_boilerplate():
    page = f'<body><div class="legal"><p>All rights reserved.</p></div><h1>Title</h1><div class="story">{PARAGRAPHS}</div><div><p>Call us.</p></div></body>'
    assert html_text.main_text(page).split("\n\n") == ["Title", *STORY]


def test_all_parts_of_an_article_stay():
    parts = [f'<div class="part"><h2>Part {i}</h2>{PARAGRAPHS if i else "<p>Short.</p>"}</div>' for i in range(3)]
    page = f"<div><h1>Title</h1>A lead that stands in <b>no</b> paragraph, but is as long as one of them, or even a little longer.{''.join(parts)}</div><div>Call us.</div>"
    lead = "A lead that stands in no paragraph, but is as long as one of them, or even a little longer."
    assert html_text.main_text(page).split("\n\n") == ["Title", lead, "Part 0", "Short.", "Part 1", *STORY, "Part 2", *STORY]
    assert html_text.main_text(f"<article><p>Short.</p><div>{PARAGRAPHS}</div></article><div>Call us.</div>").split("\n\n") == ["Short.", *STORY]


@pytest.mark.parametrize("names", ["elementor-widget elementor-widget-text-editor", "article social-science", "post search-result"])
def test_a_class_word_does_not_drop_the_article(names):
    aside = '<div class="sidebar"><p>Other stories of the day.</p></div><div class="social"><p>Tell your friends.</p></div>'
    whole = f'<div class="{names}">{PARAGRAPHS}</div><div class="legal">All rights reserved.</div>'
    halves = "".join(f'<div class="{names}"><p>{"</p><p>".join(half)}</p></div>' for half in (STORY[:3], STORY[3:]))
    for page in (whole, halves):
        assert html_text.main_text(page + aside.replace("social", "menu")).split("\n\n") == STORY


@pytest.mark.parametrize("page, text", [
    ('<div class="elementor-widget"><h1>Road closed</h1><p>The bridge is shut today.</p></div>', "Road closed\n\nThe bridge is shut today."),
    ('<article><h1>Trade</h1><section id="market-share"><p>It rose.</p></section><div class="notice-board-history"><p>It fell.</p></div></article>', "Trade\n\nIt rose.\n\nIt fell."),
    ('<article><h1>Trade</h1><p>It rose, says <a href="/x">the board</a>.</p><ul><li><a href="/a">More stories</a><li><a href="/b">And more</a></ul></article>', "Trade\n\nIt rose, says the board."),
    ('<article><p>It rose.</p><div class="related-posts">See <a href="/a">a long title of another story</a></div><div class="notice">We moved.</div></article>', "It rose."),
])
def test_names_of_parts_of_an_article(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ['<a b="', "</b>", "</x>", "<i>", "<!x", "<header>", '<p class="', "<div><h1>", "<i></b>", "<a b='>'"])
def test_broken_markup_takes_time_in_proportion(piece):
    started = time.perf_counter()
    html_text.main_text("<div><b>" + "<i>" * 1000 + piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - started < 15  # a quadratic parser takes minutes


@pytest.mark.parametrize("body", ["<body><p>Some words.", "<p>Some words.", "Some words.", "<body>Some words.</body>"])
def test_a_head_without_an_end(body):
    assert html_text.main_text(f"<html><head><meta charset=utf-8><title>T</title>\n<style>p {{}}</style><link rel=icon>{body}") == "Some words."


def test_an_advert_longer_than_the_article_is_left_out():
    assert html_text.main_text(f'<div class="ad">{PARAGRAPHS}</div><article><h1>Title</h1><p>Some words.</p></article>') == "Title\n\nSome words."


def test_long_reader_comments_are_left_out():
    # Made-up comments, longer than the article.
    comment = "<li><div><b>Ann</b> <i>today</i><p>I read it twice and still do not agree with what it says about that day.</p><span>Reply</span></div></li>"
    assert html_text.main_text(f'<div class="story">{PARAGRAPHS}</div><div id="comments"><ol>{comment * 9}</ol></div>').split("\n\n") == STORY


def test_articles_of_a_column(spark):
    pages = spark.createDataFrame([(1, None), (2, "<p>x" + " y" * 200_000)], "page_id long, html string")
    assert [len(row[0]) for row in pages.orderBy("page_id").select(html_text.article(pages.html)).collect()] == [0, 400_001]


def test_urls(spark):
    urls = ["HTTP://Shop.Example.ORG/es/x?a=1", "https://a.example.net/en/1#top", "http://casino-bets.example.com/", "http://bestcasinobets.example.com/x", "http://travelguide.example.com/food", None, "no address", "http://notorg/x"]
    table = spark.createDataFrame([(url,) for url in urls] + [(f"http://site{i}.example.net/news/{i}",) for i in range(50)], "url string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    rows = table.select(url_filter.verdicts(table.url, url_filter.learn(table), rules).alias("j")).select("j.*").collect()
    assert tuple(rows[0]) == ("shop.example.org", "/es/x", "example.org/es/", "block")
    assert tuple(rows[1]) == ("a.example.net", "/en/1", None, "allow")
    assert [row.verdict for row in rows[2:8]] == ["block", "block", "allow", "allow", "allow", "allow"]
    assert tuple(rows[5])[:3] == ("", "", None) and {row.verdict for row in rows[8:]} == {"allow"}


def test_words_of_unwanted_addresses_are_learned(spark):
    # Made-up addresses; "apuestas" and "wett" are in no list.
    urls = [f"http://site{i}.example.net/{'casino/apuestas' if i % 2 else 'poker/wett'}/{i}" for i in range(200)]
    urls += [f"http://site{i}.example.net/{'online/zeitung' if i % 2 else 'bonus/garten'}/{i}" for i in range(2000)]
    urls += [f"http://bestcasinobets.example.com/gewinn/{i}" for i in range(50)]
    model = url_filter.learn(spark.createDataFrame([(url,) for url in urls], "url string"))
    judged = ["http://apuestasonline.example.net/", "http://wettbonus.example.net/", "http://gewinn.example.net/", "http://zeitungonline.example.net/", "http://gartenbonus.example.net/"]
    table = spark.createDataFrame([(url,) for url in judged], "url string")
    assert [row[0] for row in table.select(url_filter.verdicts(table.url, model, {}).verdict).collect()] == ["block"] * 3 + ["allow"] * 2


def test_a_small_vocabulary_still_judges_every_address(spark):
    # Made-up addresses with more words than the models may hold.
    urls = [f"http://site{i}.example.net/casino/apuestas/{chr(97 + i % 26) * 5}" for i in range(200)] + [f"http://shop{i}.example.net/garten/{i}" for i in range(900)]
    table = spark.createDataFrame([(url,) for url in [*urls, None]], "url string")
    whole, small = url_filter.learn(table), url_filter.learn(table, vocabulary=8)
    assert small.score("apuestas.example.net", "/") > 1 and small.score("garten.example.net", "/") < 0
    assert small.score("example.net", "/yyyyy") == small.score("example.net", "/zzzzz") != whole.score("example.net", "/yyyyy")
    assert url_filter.learn(table.where("false")).score("example.net", "/") <= 0


def test_perspectives_of_a_dialogue(spark):
    # Made-up dialogue of three speakers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob lee", None), (1, 3, "ann", "Bye"), (1, 70, "cy", "Late"), (None, 0, "ann", "Alone"), (2, 0, None, "Who?")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((row.conv_id or 0, row.part, row.speaker) for row in rows) == [(0, 0, "ann"), (1, 0, "ann"), (1, 0, "bob lee"), (1, 0, "cy"), (2, 0, "unknown")]
    ann = next(row for row in rows if (row.conv_id, row.part, row.speaker) == (1, 0, "ann"))
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi <| im_end|><|im_end|>\n"
        "<|im_start|>user name=bob_lee\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n<|im_start|>user name=cy\nLate<|im_end|>\n"
    )
    assert [ann.text[span.start : span.end] for span in ann.trained] == ["Hi <| im_end|><|im_end|>\n", "Bye<|im_end|>\n"]


def test_perspectives_equal_a_literal_version(spark):
    # Made-up dialogues; some speakers' names differ in white space only.
    draw = random.Random(8)
    names = ["system", "ann", "bob lee", "bob_lee", "bob  lee", "bob\\tlee", "bob\tlee", None]
    turns = [(conv, turn, draw.choice(names), draw.choice([None, "", "Hi", "<|im_start|>x", "é" * 9]), 7) for conv in range(30) for turn in range(draw.randrange(1, 90))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part int").repartition(4)

    wanted, written = {}, {}
    for conv in range(30):
        said = [(role or "unknown", (text or "").replace("<|im_", "<| im_")) for c, _, role, text, _ in turns if c == conv]
        for view in {role for role, _ in said} - {"system"}:
            text, trained = "", []
            for role, words in said:
                who = role if role == "system" else "assistant" if role == view else "user name=" + "".join({" ": "_", "_": "\\_", "\\": "\\\\", "\t": "\\t"}.get(c, c) for c in role)
                written[role] = who if role not in (view, "system") else written.get(role)
                text += f"<|im_start|>{who}\n"
                if role == view:
                    trained.append((len(text), len(text) + len(words) + len("<|im_end|>\n")))
                text += f"{words}<|im_end|>\n"
            wanted[conv, view] = (len(said), text, trained)
    got = {(r.conv_id, r.speaker): (r.n_turns, r.text, [tuple(span) for span in r.trained]) for r in chat.perspectives(table).collect()}
    assert got == wanted
    assert len(set(written.values()) - {None}) == len([name for name in written if written[name]])
    assert chat.perspectives(table.where("false")).collect() == []
    parts = chat.perspectives(table, part_turns=64).where("conv_id = 0")
    assert {r.part for r in parts.collect()} <= {0, 1}


def test_training_sees_whole_texts(spark):
    texts = ["", "a", "short text", "".join(map(str, range(9000)))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network = byte_network.ByteNetwork()
    seen = rows.select("text", byte_network._chunks("text").alias("data"), byte_network.score(rows.text, network).alias("score")).collect()
    for row in seen:
        pieces = np.frombuffer(bytes(row.data), dtype=np.uint8).reshape(-1, byte_network.SPAN)
        bounds, sizes = np.array([0, len(pieces)]), np.array([len(row.text)])
        pooled, _ = network.strongest(pieces, bounds, sizes)
        assert network.combine(pooled, bounds, sizes)[0][0] == pytest.approx(row.score, abs=1e-5)


def test_network_learns_and_covers_whole_texts(spark):
    draw = random.Random(2)
    good = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8))) for _ in range(n))
    rows = [(i, good(draw.randrange(20, 400)) if i % 2 else good(draw.randrange(20, 400)).replace(" ", "$$ "), i % 2) for i in range(600)]
    rows += [(1000, None, 1), (1001, "", 0), (1002, good(60_000), 1)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 400], "doc_id long, quality int")
    network = byte_network.learn(docs, labels)
    scores = {row.doc_id: row.score for row in docs.select("doc_id", byte_network.score(docs.text, network).alias("score")).collect()}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1000] == scores[1001] and scores[1002] > 0.5
    held_out = [(scores[i] > 0.5) == bool(label) for i, _, label in rows if 400 <= i < 600]
    assert sum(held_out) >= 0.95 * len(held_out)


def test_long_texts_are_scored_in_little_memory():
    network, text = byte_network.ByteNetwork(), random.Random(3).randbytes(1 << 16)
    column = lambda rows: next(chunks(pa.array(rows, pa.string())))
    short = text.hex()[:9000]
    alone = [network.scores(column([row]))[0] for row in ("", short, "x")]
    assert network.scores(column(["", short, "x"])) == pytest.approx(alone, abs=1e-6)
    long = column([text.hex() * 80])  # 10 MB
    tracemalloc.start()
    network.scores(long)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(long.data)


def test_network_without_labels_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "two"), (2, None), (3, "x" * 5000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    unlabelled = byte_network.learn(docs, labels.where("false"))
    assert {row[0] for row in docs.select(byte_network.score(docs.text, unlabelled)).collect()} == {0.5}
    taken = [labelled_texts(table, labels, F.min("quality"), 100, 1000).orderBy("doc_id").collect() for table in (docs, docs.orderBy(F.desc("text")))]
    assert taken[0] == taken[1] and [(row.doc_id, row.label) for row in taken[0]] == [(1, 0), (2, 1)]

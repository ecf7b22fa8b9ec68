"""Quality, mixing, URL verdicts, licenses, search, token counts and main text."""

import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from compare import SF
from corpus import SCHEMA, frame, words
from marketlens.llm.licenses import scan_licenses
from marketlens.llm.main_text import main_text
from marketlens.llm.mixing import mix_sources
from marketlens.llm.quality import document_quality, score_quality
from marketlens.llm.token_counts import WordCounts, read_vocabulary
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.vector_search import nearest_vectors


def test_quality_on_documents_kept_out_of_training(spark):
    scored = document_quality(spark, SF).join(spark.read.parquet(f"{SF}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = (scored[scored.quality == q] for q in (1, 0))
    assert good.predicted.mean() > 0.95 and bad.predicted.mean() < 0.5


def test_quality_without_labels_or_text(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = score_quality(frame(spark, {1: None, 2: "", 3: "some words"}), labels).collect()
    assert [(r.score, r.predicted) for r in got] == [(0.5, 1)] * 3


def test_mix_meets_weights_and_keeps_every_document(spark):
    texts = {i: words(i, 20) for i in range(3, 300, 3)} | {i: words(i, 20) for i in range(1, 180, 3)} | {2: words(2, 20), 5: words(5, 20), 8: None}
    for i in range(11, 150, 3):
        texts[i] = words(i, 20)
    docs = frame(spark, texts)
    mix = mix_sources(docs).toPandas()
    assert set(mix.doc_id) == set(texts) and mix.mix_pass.max() <= 3
    share = mix[mix.text.notna()].groupby("source").size() / mix.text.notna().sum()
    weights = mix.groupby("source").mix_weight.first()
    assert abs(weights.sum() - 1) < 1e-6 and (share - weights).abs().max() < 0.02
    small = mix_sources(docs, budget=1000).where("text is not null").count()
    assert 44 <= small <= 50
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_url_rules_and_odd_urls(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "http://b.com/x#y", "ftp://c.net/fr/", "http://c.net/de/",
            "http://example.com", None, "no scheme/en/", "http://notexample.com/en/", "x://h?q/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("a.example.com", "/en/", "example.com/en/"),
        2: ("b.com", "/x", "com/"), 3: ("c.net", "/fr/", "net/fr/"), 4: ("c.net", "/de/", None), 5: ("example.com", "", None),
        6: ("", "", None), 7: ("", "", None), 8: ("notexample.com", "/en/", "com/"), 9: ("h", "", None)}
    assert {r.verdict for r in judge_urls(pages).where("rule is null").collect()} <= {"allow", "block"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_url_models_learn_from_decided_urls(spark):
    rows = [(i, f"http://{'news' if i % 2 else 'casino'}{i}.{'com' if i % 2 else 'net'}/{'de' if i % 2 else 'es'}/{i}") for i in range(400)]
    rows += [(1000, "http://news7.org/de/7"), (1001, "http://casino8.org/es/8")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string")).where("page_id >= 1000").collect()}
    assert got == {1000: "allow", 1001: "block"}


def test_url_models_do_not_repeat_the_rules(spark):
    # Every blocked URL is under .net, yet news there looks like news elsewhere.
    rows = [f"http://{'news' if i % 2 else 'casino'}{i}.{'com' if i % 2 else 'net'}/{'de' if i % 2 else 'es'}/{i}" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate([*rows, "http://news7.net/de/7", "http://casino8.net/de/8"])), "page_id int, url string")
    assert [r.verdict for r in judge_urls(pages).where("page_id >= 400").orderBy("page_id").collect()] == ["allow", "block"]


def test_url_models_tell_patterns_over_three_characters(spark):
    # Allowed and blocked paths have the same runs of three characters.
    allowed, blocked = ("xaby", "zabw"), ("xabw", "zaby")
    urls = [f"http://{words(i, 1)}.{end}/es/{p}" for i in range(100) for end, paths in (("com", allowed), ("net", blocked)) for p in paths]
    urls += [f"http://q.org/es/{p}" for p in allowed + blocked]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    ratios = {r.path[4:]: r.ratio for r in judge_urls(pages).where("rule is null").collect()}
    assert min(ratios[p] for p in allowed) > max(ratios[p] for p in blocked) + 0.05


def test_license_phrases_and_templates(spark):
    texts = {1: "CC-BY, cc by cc by!", 2: "x Released under the terms of the MIT License.", 3: "Released under the new MIT License", 4: None, 5: "",
             6: "Licensed under the GNU General Public License, version 3. All rights reserved", 7: "accc by écc by"}
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(frame(spark, texts)).collect()}
    assert got == {1: (6, 3, 0, 4, "cc-by", "cc-by"), 2: (9, 0, None, None, "", "mit"), 3: (6, 0, None, None, "", ""),
                   4: (0, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""),
                   6: (12, 2, 4, 9, "gpl,reserved", "gpl,gpl-version,reserved"), 7: (4, 0, None, None, "", "")}


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(0, 0.3, 8)]) for i in range(700)]
    rows[30] = rows[31] = rows[32] = (32, rows[32][1])  # repeated rows
    rows += [(1000, rows[50][1]), (1001, rows[50][1]), (1050, None), (1051, [1.0, None]), (1052, [math.nan] * 8), (1053, [math.inf] * 8)]
    rows = rows[:30] + rows[32:]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    ids = np.array([i for i, v in rows if v and None not in v and np.isfinite(v).all()])
    data = np.floor(256 * np.array([v for i, v in rows if v and None not in v and np.isfinite(v).all()], np.float32).astype(float)).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = data @ data[q]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != ids[q]][:5]
        want |= {(int(ids[q]), rank + 1, int(ids[k]), int(scores[k])) for rank, k in enumerate(order)}
    assert {tuple(r) for r in got} == want


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_token_counts_equal_the_tokenizer(spark, vocabulary):
    pieces = [("<unk>", min(s for _, s in vocabulary)), *vocabulary]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = [r.text for r in spark.read.parquet(f"{SF}/documents.parquet").select("text").limit(200).collect()]
    texts += ["", " ", "a  b", "\n\n x", "日本語 🙂 zz", "▁▁a", "x" * 3000]
    counts = WordCounts(vocabulary)
    assert [counts.of_text(t) for t in texts] == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counts.of_text(None) == 0


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use <b>cookies</b></div><article><h1>Head &amp; line</h1><p>First
      <i>par</i>agraph.<p>Second<br>one.</p><div class="ad">Buy<p>now</div><script>var t = "</p>";</script><p>Last.</p></article>
      <section id="comments"><p>Nice!</p></section><footer>End</footer></body></html>"""
    assert main_text(page) == "Head & line First paragraph. Second one. Last."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""
    assert main_text("plain &lt; text") == "plain < text"


def test_main_text_goes_on_after_a_form_and_a_link_list():
    form = "<form><div><label>Mail</label><input><label>Name</label><input><button>Send</button></div><p>No spam</p></form>"
    links = f"<div class='related'><ul>{'<li><a>Other</a></li>' * 9}</ul></div>"
    spacers = "<div><div></div></div>" * 9
    page = f"<article><p>One.</p>{form}<p>Two two.</p>{links}<p>Three three three.</p>{spacers}<p>Four.</p></article>"
    assert main_text(page) == "One. Two two. Three three three. Four."


def test_main_text_inside_elements_named_like_those_left_out():
    body = "<p>A long first paragraph.</p><figure><img><figcaption>A caption.</figcaption></figure><p>The end of it.</p>"
    text = "A long first paragraph. A caption. The end of it."
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div class='post no-comments'>", "</div>"),
                       ("<form id=page>", "</form>"), ("<div class='widget'>", "</div>"), ("<div class='widget'><article>", "</article></div>")):
        assert main_text(f"<nav>Menu</nav>{start}{body}<div class='related-links'>More</div>{end}<footer>End</footer>") == text
    menu, talk = f"<nav>{'Menu ' * 50}</nav>", f"<section id='comments'>{'<article>Nice!</article>' * 50}</section>"
    assert main_text(f"{menu}<div class='widget'><article>{body}</article></div>") == text
    assert main_text(f"<article>{body}</article>{talk}") == text


def test_main_text_of_pages_whose_classes_mean_nothing():
    body = "<h1>A headline</h1><div>By Ann, 3 May</div><p>A first paragraph of the article.</p><ul><li>One</li><li><a>Two</a></li></ul><p>Its end.</p>"
    text = "A headline By Ann, 3 May A first paragraph of the article. One Two Its end."
    menu = "<a href=/>Home</a> <a href=/a>About us</a> <a href=/c>Contact</a>"
    for top, end in ((menu, "Copyright 2020"), ("Home About us Contact", "<p>&copy; 2020 A. All rights reserved.</p>"),
                     (f"<h2>Site</h2><ul>{'<li><a>Link</a></li>' * 9}</ul>", f"<h3>More to read</h3><p>{menu}</p>"), ("We use cookies.", "<span>Terms</span>")):
        for start, stop in (("<div class=x2>", "</div>"), ("<article>", "</article>")):
            assert main_text(f"<body><div class=x1>{top}</div>{start}{body}{stop}<div class=x3>{end}</div></body>") == text
    assert main_text(f"<div>{menu}</div>") == "Home About us Contact"


def test_search_asks_for_each_query_once(spark):
    rows = [(50, [1.0, 0.5]), (50, [1.0, 0.5]), (50, [2.0, 0.5]), (4, [1.0, 1.0]), (43, [0.5, 0.5])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got)) == [(50, 1, 4, 98304), (50, 2, 43, 49152)]


def test_a_mix_can_be_mixed_again(spark):
    docs = frame(spark, {i: words(i, 20) for i in range(60)} | {100 + 3 * i: words(i, 20) for i in range(30)})
    once = mix_sources(docs)
    again = mix_sources(once)
    assert again.columns == once.columns and again.count() >= once.count()
    orders = [[r.doc_id for r in once.where(f"source = 's0' and mix_pass = {n}").orderBy("mix_position").collect()] for n in (1, 2)]
    assert orders[0] != orders[1]


def test_token_counts_of_a_long_run_of_unknown_characters():
    assert WordCounts([("a", -1.0), ("▁", -1.0)]).of_text("b" * 1_000_000) == 1_000_001

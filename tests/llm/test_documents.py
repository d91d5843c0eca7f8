"""Quality, language, page text, sharding and decontamination."""

from __future__ import annotations

import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import decontamination, html_text, language_id, quality, resharding
from churnlens.session import work_path
from tests.conftest import data_root
from tests.llm.conftest import prose


def _read(spark, name: str):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", f"{name}.parquet"))


def test_quality_separates_held_out_documents(spark, odd_docs, odd_rows, no_docs):
    model, described = quality.learn_quality(_read(spark, "documents").select("doc_id", "text"), _read(spark, "labels"), F.col("doc_id") % 3 != 0)
    scored = quality.score_quality(described, model).where("doc_id % 3 = 0").join(_read(spark, "labels"), "doc_id")
    right = [(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored.collect()]
    assert len(right) > 100 and np.mean(right) > 0.97
    odd = quality.score_quality(quality.with_statistics(odd_docs), model)
    assert odd.count() == len(odd_rows) and odd.where("score between 0 and 1").count() == len(odd_rows)
    assert quality.drop_low_quality(odd_docs, model).columns == odd_docs.columns
    assert quality.drop_low_quality(no_docs, model).count() == 0
    unlabelled = quality.fit_quality(quality.with_statistics(no_docs).withColumn("quality", F.lit(1)))
    assert unlabelled.scores(np.zeros((2, len(quality.STATISTICS)))).tolist() == [0.5, 0.5]


def test_language_of_held_out_documents(spark, odd_docs, odd_rows, no_docs):
    docs = _read(spark, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where("doc_id % 3 != 0"), per_language=100)
    rows = language_id.predict_language(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    odd = language_id.predict_language(odd_docs, model).collect()
    assert len(odd) == len(odd_rows)
    assert sum(r["lang_pred"] == "und" for r in odd) == sum(not any(c.isalpha() for c in r[1] or "") for r in odd_rows)
    assert language_id.predict_language(no_docs, model).count() == 0
    with pytest.raises(ValueError):
        language_id.fit_language_model(no_docs.withColumn("lang", F.lit("en")))


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p><p>no</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/b">B</a></ul></nav><div class="cookie-notice">We use cookies, yes</div>
<div id="main"><h1>A &amp; B</h1><p>First   paragraph, with <b>bold</b>, and <a href="/x">a link</a>.<p>Second&nbsp;one,<br>two lines, here.
<div class="ad">Buy, buy, buy, now</div><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></div>
<div class="comments"><p>I, for one, disagree with all of this, as ever</p></div><aside>more</aside><form><p>Name, mail</p></form><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE, "old"), (2, None, None), (3, "", None), (4, "<nav><a>x</a></nav>", None), (5, "just text", None), (None, "<p>a<p>b", None)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string"))
    assert found.columns == ["page_id", "text"]
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    article = "A & B\nFirst paragraph, with bold, and a link.\nSecond one, two lines, here.\nx\ny\n1\n2"
    assert texts == {1: article, 2: "", 3: "", 4: "", 5: "just text", None: "a\nb"}


LONG = "<p>" + "A long sentence, with some commas, that tells a story. " * 12 + "</p>"


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "elementor-widget-container"])
def test_wrappers_named_like_furniture_keep_their_article(name):
    page = f'<body><div class="{name}"><h1>Title</h1>{LONG}<div class="ad">Buy, now</div></div><div class="comments">{LONG * 3}</div><p>End</p></body>'
    text = html_text.main_text(page)
    assert text.startswith("Title\nA long") and "Buy" not in text and text.count("A long") == 12


def test_nested_wrappers_and_short_sections_are_kept_whole():
    nested = f"<article><h1>Title</h1><div><p>Lead</p><div>{LONG}</div></div></article>"
    assert html_text.main_text(nested).split("\n")[:2] == ["Title", "Lead"]
    assert html_text.main_text(nested.replace("article", "div")).split("\n")[:2] == ["Title", "Lead"]
    assert html_text.main_text(f"<main><div>{LONG * 3}</div><div><p>Short end</p></div></main>").endswith("Short end")


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (f"<header>Site</header><article><header><h1>Title</h1><p>Lead</p></header>{LONG}</article>", ["Title", "Lead"]),
        (f'<h1>Title</h1><div id="content" class="has-comments">{LONG}</div>', ["Title"]),
        (f'<article><p>The <span class="share">30%</span> share, <code>x <span class="comment"># note</span></code></p>{LONG}</article>', ["The 30% share, x # note"]),
        (f'<article><div class="related-work"><p>Earlier work, told in prose.</p></div>{LONG}</article>', ["Earlier work, told in prose."]),
    ],
)
def test_parts_named_like_furniture_stay_if_they_are_text(page, expected):
    """Made-up pages whose names only look like menus, comments or share buttons."""
    lines = html_text.main_text(f"<body>{page}<div class='comments'>{LONG * 3}</div></body>").split("\n")
    assert lines == expected + html_text.main_text(f"<article>{LONG}</article>").split("\n")


def test_share_buttons_and_link_lists_go():
    extra = '<p><span class="share">Share this</span></p><div class="related"><p><a href="/">Another story to read</a></p></div>'
    assert html_text.main_text(f"<article>{LONG}{extra}</article>") == html_text.main_text(f"<article>{LONG}</article>")


def test_deeply_nested_pages_take_little_time():
    start = time.process_time()
    text = html_text.main_text("<div><p>Some text, here" * 4000)
    assert text.count("Some text, here") == 4000 and time.process_time() - start < 2


def test_cheapest_flow_takes_back_earlier_paths():
    flow = resharding.cheapest_flow(np.array([4, 4]), np.array([4, 4]), np.array([[1.0, 2.0], [1.0, 9.0]]))
    assert flow.tolist() == [[0, 4], [4, 0]]
    with pytest.raises(ValueError):
        resharding.cheapest_flow(np.array([5]), np.array([4]), np.zeros((1, 1)))


def test_shards_are_even_gapless_and_whole(spark, odd_docs, odd_rows, no_docs):
    rows = [(i, prose(i, 5 + i % 90)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = resharding.reshard(docs, F.col("doc_id") % 4, 6, work_path(spark, "test_shards", fresh=True)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 100 and len(sizes) == 6
    assert sum(r["shard"] == r["doc_id"] % 4 for r in found) > 0.6 * len(rows)
    for shard in range(6):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    odd = resharding.reshard(odd_docs, F.col("doc_id") % 4, 3, work_path(spark, "test_shards", fresh=True))
    assert Counter((r["doc_id"], r["text"]) for r in odd.collect()) == Counter(r[:2] for r in odd_rows)
    assert resharding.reshard(no_docs, F.lit(0), 3, work_path(spark, "test_shards", fresh=True)).count() == 0


def test_leaks_with_other_values(spark, odd_docs, odd_rows, no_docs):
    question = "A farmer called Alice has 12 baskets and every basket holds 3.5 kg of apples so how many does Alice carry"
    renamed = question.replace("Alice", "Bob").replace("12", "40").replace("3.5 kg", "7 pounds")
    mixed = question.replace("Alice", "Bob", 1)
    items = spark.createDataFrame([(1, question), (2, "too short to tell"), (3, None), (None, prose(80, 30))], "item_id bigint, text string")
    rows = [(1, f"{prose(81, 50)}. {question}? {prose(82, 9)}"), (2, f"{prose(83, 50)} {renamed}"), (3, mixed), (4, prose(84, 90)), (5, f"{renamed}\n{question}"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["same_values"] for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1): True, (2, 1): False, (5, 1): True}
    assert {r["doc_id"] for r in decontamination.drop_leaking(docs, items).collect()} == {3, 4, 6}
    kept = decontamination.drop_leaking(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == len(odd_rows)
    assert decontamination.benchmark_leaks(no_docs, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_common_phrasing_with_other_values_is_no_leak(spark):
    phrase = "was born on 12 May 1950 in the city of"
    items = spark.createDataFrame([(1, f"{prose(90, 20)} {phrase} {prose(91, 20)}")], "item_id bigint, text string")
    rows = [(1, f"{prose(92, 30)} {phrase.replace('12 May 1950', '3 June 1871')} {prose(93, 30)}"), (2, f"{prose(94, 30)} {phrase} {prose(95, 30)}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r["doc_id"] for r in decontamination.drop_leaking(docs, items).collect()] == [1]


def test_leaks_with_any_numbers_and_copies_of_any_kind(spark):
    shop = "a shop sells 3 boxes with 3 pens for 1.20 each and 1.50 more for 12 bags or 5 cups so what is the sum"
    other = shop.replace("3 boxes with 3", "4 boxes with 6").replace("1.20", "2.10").replace("1.50", "3.40").replace("12", "8").replace("5 cups", "8 cups")
    table, loud, short = "add 1 2 3 4 5 6 7 8 9 and 10 11 12 13", "WHICH OF THE FOUR RIVERS RUNS THROUGH MOST TOWNS", "Who wrote the blue letter?"
    items = spark.createDataFrame(list(enumerate([shop, table, loud, short, "yes"])), "item_id bigint, text string")
    inside = [f"{prose(100 + i, 30)} {t} {prose(110 + i, 30)}" for i, t in enumerate([other, table, loud, short, "yes", table.replace("5", "6")])]
    docs = spark.createDataFrame(list(enumerate(inside)), "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["same_values"] for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(0, 0): False, (1, 1): True, (2, 2): True, (3, 3): True, (4, 4): True}
    assert {r["doc_id"] for r in decontamination.drop_leaking(docs, items).collect()} == {4, 5}


def test_leaks_with_longer_names_and_in_scripts_without_spaces(spark):
    question = "yesterday Alice bought some bread and then went to the old market where Alice met a friend of hers"
    items = spark.createDataFrame([(1, question), (2, "小明有三个苹果,他吃了一个,还剩几个?")], "item_id bigint, text string")
    rows = [(1, question.replace("Alice", "Mary Ann")), (2, "今天我们做题。小明有三个苹果,他吃了一个,还剩几个?请回答。"), (3, "今天天气很好,我们去公园散步。")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found} == {(1, 1, False), (2, 2, True)}


def test_short_items_count_only_where_they_are_rare(spark):
    """A made-up question of three words, a phrase that many texts hold, and a single word."""
    items = spark.createDataFrame([(1, "Name the capital"), (2, "as you know"), (3, "yes")], "item_id bigint, text string")
    texts = ["Name the capital", "yes", "Then name the capital, quickly.", *[f"Well, as you know, {prose(i, 9)}" for i in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in decontamination.drop_leaking(docs, items).collect()) == [1, *range(3, 23)]

"""Tables without rows, and texts that are unusual as a whole."""

import os

import numpy as np
from tokenizers import Tokenizer

from carepath.llm import html_text, language, packing, quality

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_language_without_labelled_rows(spark, docs):
    for labelled in (docs.limit(0), docs.withColumn("lang", language.F.lit(None).cast("string"))):
        filters = language.fit_filters(labelled)
        found = language.identified(docs, filters).collect()
        assert len(found) == docs.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert language.identified(docs.limit(0), language.fit_filters(docs)).count() == 0


def test_a_million_blanks_are_packed_like_any_text(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_000_001, "x \t" * 10]
    exact = Tokenizer.from_file(TOKENIZER)
    for text in texts:
        assert np.array_equal(packing.token_ids(text, TOKENIZER), exact.encode(text, add_special_tokens=False).ids)
    rows = packing.packed(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), TOKENIZER).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert quality.judged(none).count() == 0 and packing.packed(none, TOKENIZER).count() == 0
    assert html_text.extracted(none, "text").count() == 0


LONG = "A long paragraph of the article, with commas, and with words enough to count as text. " * 3


def test_articles_are_kept_whole():
    page = f"""<body><header><p>Site name</p></header><nav class="menu"><a href="/">Home</a></nav><main>
      <article><div><header><h1>Title</h1></header></div><p>{LONG}</p>
        <div class="share-price"><p>The share price fell.</p></div><p class="alert-level">Level three.</p>
        <div class="share-buttons"><span>Share this</span></div><div id="ad-slot-1">Buy now</div><section class="comment-list"><p>First!</p></section></article>
      </main><footer>Imprint</footer></body>"""
    assert html_text.main_text(page).split("\n") == ["Title", LONG.strip(), "The share price fell.", "Level three."]


def test_articles_beside_each_other():
    teaser = "<article><a href='/x'>Read more about something else</a></article>"
    page = f"<body><div><article><p>{LONG}</p></article><article><p>A second, short one.</p></article>{teaser}</div></body>"
    assert html_text.main_text(page).split("\n") == [LONG.strip(), "A second, short one."]


def test_unmatched_end_tags_take_linear_time():
    page = "<article><p>x</p>" + "<div>" * 50_000 + "</table>" * 50_000 + "end"
    assert html_text.main_text(page).split("\n") == ["x", "end"]

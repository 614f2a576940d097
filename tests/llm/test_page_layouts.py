"""Articles on page layouts that the training pages don't have, written for this test."""

import os

import pyarrow.parquet as pq
import pytest

from equilens.llm import html_text

LONG = "Some words of the story are told here in a normal sentence that goes on for a while and ends."
NAV = "<html><body><nav><a href=/>Home</a></nav>"
LAYOUTS = {
    "list": (f"{NAV}<article><h1>Head</h1><p>{LONG}</p><ul><li>first thing</li><li>second thing</li></ul></article><footer>c</footer>", ["Head", LONG, "first thing", "second thing"]),
    "table": (f"{NAV}<article><h1>Head</h1><p>{LONG}</p><table><tr><td>cell</td><td>12</td></tr></table></article><footer>c</footer>", ["Head", LONG, "cell", "12"]),
    "no article element": (f"<html><body><div class='menu'><a href=/>Home</a></div><div class='content'><h1>Head</h1><p>{LONG}</p></div>", ["Head", LONG]),
    "unrelated attributes": (f"{NAV}<article data-id='comment' title='x id=nav'><h1>Head</h1><p>{LONG}</p></article>", ["Head", LONG]),
    "comments inside": (f"{NAV}<article><h1>Head</h1><p>{LONG}</p><section class='comments'><h2>Comments</h2><div class='comment'><p>Great story, I liked it</p></div></section></article>", ["Head", LONG]),
    "sidebar": (f"<html><body><header><a href=/>Home</a></header><main><h1>Head</h1><p>Short.</p><p>{LONG}</p></main><div class=sidebar><p>{LONG}</p></div>", ["Head", "Short.", LONG]),
}


@pytest.fixture(scope="module")
def labeller(data_root):
    pages = pq.read_table(os.path.join(data_root, "sf0.1", "pages.parquet")).column("html").to_pylist()
    return html_text.fit([html_text.blocks(page) for page in pages[:400] if page])


@pytest.mark.parametrize("name", LAYOUTS)
def test_only_the_article_is_kept(labeller, name):
    page, want = LAYOUTS[name]
    found = html_text.blocks(page)
    assert [text for (_, text, _), score in zip(found, labeller.scores([found])[0]) if score > 0] == want


def test_no_pages_give_no_texts(spark):
    pages = spark.createDataFrame([], "page_id bigint, html string, text string")
    assert html_text.extract_text(pages, html_text.train_block_labeller(pages)).count() == 0

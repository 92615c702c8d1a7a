"""Main text of pages in layouts that the training pages do not have. All page texts are made up for the test."""

import pytest

from bourse.llm.html import read_page
from bourse.llm.main_text import extract_main_text

LONG = "This sentence is part of the story and long enough to count as prose, with a few more words in it."
MENU = "<ul class=menu><li><a href=/>Home</a><li><a href=/about>About us</a></ul>"
LAYOUTS = {
    "paragraphs in plain blocks": (f"{MENU}<div>{LONG}</div><div>{LONG}</div><div class=footer>Imprint</div>", [LONG, LONG]),
    "nested plain blocks": (f"<div id=page><div><h1>Title</h1><div>{LONG}</div><div>{LONG}</div></div></div>", ["Title", LONG, LONG]),
    "table": (
        f"<article><h1>Title</h1><p>{LONG}</p><table><tbody><tr><th>Year</th><th>Sum</th></tr><tr><td>1999</td><td>12</td></tr>"
        "</tbody></table></article>", ["Title", LONG, "Year", "Sum", "1999", "12"],
    ),
    "definition list": (f"<main><h1>Terms</h1><dl><dt>Bread<dd>{LONG}<dt>Milk<dd>White.</dl></main>", ["Terms", "Bread", LONG, "Milk", "White."]),
    "caption": (f"<article><p>{LONG}</p><figure><img src=a><figcaption>A cat</figcaption></figure></article>", [LONG, "A cat"]),
    "short article before comments": (
        f"<article><p>It rained today.</p></article><div class=comments><h3>2 comments</h3><p>First!</p><p>{LONG}</p></div>",
        ["It rained today."],
    ),
    "comments inside the article": (
        f"<article><p>{LONG}</p><p>{LONG}</p><section class=comments><h3>Comments</h3><div><p>{LONG}</p></div></section></article>",
        [LONG, LONG],
    ),
    "form inside the article": (f"<article><p>{LONG}</p><form><label>Mail</label><button>Go</button></form><p>{LONG}</p></article>", [LONG] * 2),
    "script tag with a slash": (f"<article><script src='x.js'/>var a = 1;</script><p>{LONG}</p></article>", [LONG]),
    "long article": ("<article>" + f"<p>{LONG}</p>" * 300 + "</article>", [LONG] * 300),
}


def test_main_text_of_unseen_layouts(spark):
    pages = [(i, f"<html><body>{body}</body></html>") for i, (body, _) in enumerate(LAYOUTS.values())]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()
    got = {list(LAYOUTS)[r.page_id]: r.text.split("\n") for r in found}
    assert got == {name: blocks for name, (_, blocks) in LAYOUTS.items()}


@pytest.mark.parametrize("html, text", [
    ("<script src=a />x</script>y", ["y"]), ("<svg width=1 />y", ["y"]), ("<svg><text>x</text></svg>y", ["y"]),
    ("a &amp; b&nbsp;c", ["a & b c"]), ("<p>a<p>b", ["a", "b"]), ("", []),
])
def test_pieces_of_text(html, text):
    assert read_page(html)[1] == text

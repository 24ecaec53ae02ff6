"""Main text of small pages made up for the tests."""

import pytest

from quire.llm.html_text import extract_text, main_text, text_between_surge_and_dive

LONG = "A sentence of the article that goes on for quite a while, as articles do. " * 2
SURROUND = ("<html><head><title>T</title><style>p > a</style><script>var a='</p><p>no';</script></head><body>"
            "<header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class='cookie-notice'>We use cookies</div>{}"
            "<aside>Side</aside><section id=comments><p>First!</p></section><form><label>Mail</label></form><footer>&copy; Us</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain", "plain"), ("<div class=ad>Buy</div>", ""),
    (SURROUND.format("<article><h1>Title</h1><p>a<b>b</b>\n c&amp;d</p><div class='ad'>x</div><aside>y</aside><form>z</form><p>Sh.</p></article>"), "Title ab c&d Sh."),
    (SURROUND.format("<main><article><p>One<p>Two<br>Three</article><div class=share>Share</div></main>"), "One Two Three"),
    (SURROUND.format(f"<div><h1>Title</h1><p>Short.</p><p>{LONG}</p><!-- <p>gone</p> --><p>End.</p></div>"), f"Title Short. {LONG}End."),
    (f"<div><p>{LONG}</p><p>End.</p></div><div><ul><li>Privacy</li><li>Terms</li></ul></div>", f"{LONG}End."),
    (f"<main><div><p>{LONG}</p><p>End.</p></div><div><ul><li>Tell a friend</li></ul></div></main>", f"{LONG}End."),
    (f"<div><p>{LONG}</p></div><nav><ul><li>a</li><li>b</li></ul></nav><p>All rights reserved</p>", LONG.strip()),
    (f"<div><section><p>{LONG}</p></section><section><h2>Next</h2><p>{LONG}</p></section></div>", f"{LONG}Next {LONG}".strip()),
    ("<div>" + "".join(f"<p>{c * 20}</p>" for c in "abc") + "".join(f"<p>{c * 25}</p>" for c in "def") + "</div>",
     " ".join([c * 20 for c in "abc"] + [c * 25 for c in "def"])),
    (f"<div><p>One.</p><p>Two.</p><p>Three.</p><p>Four.</p><p>{LONG}</p></div>", f"One. Two. Three. Four. {LONG}".strip()),
    ("<article><h2 id='related-work'>Related work</h2><section id='social-effects'><p>a</p></section><div id='navigation-in-birds'>b</div>"
     "<section id=comments>c</section><div class='share-buttons'>x</div><div class='ad ad-300x250'>y</div></article>", "Related work a b c"),
    (f"<div><h2 id='related-work'>Related work</h2><section id='social-effects'><p>{LONG}</p></section></div>", f"Related work {LONG}".strip()),
    ("<article><p>cut off in the mid", "cut off in the mid"), ("<article>x" + "<p>w" * 20000, "x" + " w" * 20000),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_run_of_lines_with_most_text():
    assert text_between_surge_and_dive([5, 0, 0, 0, 90, 3, 0, 70, 0, 0, 0, 9]) == [(4, 8)]
    assert text_between_surge_and_dive([]) == []


def test_table(spark):
    rows = [(1, "u", "<p>é😀</p>", "x"), (1, "u", "<p>é😀</p>", "x"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", "é😀", 2)] * 2 + [(2, None, "", 0)]
    assert extract_text(pages.limit(0)).count() == 0

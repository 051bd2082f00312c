"""The main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import pytest

from notesift.llm import page_text

PAGES = "page_id long, url string, html string, text string, host string"


def extracted(spark, pages: list[tuple]) -> list[tuple]:
    rows = page_text.extract_text(spark.createDataFrame([(*p, "x", "y") for p in pages], PAGES)).collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    return sorted(((r.page_id, r.text) for r in rows), key=str)


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), (" \n ", ""), ("no markup &amp; no tags", "no markup & no tags"),
    ("<body><nav>Menu</nav><article><h1>A title</h1><p>One<br>two&nbsp;three <b>fo</b>ur<p>five</article><footer>(c)</footer>",
     "A title\nOne two three four\nfive"),
    ("<article><header>Title</header><p>Text<script>var t='</p>';</script> on</p><!-- <p>gone</p> --><form>Mail</form></article>",
     "Title\nText on"),
    ("<header>Site</header><div class='cookie-notice'>We use cookies</div><main><p>Text</p><aside>More</aside></main>", "Text"),
    ("<article><p>Text</p><section id=comments><article><p>First!</p></article></section><p>end</p></article>", "Text\nend"),
    ("<div class=has-sidebar><p>Left</p><div class=sidebar>side</div><p class=ad>Buy<p>right</div>", "Left\nright"),
    ("<article>a < b &lt;p&gt; &#233; &#xD800; &unknown; 1 &amp;amp; 2<p>x > y</article", "a < b <p> é � &unknown; 1 &amp; 2\nx > y</article"),
    ("<p title=\"a > b\">in</p><p title='it>out</p>", "in\nout"),
    ("<article><p>one</article><script>never closed <p>two", "one"),
])
def test_one_page(spark, html, text):
    assert extracted(spark, [(1, "https://a.example/1", html)]) == [(1, text)]


def test_texts_and_menus_of_the_template_are_left_out(spark):
    def page(i: int) -> str:
        links = "".join(f"<a href=/{k}>topic {k * i}</a> " for k in range(5))
        return f"<body><div>{links}</div><div class=x><p>Written by our staff</p><p>Story {i} about {i * 7}</p><p>It ends {i % 3}.</p></div></body>"

    pages = [(i, f"https://b.example/{i}?q", page(i)) for i in range(30)]
    assert extracted(spark, pages) == sorted(((i, f"Story {i} about {i * 7}\nIt ends {i % 3}.") for i in range(30)), key=str)


def test_copies_of_a_page_keep_their_text(spark):
    html = "<div><p>The same long story on every page of the site.</p><p>Its second part.</p><p>{}</p></div>"
    pages = [(i, None, html.format(i)) for i in range(40)] + [(None, "c", html.format(1))] * 2
    found = extracted(spark, pages)
    assert len(found) == 42
    assert all(t.startswith("The same long story on every page of the site.\nIts second part.\n") for _, t in found)


def test_very_long_and_deep_pages_and_empty_tables(spark):
    words = "word " * 200_000
    deep = "<div>" * 5_000 + "<p>deep</p>" + "</div>" * 4_000
    quotes = "<a title=\"x>y" * 5_000
    assert extracted(spark, [(1, "d", f"<article>{words}</article>"), (2, "d", deep)]) == [(1, words.strip()), (2, "deep")]
    assert len(extracted(spark, [(3, "d", quotes)])) == 1
    assert extracted(spark, []) == []

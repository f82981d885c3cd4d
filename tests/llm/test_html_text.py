"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterdock.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_prose,
    table,
    with_duplicates_and_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, html string"
FRAGMENTS = "< > </ <! <![ <? <p> </p> <li> <td> <a\thref> <svg> </div> <div> &# & x . \n".split(
    " "
)
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{short}</p></header><nav>{menu}</nav>
        <div class="cookieNotice"><p>{short}</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{long}</div>{second}
        <footer>{short}</footer></article><section id="comments"><h2>Replies</h2>{replies}</section></main>
        <aside><p>{long}</p></aside><form><p>{short}<input name=q><button>Go</button></form><footer>{short}</footer>""",
    "meaningless classes": """<div class="q"><div class="k">{menu}</div></div><div class="z">{short}</div>
        <div class="w"><div class="m"><h1>{title}</h1>{first}{second}</div><div class="s"><h3>More</h3>{teasers}</div>
        <div class="c">{replies}</div></div><div class="f"><p>{long}</p></div>""",
    "title apart": """<div id="top">{menu}</div><div id="page" class="has-sidebar"><h1>{title}</h1>
        <div class="meta">By A</div><div class="body">{first}{second}</div></div><div id="right">{teasers}</div>""",
    "blog": """<div class="site-header"><p>{short}</div><div class="post"><div class="entry-header"><h1>{title}</h1>
        </div><div class="entry-content">{first}{second}</div></div><div class="box"><p>{long}</div>""",
    "sections": """{menu}<article><h1>{title}</h1><section>{first}</section><section>{second}</section></article>
        <div><article><h2><a href="/next">{short}</a></h2></article></div><div>{replies}{replies}</div>""",
    "table": """<table><tr><td class="l">{menu}<td class="m"><h1>{title}</h1>{first}{second}<td class="r">{teasers}
        <tr><td colspan=3>{short}</table>""",
    "form around all": """<form><div class="menu">{menu}</div><div><h1>{title}</h1>{first}{second}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(4))
def test_extracts_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)

    def generate_line(n_words):
        return " ".join(generate_prose(rng, n_words).split())

    blocks = [generate_line(n_words) for n_words in (6, 70, 2, 4, 5, 3, 90, 20, 40)]
    html = LAYOUTS[layout].format(
        title=blocks[0],
        first="<p class=lead>{}<p><b>{}<br><h2>{}</h2><ul><li>{}<li>{}</ul>".format(
            *blocks[1:6]
        ),
        second="<p>{}</p><blockquote><p>{}</p></blockquote><p>{}</p>".format(
            *blocks[6:]
        ),
        menu="<ul>"
        + "".join(f'<li><a href="/{n}">{generate_line(2)}</a>' for n in range(8))
        + "</ul>",
        teasers="".join(
            f'<div><a href="/{n}">{generate_line(12)}</a></div>' for n in range(6)
        ),
        replies="".join(
            f"<div><b>{generate_line(1)}</b><p>{generate_line(25)}</p></div>"
            for _ in range(5)
        ),
        short=generate_line(14),
        long=generate_line(150),
    )
    assert main_text(
        f"<!DOCTYPE html><html><head><title>T</title></head><body>{html}"
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; &#233;&#x1F600;\n\t b&copy; </p>", "a &lt; é😀 b©"),
        (
            "<p>un<b>break</b>able, <a href=x>linked</a> words.</p>",
            "unbreakable, linked words.",
        ),
        (
            '<p>a<script>var t="</p>";</script> b<style>p{}</style><!-- <p>c --> d</p>',
            "a b d",
        ),
        ("<div>one<br>line.<br> <br>Next.</div>", "one line.\nNext."),
        (
            "<p>shown<span hidden>no</span>.<p style='display: none'>no</p><p>Too.",
            "shown.\nToo.",
        ),
        (
            "<div class=a><p>Same, same.</div><div class=b><p>Also, same.</div>",
            "Same, same.\nAlso, same.",
        ),
        (
            "<p>Prices, by size.</p><table><tr><th>S<td>1<tr><th>L<td>2</table>",
            "Prices, by size.\nS\n1\nL\n2",
        ),
        ("<nav>Home</nav><div class=ad>Buy, now.</div><footer>Bye.</footer>", ""),
        (
            "<body hidden><article><p>Mine.</p><article><p>Yours, yours.</p></article></article>",
            "Mine.",
        ),
        ("just text < 3", "just text < 3"),
    ],
)
def test_extracts_text_blocks(html, text):
    assert main_text(html) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_pages(spark):
    pages = [None, "", "<div>" * 20_000 + "Deep.", "<p>Many, many 😀.</p>" * 30_000]
    expected = ["", "", "Deep.", "\n".join(["Many, many 😀."] * 30_000)]
    rows = collect_sorted_by_id(
        extract_main_text(
            with_duplicates_and_conflicting_columns(
                table(spark, list(enumerate(pages)), PAGE_SCHEMA), "text"
            )
        ),
        "page_id",
    )
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in expected for _ in range(2)
    ]
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []

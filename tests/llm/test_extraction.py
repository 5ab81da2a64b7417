"""Tests for main-text extraction on synthetic pages, with and without semantic markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.extraction import extract_main_text, main_text
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.rows import values


def generate_sentence(seed: object, num_words: int) -> str:
    return " ".join(generate_text(seed, num_words).split())


def wrap_in_tags(texts: list[str], tag: str = "p") -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


BODY = [
    generate_sentence(seed, num_words) for seed, num_words in enumerate([70, 2, 45, 90])
]
ARTICLE = f"<h1>Title</h1>{wrap_in_tags(BODY)}"
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_sentence(seed, 3)}</a>' for seed in range(12)
    )
    + "</ul>"
)
NOTE, ADVERT, LEGAL = (
    generate_sentence(seed, 20) for seed in ("note", "advert", "legal")
)
COMMENTS = [
    f"<p>reader {seed}</p><p>{generate_sentence(seed, 40)}</p>"
    for seed in range(10, 22)
]
COMMENTS_WITH_AUTHORS = wrap_in_tags(
    [f"<b>reader {seed}</b><p>{generate_sentence(seed, 80)}</p>" for seed in range(9)],
    'div class="k9"',
)
TEASERS = wrap_in_tags(
    [
        f'<h3><a href="/">More</a></h3><p>{generate_sentence(seed, 40)}</p>'
        for seed in range(4)
    ],
    "article",
)
HTML_FRAGMENTS = "<p> </p> <td> <table> </div> <div> <h1> <nav> <article> <a href=x> <svg> <li> a, \n < &".split(
    " "
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOTE}</p></header><nav>{MENU}</nav><main><article>{ARTICLE}
        <aside>{ADVERT}</aside><footer>{NOTE}</footer></article><section id="comments">{wrap_in_tags(COMMENTS, "article")}
        </section><form><p>{NOTE}</p><textarea>a <b></textarea></form></main><footer><p>{LEGAL}</p></footer>""",
    "class names": f"""<div class="page has-sidebar"><div class="cookieNotice"><p>{NOTE}</p></div><div class="post">
        {ARTICLE}<div class="ad-slot"><p>{ADVERT}</p></div></div>
        <div id="sidebar"><p>{generate_sentence(5, 900)}</p></div></div>""",
    "meaningless names": f"""<div class="c1">{MENU}</div><div class="c2">{NOTE}</div><div class="c3"><div class="c4">
        {ARTICLE}<div class="c5">{ADVERT}</div>{MENU}</div><div class="c6">{wrap_in_tags(COMMENTS, 'div class="c7"')}</div>
        </div><p>{LEGAL}</p>""",
    "no names": f"""<div>{MENU}</div><div><div>{ARTICLE}</div><div><h3>More</h3><p>{ADVERT}</p></div></div>
        <div>{wrap_in_tags(COMMENTS, "div")}</div><div>{LEGAL}</div>""",
    "table": f"<table><tr><td>{MENU}<p>{ADVERT}<td>{ARTICLE}</table><center>{LEGAL}</center>",
    "table with bare cells": f"<table><tr><td>{NOTE}<tr><td>{MENU}<td>{ARTICLE}<td>{ADVERT}<tr><td>{LEGAL}</table>",
    "one big form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{LEGAL}</footer></form>",
    "title in a header": f"<article><header><h1>Title</h1><p>By someone</p></header>{wrap_in_tags(BODY)}</article>",
    "line breaks": f"<div>{MENU}</div><div><h1>Title</h1>{'<br><br>'.join(BODY)}</div><div>{LEGAL}</div>",
    "wrapped paragraphs": f"<div><h1>Title</h1>{wrap_in_tags([f'<p>{text}</p>' for text in BODY], 'div')}</div>{MENU}",
    "box in the article": f'<article>{ARTICLE}<div class="x7">{ADVERT}</div></article>',
    "comments in the article": f"<article>{ARTICLE}<div>{wrap_in_tags(COMMENTS, 'article')}</div></article>",
    "unnamed comments in the article": f"<article>{ARTICLE}<section><h3>9 so far</h3>{COMMENTS_WITH_AUTHORS}</section></article>",
    "comments beside the body": f"<div><h1>Title</h1><div>{wrap_in_tags(BODY)}</div><div>{COMMENTS_WITH_AUTHORS}</div></div>",
    "teasers as articles": f"<div>{ARTICLE}</div><div>{TEASERS}</div>",
    "misleading wrapper": f"""<header><h1>Site</h1></header><div class="layout-sidebar"><div>{ARTICLE}</div>
        <div class="sidebar"><p>{generate_sentence(5, 900)}</p></div></div>""",
    "page named for its header": f'<div class="fixed-header">{MENU}<div>{ARTICLE}</div><p>{LEGAL}</div>',
    "misleading article": f'<article class="comments-open">{ARTICLE}</article><div class="comments">{COMMENTS_WITH_AUTHORS}</div>',
    "form without a headline": f"<form>{MENU}<div><h2>Title</h2>{wrap_in_tags(BODY)}</div><footer>{LEGAL}</footer>",
    "subheading as title": f"""<div><h1><a href="/">Site</a></h1><p>{NOTE}</p></div><div><h2>Title</h2>
        {wrap_in_tags(BODY)}</div><div><p>{generate_sentence(5, 120)}</p></div>""",
    "subheading in a header": f"<article><header><h2>Title</h2></header>{wrap_in_tags(BODY)}</article>",
    "title in the main header": f"<main><header><h1>Title</h1><p>By someone</p></header>{wrap_in_tags(BODY)}</main>",
    "title in a box": f"<div><div><h1>Title</h1></div><div>{wrap_in_tags(BODY)}</div></div><p>{LEGAL}</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n") == ["Title", *BODY]


@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_short_blocks_within_article(container):
    short_blocks = """<h2 id="related-work">Part</h2><ul><li>one<li>two</ul><blockquote><p>said</blockquote>
        <table><tr class="header"><th>k<td>v</table><pre>x  y"""
    page = f"<div>{NOTE}</div><{container}>{ARTICLE}{short_blocks}</{container}>"
    assert main_text(page).split("\n") == [
        "Title",
        *BODY,
        "Part",
        "one",
        "two",
        "said",
        "k",
        "v",
        "x y",
    ]


@pytest.mark.parametrize(
    "opening", ["<h2>Part</h2>", "<b>Why?</b>", "<p>It began.</p>"]
)
def test_article_sections_are_not_classified_as_comments(opening):
    sections = wrap_in_tags([f"{opening}<p>{text}</p>" for text in BODY], "section")
    assert (
        main_text(f"<article>{ARTICLE}{sections}</article>").split("\n")[6::2] == BODY
    )


def test_keeps_posts_when_page_has_no_article():
    assert all(
        generate_sentence(seed, 80)
        in main_text(f"{MENU}<div>{COMMENTS_WITH_AUTHORS}</div>")
        for seed in range(9)
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&lt;i&gt; &#x1F600;&#233;\n\t c",
            "a &amp; b <i> 😀é c",
        ),
        (
            "<p>un<b>brok</b>en <a href='>'>link</a> and more of the text</p>",
            "unbroken link and more of the text",
        ),
        (
            '<script>var t="</p>";</script><!-- <p>no</p> --><P>1 < 2<SCRIPT>never closed',
            "1 < 2",
        ),
        ("<p><b>left open<br><p>next</i></div>", "left open\nnext"),
        (
            "<p>a<span hidden>x</span><button>Go</button><svg><text>y</text></svg><p style='display: none'>z",
            "a",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        ("no markup at all", "no markup at all"),
        (
            f'<div class="ad">{ADVERT}</div><article><h1>A.</h1><p>A.</article><footer>{LEGAL}',
            "A.\nA.",
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{LEGAL}</footer>", ""),
        (
            f'<div class="header"><h1>Site</h1><p>{NOTE}</div><aside><h2>More</h2><p>{ADVERT}</aside>',
            "",
        ),
        (f"<nav>{MENU}</nav><aside><h2>More</h2><p>{ADVERT}</aside>", ""),
    ],
    ids=range(12),
)
def test_parses_html_like_a_browser(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a b='", "<!--", "</p>", "<b>x", "<li><ul>", "<p>word, word.", "<", "&"],
)
def test_parses_pathological_html_within_time_limit(piece):
    start_time = time.process_time()
    main_text(piece * 30_000 + "end")
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_handles_null_empty_duplicate_and_large_pages(spark):
    rows = [(0, None), (1, ""), (2, ARTICLE), (2, ARTICLE), (None, "<p>word." * 50_000)]
    pages_df = table(spark, rows, "page_id long, html string")
    result_df = extract_main_text(add_conflicting_columns(pages_df))
    article_text = "\n".join(["Title", *BODY])
    expected = [
        (None, "\n".join(["word."] * 50_000)),
        (0, ""),
        (1, ""),
        (2, article_text),
        (2, article_text),
    ]
    assert values(result_df, "page_id", "text") == expected
    assert_extra_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0

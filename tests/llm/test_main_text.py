"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re

import pytest

from larder.llm.main_text import extract_main_text, main_text, page_main_texts
from tests.llm.support import read_stored_rows, table
from tests.support import assert_same_rows, collect_sorted_tuples

FIRST_PARAGRAPH = (
    "The ferry leaves at dawn, and it is the only way to reach the island in winter. "
    * 3
)
FIRST_PARAGRAPH, SECOND = (
    FIRST_PARAGRAPH.strip(),
    FIRST_PARAGRAPH.replace("ferry", "plane").strip(),
)
ADVERT_PARAGRAPH = FIRST_PARAGRAPH.replace("ferry", "advert")
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
BODY_HTML = f"<h1>Crossing</h1><p>{FIRST_PARAGRAPH}<p>Or not.<h2>By air</h2><p>{SECOND}<p>The end."
EXPECTED_TEXT = (
    f"Crossing\n\n{FIRST_PARAGRAPH}\n\nOr not.\n\nBy air\n\n{SECOND}\n\nThe end."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article><footer>{ADVERT_PARAGRAPH}</footer>",
        f"<div>Daily Isle</div>{MENU_HTML}<div>{BODY_HTML}</div><div>Since 1901</div>{MENU_HTML}<p>Imprint",
        f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{'tickets cheap hotel deals ' * 12}</table>",
        f'<div id="cookieNotice">{ADVERT_PARAGRAPH}</div><div>{BODY_HTML}</div><div class="side-bar">{ADVERT_PARAGRAPH}</div>',
        f'<main><article>{BODY_HTML}<ol class="comments"><li><article>{ADVERT_PARAGRAPH}</article></ol></article>',
        f'<form><div class="sidebar-left"><div>{BODY_HTML}</div></div></form><form><p>{ADVERT_PARAGRAPH}</form>',
        f'<article>{BODY_HTML}<h3>See also</h3>{MENU_HTML}</article><div>{ADVERT_PARAGRAPH}</div><a href="cut',
        f'<div>{BODY_HTML.replace("<h2>", f"<div class=ad>{ADVERT_PARAGRAPH}</div><h2>")}</div><article>Teaser',
        f"<div><p>{ADVERT_PARAGRAPH}</div><div>{BODY_HTML}</div><div><div><p>{ADVERT_PARAGRAPH}</div><div><p>{ADVERT_PARAGRAPH}</div>",
        f"{BODY_HTML}<h3>2 Comments</h3><p>{ADVERT_PARAGRAPH}<p>{ADVERT_PARAGRAPH}",
        f"<article>{BODY_HTML}</article><article><h2>Teaser</h2><p>{ADVERT_PARAGRAPH}</article>",
        f'<p>Daily Isle{BODY_HTML.replace("</h1>", "</h1><div class=entry-content>")}</div><p>{ADVERT_PARAGRAPH}',
        f'<title>T</title><script>x="</p>"</script><![odd]><div>{BODY_HTML}<!-- c --><p hidden>{ADVERT_PARAGRAPH}',
        f"<nav>{MENU_HTML}<article>{BODY_HTML}</article><footer>{ADVERT_PARAGRAPH}</footer>",
        f"<header><p>Daily Isle<main>{BODY_HTML}</main><footer>{ADVERT_PARAGRAPH}</footer>",
        f"{MENU_HTML}<div><div>{BODY_HTML.replace('<h2>', '</div><div><h2>')}</div></div><p>Since 1901",
        f"{MENU_HTML}<div><header>{BODY_HTML.replace('</h1>', '</h1></header>')}</div><p>Since 1901",
        f"<div><h1><a href=/>Isle</a></h1></div>{MENU_HTML}<div>{BODY_HTML}</div><div><p>{ADVERT_PARAGRAPH}</div>",
        f"<article>{BODY_HTML}</article><article>{f'<p>{ADVERT_PARAGRAPH}' * 4}</article>",
        f"<article>{BODY_HTML}<section><article>{ADVERT_PARAGRAPH}</article><article>{ADVERT_PARAGRAPH}</article></section>",
        f"<main>{BODY_HTML}<section><h2>Comments</h2><div><p>{ADVERT_PARAGRAPH}</div></section></main>",
        f"<article>{BODY_HTML.replace('<h2>', '<div>Advertisement</div><h2>')}</article>",
        f"<article>{BODY_HTML.replace('<h2>', f'<div><p>Sponsored<p>{ADVERT_PARAGRAPH}</div><h2>')}</article>",
        f"<article>{BODY_HTML}<div aria-label=Advertisement>{ADVERT_PARAGRAPH}</div><div itemprop=comment>{ADVERT_PARAGRAPH}",
        f"<div aria-hidden=true><article>{BODY_HTML}<p aria-hidden=true>{ADVERT_PARAGRAPH}</article></div>",
        f"{BODY_HTML}<p>© The Daily Isle. All of the rights are held by the publisher and the authors.",
    ],
)
def test_extracts_main_text_across_layouts(page):
    assert main_text(page) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "mark", ["class=article-body", "id=storyText", "itemprop=articleBody"]
)
@pytest.mark.parametrize("around", ["div", "main"])
def test_keeps_content_blocks_from_body_outside_article_element(mark, around):
    body = f"<p>{FIRST_PARAGRAPH}<p>Or not.<h2>By air</h2><p>{SECOND}{MENU_HTML}<p>{'cheap hotel deals ' * 15}"
    page = f"""<{around}><article><h1>T</h1><p>lead</p></article><div {mark}>{body}</div>
        <div><p>{ADVERT_PARAGRAPH}</div><article><div {mark}><p>{ADVERT_PARAGRAPH}</div></article></{around}>"""
    assert main_text(page).split("\n\n") == [
        "T",
        "lead",
        FIRST_PARAGRAPH,
        "Or not.",
        "By air",
        SECOND,
    ]


def test_keeps_non_prose_article_content_and_strips_markup():
    page = """<article><header><h1><a href="/">T</a></h1></header>
        <pre>x = 1;\n  <span class="comment">y = 2;</span></pre>
        <p> a<b>b</b> &amp;lt; &#233;&nbsp;c<br>d<br> <br>e</i><p>See <a href="/">this page</a>."""
    assert (
        main_text(page)
        == "T\n\nx = 1; y = 2;\n\nab &lt; \xe9 c d\n\ne\n\nSee this page."
    )


@pytest.mark.parametrize(
    "rest, blocks",
    [
        (
            f"<section><h2>Comments</h2><p>{FIRST_PARAGRAPH}</section>",
            ["Comments", FIRST_PARAGRAPH],
        ),
        (
            f"<div><h2>Comments</h2></div>{FIRST_PARAGRAPH}<h2>Loops</h2>x",
            ["Comments", FIRST_PARAGRAPH, "Loops", "x"],
        ),
        (
            f"<p>By a reader<article>{FIRST_PARAGRAPH}</article>",
            ["By a reader", FIRST_PARAGRAPH],
        ),
        (f"<div><p>Advertisement<p>{FIRST_PARAGRAPH}</div>", [FIRST_PARAGRAPH]),
        (
            "<h2>Advertisement</h2><p>© means copyright.",
            ["Advertisement", "© means copyright."],
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(rest, blocks):
    assert main_text(f"<article><h1>T</h1>{rest}</article>").split("\n\n") == [
        "T",
        *blocks,
    ]


def test_malformed_html_yields_whitespace_normalised_blocks():
    rng = random.Random(1)
    tags = "article main header nav form div section h1 h2 p li td a b br".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<a href=/>",
        "<p class=ad>",
    ]
    fragments += [FIRST_PARAGRAPH, "Comments", "Sponsored", "x", " "] * 3
    for _ in range(5000):
        text = main_text("".join(rng.choices(fragments, k=rng.randrange(30))))
        assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<": "",
        f"<nav>{MENU_HTML}</nav><footer>{ADVERT_PARAGRAPH}</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<!--><!-- odd end --!>{FIRST_PARAGRAPH}&#{'0' * 5000}65;&#{'9' * 5000};": f"{FIRST_PARAGRAPH}A\ufffd",
        "<div>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000: FIRST_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}\U0001f600"
        * 10_000: "\n\n".join([f"{FIRST_PARAGRAPH}\U0001f600"] * 10_000),
    }
    pages_df = table(spark, "pages", [(None, None, page) for page in cases] * 2)
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    expected = [(text, len(text), "extra") for text in cases.values()] * 2
    assert_same_rows(
        collect_sorted_tuples(extracted_df, "text", "n_chars", "fields"), expected
    )


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    article_rows = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_stored_rows(sample_dir, "pages")
    ]
    expected = [(*row, len(row[-1])) for row in article_rows]
    assert_same_rows(
        collect_sorted_tuples(page_main_texts(spark, sample_dir)), expected
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, "pages", [])).collect() == []

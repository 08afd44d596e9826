"""Tests for HTML text extraction. All pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries
from offblock.llm.html_text import extract_text, main_text
from offblock.plans.small_tables import literal_table
from tests.building import read_table
from tests.comparing import assert_same_rows, plan_of

FIRST_PARAGRAPH = "The harbour opened at dawn, and the boats, one by one, went out past the breakwater."
SECOND_PARAGRAPH = (
    "By noon the wind had turned, so most of them, laden or not, came back again."
)
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
NOISE = (
    "<p>" + "Buy more, pay less, tell your friends, and come back soon. " * 20 + "</p>"
)
LINKS = (
    "<ul>"
    + '<li><a href="/x">Another story, with a long title, that you may like</a></li>'
    * 9
    + "</ul>"
)

BOILERPLATE_HTML = [
    *(
        f"<{tag}>{NOISE}</{tag}>"
        for tag in "nav aside footer form script style noscript template button".split()
    ),
    *(
        f'<div class="{name}">{NOISE}</div>'
        for name in ["ad", "x cookie-notice", "leftSidebar", "comment_list"]
    ),
    *(
        f"<div {attribute}>{NOISE}</div>"
        for attribute in ["hidden", "role=navigation", "style='display: none'"]
    ),
    f"<section id=comments><article>{NOISE}</article><article>{NOISE}</article></section>",
    f"<!-- {NOISE} -->",
    f"<div>{LINKS}</div>",
]


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML, ids=lambda page: page[:24])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, tag):
    content = f"<p>{FIRST_PARAGRAPH}</p>{furniture}<p>{SECOND_PARAGRAPH}</p>"
    assert (
        main_text(
            f"<body><header>{NOISE}</header>{furniture}<{tag}>{content}</{tag}>{furniture}</body>"
        )
        == TOLD
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<div><div>{STORY * 3}</div><div>Seen 9 times</div><div>{STORY}</div><p>End.",
            f"{TOLD}\n" * 4 + "End.",
        ),
        (
            f"<div class=x>{STORY * 2}</div><div>{f'<div>{STORY}</div>' * 3}</div>",
            f"{TOLD}\n{TOLD}",
        ),
        (
            f"<div class=x>{STORY}</div><div class=y>Buy, buy, buy.</div><div class=x>Fin</div>",
            f"{TOLD}\nFin",
        ),
        (
            f"<div class='widget blog'><h1>Boats</h1>{STORY}<h2 id=discussion>Fin</h2></div>",
            f"Boats\n{TOLD}\nFin",
        ),
        (
            f"<article><a name=top><header><p>By Ann</p></header>{STORY}</body></html>{STORY}",
            f"{TOLD}\n{TOLD}",
        ),
        (f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved</table>", TOLD),
        (
            f"<article><header><h1>Boats</h1></header><section>{STORY}</section><section>Fin",
            f"Boats\n{TOLD}\nFin",
        ),
        (
            f"<body class=sidebar><form><div class='has-sidebar'><main>{STORY}</main></div></form>",
            TOLD,
        ),
        (
            "<article><p> a&amp;lt;b &#x263A;\n\t<i>c</i>d&nbsp;e <span class=ad>no</span>1 < 2",
            "a&lt;b ☺ cd e 1 < 2",
        ),
        (
            "<DIV>one<br>two<br> <br>three<hr>four<ul><li>five<li>six</ul></DIV>",
            "one two\nthree\nfour\nfive\nsix",
        ),
        (
            "<article><p><b>one<br><p>two</b></i></div><p title='a>b'>three<p>cut <a hre",
            "one\ntwo\nthree\ncut",
        ),
        (
            f"<article>{STORY}<p><a href=/x>A linked line</a></p><p>Ok.<p>Ok.",
            f"{TOLD}\nA linked line\nOk.\nOk.",
        ),
        (
            '<title>No</title><script>var t="</p><p>no";</script>plain text',
            "plain text",
        ),
        (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
        (LINKS, ""),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_across_layouts(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b><p>x",
        "<li><ul>",
        "</p>",
        "<a ",
        "<!--",
        '<a b="',
        "<a b='>\"=",
        "&#",
        "<",
    ],
)
def test_pathological_html_parses_in_linear_time(unit):
    start_time = time.process_time()
    main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


TAGS = "p div a b li ul td table span nav article form svg br script".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    "<span hidden>",
    "x, y",
    " ",
    "&#xD800;",
    "<!",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_lines(page):
    text = main_text(page)
    assert text.encode().decode() == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, STORY),
        (None, STORY),
        (3, STORY * 5000),
        (4, f"<p>&#{'9' * 5000};"),
    ]
    pages = literal_table(spark, rows, "page_id long, html string").selectExpr(
        "*", "'own' AS text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, TOLD),
        (None, TOLD),
        (3, "\n".join([TOLD] * 5000)),
        (4, "�"),
    ]
    assert_same_rows(extract_text(pages).select("page_id", "text"), expected)
    assert extract_text(pages.limit(0)).isEmpty()
    assert "Exchange" not in plan_of(extract_text(pages))


def test_query_matches_article_element_text(spark, small_dir):
    expected = []
    for page in read_table(small_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in article.split("<p>")
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, small_dir), expected)


def test_highlighted_code_keeps_comments_and_drops_ui_controls():
    page = """<article><p>Call <code>total()<span class="token comment"> # once</span></code> after loading.</p>
        <pre><button>Copy</button><span aria-hidden="true">1</span>n = 0 <span class="hljs-comment"># rows</span></pre>
        <p>That is all. <span class="comment-count">3 comments</span></p></article>"""
    assert (
        main_text(page)
        == "Call total() # once after loading.\nn = 0 # rows\nThat is all."
    )


def test_removes_user_comments_after_unclosed_code_tag():
    page = '<article><p>An opening, with a comma.</p><code>x<div class="comments"><p>First!</p></div></article>'
    assert main_text(page) == "An opening, with a comma.\nx"

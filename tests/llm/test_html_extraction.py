"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logscope.llm.html_extraction import composite_density, main_text
from logscope.llm.html_tree import HtmlTree
from logscope.llm.queries import page_texts
from tests.llm.corpora import collect_column_by_id, generate_text

TITLE = "A headline"
ONE = generate_text(1, 70)
TWO = generate_text(2, 50)
THREE = generate_text(3, 60)
ARTICLE = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
EXPECTED_TEXT = "\n\n".join([TITLE, ONE, TWO, THREE])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">Reader</a><p>{generate_text(n, 90)}</p></div>'
    for n in range(9, 15)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main>
        <article>{ARTICLE}</article>
        <section id="comments">{COMMENTS}</section></main><aside><p>{generate_text(4, 400)}</p></aside>
        <footer>{generate_text(5)}</footer>""",
    "named_divs": f"""<div class="cookie-notice">{generate_text(4, 300)}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}</div><div id="rightSidebar">{generate_text(5, 300)}</div></div>""",
    "unnamed_divs": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>More</h3>{LINKS}</div>
        </div><div>{generate_text(4, 14)} <a href="/legal">Legal</a></div>""",
    "unnamed_notice": f"<div>{generate_text(4, 40)}</div><div>{ARTICLE}</div><div>{generate_text(5, 45)}</div>",
    "unnamed_comments": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{COMMENTS}</div>",
    "titled_comments": f"<article>{ARTICLE}<div><h3>6 Comments</h3>{COMMENTS}</div></article>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Small print</table>",
    "page_in_a_form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "headline_apart": f"""<div>{LINKS}</div><div><div><h1>{TITLE}</h1></div>
        <div><p>{ONE}<p>{TWO}<p>{THREE}</div></div>""",
    "split_by_an_advert": f"""<div>{LINKS}</div><div><div class="part"><h1>{TITLE}</h1><p>{ONE}</p>
        <p>{TWO}</p></div><div><a href="/buy">Buy now</a></div>
        <div class="part"><p>{THREE}</p></div></div>""",
    "clutter_inside": f"""<article><header><h1>{TITLE}</h1></header><p>{ONE}</p>
        <div class="ad">{generate_text(4)}</div><p>{TWO}</p><div>{LINKS}</div><p hidden>{generate_text(5)}</p>
        <form><label>Mail</label></form><script>"</p>"</script><p>{THREE}</p></article>""",
    "teasers": f"<article>{ARTICLE}</article><article><p>{generate_text(4, 300)}</p></article>",
    "parts_of_any_class": f"""<div>{LINKS}</div><div class="a"><h1>{TITLE}</h1><div class="b">
        <p>{ONE}<p>{TWO}</div><div class="c">{THREE}</div></div>
        <div class="d">{generate_text(4, 20)}</div>""",
    "continued_below": f"""<div>{LINKS}</div><div class="a"><h1>{TITLE}</h1><p>{ONE}</div>
        <div><a href="/buy">Buy now</a></div><div class="b"><p>{TWO}<p>{THREE}</div>""",
    "line_breaks": f"""<table><tr><td>{LINKS}<td><b>{TITLE}</b><br><br>{ONE}<br><br>{TWO}<br><br>
        {THREE}<tr><td>{generate_text(4, 20)}</table>""",
    "own_header": f"""<div class="site-header">Site</div><div><div class="post-header">
        <h1>{TITLE}</h1></div><div class="post-body"><p>{ONE}<p>{TWO}<p>{THREE}</div></div>""",
    "wordy_masthead": f"""<header><h1>Site</h1><p>{generate_text(4, 50)}</header>
        <article>{ARTICLE.replace("h1>", "h2>")}</article>""",
    "comments_as_articles": f"""<article>{ARTICLE}<section><article><p>{generate_text(4, 50)}</article>
        <article><p>{generate_text(5, 400)}</article></section></article>""",
    "body_as_inner_article": f"""<article><h1>{TITLE}</h1>
        <article><p>{ONE}<p>{TWO}</article><article><p>{THREE}</article></article>""",
    "comments_without_a_box": f"<div>{ARTICLE}<h2>Comments</h2><h3>Newest</h3>{COMMENTS}</div>",
    "comments_heading_in_parts": f"""<article>{ARTICLE}
        <div><h3><span>6</span> <span>Comments</span></h3>{COMMENTS}</div></article>""",
    "reply_box": f"<main>{ARTICLE}<div><h3>Leave a Reply</h3><p>{generate_text(4, 20)}</div></main>",
    "state_in_a_class": f"""<div>{LINKS}</div>
        <article class="post comments-open">{ARTICLE.replace("h1>", "h2>")}</article>""",
    "labelled_advert": f"""<article><h1>{TITLE}</h1><p>{ONE}</p>
        <div><span>Advertisement</span><iframe></iframe></div><p>{TWO}<p>{THREE}</article>""",
    "names_run_together": f"""<div id="mainmenu">Home News Sport</div><div>{ARTICLE}
        <div class="commentbox">{generate_text(4, 60)}</div></div><div id="pagefooter">{generate_text(5)}</div>""",
    "fragment": ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<title>Site</title><style>p {{}}</style>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#x41;&nbsp;&eacute; </p>", "a bc &lt; A é"),
        ("<p>one<br>two<br> <br>three", "one two\n\nthree"),
        ('<p>See <a href="/x">this</a>.</p><ul><li>a<li>b</ul>', "See this.\n\na\n\nb"),
        ("<p>same</p><p>same</p>", "same\n\nsame"),
        ("<p>a<![odd]>b&#" + "9" * 5_000 + ";", "ab\ufffd"),
        (f"<nav>{LINKS}</nav><footer>Small print</footer>", ""),
        (f"<div>{LINKS}</div>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            f"<div>{LINKS}</div><div><p>{ONE}</div><div class='x'>{generate_text(4, 20)}</div>",
            ONE,
        ),
        ("<p>An <b>advertisement</b><p>Sponsored", "An advertisement\n\nSponsored"),
        ("<p>a<h2>Comments</h2><p>b<h2>Sequel</h2><p>c", "a\n\nSequel\n\nc"),
        ("", ""),
    ],
    ids=range(12),
)
def test_handles_blocks_entities_and_malformed_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<a href="', "<!-- ", "</a ", "<?", "<![", "<!x"]
)
@pytest.mark.parametrize("times", [1, 50_001])
def test_ignores_unterminated_markup(unfinished, times):
    assert main_text(f"<p>1 < 2 {unfinished * times}") == "1 < 2"


def test_composite_density_matches_formula():
    body, block, *_ = HtmlTree(
        '<div><p>12345678</p><a href="/">12</a></div><p>1234567890'
    ).nodes
    base = math.log(10 / 8 * 2 + 2 / 20 * 10 + math.e)
    assert composite_density(block, body) == pytest.approx(
        10 / 2 * math.log(10 / 2 * 2 / 1, base)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>|\w+", LAYOUTS["semantic"]) + [*"<>&![- "])
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    def extract_article(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = (
        pq.read_table(f"{sample_tables}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    assert collect_column_by_id(
        page_texts(spark, sample_tables), "text", "page_id"
    ) == [*map(extract_article, pages)]


def test_null_and_blank_pages_have_no_text(spark, odd_corpus):
    lengths = collect_column_by_id(page_texts(spark, odd_corpus), "n_chars", "page_id")
    assert lengths[:5] == [0, 0, 0, 0, 3] and lengths[7] == 30_000

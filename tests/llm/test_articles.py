"""Test article extraction across page layouts. The inline pages and their malformed markup are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import jobs
from jobmart.llm.articles import extract_article_text, extract_articles
from tests.llm.corpus import (
    sort_rows,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import collect_dicts, read_rows, collect_tuples

A, B, C, ASIDE = (
    f"{opening} paragraph runs on, as prose does, for long enough to count, and it has commas in several places."
    for opening in ("The first", "A second", "One more", "An unrelated")
)
LINKS = (
    "<ul>"
    + "<li><a href='/more'>Another story, with a long headline, that you may like</a>"
    * 6
    + "</ul>"
)
TAGS = [
    f"<{slash}{tag}>" for slash in ("", "/") for tag in "p div li td a nav h1".split()
]

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1></header><p>{A}"
        f"<aside>{ASIDE}</aside><p>Hi<form><label>Mail</label></form><footer>Tags</footer></article></main><p>{ASIDE}",
        ["Title", A, "Hi"],
    ),
    "class names": (
        f"<div class='page has-sidebar'><div id=cookieNotice>{ASIDE}</div><div class=post><p>{A}</p>"
        f"<div class='ad-slot'>Buy</div><p>{B} <span class=share>Share</span></p></div>"
        f"<div id=comments>{f'<article><p>{ASIDE}</article>' * 9}</div></div>",
        [A, B],
    ),
    "no hints at all": (
        f"<div>{LINKS * 3}</div><div><h2>Title</h2><p>{A}<p>{B}{LINKS}<p>{C}</div><div>All rights reserved</div>",
        ["Title", A, B, C],
    ),
    "siblings": (
        f"<div><h1>Title</h1><div class=x><p>{A}<p>{B}<p>{A}<p>{B}</div><div>{LINKS}</div><div><p>{C}<p>{C}</div>",
        ["Title", A, B, A, B, C, C],
    ),
    "sections": (
        f"<article><section><div>{f'<p>{A}' * 20}</div></section><section><h2>End</h2></section></article>",
        [*[A] * 20, "End"],
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td><p>{A}<p>{B}<ul><li>one<li>two</ul><p>{C}<tr><td>Imprint</table>",
        [A, B, "one", "two", C],
    ),
    "a form around everything": (
        f"<form><nav>Menu</nav><article><p>{A}</article></form>",
        [A],
    ),
    "a misleading wrapper": (
        f"<div class=sidebar-right><article><h1>Title</h1>{A}</article></div>",
        ["Title", A],
    ),
    "a misleading wrapper and no article element": (
        f"<div class='layout sidebar-left'><div class=sidebar>{ASIDE}</div>"
        f"<div class=content><h1>Title</h1><p>{A}<p>{B}",
        ["Title", A, B],
    ),
    "a long sidebar with the only headline": (
        f"<div class=sidebar><h1>Site</h1>{f'<p>{ASIDE}' * 5}</div><div><p>{A}</div>",
        [A],
    ),
    "an article named for its state": (
        f"<article class='post comments-open'><h1>Title</h1><p>{A}",
        ["Title", A],
    ),
    "roles": (
        f"<div class=nav-open><div role=main><p>{A}<div role=search>{ASIDE}</div><div role=alertdialog>{ASIDE}</div>"
        f"<div aria-hidden=true>{ASIDE}</div><p aria-hidden=false>{B}",
        [A, B],
    ),
    "item properties": (
        f"<div itemprop=articleBody><p>{A}</div><div itemprop=comment>{f'<p>{ASIDE}' * 9}</div>",
        [A],
    ),
    "the header of a story": (
        f"<div class=main-header>Site</div><div class=entry-header><h1>Title</h1></div><div class=entry-text><p>{A}",
        ["Title", A],
    ),
    "the header of the main content": (
        f"<header>Site</header><main><header>Title</header><p>{A}",
        ["Title", A],
    ),
    "a discussion beside the story": (
        f"<div class=post><p>{A}</div><div id=disqus_thread><p>{ASIDE}</div><div class=discussion>{f'<p>{ASIDE}' * 9}",
        [A],
    ),
    "sections of a paper": (
        f"<article><h2 id=related-work>Related work</h2><p>{A}<section id=discussion><p>{B}</section>"
        "<h2 id=comments>Comments</h2>",
        ["Related work", A, B],
    ),
    "highlighted code": (
        f"<article><p>{A}<pre><button>Copy</button><code>x = 1 <span class='token comment'># why</span></code></pre>",
        [A, "x = 1 # why"],
    ),
    "comments known by their heading": (
        f"<div><h1>Title</h1><p>{A}<h2>Comments</h2><p>{B}</div><div><h3>12 Comments</h3>{f'<p>{ASIDE}' * 12}</div>",
        ["Title", A, "Comments", B],
    ),
    "a long comment inside the article": (
        f"<article><h1>Title</h1><p>{A}<section><article>{f'<p>{ASIDE}' * 6}</article></section></article>",
        ["Title", A],
    ),
    "an article whose body is another": (
        f"<article><h1>Title</h1><article><p>{A}<p>{B}",
        ["Title", A, B],
    ),
    "a teaser after the article": (
        f"<article><h1>Title</h1><p>{A}<p>{B}<p>{C}</article><article><h2><a href=/x>Next</a></h2><p>{ASIDE}<p>{ASIDE}",
        ["Title", A, B, C],
    ),
    "a headline beside the article": (
        f"<main><div><h1>Title</h1></div><article><p>{A}",
        ["Title", A],
    ),
    "a site's name beside the article": (
        f"<div><h1>Site</h1></div><article><p>{A}",
        [A],
    ),
    "formatting closed out of order": (
        f"<b><article><p>Bold</b> and plain<p>{A}</article>",
        ["Bold and plain", A],
    ),
    "self-closed raw text": (
        f"<script src='a.js'/><svg><title/></svg><article><p>{A}",
        [A],
    ),
    "inline markup": (
        "<article><P title='a>b'>Fish &amp; ch<b>ip</b>s,\n\t 1 < 2&nbsp;&#233;&#x1F600;<br>&lt;p&gt;<!-- <p>no -->"
        "<p><a href=/x>only a link</a><script>'</p><p>no'</script><p hidden>no<p style='display: none'>no</article>",
        ["Fish & chips, 1 < 2 é😀 <p>", "only a link"],
    ),
    "a one-word article": (
        f"<div>{ASIDE}</div><article>Word</article><footer>{ASIDE}",
        ["Word"],
    ),
    "a tie": (
        f"<article id=a><p>{A}</article><article id=b><p>{A[::-1]}</article>",
        [A],
    ),
    "only furniture": (
        f"<title>Title</title><nav>{LINKS}</nav><article></article><footer>{A}</footer>",
        [],
    ),
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.values(), ids=PAGES)
def test_extracts_article_without_boilerplate(page, blocks):
    assert extract_article_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "noise", ["<div>", "<b>", "</i>", "<a x='", "<!--", "<ul><li>", "<", "9", "<main>"]
)
def test_parses_deeply_nested_and_unterminated_markup_in_linear_time(noise):
    assert extract_article_text(f"<article><p>{A}</p></article>&#{noise * 50_000}") == A


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*"<>&\"'= /x\n", *TAGS])))
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_article_text("".join(parts)).splitlines()
    )


def test_handles_null_empty_long_and_duplicate_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        *[("plain", "plain")] * 2,
        (f"<p>{A}" * 20_000, "\n".join([A] * 20_000)),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(pa.table({"html": [page for page, _ in cases]})), "text"
    )
    rows = collect_dicts(extract_articles(pages_df))
    assert preserves_clashing_columns(rows) and sort_rows(
        (row["html"], row["text"]) for row in rows
    ) == sort_rows(cases)
    assert extract_articles(pages_df.limit(0)).isEmpty()


def test_extracted_text_matches_article_elements_on_sample_data(spark, sample_dir):
    def get_article_element_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    texts = [
        (page["page_id"], page["url"], get_article_element_text(page["html"]))
        for page in read_rows(sample_dir, "pages")
    ]
    assert collect_tuples(jobs.extract_page_texts(spark, sample_dir)) == sorted(
        (*row, len(row[2])) for row in texts
    )

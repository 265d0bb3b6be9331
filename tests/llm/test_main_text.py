"""Tests for main-text extraction. The inline HTML pages are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tarnflow.llm import queries
from tarnflow.llm.main_text import extract_main_text, extract_article_text
from tests.llm.support import read_captured_table, random_text
from tests.support import data_dir, create_df, sort_rows, collect_sorted_rows

FIRST = "The river rose through the night, and by morning the lower fields were under a foot of water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge road, where they waited until the rain had stopped."
ARTICLE_HTML = f"<h2>Flood</h2><p>{FIRST}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood {FIRST} Short. {SECOND_PARAGRAPH}"
MENU_HTML = (
    "<div><ul>" + '<li><a href="/x">A section of the site</a></li>' * 12 + "</ul></div>"
)
COMMENT_HTML = f"<div><p>A reader</p><p>{SECOND_PARAGRAPH}</p></div>"
TABLE_HTML = "<div><table><tr><td>Depth</td><td>30</td></tr></table></div>"


def test_extracts_exact_article_text_from_captured_pages(spark):
    expected = []
    for page in read_captured_table("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(
        queries.page_texts(spark, data_dir("sf0.01"))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>Site name</div></div>{MENU_HTML}<div><div><div>{ARTICLE_HTML}</div></div></div>{MENU_HTML}<div>Copyright</div>",
        f"<header><p>{SECOND_PARAGRAPH}</p></header><main>{ARTICLE_HTML}</main><aside><p>{FIRST}</p></aside>",
        f"<article>{ARTICLE_HTML}<section id='comments'><article><p>{FIRST * 9}</p></article></section></article>",
        f"<div class='page has-sidebar'><div class=\"Cookie-Notice\">{FIRST}</div>{ARTICLE_HTML}<form><p>{FIRST}</form></div>",
        f"<ARTICLE title='a > b'>{ARTICLE_HTML}<div class=ad>Buy</div><p hidden>x</p></ARTICLE>",
        f"<article>{ARTICLE_HTML}<script>'</p>'</script><!-- <p>x --></article>",
        f"<article>{ARTICLE_HTML}<script>never closed <p>{FIRST}",
        f"{MENU_HTML}<article class='post comments-open category-social'>{ARTICLE_HTML}</article>",
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main><div class=sidebar><p>{FIRST * 9}</div></div>",
        f"<body><form action=/>{MENU_HTML}<div>{ARTICLE_HTML}</div><form><p>{FIRST}</form></form><div>Copyright</div>",
        f"<div>Site name</div><div class='widget blog'>{ARTICLE_HTML}</div>",
        f"<aside data-src=/x/><p>{FIRST}</aside><div class=ad /><div>{ARTICLE_HTML}</div>",
        f"{MENU_HTML}<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 4}</div>",
        f"<main><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 4}</div></main>",
        f"<div>{ARTICLE_HTML}</div><div><h3>2 Responses</h3><p>{FIRST}<p>{SECOND_PARAGRAPH}</div>",
    ],
)
def test_removes_boilerplate(page):
    assert extract_article_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "ending"),
    [
        (
            f"<article>{ARTICLE_HTML}<h2 id=related-work>Work</h2><section id=social-impact>Cost</section>",
            "Work Cost",
        ),
        (
            f"<article>{ARTICLE_HTML}<p>See <a title='a hidden gem' href=x>this</a></article>",
            "See this",
        ),
        (f"{MENU_HTML}<div>{ARTICLE_HTML}{TABLE_HTML}</div>{MENU_HTML}", "Depth 30"),
        (
            f"{MENU_HTML}<div><div>{ARTICLE_HTML}</div>{TABLE_HTML}</div><div>Copyright</div>",
            "Depth 30",
        ),
        (
            f"<div>{ARTICLE_HTML}<div><div><div><p>The end</p></div></div></div></div><div>Copyright</div>",
            "The end",
        ),
        (
            f"<div><div><div>{ARTICLE_HTML}</div></div></div><div><div><div><p>The end.</div></div></div>",
            "The end.",
        ),
    ],
)
def test_keeps_short_sections_and_content_with_boilerplate_like_attributes(
    page, ending
):
    assert extract_article_text(page) == f"{ARTICLE_TEXT} {ending}"


@pytest.mark.parametrize("seed", range(50))
def test_matches_naive_line_block_scan_on_random_pages(seed):
    def random_boilerplate() -> str:
        return "".join(
            rng.choices(
                [MENU_HTML, f"<div><div><div>{random_text(rng, 3)}</div></div></div>"],
                k=3,
            )
        )

    def random_section() -> str:
        paragraphs = [
            f"<p>{random_text(rng, rng.choice([3, 30]))}</p>"
            for _ in range(rng.randrange(4))
        ]
        return (
            f"<div><div><p>{random_text(rng, 30)}</p>{''.join(paragraphs)}</div></div>"
        )

    rng = Random(seed)
    page = (
        random_boilerplate()
        + "".join(random_section() for _ in range(rng.randint(1, 3)))
        + random_boilerplate()
    )
    page_without_links = re.sub("<a .*?</a>", "", page)
    lines = [
        text
        for _, text in re.findall("(</?(?:div|ul)>)|(?<=>)([^<]+)", page_without_links)
    ] + [""] * 3
    content_lines, start = [], 0
    for end in range(len(lines) - 2):
        if not any(lines[end : end + 3]):
            has_dense_block = any(
                sum(map(len, lines[i : i + 3])) >= 80 for i in range(start, end)
            )
            content_lines, start = (
                content_lines + lines[start:end] * has_dense_block,
                end,
            )
    assert extract_article_text(page) == " ".join(filter(None, content_lines))


@pytest.mark.parametrize("repeats", [1, 90, 9_000])
def test_long_paragraph_does_not_exclude_other_sections(repeats):
    sections = [
        " ".join([SECOND_PARAGRAPH] * 10),
        " ".join([FIRST] * repeats),
        SECOND_PARAGRAPH,
    ]
    divs = [
        f"<div><div><div><p>{text}</p></div></div></div>"
        for text in ["Site name", *sections, "Copyright"]
    ]
    assert extract_article_text(MENU_HTML + "".join(divs)) == " ".join(sections)


def test_handles_inline_markup_html_entities_and_whitespace():
    page = "<article><p>un<b>bro</b>ken\n\t &amp;lt; &#233;&nbsp;1 < 2<br>next<p><a href=x>A link</a></article>"
    assert extract_article_text(page) == "unbroken &lt; é 1 < 2 next A link"


def test_handles_edge_case_rows(spark):
    long_page = f"<div>{f'<p>{FIRST}' * 30_000}</div>"
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", "<nav>only a menu</nav>", ""),
        (4, "u", "<div><a " * 100_000, ""),
        (5, "u", long_page, " ".join([FIRST] * 30_000)),
        *[(None, "u", "bare text", "bare text")] * 2,
    ]
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", [c[:3] for c in cases]
    ).withColumn("text", F.lit(1))
    assert collect_sorted_rows(extract_main_text(pages_df)) == sort_rows(
        (*case[:2], case[3]) for case in cases
    )
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []

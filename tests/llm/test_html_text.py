"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import time

import pytest

from hopweave.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    propagate_labels,
    extract_page_text,
)

LONG_TEXT = (
    "The river runs through the middle of the town, and it has been a road for as long as there was one. "
    * 3
)
LONG_TEXT = LONG_TEXT.strip()
MEDIUM_TEXT = (
    "It was only in the last century that a bridge was built over it by the council."
)
KEYWORDS = "cheap flights hotels rentals cruises insurance discount coupons bargains lastminute offers deals"
MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">News and more of the same</a></ul>'
)


def test_classifies_blocks_by_text_metrics_and_neighbors_without_markup_hints():
    blocks = [
        "Log in",
        MENU_HTML,
        "<h1>The river</h1>",
        LONG_TEXT,
        "It floods.",
        LONG_TEXT,
        MEDIUM_TEXT,
    ]
    blocks += ["Print", KEYWORDS, MEDIUM_TEXT, "© Us"]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_page_text(page).split("\n\n") == [
        "The river",
        LONG_TEXT,
        "It floods.",
        LONG_TEXT,
        MEDIUM_TEXT,
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</header>",
        "<footer><div>{}</div></footer>",
        "<aside><p>{}</aside>",
        "<form><p>{}</p><textarea>{}</textarea></form>",
        "<div class='x cookie-notice'><div></div>{}</div>",
        "<section id=comments><article><p>{}</p></article></section>",
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}</p>',
        '<p style="Visibility:hidden">{}</p>',
        '<div aria-label="Advertisement">{}</div>',
        "<div class=userComments>{}</div>",
        "<section id=related-posts>{}</section>",
        "<div class=sidebar><article><h1>Teaser</h1><p>{}</article></div>",
        '<SCRIPT>x = "</p><p>{}"</SCRIPT>',
        "<style>/* {} */</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize(
    "frame",
    ["<body class=has-sidebar>{}", "<form><main><article>{}</article></main></form>"],
)
def test_removes_boilerplate_that_resembles_prose(frame, furniture):
    boilerplate = furniture.replace("{}", LONG_TEXT.replace("river", "advert"))
    assert (
        extract_page_text(
            frame.format(
                f"{boilerplate}<p>{LONG_TEXT}</p>{boilerplate}<p>{LONG_TEXT}</p>{boilerplate}"
            )
        )
        == f"{LONG_TEXT}\n\n{LONG_TEXT}"
    )


def test_article_keeps_title_short_blocks_and_tables_but_drops_link_lists():
    article = f"<header><h1>Title</h1>By me</header><p>Hi.<p>{KEYWORDS}<table><tr><td>1<td>2</table><p>{LONG_TEXT}{MENU_HTML}"
    page = f"<div>{MEDIUM_TEXT}</div><article>{article}</article><div>{LONG_TEXT}</div>"
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        "Hi.",
        KEYWORDS,
        "1",
        "2",
        LONG_TEXT,
    ]


def test_keeps_short_paragraphs_and_code_only_in_same_container_as_prose():
    content = f"<p>Dateline.<p>{LONG_TEXT}<pre>{KEYWORDS}</pre><ul><li>One<li>Two</ul><p>The end.<p>© Us"
    page = f"<div><p>Welcome back!</div><div>{content}</div><div><p>Back to top</div>"
    assert extract_page_text(page).split("\n\n") == [
        "Dateline.",
        LONG_TEXT,
        KEYWORDS,
        "One",
        "Two",
        "The end.",
    ]


def test_extracts_main_element_from_wrapper_with_misleading_class():
    assert (
        extract_page_text(
            f"<div class=content-sidebar-wrap><main>{LONG_TEXT}</main>{MEDIUM_TEXT}</div>"
        )
        == LONG_TEXT
    )


@pytest.mark.parametrize(
    "frame",
    [
        '<article class="post comments-open">{}</article>',
        '<div class="page sidebar-right"><article>{}</article></div>',
        '<div class="site sticky-header"><main>{}</main></div>',
        "<div id=content-sidebar-wrap>{}</div>",
        "<nav><a href=/>Home</a><article>{}</article>",
        "<header><a href=/>Home</a><main><article>{}</article></main>",
    ],
)
def test_extracts_article_from_mislabeled_or_unclosed_boilerplate(frame):
    content = f"<h1>Title</h1><p>{LONG_TEXT}</p><div class=sidebar>{MEDIUM_TEXT}</div><div id=comments>{LONG_TEXT * 9}</div>"
    assert extract_page_text(frame.format(content)) == f"Title\n\n{LONG_TEXT}"


@pytest.mark.parametrize(
    "furniture",
    ["<header><h1>Site</h1><p>{}</header>", "<div id=comments><article>{}</div>"],
)
def test_returns_empty_text_for_boilerplate_only_page(furniture):
    assert extract_page_text(MENU_HTML + furniture.format(LONG_TEXT)) == ""


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    code = '<pre>x = 1 <span class="token comment"># one</span></pre>'
    page = f"<article><section id=binary-search><h2 id=social-life>Life</h2><p>{LONG_TEXT}</p>{code}</section></article>"
    assert extract_page_text(page).split("\n\n") == ["Life", LONG_TEXT, "x = 1 # one"]


@pytest.mark.parametrize(
    "heading", ["3 Comments", "Comments", "Leave a reply", "Kommentare (12)"]
)
def test_removes_comment_section_identified_only_by_heading(heading):
    assert (
        extract_page_text(
            f"<div><p>{MEDIUM_TEXT}</div><div><h3>{heading}</h3><p>{LONG_TEXT}</div>"
        )
        == MEDIUM_TEXT
    )


def test_keeps_article_section_titled_comments():
    page = f"<article><p>{MEDIUM_TEXT}<h2>Comments</h2><p>{LONG_TEXT}</article>"
    assert extract_page_text(page).split("\n\n") == [MEDIUM_TEXT, "Comments", LONG_TEXT]


def test_teaser_in_article_tag_does_not_replace_main_content():
    assert (
        extract_page_text(
            f"<div>{LONG_TEXT}</div>{MENU_HTML}<article>Read this too</article>"
        )
        == LONG_TEXT
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<article><p title="a > b"> un<b>bro</b>ken\n &lt;p&gt;&nbsp;&#233;&#x1F600; 1 < 2<br>same<br> <br>next'
    assert extract_page_text(page) == "unbroken <p> é😀 1 < 2 same\n\nnext"


def test_ambiguous_blocks_inherit_labels_from_nearest_classified_blocks():
    labels = [
        SHORT,
        GOOD,
        SHORT,
        SHORT,
        GOOD,
        SHORT,
        NEAR_GOOD,
        SHORT,
        BAD,
        NEAR_GOOD,
        SHORT,
    ]
    assert [
        i for i, is_content in enumerate(propagate_labels(labels, False)) if is_content
    ] == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "piece",
    ["<a", '<a b="', "<!--", "<div>", "</i>", "<script>", "<![", "&#9", "<", "<p><b>x"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        extract_page_text(
            f"<p>{LONG_TEXT}</p>{MENU_HTML}&#{'9' * 5000};" + piece * 50_000
        )
        == LONG_TEXT
    )
    assert time.process_time() - start_time < 10

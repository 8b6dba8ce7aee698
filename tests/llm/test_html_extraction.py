"""Test main-text extraction on held-out and hand-written pages. All pages are synthetic."""

import pytest

from shoptrail.llm.html_blocks import text_blocks
from shoptrail.llm.html_examples import generate_example_pages
from shoptrail.llm.html_extraction import MainTextExtractor
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import get_executed_plan, make_text, with_clashing_columns

PAGE_SCHEMA = "page_id BIGINT, html STRING"
LABELLED_SCHEMA = "html STRING, main_text STRING"

ARTICLE_LINES = [
    "A title",
    make_text(45, 1),
    "Short.",
    make_text(60, 2),
    make_text(30, 3),
]
ARTICLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'
COMMENT_HTML = f"<p>{make_text(150, 4)}</p>"


@pytest.fixture(scope="module")
def extractor():
    return MainTextExtractor.from_examples(generate_example_pages())


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d</p>e", ["a bc d", "e"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;x", ["<b> &amp; ééé x"]),
        (
            "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<p><b>a<br>b<br> <br>c<p>d", ["a b", "c", "d"]),
        ('a<div hidden><p>b</p></div><span style="display: none">c</span>', ["a"]),
        ("</div></p>a < b<![odd]><p>c<a href", ["a < b", "c"]),
        pytest.param(f"&#{'9' * 5000};{'<a ' * 50_000}", ["\ufffd"], id="hostile"),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_flattens_html_into_text_blocks(html, blocks):
    assert [block.text for block in text_blocks(html)] == blocks


def test_extracts_article_across_page_layouts(spark, extractor):
    pages = [
        f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
        f'<main><article>{ARTICLE_HTML}<form>{COMMENT_HTML}</form></article><div id="comments">{COMMENT_HTML * 3}</div>',
        f'<div id="cookieNotice">{COMMENT_HTML}</div><div class="post">{ARTICLE_HTML}<p class="ad">Buy</p></div>',
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{make_text(12, 5)}</p>{MENU_HTML}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{make_text(8, 6)}</table>",
        f'<form id="page"><div class="content has-sidebar">{ARTICLE_HTML}</div>{MENU_HTML}</form>',
    ]
    result_df = extractor.extract(make_df(spark, enumerate(pages), PAGE_SCHEMA))
    assert_rows_equal(
        result_df.select("page_id", "text"),
        enumerate(["\n".join(ARTICLE_LINES)] * len(pages)),
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_uses_adjacent_blocks_when_page_has_no_containers(spark, extractor):
    pages = [
        f"<p>Our site</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>Made by us</p>",
        f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}",
    ]
    result_df = extractor.extract(make_df(spark, enumerate(pages), PAGE_SCHEMA))
    assert_rows_equal(
        result_df.select("page_id", "text"),
        enumerate(["\n".join(ARTICLE_LINES)] * len(pages)),
    )


def test_keeps_single_block_article_element_next_to_menu(spark, extractor):
    short_article = "<article><p>Closed today.</p></article>"
    pages = [
        f"{MENU_HTML}{short_article}",
        f"{short_article}{MENU_HTML}",
        f"{MENU_HTML}{short_article}<div>{COMMENT_HTML}</div>",
    ]
    result_df = extractor.extract(make_df(spark, enumerate(pages), PAGE_SCHEMA))
    assert_rows_equal(
        result_df.select("page_id", "text"), enumerate(["Closed today."] * len(pages))
    )


def test_tree_fitted_on_dataframe_generalizes_to_held_out_pages(spark):
    model = MainTextExtractor.fit(
        make_df(spark, [*generate_example_pages(), (None, None)], LABELLED_SCHEMA), 200
    )
    predictions = model.extract(
        make_df(spark, generate_example_pages(90, seed=1), LABELLED_SCHEMA)
    ).collect()
    pairs = [
        (set(row.text.split("\n")), set(row.main_text.split("\n")))
        for row in predictions
    ]
    assert sum(len(a & b) for a, b in pairs) > 0.95 * sum(len(a | b) for a, b in pairs)


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<article>{ARTICLE_HTML * 2000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (None, long_page),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
    ]
    rows += [(5, "<div>" * 20_000 + ARTICLE_HTML)]
    pages_df = with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA), "text")
    article_text = "\n".join(ARTICLE_LINES)
    result_df = extractor.extract(pages_df)
    expected = [(1, ""), (2, ""), (3, ""), (None, "\n".join(ARTICLE_LINES * 2000))]
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [*expected, (4, article_text), (4, article_text), (5, article_text)],
    )
    assert result_df.columns == pages_df.columns
    assert_rows_equal(extractor.extract(make_df(spark, [], PAGE_SCHEMA)), [])

"""Test main-text extraction on held-out pages and on layouts not seen in training."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimwright.llm.html_blocks import parse_text_blocks, find_article_element
from claimwright.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    decode_main_texts,
    extract_page_blocks,
    train_extractor,
)
from claimwright.llm.queries import read_table
from claimwright.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

PARAGRAPHS = [prose(1, 60), prose(2, 4), prose(3, 90)]
HEADLINE = "<h1>Tides &amp; moons</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HTML = HEADLINE + BODY
ARTICLE_TEXT = " ".join(["Tides & moons", *PARAGRAPHS])
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/shop>Shop</a></ul>"
BOILERPLATE_TEXT = prose(4, 45)
LAYOUTS = {
    "landmarks": f"<header>Daily{NAV_LINKS}</header><main>{ARTICLE_HTML}</main><aside><p>{BOILERPLATE_TEXT}</aside>"
    f"<footer>{BOILERPLATE_TEXT}</footer>",
    "classes": f"<div id=cookie-notice><p>{BOILERPLATE_TEXT}</p></div><div class='post has-sidebar'>{ARTICLE_HTML}</div>"
    f"<div id=comments>{f'<article><p>{BOILERPLATE_TEXT}</p></article>' * 8}</div>",
    "furniture inside": f"<article>{ARTICLE_HTML}<div class=ad-slot>{BOILERPLATE_TEXT}</div><form><p>{BOILERPLATE_TEXT}<button>Send</button>"
    f"</form><p hidden>{BOILERPLATE_TEXT}</p><section class=comments><p>{BOILERPLATE_TEXT}</p></section></article>",
    "only furniture named": f"<div class=menu>{NAV_LINKS}</div><div class=x1>{ARTICLE_HTML}</div>"
    f"<div class=sidebar><p>{BOILERPLATE_TEXT}</p></div>",
    "anonymous": f"<div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS}</div>"
    "<div><p>Copyright by us.</p></div>",
    "table": f"<table><tr><td>{NAV_LINKS}</td><td>{ARTICLE_HTML}</td></tr></table>",
    "in a form": f"<form id=page><nav>{NAV_LINKS}</nav><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "bare": ARTICLE_HTML,
    "wrapper named like furniture": f"<nav>{NAV_LINKS}</nav><div class=sidebar-right><article class=comments-open>{ARTICLE_HTML}"
    f"</article><div class=sidebar><p>{BOILERPLATE_TEXT}</p></div></div>",
    "headline in a header": f"<header><h1>Daily</h1>{NAV_LINKS}</header><article><header>{HEADLINE}{NAV_LINKS}</header>{BODY}"
    "</article>",
    "sections": f"<div>{NAV_LINKS}</div><div>{HEADLINE}{''.join(f'<div><p>{text}</p></div>' for text in PARAGRAPHS)}</div>"
    f"<div>{NAV_LINKS}<p>{BOILERPLATE_TEXT}</p></div>",
    "loose text": f"<table><tr><td>Daily news<tr><td>{NAV_LINKS}<td>{HEADLINE}{'<br><br>'.join(PARAGRAPHS)}"
    "<tr><td>Copyright by us</table>",
    "anonymous comments in the main part": f"<div>{NAV_LINKS}</div><main><div>{ARTICLE_HTML}</div>"
    f"<div>{f'<div><p>{BOILERPLATE_TEXT}</p><a href=/reply>Reply</a></div>' * 3}</div></main>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_extractor(label_by_markup(read_table(spark, small_data, "pages")))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b>c <i> d</i>\n e<br>f</p>", ["abc d e f"]),
        (
            "<title>t</title><script>x='<p>'</script><!-- <p>no --><STYLE>p{}</style >text",
            ["text"],
        ),
        (
            "<p title='a > b'>1 < 2 &lt;b&gt; &#228;&#x41;&amp;amp;<p>next",
            ["1 < 2 <b> äA&amp;", "next"],
        ),
        (
            "<div>one<div>two</div>three</span></div></div>four<a href='",
            ["one", "two", "three", "four"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};",
            ["A \N{REPLACEMENT CHARACTER}"],
            id="endless references",
        ),
    ],
)
def test_splits_text_on_block_level_tags(page, texts):
    assert [block.text for block in parse_text_blocks(page)] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<li>|<a>|</a>|<div class=ad>|</div>|<td>|<tr>|x ".split("|")
        )
    )
)
def test_preserves_text_under_arbitrary_tag_nesting(fragments):
    assert "".join(block.text for block in parse_text_blocks("".join(fragments))).count(
        "x"
    ) == fragments.count("x ")


def test_extracts_exact_article_text_from_held_out_pages(spark, medium_data, model):
    rows = extract_main_text(
        read_table(spark, medium_data, "pages"), model, keep=["html"]
    ).collect()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text_from_unseen_layouts(model, layout):
    assert decode_main_texts([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


def test_site_header_is_not_extracted_as_article(model):
    page = f"<div class=header><h1>Daily</h1><p>All the news.</p></div><div class=cookie>{BOILERPLATE_TEXT}</div>"
    assert decode_main_texts([page], model) == [""]


def test_article_is_innermost_element_with_headline_and_most_text():
    page = f"<header><h1>Daily</h1></header><div><section>{ARTICLE_HTML}</section><aside><h1>About</h1>{BOILERPLATE_TEXT}</aside></div>"
    assert find_article_element(parse_text_blocks(page)).tag == "section"
    assert find_article_element(parse_text_blocks(BODY)) is None


@pytest.mark.parametrize("unlabelled", [0, 100_000])
def test_learns_custom_layout_from_manual_labels_even_when_sparse(spark, unlabelled):
    def make_page(seed):
        return (
            f"<div><p>{prose(seed, 70)}</p></div><address>{prose(-seed, 5)}</address>"
        )

    pages_df = pages(spark, [(seed, None, make_page(seed)) for seed in range(1, 200)])
    labels_df = (
        extract_page_blocks(pages_df)
        .where("length(text) < 100")
        .selectExpr("page_id", "array(block) AS main_blocks")
    )
    unlabelled_df = spark.range(unlabelled).selectExpr("'<p>' || id AS html")
    model = train_extractor(
        pages_df.join(labels_df, "page_id").unionByName(
            unlabelled_df, allowMissingColumns=True
        )
    )
    assert decode_main_texts([make_page(999)], model) == [prose(-999, 5)]


def test_extraction_handles_edge_case_pages(spark, model):
    long_page = "<div>" * 20_000 + "<article>" + "<p>Again and again." * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        *[(3, "u", f"<nav>{NAV_LINKS}</nav>")] * 2,
        (4, "u", long_page),
    ]
    extracted_rows = (
        extract_main_text(pages(spark, rows), model).select("page_id", "text").collect()
    )
    assert Counter(extracted_rows) == Counter(
        [
            (1, ""),
            (2, ""),
            (None, ARTICLE_TEXT),
            (3, ""),
            (3, ""),
            (4, " ".join(["Again and again."] * 20_000)),
        ]
    )


def test_empty_input_trains_on_seed_pages_only(spark):
    model = train_extractor(label_by_markup(pages(spark, [])))
    assert extract_main_text(pages(spark, []), model).collect() == []
    assert decode_main_texts([ARTICLE_HTML], model) == [ARTICLE_TEXT]

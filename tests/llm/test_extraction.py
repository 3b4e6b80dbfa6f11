"""Test wrapper-based article extraction on synthetic pages with and without semantic markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    PAGES_SCHEMA,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.results import collect_by_key
from voltlake.llm.extraction import extract_main_text
from voltlake.llm.html_blocks import parse_page
from voltlake.llm.queries import page_articles
from voltlake.llm.wrappers import Slot, extract_articles, simple_tree_matching

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <b> </b> <h1> <article> <![ <!-- <script> &# < > a"
)


def line(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def story(number: int) -> list[str]:
    return [line((number, index), 25) for index in range(2 + number % 4)]


def to_html_paragraphs(paragraphs: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in paragraphs)


def anonymous_page(number: int) -> str:
    """Build a page with no semantic tags or classes and more legal text than article text."""
    comments = "".join(
        f"<div><div>{line((number, n), 2)}</div><p>{line((n, number, 0), 20)}</p></div>"
        for n in range(2 + number % 5)
    )
    return (
        f"<div><a href='/'>{line(number, 3)}</a> <a href='/x'>{line(-number, 3)}</a></div>"
        f"<div><div class='a'>{line((number, 'offer'), 12)}</div>"
        f"<div class='b'>{to_html_paragraphs(story(number))}<p>Thanks for reading.</p>"
        f"<div>Tell your friends</div></div><div class='c'>{comments}</div></div>"
        f"<div>{to_html_paragraphs([line('legal', 400)])}</div>"
    )


def test_tree_matching_preserves_depth_and_order():
    def parse_tree(markup: str) -> Slot:
        return Slot.of(parse_page(markup)[0], 0)

    left = parse_tree("<section><h2>a</h2><p>b</p></section><div><p>c</p></div>")
    right = parse_tree(
        "<div><p>c</p></div><section><h2>d</h2><ul><li>e</li></ul><p>f</p></section>"
    )
    size, [(left_index, right_index, child_matches)] = simple_tree_matching(left, right)
    assert (size, left_index, right_index, len(child_matches)) == (4, 0, 1, 2)


def test_alignment_alone_separates_template_from_content():
    pages = [anonymous_page(number) for number in range(12)]
    assert extract_articles(pages) == [" ".join(story(number)) for number in range(12)]
    assert extract_articles(pages[:1]) != [" ".join(story(0))]


def test_removes_rotating_ads_and_comments_inside_article_container():
    def make_page(number: int) -> str:
        first, *rest = story(number)
        comments = "".join(
            f"<div class='c6'><b>{line((number, n), 1)}</b><p>{line((n, number, 0), 20)}</p></div>"
            for n in range(number % 4)
        )
        return (
            f"<div class='c1'>{line((number, 'teaser'), 30)}</div><div class='c2'><h1>{number}</h1>"
            f"<p>{first}</p><div class='c3'>{line(('offer', number % 5), 9)}</div>"
            f"{to_html_paragraphs(rest)}<div class='c5'>{comments}</div></div>"
        )

    expected = [" ".join([str(number), *story(number)]) for number in range(20)]
    assert extract_articles(list(map(make_page, range(20)))) == expected


def test_article_repeated_on_every_page_is_not_treated_as_template():
    article = f"<div><h1>Title</h1>{to_html_paragraphs(story(1))}</div>"
    pages = [f"<div>{line(number, 9)}</div>{article}" for number in range(9)]
    assert set(extract_articles(pages)) == {" ".join(["Title", *story(1)])}


def test_removes_boilerplate_decodes_entities_and_collapses_whitespace():
    page = """<html><head><title>Tab</title><style>p{}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav>Menu</nav><div id="cookieNotice">We use cookies</div>
        <article><header><h1>Fish &amp;
        chips</h1><p>By someone</p></header><p>One<br>two<b>fold</b> &#8364;5 &lt;i&gt;
        <script>var t = "</p>";</script><p hidden>secret<p>A <a href="/">link</a><!-- note -->.
        <div class="ad-slot">Buy</div><ul><li>first<li>second</ul><form>Sign up</form>
        <section id="comments"><article><p>First!</p></article></section></article>
        <aside>More</aside><footer>&copy; Site</footer>"""
    assert extract_articles([page]) == [
        "Fish & chips One twofold €5 <i> A link. first second"
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post category-social tag-cookies'>{}</article>",
        "<div class='has-sidebar'><div>{}</div><div class='sidebar'>More</div></div>",
        "<div class='content-sidebar-wrap'><article>{}</article><aside>More</aside></div>",
        "<article>{}<ol class='commentlist'><li>First!</ol></article>",
    ],
    ids=["topics", "surroundings", "wrapper", "comment list"],
)
def test_keeps_article_with_boilerplate_like_class_names(layout):
    page = "<header><h1>Site</h1></header>" + layout.format(
        f"<h2>Title</h2>{to_html_paragraphs(story(1))}"
    )
    assert extract_articles([page]) == [" ".join(["Title", *story(1)])]


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = """<article><h1>Title</h1><h2 id="related-work">Related work</h2>
        <pre><code>x = 1 <span class="token comment"># why</span></code></pre></article>"""
    assert extract_articles([page]) == ["Title Related work x = 1 # why"]


def test_keeps_headline_in_separate_container_and_drops_site_name():
    pages = [
        f"<div class='a'><h1>Site</h1></div><div class='b'><div class='c'><h1>{number}</h1></div>"
        f"<div class='d'>{to_html_paragraphs(story(number))}</div></div>"
        for number in range(3)
    ]
    assert extract_articles(pages) == [" ".join([str(n), *story(n)]) for n in range(3)]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS.split())), min_size=1))
def test_malformed_html_yields_one_normalized_text_per_page(pages):
    texts = extract_articles(["".join(fragments) for fragments in pages])
    assert [" ".join(text.split()) for text in texts] == texts and len(texts) == len(
        pages
    )


def test_extracts_article_elements_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_sample_table(sample_dir, "pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    result_df = page_articles(spark, sample_dir).where("n_chars = length(text)")
    assert collect_by_key(result_df, "page_id", "text") == expected


def test_handles_large_host_and_edge_case_rows(spark):
    long_article = [line(number, 30) for number in range(5000)]
    cases = [
        ((n, f"https://Big.example/{n}", anonymous_page(n)), " ".join(story(n)))
        for n in range(150)
    ]
    cases += [
        cases[0],
        ((200, "https://big.example/none", None), ""),
        ((201, "https://big.example/blank", ""), ""),
        ((None, None, "<p>no address</p>"), "no address"),
        ((202, "not a url", "bare text"), "bare text"),
        ((203, "//deep.example", "<div><b>" * 3000 + "deep"), "deep"),
        (
            (204, "//long.example", to_html_paragraphs(long_article)),
            " ".join(long_article),
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([page for page, _ in cases], PAGES_SCHEMA)
    )
    actual = map(tuple, extract_main_text(pages_df).collect())
    assert sorted(actual, key=str) == sorted(
        ((*page[:2], text) for page, text in cases), key=str
    )


def extract_texts(spark, pages: list[str], **options) -> list[str]:
    rows = [
        (number, f"https://one.example/{number}", page)
        for number, page in enumerate(pages)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), **options)
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.usefixtures("either_path")
def test_handles_host_with_mostly_duplicate_pages_and_no_semantic_markup(spark):
    page_numbers = [*range(12), *[12] * 1500]
    actual = extract_texts(spark, list(map(anonymous_page, page_numbers)))
    assert actual == [" ".join(story(number)) for number in page_numbers]


def test_near_duplicates_do_not_dilute_host_votes(spark):
    page_numbers = [*range(12), *[12] * 1500]
    pages = [
        f"{anonymous_page(number)}<!-- {index} -->"
        for index, number in enumerate(page_numbers)
    ]
    assert extract_texts(spark, pages) == [
        " ".join(story(number)) for number in page_numbers
    ]


def test_matches_slots_and_sums_votes_across_cohorts(spark):
    pages = [
        "<div>Breaking</div>" * (n % 2)
        + f"{anonymous_page(n)}<div class='{line(n, 1)}'>{n}</div>"
        for n in range(9)
    ]
    expected = [" ".join(story(number)) for number in range(9)]
    assert (
        extract_texts(spark, pages, cohort_pages=3)
        == extract_articles(pages)
        == expected
    )


TABLE_TEMPLATE = "<table><thead><tr><td>{}</td></tr></thead><tbody><tr><td>{}</td></tr></tbody></table>"
DIV_TEMPLATE = "<div class='e'><div>{}</div><p>{}</p></div>"
# Each case is (item template, word count of the lead paragraph, whether the items are kept).
SECTION_CASES = {
    "tables": (TABLE_TEMPLATE, 3, True),
    "lists": ("<dl><dt>{}</dt><dd>{}</dd></dl>", 3, True),
    "figures": ("<figure><pre>{}</pre><figcaption>{}</figcaption></figure>", 3, True),
    "boxes": (DIV_TEMPLATE, 60, True),
    "remarks": (DIV_TEMPLATE, 3, False),
}


def make_sectioned_page(kind: str, number: int) -> tuple[str, str]:
    """Return a page whose last section ends in up to three similar items, and its expected text."""
    template, num_lead_words, keep_items = SECTION_CASES[kind]
    body = line(number, 200)
    heading = line((number, "h"), 2)
    lead = line((number, "p"), num_lead_words)
    items = [
        (line((number, n), 2), line((n, number, 0), 15)) for n in range(number % 4)
    ]
    items_html = "".join(template.format(*item) for item in items)
    section = f"<section><h2>{heading}</h2><p>{lead}</p>{items_html}</section>"
    expected_item_texts = [text for item in items for text in item if keep_items]
    page = f"<article><h1>{number}</h1><p>{body}</p>{section}</article>"
    return page, " ".join([str(number), body, heading, lead, *expected_item_texts])


@pytest.mark.parametrize("kind", SECTION_CASES)
def test_removes_only_comment_thread_entries_from_section(kind):
    pages, articles = zip(*(make_sectioned_page(kind, number) for number in range(6)))
    assert extract_articles(pages) == list(articles)


def test_detects_comment_threads_per_host(spark):
    cases = {
        f"//{kind}.test/{n}": make_sectioned_page(kind, n)
        for kind in SECTION_CASES
        for n in range(6)
    }
    pages_df = spark.createDataFrame(
        [(0, url, page) for url, (page, _) in cases.items()], PAGES_SCHEMA
    )
    expected = {url: article for url, (_, article) in cases.items()}
    assert collect_by_key(extract_main_text(pages_df), "url", "text") == expected


@pytest.mark.usefixtures("as_if_large")
def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []

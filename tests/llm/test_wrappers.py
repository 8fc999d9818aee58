"""All sites and pages in these tests are synthetic."""

import html
import re

import pytest

from sensorferry.llm import frames, queries
from sensorferry.llm.page_trees import align, parse
from sensorferry.llm.wrappers import extract_text, induce_wrappers
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)


def extract_texts(spark, markup, host="site.example"):
    rows = ((n, f"http://{host}/{n}", page) for n, page in enumerate(markup))
    pages_df = create_corpus_df(spark, "pages", rows)
    extracted_df = extract_text(pages_df, induce_wrappers(pages_df))
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}" for text in texts)


def test_extracts_articles_from_sample_pages(spark, tables):
    expected = []
    for page in stored_rows(tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.html_extraction(spark, tables)) == sorted(
        expected
    )


def test_alignment_finds_content_without_semantic_markup(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    articles = [
        [generate_text(10 * n + i, 30) for i in range(1 + n % 3)] for n in range(9)
    ] + [["Short."]]
    markup = [
        f"<div><ul><li>Home<li>About</ul></div><div>{generate_text(900 + n % 2, 20)}</div>"
        + "<section>Only today!</section>" * (n == 4)
        + f"<div>{to_html_paragraphs(article)}<div>Buy item {n % 3}</div><p>Thanks for reading.</div>"
        + f"<div><h3>Terms</h3>{generate_text(999, 400)}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, markup) == ["\n".join(article) for article in articles]


def test_duplicate_and_revised_articles_are_not_treated_as_template(spark):
    shared_paragraphs = [generate_text(n, 40) for n in range(5)]
    articles = [[*shared_paragraphs, f"Version {n}"] for n in range(6)] + [
        shared_paragraphs
    ] * 6
    markup = [
        f"<article>{to_html_paragraphs(article)}</article>" for article in articles
    ]
    assert extract_texts(spark, markup) == ["\n".join(article) for article in articles]


def test_prefers_content_over_teasers_when_crawled_twice(spark):
    articles = [generate_text(n // 2, 100) for n in range(12)]
    markup = [
        f"<div><p>{text}</div><div><article>{generate_text(100 + n, 5)}</article></div>"
        for n, text in enumerate(articles)
    ]
    assert extract_texts(spark, markup) == articles


def test_extracts_full_article_when_crawled_three_times(spark):
    articles = [
        [f"Title {n // 3}", generate_text(n // 3, 100), f"Point {n // 3}"]
        for n in range(12)
    ]
    markup = [
        f"<div><h1>{title}</h1><p>{text}<ul><li>{point}</ul><div>Buy item {n % 3}</div></div>"
        f"<div><article>{generate_text(100 + n, 5)}</article></div>"
        for n, (title, text, point) in enumerate(articles)
    ]
    assert extract_texts(spark, markup) == ["\n".join(article) for article in articles]


def test_preserves_articles_on_host_with_mostly_near_duplicates(spark):
    shared_paragraphs = [generate_text(n, 40) for n in range(20)]
    articles = [[*shared_paragraphs, f"Version {n}"] for n in range(19)] + [
        [generate_text(50, 200)]
    ]
    markup = [
        f"<div>{to_html_paragraphs(article)}</div><div>Day {n}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, markup) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize("stock", [4, 300])
def test_removes_only_recurring_text_from_rotating_slot(spark, stock):
    articles = [generate_text(n, 50) for n in range(5 * stock)]
    slot_texts = [
        "A correction.",
        *(f"Buy item {n % stock}" for n in range(1, len(articles))),
    ]
    markup = [
        f"<div><p>{text}<div>{slot_text}</div></div>"
        for text, slot_text in zip(articles, slot_texts)
    ]
    assert extract_texts(spark, markup) == [
        f"{articles[0]}\nA correction.",
        *articles[1:],
    ]


def test_page_with_different_layout_is_its_own_pivot(spark):
    regular_pages = [
        f'<div class="story"><p>{generate_text(n, 20)}</div>' for n in range(5)
    ]
    outlier_page = (
        f"<table><tr><td><a href=/>Home</a><td>{generate_text(7, 50)}<br>End</table>"
    )
    assert (
        extract_texts(spark, [*regular_pages, outlier_page])[-1]
        == f"{generate_text(7, 50)}\nEnd"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<P>a &amp;lt; b&#233;\n  <b>c</b>d<br>e<p>1 < 2",
            ["a &lt; bé cd", "e", "1 < 2"],
        ),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><style>z</style><p title="a>b">c',
            ["c"],
        ),
        ("<nav>n</nav><form>f<input></form><aside>s</aside>a<footer>f", ["a"]),
        (
            '<p>a<span class="ad">x<span>y</span></span>b<button>c</button><p hidden>d',
            ["ab"],
        ),
        ('<article>a<div id="commentList"><article>c</article></div></article>', ["a"]),
        (
            "<header><h1>s</h1></header><article><header><h1>t</h1>by</header>a",
            ["t", "a"],
        ),
        ('<form><div class="has-sidebar"><main>a</main></div></form>', ["a"]),
        (
            '<article class="post comments-open"><h1>t</h1>a<aside>s</aside></article>',
            ["t", "a"],
        ),
        ("<div>" * 5_000 + "a" + "</b>" * 5_000 + "<p x='", ["a"]),
        ("&#" + "9" * 5_000 + ";<script>cut off", ["�"]),
    ],
    ids=range(10),
)
def test_parse_strips_markup_and_boilerplate(markup, expected):
    assert [block.text for block in parse(markup)[1]] == expected


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    page, _ = parse("<div></div><div><h2></h2><p><p></div><ul></ul>")
    pivot, _ = parse("<ul></ul><div><h2></h2><p></div>")
    assert align(page, pivot) == {"": "", "1/": "1/", "1/0/": "1/0/", "1/1/": "1/1/"}


def test_extraction_handles_edge_case_inputs(spark):
    paragraphs = [generate_text(n, 10) for n in range(20_000)]
    rows = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (None, None, "<p>x"),
    ]
    rows += [(3, "no url", "plain")] * 2 + [
        (4, "//b.example", to_html_paragraphs(paragraphs))
    ]
    rows += [
        (5, "//c.example", "<h2>h</h2><p>p</p>" * 5_000),
        (6, "//d.example", "<div>d" * 500),
    ]
    pages_df = with_conflicting_columns(create_corpus_df(spark, "pages", rows))
    extracted_df = extract_text(pages_df, induce_wrappers(pages_df))
    assert [
        text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")
    ] == [
        *("x", "", "", "plain", "plain"),
        *map("\n".join, (paragraphs, "hp" * 5_000, "d" * 500)),
    ]
    assert_conflicting_columns_preserved(extracted_df)
    assert extract_texts(spark, []) == []

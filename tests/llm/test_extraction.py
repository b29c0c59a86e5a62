"""All pages and reader comments here are made up for the tests."""

from __future__ import annotations

import html
import random
import re
from itertools import combinations, product

import pytest

from tests.llm.made_up import prose
from tests.support.compare import assert_rows_equal, read_table_rows
from wiretally.llm.extraction import (
    ExtractionCosts,
    extract_main_text,
    fit_costs,
    extract_main_blocks,
)
from wiretally.llm.html_blocks import Page
from wiretally.llm.mincut import solve_min_cut
from wiretally.llm.queries import page_texts
from wiretally.session import create_small_df

TITLE = "The title"
PARAGRAPHS = [f"{prose(60, 1)}.", "Yes.", f"{prose(45, 2)}.", "The end"]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "subtitle": f"<h2>{TITLE}</h2>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "start": "".join(f"<p>{text}" for text in PARAGRAPHS[:2]),
    "rest": "".join(f"<p>{text}" for text in PARAGRAPHS[2:]),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "lines": "<br> <br>".join(PARAGRAPHS),
    "menu": "<ul><li><a href=/>Home</a><li><a href='/a'>About us</a><li><a href=/c>Contact</ul>",
    "talk": f"<p>{prose(40, 3)}.</p>",
    "rant": f"<p>{prose(400, 4)}.</p>",
    "small": "<p>© 2025 Example. All rights reserved.</p>",
}
LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><main><article><header>{title}</header>{body}"
    "<footer>{talk}</footer></article><section id=comments><article>{talk}{talk}{talk}{talk}"
    "</article></section></main><aside>{talk}</aside><footer>{small}</footer>",
    "<div class=cookie-banner>{talk}</div><div id=header>{menu}</div><div class='page has-sidebar'>"
    "<div class=post>{title}<div class=entry-content>{body}</div></div><div class=sideBar>{talk}"
    "</div><div class=comment>{talk}</div></div><div id=footer>{small}</div>",
    "<div>{menu}</div><div><div>{title}{body}</div><div><h3>More</h3>{menu}{talk}</div></div>"
    "<div>{small}</div>",
    "<div class=a>{menu}</div><div class=b>{title}<div class=c>{divs}</div></div><div class=d>"
    "<div class=e><b>Al</b>{talk}</div><div class=e><b>Bo</b>{talk}</div></div>",
    "<div>{title}{body}</div><div>"
    + "<div class=x><a href=/u>Al</a>{talk}</div>" * 12
    + "</div>",
    "<table><tr><td colspan=2>{menu}<tr><td>{menu}<td>{title}{lines}<tr><td>{small}</table>",
    "<form id=all><nav>{menu}</nav><div>{title}{body}</div><div>{small}</div></form>",
    "<article>{title}{start}<div class=ad-slot>{talk}</div><div>Advertisement</div>{menu}"
    "<form>{talk}<button>Send</button></form>{rest}<div class=comments>{talk}</div></article>",
    "{title}<section>{start}</section><aside>{talk}</aside><section>{rest}</section>{menu}",
    "<div role=main>{title}{body}</div><div><article><a href=/n>Next</a><p>A teaser.</article>",
    "<main><div>{title}{body}</div><div><h3>3 Comments</h3><div><b>Al</b>{talk}</div></div></main>",
    "{menu}{title}{body}<div hidden>{talk}</div>{menu}",
    # The h1 is the site name, or a notice precedes the title.
    "<div id=top><h1>Site</h1>{menu}</div><div id=content>{subtitle}{body}</div><div>{small}</div>",
    "<div class=logo><h1>Site</h1></div>{menu}<article>{subtitle}{body}</article>{small}",
    "<div><p>We use cookies. By going on you accept our privacy policy.</div>{menu}{title}{body}",
    # The article is wrapped in an element that looks like boilerplate.
    "<div class='content sidebar-right'><div>{subtitle}{body}</div><div class=sidebar>{talk}</div>"
    "</div><div>{small}</div>",
    "<div class=layout-sidebar><article>{title}{body}</article><aside>{rant}</aside></div>"
    "<div class=comments>{rant}{rant}</div><div>{small}</div>",
    "<article class=comments-open>{title}{body}</article><div id=comments>{rant}</div>{small}",
    "<form><div>{menu}</div><div>{subtitle}{body}</div></form><div>{small}</div>",
    "<form>{menu}<article>{title}{body}</article></form><div class=comments>{rant}</div>{small}",
    "<nav>{menu}<article>{title}{body}</article><footer>{small}</footer>",
    # Comments are identifiable only by their DOM structure.
    "<article>{title}{body}<section><article>{talk}</article><article>{rant}</article></section>",
    "<main><article>{subtitle}{body}</article><div>"
    + "<article><b>Al</b>{talk}</article>" * 2,
    "<main><div>{title}{body}</div><div>" + "<div class=y><b>Al</b>{talk}</div>" * 2,
    "<div>{title}{body}</div><ol>" + "<li><cite>Al says:</cite>{rant}" * 2,
    # An ad interrupts the article text.
    "<div>{title}<div class=a>{start}</div><div class=ad>{talk}</div><div class=b>{rest}</div>",
    "<div><div>{title}</div><div>{start}</div><div class=advert>{talk}</div><div>{rest}</div>",
    # Less common attributes, class names and ids.
    "<div itemprop=articleBody>{title}{body}</div><div>{rant}{rant}</div>",
    "<div role=main>{title}{body}</div><div>{rant}{rant}</div>",
    "<article>{title}{body}<div class=kommentare>{talk}</div><div id=publicidad>{talk}</div>",
    "<article>{title}{body}<div class=usercomments>{talk}</div><div class=adbox>{talk}</div>",
    "<article>{title}{start}<div aria-label=Advertisement>{talk}</div>{rest}</article>",
    # The footer has no markup of its own.
    "{menu}{title}{body}{small}",
    "<div>{title}{body}<p>Copyright 2025 Example Ltd.<p>Powered by Example{menu}</div>",
    # These layouts contain no boilerplate.
    "<article>{title}{start}<div class=commentary>{rest}</div></article>",
    "<article>{title}<article>{start}</article><article>{rest}</article></article>",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_article_from_each_layout(layout):
    assert extract_main_blocks(Page(layout.format(**PARTS))) == [TITLE, *PARAGRAPHS]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a &amp; b&#33; &lt;p&gt;&nbsp;\n c<br>d", ["a & b! <p> c d"]),
        ("<P>un<b>bro</b>ken<p>1 < 2<div>x</div>y", ["unbroken", "1 < 2", "x", "y"]),
        ('<title>t</title><script>"</p><!--"</SCRIPT >a<!-- <p>b -->c<style>x', ["ac"]),
        (
            '<p title="a > b">c<![if x]><svg><text>d</text></svg><svg/>e<a href="',
            ["ce"],
        ),
        ("<b><p>a</b>b</p></p></div><i style='display: none'>c</i>", ["ab"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(6),
)
def test_parses_markup_into_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("tag", ["article", "main"])
def test_glossary_after_lead_is_not_treated_as_comments(tag):
    lead, definition = PARAGRAPHS[0], PARAGRAPHS[2]
    glossary = f"<li><b>Term</b><p>{definition}" * 2
    page = Page(
        f"<{tag}><header>{PARTS['title']}<p>{lead}</header><ul>{glossary}</ul></{tag}>"
    )
    assert extract_main_blocks(page) == [
        TITLE,
        lead,
        "Term",
        definition,
        "Term",
        definition,
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "{title}{start}<p>© A. Painter{rest}",
        "<article>{title}{body}<p>© A. Painter</article>",
    ],
)
def test_credit_within_article_is_not_treated_as_footer(layout):
    main_blocks = extract_main_blocks(Page(layout.format(**PARTS)))
    assert sorted(main_blocks) == sorted([TITLE, *PARAGRAPHS, "© A. Painter"])


def test_random_markup_yields_subsequence_of_blocks():
    rng = random.Random(2)
    fragments = re.findall("<[^>]*>", "".join(LAYOUTS)) + [*PARTS.values()] * 9
    for _ in range(2000):
        page = Page("".join(rng.choices(fragments, k=rng.randint(0, 30))))
        blocks = (block.text for block in page.blocks)
        assert all(text in blocks for text in extract_main_blocks(page))


def test_neighbour_costs_keep_block_rejected_by_classifier():
    page = Page(
        f"<article>{PARTS['talk']}<p><a href=/source>the source</a>{PARTS['talk']}"
    )
    assert "the source" in extract_main_blocks(page)
    assert "the source" not in extract_main_blocks(
        page, ExtractionCosts(adjacent=0, sibling=0)
    )


def reading_list(seed: int) -> tuple[str, str]:
    """Return the HTML and expected text of a page whose article ends in a list of links."""
    links = [prose(3 + i, (seed, i)) for i in range(3 + seed % 4)]
    items = "".join(f"<li><a href=/more>{link}</a>" for link in links)
    page = LAYOUTS[0].format(**PARTS | {"body": f"{PARTS['body']}<ul>{items}</ul>"})
    return page, "\n".join([TITLE, *PARAGRAPHS, *links])


def test_fitted_costs_extract_held_out_articles_that_defaults_truncate(spark):
    examples = [
        *map(reading_list, range(20)),
        (None, "x"),
        ("", ""),
        (PARTS["body"], None),
    ]
    costs = fit_costs(
        create_small_df(spark, examples * 2, "html string, article string")
    )
    held_out = [reading_list(seed) for seed in range(20, 30)]
    pages_df = create_small_df(spark, held_out, "html string, blocks string")
    assert_rows_equal(
        extract_main_text(pages_df, costs).select("html", "text"), held_out
    )
    assert extract_main_text(pages_df).filter("text = blocks").isEmpty()
    assert costs.weights.is_stock_label == ExtractionCosts().weights.is_stock_label


def test_fit_costs_returns_defaults_without_examples(spark):
    pages_df = create_small_df(
        spark, [(None, "x", 1)], "html string, article string, page int"
    )
    assert fit_costs(pages_df) == fit_costs(pages_df.limit(0)) == ExtractionCosts()


def test_min_cut_selects_smallest_optimal_node_set():
    rng = random.Random(1)
    for _ in range(300):
        gains = [rng.randint(-9, 9) for _ in range(rng.randint(0, 8))]
        pairs = combinations(range(len(gains)), 2)
        edges = [(a, b, rng.randint(0, 6)) for a, b in pairs if rng.random() < 0.35]

        def score_labels(labels: tuple[bool, ...]) -> tuple[int, int]:
            cut_cost = sum(cost for a, b, cost in edges if labels[a] != labels[b])
            return sum(
                gain * label for gain, label in zip(gains, labels)
            ) - cut_cost, -sum(labels)

        best_labels = max(product([False, True], repeat=len(gains)), key=score_labels)
        assert solve_min_cut(gains, edges) == list(best_labels)


def test_sample_texts_match_article_elements(spark, sample_tables):
    expected = []
    for row in read_table_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_tables), expected)


def test_extracts_expected_text_from_edge_case_pages(spark):
    lines = [f"Line {i}." for i in range(10_000)]
    expected_texts = {
        None: "",
        "": "",
        PARTS["menu"]: "",
        "<form><p>Enter your name.</form><footer>{small}</footer>".format(**PARTS): "",
        "<nav>{menu}</nav><div class=comments>{rant}</div>".format(**PARTS): "",
        "Bare text": "Bare text",
        "<p>".join(lines): "\n".join(lines),
        "<div><b>" * 10_000 + "Deep.": "Deep.",
    }
    rows = [(None, page, "old") for page in [*expected_texts, "Bare text"]]
    pages_df = create_small_df(
        spark, rows, "page_id bigint, html string, text string"
    ).coalesce(2)
    result_df = extract_main_text(pages_df).select("page_id", "html", "text")
    assert_rows_equal(
        result_df, [(None, page, expected_texts[page]) for _, page, _ in rows]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []

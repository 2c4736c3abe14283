"""Tests for main text extraction. All pages, comments and ads are synthetic."""

import html
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm.main_text import extract_main_text, extract_page_text
from stockflow.llm.wrappers import (
    MAX_WRAPPER_NODES,
    TemplateNode,
    _compute_similarity,
    align,
    infer_wrappers,
    parse_page_expression,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import prose

_LEGAL_BOILERPLATE = (
    "All rights are reserved, and nothing here may be copied without written permission. "
    * 6
)
_LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{title}</title><script>if (a<b) write("<p>no</p>")</script><body class=has-nav>
        <header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice"><p>{noise}</div>
        <main><article><h1>{title}</h1>{body}<aside>{noise}</aside><div class='ad-slot'>{noise}</div>
        <form><label>Mail</label><button>Send</button></form><!-- <p>{noise}</p> --></article>
        <section id=comments><article><p>{noise}</p></article>{comments}</section></main><footer>{noise}</footer>""",
    "opaque": """<div class=q1>{menu}</div><div class=zz><p>{legal}</p></div><div class=k><div class=m><h1>{title}</h1>
        {body}<div class=t>Tell a friend about this</div><div class=u>{menu}</div></div>
        <div class=v>{comments}</div></div><div class=w>Page made at {stamp}</div>""",
    "blog": """<header><h1>Site</h1>{menu}</header><article><header><h1>{title}</h1><p>Posted {stamp}</p></header>
        <div class=z>{body}</div><div class=y><h3>Readers write</h3>{comments}</div>
        <footer>{menu}</footer></article>""",
    "tables": """<table><tr><td colspan=2>The same banner<tr><td>{menu}<td><h1>{title}</h1><div>{body}</div>
        <tr><td>{legal}</table>""",
}


def _generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Return a random HTML page in the given layout and its expected main text."""
    blocks, body = [prose(rng, 5)], ""
    for index in range(rng.randint(2, 7)):
        tag = (
            rng.choice(["p", "p", "p", "h2", "li", "blockquote"]) if index > 1 else "p"
        )
        prefix = prose(rng, 30 if tag == "p" else 4)
        link = prose(rng, 1)
        suffix = "<a & b>"
        blocks.append(f"{prefix} {link}{suffix}")
        inner_html = (
            f"\n {prefix}  <a href='/x?a>b'><b>{link}</a>{html.escape(suffix)} "
        )
        body += (
            f"<ul><li>{inner_html}</ul>"
            if tag == "li"
            else f"<{tag}>{inner_html}</{tag}>"
        )
    comments = "".join(
        f"<div class=c><div class=n>{prose(rng, 2)}</div><p>{prose(rng, 35)}</p></div>"
        for _ in range(rng.randint(0, 9))
    )
    links = "".join(
        f"<li><a href=/{n}>{prose(rng, 3)}</a>" for n in range(rng.randint(2, 6))
    )
    menu = f"<ul>{links}</ul>"
    fields = {
        "menu": menu,
        "comments": comments,
        "noise": prose(rng, 200),
        "stamp": rng.random(),
    }
    return _LAYOUTS[layout].format(
        title=blocks[0], body=body, legal=_LEGAL_BOILERPLATE, **fields
    ), "\n".join(blocks)


def _make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")


def test_extracts_articles_from_semantic_non_semantic_and_mixed_layouts(spark):
    rng, rows, expected = random.Random(2), [], []
    for page_id in range(200):
        host = [*_LAYOUTS, "mixed"][page_id % 5]
        page, text = _generate_page(
            rng, rng.choice(list(_LAYOUTS)) if host == "mixed" else host
        )
        rows.append((page_id, f"https://{host}.example/{page_id}", page))
        expected.append((*rows[-1][:2], text))
    assert_same_rows(extract_main_text(_make_pages_df(spark, rows)).collect(), expected)


def _generate_irregular_html(rng: random.Random, n_elements: int) -> str:
    """Generate HTML elements with distinct classes so that they cannot be collapsed or aligned."""
    class_names = ("".join(rng.choices("bcfgjkqvxz", k=10)) for _ in range(n_elements))
    return "".join(f"<div class={name}>{name}</div>" for name in class_names)


@pytest.mark.parametrize(("n_irregular", "n_tasks"), [(1, 1), (20, 4)])
def test_learns_template_after_wrapper_reaches_node_limit(spark, n_irregular, n_tasks):
    rng = random.Random(3)
    irregular_pages = [
        _generate_irregular_html(rng, MAX_WRAPPER_NODES // n_irregular)
        for _ in range(n_irregular)
    ]
    articles = [
        ("full", *_generate_page(rng, layout)) for layout in ["opaque", "tables"] * 15
    ]
    articles += [articles[0]] * 10 + [
        ("small", *_generate_page(rng, "opaque")) for _ in range(5)
    ]
    articles += [("full", None, ""), ("", "<p>No host", "No host")]
    rows = [(None, "https://full.example/", page) for page in irregular_pages]
    rows += [
        (n, f"https://{host}.example/" if host else None, page)
        for n, (host, page, _) in enumerate(articles)
    ]

    actual = extract_main_text(_make_pages_df(spark, rows).coalesce(n_tasks)).collect()

    assert len(actual) == len(rows)
    text_by_page_id = {
        row.page_id: row.text for row in actual if row.page_id is not None
    }
    assert text_by_page_id == {n: text for n, (_, _, text) in enumerate(articles)}


def test_template_learned_after_node_limit_applies_to_unseen_pages(spark):
    rng = random.Random(4)
    url = "https://full.example/"
    train_pages = [
        _generate_irregular_html(rng, MAX_WRAPPER_NODES),
        *(_generate_page(rng, "opaque")[0] for _ in range(8)),
    ]
    wrappers_df = infer_wrappers(
        _make_pages_df(spark, [(0, url, page) for page in train_pages]).coalesce(1)
    )
    page, text = _generate_page(rng, "opaque")
    assert_same_rows(
        extract_main_text(
            _make_pages_df(spark, [(1, url, page)]), wrappers_df
        ).collect(),
        [(1, url, text)],
    )


def test_removes_template_lines_from_very_long_pages(spark):
    rng, rows, expected = random.Random(5), [], []
    class_names = ["".join(rng.choices("bcfgjkqvxz", k=10)) for _ in range(600)]
    for page_id in range(4):
        lines = {
            name: f"{name} {page_id}" for name in class_names[page_id : 596 + page_id]
        }
        body = [f"<p class={name}>{line}</p>" for name, line in lines.items()]
        body.insert(300 - page_id, "<div class=t>Tell a friend about this</div>")
        rows.append(
            (page_id, "https://long.example/", f"<article>{''.join(body)}</article>")
        )
        expected.append((*rows[-1][:2], "\n".join(lines.values())))
    assert_same_rows(extract_main_text(_make_pages_df(spark, rows)).collect(), expected)


@pytest.mark.parametrize("seed", range(20))
def test_divide_and_conquer_alignment_matches_full_table_score(monkeypatch, seed):
    rng = random.Random(seed)

    def make_random_node() -> TemplateNode:
        children = [
            TemplateNode(tag, parts=[TemplateNode("#text")])
            for tag in rng.sample(["p", "h2", "ul"], k=2)
        ]
        return TemplateNode(rng.choice(["div", "div a", "li"]), parts=children)

    left, right = (
        TemplateNode(
            "div", parts=[make_random_node() for _ in range(rng.randint(1, 60))]
        )
        for _ in range(2)
    )
    optimal_score = sum(
        _compute_similarity(*pair) for pair in align(left, right) if all(pair)
    )
    monkeypatch.setattr("stockflow.llm.wrappers._MAX_TABLE_CELLS", 4)
    pairs = align(left, right)

    assert sum(
        _compute_similarity(*pair) for pair in pairs if all(pair)
    ) == pytest.approx(optimal_score)
    assert [[node for node in side if node] for side in zip(*pairs)] == [
        left.parts,
        right.parts,
    ]


def test_unmarked_template_text_is_retained_without_wrapper():
    page, text = _generate_page(random.Random(1), "opaque")
    assert extract_page_text(page) == f"{text}\nTell a friend about this"


def test_mismatches_become_slots_optional_nodes_and_repeated_groups(spark):
    bodies = [
        "<h1>Books</h1><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>B<dd>2<dt>C<dd>3<dt>D<dd>4</dl>",
        "<h1>Books</h1><dl><dt>E<dd>5</dl><ul><li>x<li>y</ul>",
    ]
    rows = [
        (page_id, f"HTTP://user@Shop.example:80/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    ((host, wrapper),) = infer_wrappers(_make_pages_df(spark, rows)).collect()

    expected_expression = "<page>[<h1>[TEXT] <p>[TEXT]? <dl>[(<dt>[SLOT] <dd>[SLOT])+] <ul>[<li>[SLOT]+]?]"
    assert (host, str(TemplateNode.from_list(json.loads(wrapper)))) == (
        "shop.example",
        expected_expression,
    )


def test_preserves_text_of_edge_case_pages(spark):
    class_names = [
        "".join(random.Random(n).choices("bcfgjkqvxz", k=8))
        for n in range(MAX_WRAPPER_NODES)
    ]
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (None, None, "plain &amp; simple &#" + "9" * 5000 + ";", "plain & simple �"),
        (3, "no url", "<div>" * 5000 + "deep<p>er", "deep\ner"),
        (3, "http://b.example/", "<p>line" * 20_000, "\n".join(["line"] * 20_000)),
        (
            4,
            "http://c.example/",
            "".join(f"<p class={name}>{name}" for name in class_names),
            "\n".join(class_names),
        ),
        (
            5,
            "http://d.example/",
            "<p>1 < 2<br>a<span hidden>b</span>c<a href='",
            "1 < 2\nac",
        ),
        *[
            (
                6,
                "http://e.example/",
                "<div><h2>Copy</h2><div>of a page</div></div><nav>x</nav>",
                "Copy\nof a page",
            )
        ]
        * 5,
    ]
    result_df = extract_main_text(_make_pages_df(spark, [case[:3] for case in cases]))
    assert_same_rows(
        result_df.collect(), [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(_make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "frame",
    [
        "<form><div class='layout sidebar'>{}</div></form>",
        "<div class='post tag-cookies'>{}</div>",
        "<a>{}",
    ],
)
def test_article_container_is_not_treated_as_boilerplate(frame):
    assert (
        extract_page_text(frame.format("<h1>Title</h1><p>Body text</p>"))
        == "Title\nBody text"
    )


@pytest.mark.parametrize("depth", [100, 20_000])
@pytest.mark.parametrize(
    "frame", ["{}", "<form><div class='layout sidebar'>{}</div></form>"]
)
def test_removes_boilerplate_at_any_nesting_depth(frame, depth):
    body = "<nav>Home</nav><h1>Title</h1><p>The text of the body</p><div class=ad>Buy</div><footer>Imprint</footer>"
    assert (
        extract_page_text("<div>" * depth + frame.format(body))
        == "Title\nThe text of the body"
    )


def test_end_tag_closes_any_number_of_unclosed_elements():
    assert (
        extract_page_text("<nav>" + "<div>" * 100 + "Home</nav><p>Body text</p>")
        == "Body text"
    )


def test_learns_template_at_any_nesting_depth(spark):
    rng, rows, expected = random.Random(6), [], []
    for page_id, depth in enumerate([100, 900, 3000] * 5):
        page, text = _generate_page(rng, "opaque")
        rows.append((page_id, f"https://deep{depth}.example/", "<div>" * depth + page))
        expected.append((*rows[-1][:2], text))
    assert_same_rows(extract_main_text(_make_pages_df(spark, rows)).collect(), expected)


_HTML_FRAGMENTS = st.sampled_from(
    "<p> </p> <div> </div> <h2> </h2> <ul> <li> </ul> <td> <br> <b> one two three".split()
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(_HTML_FRAGMENTS, max_size=60).map("".join),
    st.lists(_HTML_FRAGMENTS, max_size=60).map("".join),
)
def test_collapsing_and_alignment_preserve_all_article_blocks(body, wrapper_body):
    page = f"<article><h1>Title</h1>{body}</article>"
    wrapper, _ = parse_page_expression(
        f"<article><h1>Other</h1>{wrapper_body}</article>"
    )
    assert extract_page_text(page, wrapper) == "\n".join(parse_page_expression(page)[1])

"""Main text extraction from web pages using per-host wrappers.

Each page is aligned with its host's wrapper. The alignment shows whether each text node is static
template text or a variable slot, how much prose and link text the slot holds across the host, and which
nodes are repeated records, such as reader comments. The article is the element whose slots hold the prose.
Elements explicitly marked up as navigation, ads or other boilerplate are removed first.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockflow.llm.runtime import map_slices
from stockflow.llm.wrappers import (
    TEXT_LABEL,
    TemplateNode,
    apply_counts,
    align,
    get_subtree_nodes,
    infer_wrappers,
    parse_page_expression,
    parsed_wrapper,
    with_wrappers,
)

MIN_TEMPLATE_PAGES = 3

_SHORT_NOTE_CHARS = 40

# Tags, and keywords in class names, ids and roles, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "!hidden ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer footer header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | {TEXT_LABEL, "p", "pre", "blockquote", "ul", "ol", "dl"}


@dataclass(slots=True)
class _SubtreeTotals:
    """Totals for a node and its descendants. `prose` is the mean number of non-link slot characters per page."""

    prose: float = 0
    headline_prose: float = 0
    n_chars: int = 0
    n_link_chars: int = 0
    chars_per_instance: float = 0
    has_h1: bool = False
    has_p: bool = False
    has_main: bool = False


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url` and `text` with one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are excluded.
    `wrappers` is the output of `infer_wrappers`, inferred from `pages` by default. Content not covered by a wrapper,
    and any page with a null URL or unknown host, falls back to the page's own expression tree.

    Null or empty HTML yields empty text, and there is no limit on length or nesting depth. Every input row produces
    a result, including duplicate rows and rows with null or duplicate ids. Other columns are ignored.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    pages_with_wrappers = with_wrappers(
        pages, infer_wrappers(pages) if wrappers is None else wrappers
    )
    return map_slices(
        pages_with_wrappers,
        _extract_batch,
        "page_id long, url string, text string",
        "html",
    )


def _extract_batch(batch: pa.RecordBatch) -> list:
    texts = []
    for html, wrapper, count_entries in zip(
        *(batch[name].to_pylist() for name in ("html", "wrapper", "counts"))
    ):
        counts = count_entries and {
            entry["key"]: json.loads(entry["figures"]) for entry in count_entries
        }
        texts.append(
            extract_page_text(
                html or "", parsed_wrapper(wrapper) if wrapper else None, counts
            )
        )
    return [batch["page_id"], batch["url"], texts]


def extract_page_text(
    html: str,
    wrapper: TemplateNode | None = None,
    counts: dict[int, list[int]] | None = None,
) -> str:
    root, blocks = parse_page_expression(html)
    if counts:
        apply_counts(root, wrapper, counts)
    elif wrapper:
        _apply_wrapper_stats(root, wrapper)
    _remove_boilerplate(root)
    min_template_pages = max(MIN_TEMPLATE_PAGES, root.n_pages // 10)
    totals = _compute_subtree_totals(root, min_template_pages)
    # If no prose varies, the host's pages are duplicates and repetition cannot identify template text.
    if not totals[id(root)].prose:
        min_template_pages, totals = 0, _compute_subtree_totals(root, 0)
    block_indices = {
        index
        for region in _find_article_parts(root, totals)
        for index in _iter_content_blocks(region, min_template_pages, totals)
    }
    return "\n".join(blocks[index] for index in sorted(block_indices))


def _apply_wrapper_stats(root: TemplateNode, wrapper: TemplateNode) -> None:
    """Copy the wrapper's learned statistics onto the aligned page nodes."""
    queue = [(wrapper, root)]
    for wrapper_node, node in queue:
        node.repeated |= wrapper_node.repeated
        if node.literal == wrapper_node.literal or wrapper_node.literal is None:
            node.literal, node.n_pages, node.n_instances = (
                wrapper_node.literal,
                wrapper_node.n_pages,
                wrapper_node.n_instances,
            )
            node.n_chars, node.n_link_chars = (
                wrapper_node.n_chars,
                wrapper_node.n_link_chars,
            )
        if node.parts:
            queue += filter(
                all,
                align(
                    TemplateNode(wrapper_node.label, parts=list(wrapper_node.parts)),
                    node,
                ),
            )


def _get_tag(node: TemplateNode) -> str:
    return node.label.partition(" ")[0]


def _is_template(node: TemplateNode, min_template_pages: int) -> bool:
    return node.literal is not None and 0 < min_template_pages <= node.n_pages


def _compute_subtree_totals(
    root: TemplateNode, min_template_pages: int
) -> dict[int, _SubtreeTotals]:
    """Compute the subtree totals of every node, keyed by `id(node)`."""
    totals: dict[int, _SubtreeTotals] = {}
    for node in reversed(get_subtree_nodes(root)):
        tag = _get_tag(node)
        total = totals[id(node)] = _SubtreeTotals(
            has_h1=tag == "h1", has_p=tag == "p", has_main=tag == "main"
        )
        if node.n_chars:
            total.n_chars, total.n_link_chars = node.n_chars, node.n_link_chars
            total.chars_per_instance = node.n_chars / node.n_instances
            if not _is_template(node, min_template_pages):
                total.prose = (node.n_chars - node.n_link_chars) / node.n_pages
        for child in node.parts:
            child_total = totals[id(child)]
            total.prose += child_total.prose
            total.headline_prose += (
                child_total.prose if tag == "h1" else child_total.headline_prose
            )
            total.n_chars += child_total.n_chars
            total.n_link_chars += child_total.n_link_chars
            total.chars_per_instance += child_total.chars_per_instance
            total.has_h1 |= child_total.has_h1
            total.has_p |= child_total.has_p
            total.has_main |= child_total.has_main
    return totals


def _remove_boilerplate(root: TemplateNode) -> None:
    """Remove elements marked up as boilerplate, except containers of the whole article and the article's headline."""
    totals = _compute_subtree_totals(root, 0)
    queue = [(node, False) for node in root.parts]
    for node, in_article in queue:
        tag, *keywords = node.label.split()
        if not node.is_group and (
            tag in _BOILERPLATE_TAGS or _BOILERPLATE_WORDS.intersection(keywords)
        ):
            total = totals[id(node)]
            has_headline = any(totals[id(child)].has_h1 for child in node.parts)
            is_article_container = (
                has_headline
                and tag != "header"
                and total.has_p
                and 2 * total.prose > totals[id(root)].prose
            )
            is_article_header = in_article and "header" in (tag, *keywords)
            if not (
                is_article_container
                or total.has_main
                or (is_article_header and tag in _HEADINGS)
            ):
                node.parts = (
                    [
                        descendant
                        for descendant in get_subtree_nodes(node)[1:]
                        if _get_tag(descendant) == "h1"
                    ]
                    if is_article_header
                    else []
                )
        queue += [
            (child, in_article or tag in ("article", "main")) for child in node.parts
        ]
    for node in reversed(get_subtree_nodes(root)):
        node.parts = [
            child for child in node.parts if child.parts or child.label == TEXT_LABEL
        ]


def _iter_children(node: TemplateNode) -> Iterator[TemplateNode]:
    for child in node.parts:
        yield from _iter_children(child) if child.is_group else [child]


def _find_body_path(
    root: TemplateNode, totals: dict[int, _SubtreeTotals]
) -> list[TemplateNode]:
    """Return the path from the root to the element whose direct prose children score highest.

    Elements within `<article>` or `<main>` rank first. Prose is scored per instance, so that a long comment
    thread cannot outscore the article by volume.
    """
    candidates, parents = [], {}
    stack = [(root, None, False)]
    while stack:
        node, enclosing_article, has_sibling_headline = stack.pop()
        enclosing_article = (
            node if _get_tag(node) in ("article", "main") else enclosing_article
        )
        children = list(_iter_children(node))
        prose = sum(
            totals[id(child)].prose
            for child in children
            if _get_tag(child) in _PROSE_TAGS
        )
        has_headline = any(_get_tag(child) == "h1" for child in children)
        score = (
            prose
            * node.n_pages
            / node.n_instances
            * (1 + 2 * (has_headline or has_sibling_headline))
        )
        has_article_prose = bool(enclosing_article and prose)
        candidates.append(
            (
                (
                    has_article_prose and totals[id(enclosing_article)].has_h1,
                    has_article_prose,
                    score,
                ),
                node,
            )
        )
        for child in reversed(children):
            if _get_tag(child) not in _PROSE_TAGS:
                parents[id(child)] = node
                stack.append((child, enclosing_article, has_headline))

    path = [max(candidates, key=itemgetter(0))[1]]
    while path[-1] is not root:
        path.append(parents[id(path[-1])])
    return path[::-1]


def _find_article_parts(
    root: TemplateNode, totals: dict[int, _SubtreeTotals]
) -> list[TemplateNode]:
    """Return the element containing the article, plus its headline and lead if they are outside it."""

    def has_variable_prose(node: TemplateNode) -> bool:
        return totals[id(node)].prose > 0

    path = _find_body_path(root, totals)
    articles = [node for node in path if _get_tag(node) == "article"]
    section_parents = [
        parent
        for parent, child in zip(path, path[1:])
        if child.repeated or _get_tag(child) == "section"
    ]
    titled_articles = [node for node in articles if totals[id(node)].has_h1]
    region = (titled_articles or articles or section_parents or path)[-1]
    ancestors = path[: [node is region for node in path].index(True)]
    if not ancestors or totals[id(region)].has_h1:
        return [region]
    siblings = (
        []
        if articles
        else [
            child
            for child in _iter_children(ancestors[-1])
            if _get_tag(child) in _HEADINGS | {"p"}
        ]
    )
    headline_ancestors = (
        ancestor
        for ancestor in reversed(ancestors)
        if totals[id(ancestor)].headline_prose
    )
    headlines = (
        node
        for ancestor in headline_ancestors
        for node in get_subtree_nodes(ancestor)
        if _get_tag(node) == "h1"
    )
    return [
        region,
        *filter(has_variable_prose, siblings),
        *islice(filter(has_variable_prose, headlines), 1),
    ]


def _is_comment_section(node: TemplateNode, totals: dict[int, _SubtreeTotals]) -> bool:
    """Check whether a node looks like reader comments: repeated records that start with short text, such as a name."""
    if _get_tag(node) == "article":
        return not totals[id(node)].has_h1
    if not (
        node.repeated and _get_tag(node) == "div" and len(node.parts) > 1
    ) or _get_tag(node.parts[0]) in _HEADINGS | {"p"}:
        return False
    return totals[id(node.parts[0])].chars_per_instance < _SHORT_NOTE_CHARS


def _iter_content_blocks(
    region: TemplateNode, min_template_pages: int, totals: dict[int, _SubtreeTotals]
) -> Iterator[int]:
    """Yield a region's block indices, skipping template text, link lists and comments. Plain paragraphs are kept."""
    region_min_pages = min_template_pages and max(
        min_template_pages, region.n_pages // 2
    )
    stack = [region]
    while stack:
        node = stack.pop()
        if node.label == "p" or _get_tag(node) == "h1":
            yield from (
                index
                for descendant in get_subtree_nodes(node)
                for index in descendant.blocks
            )
            continue
        is_link_dense = 4 * totals[id(node)].n_link_chars > 3 * totals[id(node)].n_chars
        is_prunable = not (
            node is region
            or node.is_group
            or _get_tag(node) in _HEADINGS
            or node.label == TEXT_LABEL
        )
        if not (
            is_prunable and (is_link_dense or _is_comment_section(node, totals))
        ) and not _is_template(node, region_min_pages):
            yield from node.blocks
            stack += node.parts

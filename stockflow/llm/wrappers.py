"""Infer a wrapper (a union-free regular expression) for the pages of each host.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from
large web sites" (2001). The first page is the initial wrapper, and each subsequent page is aligned with it.
Differing texts become slots, similar adjacent nodes become repeated groups, and unmatched nodes
become optional. Two wrappers can be aligned in the same way, so each task pre-aggregates its pages
and only wrappers are shuffled, regardless of how many pages a host has.

A wrapper is joined to every page of its host, so it must stay small. If it reaches the size limit, the host's
pages are read again and Spark counts all their nodes, including those that did not fit in the wrapper.
"""

from __future__ import annotations

import functools
import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    nullif,
    pmod,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from stockflow.llm.html_tokens import CLOSE, OPEN, tokenize
from stockflow.llm.runtime import map_partitions, map_slices, slices, store

TEXT_LABEL = "#text"
MAX_GROUP_NODES = 4
MAX_WRAPPER_NODES = 1000

# Generic layout elements, whose tag does not indicate their purpose.
_LAYOUT_TAGS = frozenset("div section table td tr".split())
_OUTLINE_DEPTH = 3
_MAX_TABLE_CELLS = 250_000
_HOSTS_IN_MEMORY = 256
_N_SALT_BUCKETS = 64


@dataclass(slots=True)
class TemplateNode:
    """An element, a group of adjacent nodes, or a text block, with the statistics observed at its position.

    A text node stores its checksum in `literal` while the text is constant, and becomes a slot once it varies. In a
    single page's expression, `blocks` holds the indices of the text blocks that the node represents.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    literal: int | None = None
    n_pages: int = 1
    n_instances: int = 1
    n_chars: int = 0
    n_link_chars: int = 0
    parts: list[TemplateNode] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        rendered: dict[int, str] = {}
        for node in reversed(get_subtree_nodes(self)):
            inner = " ".join(rendered.pop(id(child)) for child in node.parts)
            if node.label == TEXT_LABEL:
                body = "SLOT" if node.literal is None else "TEXT"
            else:
                body = f"({inner})" if node.is_group else f"<{node.label}>[{inner}]"
            rendered[id(node)] = (
                body + ("", "?", "+", "*")[node.optional + 2 * node.repeated]
            )
        return rendered[id(self)]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    def to_list(self) -> list[list]:
        """Flatten breadth-first to one row per node, ending with its child count. This avoids JSON nesting limits."""
        rows = []
        for node in get_subtree_nodes(self):
            counts = [node.n_pages, node.n_instances, node.n_chars, node.n_link_chars]
            rows.append(
                [
                    node.label,
                    node.optional,
                    node.repeated,
                    node.literal,
                    *counts,
                    len(node.parts),
                ]
            )
        return rows

    @classmethod
    def from_list(cls, rows: list[list]) -> TemplateNode:
        nodes = [cls(*row[:-1]) for row in rows]
        descendants = iter(nodes[1:])
        for node, row in zip(nodes, rows):
            node.parts = list(islice(descendants, row[-1]))
        return nodes[0]


def get_subtree_nodes(root: TemplateNode) -> list[TemplateNode]:
    """Return the node and all its descendants in breadth-first order."""
    nodes = [root]
    for node in nodes:
        nodes += node.parts
    return nodes


@functools.lru_cache(maxsize=256)
def parsed_wrapper(wrapper: str) -> TemplateNode:
    return TemplateNode.from_list(json.loads(wrapper))


def extract_host(url: Column) -> Column:
    """Return the lowercase host name of a URL, or null if it has none."""
    return nullif(
        lower(
            regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
        ),
        lit(""),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host` with the `wrapper` inferred from its pages, as JSON for `TemplateNode.from_list`.

    Pages without a host are dropped, null html is treated as an empty page, and duplicate rows are counted. A host
    whose wrapper reaches `MAX_WRAPPER_NODES` gets an extra row for every position key and text key shared by at least
    two of its pages, with no limit. These rows are keyed `host/key` and hold the statistics for `apply_counts`.
    """
    host_pages = pages.select(
        extract_host(col("url").cast("string")).alias("host"),
        col("html").cast("string"),
    )
    schema = "host string, wrapper string"
    wrappers = map_partitions(
        host_pages.filter("host IS NOT NULL"), _build_partial_wrappers, schema
    )
    for partition_keys in (
        ["host", pmod(xxhash64("wrapper"), lit(_N_SALT_BUCKETS))],
        ["host"],
    ):
        by_host = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_partitions(by_host, _merge_partial_wrappers, schema)
    wrappers = store(wrappers, "wrappers")
    full_wrappers = _filter_full_wrappers(wrappers)
    return (
        wrappers
        if full_wrappers.isEmpty()
        else wrappers.union(
            store(_count_nodes(host_pages.join(full_wrappers, "host")), "part-counts")
        )
    )


def with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each page to its host's `wrapper` and, if that is full, to the host-level `counts` for the page's nodes."""
    pages = pages.withColumn("host", extract_host(col("url")))
    is_count_row = col("host").contains("/")
    counts = wrappers.filter(is_count_row).selectExpr(
        "substring_index(host, '/', 1) AS host",
        "bigint(substring_index(host, '/', -1)) AS key",
        "wrapper AS figures",
    )
    wrappers = wrappers.filter(~is_count_row).select("host", "wrapper")
    full_wrappers = _filter_full_wrappers(wrappers)
    counts_type = "array<struct<key: long, figures: string>>"
    pages_with_counts = pages.withColumn("counts", lit(None).cast(counts_type))
    if not full_wrappers.isEmpty():
        pages = pages.withColumn(
            "digest", unhex(sha2(concat_ws("/", "host", "html"), 256))
        )
        page_keys = map_slices(
            pages.join(full_wrappers, "host"),
            _extract_page_keys,
            "host string, digest binary, keys array<long>",
            "html",
        )
        page_counts = page_keys.select(
            "host", "digest", explode("keys").alias("key")
        ).join(counts, ["host", "key"])
        page_counts = page_counts.groupBy("digest").agg(
            collect_set(struct("key", "figures")).alias("counts")
        )
        overflow_pages = pages.join(full_wrappers, "host", "left_semi").join(
            store(page_counts, "page-counts"), "digest", "left"
        )
        pages_with_counts = pages_with_counts.join(
            full_wrappers, "host", "left_anti"
        ).unionByName(overflow_pages.drop("digest"))
    return pages_with_counts.join(wrappers, "host", "left").drop("host")


def _filter_full_wrappers(wrappers: DataFrame) -> DataFrame:
    """Return wrappers that may have dropped nodes at any stage. Counts JSON nodes by their leading label."""
    return wrappers.filter(regexp_count("wrapper", lit(r'\["')) >= MAX_WRAPPER_NODES)


def _count_nodes(pages_with_wrappers: DataFrame) -> DataFrame:
    """Aggregate statistics by host and key. Single-page keys are omitted, as that page's expression has the values."""
    schema = "host string, key long, repeated long, n_instances long, n_chars long, n_link_chars long"
    stats = array(
        count("*"),
        F.max("repeated"),
        *map(F.sum, ["n_instances", "n_chars", "n_link_chars"]),
    )
    counts = (
        map_slices(pages_with_wrappers, _extract_node_rows, schema, "html")
        .groupBy("host", "key")
        .agg(stats.alias("figures"))
    )
    return counts.filter("figures[0] > 1").selectExpr(
        "concat(host, '/', key) AS host", "to_json(figures) AS wrapper"
    )


def _iter_keyed_pages(
    batch: pa.RecordBatch,
) -> Iterator[list[tuple[TemplateNode, int, int | None]]]:
    for html, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"]):
        yield _compute_node_keys(
            parse_page_expression(html or "")[0], parsed_wrapper(wrapper.as_py())
        )


def _extract_node_rows(batch: pa.RecordBatch) -> list:
    rows = []
    for host, keyed_nodes in zip(batch["host"].to_pylist(), _iter_keyed_pages(batch)):
        for node, position_key, _ in keyed_nodes:
            rows.append(
                (
                    host,
                    position_key,
                    int(node.repeated),
                    node.n_instances,
                    node.n_chars,
                    node.n_link_chars,
                )
            )
        rows += {
            (host, text_key, 0, 0, 0, 0)
            for _, _, text_key in keyed_nodes
            if text_key is not None
        }
    return [list(column) for column in zip(*rows)]


def _extract_page_keys(batch: pa.RecordBatch) -> list:
    keys = [
        list({key for _, *node_keys in keyed_nodes for key in node_keys} - {None})
        for keyed_nodes in _iter_keyed_pages(batch)
    ]
    return [batch["host"], batch["digest"], keys]


def _hash_key(*values: int | str) -> int:
    return int.from_bytes(
        hashlib.blake2b(repr(values).encode(), digest_size=8).digest(), signed=True
    )


def _compute_node_keys(
    root: TemplateNode, wrapper: TemplateNode
) -> list[tuple[TemplateNode, int, int | None]]:
    """Return each node of a page with its position key and, if it has a literal, its text key.

    The position key identifies the aligned wrapper node, falling back to the node's label and its rank among nodes
    with that label in the parent element. The text key hashes the label path and the checksum, ignoring siblings.
    """
    node_indices = {
        id(node): index for index, node in enumerate(get_subtree_nodes(wrapper))
    }
    keyed_nodes = []
    queue = [(root, wrapper, 0, 0, Counter())]
    for node, wrapper_node, parent_key, path_hash, ranks in queue:
        if id(wrapper_node) in node_indices:
            position_key = node_indices[id(wrapper_node)]
        else:
            ranks[node.label] += 1
            position_key = _hash_key(parent_key, node.label, ranks[node.label])
        keyed_nodes.append(
            (
                node,
                position_key,
                None if node.literal is None else _hash_key(path_hash, node.literal),
            )
        )
        if node.parts:
            if not node.is_group:
                parent_key, path_hash, ranks = (
                    position_key,
                    _hash_key(path_hash, node.label),
                    Counter(),
                )
            pairs = align(
                TemplateNode(
                    node.label, parts=list(wrapper_node.parts) if wrapper_node else []
                ),
                node,
            )
            queue += [
                (child, wrapper_child, parent_key, path_hash, ranks)
                for wrapper_child, child in pairs
                if child
            ]
    return keyed_nodes


def apply_counts(
    root: TemplateNode, wrapper: TemplateNode, counts: dict[int, list[int]]
) -> None:
    """Apply position statistics to a page's nodes. A text found on fewer pages than its position becomes a slot."""
    for node, position_key, text_key in _compute_node_keys(root, wrapper):
        if position_key in counts:
            (
                node.n_pages,
                repeated,
                node.n_instances,
                node.n_chars,
                node.n_link_chars,
            ) = counts[position_key]
            node.repeated |= bool(repeated)
        n_pages_with_text = counts[text_key][0] if text_key in counts else 1
        if n_pages_with_text < node.n_pages:
            node.literal = None
        else:
            node.n_pages = n_pages_with_text


def _serialize_wrappers(
    builders: Iterable[tuple[str, _WrapperBuilder]],
) -> Iterator[list]:
    for chunk in batched(builders, _HOSTS_IN_MEMORY):
        yield [
            [host for host, _ in chunk],
            [
                json.dumps(builder.root.to_list(), separators=(",", ":"))
                for _, builder in chunk
            ],
        ]


def _build_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    builders: dict[str, _WrapperBuilder] = {}
    for chunk in (chunk for batch in batches for chunk in slices(batch, "html")):
        for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            if host not in builders and len(builders) == _HOSTS_IN_MEMORY:
                yield from _serialize_wrappers(builders.items())
                builders = {}
            builders.setdefault(host, _WrapperBuilder()).absorb(
                parse_page_expression(html or "")[0]
            )
    yield from _serialize_wrappers(builders.items())


def _merge_partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["host"].to_pylist(), batch["wrapper"].to_pylist())
    )

    def merge_by_host() -> Iterator[tuple[str, _WrapperBuilder]]:
        for host, group in groupby(rows, itemgetter(0)):
            builder = _WrapperBuilder()
            for _, wrapper in group:
                builder.absorb(TemplateNode.from_list(json.loads(wrapper)))
            yield host, builder

    return _serialize_wrappers(merge_by_host())


def parse_page_expression(html: str) -> tuple[TemplateNode, list[str]]:
    """Parse a page into an expression with repeats collapsed. Return its root and the page's text blocks."""
    stack, blocks = [TemplateNode("page")], []
    for kind, value, link_chars in tokenize(html):
        if kind == OPEN:
            stack.append(TemplateNode(value))
        elif kind == CLOSE:
            element = stack.pop()
            if element.parts:
                _append_and_collapse_repeats(stack[-1].parts, element)
        else:
            checksum = zlib.crc32(value.encode())
            text_node = TemplateNode(
                TEXT_LABEL,
                literal=checksum,
                n_chars=len(value),
                n_link_chars=link_chars,
                blocks=[len(blocks)],
            )
            _append_and_collapse_repeats(stack[-1].parts, text_node)
            blocks.append(value)
    return stack[0], blocks


def _get_label_paths(node: TemplateNode, depth: int) -> set[tuple]:
    """Return the label paths below a node. A path to a text node ends with whether that text is mostly links."""
    if node.label == TEXT_LABEL or not depth:
        return {(2 * node.n_link_chars > node.n_chars,)}
    paths = set()
    for child in node.parts:
        paths |= (
            _get_label_paths(child, depth)
            if child.is_group
            else {
                (child.label, *subpath)
                for subpath in _get_label_paths(child, depth - 1)
            }
        )
    return paths


def _compute_similarity(left: TemplateNode, right: TemplateNode) -> float:
    """Return 0 for different labels, 2 for equal non-layout labels, or else 1 + the Jaccard index of the label paths."""
    if left.label != right.label:
        return 0
    if left.label.partition(" ")[0] not in _LAYOUT_TAGS:
        return 2
    left_paths = _get_label_paths(left, _OUTLINE_DEPTH)
    right_paths = _get_label_paths(right, _OUTLINE_DEPTH)
    return 1 + len(left_paths & right_paths) / max(len(left_paths | right_paths), 1)


def _are_similar(left: list[TemplateNode], right: list[TemplateNode]) -> bool:
    return len(left) == len(right) and all(
        _compute_similarity(left_node, right_node) > 1.5
        for left_node, right_node in zip(left, right)
    )


def _make_group(nodes: list[TemplateNode]) -> TemplateNode:
    """Wrap the nodes in a group. They may represent one instance of it, or all instances merged into a wrapper."""
    label = f"({', '.join(node.label for node in nodes)})"
    n_pages = max(node.n_pages for node in nodes)
    return TemplateNode(label, n_pages=n_pages, n_instances=n_pages, parts=nodes)


def _append_and_collapse_repeats(
    nodes: list[TemplateNode], new_node: TemplateNode
) -> None:
    """Append a node to a page's sequence, and collapse the tail if it now repeats the preceding nodes."""
    nodes.append(new_node)
    for period in range(1, min(MAX_GROUP_NODES + 1, len(nodes))):
        tail, previous = nodes[-period:], nodes[-period - 1]
        if previous.is_group and _are_similar(previous.parts, tail):
            nodes[-period:] = [_make_group(tail)]
        elif previous.label != new_node.label or not _are_similar(
            nodes[-2 * period : -period], tail
        ):
            continue
        elif period > 1:
            if any(node.is_group for node in tail):
                continue
            nodes[-2 * period :] = [
                _make_group(nodes[-2 * period : -period]),
                _make_group(tail),
            ]
        repeated_node = nodes.pop()
        _SAME_PAGE_MERGER.merge(nodes[-1], repeated_node)
        nodes[-1].repeated = True
        return


def _wrap_known_groups(
    nodes: list[TemplateNode], reference_nodes: list[TemplateNode]
) -> None:
    """Wrap each run of nodes that matches a repeated group in `reference_nodes` in a group of its own."""
    for group in (node for node in reference_nodes if node.is_group):
        period, start = len(group.parts), 0
        while period > 1 and start + period <= len(nodes):
            window = nodes[start : start + period]
            if (
                window[0].label == group.parts[0].label
                and _make_group(window).label == group.label
            ):
                nodes[start : start + period] = [_make_group(window)]
            start += 1


def align(
    left: TemplateNode, right: TemplateNode
) -> list[tuple[TemplateNode | None, TemplateNode | None]]:
    """Align the children of two nodes in order for maximum total similarity. Unmatched children pair with None."""
    left_children = left.parts
    right_children = right.parts
    if _are_similar(left_children, right_children):
        return list(zip(left_children, right_children))
    _wrap_known_groups(left_children, right_children)
    _wrap_known_groups(right_children, left_children)
    return _align_sequences(left_children, right_children)


def _align_sequences(
    left: list[TemplateNode], right: list[TemplateNode]
) -> list[tuple[TemplateNode | None, TemplateNode | None]]:
    """Align optimally in linear memory. Long lists use common prefix/suffix trimming and Hirschberg's algorithm."""
    if len(left) < 2 or len(left) * len(right) <= _MAX_TABLE_CELLS:
        return _align_with_dp_table(left, right)
    if prefix_len := _common_prefix_length(left, right):
        return [
            *zip(left[:prefix_len], right[:prefix_len]),
            *_align_sequences(left[prefix_len:], right[prefix_len:]),
        ]
    if suffix_len := _common_prefix_length(left[::-1], right[::-1]):
        return [
            *_align_sequences(left[:-suffix_len], right[:-suffix_len]),
            *zip(left[-suffix_len:], right[-suffix_len:]),
        ]
    first_half = left[: len(left) // 2]
    second_half = left[len(left) // 2 :]
    split = int(
        np.argmax(
            _compute_alignment_scores(first_half, right)
            + _compute_alignment_scores(second_half[::-1], right[::-1])[::-1]
        )
    )
    return [
        *_align_sequences(first_half, right[:split]),
        *_align_sequences(second_half, right[split:]),
    ]


def _common_prefix_length(left: list[TemplateNode], right: list[TemplateNode]) -> int:
    """Count the leading node pairs with maximum similarity, which no other alignment can improve on."""
    return sum(
        1
        for _ in takewhile(
            lambda similarity: similarity == 2, map(_compute_similarity, left, right)
        )
    )


def _compute_alignment_scores(
    left: list[TemplateNode], right: list[TemplateNode]
) -> np.ndarray:
    """Return the best alignment score of `left` against each prefix of `right`."""
    indices_by_signature, indices_by_label = {}, {}
    for j, node in enumerate(right):
        indices_by_signature.setdefault(
            (node.label, frozenset(_get_label_paths(node, _OUTLINE_DEPTH))), []
        ).append(j)
    for (label, _), indices in indices_by_signature.items():
        indices_by_label.setdefault(label, []).append(np.array(indices))
    scores = np.zeros(len(right) + 1)
    for node in (node for node in left if node.label in indices_by_label):
        match_scores = np.zeros_like(scores)
        for indices in indices_by_label[node.label]:
            match_scores[indices + 1] = scores[indices] + _compute_similarity(
                node, right[indices[0]]
            )
        scores = np.maximum(scores, np.maximum.accumulate(match_scores))
    return scores


def _align_with_dp_table(
    left: list[TemplateNode], right: list[TemplateNode]
) -> list[tuple[TemplateNode | None, TemplateNode | None]]:
    right_labels = {node.label for node in right}
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        # Most nodes of a large wrapper have no match on a given page, so they do not affect the scores.
        if left[i].label not in right_labels:
            scores[i] = scores[i + 1]
            continue
        for j in reversed(range(len(right))):
            scores[i][j] = max(
                scores[i + 1][j + 1] + _compute_similarity(left[i], right[j]),
                scores[i + 1][j],
                scores[i][j + 1],
            )

    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        similarity = _compute_similarity(left[i], right[j])
        is_match = similarity > 0 and scores[i][j] == scores[i + 1][j + 1] + similarity
        take_left = is_match or scores[i][j] == scores[i + 1][j]
        take_right = is_match or not take_left
        pairs.append((left[i] if take_left else None, right[j] if take_right else None))
        i, j = i + take_left, j + take_right
    return [
        *pairs,
        *((node, None) for node in left[i:]),
        *((None, node) for node in right[j:]),
    ]


class _ExpressionMerger:
    """Generalises an expression so that it also matches another subtree of the same page."""

    def merge(self, target: TemplateNode, source: TemplateNode) -> None:
        stack = [(target, source)]
        while stack:
            stack += reversed(self._merge_level(*stack.pop()))

    def _merge_level(
        self, target: TemplateNode, source: TemplateNode
    ) -> list[tuple[TemplateNode, TemplateNode]]:
        """Merge `source` into `target` at this level, and return the child pairs that still need merging."""
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.n_instances += source.n_instances
        self._record(target, source)
        if target.label == TEXT_LABEL:
            target.literal = (
                target.literal if target.literal == source.literal else None
            )
            target.n_chars += source.n_chars
            target.n_link_chars += source.n_link_chars
            return []
        children, pairs = [], []
        for target_child, source_child in align(target, source):
            if target_child and source_child:
                pairs.append((target_child, source_child))
                children.append(target_child)
            elif unmatched := target_child or self._admit(source_child):
                unmatched.optional = True
                children.append(unmatched)
        target.parts = children
        return pairs

    def _record(self, target: TemplateNode, source: TemplateNode) -> None:
        target.blocks += source.blocks

    def _admit(self, subtree: TemplateNode) -> TemplateNode | None:
        return subtree


class _WrapperBuilder(_ExpressionMerger):
    """Builds a host's wrapper from pages and other wrappers. Nodes over the limit are handled by `_count_nodes`."""

    def __init__(self):
        self.root: TemplateNode | None = None
        self._room = MAX_WRAPPER_NODES

    def absorb(self, source: TemplateNode) -> None:
        if self.root:
            self.merge(self.root, source)
        else:
            self.root = self._admit(source)

    def _record(self, target: TemplateNode, source: TemplateNode) -> None:
        target.n_pages += source.n_pages

    def _admit(self, subtree: TemplateNode) -> TemplateNode | None:
        admitted: list[TemplateNode] = []
        stack = [(subtree, admitted)]
        while stack and self._room:
            node, siblings = stack.pop()
            self._room -= 1
            siblings.append(node)
            children, node.parts, node.blocks = node.parts, [], []
            stack += [(child, node.parts) for child in reversed(children)]
        return subtree if admitted else None


_SAME_PAGE_MERGER = _ExpressionMerger()

"""Unoptimized pure-Python reference implementations of the operators. Input rows must be in corpus order."""

import re
from collections import Counter, defaultdict

from tests.llm.corpus import Rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_similar(left: frozenset, right: frozenset, least: int) -> bool:
    if not left or 100 * min(len(left), len(right)) < least * max(
        len(left), len(right)
    ):
        return False
    intersection_size = len(left & right)
    return 100 * intersection_size >= least * (
        len(left) + len(right) - intersection_size
    )


def without_similar_lines(rows: Rows, least: int) -> Rows:
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(re.findall(r"[^ \t\r]+", line))
            if not any(is_similar(tokens, seen_tokens, least) for seen_tokens in seen):
                retained_lines.append(line)
            seen.add(tokens)
        results[doc_id, text] = text and "\n".join(retained_lines)
    return [(row[0], results[row]) for row in rows]


def near_duplicate_groups(rows: Rows, width: int, least: int) -> list[tuple]:
    """Return each row's document ID, distinct shingle count, component ID and link count."""
    shingle_sets = []
    for _, text in rows:
        words = WORD.findall(lowercase_ascii(text))
        shingle_sets.append(
            frozenset(
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            )
        )
    indices = range(len(shingle_sets))
    neighbors = [
        [
            j
            for j in indices
            if j != i and is_similar(shingle_sets[i], shingle_sets[j], least)
        ]
        for i in indices
    ]
    roots: dict[int, int] = {}
    for start in range(len(rows)):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbors[node]
    return [
        (rows[i][0], len(shingle_sets[i]), rows[roots[i]][0], len(neighbors[i]))
        for i in range(len(rows))
    ]


def remove_duplicate_substrings(rows: Rows, window: int) -> list[tuple]:
    """Return each row's document ID, size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return [results[row] for row in rows]


def compute_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def contamination(rows: Rows, benchmark: Rows, width: int) -> list[tuple]:
    """Return each row's document ID, word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = BENCHMARK_WORD.findall(lowercase_ascii(text))
        for pos in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[tuple(words[pos : pos + width])].add(item_id)
    results = []
    for doc_id, text in rows:
        words = BENCHMARK_WORD.findall(lowercase_ascii(text))
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for pos in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[pos : pos + length])):
                    matched_positions.update(range(pos + 1, pos + length + 1))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results

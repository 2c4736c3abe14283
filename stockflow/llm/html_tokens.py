"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks."""

import functools
import html
import re
from collections import defaultdict
from collections.abc import Iterator

OPEN, CLOSE, TEXT = range(3)

# HTML elements that start a new text block, void elements, and elements whose content is not text.
_BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "audio|canvas|iframe|noscript|script|select|style|svg|template|textarea|title|video"
)

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that prevent this.
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_INLINE_CONTENT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
        |[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@functools.lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, the words in its class, id, role and itemprop, and `!hidden` if it is hidden."""
    attr_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    # Skip modifiers such as `tag-cookies` or `has-sidebar`, which describe a property of the element, not its role.
    names = [
        name
        for name in names
        if not name.startswith(("tag-", "category-", "has-", "with-", "no-"))
    ]
    words = {word.lower() for word in _NAME_WORD.findall(" ".join(names))}
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attr_values.get("style", ""))
    ):
        words.add("!hidden")
    return " ".join([tag, *sorted(words)])


def _depth_after(
    tag: str, is_end_tag: bool, open_tags: list[str], tag_depths: dict[str, list[int]]
) -> int:
    """Return how many open elements remain open at a block-level tag, applying the implied end tag rules.

    `tag_depths` maps each tag to its positions in `open_tags`, so unmatched end tags do not require a stack scan.
    """
    depth = len(open_tags)
    if is_end_tag:
        return tag_depths[tag][-1] if tag_depths[tag] else depth
    if tag in _IMPLIED_END_TAG_RULES:
        close_depth, scope_depth = (
            max([-1, *(tag_depths[name][-1] for name in tags if tag_depths[name])])
            for tags in _IMPLIED_END_TAG_RULES[tag]
        )
        if close_depth > scope_depth:
            return close_depth
    return depth - 1 if depth and open_tags[-1] in _INLINE_CONTENT_TAGS else depth


def tokenize(page: str) -> Iterator[tuple[int, str, int]]:
    """Yield `(OPEN, label, 0)`, `(CLOSE, "", 0)` and `(TEXT, block, link character count)` tokens.

    Inline markup is stripped, character references are decoded, and whitespace within a block is collapsed.
    Scripts, styles, comments and form controls produce no text. A line break tag ends a block. Nesting depth is
    unlimited.
    """
    open_tags: list[str] = []
    tag_depths: dict[str, list[int]] = defaultdict(list)
    text_buffer: list[str] = []
    link_chars = 0
    in_link = False
    suppressed_tags = []
    parts = [*_MARKUP.split(page), None, "", "br", ""]
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not suppressed_tags:
            text_buffer.append(_unescape(text))
            link_chars += len(text_buffer[-1].strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _BLOCKS and tag not in ("br", "hr"):
            in_link = not slash if tag == "a" else in_link
            if suppressed_tags and tag == suppressed_tags[-1]:
                suppressed_tags = (
                    suppressed_tags[:-1] if slash else [*suppressed_tags, tag]
                )
            elif not (
                suppressed_tags or slash or tag in _VOID_TAGS
            ) and _is_hidden_or_control(tag, attributes):
                suppressed_tags = [tag]
            continue

        if text_buffer and (block := " ".join("".join(text_buffer).split())):
            yield TEXT, block, min(link_chars, len(block))
        text_buffer, link_chars = [], 0
        if tag in _BLOCKS:
            suppressed_tags = []
            depth = _depth_after(tag, bool(slash), open_tags, tag_depths)
            while len(open_tags) > depth:
                in_link = in_link and open_tags[-1] in _INLINE_CONTENT_TAGS
                tag_depths[open_tags.pop()].pop()
                yield CLOSE, "", 0
            if not slash:
                tag_depths[tag].append(len(open_tags))
                open_tags.append(tag)
                yield OPEN, _build_label(tag, attributes) if attributes else tag, 0
    for _ in open_tags:
        yield CLOSE, "", 0


def _is_hidden_or_control(tag: str, attributes: str) -> bool:
    """Return whether an inline element is hidden or is a form control."""
    may_be_hidden = tag not in ("html", "body") and (
        "hidden" in attributes or "none" in attributes
    )
    return tag in ("button", "label") or (
        may_be_hidden and "!hidden" in _build_label(tag, attributes)
    )


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: code points have at most seven digits, and Python rejects very long integer strings.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )

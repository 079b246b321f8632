"""Parse a page's HTML, even if malformed, into a tree of branches and their text blocks.

A branch is a container element, or a paragraph distinguished by a class or id. Plain paragraphs, headings and list
items are text blocks of the enclosing branch. A branch is identified by its path from the root, so the same part of a
site's template has the same node id on every page.
"""

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# HTML elements grouped by layout behavior.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td "
    "ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS.union(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary th tr".split()
)
LABEL_TAGS = HEADING_TAGS.union("caption dt legend summary th".split())
OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Prior importance multipliers for a declared article and for content outside it, before any cross-page comparison.
ARTICLE_PRIOR, BESIDE_PRIOR = 100.0, 0.1

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S*")
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Branch:
    """A node of the page's tree. ``style`` is the sequence of its children's labels."""

    place: int
    node: int
    label: str
    parent: "Branch | None" = None
    tag: str = ""
    boilerplate: bool = False
    declared_main: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


class Outline(NamedTuple):
    """A page's branches, its (branch index, text) blocks in order, and the indices of label blocks such as headings.

    For each branch, ``prose`` holds the fraction of its text that may be content, and ``priors`` holds a weight based
    on its position relative to a declared article.
    """

    branches: list[Branch]
    prose: list[float]
    priors: list[float]
    blocks: list[tuple[int, str]]
    labels: set[int]

    @property
    def weights(self) -> list[float]:
        """The content weight of each branch, based on markup only."""
        return [
            prose_share * prior for prose_share, prior in zip(self.prose, self.priors)
        ]


class _OpenElement(NamedTuple):
    """An unclosed element and the parser state that applies to its contents."""

    tag: str
    block_tag: str
    branch: Branch
    linked: bool
    muted: bool


def outline(markup: str, host: str) -> Outline:
    """Parse a page into an outline in linear time. Node ids are scoped to ``host``."""
    builder, offset = _OutlineBuilder(host), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > offset:
            builder.add_text(markup[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(markup[offset:])
    builder.end_block()
    return Outline(
        builder.branches,
        *_compute_prose_shares_and_priors(builder.branches),
        builder.blocks,
        builder.labels,
    )


class _OutlineBuilder:
    def __init__(self, host: str):
        self.branches = [Branch(0, _hash(host), "body")]
        self.blocks: list[tuple[int, str]] = []
        self.labels: set[int] = set()
        self._stack = [_OpenElement("", "", self.branches[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.muted:
            self._pieces.append(
                text := html.unescape(
                    _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            )
            if element.linked:
                element.branch.link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            branch = self._stack[-1].branch
            branch.chars += len(text)
            if self._stack[-1].block_tag in LABEL_TAGS:
                self.labels.add(len(self.blocks))
            self.blocks.append((branch.place, text))
        self._pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            if tag in ("br", "hr") or tag in PARAGRAPH_TAGS:
                self.end_block()
            return
        name, is_boilerplate = (
            _classify_element(tag, attributes) if attributes else ("", False)
        )
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        is_boilerplate = tag in BOILERPLATE_TAGS or is_boilerplate and not in_code
        if tag in CONTAINER_TAGS or tag in PARAGRAPH_TAGS:
            self._open_block(tag, name, is_boilerplate)
        else:
            _, block_tag, branch, in_link, skip_text = self._stack[-1]
            self._stack.append(
                _OpenElement(
                    tag,
                    block_tag,
                    branch,
                    in_link or tag == "a",
                    skip_text or is_boilerplate,
                )
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._stack[-1]
            if element.tag == element.block_tag:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _open_block(self, tag: str, name: str, is_boilerplate: bool) -> None:
        self.end_block()
        if self._stack[-1].block_tag == "p":
            self.close("p")
        if self._stack[-1].block_tag == tag and tag in OPTIONAL_END_TAGS:
            self.close(tag)
        _, _, branch, in_link, skip_text = self._stack[-1]
        branch.style.append(tag + name)
        if name or is_boilerplate or tag in CONTAINER_TAGS:
            branch = self._add_branch(branch, tag, tag + name, is_boilerplate)
        if tag == "main" or tag == "h1" and branch.in_article:
            _mark_main_content(branch)
        self._stack.append(_OpenElement(tag, tag, branch, in_link, skip_text))

    def _add_branch(
        self, parent: Branch, tag: str, label: str, is_boilerplate: bool
    ) -> Branch:
        self._siblings[parent.node, label] += 1
        node_id = _hash(f"{parent.node} {label} {self._siblings[parent.node, label]}")
        is_banner = "header" in label.split(".") and not (
            parent.in_article or self._open_tags["main"]
        )
        branch = Branch(
            len(self.branches),
            node_id,
            label,
            parent,
            tag,
            boilerplate=is_boilerplate or is_banner,
        )
        branch.in_article = parent.in_article or tag == "article"
        self.branches.append(branch)
        return branch


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name, built from its id and first class, and whether it is marked as boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = _STATE_CLASS.sub("", values.get("class", ""))
    # Ignore heading ids, which repeat the heading text rather than describe its role.
    element_id = "" if tag in HEADING_TAGS else values.get("id", "")
    name = "".join(
        f".{word.lower()}"
        for word in _NAME_WORD.findall(" ".join([element_id, *classes.split()[:1]]))
    )
    words = _NAME_WORD.findall(f"{element_id} {classes} {values.get('role', '')}")
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return name, bool(hidden) or not BOILERPLATE_NAMES.isdisjoint(map(str.lower, words))


def _mark_main_content(branch: Branch | None) -> None:
    """Mark a branch and its ancestors as main content, stopping at an aside, footer or nav.

    A wrapper around the main content is not boilerplate, even if it is a form or its class mentions a sidebar.
    """
    while (
        branch
        and not branch.declared_main
        and branch.tag not in ("aside", "footer", "nav")
    ):
        branch.declared_main, branch.boilerplate = True, False
        branch = branch.parent


def _compute_prose_shares_and_priors(
    branches: list[Branch],
) -> tuple[list[float], list[float]]:
    """Return the prose share and prior weight of each branch.

    Boilerplate does not count as prose, nor do links outside an article. Without a declared article, all priors are 1.
    """
    for branch in branches[1:]:
        branch.boilerplate |= branch.parent.boilerplate
    is_mostly_article_text = (
        sum(
            b.chars if b.in_article else -b.chars for b in branches if not b.boilerplate
        )
        > 0
    )
    in_content = [False]
    for branch in branches[1:]:
        is_content_root = branch.tag in ("article", "main") and (
            branch.declared_main or is_mostly_article_text
        )
        in_content.append(
            not branch.boilerplate
            and (is_content_root or in_content[branch.parent.place])
        )
    has_declared_content = any(in_content)

    def get_prose_share(branch: Branch) -> float:
        if branch.boilerplate:
            return 0.0
        return (
            1.0
            if branch.in_article and in_content[branch.place]
            else 1 - branch.link_chars / max(branch.chars, 1)
        )

    def get_prior(branch: Branch) -> float:
        if in_content[branch.place]:
            return ARTICLE_PRIOR if branch.tag == "article" else 1.0
        return BESIDE_PRIOR if has_declared_content else 1.0

    return list(map(get_prose_share, branches)), list(map(get_prior, branches))


def _hash(name: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
    )

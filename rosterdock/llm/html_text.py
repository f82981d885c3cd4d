"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share the same tag path from the root, and that path has more text and punctuation, both in
total and per block, than the paths of menus and teasers. These features are combined into one score per path. Scores
are smoothed across each layout region and its neighbours, so that headings, lists and tables are kept with the
surrounding prose. Text blocks whose path meets the score threshold are extracted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterdock.llm.batches import to_valid_utf8, with_arrow_columns

# Minimum score to keep a path, as a fraction of the page's highest smoothed score.
THRESHOLD = 0.5
# Smoothing weight for the scores of a region's direct parent and child regions.
NEIGHBOUR_WEIGHT = 0.35
# Score multiplier for paths outside the page's declared article or main element.
OUTSIDE_WEIGHT = 0.15
# Score multiplier for the region that contains the page title.
TITLE_WEIGHT = 2

_NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text. Every other block element is a layout element and starts a new region.
_TEXT_TAGS = _HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption hgroup table caption thead tbody tfoot tr th td".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog button".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer contentinfo copyright sidebar aside "
    "complementary related recommended share sharing social cookie cookies consent notice alert popup modal dialog "
    "newsletter subscribe signup login comment comments reply replies responses discussion disqus gdpr".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe the article and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")


@dataclass(eq=False)
class _TagPath:
    """A path of tags and classes from the root, with statistics for the text blocks directly at that path."""

    tag: str = ""
    parent: _TagPath | None = None
    is_marked: bool = False
    in_main: bool = False
    children: dict = field(default_factory=dict)
    parents_of_blocks: set = field(default_factory=set)
    n_blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    score: float = 0.0

    def __post_init__(self) -> None:
        parent = self.parent
        self.in_article = bool(parent) and (parent.in_article or self.tag == "article")
        self.in_main |= bool(parent) and (
            parent.in_main or self.in_article or self.tag == "main"
        )
        inherits_region = parent and (
            self.tag in _TEXT_TAGS
            or self.tag in ("section", "header")
            and parent.in_article
        )
        # A table cell that contains block elements may be a layout column.
        self.region = (
            self
            if not inherits_region
            else parent if parent.tag == "td" else parent.region
        )

    @property
    def prose_share(self) -> float:
        return 1 - self.link_length / max(self.length, 1)

    def fused(self) -> float:
        """Return the geometric mean of text length and punctuation count, both total and per block.

        The score is penalized for link text and for blocks spread across multiple parent elements.
        """
        n_chars = self.length - self.link_length
        n_punct = self.punctuation + 1
        mean = (
            n_chars * (n_chars / self.n_blocks) * n_punct * (n_punct / self.n_blocks)
        ) ** 0.25
        return mean * self.prose_share**2 / len(self.parents_of_blocks) ** 0.5


class _PageParser(HTMLParser):
    """Collects a page's text blocks and their tag paths. Paths exclude inline tags, whether closed or not."""

    def __init__(self) -> None:
        super().__init__()
        self.paths, self.blocks = [_TagPath()], []
        self._open = [("", self.paths[0], 0)]
        self._open_tags = Counter()
        self._n_elements = 0
        self._parts = []
        self._link_length = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        elif tag in ("html", "head", "body"):
            return
        elif (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self._push(tag, None)
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
        else:
            self._start_block_element(tag, attributes)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            self._parts.append(data)
            self._link_length += self._in_link * len(data.strip())
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers treat "<![...>" as a comment; the standard parser raises on unknown section types.
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _start_block_element(self, tag: str, attributes: dict) -> None:
        while self._open[-1][0] == "p" or self._open[-1][
            0
        ] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop()
        self._end_block()
        parent = self._open[-1][1]
        if parent is None:
            return self._push(tag, None)
        names = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        in_main = parent.in_main or not words.isdisjoint(_ARTICLE_WORDS)
        is_header = (tag == "header" or "header" in words) and not in_main
        # By HTML convention, a nested article is a comment on the outer article.
        is_reply = tag == "article" and parent.in_article
        is_marked = (
            is_header
            or is_reply
            or tag == "form"
            or not words.isdisjoint(_BOILERPLATE_WORDS)
        )
        role = (
            attributes.get("role")
            if attributes.get("role") in ("main", "article")
            else tag
        )
        child_key = (
            role,
            is_marked,
            *_NAME_WORD.findall(attributes.get("class") or attributes.get("id", "")),
        )
        if child_key not in parent.children:
            parent.children[child_key] = _TagPath(role, parent, is_marked, in_main)
            self.paths.append(parent.children[child_key])
        self._push(tag, parent.children[child_key])

    def _push(self, tag: str, path: _TagPath | None) -> None:
        """Push an element onto the open-element stack. A ``None`` path hides the element and its descendants."""
        self._n_elements += 1
        self._open.append((tag, path, self._n_elements))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        self._in_link &= tag in _HEADING_TAGS or tag in _NON_CONTENT_TAGS
        return tag

    def _end_block(self) -> None:
        path = self._open[-1][1]
        if not (path and self._parts):
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((path, text))
            path.n_blocks += 1
            path.length += len(text)
            path.link_length += min(self._link_length, len(text))
            path.punctuation += len(_PUNCTUATION.findall(text))
            path.parents_of_blocks.add(self._open[-2:][0][2])
        self._parts, self._link_length, self._after_break = [], 0, False


def _remove_boilerplate(paths: list[_TagPath]) -> list[_TagPath]:
    """Return the paths that contain text, excluding boilerplate subtrees.

    An element marked as boilerplate is kept as a page wrapper if it contains the title and most of the text.
    """
    subtree_lengths, title_paths = Counter(), set()
    for path in reversed(paths):
        subtree_lengths[path] += path.length
        subtree_lengths[path.parent] += subtree_lengths[path]
        if path in title_paths or path.tag in ("h1", "main"):
            title_paths.update((path, path.parent))
    boilerplate = set()
    for path in paths:
        is_wrapper = (
            path in title_paths
            and 2 * subtree_lengths[path] > subtree_lengths[paths[0]]
            and path.tag != "header"
        )
        if (
            path.parent in boilerplate
            or path.tag in _BOILERPLATE_TAGS
            or path.is_marked
            and not is_wrapper
        ):
            boilerplate.add(path)
    return [path for path in paths if path.n_blocks and path not in boilerplate]


def _score_paths(paths: list[_TagPath]) -> None:
    """Set each path's smoothed score in place."""
    region_scores = Counter()
    max_child_scores = Counter()
    for path in paths:
        region_scores[path.region] += path.fused() * OUTSIDE_WEIGHT ** (
            1 - (path.in_main + path.in_article) / 2
        )
    for region in {path.region for path in paths if path.tag == "h1"}:
        region_scores[region] *= TITLE_WEIGHT
    for region, score in region_scores.items():
        if region.parent:
            max_child_scores[region.parent.region] = max(
                max_child_scores[region.parent.region], score
            )
    for path in paths:
        region = path.region
        parent_score = region_scores[region.parent.region] if region.parent else 0
        # A cell gets the full score of the text around its table; text directly in an article gets that of its body.
        parent_boost = parent_score * (1 if region.tag == "td" else NEIGHBOUR_WEIGHT)
        child_boost = max_child_scores[region] * (
            1 if region.tag == "article" else NEIGHBOUR_WEIGHT
        )
        path.score = (region_scores[region] + parent_boost + child_boost) * min(
            2 * path.prose_share, 1
        )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single page, one block per line."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    _score_paths(_remove_boilerplate(parser.paths))
    min_score = threshold * max(path.score for path in parser.paths)
    lines, distance = [], len(parser.blocks) + 3
    for path, text in reversed(parser.blocks):
        # Keep a heading if the next block is kept; allow for a byline and a date after a title.
        max_distance = 3 if path.tag == "h1" else path.tag in _HEADING_TAGS
        distance += 1
        if path.score > 0 and (path.score >= min_score or distance <= max_distance):
            lines.append(text)
            distance = 0
    return "\n".join(reversed(lines))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace ``text``, the main text extracted from each row's full ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Paths with tied scores are kept together. Null or empty pages and pages with no article produce an
    empty string, and malformed markup is parsed leniently. Pages are processed independently with no shuffle, so
    duplicate rows are preserved and empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> dict:
        texts = [main_text(html, threshold) for html in batch.to_pylist()]
        return {
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
        }

    return with_arrow_columns(
        pages, extract_batch, "text string, n_chars bigint", to_valid_utf8("html")
    )

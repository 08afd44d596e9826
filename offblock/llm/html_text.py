"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The highest-scoring container
is selected as the article, along with any siblings that also look like article content.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags grouped by role. All other tags are treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center div form header html main section td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS

# Start tag -> (open tags it implicitly closes, tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that indicate a class name describes state or topic rather than boilerplate, as in "has-sidebar".
_STATE_WORDS = frozenset("category closed has is no open tag with without".split())

# Matches a comment, a declaration, or a tag with its attributes. Any of these may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-zA-Z]))[^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Captures at most eight significant digits of a decimal character reference; eight already exceed the Unicode range.
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_SCORE_MULTIPLIER = 5
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 5
_LINK_DENSITY_THRESHOLD = 0.5


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying ``main_text`` to each full page in ``html``.

    Preserves all rows, including duplicates, and requires no shuffle. Null pages produce an empty string.
    """

    @F.arrow_udf("string")
    def extract_main_text(raw_pages: pa.Array) -> pa.Array:
        decoded_pages = (
            (raw_page.as_py() or b"").decode(errors="replace") for raw_page in raw_pages
        )
        return pa.array(map(main_text, decoded_pages), pa.string())

    return pages_df.withColumn("text", extract_main_text(F.col("html").cast("binary")))


def main_text(source: str) -> str:
    """Return the article text in document order, one block per line, with entities decoded and whitespace collapsed.

    Removes menus, page headers and footers, sidebars, notices, ads, forms, hidden elements and reader
    comments, so a page with only boilerplate returns an empty string. Tolerates unclosed and unmatched
    tags. If containers tie on score, the first is selected.
    """
    page = _Page(source)
    page.score()
    return "\n".join(text for element, text, _ in page.blocks if element.kept)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    attributes: str = ""
    furniture: bool = False
    container: _Element | None = None
    in_article: bool = False
    holds_title: bool = False
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0
    kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (_ARTICLE_SCORE_MULTIPLIER if self.in_article else 1)
        )


class _Page:
    """A parsed HTML page.

    ``elements`` lists parents before children, and ``blocks`` holds (element, text, link character count) tuples.
    """

    def __init__(self, source: str):
        root = _Element("html", None)
        root.container = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._depths = defaultdict(list)
        self._owner = root
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._close("p" if tag in ("html", "body") else tag)
            elif tag in _RAW_TEXT_TAGS and not markup[3].endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    source, position
                )
                position = end_tag.start() if end_tag else len(source)
            elif tag:
                self._start(tag, markup[3])
        self._add_text(source[position:])
        self._end_block()

    def score(self) -> None:
        """Score the elements and set ``kept`` on those that belong to the article."""
        self._settle_furniture()
        for element, text, link_chars in self.blocks:
            if not element.furniture:
                element.chars += len(text)
                element.link_chars += min(link_chars, len(text))
                _propagate_score(element.container, _score_paragraph(text))
        for element in self.elements[:0:-1]:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        for element in self.elements[:0:-1]:
            if element.chars == element.parent.chars:
                element.parent.own_points += element.own_points

        top_candidate = max(self.elements, key=lambda element: element.score)
        article = _find_article_root(top_candidate)
        for element in self.elements:
            keep_sibling = element.parent is article.parent and _is_content_sibling(
                element, article, top_candidate.points
            )
            keep_child = (
                element.parent is not None
                and element.parent.kept
                and not _is_link_list(element)
            )
            element.kept = (
                top_candidate.score > 0
                and not element.furniture
                and (element is article or keep_sibling or keep_child)
            )

    def _settle_furniture(self) -> None:
        """Clear the boilerplate flag on containers that wrap the article, then propagate remaining flags to descendants.

        Wrappers are cleared regardless of their class or id. The article is identified by semantic markup,
        or as a ``div`` or ``form`` that contains the title and most of the page's non-link text.
        """
        non_link_chars = Counter()
        for element, text, link_chars in self.blocks:
            non_link_chars[element] += max(len(text) - link_chars, 0)
        half_page_chars = non_link_chars.total() / 2
        for element in self.elements[:0:-1]:
            non_link_chars[element.parent] += non_link_chars[element]
            element.parent.holds_title |= element.holds_title or element.tag == "h1"
            is_candidate = element.tag == "article" or (
                element.tag in ("div", "form")
                and non_link_chars[element] > half_page_chars
            )
            element.holds_article |= element.tag == "main" or (
                is_candidate and element.holds_title
            )
            if element.holds_article and element.tag in _CONTAINER_TAGS:
                element.furniture = False
            element.parent.holds_article |= (
                element.holds_article and not element.furniture
            )
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes.lower()):
            return
        if tag in _BLOCK_TAGS:
            self._close("p")
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for open_tag in tags_to_close:
            if self._depth_of(open_tag) > max(
                map(self._depth_of, scope_tags), default=0
            ):
                self._close(open_tag)

        parent = self._open[-1]
        in_code = tag not in _BLOCK_TAGS and bool(
            self._depth_of("pre") or self._depth_of("code")
        )
        is_boilerplate = _is_boilerplate(tag, attributes, parent.in_article, in_code)
        if tag in _BLOCK_TAGS or not attributes.endswith("/") or tag == "a":
            element = _Element(tag, parent, attributes, is_boilerplate)
            element.in_article = parent.in_article or tag in ("article", "main")
            element.container = element if tag in _CONTAINER_TAGS else parent.container
            self._depths[tag].append(len(self._open))
            if is_boilerplate and tag not in _BLOCK_TAGS:
                self._depths[""].append(len(self._open))
            self._open.append(element)
            self.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Inline tags do not end the current block."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        if not (depth := self._depth_of(tag)):
            return
        if (
            tag not in _BLOCK_TAGS
            and self._open[-1].tag in _BLOCK_TAGS
            and not self._open[depth].furniture
        ):
            self._depths[tag].pop()
            return
        while len(self._open) > depth:
            for name in (self._open.pop().tag, ""):
                if self._depth_of(name) == len(self._open):
                    self._depths[name].pop()

    def _depth_of(self, tag: str) -> int:
        """Return the depth of the innermost open ``tag`` element, or 0. An empty tag matches inline boilerplate."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _add_text(self, text: str) -> None:
        """Append text to the current block. Inside a header, keep only headings to retain the title but not the byline."""
        if (
            text
            and not self._depth_of("")
            and (
                not self._depth_of("header") or any(map(self._depth_of, _HEADING_TAGS))
            )
        ):
            text = html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text))
            self._pieces.append(text)
            if not text.isspace():
                self._owner, self._after_break = self._open[-1], False
                self._link_chars += len(text) if self._depth_of("a") else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._owner, text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _score_paragraph(text: str) -> float:
    """Score a paragraph: up to one point for its first 25 characters, plus one per 100 characters and one per comma."""
    return min(len(text) / 25, 1) + len(text) / 100 + sum(map(text.count, _COMMAS))


def _propagate_score(container: _Element, points: float) -> None:
    container.own_points += points
    for weight in _ANCESTOR_WEIGHTS:
        container.points += weight * points
        if container.parent is None:
            return
        container = container.parent.container


def _is_boilerplate(tag: str, attributes: str, in_article: bool, in_code: bool) -> bool:
    """Return whether an element is hidden or is boilerplate, based on its tag and attributes.

    A header inside the article counts as content. Inside code, class names such as "comment" are
    ignored because they only control syntax highlighting.
    """
    if (
        tag in _BOILERPLATE_TAGS
        or tag in _WIDGET_TAGS
        or tag == "form"
        or (tag == "header" and not in_article)
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attr_values.get("style", ""))
    ):
        return True
    if in_code:
        return False
    # Ignore heading ids because they are generated from the heading text.
    attrs_to_check = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    for name in " ".join(
        attr_values.get(attribute, "") for attribute in attrs_to_check
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(words) or (
            "header" in words and not in_article
        )
        if has_boilerplate_word and _STATE_WORDS.isdisjoint(words):
            return True
    return False


def _find_article_root(candidate: _Element) -> _Element:
    """Return the ``article`` element enclosing ``candidate``, falling back to its outermost wrapper that adds no text."""
    ancestor = candidate
    while ancestor.in_article and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    while candidate.parent is not None and candidate.parent.chars == candidate.chars:
        candidate = candidate.parent
    return candidate


def _is_content_sibling(
    sibling: _Element, article: _Element, best_points: float
) -> bool:
    """Return whether a sibling of the article root is also article content.

    Accepts non-container elements, the title, containers with the same markup as the article, and
    containers whose direct paragraphs score well. Counting only direct paragraphs excludes comment
    threads, which spread theirs over many nested containers. An ``article`` or ``main`` root accepts
    only siblings with the same tag or an ``h1``.
    """
    if sibling.link_density >= _LINK_DENSITY_THRESHOLD / 2:
        return False
    if article.tag in ("article", "main") and sibling.tag not in (article.tag, "h1"):
        return False
    has_same_markup = bool(article.attributes) and (
        sibling.tag,
        sibling.attributes,
    ) == (article.tag, article.attributes)
    meets_min_score = sibling.own_points >= max(
        _SIBLING_POINTS, _SIBLING_SHARE * best_points
    )
    return (
        sibling.tag not in _CONTAINER_TAGS
        or (sibling.holds_title and not article.holds_title)
        or has_same_markup
        or meets_min_score
    )


def _is_link_list(element: _Element) -> bool:
    is_wrapper = element.tag in _GROUPING_TAGS or (
        element.tag in _CONTAINER_TAGS and element.tag not in ("td", "th")
    )
    return (
        is_wrapper
        and element.link_density > _LINK_DENSITY_THRESHOLD
        and not element.holds_title
    )

"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph gets points for its length and comma count, which propagate to its ancestors with
decaying weights. A container's score is its total points, discounted by its link density. The
highest-scoring container is selected, along with any siblings that belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from enum import Enum, auto
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.arrays import as_bytes
from jobmart.llm.batches import Columns, with_computed_columns
from jobmart.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# Boilerplate tags, and the class, id, role or itemprop keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookiebar cookies dialog disqus footer header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sidebar sidenav social sponsor sponsored submenu subnav subscribe toolbar topnav "
    "widget".split()
)
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | frozenset("body content main text".split())

# Keywords that indicate boilerplate outside an article but content inside one.
OUTER_WORDS = frozenset("discussion header".split())

# Comment section headings in English, French, German and Spanish.
COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments|commentaires|kommentare|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|replies|reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

# Weights applied to a paragraph's points for its container and each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
SHORT_PARAGRAPH = 25
LONG_PARAGRAPH = 80
PROSE_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like 'has-sidebar' or 'tag-social' describe an element's contents or topic rather than its role.
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:and|category|has|no|tag|with|without)[-_]\S*")


def extract_articles(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a `text` column with the article extracted from `html_col`, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, comments and hidden elements are removed.
    Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space.

    Null, empty and boilerplate-only pages produce an empty string. There is no limit on page length or
    depth, and malformed HTML does not raise. Ties between containers are broken by document order.
    Duplicate rows are preserved, and empty input produces empty output.
    """

    def extract(block: pa.Array) -> Columns:
        return {
            "text": [
                extract_article_text(page.decode("utf-8-sig", "replace"))
                for page in as_bytes(block).to_pylist()
            ]
        }

    return with_computed_columns(pages, html_col, extract, "text string")


def extract_article_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    tree = _ScoredTree(Page(html))
    content_elements = tree.kept_elements()
    return "\n".join(
        paragraph.text
        for paragraph in tree.paragraphs
        if paragraph.owner in content_elements
    )


class _ElementKind(Enum):
    """Classification of an element based on its tag and attributes."""

    PLAIN = auto()
    MAIN = auto()  # explicitly marked as the page's main content
    ARTICLE = auto()
    TITLE = auto()  # article header, identified by keywords
    OUTER = auto()  # boilerplate unless inside the article
    NAMED = auto()  # boilerplate based on keywords alone; may be a false positive
    FURNITURE = auto()


_CONTENT_KINDS = (_ElementKind.MAIN, _ElementKind.ARTICLE)


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    link_share: float

    @property
    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",，、،"))
        return (
            min(len(self.text) / SHORT_PARAGRAPH, 1)
            + comma_count
            + min(len(self.text) / 100, 3)
        )


class _ScoredTree:
    """A page's non-boilerplate paragraphs and the scores propagated to their ancestors."""

    def __init__(self, page: Page) -> None:
        self.elements = page.elements
        self.paragraphs = _extract_paragraphs(page)
        self.chars = Counter()
        self.link_chars = Counter()
        self.points = Counter()
        for owner, text, link_density in self.paragraphs:
            self.chars[owner] += len(text)
            self.link_chars[owner] += len(text) * link_density
        for element in reversed(page.elements[1:]):
            if element in self.chars:
                self.chars[element.parent] += self.chars[element]
                self.link_chars[element.parent] += self.link_chars[element]
        for paragraph in self.paragraphs:
            ancestor = self._container(paragraph)
            points = paragraph.points
            for weight in ANCESTOR_WEIGHTS:
                self.points[ancestor] += weight * points
                if not (ancestor := ancestor.parent):
                    break

    def kept_elements(self) -> set[Element]:
        """Return the top-scoring container, its related siblings and their descendants, excluding link lists."""
        if not self.paragraphs:
            return set()
        best = ancestor = max(
            (element for element in self.elements if element in self.points),
            key=self._score,
        )
        # The top-scoring container may be just one section, list or table within an article.
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while best.tag != "article" and best.parent and self._is_part_of_parent(best):
            best = best.parent

        selected = {best}
        for element in filter(self.chars.__contains__, self.elements):
            if element.parent is best.parent and self._continues(best, element):
                selected.add(element)
            elif element.parent in selected and not self._is_menu(element):
                selected.add(element)
        return selected

    @cached_property
    def _headed(self) -> set[Element]:
        """The `<h1>` elements and their ancestors."""
        headlines = {owner for owner, _, _ in self.paragraphs if owner.tag == "h1"}
        return headlines | _collect_ancestors(headlines)

    @cached_property
    def _teasers(self) -> set[Element]:
        """The ancestors of headings that consist mostly of link text."""
        links = (
            owner
            for owner, _, link_density in self.paragraphs
            if link_density > MENU_LINK_DENSITY
        )
        return _collect_ancestors(owner for owner in links if owner.tag in HEADING_TAGS)

    def _container(self, paragraph: _Paragraph) -> Element:
        """Return the first element to score. A plain element holding only this paragraph counts as the paragraph."""
        owner = paragraph.owner
        is_plain_wrapper = (
            self.chars[owner] == len(paragraph.text)
            and _classify_element(owner) is _ElementKind.PLAIN
        )
        return (
            owner.parent
            if owner.parent and (owner.tag in PARAGRAPH_TAGS or is_plain_wrapper)
            else owner
        )

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / self.chars[element]

    def _earned(self, element: Element) -> float:
        return self.points[element] * (1 - self._link_density(element))

    def _score(self, element: Element) -> float:
        bonus = ARTICLE_BONUS if _classify_element(element) in _CONTENT_KINDS else 0
        return (self.points[element] + bonus) * (1 - self._link_density(element))

    def _is_part_of_parent(self, element: Element) -> bool:
        is_fragment = element.tag in (
            "blockquote",
            "dl",
            "ol",
            "table",
            "tbody",
            "tr",
            "ul",
        )
        return is_fragment or self.chars[element] == self.chars[element.parent]

    def _is_menu(self, element: Element) -> bool:
        return (
            element.tag in ("div", "ol", "section", "ul")
            and self._link_density(element) > MENU_LINK_DENSITY
        )

    def _continues(self, best: Element, sibling: Element) -> bool:
        """Check if a sibling belongs to the article. An `<article>` accepts only its headline or a matching element."""
        if self._link_density(sibling) > PROSE_LINK_DENSITY:
            return False
        if (
            sibling in self._headed
            and best not in self._headed
            and _classify_element(best.parent) in _CONTENT_KINDS
        ):
            return True
        has_same_markup = (sibling.tag, sibling.attributes) == (
            best.tag,
            best.attributes,
        )
        meets_threshold = self._earned(sibling) >= SIBLING_SCORE_RATIO * self._score(
            best
        )
        if best.tag in ("article", "main"):
            return has_same_markup and meets_threshold and sibling not in self._teasers
        if sibling.tag in CONTAINER_TAGS:
            is_specific_match = has_same_markup and (
                sibling.tag != "div" or bool(sibling.attributes)
            )
            return (
                meets_threshold
                or is_specific_match
                or _classify_element(sibling) is not _ElementKind.PLAIN
            )
        return (
            meets_threshold
            or sibling.tag in HEADING_TAGS
            or self.chars[sibling] >= LONG_PARAGRAPH
        )


def _extract_paragraphs(page: Page) -> list[_Paragraph]:
    """Return the page's text blocks with boilerplate removed."""
    link_elements = _collect_subtrees(
        page,
        lambda element: element.tag == "a" and "href" in element.attributes.lower(),
    )
    wrappers = _find_content_wrappers(page)
    headlines = [element for element in page.elements if element.tag == "h1"]
    boilerplate = _find_boilerplate(page, wrappers)
    if headlines and boilerplate.issuperset(headlines):
        boilerplate = _find_boilerplate(
            page, wrappers | _find_mislabelled_content(page, headlines, link_elements)
        )

    paragraphs = []
    for owner, runs in page.blocks:
        content_runs = [
            (element in link_elements, text)
            for element, text in runs
            if element not in boilerplate
        ]
        raw_text = "".join(text for _, text in content_runs)
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                len(" ".join(run.split())) for is_link, run in content_runs if is_link
            )
            paragraphs.append(_Paragraph(owner, text, link_chars / len(text)))
    return paragraphs


def _find_boilerplate(page: Page, wrappers: set[Element]) -> set[Element]:
    """Find boilerplate subtrees not rooted at `wrappers`. In code, classes like 'comment' are syntax highlighting."""
    article_elements = _collect_subtrees(page, _is_declared_content)
    code_elements = _collect_subtrees(
        page, lambda element: element.tag in ("code", "pre")
    )
    comments = _find_unmarked_comments(page)

    def is_boilerplate(element: Element) -> bool:
        kind = (
            _ElementKind.FURNITURE
            if element in comments
            else _classify_element(element)
        )
        if kind is _ElementKind.OUTER:
            return element not in article_elements
        return kind is _ElementKind.FURNITURE or (
            kind is _ElementKind.NAMED and element.parent not in code_elements
        )

    return _collect_subtrees(
        page, lambda element: element not in wrappers and is_boilerplate(element)
    )


def _find_unmarked_comments(page: Page) -> set[Element]:
    """Find containers starting with a `COMMENTS_HEADING`, and articles nested in one with a headline and body text."""
    nearest_article = {}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article.get(element.parent)
        )
    comment_headings = set()
    articles_with_prose = set()
    for owner, runs in page.blocks:
        text = "".join(run for _, run in runs)
        if owner.tag in HEADING_TAGS and COMMENTS_HEADING.fullmatch(
            " ".join(text.split())
        ):
            comment_headings.add(owner)
        elif owner.tag == "p" and len(text) >= LONG_PARAGRAPH:
            articles_with_prose.add(nearest_article[owner])

    headline_ancestors = _collect_ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    main_articles = articles_with_prose & headline_ancestors
    comment_containers = (
        parent
        for parent, child in pairwise(page.elements)
        if child in comment_headings and child.parent is parent
    )
    nested_articles = {
        element
        for element in nearest_article
        if element.tag == "article" and nearest_article[element.parent] in main_articles
    }
    return (
        nested_articles.union(
            element
            for element in comment_containers
            if element.tag in ("div", "section")
        )
        - headline_ancestors
    )


def _find_content_wrappers(page: Page) -> set[Element]:
    """Find content wrappers that could be misclassified as boilerplate.

    These are ancestors of the main content and forms containing an article or headline. The first article with a
    headline and its ancestors also qualify if they are flagged only by a name such as 'sidebar-right'.
    """

    def find_ancestors(tag: str) -> set[Element]:
        return _collect_ancestors(
            element for element in page.elements if element.tag == tag
        )

    headline_ancestors = find_ancestors("h1")
    first_article = [
        element
        for element in page.elements
        if element.tag == "article" and element in headline_ancestors
    ][:1]
    forms = {
        element
        for element in headline_ancestors | find_ancestors("article")
        if element.tag == "form"
    }
    layout_wrappers = {
        element
        for element in _collect_ancestors(first_article)
        if element.tag not in BOILERPLATE_TAGS
    }
    layout_wrappers.update(
        element
        for element in first_article
        if _classify_element(element) is _ElementKind.NAMED
    )
    return (
        _collect_ancestors(
            element
            for element in page.elements
            if _classify_element(element) is _ElementKind.MAIN
        )
        | forms
        | layout_wrappers
    )


def _find_mislabelled_content(
    page: Page, headlines: list[Element], link_elements: set[Element]
) -> set[Element]:
    """Find elements named as boilerplate that hold a headline and most of the prose, if no content is declared."""
    if any(map(_is_declared_content, page.elements)):
        return set()
    prose_chars = Counter()
    for owner, runs in page.blocks:
        if (
            chars := sum(
                len(text.strip())
                for element, text in runs
                if element not in link_elements
            )
        ) >= LONG_PARAGRAPH:
            prose_chars[owner] += chars
    for element in reversed(page.elements[1:]):
        prose_chars[element.parent] += prose_chars[element]
    articles = [
        element
        for element in _collect_ancestors(headlines)
        if prose_chars[element] and _classify_element(element) is _ElementKind.ARTICLE
    ]
    candidates = (
        element
        for element in _collect_ancestors(articles)
        if _classify_element(element) is _ElementKind.NAMED
    )
    return {
        element
        for element in candidates
        if 2 * prose_chars[element] > prose_chars[page.elements[0]]
    }


def _is_declared_content(element: Element) -> bool:
    return element.tag == "article" or _classify_element(element) is _ElementKind.MAIN


def _collect_subtrees(page: Page, is_root: Callable[[Element], bool]) -> set[Element]:
    subtree_elements = set()
    for element in page.elements:
        if element.parent in subtree_elements or is_root(element):
            subtree_elements.add(element)
    return subtree_elements


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _classify_element(element: Element) -> _ElementKind:
    return _classify_tag(element.tag, element.attributes)


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, written: str) -> _ElementKind:
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(written)
    }
    # Heading ids are slugs of the heading text, such as 'related-work'.
    if tag in HEADING_TAGS and attributes.get("id") not in BOILERPLATE_WORDS:
        attributes.pop("id", None)
    names = _MODIFIER.sub(
        "",
        " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        ),
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if tag in ("html", "body"):
        return _ElementKind.PLAIN
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        is_hidden
        or _INVISIBLE.search(attributes.get("style", ""))
        or attributes.get("role") == "search"
    ):
        return _ElementKind.FURNITURE
    if (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return _ElementKind.MAIN
    boilerplate_markers = (words & (BOILERPLATE_WORDS | OUTER_WORDS)) | (
        {tag} & BOILERPLATE_TAGS
    )
    if not boilerplate_markers:
        return (
            _ElementKind.ARTICLE
            if tag == "article" or words & ARTICLE_WORDS
            else _ElementKind.PLAIN
        )
    if boilerplate_markers <= OUTER_WORDS:
        return (
            _ElementKind.TITLE
            if boilerplate_markers == {"header"} and words & STORY_WORDS
            else _ElementKind.OUTER
        )
    return _ElementKind.FURNITURE if tag in boilerplate_markers else _ElementKind.NAMED

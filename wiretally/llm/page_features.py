"""Feature extraction for classifying page blocks as article content or boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from wiretally.llm.html_blocks import HEADINGS, Block, Element, Page

# Tags that are always boilerplate, tags that are boilerplate unless they wrap the article (as an
# unclosed nav does), and keywords that indicate boilerplate in a class, id or role.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu search".split())
WRAPPING_TAGS = frozenset(["form", "nav"])
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr login logo menu menubar modal
    nav navbar navigation newsletter notice outbrain overlay pager pagination paywall popup promo
    rail recommended related replies reply respond search share sharing side sidebar signup skip
    social sponsor sponsored subscribe taboola tags toolbar topbar trending widget
    """.split())

# Boilerplate keywords in other languages and inside compound names such as "usercomments".
_BOILERPLATE_STEM = re.compile(
    r"comment(?!ar[yi]|ator)|kommentar|comentario|cookie|sidebar|footer|newsletter"
    r"|werbung|publicite|publicidad|^ads?(?:banner|box|container|slot|unit|wrap)"
)

# Page header keywords. Inside an article, they indicate its title section instead.
HEADER_WORDS = frozenset("banner head header masthead".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

# Exact names that an article wrapper may have alongside a boilerplate keyword.
CONTENT_NAMES = ARTICLE_WORDS | {"content", "main", "page"}

# Tags that contain prose, and tags that only structure it within an article.
PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
LAYOUT_TAGS = PROSE_TAGS | frozenset("dd dl dt figcaption figure li ol ul".split())

_BOILERPLATE_PHRASE = re.compile(
    r"©|all rights reserved|we use cookies|uses cookies|privacy policy|terms of (?:use|service)"
    r"|subscribe to|our newsletter|sign up for|follow us|powered by|leave a (?:comment|reply)"
)
_BOILERPLATE_LABEL = re.compile(
    r"\W*(?:advert(?:isement)?|sponsored(?: content)?|share this(?: \w+)?|read more|back to top"
    r"|skip to (?:main )?content)\W*"
)
_COPYRIGHT_LINE = re.compile(r"©|copyright\W*(?:©|\(c\)|\d{4}\b)|\(c\) \d{4}\b")
# Headings that mark the rest of their parent element as boilerplate.
_CLOSING_HEADING = re.compile(
    r"(?:(?:\d+ |reader )?(?:comments|responses)|1 comment|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like)[\W\d]*",
    re.IGNORECASE,
)
# Classes such as "has-sidebar" or "tag-social" describe a state or topic, not the element's role.
_MODIFIER = re.compile(r"\S*?(?<![a-zA-Z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE_ENDS = tuple('.!?…"”»。！？')
_STOCK_CHARACTERS = 300
_NAME_CHARACTERS = 100
_AUTHOR_CHARACTERS = 60

# Minimum length and score multiplier for boosting prose in the same container as the h1.
_TITLED_CHARACTERS, _TITLED_FACTOR = 200, 4
# Maximum number of blocks between a headline and its article that can be treated as the lead.
_LEAD_BLOCKS = 3
# Maximum number of prose characters allowed after a page's copyright line.
_IMPRINT_CHARACTERS = 40
# Minimum fraction of characters inside links for a block to be treated as part of a menu.
_MENU_LINK_DENSITY = 0.8


class Features(NamedTuple):
    """A block's feature vector, with values in [0, 1], or the corresponding classifier weights."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    in_prose_tag: float
    in_furniture: float
    in_article: float
    outside_declared_article: float
    is_headline: float
    has_stock_phrase: float
    is_stock_label: float


def extract_block_features(page: Page) -> Iterator[Features]:
    if not page.blocks:
        return
    layout = _PageLayout(page)
    is_boilerplate = _flag_boilerplate_blocks(page.blocks, layout.furniture())
    prose_lengths = [
        0 if flagged else block.prose
        for block, flagged in zip(page.blocks, is_boilerplate)
    ]
    declared = layout.declared_articles(prose_lengths)
    articles = declared or layout.likeliest_articles(prose_lengths)
    in_article = [False] * len(prose_lengths)
    for article in articles:
        in_article[article.first : article.stop] = [True] * (
            article.stop - article.first
        )
    headline_idx = _find_headline(page.blocks, is_boilerplate, articles[0])
    if headline_idx is not None and not declared:
        in_article[:headline_idx] = [False] * headline_idx
    if (
        headline_idx is not None
        and articles[0].first - headline_idx <= _LEAD_BLOCKS + 1
    ):
        for i in range(headline_idx + 1, articles[0].first):
            in_article[i] = page.blocks[i].element.box.tag in PROSE_TAGS
    footer_start = (
        len(prose_lengths)
        if declared
        else _find_footer_start(page.blocks, prose_lengths)
    )

    for i, block in enumerate(page.blocks):
        short_text = _get_short_text(block)
        yield Features(
            constant=1,
            length=min(math.log2(1 + len(block.text) / 6) / 6, 1),
            link_share=0 if i == headline_idx else block.link_share,
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            in_prose_tag=block.element.box.tag in PROSE_TAGS,
            in_furniture=is_boilerplate[i] or i >= footer_start,
            in_article=in_article[i],
            outside_declared_article=bool(declared) and not in_article[i],
            is_headline=i == headline_idx,
            has_stock_phrase=bool(_BOILERPLATE_PHRASE.search(short_text)),
            is_stock_label=bool(_BOILERPLATE_LABEL.fullmatch(short_text)),
        )


def _get_short_text(block: Block) -> str:
    return block.text.lower() if len(block.text) <= _STOCK_CHARACTERS else ""


def _find_footer_start(blocks: Sequence[Block], prose_lengths: Sequence[float]) -> int:
    """Find the start of a footer with no markup: a copyright line followed by almost no prose."""
    start, trailing_chars = len(blocks), 0.0
    for i in reversed(range(1, len(blocks))):
        if trailing_chars > _IMPRINT_CHARACTERS:
            break
        is_heading = blocks[i].element.box.tag in HEADINGS
        if (
            prose_lengths[i]
            and not is_heading
            and _COPYRIGHT_LINE.match(_get_short_text(blocks[i]))
        ):
            start = i
        trailing_chars += prose_lengths[i]
    return start


def _flag_boilerplate_blocks(
    blocks: Sequence[Block], boilerplate: set[Element]
) -> list[bool]:
    flags, boilerplate_end = [], 0
    for i, block in enumerate(blocks):
        box = block.element.box
        if (
            box.tag in HEADINGS
            and box.tag != "h1"
            and _CLOSING_HEADING.fullmatch(block.text)
        ):
            boilerplate_end = max(boilerplate_end, box.parent.stop)
        flags.append(i < boilerplate_end or block.element in boilerplate)
    return flags


def _find_headline(
    blocks: Sequence[Block], is_boilerplate: Sequence[bool], article: Element
) -> int | None:
    """Return the block index of the article's headline, or None if there is none.

    Prefer the article's first h1, then the last h1 before it, then the heading directly before it.
    An h1 is treated as the site name if a menu separates it from an article with its own heading.
    """
    candidates = [i for i in range(article.stop) if not is_boilerplate[i]]
    h1_indices = [i for i in candidates if blocks[i].element.box.tag == "h1"]
    in_article = [i for i in h1_indices if i >= article.first]
    preceding = [i for i in h1_indices if blocks[i].link_share < 1]
    if preceding and blocks[article.first].element.box.tag in HEADINGS:
        if any(
            block.link_share >= _MENU_LINK_DENSITY
            for block in blocks[preceding[-1] : article.first]
        ):
            preceding = []
    adjacent = [i for i in candidates if i == article.first - 1]
    adjacent = [i for i in adjacent if blocks[i].element.box.tag in HEADINGS]
    return next(iter(in_article or preceding[::-1] or adjacent), None)


class _PageLayout:
    """Identifies the boilerplate and article elements of a page."""

    def __init__(self, page: Page) -> None:
        self._blocks = page.blocks
        self._elements = page.elements
        self._words = {e: _name_words(e.names) for e in page.elements if e.names}
        self._prose = _BlockSums([block.prose for block in page.blocks])
        tags = [block.element.box.tag for block in page.blocks]
        self._titles = _BlockSums([tag == "h1" for tag in tags])
        self._paragraphs = _BlockSums([tag == "p" for tag in tags])
        self._articles = [
            element for element in page.elements if element.tag == "article"
        ]
        self._mains = [element for element in page.elements if element.is_main]

    def furniture(self) -> set[Element]:
        """Return the page's boilerplate elements.

        Many layouts wrap the whole article in a form or an element with a boilerplate keyword, so
        these wrappers are exempt. Weaker wrapper heuristics apply only if no article-like content
        would otherwise remain.
        """
        dominant = {e for e in self._elements if self._prose(e) > self._prose.total / 2}
        wrappers = {
            *_self_and_ancestors(next(iter(self._mains), None)),
            *filter(self._titles, dominant),
        }
        comments = {*self._nested_articles(), *self._thread_posts()}
        boilerplate = self._marked(comments, wrappers)

        remaining = (
            block
            for block in self._blocks
            if block.prose and block.element not in boilerplate
        )
        remaining = [
            block
            for block in remaining
            if not _BOILERPLATE_PHRASE.search(_get_short_text(block))
        ]
        has_title = any(block.element.box.tag == "h1" for block in remaining)
        if has_title or sum(block.prose for block in remaining) >= _TITLED_CHARACTERS:
            return boilerplate
        titled = filter(self._titles, self._articles)
        wrappers.update(_self_and_ancestors(max(titled, key=self._prose, default=None)))
        if not remaining and self._prose.total >= _TITLED_CHARACTERS:
            content_elements = (
                e for e in dominant if CONTENT_NAMES.intersection(e.names.split())
            )
            wrappers.update(content_elements, (e for e in dominant if e.tag == "form"))
        return self._marked(comments, wrappers)

    def _marked(self, comments: set[Element], wrappers: set[Element]) -> set[Element]:
        boilerplate, in_article = set(comments), set()
        for element in self._elements:
            words = self._words.get(element, frozenset())
            is_article = (
                element.tag == "article" or element.is_main or words & ARTICLE_WORDS
            )
            if is_article or element.parent in in_article:
                in_article.add(element)
            outside_article = element not in in_article
            has_hint = element.tag in WRAPPING_TAGS or words & BOILERPLATE_WORDS
            has_hint = (
                has_hint
                or words & HEADER_WORDS
                and (outside_article or "banner" in words)
            )
            has_hint = has_hint or any(map(_BOILERPLATE_STEM.search, words))
            if (
                element.parent in boilerplate
                or element.tag in BOILERPLATE_TAGS
                or (element.tag == "header" and outside_article)
                or (
                    has_hint and element not in wrappers and element.tag not in HEADINGS
                )
            ):
                boilerplate.add(element)
        return boilerplate

    def _nested_articles(self) -> Iterator[Element]:
        """Yield nested articles that look like comments.

        These follow the paragraphs of the enclosing article and are not its body.
        """
        nested: dict[Element, list[Element]] = {}
        outer = None
        for article in self._articles:
            if outer and article.first < outer.stop:
                nested.setdefault(outer, []).append(article)
            else:
                outer = article
        for outer, inner in nested.items():
            is_body = len(inner) == 1 and self._prose(inner[0]) > self._prose(outer) / 2
            if self._paragraphs.between(outer.first, inner[0].first) and not is_body:
                yield from (article for article in inner if not self._titles(article))

    def _thread_posts(self) -> Iterator[Element]:
        """Yield comment thread posts that follow the titled article.

        Posts are siblings with the same signature that each start with a likely author name.
        """
        article_end = self._story_stop()
        by_signature: defaultdict[tuple, list[Element]] = defaultdict(list)
        for element in self._elements:
            if element.first >= article_end and element.tag in ("article", "div", "li"):
                by_signature[_element_signature(element)].append(element)
        for posts in by_signature.values():
            if len(posts) > 1 and all(map(self._opens_with_name, posts)):
                yield from posts

    def _story_stop(self) -> int:
        """Return the end index of the titled article.

        Fall back to the first element that has a title and more than a lead paragraph.
        """
        titled = list(filter(self._titles, self._elements))
        candidates = (e for e in titled if self._prose(e) >= _TITLED_CHARACTERS)
        stop = min(
            (e.stop for e in candidates if self._paragraphs(e) > 1),
            default=len(self._blocks),
        )
        return max((e.stop for e in titled if e.tag == "article"), default=stop)

    def _opens_with_name(self, element: Element) -> bool:
        if element.stop - element.first < 2:
            return False
        first_block = self._blocks[element.first]
        return (
            len(first_block.text) <= _AUTHOR_CHARACTERS
            and first_block.element.box.tag not in PROSE_TAGS
        )

    def declared_articles(self, prose_lengths: Sequence[float]) -> list[Element]:
        """Return the outermost elements marked up as article or main content, excluding teasers."""
        sums = _BlockSums(prose_lengths)
        for elements in (self._articles, self._mains):
            candidates: list[Element] = []
            for element in filter(sums, elements):
                if not candidates or element.first >= candidates[-1].stop:
                    candidates.append(element)
            titled = [element for element in candidates if self._titles(element)]
            candidates = titled or [
                element for element in candidates if sums(element) >= sums.total / 10
            ]
            if titled or sum(map(sums, candidates)) >= sums.total / 3 and candidates:
                longest = max(candidates, key=sums)
                candidates = titled or [
                    e
                    for e in candidates
                    if e is longest or not self._opens_with_name(e)
                ]
                return [
                    element
                    for element in candidates
                    if sums(element) >= sums(longest) / 4
                ]
        return []

    def likeliest_articles(self, prose_lengths: Sequence[float]) -> list[Element]:
        """Return the highest-scoring container and its siblings with the same signature.

        Containers are scored by the amount of prose in them and their direct child containers.
        """
        containers: dict[Element, Element] = {}
        for element in self._elements:
            is_paragraph = element.stop - element.first <= 1 and element.tag == "div"
            use_parent = (
                element.box is not element or element.tag in LAYOUT_TAGS or is_paragraph
            )
            containers[element] = containers[element.parent] if use_parent else element
        container_chars: Counter[Element] = Counter()
        for block, num_chars in zip(self._blocks, prose_lengths):
            container_chars[containers[block.element]] += num_chars
        title_containers = {
            containers[b.element] for b in self._blocks if b.element.box.tag == "h1"
        }
        scores: Counter[Element] = Counter()
        for container, num_chars in container_chars.items():
            is_titled = (
                num_chars >= _TITLED_CHARACTERS and container in title_containers
            )
            scores[container] += num_chars * (_TITLED_FACTOR if is_titled else 1)
            if container.parent:
                scores[containers[container.parent]] += num_chars / 2
        best = max(scores, key=scores.get)
        is_distinctive = best.names or best.tag == "section"
        parts = (
            [
                e
                for e in self._elements
                if _element_signature(e) == _element_signature(best)
            ]
            if is_distinctive
            else [best]
        )
        if best.depth > 1 and self._titles(best.parent) and not self._titles(best):
            parts += self._continuations(
                parts[-1], _BlockSums(prose_lengths), container_chars
            )
        return parts

    def _continuations(
        self, part: Element, sums: _BlockSums, container_chars: Counter
    ) -> Iterator[Element]:
        """Yield siblings that continue the article after intervening boilerplate, such as an ad."""
        for element in self._elements:
            if element.parent is part.parent and element.first > part.stop:
                is_next = not sums.between(part.stop, element.first)
                if is_next and container_chars[element] >= _TITLED_CHARACTERS:
                    yield (part := element)


class _BlockSums:
    """Prefix sums of a per-block value, for computing its total over any element."""

    def __init__(self, values: Sequence[float]) -> None:
        self._running = [0, *accumulate(values)]
        self.total = self._running[-1]

    def __call__(self, element: Element) -> float:
        return self._running[element.stop] - self._running[element.first]

    def between(self, start: int, stop: int) -> float:
        return self._running[stop] - self._running[start]


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names


def _name_words(names: str) -> frozenset[str]:
    relevant_names = (
        n
        for n in names.split()
        if len(n) <= _NAME_CHARACTERS and not _MODIFIER.match(n)
    )
    return frozenset(
        word.lower() for name in relevant_names for word in _NAME_WORD.findall(name)
    )

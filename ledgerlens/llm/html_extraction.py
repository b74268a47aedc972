"""Main text of raw web pages.

The standard library's parser streams a page's tags and texts. Block tags cut the page into lines, each
with its number of characters and of tags. The ratio of the two is high in running text and low in
menus; smoothed by a Gaussian over neighbouring lines and cut at the border between its two clusters,
it marks the content. The article is the innermost container around nearly all of the marked text. All
its lines are kept, short ones too, except parts inside it that the markup names as something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
# Blocks that hold other blocks and may be the article.
CONTAINERS = frozenset("article blockquote body center details div main section table tbody td tr".split())
# Containers inside a page; text of their own lies beside other parts of the same article.
PARTS = CONTAINERS - {"body"}
# Elements that never hold article text.
OTHER = frozenset(
    "aside audio button canvas dialog fieldset footer form head iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# Words in a class, id or role that name something other than the article, if all others only say where or how.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disclaimer footer menu modal nav navbar navigation newsletter notice notification pagination popup promo related "
    "replies reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN_NAMES = frozenset(
    "area bar block bottom box container footer group header inner left links list main outer panel posts right section side "
    "site top wrap wrapper".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SMOOTHING = 1.0
MOST_OF_TEXT = 0.9


class PageLines(HTMLParser):
    """Collects the lines of a page with their containers and tag counts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, holds no article text, container
        self.depths: dict[str, list[int]] = {}  # where each tag is open, and under "" where any block is
        self.parents = [-1]
        self.kinds = [""]
        self.named: set[int] = set()  # containers whose names say that they hold something else
        self.lines: list[tuple[str, int, int, bool]] = []  # text, tags, container, heading
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2], bool(self.depths.get("h1"))))
            self.tags = 0
        self.parts = []

    def is_other(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in OTHER or tag == "header" and not self.depths.get("article") and not self.depths.get("main"):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        return any(
            name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", "").lower() for name, value in attributes
        )

    def names_other(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        return tag not in ("html", "body", "article", "main") and any(
            name in ("class", "id", "role") and any(map(self.is_other_name, (value or "").split())) for name, value in attributes
        )

    @staticmethod
    def is_other_name(name: str) -> bool:
        parts = {part.lower() for part in NAME_PARTS.findall(name)} - PLAIN_NAMES
        return bool(parts) and parts <= OTHER_NAMES

    def push(self, tag: str, other: bool, container: int) -> None:
        for kind in (tag, "") if tag in BLOCKS else (tag,):
            self.depths.setdefault(kind, []).append(len(self.open))
        self.open.append((tag, other, container))

    def pop(self) -> None:
        tag, _, _ = self.open.pop()
        for kind in (tag, "") if tag in BLOCKS else (tag,):
            self.depths[kind].pop()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            # A paragraph or list item whose end tag is left out ends where the next block begins.
            if self.open[-1][0] == "p" or tag == "li" and self.open[-1][0] == "li":
                self.pop()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID or tag not in BLOCKS and tag not in OTHER and not attributes:
            return
        _, other, container = self.open[-1]
        other, named = other or self.is_other(tag, attributes), self.names_other(tag, attributes)
        if tag in CONTAINERS:
            self.parents.append(container)
            self.kinds.append(tag)
            container = len(self.parents) - 1
            if named:
                self.named.add(container)
        self.push(tag, other or named and tag not in CONTAINERS, container)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in VOID and tag not in BLOCKS and self.open[-1][0] == tag:
            self.pop()

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        depth = (self.depths.get(tag) or [0])[-1]
        # A block ends what is open inside it; other elements end only within their block.
        if depth and (tag in BLOCKS or depth > (self.depths.get("") or [0])[-1]):
            while len(self.open) > depth:
                self.pop()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Flags of the lines in the upper of two clusters of the smoothed ratios."""
    reach = np.arange(-3, 4)
    weight = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(ratios, weight, mode="full")[3:-3] / np.convolve(np.ones(len(ratios)), weight, mode="full")[3:-3]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2


def marked_sizes(lines: list[tuple[str, int, int, bool]]) -> np.ndarray:
    """Characters of the lines that the ratio of text to tags marks as content, 0 for the others."""
    sizes = np.array([len(text) for text, _, _, _ in lines], dtype=float)
    tags = np.array([max(1, n) for _, n, _, _ in lines], dtype=float)
    return np.where(content_lines(sizes / tags), sizes, 0.0)


def article_container(page: PageLines, lines: list[tuple[str, int, int, bool]], share: float = MOST_OF_TEXT) -> int:
    """The innermost container with at least this share of the content around it."""
    inside = np.zeros(len(page.parents))
    np.add.at(inside, [container for _, _, container, _ in lines], marked_sizes(lines))
    headings, own = np.zeros((2, len(page.parents)), dtype=int)
    for _, _, container, heading in lines:
        headings[container] += heading
        own[container] += 1
    children: dict[int, list[int]] = {}
    for container in range(len(page.parents) - 1, 0, -1):
        inside[page.parents[container]] += inside[container]
        children.setdefault(page.parents[container], []).append(container)
    article = 0
    # A heading or paragraph beside the text belongs to it, so the search stops at their common container.
    while page.kinds[article] not in ("article", "main") and not headings[article] and not (own[article] and page.kinds[article] in PARTS):
        child = max(children.get(article, []), key=inside.__getitem__, default=None)
        if child is None or inside[child] < share * inside[article] or page.kinds[child] == "section":
            break
        article = child
    return article


def within(page: PageLines, containers: set[int]) -> np.ndarray:
    """Flags of the given containers and all inside them."""
    flags = np.zeros(len(page.parents), dtype=bool)
    for container in range(len(flags)):
        flags[container] = container in containers or container > 0 and flags[page.parents[container]]
    return flags


def without(lines: list[tuple[str, int, int, bool]], dropped: np.ndarray) -> list[tuple[str, int, int, bool]]:
    """The lines outside the dropped containers; the tags of a dropped line count for the next one."""
    kept, before = [], 0
    for text, tags, container, heading in lines:
        before += tags
        if not dropped[container]:
            kept.append((text, before, container, heading))
            before = 0
    return kept


def article_lines(page: PageLines) -> list[tuple[str, int, int, bool]]:
    """The lines outside containers named as something else. A name doesn't count if the container is
    around the article: layout wrappers are often named after what stands beside the text."""
    named = within(page, page.named)
    rest = without(page.lines, named)
    # An article with a heading or tag of its own outside all of them needs no wrapper.
    text = any(size and not named[line[2]] and not line[3] for size, line in zip(marked_sizes(page.lines), page.lines))
    if not page.named or text and any(heading or page.kinds[container] in ("article", "main") for _, _, container, heading in rest):
        return rest
    for share in (MOST_OF_TEXT, 0.0):
        around, container = set(), article_container(page, page.lines, share)
        while container >= 0:
            around.add(container)
            container = page.parents[container]
        rest = without(page.lines, within(page, page.named - around))
        if rest:
            break
    return rest


def main_text(html: str) -> str:
    """The article's blocks, one a line; white space inside a block is one space."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = article_lines(page) if page.lines else []
    if not lines:
        return ""
    inside = within(page, {article_container(page, lines)})
    return "\n".join(text for text, _, container, _ in lines if inside[container])


def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([main_text(html.as_py() or "") for html in pages], pa.string())


def page_text():
    """A function from a column of HTML to its main text. A null page, and one without text, gives an
    empty text; markup that is broken or cut off is read as far as it goes."""
    return F.arrow_udf(extract_text, "string").asNondeterministic()

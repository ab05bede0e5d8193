"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and its commas to the elements around
it: all to its parent, half to the grandparent, less further up. Lists, tables,
quotes and sections pass their points on to the container around them. Elements
lose points by the share of their text that is link text. The element with the most
points holds the article; if neighbours of it score well, the element around them
all does.
Menus, forms, adverts, comments and the like are set aside beforehand, unless one
of them is wrapped around most of the page's running text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm.words import pieces
from clickcredit.sources.tables import table_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*+>|<[!?/][^>]*+>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts while one of these is open closes it first.
_CLOSES = {tag: ("p",) for tag in _BLOCKS - {"li", "dd", "dt", "td", "th", "tr", "tbody", "thead", "tfoot"}} | {
    "li": ("li", "p"), "dd": ("dd", "dt", "p"), "dt": ("dd", "dt", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
    "tr": ("tr", "td", "th", "p"), "tbody": ("tr", "thead", "tbody"), "tfoot": ("tr", "tbody"),
}
_SCOPES = frozenset("table td th ul ol dl article section div aside nav form body main blockquote".split())
_NEVER = frozenset("aside button dialog footer form head header nav".split())
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_UNWANTED = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|primary|secondary|left|right|social|cookie)[_-])?(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|banner|promo(?:tion)?|comments?|disqus|respond|"
    r"replies|sidebar|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|header|masthead|footer|foot|cookies?|"
    r"consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|"
    r"related|recommended|recommendations|widget|toolbar|complementary|contentinfo|search)"
    r"(?:[_-](?:area|list|section|box|bar|links|buttons|posts|container|wrapper))?(?=$|\s)",
    re.I,
)
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|respond|replies)(?:[_-](?:area|list|section|box|container|wrapper))?(?=$|\s)", re.I)
# Whole attributes, so that no word inside another attribute's value hides anything.
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_MAY_HIDE = re.compile(r"hidden|none", re.I)
_PASSING = frozenset("li ul ol dl dt dd table caption thead tbody tfoot tr blockquote figure section".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ANCHORED = _HEADINGS | {"section"}


def _hides(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    if not _MAY_HIDE.search(attributes):
        return False
    values = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attributes)}
    styled = "display:none" in "".join(values.get("style", "").split())
    return "hidden" in values or values.get("aria-hidden") == "true" or styled


class _Page:
    """Elements as parallel lists, and blocks of text in page order with the element that holds each."""

    def __init__(self, html: str):
        self.tags, self.parents, self.unwanted, self.hidden, self.comments = ["html"], [-1], [False], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []
        self._open, self._words, self._linked, self._links = [0], [], 0, 0
        at = 0
        for token in _TOKEN.finditer(html):
            if token.start() > at:
                self._text(html[at : token.start()])
            at = token.end()
            if token[3]:
                (self._end if token[2] else self._start)(token[3].lower(), token[4])
        self._text(html[at:])
        self._flush()
        self._set_aside()

    def _set_aside(self) -> None:
        """Drop the blocks in unwanted elements, except in those that hold most of the page's running text."""
        running: dict[int, int] = {}
        # Comments, and text outside paragraphs and articles, count only on a page that has nothing else.
        for comments, loose in ((False, False), (False, True), (True, True)):
            for holder, text, linked in self.blocks:
                around = list(self.above(holder))
                if (comments or not any(self.comments[x] for x in around)) and (
                    loose or any(self.tags[x] in ("p", "article", "main") for x in around)
                ):
                    for node in around:
                        running[node] = running.get(node, 0) + len(text) - linked
            if running.get(0):
                break
        dropped = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            alone = self.unwanted[node] and 2 * running.get(node, 0) <= running.get(0, 0)
            dropped[node] = dropped[self.parents[node]] or alone
        self.blocks = [block for block in self.blocks if not dropped[block[0]]]

    def _text(self, raw: str) -> None:
        if not self.hidden[self._open[-1]]:
            self._words.append(raw)
            self._linked += len(raw) if self._links else 0

    def _flush(self) -> None:
        if self._words:
            text = " ".join(unescape("".join(self._words)).split())
            if text:
                holder = next(k for k in reversed(self._open) if self.tags[k] in _BLOCKS)
                self.blocks.append((holder, text, min(self._linked, len(text))))
            self._words, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._flush()
            for closed in _CLOSES.get(tag, ()):
                self._close(closed, _SCOPES - {closed})
        elif tag == "br":
            self._words.append(" ")
        if tag in _VOID:
            return
        found = [(kind.lower(), value.strip("\"'")) for kind, value in _NAMES.findall(attributes)] if attributes else []
        names = " ".join(value for _, value in found)
        # The id of a heading or section is an anchor for links to it and says nothing of its role on the page.
        roles = " ".join(value for kind, value in found if kind != "id") if tag in _ANCHORED else names
        above = self._open[-1]
        self.tags.append(tag)
        self.parents.append(above)
        named = tag not in ("html", "body", "article", "main") and bool(names)
        comments = named and tag not in _HEADINGS and bool(_COMMENTS.search(names))
        self.unwanted.append(tag in _NEVER or comments or named and bool(_UNWANTED.search(roles)))
        self.comments.append(comments)
        self.hidden.append(self.hidden[above] or bool(attributes) and _hides(attributes))
        self._open.append(len(self.tags) - 1)
        self._links += tag == "a"

    def _end(self, tag: str, _: str) -> None:
        if tag in _BLOCKS:
            self._flush()
            self._close(tag, frozenset())
        else:
            self._close(tag, _BLOCKS)

    def _close(self, tag: str, stop: frozenset[str]) -> None:
        """Close the innermost open ``tag`` with all inside it, unless an element in ``stop`` is in between."""
        for k in range(len(self._open) - 1, 0, -1):
            found = self.tags[self._open[k]]
            if found == tag:
                self._links -= sum(self.tags[x] == "a" for x in self._open[k:])
                del self._open[k:]
                return
            if found in stop:
                return

    def above(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parents[node]


def main_text(html: str) -> str:
    """The article of a page: its blocks of text in page order, one a line; empty if there is none."""
    page = _Page(html)
    points: dict[int, float] = {}
    chars: dict[int, list[int]] = {}
    for holder, text, linked in page.blocks:
        heading = page.tags[holder] in _HEADINGS
        given = 0.1 if heading else 1 + text.count(",") + min(len(text) / 100, 3)
        inner = page.tags[holder] in ("p", "pre", "li", "td", "th", "dd", "dt", "blockquote") or heading
        around = [node for node in page.above(page.parents[holder] if inner else holder) if page.tags[node] not in _PASSING]
        for level, node in enumerate(around):
            points[node] = points.get(node, 0.0) + given / (1, 2)[level] if level < 2 else points.get(node, 0.0) + given / (3 * level)
        for node in page.above(holder):
            total = chars.setdefault(node, [0, 0])
            total[0] += len(text)
            total[1] += linked
    if not points:
        return ""
    score = {node: found * (1 - chars[node][1] / chars[node][0]) for node, found in points.items()}
    best = max(score, key=lambda node: (score[node], -node))
    # An article element around the best part is the article.
    best = next((node for node in page.above(best) if page.tags[node] in ("article", "main")), best)
    kept, around = {best}, page.parents[best]
    if page.tags[best] not in ("article", "main", "body", "html"):
        for node in chars:
            if page.parents[node] == around and node != best:
                length, linked = chars[node]
                long_text = page.tags[node] == "p" and length > 80 and linked < 0.25 * length
                if long_text or score.get(node, 0) >= 0.2 * score[best]:
                    kept.add(around)
                elif page.tags[node] in _HEADINGS:
                    kept.add(node)
    return "\n".join(text for holder, text, _ in page.blocks if any(node in kept for node in page.above(holder)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        texts = [main_text(html or "") for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A NULL or empty page, and one without an article, gives an empty text.
    Repeated rows give the same text; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extracted(spark.read.parquet(table_path(data_dir, "pages")))

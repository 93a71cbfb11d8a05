"""Main-text extraction from raw web pages by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, in full to its parent and less to each further ancestor.  A
container's points are discounted by its link density.  The best container is
the article; everything beside it, or beside an element around it, is kept with
it unless it is page chrome or mostly links.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from edgelens.llm.texts import map_batches

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <(?P<close2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)(?P<attrs2>[^>]*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.X | re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# Elements whose content is not markup: it ends only at their own end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "br",
}
# Icons and controls that may stand inside a line of text without dividing it.
IN_LINE = {"svg", "button", "select", "object"}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "dd", "li", "div", "section", "article", "main", "body"}
# A start tag on the left ends an open element on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}

# Elements, roles and words in class or id names that mark what surrounds an article.
CHROME_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "object", "head"}
CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "alertdialog", "form"}
CHROME_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "sidebar", "footer", "masthead", "widget", "related", "recommended", "share", "sharing", "social",
    "cookie", "cookies", "consent", "gdpr", "notice", "banner", "popup", "modal", "overlay", "alert", "newsletter",
    "subscribe", "subscription", "signup", "login", "comment", "comments", "disqus", "replies", "respond",
}
# Names such as has-sidebar or comments-closed tell how a page is laid out, not what an element is.
LAYOUT_WORDS = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}
# Inside an article a longer name needs more than one such word: "share-price" is
# about a price.  These words only say what kind of part it is.
PART_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "inner", "links", "list", "posts", "section", "slot", "wrapper"}
READER_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
# Text that readers or lawyers wrote is no article even if it is far longer than the article.
FOREIGN_WORDS = {"comment", "comments", "disqus", "replies", "respond", "cookie", "cookies", "consent", "gdpr"}
# What a letter in an element with such a name counts for, against one outside.
CHROME_WORTH, FOREIGN_WORTH = 0.5, 0.01
# And a letter in an article element: an article of a few words outweighs an advert.
ARTICLE_WORTH = 20
ARTICLES = {"article", "main"}
NEVER_CHROME = ARTICLES | {"html", "body"}

# Ancestors that receive a paragraph's points, each less than the one before.
LEVELS = 5
# Beside the best container, what has a larger share of its text in links is a menu.
MOST_LINKED = 0.5
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

TEXTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("url", StringType()),
        StructField("text", StringType()),
        StructField("n_chars", LongType()),
    ]
)


def name_words(value: str, whole: bool = False) -> set[str]:
    """Words in class or id names, without names that only describe the layout.

    With ``whole`` a name counts only if all its words speak of page chrome, or
    one of readers' comments.
    """
    names = [{w.lower() for w in NAME_PARTS.findall(name)} for name in value.split()]
    if whole:
        known = CHROME_WORDS | PART_WORDS
        names = [n for n in names if {w for w in n if not w.isdigit()} <= known or n & READER_WORDS]
    return set().union(*(words for words in names if not words & LAYOUT_WORDS))


def is_doubtful(attrs: str) -> bool:
    """Whether a part of a class or id name speaks of page chrome."""
    named = (value for name, *value in ATTRIBUTE.findall(attrs) if name.lower() in ("class", "id"))
    return any(name_words("".join(value)) & CHROME_WORDS for value in named)


def text_worth(tag: str, attrs: str, in_article: bool) -> float:
    """What the text of an element counts for: 1 if nothing speaks against it.

    Menus, hidden parts and the like count for 0.  Forms, which may enclose a
    whole page, and elements that only their names call adverts, comments or
    notices count for less than 1.
    """
    if tag in CHROME_TAGS and not (tag == "header" and in_article):
        return CHROME_WORTH if tag == "form" else 0.0
    if not attrs or tag in ("html", "body"):
        return 1.0
    worth = 1.0
    for name, *values in ATTRIBUTE.findall(attrs):
        value = "".join(values)
        name = name.lower()
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return 0.0
        if name == "role" and value.lower() in CHROME_ROLES:
            return 0.0
        if name in ("class", "id"):
            words = name_words(value, whole=in_article)
            if words & CHROME_WORDS and (tag not in NEVER_CHROME or words & {"comment", "comments", "ad", "ads"}):
                worth = min(worth, FOREIGN_WORTH if words & FOREIGN_WORDS else CHROME_WORTH)
    return worth


class PageTree:
    """Elements of one page in document order, with the text that each holds."""

    def __init__(self, page: str) -> None:
        self.tags, self.parents, self.worth, self.in_link = ["#root"], [0], [1.0], [False]
        self.article = [False]
        # Elements of an article that go if they are mostly links.
        self.doubtful: set[int] = set()
        # Pieces of text in page order: (element, block number, text).
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0
        self._read(page)
        self.chrome = self._find_chrome()

    def _read(self, page: str) -> None:
        stack, open_tags = [0], Counter()
        at, end = 0, len(page)
        while at < end:
            found = MARKUP.search(page, at)
            text = page[at : found.start()] if found else page[at:]
            if text:
                self.pieces.append((stack[-1], self.block, text))
            if not found:
                break
            at = found.end()
            tag = (found["tag"] or found["tag2"] or "").lower()
            if not tag:
                continue
            divides = tag not in INLINE | IN_LINE and (tag in PARAGRAPHS or not any(open_tags[t] for t in IN_LINE))
            if divides:
                self.block += 1
            if found["close"] or found["close2"]:
                self._close(tag, stack, open_tags)
            elif tag in RAW:
                closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
                at = closing.end() if closing else end
            elif tag in VOID:
                if tag == "br":
                    self.pieces.append((stack[-1], self.block, " "))
            else:
                if divides and open_tags["p"]:
                    self._close("p", stack, open_tags)
                for other in ENDS.get(tag, ()):
                    if self.tags[stack[-1]] == other:
                        open_tags[other] -= 1
                        stack.pop()
                self._open(tag, found["attrs"] or found["attrs2"] or "", stack, open_tags)

    def _open(self, tag: str, attrs: str, stack: list[int], open_tags: Counter) -> None:
        parent = stack[-1]
        self.article.append(self.article[parent] or tag in ARTICLES)
        self.worth.append(text_worth(tag, attrs, self.article[parent]) if self.worth[parent] else 0.0)
        if attrs and self.article[parent] and is_doubtful(attrs):
            self.doubtful.add(len(self.tags))
        self.in_link.append(self.in_link[parent] or tag == "a")
        self.parents.append(parent)
        self.tags.append(tag)
        if not attrs.endswith("/"):
            stack.append(len(self.tags) - 1)
            open_tags[tag] += 1

    def _close(self, tag: str, stack: list[int], open_tags: Counter) -> None:
        """End the nearest open ``tag``; an inline end tag never ends a block."""
        if not open_tags[tag]:
            return
        depth = len(stack) - 1
        while self.tags[stack[depth]] != tag:
            if tag in INLINE and self.tags[stack[depth]] not in INLINE:
                return
            depth -= 1
        for element in stack[depth:]:
            open_tags[self.tags[element]] -= 1
        del stack[depth:]

    def _find_chrome(self) -> list[bool]:
        """Whether each element is, or lies in, what surrounds the article.

        An element of reduced worth is chrome unless its text, so discounted,
        still outweighs all text outside such elements: then it holds the
        article, and the elements in it are judged in the same way.
        """
        n = len(self.tags)
        doubtful = [e for e in range(n) if 0 < self.worth[e] < 1]
        if not doubtful:
            return [not worth for worth in self.worth]
        # The innermost doubtful element around each element, 0 if there is none.
        around = [0] * n
        for e in range(1, n):
            around[e] = e if 0 < self.worth[e] < 1 else around[self.parents[e]]
        own = [0] * n
        for element, _, text in self.pieces:
            if self.worth[element] and not self.in_link[element] and not text.isspace():
                own[around[element]] += (len(text) - text.count(" ")) * (ARTICLE_WORTH if self.article[element] else 1)
        size, inside = own.copy(), defaultdict(list)
        for e in reversed(doubtful):
            outer = around[self.parents[e]]
            size[outer] += size[e]
            inside[outer].append((-size[e] * self.worth[e], e))

        content, cleared, waiting = own[0], {0}, inside[0]
        heapify(waiting)
        while waiting and -waiting[0][0] > content:
            # Parts of similar weight, such as the posts of one page, are cleared together.
            least, found = waiting[0][0] / 2, []
            while waiting and waiting[0][0] <= least:
                found.append(heappop(waiting)[1])
            for e in found:
                cleared.add(e)
                content += own[e]
                for part in inside[e]:
                    heappush(waiting, part)
        return [not self.worth[e] or around[e] not in cleared for e in range(n)]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; '' if the page has no text.

    Character references are decoded, white space inside a block becomes one
    space, and nothing of the kept containers is cut.
    """
    if not page:
        return ""
    tree = PageTree(page)
    n = len(tree.tags)
    chars, linked, points = [0] * n, [0] * n, [0.0] * n
    blocks: dict[int, list] = {}
    for element, block, text in tree.pieces:
        if tree.chrome[element]:
            continue
        text = html.unescape(text) if "&" in text else text
        size = len(text) - text.count(" ")
        chars[element] += size
        if tree.in_link[element]:
            linked[element] += size
        blocks.setdefault(block, []).append((element, text))

    for pieces in blocks.values():
        holder = pieces[0][0]
        while holder and tree.tags[holder] in INLINE:
            holder = tree.parents[holder]
        text = "".join(t for _, t in pieces).strip()
        if not text or tree.tags[holder] not in PARAGRAPHS:
            continue
        worth = min(len(text) / 100, 3) + text.count(",") + (len(text) >= 25)
        up = tree.parents[holder] if tree.tags[holder] in ("p", "pre", "blockquote", "td", "dd", "li") else holder
        for level in range(1, LEVELS + 1):
            points[up] += worth / level
            if not up:
                break
            up = tree.parents[up]

    for element in range(n - 1, 0, -1):
        chars[tree.parents[element]] += chars[element]
        linked[tree.parents[element]] += linked[element]
    density = [linked[e] / chars[e] if chars[e] else 0.0 for e in range(n)]
    score = [points[e] * (1 - density[e]) for e in range(n)]
    best = max(range(n), key=lambda e: (score[e], -e))
    if score[best] <= 0:
        best = 0
    # A container inside an article element stands for the whole article.
    up = best
    while up:
        if tree.tags[up] in ARTICLES:
            best = up
        up = tree.parents[up]

    around = [False] * n
    up = best
    while up:
        up = tree.parents[up]
        around[up] = True
    kept = [e == best for e in range(n)]
    for element in range(1, n):
        parent = tree.parents[element]
        if kept[element] or around[element]:
            continue
        if not around[parent]:
            kept[element] = kept[parent] and not (element in tree.doubtful and density[element] > MOST_LINKED)
        elif tree.tags[element] in INLINE:
            around[element] = True
        else:
            kept[element] = density[element] <= MOST_LINKED or tree.tags[element] in HEADINGS

    lines = []
    for _, pieces in sorted(blocks.items()):
        # Text directly in an element around the best container is judged by the line.
        loose = [(e, len(t) - t.count(" ")) for e, t in pieces if around[e]]
        in_links = sum(size for e, size in loose if tree.in_link[e])
        menu = in_links > MOST_LINKED * sum(size for _, size in loose)
        lines.append(" ".join("".join(t for e, t in pieces if kept[e] or (around[e] and not menu)).split()))
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    A null or empty page, or one without any text outside its menus and
    scripts, gives an empty text.  Repeated rows each give a row.
    """

    def rows(batch: dict[str, list]) -> dict[str, list]:
        texts = [main_text(page) for page in batch["html"]]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select("page_id", "url", "html"), TEXTS, rows)

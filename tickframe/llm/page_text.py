"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root to it. Content paths hold
much text and punctuation for each block, menus and notices little. The ratios
are smoothed over paths that follow each other on the page, fused into one
score, and compared with the page's best path.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[A-Za-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, or is never shown as text of the page.
OPAQUE = frozenset("script style title textarea noscript template iframe svg math object select button canvas video audio head".split())
ASIDE = frozenset("nav footer aside form dialog menu fieldset".split())
#: Elements that a new one of the same group ends without an end tag.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE_WORDS = (
    r"(?:nav|navbar|navigation|menu|footer|sidebar|side|aside|ads?|advert\w*|adsense|banner|promo\w*|sponsor\w*|"
    r"cookies?|consent|gdpr|notices?|notification|alert|popup|modal|overlay|newsletter|subscri\w+|signup|login|share|sharing|social|"
    r"related|recommend\w*|breadcrumbs?|comments?|commentlist|respond|replies|disqus|discussion|search\w*|widgets?|pagination|pager|"
    r"toolbar|copyright|masthead|complementary|contentinfo|skip)")
#: Words that may stand beside those in the name of an aside, as in "site-footer"; "no-sidebar" names no sidebar.
BESIDE = (r"(?:site|page|main|top|bottom|left|right|first|second|primary|secondary|global|list|area|wrap|wrapper|box|bar|block|inner|outer|"
          r"container|section|links?|buttons?|btn|icons?|items?|posts?|articles?|stories|form|media|slot|unit|reader|user|cookie|\d+)")
NAMED_ASIDE = re.compile(rf"(?:^|\s)(?:{BESIDE}[_-]+)*{ASIDE_WORDS}(?:[_-]+(?:{ASIDE_WORDS}|{BESIDE}))*(?:$|\s)", re.I)
HIDDEN = re.compile(r"(?<![\w-])hidden\b(?!-)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: What readers write often outweighs the article.
READERS = re.compile(r"comment|respond|replies|disqus|discussion", re.I)
MARKS = frozenset(".,;:!?")


def set_aside(name: str, rest: str, in_article: bool) -> bool:
    """Whether an element is no part of an article by its kind or by how the page calls it."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not rest.strip(" /") or name in ("html", "body", "main", "article"):
        return False
    for m in ATTRIBUTE.finditer(rest):
        key, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if key in ("class", "id", "role") and NAMED_ASIDE.search(value) or key == "hidden" \
                or key == "aria-hidden" and value.lower() == "true" or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if key in ("class", "id") and re.search(r"(?:^|[\s_-])header(?:$|[\s_-])", value, re.I) and not in_article:
            return True
    return False


class Paths:
    """The tag paths of a page as a tree. Each ``article`` is a node of its own; other elements share their path."""

    def __init__(self):
        self.parent, self.name, self.number = [0], [""], {}

    def below(self, node: int, name: str) -> int:
        key = (node, name if name != "article" else len(self.name))
        if key not in self.number:
            self.number[key] = len(self.name)
            self.parent.append(node)
            self.name.append(name)
        return self.number[key]

    def nearest(self, names: tuple[str, ...]) -> list[int]:
        """For each path the outermost node on it with one of these names, or 0."""
        out = [0]
        for node in range(1, len(self.name)):
            out.append(out[self.parent[node]] or (node if self.name[node] in names else 0))
        return out

    def under(self, top: int) -> list[bool]:
        """For each path whether it leads through a node."""
        out = [top == 0]
        for node in range(1, len(self.name)):
            out.append(node == top or out[self.parent[node]])
        return out


def blocks(page: str) -> tuple[list[tuple[int, str]], Paths]:
    """Path and text of each block in page order, without elements set aside.

    An element that holds most of the page's text is no aside, whatever its
    name; one for readers' comments only if there is no other text.
    """
    spared: set[int] = set()
    while True:
        out, held, paths = _blocks(page, spared)
        rest = sum(len(t) for _, t in out)
        most = (rest + sum(n for n, _ in held.values())) / 2
        large = {at for at, (n, readers) in held.items() if n > most and (not readers or not rest)}
        if not large:
            return out, paths
        spared |= large


def _blocks(page: str, spared: set[int]) -> tuple[list[tuple[int, str]], dict[int, tuple[int, bool]], Paths]:
    """The blocks, for each outermost element dropped for its name where it starts, its characters and whether it is for comments, and the paths."""
    out, text, stack, dropped, at = [], [], [], 0, 0  # stack: (name, whether it is set aside, path)
    held, named = {}, None  # named: start of the element dropped for its name, and its depth
    paths, inside = Paths(), Counter()  # inside: how many elements of each name are on the stack

    def flush() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if words:
                out.append((stack[-1][2] if stack else 0, words))

    def leave(depth: int) -> None:
        nonlocal dropped
        for name, aside, _ in stack[depth:]:
            dropped -= aside
            inside[name] -= 1
        del stack[depth:]

    def close(name: str) -> None:
        """End the innermost element of this name and all in it."""
        if inside[name]:
            depth = len(stack) - 1
            while stack[depth][0] != name:
                depth -= 1
            leave(depth)

    while True:
        if named and len(stack) <= named[1]:
            named = None
        m = TAG.search(page, at)
        if not dropped:
            text.append(page[at:m.start() if m else len(page)])
        elif named and dropped == 1:
            n, readers = held[named[0]]
            held[named[0]] = n + len(" ".join(page[at:m.start() if m else len(page)].split())), readers
        if not m:
            break
        at, name = m.end(), (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" " if not dropped else "")
        elif name in VOID:
            if name == "hr":
                flush()
        elif name in INLINE:
            # Only those set aside, and what they hold, are on the stack; the text around them is one block.
            if m["close"]:
                if dropped:
                    close(name)
            elif not m["rest"].endswith("/"):
                aside = bool(m["rest"]) and set_aside(name, m["rest"], False)
                if aside or dropped:
                    stack.append((name, aside, stack[-1][2] if stack else 0))
                    inside[name] += 1
                    dropped += aside
        elif name in OPAQUE and not m["close"]:
            if name != "head" and not m["rest"].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif m["close"]:
            if inside[name]:
                flush()
                close(name)
        else:
            flush()
            over = ENDS.get(name, {"p"})
            depth = k = len(stack)
            while k and (stack[k - 1][0] in over or stack[k - 1][0] in INLINE):
                k -= 1
                depth = k if stack[k][0] in over else depth
            leave(depth)
            aside = set_aside(name, m["rest"], inside["article"] + inside["main"] > 0)
            # Many sites put the whole page into one form.
            if aside and (name == "form" or name not in ASIDE) and name != "header" and not HIDDEN.search(m["rest"]):
                if m.start() in spared:
                    aside = False
                elif not dropped:
                    named = m.start(), len(stack)
                    held[m.start()] = 0, bool(READERS.search(m["rest"]))
            stack.append((name, aside, paths.below(stack[-1][2] if stack else 0, name)))
            inside[name] += 1
            dropped += aside
    flush()
    return out, held, paths


def main_text(page: str | None, share: float = 0.5) -> str:
    """The article of a page: its blocks in order, joined by empty lines."""
    found, tree = blocks(page or "")
    if not found:
        return ""
    paths: dict[int, list[int]] = {}
    for path, text in found:
        t = paths.setdefault(path, [0, 0, 0])
        t[0] += len(text)
        t[1] += sum(map(text.count, MARKS))
        t[2] += 1
    length, marks, n = np.array(list(paths.values()), float).T

    def smooth(x: np.ndarray) -> np.ndarray:
        padded = np.pad(x, 1, mode="edge")
        return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4

    fused = dict(zip(paths, smooth(length / n) * (1 + smooth(marks / n)), strict=True))
    # The element that holds most of the well-scored text is the article; short paths in it, like headings, belong to it.
    stories, mains = tree.nearest(("article",)), tree.nearest(("main",))
    weight: dict[int, float] = {}
    for path, k in zip(paths, length, strict=True):
        top = stories[path] or mains[path] or tree.parent[path] or path
        weight[top] = weight.get(top, 0) + fused[path] * k
    article = max(weight, key=weight.get)
    if stories[article] or mains[article]:
        # What stands around the story in the same main part belongs to it, but no other story does.
        main = mains[article] or -1
        return "\n\n".join(t for p, t in found if stories[p] == stories[article] and (stories[p] or mains[p] == main) or not stories[p] and mains[p] == main)
    within = tree.under(article)
    least = share * max(fused[p] for p in paths if within[p])
    return "\n\n".join(t for p, t in found if within[p] or fused[p] >= least)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row; other columns are left out.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null or empty page, or one
    without an article, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(p.as_py()) for p in b.column("html")]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


ship_by_value(__name__)

"""The main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas. It passes them to its container and,
halved at each step, to the containers around it; a container's points are discounted by the share
of its text that lies in links. The best container is kept together with all its siblings that hold
text rather than links, and so are all articles of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gaugeworks.llm.corpus import corpus_table

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is text up to their own end tag.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line; all others start and end a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
#: Never part of an article.
_OUTSIDE = set(
    "nav header footer aside form button select menu dialog head svg canvas audio video object map datalist".split()
)
#: Words in a class, an id or a role that mark an element as outside the article.
_OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs combx comment comments complementary"
    " consent contentinfo cookie cookies disqus discussion footer form gdpr header login masthead menu modal nav navbar"
    " navigation newsletter notice notices pager pagination popup promo promoted promotion related replies respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name somebody else's text, however much of the page it is.
_FOREIGN_NAMES = set(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr notice promoted"
    " sponsored".split()
)
#: What a page has or lacks, as in "with-sidebar", says nothing about the element itself.
_ABOUT_PAGE = re.compile(r"(?<![A-Za-z])(?:[Ww]ith|[Hh]as|[Nn]o)(?=[-_A-Z])\S*")
#: Elements that stay whatever they are called.
_ALWAYS = {"html", "body", "main", "article", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: What an opening tag closes if it is still open, and the elements that shield it.
_CELLS, _ITEMS = {"td", "th"}, {"li"}
_CLOSES = {
    **dict.fromkeys(_CELLS, (_CELLS, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
    "li": (_ITEMS, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    "option": ({"option"}, {"select"}),
}
#: Elements that are text rather than containers of it.
_PARAGRAPHS = set("p pre blockquote li td th dt dd h1 h2 h3 h4 h5 h6 figcaption caption address summary".split())
_COMMAS = ",\u060c\u3001\uff0c"
#: A container with a smaller share of its text in links is text rather than a list of links.
_FEW_LINKS = 0.25
_HOLDS_NO_P = ({"p"}, {"table", "td", "th", "button", "object"})


#: What speaks against an element: nothing, a name for a part of the layout, one for foreign text, or its tag.
_NOTHING, _LAYOUT, _FOREIGN, _TAG_ITSELF = range(4)


def _doubt(tag: str, attributes: str) -> int:
    if tag in _OUTSIDE:
        return _TAG_ITSELF
    if "=" not in attributes:
        return _NOTHING
    words = {
        part.lower()
        for found in _ATTRIBUTE.finditer(attributes)
        for part in _NAME_PART.findall(_ABOUT_PAGE.sub("", found[2] or found[3] or found[4] or ""))
    }
    if tag in _ALWAYS:  # an article can still be a reader's comment
        foreign = words & {"comment", "comments", "ad", "advert", "advertisement", "notice"}
        return _FOREIGN if tag in ("article", "p") and foreign else _NOTHING
    if words & _FOREIGN_NAMES:
        return _FOREIGN
    return _LAYOUT if words & _OUTSIDE_NAMES else _NOTHING


class _Page:
    """A page's elements in document order, each with its parent, and its text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.doubts = ["html"], [0], [_NOTHING]
        self.texts: list[tuple[int, str]] = []  # (element, text); a block's limit is a space of element -1
        open_elements, open_count = [0], {"html": 1}
        at, end = 0, len(source)
        last = source.rfind(">") + 1  # behind it there is only text
        while at < end:
            found = _TAG.search(source, at, last)
            if text := source[at : found.start() if found else end]:
                self.texts.append((open_elements[-1], html.unescape(text)))
            if not found:
                break
            at = found.end()
            if not found[2]:
                if found[0].startswith("<!--") and not found[0].endswith("-->"):
                    break
                continue
            tag = found[2].lower()
            if tag not in _INLINE:
                self.texts.append((-1, " "))
            if found[1]:
                if open_count.get(tag) and tag != "html":
                    self._close(open_elements, open_count, {tag}, set())
                continue
            if tag in _RAW:
                over = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(source, at)
                at = over.end()
                continue
            if tag in _EMPTY or tag == "html":
                continue
            closes = _CLOSES.get(tag) or (None if tag in _INLINE else _HOLDS_NO_P)
            if closes and any(map(open_count.get, closes[0])):
                self._close(open_elements, open_count, *closes)
            self.tags.append(tag)
            self.parents.append(open_elements[-1])
            self.doubts.append(_doubt(tag, found[3]))
            if not found[3].endswith("/") or tag not in ("svg", "path"):
                open_elements.append(len(self.tags) - 1)
                open_count[tag] = open_count.get(tag, 0) + 1
        if _LAYOUT in self.doubts or _FOREIGN in self.doubts:
            self._clear_wrappers()
        self.outside = [False] * len(self.tags)
        for n in range(1, len(self.tags)):
            self.outside[n] = self.outside[self.parents[n]] or self.doubts[n] != _NOTHING

    def _clear_wrappers(self) -> None:
        """Drop the doubts about elements whose name speaks against them but that hold the article.

        They hold an article or main element, or most of the page's points for text outside links.
        Where such an element stands free of any doubt, only what lies within it can be cleared by points,
        and foreign text not at all by the articles it holds.
        """
        count = len(self.tags)
        around, in_link, in_article, in_main = [0] * count, [False] * count, [False] * count, [False] * count
        for n in range(1, count):
            up = self.parents[n]
            around[n] = max(around[up], self.doubts[n])
            in_link[n] = in_link[up] or self.tags[n] == "a"
            in_article[n] = in_article[up] or self.tags[up] == "article"
            in_main[n] = in_article[n] or in_main[up] or self.tags[up] == "main"
        free = any(tag in ("article", "main") and not doubt for tag, doubt in zip(self.tags, around))
        points, holds = [0.0] * count, [False] * count
        for n, text in self.texts:
            if n >= 0 and around[n] < _FOREIGN and not in_link[n]:
                points[n] += len(text.strip()) / 100 + sum(map(text.count, _COMMAS))
        for n in range(count - 1, 0, -1):
            up = self.parents[n]
            points[up] += points[n]
            if self.doubts[n] != _TAG_ITSELF and (holds[n] or self.tags[n] in ("article", "main") and not self.doubts[n]):
                holds[up] = True
        for n, doubt in enumerate(self.doubts):
            layout = doubt == _LAYOUT
            if layout and points[n] > points[0] / 2 and (in_main[n] or not free):
                self.doubts[n] = _NOTHING
            elif (layout or doubt == _FOREIGN and not free) and holds[n] and not in_article[n]:
                self.doubts[n] = _NOTHING

    def _close(self, open_elements: list[int], open_count: dict[str, int], tags: set[str], shields: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless a shield lies between."""
        for n in range(len(open_elements) - 1, 0, -1):
            tag = self.tags[open_elements[n]]
            if tag in tags:
                for closed in open_elements[n:]:
                    open_count[self.tags[closed]] -= 1
                del open_elements[n:]
                return
            if tag in shields:
                return

    def main_text(self) -> str:
        """The text of the best container and its fitting siblings, blocks joined by one space."""
        chosen = self._chosen()
        kept = [False] * len(self.tags)
        for n, up in enumerate(self.parents):
            kept[n] = not self.outside[n] and (n in chosen or kept[up])
        return " ".join("".join(text for n, text in self.texts if n < 0 or kept[n]).split())

    def _chosen(self) -> set[int]:
        count = len(self.tags)
        block, in_link = [0] * count, [False] * count
        for n in range(1, count):
            up = self.parents[n]
            block[n] = block[up] if self.tags[n] in _INLINE else n
            in_link[n] = in_link[up] or self.tags[n] == "a"
        length, linked, commas = [0] * count, [0] * count, [0] * count
        for n, text in self.texts:
            if n >= 0 and not self.outside[n] and (size := len(text.strip())):
                length[block[n]] += size
                linked[block[n]] += size * in_link[n]
                commas[block[n]] += sum(map(text.count, _COMMAS))

        points = [0.0] * count
        for n in range(count - 1, -1, -1):  # children come after their parents
            earned = 1 + commas[n] + length[n] / 100 if length[n] and block[n] == n else 0.0
            if self.tags[n] in _PARAGRAPHS:
                passed = earned + points[n] / 2
            else:  # loose text makes its element a container of its own
                points[n] += earned
                passed = points[n] / 2
            if n:
                up = self.parents[n]
                points[up] += passed
                length[up] += length[n]
                linked[up] += linked[n]
        scores = [p * (1.01 - linked[n] / length[n]) if length[n] and not self.outside[n] else 0.0 for n, p in enumerate(points)]
        best = max(range(count), key=scores.__getitem__)
        if not scores[best]:
            return set()
        density = [linked[n] / length[n] if length[n] else 1.0 for n in range(count)]
        fits = lambda n: not self.outside[n] and density[n] < _FEW_LINKS
        # A main or article element around the best container holds it and all its siblings.
        around, whole = best, None
        while around:
            if self.tags[around] in ("article", "main"):
                whole = around
            around = self.parents[around]
        if whole is None:
            return {best} | {n for n in range(1, count) if best and self.parents[n] == self.parents[best] and fits(n)}
        return {whole} | {n for n in range(1, count) if self.tags[n] == "article" and fits(n)}


def page_text(source: str | None) -> str:
    """The main text of one page; empty for null, for an empty page and for one without any article text."""
    return _Page(source).main_text() if source else ""


def extract_text(df: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Replace the column ``source`` by ``out``, the main text of each page (never null).

    Scripts, styles, menus, headers, footers, sidebars, notices, adverts, forms and readers'
    comments are left out, by element and by the words in their class, id or role; a wrapper around
    the article stays whatever layout words it carries. Character
    references are decoded and white space becomes single spaces. Broken markup is read as
    browsers do: unclosed paragraphs, items and cells end where the next one starts.
    """
    kept = df.drop(out) if out != source else df

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array(map(page_text, part.column(source).to_pylist()), pa.string())
            yield part.drop_columns([source]).append_column(out, texts)

    return kept.mapInArrow(batches, StructType([*kept.drop(source).schema.fields, StructField(out, StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = extract_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

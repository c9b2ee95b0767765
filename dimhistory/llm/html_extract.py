"""Main text of web pages, found with wrappers that are inferred for each template of a host.

Pages of one host with the same frame of containers come from one template. Its wrapper is a
sequence of places for text blocks. It starts as the blocks of one page; every further page is
aligned with it, and blocks that differ in their place are added. Each place collects its
texts: those that change from page to page fill a slot, others are notices. The element with
most of the slots' text is the article. Of it every block is taken, except notices and
menus, forms, adverts, comments and the like inside it. Some names, such as ``alert`` or
``related``, mark article text on one site and a notice on another: there the template's pages
decide by whether the text in that place changes.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Pages of a template that its wrapper is inferred from at most, chosen by hash.
SAMPLE_PAGES = 12
#: With fewer different pages, texts that they share can be chance.
NOTICE_PAGES = 3
#: So many templates' results are sent to every executor at most; more are joined by shuffle.
BROADCAST_TEMPLATES = 500_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that end a text block without holding other blocks.
LEAVES = frozenset("p li h1 h2 h3 h4 h5 h6 dt dd td th pre figcaption option hr tr".split())
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table thead tbody tfoot blockquote figure "
    "fieldset details dialog menu address select button".split())
#: Containers that can hold the whole main text.
FRAMES = frozenset("html body main article section div".split())
#: Elements, and words in class, id and role, that mark what isn't the page's main text.
NOT_MAIN = frozenset("head nav header footer aside form dialog menu select button".split())
NOT_MAIN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|sidebar|menu|nav\w*|"
    r"breadcrumbs?|comments?|replies|disqus\w*|respond|footer|masthead|share|sharing|social|newsletter|subscribe|signup|login)(?:$|[\s_-])", re.I)
#: Words that can as well name a part of the article.
DOUBTFUL_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|notice|alert|side|header|related|search)(?:$|[\s_-])", re.I)
MAIN, DOUBTFUL, OUT = range(3)


class Element:
    """An open container: its tag, label, whether its tag and its names rule it out, and the characters of text in it."""

    def __init__(self, tag: str, label: str, by_tag: int, by_name: int):
        self.tag, self.label, self.by_tag, self.by_name, self.chars = tag, label, by_tag, by_name, 0


def blocks(page: str) -> list[tuple[tuple[str, ...], int, str]]:
    """Each text block's containers (with class and id), whether it is MAIN, DOUBTFUL or OUT, and its text.

    Names rule out parts of a page, not its frame: the page itself, ``main``, an ``article``
    that is in no other, and what holds ``main``, the ``h1`` or an article with most of the text. Doubtful blocks that are mostly links are out.
    """
    path: list[Element] = []
    found: list[tuple[tuple[Element, ...], str, int, bool, str]] = []
    articles: list[tuple[Element, ...]] = []
    texts: list[str] = []
    leaf, leaf_out = "", MAIN
    in_link, linked = False, 0

    def block():
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        texts.clear()
        if text:
            found.append((tuple(path), leaf, leaf_out, 2 * linked > len(text), text))
            for element in path:
                element.chars += len(text)
        linked = 0

    for m in TOKEN.finditer(page):
        tag = (m[3] or "").lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                texts.append(m[0])
                linked += in_link * len(m[0])
            continue
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            texts.append(" ")
        if tag not in LEAVES and tag not in CONTAINERS:
            continue
        block()
        leaf, leaf_out = "", MAIN
        if m[2]:
            if any(x.tag == tag for x in path):
                while path.pop().tag != tag:
                    pass
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))
        by_name = OUT if NOT_MAIN_NAMES.search(names) else DOUBTFUL if DOUBTFUL_NAMES.search(names) else MAIN
        label = f"{tag}.{'.'.join(names.split())}" if names and not any(c.isdigit() for c in names) else tag
        if tag in ("h1", "main"):
            for element in path:
                element.by_name = MAIN
        if tag in LEAVES:
            leaf, leaf_out = label, MAIN if tag == "h1" else by_name
            continue
        outer_article = tag == "article" and not any(x.tag == "article" for x in path)
        path.append(Element(tag, label, OUT if tag in NOT_MAIN else MAIN, MAIN if outer_article or tag in ("html", "body", "main") else by_name))
        if outer_article:
            articles.append(tuple(path))
    block()
    total = sum(len(text) for elements, *_, text in found if not any(x.by_tag for x in elements))
    for *holders, article in articles:
        if 2 * article.chars > total:
            for element in holders:
                element.by_name = MAIN
    out = []
    for elements, leaf, use, links, text in found:
        use = max(use, *(max(x.by_tag, x.by_name) for x in elements), MAIN)
        out.append(((*(x.label for x in elements), leaf), OUT if use == DOUBTFUL and links else use, text))
    return out


def frame(place: tuple[str, ...]) -> tuple[str, ...]:
    """The containers of a block that can hold the whole main text; none inside an article."""
    n = 0
    for label in place[:-1]:
        tag = label.split(".")[0]
        if tag not in FRAMES:
            break
        n += 1
        if tag == "article":
            break
    return place[:n]


def template(page: str | None) -> str:
    """The frames of a page's text blocks; pages of one template have the same."""
    return " ".join(sorted({"/".join(frame(place)) for place, use, _ in blocks(page or "") if use == MAIN}))


def fold(tokens: list[tuple]) -> list[tuple]:
    """Runs of blocks with the same place become one token: the place, and each text's pages as bits."""
    out: list[tuple] = []
    for place, texts in tokens:
        if not out or out[-1][0] != place:
            out.append((place, {}))
        merged = out[-1][1]
        for text, pages in texts.items():
            merged[text] = merged.get(text, 0) | pages
    return out


def align(wrapper: list[tuple], page: list[tuple]) -> list[tuple]:
    """The wrapper widened so that it also fits the page."""
    merged: list[tuple] = []
    matcher = SequenceMatcher(None, [t[0] for t in wrapper], [t[0] for t in page], autojunk=False)
    for what, a, b, c, d in matcher.get_opcodes():
        if what == "equal":
            merged += [token for both in zip(wrapper[a:b], page[c:d], strict=True) for token in both]
        else:
            merged += [*wrapper[a:b], *page[c:d]]
    return fold(merged)


def changing_places(pages: list[list[tuple]]) -> list[str]:
    """The places of doubtful blocks whose text is another on every page that has it, which makes it article text."""
    texts: defaultdict = defaultdict(Counter)
    for page in {tuple(page) for page in pages}:
        for place, text in {(place, text) for place, use, text in page if use == DOUBTFUL}:
            texts["/".join(place)][text] += 1
    return sorted(place for place, found in texts.items() if len(found) > 1 and max(found.values()) == 1)


def infer(pages: list[str]) -> tuple[str, list[str]]:
    """The containers of the main text in a template's pages, and the notices to leave out there."""
    return infer_from_blocks([blocks(page) for page in pages])


def infer_from_blocks(pages: list[list[tuple]]) -> tuple[str, list[str]]:
    """As :func:`infer`, from the blocks of each page.

    Pages with equal texts count once. If more text is shared than changes, the pages are
    versions of one text, and nothing is left out. Headings are never notices: many articles
    have a section of the same name.
    """
    found = [[(place, text) for place, use, text in page if use == MAIN] for page in pages]
    found = list({tuple(text for _, text in page): page for page in found}.values())
    wrapper: list[tuple] = []
    for number, page in enumerate(found):
        wrapper = align(wrapper, fold([(place, {text: 1 << number}) for place, text in page]))
    everywhere = (1 << len(found)) - 1 if len(found) >= NOTICE_PAGES else None
    slots: Counter = Counter()
    shared: Counter = Counter()
    notices = []
    for place, texts in wrapper:
        for text, on in texts.items():
            if on == everywhere and not re.match(r"h[1-6]\b", place[-1]):
                notices.append((place, text))
            for depth in range(1, len(frame(place)) + 1):
                (shared if on == everywhere else slots)[place[:depth]] += len(text) * on.bit_count()
    volume = slots or shared
    named = [place for place in volume if re.match(r"(article|main)\b", place[-1])]
    if named:
        best = max(named, key=lambda place: (volume[place], len(place)))
    else:  # the deepest container with nearly all the text that can be main text
        most = max(volume.values(), default=0)
        best = max((place for place in volume if volume[place] >= 0.9 * most), key=len, default=())
    if shared[best] > slots[best]:
        return "/".join(best), []
    return "/".join(best), [text for place, text in notices if place[: len(best)] == best]


def main_text(page: str | None, container: str | None, notices: list[str] | None = None, changing: list[str] | None = None) -> str:
    """The blocks inside the container, or of the whole page if it has no such container, without notices.

    Doubtful blocks are taken in the places named in ``changing``.
    """
    kept = set(changing or ())
    placed = [("/".join(place), use, text) for place, use, text in blocks(page or "")]
    found = [(place, text) for place, use, text in placed if use == MAIN or (use == DOUBTFUL and place in kept)]
    inside = [text for place, text in found if container and f"{place}/".startswith(f"{container}/")]
    left_out = set(notices or ())
    return "\n".join(text for text in inside or [text for _, text in found] if text not in left_out)


def with_templates(pages: DataFrame) -> DataFrame:
    """The pages with their host and a hash of their template."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([template(page.as_py()) for page in batch], pa.string())

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64(run("html")).alias("template"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Columns ``host, template, container, notices, changing``, a row for each template of a host.

    Every page has a template here; each is inferred from at most SAMPLE_PAGES of its pages.
    """
    order = Window.partitionBy("host", "template").orderBy(F.xxhash64("page_id"), "page_id")
    sample = with_templates(pages).drop("url").withColumn("k", F.row_number().over(order)).where(f"k <= {SAMPLE_PAGES}")

    def one_template(rows: pd.DataFrame) -> pd.DataFrame:
        found = [blocks(x or "") for x in rows.sort_values("k")["html"]]
        container, notices = infer_from_blocks(found)
        return rows[["host", "template"]].head(1).assign(container=container, notices=[notices], changing=[changing_places(found)])

    return sample.groupBy("host", "template").applyInPandas(one_template, "host string, template long, container string, notices array<string>, changing array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Columns ``page_id, url, text``, a row for each page; ``text`` has a line for each block.

    Character references are decoded and white space inside a block is one space. NULL or
    empty pages give an empty text. Pages without a host count as one host's.
    """
    wrappers = infer_wrappers(pages).checkpoint()
    if wrappers.count() <= BROADCAST_TEMPLATES:
        wrappers = F.broadcast(wrappers)

    @F.arrow_udf("string")
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(*(x.as_py() for x in row)) for row in zip(*batch, strict=True)], pa.string())

    return with_templates(pages).join(wrappers, ["host", "template"], "left").select("page_id", "url", run("html", "container", "notices", "changing").alias("text"))

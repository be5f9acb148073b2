"""Main text of web pages with a site style tree.

All pages of a host are merged into one tree: a node is an element's path of
tags, classes and roles. A node whose presentation never varies and whose text
keeps coming back is site furniture; one with varied children or text is
content. Every page loses the branches that the tree finds unimportant, and
those that HTML itself marks as navigation, advert, form, script and the like.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.session import store

#: A branch goes when its importance, from 0 to 1, is below this ...
MIN_IMPORTANCE = 0.3
#: ... and it was seen in so many pages of the host at least.
MIN_PAGES = 5
#: Parts that the pages of a busy host are dealt into.
PARTS = 32

#: Elements that never hold main text.
DROPPED = frozenset("aside button canvas dialog embed footer form head header iframe input label menu nav noscript object "
                    "option script select style svg template textarea title".split())
#: Words in a class, id or role that mark furniture, adverts, notices and reader comments.
MARKS = frozenset("ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
                  "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
                  "overlay popup promo promoted promotion recommended related replies reply respond search share sharing sidebar "
                  "signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold a whole page or article: neither their names nor the style tree rule them out.
WHOLE = frozenset("html body main article".split())
#: Words that begin the name of a page's state, such as ``has-sidebar`` or ``no-comments``.
STATES = frozenset("has have hide hidden is no not show with without".split())
#: Words that make a ``header`` that of an article.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Elements that only a form around the whole page holds.
PAGE_PARTS = re.compile(r"<(?:article|footer|h1|header|main|nav)\b", re.IGNORECASE)
#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 100
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Elements that end an open one of the same kind.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

# Quotes hold an attribute's value only right after "=". An unclosed tag ends with the page, so no part is read twice.
_ATTRIBUTES = r"(?>=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMING = re.compile(r"(?:^|(?<=[\s\"']))(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_mark(name: str) -> bool:
    """Whether a class, id or role marks its element as furniture."""
    words = [w.lower() for w in _WORD.findall(name)]
    if not words or words[0] in STATES:
        return False
    marks = MARKS.intersection(words)
    return bool(marks - {"header"} if ARTICLE_WORDS.intersection(words) else marks)


def signature(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name in the style tree, and whether its own markup rules it out."""
    names = " ".join(a or b or c for _, a, b, c in _NAMING.findall(attributes)) if attributes else ""
    words = [w.lower() for w in _WORD.findall(names)]
    return ".".join([tag, *words]), tag in DROPPED or (tag not in WHOLE and any(map(is_mark, names.split())))


def page_forms(page: str) -> set[int]:
    """Where forms begin that hold the page itself rather than fields alone."""
    parts = [m.start() for m in PAGE_PARTS.finditer(page)]
    ends = [m.start() for m in re.finditer(r"</form\b", page, re.IGNORECASE)] + [len(page)]
    found = set()
    for form in re.finditer(r"<form\b", page, re.IGNORECASE):
        first = bisect_left(parts, form.start())
        if first < len(parts) and parts[first] < ends[bisect_left(ends, form.start())]:
            found.add(form.start())
    return found


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """(path, text) of every block of text outside ruled-out elements, in page order."""
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, ruled out
    text: list[str] = []
    at = 0
    wrappers = page_forms(page)

    def flush() -> Iterator[tuple[str, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield path, joined

    path = ""
    for found in _MARKUP.finditer(page):
        if not stack[-1][2]:
            text.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag in VOID:
            text.append(" ")
            continue
        if tag not in INLINE:
            yield from flush()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
        else:
            ends = SELF_CLOSING.get(tag, "").split()
            for depth in range(len(stack) - 1, 0, -1) if ends else ():
                if stack[depth][0] in ends:
                    del stack[depth:]
                    break
                if stack[depth][0] not in INLINE and stack[depth][0] not in ("td", "th", "p"):
                    break
            name, out = signature(tag, attributes)
            if tag == "header" and any(x[0] in ("article", "main") for x in stack):
                out = False  # an article's own heading
            if tag == "form" and found.start() in wrappers:
                out = False
            above = stack[-1]
            if len(stack) > DEEPEST:
                continue
            stack.append((tag, above[1] if tag in INLINE else f"{above[1]}>{name}", above[2] or out))
        path = stack[-1][1]
    if not stack[-1][2]:
        text.append(page[at:])
    yield from flush()


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def branches(path: str) -> list[str]:
    """The path of every element above a block, itself included."""
    steps = path.split(">")
    return [">".join(steps[:k]) for k in range(2, len(steps) + 1)]


def style_tree(pages: DataFrame) -> DataFrame:
    """Rows (host, node, importance, pages) from rows (host, html).

    Importance is the larger of two entropies, each relative to its greatest
    value: of the ways in which the node's blocks are laid out, and of its text.
    Pages of a host with the same blocks count once, however often they were captured.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, contents, nodes, layouts, texts = [], [], [], [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                inside: dict[str, tuple] = {}
                content = blake2b(digest_size=8)
                for path, text in blocks(page or ""):
                    layout, words = f"{path} ".encode(), f"{text} ".encode()
                    content.update(layout + words)
                    for node in branches(path):
                        if node not in inside:
                            inside[node] = blake2b(digest_size=8), blake2b(digest_size=8)
                        inside[node][0].update(layout)
                        inside[node][1].update(words)
                for node, found in inside.items():
                    hosts.append(host)
                    nodes.append(node)
                    for column, digest in zip((contents, layouts, texts), (content, *found)):
                        column.append(int.from_bytes(digest.digest(), signed=True))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in (hosts, nodes)), *(pa.array(c, pa.int64()) for c in (contents, layouts, texts))],
                                             names=["host", "node", "content", "layout", "text"])

    seen = pages.select("host", "html").mapInArrow(visit, "host string, node string, content long, layout long, text long").distinct()
    kinds = seen.select("host", "node", F.explode(F.array(
        F.struct(F.lit("layout").alias("kind"), F.col("layout").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.col("text").alias("value")))).alias("x")).select("host", "node", "x.*")
    counts = kinds.groupBy("host", "node", "kind", "value").agg(F.count("*").alias("c"))
    total = F.sum("c")
    entropy = F.when(total > 1, 1 - F.sum(F.col("c") * F.log("c")) / (total * F.log(total))).otherwise(1.0)
    return (counts.groupBy("host", "node", "kind").agg(entropy.alias("entropy"), total.alias("pages"))
            .groupBy("host", "node").agg(F.max("entropy").alias("importance"), F.max("pages").alias("pages")))


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The pages with one more column ``main_text``, replacing one of that name.

    Blocks are joined by one space. Null or empty pages, and pages without main
    text, give an empty text. Pages without a host share one tree.
    """
    own = pages.drop("main_text").select(F.struct("*").alias("_row"), host_of(F.col(url)).alias("host"), F.col(page).alias("html"))
    tag = F.regexp_extract("node", r">([^>.]*)[^>]*$", 1)
    unimportant = (style_tree(own).filter((F.col("importance") < MIN_IMPORTANCE) & (F.col("pages") >= MIN_PAGES) & ~tag.isin(*WHOLE))
                   .groupBy("host").agg(F.collect_set("node").alias("noise")))
    noise = store(unimportant, "style-tree").withColumnRenamed("host", "_host").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = own.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(PARTS)))

    @F.arrow_udf("string")
    def extracted(column: pa.Array, noise: pa.Array) -> pa.Array:
        texts = []
        for page, nodes in zip(column.to_pylist(), noise.to_pylist()):
            nodes = set(nodes or ())
            texts.append(" ".join(t for path, t in blocks(page or "") if nodes.isdisjoint(branches(path))))
        return pa.array(texts, pa.string())

    return (dealt.join(noise, (F.col("host") == F.col("_host")) & (F.col("part") == F.col("_part")), "left")
            .select("_row.*", extracted.asNondeterministic()("html", "noise").alias("main_text")))

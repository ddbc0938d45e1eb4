"""Extract the main text of web pages with wrappers inferred per host.

A page is a stream of tags and texts.  A wrapper is one pattern for all pages
of a host, and grows by aligning one page after another with it: siblings of
the same tag and class are matched in their order; where the pages have
different numbers of them, they become one repeated element; an element that
some pages lack is optional; and a text that changes is a slot, one that nearly
all pages repeat belongs to the host.  The wrappers of the tasks are aligned in
two rounds, so a host of any size costs one small wrapper per task.
Where most of the slots' text lies is the root of the articles; the text of a page
is what lies below that root, without menus, notices and the like.

Defined results: a null or empty page has an empty text; a page whose host
has no usable root, or that lacks it, is judged by a wrapper of its own; a
host whose pages hardly differ has copies of one article, not texts of the host;
end tags may be missing where HTML lets them be; a page that was cut off within a
script, comment or tag ends there; equal rows give equal texts.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Collection, Iterable, Iterator
from hashlib import blake2b
from heapq import nlargest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import scratch_dir

# Possessive repeats keep the time linear on any input.
VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)((?:[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{VALUE})?+)*+)[\s/]*+>", re.I)
NAMES = re.compile(rf"(?<![^\s/\"'])(?:class|id|role)\s*+=\s*+({VALUE})", re.I)
CLASS = re.compile(rf"(?<![^\s/\"'])class\s*+=\s*+({VALUE})", re.I)
#: Elements whose content is no markup; it ends at their own end tag alone.
RAW = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in "script style noscript textarea iframe title".split()}
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = frozenset("base link meta template".split())
#: Tags that end an open drawing, whose end tag was forgotten.
AFTER_DRAWING = frozenset("article blockquote dd div dl dt h1 h2 h3 h4 h5 h6 hr li ol p pre section table ul".split())
#: By tag: the open elements that it ends, and those that it does not look beyond.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select"),
    "td": ("td th", "table tr"),
    "th": ("td th", "table tr"),
    "tr": ("tr", "table"),
    "tbody": ("thead tbody", "table"),
    "tfoot": ("thead tbody", "table"),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(limit.split())) for tag, (ended, limit) in ENDS.items()}
CELLS = frozenset("td th".split())
TABLE = frozenset("table thead tbody tfoot tr td th".split())
#: Elements nested deeper than this belong to the one that holds them.
DEEPEST = 100
#: Elements, and whole names in class, id or role, that hold no article text.
ASIDE_TAGS = frozenset("head nav header footer aside form button select dialog menu svg math template object".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
    "newsletter subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer header masthead "
    "comment comments replies respond disqus share sharing social related recommended pagination pager toolbar "
    "ad-slot ad-banner ad-container cookie-banner cookie-notice site-header site-footer page-footer main-nav site-nav nav-menu "
    "main-menu comment-list comments-area comments-section post-comments share-buttons social-share social-links related-posts "
    "related-articles related-links recommended-posts newsletter-signup sidebar-left sidebar-right left-sidebar right-sidebar".split()
)
#: Words that mark such an element within a longer name, unless the name tells what the element has.
ASIDE_WORDS = frozenset("ad ads adsbygoogle advert advertisement promo sponsor sponsored comments disqus cookie newsletter".split())
#: Words that set an inline element apart from the text around it.
ADVERTS = frozenset("ad ads adsbygoogle advert advertisement promo sponsor sponsored".split())
STATES = frozenset("has with without no is hide show".split())
#: Labels of elements that are no part of an article, however much text they hold.
NEVER = frozenset("-head -nav -footer -menu -select -svg -math -template".split())
#: Names of elements that may well outweigh a short article beside them.
READERS = frozenset("comment comments replies respond disqus comment-list comments-area comments-section post-comments".split())
ARTICLE = ("article", "main")
HEADINGS = tuple(f"h{n}" for n in range(1, 7))

#: A text on this share of a host's pages is not part of an article.
EVERYWHERE = 0.8
#: An element with this share of the characters holds most of a text.
MOST = 0.6
#: Pages that differ in less than this share of their text are copies of one.
COPIES = 0.05
#: More siblings of one kind than this on a page are repeats of one element.
REPEATS = 8
#: An element of a wrapper counts this many of its most frequent texts.
FREQUENT = 64
#: Beyond this many elements, a wrapper forgets those that few pages have.
LARGEST = 4000

#: An element's place among those of its label, from the top down.
Parts = tuple[tuple[str, int], ...]


def words_of(values: list[str]) -> list[str]:
    return [name for value in values for name in value.strip("\"'").lower().split()]


def marked(name: str, marks: Collection[str]) -> bool:
    words = re.split("[-_]+", name)
    return words[0] not in STATES and not marks.isdisjoint(words)


def is_aside(name: str) -> bool:
    return name in ASIDE_NAMES or marked(name, ASIDE_WORDS)


def label(tag: str, attributes: str) -> str:
    """``tag``, ``tag.class``, or ``-tag`` for an element without article text.

    Ids and names with digits tell pages apart, not kinds of elements.
    """
    names = words_of(NAMES.findall(attributes)) if attributes else []
    if tag in ASIDE_TAGS or tag not in ("html", "body", "main") and any(map(is_aside, names)):
        readers = any(n in READERS or "comments" in re.split("[-_]+", n) for n in names)
        return "-comments" if readers else f"-{tag}"
    if "main" in names:
        return "main"
    kinds = [n for n in words_of(CLASS.findall(attributes)) if not re.search(r"[\d./]", n)] if names else []
    return ".".join([tag, *kinds[:1]])


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, tag or text, attributes)`` of a page; the kind is ``text``, ``open``, ``empty`` or ``close``."""
    at, end = 0, len(page)
    while at < end:
        start = page.find("<", at)
        if start != at:
            yield "text", page[at : start if start >= 0 else end], ""
        if start < 0:
            return
        if found := TAG.match(page, start):
            at = found.end()
            closing, tag, attributes = found.groups()
            tag = tag.lower()
            if not closing and tag in RAW:
                after = RAW[tag].search(page, at)
                if not after:
                    return
                at = after.start()
                continue
            yield "close" if closing else "empty" if page[at - 2] == "/" else "open", tag, attributes
            continue
        following = page[start + 1 : start + 3]
        if following[:1] in ("!", "?", "/") or following[:1].isascii() and following[:1].isalpha():
            comment = page.startswith("<!--", start)
            after = page.find("-->", start + 2) if comment else page.find(">", start)
            if after < 0:
                return
            at = after + (3 if comment else 1)
        else:
            yield "text", "<", ""
            at = start + 1


def fields(page: str) -> Iterator[tuple[Parts, str]]:
    """The text blocks of a page in order, each with the elements that hold it."""
    # of every open element: its tag, its parts, and how many children of each label it has
    stack: list[tuple[str, Parts, dict[str, int]]] = [("", (), {})]
    text: list[str] = []
    adverts: set[str] = set()
    deeper = 0

    def close(tags: Collection[str], limit: Collection[str] = ()) -> None:
        for n in range(len(stack) - 1, 0, -1):
            if stack[n][0] in tags:
                del stack[n:]
                return
            if stack[n][0] in limit:
                return

    for kind, tag, attributes in tokens(page):
        if kind == "text":
            text.append(tag)
            continue
        if tag == "br":
            text.append(" ")
        if tag in INLINE:
            if kind == "open" and attributes and any(marked(n, ADVERTS) for n in words_of(NAMES.findall(attributes))):
                adverts.add(tag)
            elif tag not in adverts or all(open_tag != tag for open_tag, _, _ in stack):
                continue
        if tag in VOID and tag != "hr":
            continue
        if block := " ".join(html.unescape("".join(text)).split()):
            yield stack[-1][1], block
        text = []
        if kind == "close":
            if deeper:
                deeper -= 1
            else:
                close((tag,), () if tag in TABLE else CELLS)
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in AFTER_DRAWING:
            close(("svg", "math"), ("foreignobject",))
        if stack[-1][0] == "p" and tag not in INLINE:
            stack.pop()
        if tag in ENDS:
            close(*ENDS[tag])
        if tag in VOID or kind == "empty" and tag in ("svg", "math", "path", "g", "use", "rect", "circle"):
            continue
        if deeper or len(stack) > DEEPEST:
            deeper += 1
            continue
        name, (_, parts, children) = label(tag, attributes), stack[-1]
        place = children.get(name, 0)
        children[name] = place + 1
        stack.append((tag, (*parts, (name, place)), {}))
    if block := " ".join(html.unescape("".join(text)).split()):
        yield stack[-1][1], block


def text_key(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def element(pages: int = 0) -> dict:
    """An element of a wrapper.

    ``texts`` has, by key, the pages with a text directly in it and the text's
    length; ``below``, by label, whether the children repeat, and the children.
    """
    return {"pages": pages, "chars": 0, "texts": {}, "below": {}}


def align(known: dict, other: dict, same_page: bool = False) -> dict:
    """``known``, made to describe what ``other`` does too; of the same page, when repeats are aligned."""
    join = max if same_page else int.__add__
    known["pages"] = join(known["pages"], other["pages"])
    known["chars"] += other["chars"]
    texts = known["texts"]
    for key, (pages, chars) in other["texts"].items():
        texts[key] = [join(texts[key][0], pages) if key in texts else pages, chars]
    if len(texts) > 4 * FREQUENT:
        # every text frequent enough stays; all counts fall by that of the first to go
        first = nlargest(FREQUENT + 1, (pages for pages, _ in texts.values()))[-1]
        known["texts"] = {key: [pages - first, chars] for key, (pages, chars) in texts.items() if pages > first}
    for name, (repeated, children) in other["below"].items():
        mine = known["below"].setdefault(name, [repeated, []])
        if not mine[1]:
            mine[1] = children
        elif not mine[0] and not repeated and len(mine[1]) == len(children):
            for a, b in zip(mine[1], children, strict=True):
                align(a, b, same_page)
        else:
            known["below"][name] = [True, [align(one(mine[1]), one(children), same_page)]]
    return known


def one(repeats: list[dict]) -> dict:
    """Siblings as one repeated element."""
    for other in repeats[1:]:
        align(repeats[0], other, same_page=True)
    return repeats[0]


def page_wrapper(blocks: Iterable[tuple[Parts, str]]) -> dict:
    """The wrapper of a single page."""
    at = top = element()
    last: Parts = ()
    for parts, text in blocks:
        top["pages"] = 1
        same = parts is last
        at, last = at if same else top, parts
        for name, place in () if same else parts:
            entry = at["below"].setdefault(name, [name[:1] == "-", []])
            if not entry[0] and place >= REPEATS:
                entry[:] = [True, [one(entry[1])] if entry[1] else []]
            place = 0 if entry[0] else place
            while len(entry[1]) <= place:
                entry[1].append(element())
            at = entry[1][place]
            at["pages"] = 1
        at["chars"] += len(text)
        at["texts"][text_key(text)] = [1, len(text)]
    return top


def size(wrapper: dict) -> int:
    return 1 + sum(size(child) for _, children in wrapper["below"].values() for child in children)


def without_rare(wrapper: dict) -> dict:
    """``wrapper`` without elements that few pages have, if it is very large."""

    def drop(at: dict, least: float) -> None:
        at["below"] = {name: entry for name, entry in at["below"].items() if max(c["pages"] for c in entry[1]) >= least}
        for _, children in at["below"].values():
            for child in children:
                drop(child, least)

    for share in (0.001, 0.01, 0.1):
        if size(wrapper) > LARGEST:
            drop(wrapper, share * wrapper["pages"])
    return wrapper


#: By path: an element's characters and its texts.
Wrapper = dict[str, tuple[float, dict[str, list[int]]]]


def flat(wrapper: dict) -> tuple[Wrapper, list[str]]:
    """The elements with text of their own by path, and the paths whose siblings are told apart by number."""
    found: Wrapper = {}
    numbered: list[str] = []

    def visit(at: dict, path: str) -> None:
        if at["chars"]:
            found[path] = (at["chars"], at["texts"])
        for name, (_, children) in at["below"].items():
            below = f"{path}/{name}" if path else name
            if len(children) > 1:
                numbered.append(below)
            for place, child in enumerate(children):
                visit(child, f"{below}.{place}" if place else below)

    visit(wrapper, "")
    return found, sorted(numbered)


def with_paths(blocks: Iterable[tuple[Parts, str]], numbered: Collection[str]) -> list[tuple[str, str]]:
    """``blocks`` with the paths that :func:`flat` gives their elements."""
    path, last, found = "", (), []
    for parts, text in blocks:
        if parts is not last:
            path, last = "", parts
            for name, place in parts:
                path = f"{path}/{name}" if path else name
                if place and path in numbered:
                    path = f"{path}.{place}"
        found.append((path, text))
    return found


def around_articles(wrapper: Wrapper) -> list[str]:
    """Paths of the elements that look like asides but hold most of the text in blocks of their own.

    Menus and footers don't count as text here, and readers' comments, which may
    outweigh an article, only where there is nothing else.
    """
    texts = [(path.split("/"), chars) for path, (chars, _) in wrapper.items()]
    texts = [(parts, chars) for parts, chars in texts if NEVER.isdisjoint(parts)]
    texts = [(parts, chars) for parts, chars in texts if "-comments" not in parts] or texts
    held: dict[str, float] = {}
    for parts, chars in texts:
        for n, part in enumerate(parts[:-1], 1):
            if part[:1] == "-":
                held["/".join(parts[:n])] = held.get("/".join(parts[:n]), 0) + chars
    total = sum(chars for _, chars in texts)
    return sorted(path for path, chars in held.items() if chars >= MOST * total)


def asides(path: str, around: Collection[str]) -> list[str]:
    """The elements of a path that hold no article text, but for those in ``around``."""
    parts = path.split("/")
    return [part for n, part in enumerate(parts, 1) if part[:1] == "-" and "/".join(parts[:n]) not in around]


def open_fields(wrapper: Wrapper, around: Collection[str]) -> Wrapper:
    """The fields that no element without article text holds."""
    return {path: field for path, field in wrapper.items() if not asides(path, around)}


def host_texts(wrapper: Wrapper, pages: int) -> dict[str, int]:
    """Texts that nearly all of a host's pages repeat, with their characters on all pages."""
    least = max(3, EVERYWHERE * pages)
    found = {key: n * chars for _, texts in wrapper.values() for key, (n, chars) in texts.items() if n >= least}
    return found if sum(chars for chars, _ in wrapper.values()) * (1 - COPIES) > sum(found.values()) else {}


def slots(wrapper: Wrapper, constant: dict[str, int]) -> Wrapper:
    """``wrapper`` without the ``constant`` texts."""
    left = {path: (chars - sum(constant.get(key, 0) for key in texts), texts) for path, (chars, texts) in wrapper.items()}
    return {path: field for path, field in left.items() if field[0] > 0}


def article_root(wrapper: Wrapper, around: Collection[str]) -> str:
    """The path below which the articles lie; empty if no field qualifies."""
    texts = [(path.split("/"), chars) for path, (chars, _) in open_fields(wrapper, around).items()]
    for name in ARTICLE:
        rooted = [p[: [x.split(".")[0] for x in p].index(name) + 1] for p, _ in texts if name in (x.split(".")[0] for x in p)]
        if rooted:
            return "/".join(min(rooted, key=len))
    root: list[str] = []
    while True:
        below: dict[str, float] = {}
        for path, chars in texts:
            if path[: len(root)] == root and len(path) > len(root) + 1:  # the last part is the text's own block
                below[path[len(root)]] = below.get(path[len(root)], 0) + chars
        total = sum(chars for path, chars in texts if path[: len(root)] == root)
        best = max(below, key=lambda k: (below[k], k), default=None)
        if best is None or below[best] < MOST * total:
            return "/".join(root)
        root.append(best)


def main_text(
    page: str | None, root: str | None, around: Collection[str] = (), constant: Collection[str] = (), numbered: Collection[str] = ()
) -> str:
    """The blocks below ``root`` but for asides and the ``constant`` texts, joined by spaces."""
    placed = [(parts, text) for parts, text in fields(page or "") if not constant or text_key(text) not in constant]
    blocks = with_paths(placed, numbered)

    def below(root: str, around: Collection[str]) -> list[str]:
        kept = []
        for path, text in blocks:
            if root and not f"{path}/".startswith(f"{root}/"):
                continue
            outside = asides(path, around)
            inner = asides(path[len(root) :], ()) if outside else []
            titled = outside == inner == ["-header"] and path.split("/")[-1].split(".")[0] in HEADINGS
            if not outside or titled:
                kept.append(text)
        return kept

    kept = below(root, around) if root else []
    if not kept:
        wrapper, numbered = flat(page_wrapper(placed))
        blocks = with_paths(placed, numbered)
        around = around_articles(wrapper)
        kept = below(article_root(wrapper, around), around)
    return " ".join(kept)


def host_roots(pages: DataFrame) -> DataFrame:
    """``host, root, around, constant, numbered`` for ``host, html``."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers: dict[str, dict] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                align(wrappers.setdefault(host, element()), page_wrapper(fields(page or "")))
            yield pd.DataFrame({"host": wrappers.keys(), "wrapper": [json.dumps(without_rare(w)) for w in wrappers.values()]})

    def merged(group: pd.DataFrame) -> dict:
        wrapper = element()
        for other in map(json.loads, group["wrapper"].sort_values()):
            wrapper = without_rare(align(wrapper, other))
        return wrapper

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"][:1], "wrapper": [json.dumps(merged(group))]})

    def root(group: pd.DataFrame) -> pd.DataFrame:
        host = merged(group)
        wrapper, numbered = flat(host)
        constant = host_texts(open_fields(wrapper, around_articles(wrapper)), host["pages"])
        wrapper = slots(wrapper, constant)
        around = around_articles(wrapper)
        found = {"root": [article_root(wrapper, around)], "around": [around], "constant": [sorted(constant)], "numbered": [numbered]}
        return pd.DataFrame({"host": group["host"][:1], **found})

    partial = pages.mapInPandas(infer, "host string, wrapper string")
    salted = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(64))).groupBy("host", "salt")
    merged_once = salted.applyInPandas(merge, "host string, wrapper string")
    schema = "host string, root string, around array<string>, constant array<string>, numbered array<string>"
    return merged_once.groupBy("host").applyInPandas(root, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``."""
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    path = scratch_dir(spark, "article-roots")
    host_roots(pages.select("host", "html")).write.parquet(path)

    sets = ("around", "constant", "numbered")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(*(batch[c] for c in ("html", "root", *sets)), strict=True)
            texts = [main_text(page, root, *map(set, found)) for page, root, *found in rows]
            yield batch[["page_id", "url"]].astype({"page_id": "Int64"}).assign(text=texts)

    # Spark knows the size of the written roots, and sends them to the pages while they are small
    rooted = pages.join(spark.read.parquet(path), "host", "left")
    return rooted.select("page_id", "url", "html", "root", *sets).mapInPandas(extract, "page_id long, url string, text string")

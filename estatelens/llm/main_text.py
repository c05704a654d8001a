"""Main-text extraction from web pages by deducing the template of every host.

The tokens of a page are its elements, named by their path, and its text blocks. Tokens
that occur equally often on every page of a host share an occurrence vector and form an
equivalence class. A class whose tokens lie on most of the host's pages, one inside or
after the other, belongs to the template; what the template leaves open are its slots.
The article is the innermost slot that holds most of the variable text, with the article
element around it and the page's heading. Text that itself belongs to the template is left
out there,
but for headings and lists. Reader comments and the like vary as the article does, so inside the slot they
are told by the names of their elements. Names alone decide only on hosts with too few
pages for a template.

Occurrence vectors are compared by a hash that is aggregated over pages, so a host with
a third of all pages costs each task one row per token.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.url_filter import host_of
from estatelens.session import cut_lineage

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"""
    r"""|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z][^<>]*\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
FURNITURE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
# Words of class names, ids and roles that mark such parts in other elements.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent cookie"
    " cookies disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = ("article", "main")
# Elements that hold a piece of an article, never all of it.
PIECE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split())
# Of these, an article's own that may be equal on all pages, like the headings of recipes.
RECURRING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd".split())
TEMPLATE_PAGES = 3
MOST_PAGES = 0.8
MOST_TEXT = 0.5
# Furniture with so little other text beside it is the wrapper of the whole page.
LITTLE_TEXT = 0.1
MARK = ".!"  # ends the names of furniture
TOKENS = "host string, page long, token string, times int, chars long, plain long, parent long"


def tag_of(name: str) -> str:
    return name.partition(".")[0]


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page: path of open elements, text with single spaces.

    Elements are named by tag, class names, ids and roles, further articles beside a first
    one also by number. Unclosed elements end with the element around them, unterminated
    comments, scripts and tags with the page.
    """
    path: list[str] = []
    articles: Counter = Counter()
    text: list[str] = []

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if joined:
                yield tuple(path), joined

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            text.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        words = [w for groups in NAMES.findall(mark["attributes"]) for w in WORDS.findall("".join(groups).lower())] if mark["attributes"] else []
        plain = tag in INLINE and not FURNITURE_WORDS.intersection(words)
        if plain and not mark["close"]:
            continue
        if mark["close"]:
            opened = next((i for i in range(len(path) - 1, -1, -1) if tag_of(path[i]) == tag), None)
            if opened is None:
                if tag not in INLINE:
                    yield from block()
                continue
            yield from block()
            del path[opened:]
            continue
        yield from block()
        if tag in VOID:
            continue
        if tag == "p" and path and tag_of(path[-1]) == "p":
            path.pop()
        name = ".".join([tag, *words])
        if tag == "article":
            # One inside another is a comment on it; of the names, the first says what an article is.
            furniture = bool(FURNITURE_WORDS.intersection(words[:1])) or any(tag_of(x) == tag for x in path)
            articles[*path, name] += 1
            if articles[*path, name] > 1:
                name += f".{articles[*path, name]}"
        else:
            furniture = tag in FURNITURE_TAGS or tag not in ("html", "body", "main") and bool(FURNITURE_WORDS.intersection(words))
        path.append(name + MARK * furniture)
    if at < len(page):
        text.append(page[at:])
    yield from block()


def page_tokens(pages: DataFrame) -> DataFrame:
    """The template tokens of every page (``host, page, html``).

    Elements come with the text inside them (``chars``) and how much of it is in no
    furniture further inside (``plain``), texts with the element around them (``parent``).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for host, page, source in zip(batch["host"], batch["page"], batch["html"]):
                held: Counter = Counter()
                texts: dict[str, list] = {}
                for path, text in blocks(source):
                    held[path] += len(text)
                    texts.setdefault(text, [0, path])[0] += 1
                chars: Counter = Counter()
                plain: Counter = Counter()
                for path, n in held.items():
                    outside = True
                    for depth in range(len(path), -1, -1):
                        chars[path[:depth]] += n
                        plain[path[:depth]] += n * outside
                        outside = outside and depth > 0 and not path[depth - 1].endswith(MARK)
                for path, n in chars.items():
                    out.append((host, page, "/".join(path), 1, n, plain[path], 0))
                for text, (times, path) in texts.items():
                    out.append((host, page, text_token(text), times, times * len(text), 0, element_key("/".join(path))))
            yield pd.DataFrame(out, columns=["host", "page", "token", "times", "chars", "plain", "parent"])

    return pages.mapInPandas(read, TOKENS)


def element_key(path: str) -> int:
    return xxhash.xxh3_64_intdigest(path) >> 1


def text_token(text: str) -> str:
    return "#" + xxhash.xxh3_64_hexdigest(text)


def _inside(path: str, outer: str) -> bool:
    return not outer or path == outer or path.startswith(outer + "/")


def _plain(path: str, outer: str) -> bool:
    """Whether ``path`` lies in ``outer`` and in no furniture further inside."""
    return _inside(path, outer) and MARK not in path[len(outer) :]


def choose_slots(chars: dict[str, int], plain: dict[str, int]) -> list[str]:
    """The elements of a template that hold the article: the slot of its text, then a heading outside of that.

    ``chars`` and ``plain`` say how much variable text is in each element, see ``page_tokens``.
    """
    last = lambda path: path.rpartition("/")[2]
    scope = ""
    while True:
        marked = [
            p for p in chars
            if p != scope and last(p).endswith(MARK) and _plain(p.rpartition("/")[0], scope)
            and (tag_of(last(p)) == "form" or tag_of(last(p)) not in FURNITURE_TAGS)
        ]
        widest = max(marked, key=lambda p: (chars[p], p), default=None)
        if widest is None or plain.get(scope, 0) >= LITTLE_TEXT * chars[widest]:
            break
        scope = widest
    inner = [
        p for p in plain
        if _plain(p, scope) and tag_of(last(p)) not in PIECE_TAGS and plain[p] >= MOST_TEXT * plain.get(scope, 0)
    ]
    slot = max(inner, key=lambda p: (len(p.split("/")) if p else 0, plain[p], p), default=scope)
    names = slot.split("/")
    for depth in range(len(names), len(scope.split("/")) if scope else 0, -1):
        if tag_of(names[depth - 1]) == "article":
            slot = "/".join(names[:depth])
            break
    headings = [p for p in plain if tag_of(last(p)) == "h1" and _plain(p, scope) and plain[p] > 0]
    if not headings or any(_inside(p, slot) for p in headings):
        return [slot]
    return [slot, max(headings, key=lambda p: (plain[p], p))]


def read_template(tokens: list) -> tuple[list[str], list[str]]:
    """The slots of the article, and the template's own texts, from a host's template tokens."""
    chars = {t["token"]: t["chars"] for t in tokens if not t["token"].startswith("#")}
    plain = {t["token"]: t["plain"] for t in tokens if not t["token"].startswith("#")}
    fixed = [t for t in tokens if t["token"].startswith("#")]
    keys = {element_key(path): path for path in chars}
    own, own_plain = dict(chars), dict(plain)
    for t in fixed:
        path, outside = keys.get(t["parent"]), True
        while path is not None:
            own[path] = own.get(path, 0) - t["chars"]
            own_plain[path] = own_plain.get(path, 0) - t["chars"] * outside
            outside = outside and not path.endswith(MARK)
            path = path.rpartition("/")[0] if path else None
    if own.get("", 0) < LITTLE_TEXT * chars.get("", 0):
        # The pages are copies of each other, so what they share is their articles.
        return choose_slots(chars, plain), []
    return choose_slots(own, own_plain), [t["token"] for t in fixed]


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host: ``host, slots`` (paths of the article's), ``fixed`` (hashes of template text) and ``host_pages``.

    ``pages`` has ``host, html``.
    """
    # Copies of a page count once, or they would make a template of their article.
    pages = pages.withColumn("page", F.xxhash64("html"))
    tokens = (
        page_tokens(pages).groupBy("host", "page", "token")
        .agg(*[F.first(c).alias(c) for c in ("times", "chars", "plain", "parent")]).groupBy("host", "token")
        .agg(
            F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"),
            F.sum("chars").alias("chars"), F.sum("plain").alias("plain"), F.min("parent").alias("parent"),
        )
    )
    sizes = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = cut_lineage(
        tokens.join(sizes, "host").where(F.col("pages") >= MOST_PAGES * F.col("host_pages"))
        .where(~F.col("token").startswith("#") | (F.col("host_pages") >= TEMPLATE_PAGES)),
        "template_tokens",
    )
    # A class is valid if it has several tokens and at least one element that the others nest in.
    classes = frequent.groupBy("host", "vector").agg(
        F.count("*").alias("tokens"), F.max(~F.col("token").startswith("#")).alias("nests")
    ).where("tokens > 1 and nests")
    template = frequent.join(classes, ["host", "vector"], "left_semi").groupBy("host").agg(
        F.max("host_pages").alias("host_pages"), F.collect_list(F.struct("token", "chars", "plain", "parent")).alias("tokens")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_template(tokens) for tokens in batch["tokens"]]
            yield pd.DataFrame({
                "host": batch["host"], "slots": [f[0] for f in found], "fixed": [f[1] for f in found], "host_pages": batch["host_pages"],
            })

    return template.mapInPandas(read, "host string, slots array<string>, fixed array<string>, host_pages long")


def article_text(page: str, slots: list[str], fixed: frozenset[str], host_pages: int) -> str:
    """The article of one page, blocks joined by a space.

    The template's slots decide. On hosts with too few pages for a template, and on pages
    without its slot, an article element counts first, and all furniture is left out.
    """
    found = list(blocks(page))
    paths = [tuple(slot.split("/")) if slot else () for slot in slots]

    def held(rows: list) -> list[str]:
        return [
            text for path, text in rows
            if any(path[: len(p)] == p and not any(x.endswith(MARK) for x in path[len(p) :]) for p in paths)
        ]

    if host_pages >= TEMPLATE_PAGES and paths and any(path[: len(paths[0])] == paths[0] for path, _ in found):
        own = [(path, text) for path, text in found if path and tag_of(path[-1]) in RECURRING_TAGS or text_token(text) not in fixed]
        return " ".join(held(own) or held(found))
    plain = [(path, text) for path, text in found if not any(x.endswith(MARK) for x in path)]
    for tag in ARTICLE_TAGS:
        if inside := [text for path, text in plain if any(tag_of(x) == tag for x in path)]:
            return " ".join(inside)
    return " ".join(held(plain) or [text for _, text in plain])


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: ``id_col, url_col, text``.

    The text is the whole article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments, with character references
    decoded. A null or empty page, or one without text, gives an empty string. Pages
    without a host share one template; repeated rows keep a row each.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    # Written, so that Spark knows the size and broadcasts the templates only while they are small.
    templates = cut_lineage(deduce_templates(rows.select("host", "html")), "templates")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [
                article_text(source, [] if slots is None else list(slots), frozenset(() if fixed is None else fixed), n)
                for source, slots, fixed, n in zip(batch["html"], batch["slots"], batch["fixed"], batch["host_pages"])
            ]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts})

    joined = rows.join(templates, "host", "left").select(
        "id", "url", "html", "slots", "fixed", F.coalesce("host_pages", F.lit(0)).alias("host_pages")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return joined.mapInPandas(read, f"id {id_type}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text"
    )

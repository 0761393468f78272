"""Main text of web pages, from the template that pages of a host share.

Tokens of a page are its elements, named by their path, and its pieces of
text.  Over all pages of a host each token has an occurrence vector: how often
it occurs in every page.  Tokens with equal vectors form an equivalence class;
large classes that occur once in most pages are the template.  Elements of the
template nest, and what varies between them are slots.  The article is the
innermost template element that still holds most of the running text, or an
``article`` or ``main`` around it.  Text beside another element, such as a
headline or an introduction, belongs to the article unless it is the template's
own.  Elements that are named as something else (menus, forms, comments and the
like) are left out.

Vectors are never built: a token's vector is folded into one 64-bit number, the
exclusive or of a random value for each page and count, which is the same over
any partitioning.

Rules for odd rows: a null or empty page has the text ''; a page without a url
belongs to the host ''; a page that lacks its host's article element is judged
by its own elements; pages of any length are read whole, in time in proportion
to it; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.session import ensure_checkpoint_dir

#: Elements whose content is no text of the page.
_HIDDEN = frozenset(
    "script style noscript template svg math iframe object canvas textarea select title button datalist".split()
)
#: A comment, a declaration or a tag.  Quotes only count after an equals sign.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z])[^>]*>|"""
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""",
    re.S,
)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?].*", re.S)
_NAMED = re.compile(r"""\b(id|class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 pre dt dd li td th caption figcaption blockquote".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
#: Names of elements, classes, ids and roles that are not the article.
_OTHER = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright dialog disqus footer form gdpr login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo related reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
_OTHER_OUTSIDE = _OTHER | {"header"}


class Block:
    """A piece of text with the paths of the elements around it."""

    __slots__ = ("other", "paths", "text")

    def __init__(self, text: str, paths: list[str], other: bool):
        self.text, self.paths, self.other = text, paths, other


def _label(name: str, attributes: str, inside_article: bool) -> tuple[str, bool, bool]:
    """An element's name with its classes, whether it is named as other, and
    whether only a part of a class name says so, as in ``has-sidebar``."""
    words, whole, parts = [name], {name}, set()
    if attributes:
        for kind, *values in _NAMED.findall(attributes):
            value = "".join(values).lower()
            found = [w for w in re.split(r"[^a-z]+", value) if w]
            words += [f"{kind.lower()[0]}:{w}" for w in found]
            whole.update(value.split())
            parts.update(found)
    names = _OTHER if inside_article else _OTHER_OUTSIDE
    may_be = name not in ("html", "body", "article", "main")
    other = may_be and not names.isdisjoint(whole)
    return ".".join(words), other, may_be and not other and not names.isdisjoint(parts)


def _tokens(source: str) -> Iterator[tuple[str, str, str, str]]:
    """``(closing, name, attributes, text)`` of every tag or piece of text, in
    order, without comments and hidden elements.  Hidden elements that are
    closed in their own tag or never hide nothing."""
    last = source.rfind(">") + 1  # no markup ends after this
    never_closed: set[str] = set()
    at = 0
    while at < last:
        begin = source.find("<", at, last)
        if begin != at:
            yield "", "", "", source[at : begin if begin >= 0 else last]
            if begin < 0:
                break
        found = _MARKUP.match(source, begin)
        if not found:
            yield "", "", "", "<"
            at = begin + 1
            continue
        at = found.end()
        closing, name, attributes = found.groups()
        if not name:
            yield "", "", "", " "
            continue
        name = name.lower()
        if name in _HIDDEN:
            if not closing and not attributes.endswith("/") and name not in never_closed:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(source, at)
                if end:
                    at = end.end()
                else:
                    never_closed.add(name)
            yield "", "", "", " "
            continue
        yield closing, name, attributes, ""
    yield "", "", "", _UNFINISHED.sub("", source[max(at, last) :])


def read_page(source: str) -> tuple[list[Block], list[str]]:
    """The blocks of a page in order, and the path of every element.  A block
    is ``other`` inside an element that is named as something else; a part of a
    class name doesn't count on an element that holds most of the text."""
    blocks: list[Block] = []
    elements: list[str] = []
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # name, path, other, elements in doubt
    doubts: list[tuple[int, ...]] = []  # of every block
    parts: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(Block(text, [s[1] for s in stack[1:]], stack[-1][2]))
            doubts.append(stack[-1][3])

    for closing, name, attributes, text in _tokens(source):
        if text:
            parts.append(text)
            continue
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        finish()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if name in _VOID:
            continue
        if stack[-1][0] in _CLOSED_BY_BLOCK:
            stack.pop()
        if name in _CLOSED_BY_SAME and stack[-1][0] == name:
            stack.pop()
        label, other, doubt = _label(name, attributes, any(s[0] in ("article", "main") for s in stack))
        path = f"{stack[-1][1]}/{label}"
        elements.append(path)
        stack.append((name, path, stack[-1][2] or other, (*stack[-1][3], len(elements)) if doubt else stack[-1][3]))
    finish()
    if any(doubts):
        held: dict[int, int] = defaultdict(int)
        for block, inside in zip(blocks, doubts, strict=True):
            for element in () if block.other else (0, *inside):
                held[element] += len(block.text)
        for block, inside in zip(blocks, doubts, strict=True):
            block.other = block.other or any(2 * held[element] <= held[0] for element in inside)
    return blocks, elements


def _name(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def article_element(chars: dict[str, int]) -> str:
    """The innermost element that holds most of the text of the one around it,
    but nothing within an ``article`` or ``main``; from ``chars``, the running
    text inside each template element."""
    at, held = "", sum(n for path, n in chars.items() if path.count("/") == 1)
    while _name(at) not in ("article", "main"):
        inner = [(n, path) for path, n in chars.items() if path.rpartition("/")[0] == at and _name(path) not in _TEXT_ELEMENTS]
        most, path = max(inner, default=(0, ""))
        if not most or 2 * most <= held:
            break
        at, held = path, most
    return at


def _page_chars(blocks: list[Block]) -> dict[str, int]:
    """Running text inside each element, without what is named as other."""
    chars: dict[str, int] = defaultdict(int)
    for block in blocks:
        if not block.other:
            for path in set(block.paths):
                chars[path] += len(block.text)
    return chars


def _text_token(block: Block) -> str:
    named = f"{block.paths[-1] if block.paths else ''} {block.text}"
    return xxhash.xxh64_hexdigest(named.encode("utf-8", "surrogatepass"))


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def token_vectors(pages: DataFrame) -> DataFrame:
    """``host``, ``token``, ``pages`` that have it, its ``total`` occurrences,
    the folded ``vector`` and the running text ``chars`` in it.  The token ''
    stands for the page itself."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[tuple[str, str], list[int]] = {}
            for name, draw, source in frame.itertuples(index=False, name=None):
                blocks, elements = read_page(source)
                chars = _page_chars(blocks)
                counts: dict[str, int] = defaultdict(int)
                for token in ["", *elements]:
                    counts[token] += 1
                for block in blocks:
                    counts[token := _text_token(block)] += 1
                    for held in () if block.other else ("", token):
                        chars[held] += len(block.text)
                for token, n in counts.items():
                    entry = found.setdefault((name, token), [0, 0, 0, 0])
                    entry[0] += 1
                    entry[1] += n
                    entry[2] ^= (2 * n - 1) * draw & 0x7FFFFFFFFFFFFFFF
                    entry[3] += chars.get(token, 0)
            yield pd.DataFrame([(*k, *v) for k, v in found.items()], columns=["host", "token", "pages", "total", "vector", "chars"])

    source = F.coalesce("html", F.lit(""))
    drawn = F.xxhash64("page_id", source).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    rows = pages.select(host(pages["url"]).alias("host"), drawn.alias("draw"), source.alias("html"))
    parts = rows.mapInPandas(count, "host string, token string, pages bigint, total bigint, vector bigint, chars bigint")
    return parts.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("total").alias("total"),
        F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"),
    )


def templates(pages: DataFrame) -> DataFrame:
    """``host``, the path of its ``article`` element and the tokens of its
    ``fixed`` text.

    Classes count that occur once a page in at least half of the host's pages.
    Text is fixed if its class is that of the page itself.  Where such text is
    over three quarters of all, the pages are copies, and nothing is fixed.
    """
    tokens = token_vectors(pages).where("total = pages and (pages > 1 or token = '' or token like '/%')")
    number = F.max("pages").over(Window.partitionBy("host"))  # every page has the token ''
    frequent = tokens.withColumn("number", number).where("2 * pages >= number")
    element, page = F.col("token").startswith("/"), F.col("token") == ""
    classes = frequent.groupBy("host", "vector").agg(
        F.max(F.when(page, F.col("chars"))).alias("page_chars"),  # null but for the class of the page
        F.collect_list(F.when(element, F.struct("token", "chars"))).alias("elements"),
        F.collect_list(F.when(~element & ~page, F.struct("token", "chars"))).alias("texts"),
    )

    def nest(rows: pd.DataFrame) -> pd.DataFrame:
        chars = {e["token"]: e["chars"] for elements in rows["elements"] for e in elements}
        of_page = rows[rows["page_chars"].notna()].iloc[0]
        common = 4 * sum(t["chars"] for t in of_page["texts"]) <= 3 * of_page["page_chars"]
        fixed = [t["token"] for t in of_page["texts"]] if common else []
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "article": [article_element(chars)], "fixed": [fixed]})

    return classes.groupBy("host").applyInPandas(nest, "host string, article string, fixed array<string>")


def article_text(source: str, article: str, fixed: set[str]) -> str:
    """The text of the article, one line per block: all of the article element
    and, unless that is an ``article`` or ``main``, what is not ``fixed`` beside
    it."""
    blocks, elements = read_page(source)
    if article and article not in elements:
        article = article_element(_page_chars(blocks))
    depth, name = article.count("/"), _name(article)
    kept = []
    for block in blocks:
        inside = name not in ("", "html", "body") and len(block.paths) >= depth and block.paths[depth - 1] == article
        beside = name not in ("article", "main") and not (fixed and _text_token(block) in fixed)
        if not block.other and (inside or beside):
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    The templates are written to the shared checkpoint folder first, so that
    their true size decides how the pages are joined with them.
    """
    spark = pages.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/page-templates-{uuid.uuid4().hex}"
    templates(pages).write.parquet(path)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [
                article_text(source, article, set(fixed))
                for source, article, fixed in zip(frame["html"], frame["article"], frame["fixed"], strict=True)
            ]
            yield frame[["page_id", "url"]].assign(text=texts)

    id_type = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host(pages["url"]).alias("host"))
    return rows.join(spark.read.parquet(path), "host").select("page_id", "url", "html", "article", "fixed").mapInPandas(
        fill, f"page_id {id_type}, url string, text string"
    )

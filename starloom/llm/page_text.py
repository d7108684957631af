"""Main text of web pages, by deducing the template that a host's pages share.

A token is an element's opening tag or the text of a block. Its occurrence
vector says how often it stands on each of the host's pages, and tokens with
the same vector form a class: the fixed parts of a template come and go
together. A token of a class belongs to the template if on nearly all pages it
keeps its place among the class, and the class nests with the larger ones,
lying in a gap of theirs or they in one of its own. What is left of a page are
the template's slots, and the article is their text outside elements
whose purpose is known (menus, footers, forms and the like).

Vectors are compared by a fingerprint that Spark aggregates, so a host may have
any number of pages. Copies of a page count once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text import text_blocks
from starloom.llm.url_rules import host_and_path
from starloom.sources.tables import stored

# Pages from which a host's template is deduced; fewer may share an article by chance.
LEAST_PAGES = 10

# Share of a host's pages with content on which a token of the template stands, in order and nested.
LEAST_SUPPORT = 0.9

# Share of its class that a token may move past and still count as in order.
MOST_MOVED = 0.25

# Elements that never hold the article.
ASIDE_ELEMENTS = frozenset(
    "head nav header footer aside form menu dialog button select option label fieldset "
    "script style noscript template iframe object svg canvas audio video textarea title".split()
)

# Words in class, id and role that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc "
    "header masthead footer sidebar aside widget complementary contentinfo search "
    "cookie cookies consent gdpr notice notices alert popup modal overlay dialog "
    "comment comments commentlist respond reply replies disqus discussion "
    "share sharing social related recommended newsletter subscribe subscription signup login form".split()
)

# Words that say where such a part stands or that it is a box, and nothing of what it holds.
BOX_WORDS = frozenset(
    "area bar block bottom box container global group inner item left links list main mobile outer panel primary right "
    "secondary section site slot text top unit wrap wrapper article blog entry page post reader user".split()
)

# With these words a header is that of the article and holds its title.
ARTICLE_WORDS = frozenset(["article", "blog", "entry", "post"])

ARTICLE_ELEMENTS = frozenset(["article", "main"])
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_ELEMENTS = frozenset("script style textarea title noscript iframe".split())
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "audio button canvas embed iframe input label noscript object script select svg template textarea video".split()
)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.DOTALL
)
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>")
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_MARK_WORD = re.compile(r"[a-z]+")


def _marks_aside(attributes: str, inside: bool) -> bool:
    """Whether a class, id or role is made of aside words alone, or of these and box words.

    ``ad-box`` and ``article-comments`` mark an aside; ``has-sidebar``,
    ``no-sidebar`` and ``long-form`` do not, nor does a header ``inside`` an article.
    """
    if "=" not in attributes:
        return False
    for name in " ".join("".join(m) for m in _MARKS.findall(attributes)).lower().split():
        words = set(_MARK_WORD.findall(name))
        if inside or words & ARTICLE_WORDS:
            words.discard("header")
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | BOX_WORDS:
            return True
    return False


def page_parts(html: str) -> tuple[list[str], list[tuple[str, bool]], bool]:
    """Tokens of a page, its text blocks outside known asides, and whether it marks an article.

    The tokens are opening tags and those blocks, in page order.

    Each block comes with whether it stands in an ``article`` or ``main``
    element. Links, emphasis and the like are part of their block. References are decoded and white space in a block is one space.
    Elements left open end with the one around them. If the page's only
    article is or lies in an element marked as an aside, and has more text
    than the rest of the page, the mark is taken to be wrong.
    """
    tokens, blocks, marked, lost = _parts(html, False)
    if lost and not marked:
        _, found, _, _ = _parts(html, True)
        if sum(len(b) for b, inside in found if inside) > sum(len(b) for b, _ in blocks):
            return tokens, found, True
    return tokens, blocks, marked


def _parts(html: str, only_inside: bool) -> tuple[list[str], list[tuple[str, bool]], bool, bool]:
    """One reading of a page; also tells whether a marked aside hid an article.

    With ``only_inside``, marks of asides count only within an article.
    """
    tokens: list[str] = []
    blocks: list[tuple[str, bool]] = []
    open_: list[tuple[str, bool, bool, bool]] = []
    text: list[str] = []
    aside = inside = marked = lost = False
    by_element = False  # within an element that never holds the article

    def close_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                blocks.append((block, inside))
                tokens.append(block)
            text.clear()

    at, end = 0, len(html)
    while at < end:
        begin = html.find("<", at)
        if begin < 0:
            begin = end
        if begin > at and not aside:
            text.append(html[at:begin])
        if begin == end:
            break
        found = _TAG.match(html, begin) or _LOOSE_TAG.match(html, begin)
        if not found:
            if not aside:
                text.append("<")
            at = begin + 1
            continue
        at = found.end()
        name = (found[2] or "").lower() if found.lastindex else ""
        if not name:
            continue
        if name not in INLINE_ELEMENTS:
            close_block()
        elif name == "br" and not aside:
            text.append(" ")
        if found[1]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    _, aside, inside, by_element = open_[k]
                    del open_[k:]
                    break
                if name in INLINE_ELEMENTS and open_[k][0] not in INLINE_ELEMENTS:
                    break
            continue
        tokens.append(f"<{name}{found[3].rstrip('/ ')}>" if name not in ("a", "img") else f"<{name}>")
        if name in VOID_ELEMENTS:
            continue
        if name in RAW_ELEMENTS:
            stop = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
            at = stop.start() if stop else end
            rest = html.find(">", at)
            at = rest + 1 if rest >= 0 else end
            continue
        never = name in ASIDE_ELEMENTS and not (name == "header" and inside)
        hidden = never or (
            name not in ("html", "body", "main") and (inside or not only_inside) and _marks_aside(found[3], inside)
        )
        lost = lost or (name in ARTICLE_ELEMENTS and (aside or hidden) and not by_element and not inside)
        article = name in ARTICLE_ELEMENTS and not aside and not hidden
        open_.append((name, aside, inside, by_element))
        by_element = by_element or never
        aside, inside, marked = aside or hidden, inside or article, marked or article
    close_block()
    return tokens, blocks, marked, lost


def _token(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _page_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's distinct tokens by first place, how often each stands there, and a hash of the page."""
    for block in text_blocks(batches, "html"):
        out = []
        for host, html in zip(*(block.column(c).to_pylist() for c in ("host", "html"))):
            counts = Counter(page_parts(html or "")[0])
            if counts:
                hashes = [_token(token) for token in counts]
                out.append({"host": host, "page": _token(html), "tokens": hashes, "times": list(counts.values())})
        yield pa.RecordBatch.from_pylist(out, _PAGE_TOKENS)


_PAGE_TOKENS = pa.schema(
    [("host", pa.string()), ("page", pa.int64()), ("tokens", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]
)


def _nested(inner: list[int], outer: list[int]) -> bool:
    """Whether no place of ``outer`` lies between the first and the last of ``inner``."""
    return not any(inner[0] < place < inner[-1] for place in outer)


def tokens_in_order(tokens: list[int], classes: list[list[int]]) -> list[int]:
    """Members of the classes, larger ones first, that keep their place on a page.

    Members come in their usual order. A class that lies across a larger one
    has none in order.
    """
    at = {token: k for k, token in enumerate(tokens)}
    found, larger = [], []
    for members in classes:
        here = [token for token in members if token in at]
        places = sorted(at[token] for token in here)
        if here and all(_nested(places, p) or _nested(p, places) for p in larger):
            larger.append(places)
            rank = {place: k for k, place in enumerate(places)}
            found += [t for k, t in enumerate(here) if abs(rank[at[t]] - k) <= MOST_MOVED * (len(here) - 1)]
    return found


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many of a host's pages each token is in order, for a part of the pages."""
    for batch in batches:
        pages: Counter[tuple[str, int]] = Counter()
        for host, tokens, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "tokens", "classes"))):
            pages.update((host, token) for token in tokens_in_order(tokens, classes))
        columns = [[host for host, _ in pages], [token for _, token in pages], list(pages.values())]
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["host", "token", "n_pages"])


def host_templates(pages: DataFrame) -> DataFrame:
    """Each host's template: ``host`` and ``template``, hashes of the tokens of its valid classes.

    ``pages`` has ``host`` and ``html``. Pages without content do not count,
    copies count once, and a host needs ``LEAST_PAGES`` different pages, or
    what two articles share by chance would pass for a template.
    """
    found = pages.where(F.col("host") != "").mapInArrow(
        _page_tokens, "host string, page long, tokens array<long>, times array<long>"
    )
    found = stored(found.distinct(), "page-tokens")
    sizes = found.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    each = found.select("host", "page", F.posexplode(F.arrays_zip("tokens", "times")).alias("place", "t"))
    vectors = each.groupBy("host", F.col("t.tokens").alias("token")).agg(
        F.count("*").alias("n_pages"), F.avg("place").alias("place"), F.bit_xor(F.xxhash64("page", "t.times")).alias("vector")
    )
    nearly_all = F.col("n_pages") >= LEAST_SUPPORT * F.col("n")
    shared = vectors.where(F.col("n_pages") >= LEAST_SUPPORT * LEAST_PAGES).join(sizes, "host").where(nearly_all)
    members = F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias("members")
    classes = shared.groupBy("host", "vector").agg(members)
    larger_first = F.sort_array(F.collect_list(F.struct((-F.size("members")).alias("less"), "vector", "members")))
    by_host = classes.groupBy("host").agg(larger_first["members"].alias("classes"))
    placed = found.select("host", "tokens").join(by_host, "host").mapInArrow(_in_order, "host string, token long, n_pages long")
    usual = placed.groupBy("host", "token").agg(F.sum("n_pages").alias("n_pages"))
    return usual.join(sizes, "host").where(nearly_all).groupBy("host").agg(F.collect_list("token").alias("template"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "html"):
        texts = []
        for html, template in zip(block.column("html").to_pylist(), block.column("template").to_pylist()):
            _, blocks, marked = page_parts(html or "")
            fixed = frozenset(template or ())
            texts.append("\n".join(b for b, inside in blocks if (inside or not marked) and _token(b) not in fixed))
        out = block.drop_columns(["html", "template"])
        yield out.append_column("text", pa.array(texts, pa.string()))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article's ``text`` for each page, blocks joined by a line feed.

    NULL and empty pages, and pages without an article, have an empty text.
    Repeated rows each get their own result.
    """
    host, _ = host_and_path(F.col("url"))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    templates = stored(host_templates(pages.select("host", "html")), "templates")
    return (
        pages.join(templates, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_extract, "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages`` and its length in code points."""
    texts = main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))

"""Extracts the main text of web pages by deducing the template of each host."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.tables import keep, packed, read_table
from adverselens.llm.url_rules import url_host

#: Elements whose content is never text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "canvas", "textarea"}
#: Elements that stand beside the main text wherever they occur.
_BESIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
#: Elements that do not break a line of text.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in a class, id or role that name what surrounds an article.
_NAMED = re.compile(r"(?i)(?:^|[\s_-])(?:nav\w*|menu|breadcrumbs?|header|masthead|banner|foot(?:er)?|side(?:bar|-bar)?|aside|"
                    r"widget|ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
                    r"signup|login|search|share|sharing|social|related|recommend\w*|comments?|replies|reply|respond|disqus|"
                    r"pagination|pager|toolbar|copyright)(?=$|[\s_-])")
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_ATTRIBUTE = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_SPACE = re.compile(r"\s+")
_ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
#: Characters of fixed text that a page may lose even if they are most of it.
_LONGEST_NOTICE = 400


def page_blocks(html: str) -> list[tuple[str, str, bool]]:
    """(element path, text, beside) of each block of a page in page order.

    ``beside`` says that an element around the block is or names itself as a
    menu, footer, advert or the like.  A name or form around the page's only
    articles, or around most of its text, belongs to the layout and does not
    count.  An unclosed element ends with its parent.
    """
    blocks = list(_raw_blocks(html))
    texts = [b for b in blocks if not b[2]]
    free = [b for b in texts if not b[3]]
    total, layout = sum(len(b[1]) for b in texts), set()
    if not any(b[4] is not None for b in free):
        layout = {element for b in texts for element in b[4] or ()}
    if not any(b[4] is not None for b in free) or 10 * sum(len(b[1]) for b in free) < total:
        sizes: Counter[int] = Counter()
        for _, text, _, around, _ in texts:
            sizes.update(dict.fromkeys(around, len(text)))
        layout |= {element for element, size in sizes.items() if 2 * size > total}
    return [(path, text, beside or not layout.issuperset(around)) for path, text, beside, around, _ in blocks]


def _raw_blocks(html: str) -> Iterator[tuple[str, str, bool, list[int], list[int] | None]]:
    """(element path, text, beside by tag, named elements and forms around it, those around its article) of each block."""
    stack: list[tuple[str, str, bool, bool, int]] = []
    pieces: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str, bool, list[int], list[int] | None]]:
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            article = next((i for i, x in enumerate(stack) if x[0] in ("article", "main")), None)
            yield ("/".join(x[1] for x in stack if x[0] not in _INLINE), text, any(x[2] for x in stack), [x[4] for x in stack if x[4]],
                   None if article is None else [x[4] for x in stack[:article] if x[4]])

    while at < len(html):
        hidden = bool(stack) and stack[-1][3]
        tag = _TOKEN.search(html, at)
        if hidden and stack[-1][0] in ("script", "style", "textarea", "title"):
            tag = re.compile(rf"(?i)<(/)({stack[-1][0]})([^>]*)>").search(html, at)
        end = tag.start() if tag else len(html)
        if not hidden:
            pieces.append(html[at:end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE and name not in _HIDDEN:
            yield from block()
        if tag[1]:
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in _VOID and not tag[3].endswith("/"):
            if stack and stack[-1][0] == "head" and name not in _HIDDEN:
                stack.pop()
                hidden = bool(stack) and stack[-1][3]
            if name in ("p", "li", "td", "tr", "option") and stack and stack[-1][0] == name:
                stack.pop()
            names = " ".join("".join(x) for x in _ATTRIBUTE.findall(tag[3]))
            in_article = any(x[0] in ("article", "main") for x in stack)
            beside = name in _BESIDE or (name == "header" and not in_article)
            named = name == "form" or (name not in ("html", "body", "article", "main") and bool(_NAMED.search(names)))
            label = name + ("." + _SPACE.sub(".", names.strip().lower()) if names.strip() else "")
            stack.append((name, re.sub(r"\d+", "0", label), beside, hidden or name in _HIDDEN, at if named else 0))
    yield from block()


def _code(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(), digest_size=8).digest(), signed=True)


def _free_blocks(pages: pa.Array) -> pa.Array:
    """Codes of the blocks that no menu, footer or the like holds, in page order."""
    return pa.array([list(dict.fromkeys(_code(path, text) for path, text, beside in page_blocks(page.as_py() or "") if not beside))
                     for page in pages], pa.list_(pa.int64()))


def _size(blocks: list[tuple[str, str, bool]]) -> int:
    return sum(len(b[1]) for b in blocks)


def _main_text(pages: pa.Array, templates: pa.Array, sections: pa.Array) -> pa.Array:
    texts = []
    for page, template, section in zip(pages, templates, sections, strict=True):
        outer, inner = set(template.as_py() or ()), set(section.as_py() or ())
        blocks = [b for b in page_blocks(page.as_py() or "") if not b[2]]
        sure = [b for b in blocks if _code(b[0], b[1]) in outer and not _ARTICLE.search(b[0])]
        rest = [b for b in blocks if b not in sure]
        fixed = [b for b in rest if _code(b[0], b[1]) in outer | inner]
        # Long texts that make up most of a page are an article that others copy, not a notice.
        if _size(fixed) <= max(_LONGEST_NOTICE, _size(rest) // 2):
            rest = [b for b in rest if b not in fixed]
        article = [b for b in rest if _ARTICLE.search(b[0])]
        if not outer and 2 * _size(article) > _size(rest):
            rest = article
        texts.append("\n".join(b[1] for b in rest))
    return pa.array(texts, pa.string())


def host_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.5) -> DataFrame:
    """``host, template, sections``: codes of the fixed blocks of each host, from ``pages(host, html)``.

    Blocks that occur on exactly the same pages of a host form a class, if
    these are at least ``min_pages``.  The classes on ``min_share`` or more of
    the host's pages are its template.  A smaller class is nested in a slot of
    the template when each of its blocks always follows the same block of
    that.  It belongs to a section of the host when its blocks keep their order
    and leave a slot between them on every page; a quoted passage leaves none.
    Pages with the same free blocks count once, so copies of one article do
    not look like a template.
    """
    free = pages.select("host", F.arrow_udf(_free_blocks, "array<bigint>")("html").alias("blocks")).where("size(blocks) > 0").distinct()
    free = keep(free.withColumn("page", F.xxhash64("blocks")), "free_blocks")
    sizes = free.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    placed = free.select("host", "page", F.posexplode("blocks").alias("at", "block"))
    blocks = (placed.groupBy("host", "block").agg(F.count(F.lit(1)).alias("pages"), F.bit_xor("page").alias("occurrence"))
              .where(F.col("pages") >= min_pages).join(sizes, "host")
              .select("host", "block", "occurrence", (F.col("pages") >= min_share * F.col("host_pages")).alias("outer")))
    blocks = keep(blocks, "repeated_blocks")
    template = blocks.where("outer").groupBy("host").agg(F.collect_list("block").alias("template"))

    before = Window.partitionBy("host", "page").orderBy("at")
    known = (placed.join(blocks, ["host", "block"])
             .withColumn("slot", F.last(F.when(F.col("outer"), F.col("block")), ignorenulls=True).over(before)).where("not outer"))
    on_page = known.groupBy("host", "occurrence", "page").agg(
        F.array_sort(F.collect_list(F.struct("at", "block", "slot"))).alias("members"))
    order = F.xxhash64("members.block", "members.slot")
    slot_inside = F.element_at("members", -1)["at"] - F.element_at("members", 1)["at"] >= F.size("members")
    sections = (on_page.groupBy("host", "occurrence")
                .agg(F.min(order).alias("low"), F.max(order).alias("high"), F.min(slot_inside).alias("open"), F.first("members.block").alias("blocks"))
                .where("low = high and open").groupBy("host").agg(F.flatten(F.collect_list("blocks")).alias("sections")))
    return template.join(sections, "host", "full")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", **template) -> DataFrame:
    """``row`` (all columns as they came) and ``text``, the main text of each page.

    The blocks of the host's template and of its sections are taken away, also
    within articles, and the slots that are left give the text.  Without a
    template, as on hosts with few pages, an article (an ``article`` or
    ``main`` element) that holds most of the text gives it.  Menus, headers,
    footers, adverts, forms and comments that elements name as such never
    count: their text may differ on every page.  White space within a block
    becomes one blank, and blocks are joined by line breaks.  Null and empty
    pages have an empty text; pages without a host have no template.
    """
    rows = packed(pages).withColumn("host", url_host(F.col("row").getField(url_col)))
    html = F.col("row").getField(html_col)
    templates = keep(host_templates(rows.select("host", html.alias("html")), **template), "templates")
    return (rows.join(templates, "host", "left")
            .select("row", F.arrow_udf(_main_text, "string")(html, F.col("template"), F.col("sections")).alias("text")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: its url, main text, and the length of that in characters."""
    return extract_main_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html")).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))

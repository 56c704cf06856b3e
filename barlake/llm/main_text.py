"""Main text of web pages, by deducing the template that the pages of a host share.

Every page is read as nested containers.  A container that holds text is a slot of the host's
template.  The pages on which a slot or a text in it occurs form a vector; a text whose vector equals
that of its slot stands on every page, in one class with the slot.  A container that holds nothing but
such texts, also in the containers nested in it, was written by the template.  All other containers are
filled by the article and stay whole, with headings that all articles have.  Spark adds up fingerprints
of the vectors, so a template is found without gathering the pages of its host.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.url_rules import url_host
from barlake.session import new_work_dir

#: Fewest pages that show that a text is part of the template.
TEMPLATE_PAGES = 5

#: Elements whose content is never shown as text.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg|object|select"
#: Elements around an article, and words in class names or ids that mark such parts.
CHROME_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
CHROME_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
CHROME_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
#: Elements that run on within a line of text, and elements without content.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when another block starts.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
MAIN_TAGS = {"article", "main"}

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def _is_chrome(tag: str, names: dict[str, str], in_article: bool) -> bool:
    if tag in CHROME_TAGS or (tag == "header" and not in_article) or names.get("role", "") in CHROME_ROLES:
        return True
    if tag in MAIN_TAGS or tag in ("html", "body"):
        return False
    for name in f"{names.get('class', '')} {names.get('id', '')}".split():
        parts = re.split(r"[-_]+", name)
        if parts[0] not in ("has", "with", "no") and (parts[0] in CHROME_WORDS or parts[-1] in CHROME_WORDS):
            return True
    return False


def page_blocks(page: str) -> tuple[list[tuple[str, int, str]], list[int]]:
    """The text blocks of a page in order, each with the path of containers it stands in and the number of
    the innermost, and for each container the number of the one around it.  Text outside articles, such as
    menus and adverts, is left out."""
    blocks: list[tuple[str, int, str]] = []
    around = [0]  # the page itself is container 0
    stack: list[tuple[str, str, bool, int]] = []  # element, path, whether it is left out, container
    line: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append((stack[-1][1], stack[-1][3], text) if stack else ("", 0, text))
        line.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        if not (stack and stack[-1][2]):
            line.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in VOID:
            if tag in ("br", "hr"):
                flush()
            continue
        inline = tag in INLINE
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if not inline:
                flush()
            if depth is not None:
                del stack[depth:]
            continue
        names = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(m[4])} if m[4].strip() else {}
        left_out = bool(stack and stack[-1][2])
        if not inline:
            flush()
            while stack and stack[-1][0] in OPEN_ENDED and (tag == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()
            left_out = bool(stack and stack[-1][2])
        chrome = _is_chrome(tag, names, any(s[0] in MAIN_TAGS for s in stack))
        if inline and not chrome:
            continue
        path, box = (stack[-1][1], stack[-1][3]) if stack else ("", 0)
        if not inline and tag not in OPEN_ENDED and not re.fullmatch(r"h[1-6]|pre|blockquote|ul|ol|dl|table|tbody|thead", tag):
            path += f"/{tag}" + "".join(f".{c}" for c in names.get("class", "").split())
            around.append(box)
            box = len(around) - 1
        stack.append((tag, path, left_out or chrome, box))
    if not (stack and stack[-1][2]):
        line.append(page[at:])
    flush()
    return blocks, around


def _token(path: str, text: str = "") -> int:
    """Name of a text in a slot, or of the slot itself."""
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode(), digest_size=8).digest(), "little", signed=True)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each page and the texts in them, each once."""
    names = ["host", "page", "slot", "text"]
    for batch in batches:
        out = []
        for host, key, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html")), strict=True):
            found = {(_token(path), _token(path, text)) for path, _, text in page_blocks(page)[0]}
            out += [(host, key, slot, text) for slot, text in found | {(slot, slot) for slot, _ in found}]
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def template_texts(tokens: DataFrame) -> DataFrame:
    """The texts of each host's template: (host, constant).

    The number of pages and the exclusive or of their keys stand for an occurrence vector.
    """
    vector = F.struct(F.count("*").alias("pages"), F.bit_xor("page").alias("keys")).alias("vector")
    common = tokens.groupBy("host", "slot", "text").agg(vector).where(F.col("vector.pages") >= TEMPLATE_PAGES)
    classes = common.groupBy("host", "slot", "vector").agg(F.collect_list("text").alias("texts"))
    fixed = classes.where(F.array_contains("texts", F.col("slot"))).select("host", "slot", F.explode("texts").alias("text"))
    return fixed.where("text != slot").groupBy("host").agg(F.collect_list("text").alias("constant"))


def article_text(page: str, constant: list[int] | None) -> str:
    """The text of a page less the containers that the template fills.

    Where these hold most of the text of the page's article and main elements, or all text of a page,
    the pages are copies of one article, and it stays.
    """
    blocks, around = page_blocks(page)
    drop = set(constant or ())
    if drop:
        varied = [False] * len(around)
        for path, box, text in blocks:
            varied[box] |= _token(path, text) not in drop
        for box in range(len(around) - 1, 0, -1):  # inner containers have higher numbers
            varied[around[box]] |= varied[box]
        fixed = [not varied[box] for _, box, _ in blocks]
        named = [any(step.split(".")[0] in MAIN_TAGS for step in path.split("/")) for path, _, _ in blocks]
        sizes = [0, 0]
        for (_, _, text), out, inside in zip(blocks, fixed, named, strict=True):
            sizes[out] += len(text) * inside
        if sizes[1] > sizes[0]:
            fixed = [out and not inside for out, inside in zip(fixed, named, strict=True)]
        if not all(fixed):
            blocks = [b for b, out in zip(blocks, fixed, strict=True) if not out]
    return "\n".join(text for _, _, text in blocks)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add text, the article of each page, and n_chars, its code points, to ``pages`` (url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup and reader comments
    are left out, as are containers that have the same text on all pages of a host; blocks stand in page
    order, one per line.  A null or empty page has an empty text; a page without a host belongs to the host
    "".  Repeated rows each get their text.  The result columns replace columns of the same names.  The
    templates are written under ``spark.checkpoint.dir``.
    """
    pages = pages.drop("text", "n_chars", "_host", "_name", "_constant")
    page = F.coalesce("html", F.lit(""))
    hosted = pages.withColumn("_host", F.xxhash64(F.coalesce(url_host(F.col("url")), F.lit(""))))
    tokens = hosted.select(F.col("_host").alias("host"), F.xxhash64("url", page).alias("page"), page.alias("html")).mapInArrow(
        _tokens, "host long, page long, slot long, text long"
    )
    # read from a table, so that Spark can split the pages of a busy host in the join
    folder = f"{new_work_dir(pages.sparkSession, 'templates')}/hosts"
    found = template_texts(tokens).toDF("_name", "_constant")
    found.write.parquet(folder)
    templates = pages.sparkSession.read.schema(found.schema).parquet(folder)
    joined = hosted.join(templates, F.col("_host") == F.col("_name"), "left").drop("_host", "_name")
    names = pages.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "_constant")), strict=True)
            texts = [article_text(h or "", constant) for h, constant in rows]
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), lengths], [*names, "text", "n_chars"]
            )

    return joined.mapInArrow(fill, pages.schema.add("text", "string").add("n_chars", "long"))

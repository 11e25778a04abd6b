"""Main text of web pages by wrapper induction.

Pages of one host that keep their article in the same chain of blocks share a layout.
Every page of a layout is aligned with up to three reference pages by simple tree
matching: blocks match when their parents match, names agree and their order is kept,
and the alignment with the most equal texts wins. A text of a reference page that more
than half of the layout's other articles repeat is constant, so it belongs to the
template; the other texts fill its slots. Pages with the same article count once,
however many copies the host has.

Articles share texts, too, such as the heading "Ingredients". So repetition alone
removes nothing from a marked article, nor between two texts that differ from page
to page: only what stands before the first or after the last of them is template.

Slots in menus, headers, footers, sidebars, notices, adverts, forms and reader
comments are not content, and if a page marks its article or main part, only slots
within it are. Names can mislead (``has-sidebar`` on the wrapper of everything), so
a block that holds the article, the main part or most of the text stays, and the
blocks in it are judged on their own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelrank.llm.textblocks import blocks
from parcelrank.operators.lineage import materialize

TEMPLATE_SHARE = 0.5  # a text that more than this share of a layout's other articles repeat is template
REFERENCES = 3  # pages of a layout that all its pages are aligned with; several, as one may be odd
LEVELS = 100  # blocks nested deeper than this count as children of the last level when pages are aligned

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>|[^<]++|<",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BLOCKS = frozenset(
    "html head body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul button".split()
)
INNER = frozenset("blockquote center dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())  # parts of an article
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUTSIDE = frozenset("head nav header footer aside menu dialog button".split())
FORMS = frozenset("form fieldset".split())
OUTSIDE_NAMES = frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget notice notices "
    "related share sharing social login search form contentinfo complementary".split()
)
ADDED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo comment comments disqus reply replies cookie cookies consent "
    "alert popup modal newsletter subscribe".split()
)
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# How surely a block is no content. Comments and adverts can be longer than the article, so their names weigh more.
CLEAR, NAMED, ADDED, NEVER = range(4)
WRAPPER_SHARE = {NAMED: 0.5, ADDED: 0.9}  # a block with more than this share of the text is a wrapper, whatever its name


@dataclass(slots=True)
class Block:
    """A block element.

    ``parent`` is the number of the block around it in page order, ``place`` a hash of
    the chain of blocks down to it and ``texts_before`` counts the texts that precede it.
    """

    tag: str
    parent: int
    place: int
    doubt: int
    texts_before: int


def parse(page: str | None) -> tuple[list[Block], list[tuple[str, int]]]:
    """The blocks of a page in page order, and its runs of text, each with the number of its block."""
    found, texts, run = [Block("", 0, 0, CLEAR, 0)], [], []
    stack = [("", 0)]

    def close_run() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            texts.append((text, stack[-1][1]))

    for m in TOKEN.finditer(page or ""):
        tag = (m[3] or "").lower()
        if not tag:
            if m[1] is None and m[0][:2] not in ("<!", "<?"):
                run.append(m[0])
        elif tag not in BLOCKS:
            if tag == "br":
                run.append(" ")
        elif m[2]:
            if any(t == tag for t, _ in stack):
                close_run()
                while stack.pop()[0] != tag:
                    pass
        else:
            close_run()
            if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            names = " ".join(x.strip("\"'").lower() for x in NAMES.findall(m[4]))
            doubt = _doubt(tag, names, any(t in ("article", "main") for t, _ in stack))
            parent = stack[-1][1]
            label = f"{found[parent].place} {tag} {re.sub(r'[0-9]+', '', names)}"  # numbers in names tell pages apart, not places
            found.append(Block(tag, parent, _hash(label), doubt, len(texts)))
            if tag != "hr":
                stack.append((tag, len(found) - 1))
    close_run()
    return found, texts


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _doubt(tag: str, names: str, in_article: bool) -> int:
    if tag in ("body", "html", "main"):
        return CLEAR
    if tag in OUTSIDE and not (in_article and tag == "header"):
        return NEVER
    words = set(re.split(r"[\s_-]+", names))
    if in_article:
        words.discard("header")  # an article's own header holds its title
    if not ADDED_NAMES.isdisjoint(words):
        return ADDED
    return CLEAR if tag not in FORMS and OUTSIDE_NAMES.isdisjoint(words) else NAMED


def _levels(found: list[Block], doubt: list[int]) -> list[int]:
    """The strongest doubt among each block and the blocks around it."""
    out = doubt[:1]
    for b, own in zip(found[1:], doubt[1:]):
        out.append(max(own, out[b.parent]))
    return out


def _judge(found: list[Block], texts: list[tuple[str, int]]) -> list[int]:
    """The doubt that is left for each block's own text, once wrappers are told from what their names say."""
    own = [0] * len(found)
    for text, b in texts:
        own[b] += len(text)
    doubt = [b.doubt for b in found]

    def sizes(most: int) -> list[int]:
        out = [n if level <= most else 0 for n, level in zip(own, _levels(found, doubt))]
        for i in range(len(found) - 1, 0, -1):
            out[found[i].parent] += out[i]
        return out

    def wrappers(kind: int, size: list[int], part: int) -> set[int]:
        return {i for i in _within(found, {part}) if doubt[i] == kind and size[i] > WRAPPER_SHARE[kind] * size[part]}

    def clear(block: int) -> None:
        while block:
            doubt[block], block = CLEAR, found[block].parent

    if ADDED in doubt:
        for i in wrappers(ADDED, sizes(ADDED), 0):
            doubt[i] = CLEAR
    if NAMED not in doubt:
        return _levels(found, doubt)
    size, level = sizes(NAMED), _levels(found, doubt)
    part = max((i for i, b in enumerate(found) if b.tag == "main" and level[i] <= NAMED and size[i]), key=size.__getitem__, default=0)
    clear(part)
    around = wrappers(NAMED, size, part)
    level = _levels(found, [CLEAR if i in around else d for i, d in enumerate(doubt)])
    # An article in a block that is no wrapper is the page's article only if it outweighs all other content.
    other = sum(n for n, v in zip(own, level) if v == CLEAR)
    articles = [i for i, b in enumerate(found) if b.tag == "article" and size[i] and (level[i] == CLEAR or level[i] == NAMED and size[i] > other)]
    if articles:
        part = max(articles, key=size.__getitem__)
        clear(part)
        around = wrappers(NAMED, size, part)
    for i in around:
        doubt[i] = CLEAR
    return _levels(found, doubt)


def _within(found: list[Block], tops: set[int]) -> set[int]:
    """The given blocks and all blocks in them."""
    out = set(tops)
    for i in range(1, len(found)):
        if found[i].parent in out:
            out.add(i)
    return out


def _content(found: list[Block], texts: list[tuple[str, int]], template: frozenset[int] = frozenset()) -> str:
    """The texts of the page's article, given the numbers of its template texts; without a marked article, from its first to its last text that is no template."""
    slots = [i not in template for i in range(len(texts))]
    level = _judge(found, [text for text, slot in zip(texts, slots) if slot])
    content = [(t, b, slot) for (t, b), slot in zip(texts, slots) if level[b] == CLEAR]
    for tag in ("article", "main"):
        tops = {i for i, b in enumerate(found) if b.tag == tag}
        inside = _within(found, tops) if tops else set()
        if marked := [c for c in content if c[1] in inside]:
            content = marked
            if tag == "article":
                return "\n".join(t for t, _, _ in content)
            break
    filled = [i for i, (_, _, slot) in enumerate(content) if slot]
    if not filled:
        return ""
    first = filled[0]
    while first and found[content[first - 1][1]].tag in HEADINGS:  # a heading belongs to the text that follows it
        first -= 1
    return "\n".join(t for t, _, _ in content[first : filled[-1] + 1])


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's content, one run of text per line. ``template`` holds the numbers, in page order, of the site's own texts."""
    return _content(*parse(page), template)


def layout(found: list[Block], texts: list[tuple[str, int]]) -> int:
    """The place of the block that holds most of the page's text directly or in paragraphs, headings, lists and tables."""
    holder = [0] * len(found)
    for i, b in enumerate(found):
        holder[i] = holder[b.parent] if b.tag in INNER else i
    size: dict[int, int] = {}
    for text, b in texts:
        place = found[holder[b]].place
        size[place] = size.get(place, 0) + len(text)
    return max(size, key=size.__getitem__, default=0)


def tree_codes(found: list[Block], texts: list[tuple[str, int]]) -> list[int]:
    """The page's tree in page order: a positive hash opens a block, zero closes it, a negative hash is a text."""
    codes, path, node, done = [], [0], [0], 0

    def go_to(block: int) -> None:
        while path[-1] != block:
            path.pop()
            if codes[-1] > 0:
                codes.pop()  # a block without text
            else:
                codes.append(0)

    def add_texts(end: int) -> None:
        for text, b in texts[done:end]:
            go_to(node[b])
            codes.append(-1 - (_hash(text) & (2**62 - 1)))

    for i, b in enumerate(found[1:], 1):
        add_texts(b.texts_before)
        done = max(done, b.texts_before)
        go_to(node[b.parent])
        if len(path) > LEVELS:
            node.append(path[-1])
        else:
            node.append(i)
            path.append(i)
            codes.append(1 + (b.place & (2**62 - 1)))
    add_texts(len(texts))
    go_to(0)
    return codes


def _shared_tree(codes: list[int], shared: set[int]) -> list[tuple]:
    """The nodes that hold ``shared`` texts, as (hash of the whole node, name, numbers of its texts, child nodes)."""
    path, number = [(0, [])], 0
    for c in codes:
        if c > 0:
            path.append((c, []))
        elif c < 0:
            if c in shared:
                path[-1][1].append((c, c, [number], []))
            number += 1
        else:
            name, nodes = path.pop()
            if nodes:
                whole = hash((name, *(n[0] for n in nodes)))
                path[-1][1].append((whole, name, [i for n in nodes for i in n[2]], nodes))
    return path[0][1]


def _match(a: list[tuple], b: list[tuple]) -> list[tuple[int, int]]:
    """The most pairs of equal texts that an alignment of two lists of sibling nodes can have."""
    shorter = min(len(a), len(b))
    # Equal nodes at either end match each other in some best alignment.
    lo = next((i for i in range(shorter) if a[i][0] != b[i][0]), shorter)
    hi = next((i for i in range(shorter - lo) if a[-1 - i][0] != b[-1 - i][0]), shorter - lo)
    ends = zip(a[:lo] + a[len(a) - hi :], b[:lo] + b[len(b) - hi :])
    pairs = [pair for x, y in ends for pair in zip(x[2], y[2])]
    a, b = a[lo : len(a) - hi], b[lo : len(b) - hi]
    if not a or not b:
        return pairs
    best: list[tuple] = [(0, None)] * (len(b) + 1)  # for each start of b: number of pairs, and the chain of matched nodes
    for x in a:
        row: list[tuple] = [(0, None)]
        for j, y in enumerate(b):
            cell = best[j + 1] if best[j + 1][0] >= row[j][0] else row[j]
            if x[1] == y[1]:
                inner = list(zip(x[2], y[2])) if x[0] == y[0] else _match(x[3], y[3])
                if best[j][0] + len(inner) > cell[0]:
                    cell = (best[j][0] + len(inner), (inner, best[j][1]))
            row.append(cell)
        best = row
    chain = best[-1][1]
    while chain:
        pairs += chain[0]
        chain = chain[1]
    return pairs


def match_trees(page: list[int], reference: list[int]) -> list[tuple[int, int]]:
    """Numbers of the equal texts that simple tree matching aligns in two pages (see ``tree_codes``).

    Only texts that both pages have can be constant, so the others are left out first.
    """
    shared = {c for c in page if c < 0}.intersection(reference)
    return _match(_shared_tree(page, shared), _shared_tree(reference, shared))


def constant_tree(codes: list[int], constant: set[int]) -> list[int]:
    """The tree without the texts whose numbers are not in ``constant``, nor blocks that held only such texts."""
    out, number = [], 0
    for c in codes:
        if c > 0:
            out.append(c)
        elif c < 0:
            if number in constant:
                out.append(c)
            number += 1
        elif out[-1] > 0:
            out.pop()
        else:
            out.append(0)
    return out


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its layout, a hash of its article, and its tree."""
    for b in blocks(batches, "html"):
        parsed = [parse(page) for page in b.column("html").to_pylist()]
        columns = [pa.array([f(*p) for p in parsed], pa.int64()) for f in (layout, lambda *p: _hash(_content(*p)))]
        trees = pa.array([tree_codes(*p) for p in parsed], pa.list_(pa.int64()))
        yield pa.record_batch([b.column("host"), *columns, trees], ["host", "layout", "article", "tree"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page the nodes of its layout's reference pages that it repeats."""
    for b in batches:
        nodes = []
        for tree, references in zip(b.column("tree"), b.column("references")):
            tree = tree.as_py()
            nodes.append([r["part"] << 32 | j for r in references.as_py() for _, j in match_trees(tree, r["tree"])])
        same = [b.column(c) for c in ("host", "layout", "article")]
        yield pa.record_batch([*same, pa.array(nodes, pa.list_(pa.int64()))], ["host", "layout", "article", "nodes"])


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The constant parts of each layout's reference pages."""
    for b in batches:
        wrappers = []
        for references, constant in zip(b.column("references").to_pylist(), b.column("constant").to_pylist()):
            parts = [(r["tree"], {n & (2**32 - 1) for n in constant if n >> 32 == r["part"]}) for r in references]
            wrappers.append([constant_tree(tree, numbers) for tree, numbers in parts if numbers])
        trees = pa.array(wrappers, pa.list_(pa.list_(pa.int64())))
        yield pa.record_batch([b.column("host"), b.column("layout"), trees], ["host", "layout", "trees"])


def _templates(rows: DataFrame) -> DataFrame:
    """For each host the layouts that have constant texts, with the trees of these texts."""
    kind = ["host", "layout"]
    pages = rows.filter("length(html) > 0").select("host", "html")
    trees = pages.mapInArrow(_trees, "host string, layout bigint, article bigint, tree array<bigint>")
    # Pages with the same article count once.
    trees, _ = materialize(trees.groupBy(*kind, "article").agg(F.min("tree").alias("tree")), "page-trees")
    part = F.pmod("article", F.lit(REFERENCES)).alias("part")
    references = trees.groupBy(*kind, part).agg(F.min(F.struct("article", "tree"))["tree"].alias("tree"))
    references = references.groupBy(*kind).agg(F.collect_list(F.struct("part", "tree")).alias("references"))

    repeats = trees.join(references, kind).mapInArrow(_repeats, "host string, layout bigint, article bigint, nodes array<bigint>")
    repeats = repeats.select(*kind, F.explode("nodes").alias("node")).groupBy(*kind, "node").agg(F.count(F.lit(1)).alias("n"))
    articles = trees.groupBy(*kind).agg(F.count(F.lit(1)).alias("articles"))
    # A reference page repeats itself, so it counts on neither side.
    constant = repeats.join(articles, kind).filter(F.col("n") - 1 > TEMPLATE_SHARE * (F.col("articles") - 1))
    constant = constant.groupBy(*kind).agg(F.collect_list("node").alias("constant"))
    wrappers = references.join(constant, kind).mapInArrow(_wrappers, "host string, layout bigint, trees array<array<bigint>>")
    return materialize(wrappers.groupBy("host").agg(F.collect_list(F.struct("layout", "trees")).alias("template")), "templates")[0]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page, once the parts that match its layout's template are known."""
    for b in blocks(batches, "html"):
        templates: dict[str, dict[int, list[list[int]]]] = {}
        out = []
        for i, (host, page) in enumerate(zip(b.column("host").to_pylist(), b.column("html").to_pylist())):
            if host not in templates:
                templates[host] = {t["layout"]: t["trees"] for t in b.column("template")[i].as_py() or ()}
            found, texts = parse(page)
            trees = templates[host] and templates[host].get(layout(found, texts))
            codes = tree_codes(found, texts) if trees else []
            out.append(_content(found, texts, frozenset(n for tree in trees or () for n, _ in match_trees(codes, tree))))
        yield pa.record_batch([b.column("page"), b.column("url"), pa.array(out, pa.string())], ["page", "url", "text"])


def extract_main_text(pages: DataFrame, page_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text`` (empty if there is none).

    Null pages are empty. Pages without a host in their url share their templates.
    Repeated rows and rows with equal or null ids are each returned with their own text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(page_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    page_type = rows.schema["page"].dataType.simpleString()
    out = rows.join(_templates(rows), "host", "left").mapInArrow(_extract, f"page {page_type}, url string, text string")
    return out.withColumnRenamed("page", page_col).withColumnRenamed("url", url_col)

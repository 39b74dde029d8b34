"""Main text of web pages, by markup and by comparing neighbouring pages.

Pages are cut into text blocks, and what the markup names as navigation,
adverts, forms, comments and the like is left out.  Each page is then aligned
with those nearest to it by URL on the same host: lines that they have too, in
the same order, are the site's and not the page's, and go too.  Articles may
share passages of their own, so inside an article its parts are judged whole: a
box or a teaser goes if all of its lines are the site's.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from embertrail.llm.texts import settle, slices
from embertrail.sources.tables import read_table

# Elements whose whole content is not article text.
DROPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav header footer aside form button select dialog menu".split()
)

# Elements that run on within a block of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that are parts of an article, each judged as a whole.
BOXES = frozenset(["div", "section"])
PARTS = BOXES | {"article", "main"}

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Class names and ids that mark what is not article text.  Other names may contain
# these words: a layout that has a sidebar is no sidebar.
BOILERPLATE = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|post|article|user|reader|cookie)[_-]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-]?(?:area|bar|block|box|container|form|inner|items?|links?|list|section|slot|top|unit|wrap|wrapper))?",
    re.IGNORECASE,
)
ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert menu menubar".split())

# Other texts of the host that a page is compared with, on either side of it.
NEAR = 3

# Elements that end another one left open, unless an element named last lies between them.
_CELLS = frozenset(["td", "th"])
_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol"])),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(_CELLS, (_CELLS, frozenset(["tr", "table"]))),
    **dict.fromkeys(["tr", "tbody", "tfoot"], (frozenset(["tr"]), frozenset(["table"]))),
}
_BETWEEN_PARAGRAPHS = frozenset(["td", "th", "caption"])

# Elements whose content is no markup.
_RAW = frozenset("script style noscript template iframe textarea title svg".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_NAMES = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)


class _Tag(NamedTuple):
    name: str
    closes: bool
    attributes: str


class _Open(NamedTuple):
    """An element not yet closed, with the state and part of the text around it."""

    name: str
    state: str
    part: int


class Block(NamedTuple):
    """A block of text; ``part`` numbers the innermost part of the page that it is in, -1 for one with the title."""

    line: str
    state: str
    part: int


def _tag_ends(page: str) -> Callable[[int], int]:
    """A function that tells where a tag ends whose attributes begin at a place; -1 if it never does.

    Every quote is followed once, from the last one back.
    """
    places = [m.start() for m in re.finditer("[>\"']", page)]
    ends, following = [-1] * (len(places) + 1), {}
    for i in range(len(places) - 1, -1, -1):
        mark = page[places[i]]
        ends[i] = places[i] + 1 if mark == ">" else ends[following.get(mark, len(places) - 1) + 1]
        following[mark] = i
    return lambda begin: ends[bisect_left(places, begin)]


def _tokens(page: str) -> Iterator[str | _Tag]:
    """Texts and tags in order, without comments, declarations and the content of scripts and the like."""
    at, last, find_end = 0, page.rfind(">"), None
    while at < len(page):
        begin = page.find("<", at)
        if begin != at:
            yield page[at:begin] if begin > 0 else page[at:]
            if begin < 0:
                return
        if page.startswith("<!--", begin):
            end = page.find("-->", begin)
            at = end + 3 if end >= 0 else len(page)
            continue
        if begin > last:
            comment = page.find("<!--", begin)
            yield page[begin : comment if comment >= 0 else len(page)]
            return
        if page.startswith(("<!", "<?"), begin):
            at = page.find(">", begin) + 1
            continue
        tag, end = _TAG.match(page, begin), -1
        if tag and find_end is None:
            attributes = _ATTRIBUTES.match(page, tag.end())
            if attributes:
                end = attributes.end()
            else:
                find_end = _tag_ends(page)
        elif tag:
            end = find_end(tag.end())
        if end < 0:
            yield "<"
            at = begin + 1
            continue
        name, at = tag[2].lower(), end
        if name in _RAW and not tag[1]:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, end)
            at = close.end() if close else len(page)
            continue
        yield _Tag(name, bool(tag[1]), page[tag.end() : end - 1])


def _left_open(tag: str, stack: list[_Open]) -> int | None:
    """Place in ``stack`` of the element that a new ``tag`` ends, as paragraphs and list items need no end tag."""
    ended, between = _ENDS.get(tag, (frozenset(), frozenset()))
    found = None
    for i in range(len(stack) - 1, -1, -1):
        name = stack[i].name
        if name in ended:
            return i
        if name == "p" and found is None:
            found = i
        if name in between or found is None and name in _BETWEEN_PARAGRAPHS or not ended and name not in INLINE:
            break
    return found


def _is_boilerplate(tag: str, attributes: str) -> bool:
    if tag in DROPPED:
        return True
    if tag in ("html", "body", "article", "main") or not attributes.strip():
        return False
    for name, *values in _NAMES.findall(attributes):
        value = "".join(values)
        name = name.lower()
        if name == "hidden" or name == "role" and value.lower() in ROLES:
            return True
        if name in ("class", "id") and any(map(BOILERPLATE.fullmatch, value.split())):
            return True
    return False


def page_blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, each ``own`` (in its article), ``open`` or ``dropped``.

    Character references are decoded and white space within a block is one
    space.  A header inside the article belongs to it.  Only a page without an
    article has open blocks.
    """
    blocks: list[Block] = []
    text: list[str] = []
    stack: list[_Open] = []
    there: Counter[str] = Counter()
    state, part, parts = "open", 0, 0
    boxes: set[int] = set()
    titled: set[int] = set()

    def close_block() -> None:
        line = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if line:
            blocks.append(Block(line, state, part))

    for token in _tokens(page or ""):
        if isinstance(token, str):
            text.append(token)
            continue
        tag = token.name
        if tag in INLINE and state in ("open", "own", "held") and not _is_boilerplate(tag, token.attributes):
            if tag == "br":
                text.append(" ")
            continue
        close_block()
        depth = None
        if token.closes and there[tag]:
            depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].name == tag)
        elif not token.closes and tag not in INLINE and any(there[name] for name in ("p", *_ENDS.get(tag, ((), ()))[0])):
            depth = _left_open(tag, stack)
        if depth is not None:
            _, state, part = stack[depth]
            there.subtract(element.name for element in stack[depth:])
            del stack[depth:]
        if token.closes or tag in EMPTY or token.attributes.rstrip().endswith("/"):
            continue
        stack.append(_Open(tag, state, part))
        there[tag] += 1
        if tag in PARTS:
            part = parts = parts + 1
            if tag in BOXES:
                boxes.add(part)
        elif tag == "h1" and part in boxes:
            titled.add(part)
        if state in ("open", "own"):
            heading = state == "own" and (tag == "header" or tag in HEADINGS)
            if not heading and _is_boilerplate(tag, token.attributes):
                state = "dropped" if tag in DROPPED else "doubtful"
            elif tag in ("article", "main"):
                state = "own"
        elif state == "doubtful" and tag in DROPPED:
            state = "dropped"
        elif state == "doubtful" and tag in ("article", "main"):
            state = "held"
    close_block()
    # An article within an element that its name would drop counts if the page has no other text.
    states = {block.state for block in blocks}
    held = "own" if states.isdisjoint(["own", "open"]) else "dropped"
    final = {"own": "own", "open": "dropped" if "own" in states else "open", "held": held}
    return [Block(line, final.get(state, "dropped"), -1 if part in titled else part) for line, state, part in blocks]


def _lengths(lines: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``lines`` with each beginning of ``other``."""
    best = np.zeros(len(other) + 1, np.int32)
    for line in lines:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], (best[:-1] + 1) * (other == line)))
    return best


def _common(lines: np.ndarray, other: np.ndarray, places: np.ndarray) -> list[int]:
    """Places of a longest common subsequence, found by halving, with memory for two rows only."""
    if not len(lines) or not len(other):
        return []
    if len(lines) == 1:
        return places.tolist() if lines[0] in other else []
    half = len(lines) // 2
    after = _lengths(lines[half:][::-1], other[::-1])[::-1]
    cut = int(np.argmax(_lengths(lines[:half], other) + after))
    return _common(lines[:half], other[:cut], places[:half]) + _common(lines[half:], other[cut:], places[half:])


def shared_lines(lines: list[int], other: list[int]) -> list[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    a, b = np.array(lines, np.int64), np.array(other, np.int64)
    places = np.flatnonzero(np.isin(a, b))
    return _common(a[places], b[np.isin(b, a)], places)


def _matches(lines: list[int], near: list[list[int]]) -> list[list[int]]:
    """For each of the pages ``near`` that shares any of the ``lines``, the places of those."""
    wanted = set(lines)
    return [shared_lines(lines, other) for other in near if not wanted.isdisjoint(other)]


def _page_hash() -> Column:
    return F.xxhash64("url", "html")


def _address(url: str | None) -> tuple[str, str]:
    """Host and path; a URL without a host is all path."""
    host = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", url or "")
    return (host[1].lower(), url[host.end() :]) if host else ("", url or "")


def site_places(lines: list[int], sizes: list[int], near: list[list[int]]) -> list[int]:
    """Places in ``lines`` of those that are the site's, judged by the pages ``near``.

    A line that half of these pages have, and at least two if there are two, is
    the site's.  So is one that fewer have, unless one of them has most of the
    text left: then it is another version of this page and not a sign of the site.
    """
    found = _matches(lines, near)
    counts = np.bincount([place for places in found for place in places], minlength=len(lines))
    site = counts >= max(1, min(len(found), 2), (len(found) + 1) // 2)
    left = np.where(site, 0, sizes)
    gone = site.copy()
    for places in found:
        if 2 * left[places].sum() <= left.sum():
            gone[places] = True
    return np.flatnonzero(gone).tolist()


def site_parts(lines: list[int], sizes: list[int], parts: Sequence[int], near: list[list[int]]) -> list[int]:
    """Places in an article's ``lines`` of its parts that are wholly the site's, judged by the pages ``near``.

    Each line of such a part is on half of these pages, and on two at least.
    Pages that have most of the article are versions of it and no sign of the
    site.  The part with the title stays, and so does an article with no line
    of its own.
    """
    size, counts = np.array(sizes), np.zeros(len(lines), np.int64)
    versions = 0
    for places in _matches(lines, near):
        if 2 * size[places].sum() > size.sum():
            versions += 1
        else:
            counts[places] += 1
    site = counts >= max(2, (len(near) - versions + 1) // 2)
    kept = {-1, *(part for part, gone in zip(parts, site.tolist()) if not gone)}
    places = [i for i, part in enumerate(parts) if part not in kept]
    return places if len(places) < len(lines) else []


_OUTLINE_TYPES = {
    "host": pa.string(),
    "path": pa.string(),
    "page_hash": pa.int64(),
    "text": pa.int64(),
    "lines": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int32()),
    "parts": pa.list_(pa.int32()),
}
_OUTLINE = "host string, path string, page_hash bigint, text bigint, lines array<bigint>, sizes array<int>, parts array<int>"


def _line_hash(line: str) -> int:
    return xxh3_64_intdigest(line) - (1 << 63)


def _outlines(pages: DataFrame) -> DataFrame:
    """Host, path and lines of each page that has any.

    ``lines`` are hashes, and ``sizes`` their lengths, 0 for dropped ones.
    ``text`` is a hash of the lines not dropped, and ``parts`` are the parts of
    an article that these are in, none if the page has no article.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            rows = []
            for url, page, page_hash in zip(*(part.column(i).to_pylist() for i in range(3))):
                if blocks := page_blocks(page):
                    rows.append(
                        (
                            *_address(url),
                            page_hash,
                            _line_hash("\n".join(block.line for block in blocks if block.state != "dropped")),
                            [_line_hash(block.line) for block in blocks],
                            [len(block.line) if block.state != "dropped" else 0 for block in blocks],
                            [block.part for block in blocks if block.state == "own"],
                        )
                    )
            columns = zip(*rows) if rows else [[]] * len(_OUTLINE_TYPES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, _OUTLINE_TYPES.values())], list(_OUTLINE_TYPES)
            )

    return pages.select("url", "html", _page_hash().alias("page_hash")).mapInArrow(scan, _OUTLINE)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number, that of each run of pages with the same host and text, and whether a page begins one."""
    task, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        runs, leads = [], []
        for key in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist()):
            leads.append(key != last)
            run += key != last
            runs.append(run)
            last = key
        added = [pa.array([task] * len(runs), pa.int32()), pa.array(runs, pa.int64()), pa.array(leads, pa.bool_())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "part", "run", "lead"])


def _edges(leads: DataFrame) -> list[tuple[int, int, int]]:
    """Which runs other parts need beside their own: part, run and the part that needs it.

    Only the outermost runs of each part are fetched, without their lines.  Runs
    that go on in the next part count once, however many parts they fill.
    """
    last = leads.groupBy("part").agg(F.max("run").alias("last"))
    outer = leads.join(F.broadcast(last), "part").where((F.col("run") <= NEAR) | (F.col("run") >= F.col("last") - NEAR))
    row: list[tuple[int, int]] = []
    keys: list[tuple[str, int]] = []
    ends: dict[int, tuple[int, int]] = {}
    for part, run, *key in sorted(map(tuple, outer.select("part", "run", "host", "text").collect())):
        if not keys or keys[-1] != tuple(key):
            keys.append(tuple(key))
            row.append((part, run))
        ends[part] = (ends.get(part, (len(row) - 1,))[0], len(row) - 1)
    return [
        (*row[i], part)
        for part, (begin, end) in ends.items()
        for side, near in ((begin, range(max(0, begin - NEAR), begin)), (end, range(end + 1, min(len(row), end + 1 + NEAR))))
        for i in near
        if keys[i][0] == keys[side][0]
    ]


class _Run(NamedTuple):
    """Neighbouring pages of a host with the same text; ``pages`` are those to be judged here, by their parts."""

    host: str
    text: int
    lines: list[int]
    sizes: list[int]
    pages: dict[tuple[int, ...], list[int]]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Run]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, text), same in groupby(rows, lambda row: (row["host"], row["text"])):
        first = next(same)
        pages: dict[tuple[int, ...], list[int]] = {}
        for row in chain([first], same):
            if row["judged"]:
                pages.setdefault(tuple(row["parts"]), []).append(row["page_hash"])
        yield _Run(host, text, first["lines"], first["sizes"], pages)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge each page of a sorted part by the nearest ones of its host that have another text."""
    around: deque[_Run | None] = deque([None] * (2 * NEAR + 1), 2 * NEAR + 1)
    pages: list[int] = []
    shared: list[list[int]] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pages, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["page_hash", "shared"])

    for run in chain(_runs(batches), [None] * NEAR):
        around.append(run)
        here = around[NEAR]
        if here is None or not here.pages:
            continue
        near = [x.lines for x in around if x and x.host == here.host and x.text != here.text]
        lines = [line for line, size in zip(here.lines, here.sizes) if size]
        sizes = [size for size in here.sizes if size]
        for parts, same in here.pages.items():
            if places := site_parts(lines, sizes, parts, near) if parts else site_places(lines, sizes, near):
                pages.extend(same)
                shared.extend([places] * len(same))
        if len(pages) >= 1000:
            yield batch()
            pages, shared = [], []
    yield batch()


def site_lines(pages: DataFrame) -> DataFrame:
    """Lines of the site on each page that has any: page_hash and their places among the lines not dropped.

    Pages are sorted by host and path over all tasks, so a host with very many
    pages is spread out.  Each part of that order also gets the nearest pages
    of the parts around it, so what is found does not depend on where it is cut.
    """
    order = ["host", "path", "page_hash"]
    ordered = _outlines(pages).repartitionByRange(*order).sortWithinPartitions(*order)
    outlines = settle(ordered.mapInArrow(_numbered, f"{_OUTLINE}, part int, run bigint, lead boolean"), "page-outlines")
    leads = outlines.where("lead")
    edges = _edges(leads)
    wanted = pages.sparkSession.createDataFrame(edges, "part int, run bigint, needed_by int")
    beside = leads.join(F.broadcast(wanted), ["part", "run"]).withColumns({"part": F.col("needed_by"), "judged": F.lit(False)})
    columns = ["part", *order, "text", "judged", "lines", "sizes", "parts"]
    parts = 1 + (outlines.agg(F.max("part")).first()[0] or 0)
    dealt = outlines.withColumn("judged", F.lit(True)).select(columns).unionByName(beside.select(columns)).repartitionById(parts, "part")
    runs = dealt.sortWithinPartitions(*order)
    return runs.mapInArrow(_compared, "page_hash bigint, shared array<int>").dropDuplicates(["page_hash"])


def main_text(page: str | None, shared: list[int] | None) -> str:
    """The blocks of the page's article, or else its open blocks, without the ``shared`` ones."""
    site = set(shared or ())
    lines = [block.line for block in page_blocks(page) if block.state != "dropped"]
    return "\n".join(line for i, line in enumerate(lines) if i not in site)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text, one row per row of ``pages``.

    Null and empty pages, and pages without any text, have the text "".
    Pages without a URL are compared with each other.
    """
    shared = settle(site_lines(pages), "site-lines").withColumnRenamed("page_hash", "shared_hash")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            both = zip(part.column("html").to_pylist(), part.column("shared").to_pylist())
            texts = pa.array([main_text(page, places) for page, places in both], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    wanted = pages.select(F.col("page_id").cast("bigint"), "url", "html", _page_hash().alias("page_hash"))
    joined = wanted.join(shared, F.col("page_hash") == F.col("shared_hash"), "left")
    return joined.select("page_id", "url", "html", "shared").mapInArrow(scan, "page_id bigint, url string, text string")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    found = extract(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

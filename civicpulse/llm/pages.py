"""Main text of web pages by differencing pages with neighbouring addresses.

Pages are sorted by host and path, so the page before or after is the one
with the nearest address.  Lines that both pages hold in the same order (a
longest common subsequence) are page furniture and are deleted.  Markup that
names its purpose decides first: menus, footers, forms and the like go
anyway, and the lines of an article element stay even if a neighbour repeats
them, because mirrored or quoted articles share theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|head|iframe|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_FURNITURE = frozenset("nav footer aside form menu dialog button".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies footer menu modal nav navbar navigation newsletter notice popup promo related search share sidebar social "
    "sponsored subscribe".split())
_IN_LINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup td th time tt u var wbr".split())
_SPACED = frozenset(("br", "td", "th"))


def lines(html: str) -> list[tuple[str, bool]]:
    """The blocks of a page outside its marked furniture, in order: (text, inside an article)."""
    out: list[tuple[str, bool]] = []
    text: list[str] = []
    article = skipping = depth = 0
    skipped = ""

    def close() -> None:
        line = " ".join("".join(text).split())
        if line:
            out.append((line, article > 0))
        text.clear()

    at = 0
    ends: dict[str, int] = {}
    for found in _MARKUP.finditer(html):
        if not skipping and found.start() > at:
            text.append(unescape(html[at:found.start()]))
        at = found.end()
        if not found[3]:
            continue
        closing, name = bool(found[2]), found[3].lower()
        if skipping:
            if name == skipped:
                depth += -1 if closing else 1
                skipping = depth > 0
            continue
        if name not in _IN_LINE:
            close()
        elif name in _SPACED:
            text.append(" ")
        if closing:
            article -= name in ("article", "main") and article > 0
            continue
        named = {w for m in _NAMES.finditer(found[4]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        if name in _FURNITURE or name == "header" and not article or named & _FURNITURE_NAMES and name not in ("html", "body", "article", "main"):
            # An element that is never closed would hide the rest of the page: then only its tag is skipped.
            if name not in ends:
                ends[name] = html.lower().rfind(f"</{name}")
            if ends[name] >= at:
                close()
                skipping, skipped, depth = 1, name, 1
            continue
        article += name in ("article", "main")
    if not skipping and at < len(html):
        text.append(unescape(html[at:]))
    close()
    return out


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Rows of the alignment table are held as bits of one number each.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, row = [full], full
    for line in a:
        match = where.get(line, 0)
        hit = row & match
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    kept, j = set(), len(b) - 1
    for i in range(len(a), 0, -1):
        # A zero bit marks a column where the common length grows; walk back to where it first did.
        while j >= 0 and rows[i] >> j & 1:
            j -= 1
        if j < 0:
            break
        if rows[i - 1] >> j & 1:
            kept.add(i - 1)
            j -= 1
    return kept


def main_text(page: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's own lines: those of its article if it marks one, else those its neighbour lacks."""
    if any(inside for _, inside in page):
        page = [x for x in page if x[1]]
    loose = [i for i, (_, inside) in enumerate(page) if not inside]
    gone = set()
    if neighbour and loose:
        other = [line for line, inside in neighbour if not inside]
        gone = {loose[i] for i in shared_lines([page[i][0] for i in loose], other)}
    return "\n".join(line for i, (line, _) in enumerate(page) if i not in gone)


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", id_: str = "page_id") -> DataFrame:
    """The id, url and main text of every page; the text is empty if there is none.

    A null or empty page gives an empty text; pages without an address count
    as one host.  A page without a neighbour on its host keeps all lines that
    its markup does not exclude.  Pages move once, to the task that holds their
    range of addresses, so a host with many pages is spread over many tasks.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    ordered = pages.select(
        id_, url, html, F.lower(F.regexp_extract(address, r"^(?:[a-zA-Z]+:)?(?://)?([^/?#]*)", 1)).alias("_host"),
        F.regexp_extract(address, r"^(?:[a-zA-Z]+:)?(?://)?[^/?#]*([^?#]*)", 1).alias("_path"))
    keys = ["_host", "_path", id_]
    kinds = [pages.schema[c].dataType.simpleString() for c in (id_, url)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A page waits for its successor: its neighbour is whichever shares more of its path.
        before = waiting = None

        def finish(after: tuple | None) -> str:
            near = [(-_common(waiting[1], p[1]), n, p[2]) for n, p in enumerate((before, after)) if p and p[0] == waiting[0]]
            return main_text(waiting[2], min(near)[2] if near else None)

        held: list = []
        for batch in batches:
            ids, texts = [], []
            for page, link, source, host, path in zip(*(c.to_pylist() for c in batch.columns)):
                now = (host, path, lines(source or ""))
                if waiting:
                    ids.append(held)
                    texts.append(finish(now))
                before, waiting, held = waiting, now, [page, link]
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array([i[0] for i in ids], batch.schema.field(0).type),
                                                  pa.array([i[1] for i in ids], batch.schema.field(1).type),
                                                  pa.array(texts, pa.string())], [id_, url, "text"])
            schema = batch.schema
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([held[0]], schema.field(0).type), pa.array([held[1]], schema.field(1).type),
                                              pa.array([finish(None)], pa.string())], [id_, url, "text"])

    return (ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, f"`{id_}` {kinds[0]}, `{url}` {kinds[1]}, text string"))
